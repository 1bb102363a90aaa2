"""Book-corpus jobs over a ``doc, text`` line table (one row per line of each book file).

A word is a maximal run of Unicode letters, decimal digits and underscores, lower-cased with the
locale-independent Unicode mapping. Author values come from lines containing the case-sensitive
marker ``Author:``: the text after it, trimmed of spaces.

Token counts are first reduced per (word, book) inside each task, so the shuffle carries one row per
distinct pair rather than one per token, and a very common word costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesserae.operators.relational import top_k, top_per_group
from tesserae.operators.text import common_to_all, extract_header, inverted_index, phrase_mentions, spelling_variants, tokenize, word_doc_counts

MARKER = "Author:"
TITLE = "Title:"


def top_common_words(lines: DataFrame, min_len: int = 6, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of at least ``min_len`` code points that occur in every book.

    The number of books is counted over the whole table before any filter, so one book without long
    words empties the result. Ties go to the greater word.
    """
    tokens = tokenize(lines, min_len=min_len)
    index = inverted_index(tokens, with_docs=False)
    everywhere = common_to_all(index, lines)
    return top_k(everywhere.select("word", "total"), [F.col("total").desc(), F.col("word").desc()], k)


_TOKENS_SQL = """
WITH t AS (SELECT doc, unnest(regexp_extract_all(text, '[\\p{L}\\p{Nd}_]+')) AS tok FROM book_lines)
"""

TOP_COMMON_WORDS_SQL = _TOKENS_SQL + """
, w AS (SELECT lower(tok) AS word, doc FROM t WHERE length(tok) >= 6)
SELECT word, count(*) AS total FROM w GROUP BY word
HAVING count(DISTINCT doc) = (SELECT count(DISTINCT doc) FROM book_lines)
ORDER BY total DESC, word DESC LIMIT 20
"""


def word_inverted_index(lines: DataFrame) -> DataFrame:
    """Per word: total occurrences, number of books and the sorted list of books."""
    return inverted_index(tokenize(lines)).select("word", "total", "n_docs", "docs")


WORD_INVERTED_INDEX_SQL = _TOKENS_SQL + """
, w AS (SELECT lower(tok) AS word, doc FROM t)
SELECT word, count(*) AS total, count(DISTINCT doc) AS n_docs, list_sort(list_distinct(list(doc))) AS docs
FROM w GROUP BY word
"""


def book_word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each lower-cased word in each book."""
    return word_doc_counts(tokenize(lines)).select("doc", "word", "n")


BOOK_WORD_COUNTS_SQL = _TOKENS_SQL + """
SELECT doc, lower(tok) AS word, count(*) AS n FROM t GROUP BY 1, 2
"""


def book_key_terms(lines: DataFrame, min_len: int = 6, k: int = 20) -> DataFrame:
    """The ``k`` words that set each book apart: frequent in it, and in few other books.

    A word's score is its count in the book times ``ln(books / books with the word)``. Words that every
    book holds are left out, and with them any shared licence text. Scores equal to six decimals count
    as ties, which go to the greater word.
    """
    counts = word_doc_counts(tokenize(lines, min_len=min_len))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"))
    books = lines.select(F.countDistinct("doc")).scalar()
    scored = counts.join(spread.where(F.col("n_docs") < books), "word").withColumn("score", F.col("n") * F.log(books / F.col("n_docs")))
    ranked = top_per_group(scored, "doc", [F.round("score", 6).desc(), F.col("word").desc()], k)
    return ranked.select("doc", F.col("rank").cast("int"), "word", "n", "n_docs", "score")


BOOK_KEY_TERMS_SQL = _TOKENS_SQL + """
, n AS (SELECT doc, lower(tok) AS word, count(*) AS n FROM t WHERE length(tok) >= 6 GROUP BY ALL),
d AS (SELECT word, count(*) AS n_docs FROM n GROUP BY word),
s AS (SELECT doc, word, n, n_docs, n * ln((SELECT count(DISTINCT doc) FROM book_lines) / n_docs) AS score
      FROM n JOIN d USING (word) WHERE n_docs < (SELECT count(DISTINCT doc) FROM book_lines)),
r AS (SELECT *, row_number() OVER (PARTITION BY doc ORDER BY round(score, 6) DESC, word DESC) AS rank FROM s)
SELECT doc, rank::INT AS rank, word, n, n_docs, score FROM r WHERE rank <= 20
"""


def approx_distinct_words_per_book(lines: DataFrame, precision: int = 12) -> DataFrame:
    """Estimated vocabulary size of each book, by a HyperLogLog sketch of ``2 ** precision`` registers."""
    sketch = F.hll_sketch_agg("word", precision)
    return tokenize(lines).groupBy("doc").agg(F.hll_sketch_estimate(sketch).alias("n_words"))


def author_counts(lines: DataFrame, marker: str = MARKER) -> DataFrame:
    """Number of lines naming each author value; repeated lines and second headers count again."""
    return extract_header(lines, marker=marker).groupBy("author").agg(F.count(F.lit(1)).alias("n"))


_AUTHORS_SQL = """
WITH a AS (
  SELECT doc, trim(substr(text, position('Author:' IN text) + 7), ' ') AS author
  FROM book_lines WHERE position('Author:' IN text) > 0)
"""

AUTHOR_COUNTS_SQL = _AUTHORS_SQL + "SELECT author, count(*) AS n FROM a WHERE author <> '' GROUP BY author"


def author_book_counts(lines: DataFrame, marker: str = MARKER) -> DataFrame:
    """Number of distinct books per author value."""
    pairs = extract_header(lines, marker=marker).select("author", "doc").distinct()
    return pairs.groupBy("author").agg(F.count(F.lit(1)).alias("n_books"))


AUTHOR_BOOK_COUNTS_SQL = _AUTHORS_SQL + "SELECT author, count(DISTINCT doc) AS n_books FROM a WHERE author <> '' GROUP BY author"


def book_title_mentions(lines: DataFrame) -> DataFrame:
    """Which books mention the title of which book, and how often; a book's mentions of its own title count too.

    A title is what follows ``Title:`` at the start of a line; such lines hold no mentions themselves. Case,
    punctuation and spacing don't matter, and titles of a single word are left out.
    """
    heading = F.col("text").startswith(TITLE)
    titles = lines.where(heading).select(F.substring("text", F.lit(len(TITLE) + 1), F.length("text")).alias("phrase"))
    return phrase_mentions(lines.where(~heading), titles).select(F.col("phrase").alias("title"), "doc", "n")


BOOK_TITLE_MENTIONS_SQL = """
WITH l AS (SELECT doc, starts_with(text, 'Title:') AS heading,
                  CASE WHEN starts_with(text, 'Title:') THEN substr(text, 7) ELSE text END AS text FROM book_lines),
w AS (SELECT doc, heading, list_transform(regexp_extract_all(text, '[\\p{L}\\p{Nd}_]+'), lambda x: lower(x)) AS words FROM l),
t AS (SELECT DISTINCT words AS title FROM w WHERE heading AND len(words) >= 2)
SELECT array_to_string(title, ' ') AS title, doc,
       sum(len(list_filter(range(1, len(words) - len(title) + 2), lambda i: words[i:i + len(title) - 1] = title)))::BIGINT AS n
FROM w, t WHERE NOT heading GROUP BY 1, 2 HAVING n > 0
"""


def author_name_variants(lines: DataFrame, marker: str = MARKER) -> DataFrame:
    """Pairs of author values that are probably one person spelled differently, with the books of each.

    They differ, case aside, by at most one changed, missing or extra character in five.
    """
    counts = author_book_counts(lines, marker)
    other = counts.select(F.col("author").alias("other_author"), F.col("n_books").alias("other_n_books"))
    pairs = spelling_variants(counts, "author").withColumnsRenamed({"text": "author", "other": "other_author"})
    return pairs.join(counts, "author").join(other, "other_author").select("author", "other_author", "distance", "n_books", "other_n_books")
