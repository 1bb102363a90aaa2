"""Packing tokenised documents into training sequences of a fixed length by best-fit decreasing.

Documents are spread by a hash, so that every task holds the table's mix of lengths however its files are
laid out. A task tokenises its documents, cuts those that are longer than a sequence, and packs the pieces
that it holds: longest first, each into the open sequence with the least room that still fits it. A
segment tree over the remaining capacities finds that sequence in logarithmic time. A task holds one
group of pieces of bounded size at a time.
"""

from __future__ import annotations

import itertools
import os
import sys
import types
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tesserae.llm.words import encode_words, text_slices
from tesserae.sources.files import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: Tokens packed together; at most about one sequence in 4,096 then stays part-filled for want of pieces.
GROUP_TOKENS = 4096 * SEQUENCE_TOKENS
#: Words that a Python worker remembers from one slice of text to the next.
KNOWN_WORDS = 400_000
#: Words given to the tokenizer as one text, which takes half the time of a text for each word.
ENCODED_TOGETHER = 300
#: Stands after each word of such a text, so that the ids of one word can be told from those of the next.
END_OF_WORD = "\x01"


class OpenSequences:
    """Sequences with room left, by their remaining capacity."""

    def __init__(self, size: int) -> None:
        self._leaves = 1 << size.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(size + 1)]

    def put(self, capacity: int, sequence: int) -> None:
        self._open[capacity].append(sequence)
        self._add(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``(capacity, sequence)`` with the least capacity of ``length`` or more."""
        counts, node = self._counts, length + self._leaves
        if not counts[node]:
            while node > 1 and (node & 1 or not counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node *= 2
                if not counts[node]:
                    node += 1
        capacity = node - self._leaves
        self._add(capacity, -1)
        return capacity, self._open[capacity].pop()

    def _add(self, capacity: int, change: int) -> None:
        node = capacity + self._leaves
        while node:
            self._counts[node] += change
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence number and offset of each piece, and the number of sequences; no piece is longer than ``size``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    still_open, made = OpenSequences(size), 0
    order = np.argsort(-lengths, kind="stable")
    for place, length in zip(order.tolist(), lengths[order].tolist()):
        found = still_open.take_tightest(length)
        if found is None:
            found, made = (size, made), made + 1
        capacity, number = found
        sequence[place], offset[place] = number, size - capacity
        if capacity > length:
            still_open.put(capacity - length, number)
    return sequence, offset, made


class WordTokens:
    """Token ids of words, each encoded once while it is remembered.

    The tokenizer never lets a token span white space, so a text's ids are those of its words in a row. Known
    words and their ids lie in a few arrays, as Python objects would take ten times the memory. When they are
    more than ``KNOWN_WORDS``, the half that most calls asked for is kept.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._end_of_word = self._tokenizer.encode(END_OF_WORD, add_special_tokens=False).ids
        self._words, self._counts, self._ids = pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0, np.uint32)
        self._calls = np.zeros(0, np.int32)

    @staticmethod
    def of_worker(definition: str) -> WordTokens:
        """The same object for all tasks that one Python worker runs, so that later tasks know the words of earlier ones."""
        # This module travels with each task anew; only what is registered in the interpreter outlives a task.
        held = sys.modules.setdefault("tesserae_word_tokens", types.ModuleType("tesserae_word_tokens"))
        if getattr(held, "definition", None) != definition:
            held.definition, held.tokens = definition, WordTokens(definition)
        return held.tokens

    def ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each of these different words, and all ids in a row."""
        asked = pa.array(words, pa.string())
        place = pc.fill_null(pc.index_in(asked, value_set=self._words), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(place < 0)
        place[new] = len(self._words) + np.arange(len(new))
        counts, ids = [self._counts], [self._ids]
        for at in range(0, len(new), ENCODED_TOGETHER):
            found = self._encoded([words[i] for i in new[at:at + ENCODED_TOGETHER]])
            counts.append(found[0])
            ids.append(found[1])
        known, all_counts, all_ids = pa.concat_arrays([self._words, asked.take(pa.array(new))]), np.concatenate(counts), np.concatenate(ids)
        calls = np.append(self._calls, np.zeros(len(new), np.int32))
        calls[place] += 1
        first = np.cumsum(all_counts) - all_counts
        counts = all_counts[place]
        ids = all_ids[runs(first[place], counts)]
        if len(known) > KNOWN_WORDS:
            kept = np.argsort(-calls, kind="stable")[:KNOWN_WORDS // 2]
            # Older calls count less each time, so that words of earlier texts make room in the end.
            known, calls = known.take(pa.array(kept)), calls[kept] // 2
            all_counts, all_ids = all_counts[kept], all_ids[runs(first[kept], all_counts[kept])]
        self._words, self._counts, self._ids, self._calls = known, all_counts, all_ids, calls
        return counts, ids

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and all ids in a row, as the tokenizer gives them."""
        text = "".join(f"{word} {END_OF_WORD} " for word in words)
        ids = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(np.isin(ids, self._end_of_word))
        if len(ends) == len(words):
            return np.diff(ends, prepend=-1) - 1, np.delete(ids, ends)
        # A word holds the mark itself, or the tokenizer has no id of its own for it.
        found = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(map(len, found), np.int64, len(found)), np.fromiter(itertools.chain.from_iterable(found), np.uint32)


def runs(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...`` of ``lengths[i]`` numbers for each ``i``, in a row."""
    ends = np.cumsum(lengths)
    numbers = np.repeat(first - (ends - lengths), lengths)
    numbers += np.arange(len(numbers))
    return numbers


def token_stream(texts: pa.Array, tokens: WordTokens) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, an end-of-document id after each, and each text's number of ids."""
    # Only blanks and line breaks are cut at here; the tokenizer sees any other white space itself.
    words = encode_words(texts, " \n")
    counts, ids = tokens.ids(words.vocabulary)
    counts, ids = np.append(counts, 1), np.append(ids, np.uint32(END_OF_DOCUMENT))
    codes = np.insert(words.codes.astype(np.int64), words.starts[1:], len(counts) - 1)
    repeats = counts[codes]
    ends = np.concatenate([[0], np.cumsum(repeats)])
    stream = ids[runs((np.cumsum(counts) - counts)[codes], repeats)]
    return stream, np.diff(ends[words.starts + np.arange(len(words.starts))])


def cut_pieces(sizes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, piece number and length of each piece when texts of ``sizes`` ids are cut every ``size`` ids."""
    pieces = -(-sizes // size)
    text = np.repeat(np.arange(len(sizes)), pieces)
    piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return text, piece, np.minimum(size, sizes[text] - piece * size)


def pack_documents(documents: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every document into sequences of at most ``size`` tokens, in as few sequences as best fit gives.

    Returns one row per piece: ``doc_id, piece, start, length, input_ids, sequence_id, offset``, where
    ``input_ids`` holds little-endian unsigned 32-bit ids, ``start`` is the number of the document's ids
    before the piece, and ``offset`` is its place in the sequence. Sequence ids are unique but not
    consecutive. A null or empty text is a document of one end-of-document id; an empty table gives no
    rows; repeated rows are packed once each; other columns are ignored.

    ``tokenizer`` is the path of a tokenizer file, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens.of_worker(definition)
        sequences, held, held_tokens = TaskContext.get().partitionId() << 32, [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequences
            lengths = [batch.column("length").to_numpy() for batch in held]
            sequence, offset, made = best_fit_decreasing(np.concatenate(lengths), size)
            at = 0
            for batch in held:
                to = at + batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(sequences + sequence[at:to]), pa.array(offset[at:to])],
                    names=[*batch.schema.names, "sequence_id", "offset"])
                at = to
            sequences += made

        for rows in text_slices(batches, "text"):
            stream, sizes = token_stream(rows.column("text"), tokens)
            text, piece, length = cut_pieces(sizes, size)
            ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * np.int32(4)
            ids = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(stream)])
            held.append(pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(text)), pa.array(piece.astype(np.int32)), pa.array(piece * size), pa.array(length), ids],
                names=["doc_id", "piece", "start", "length", "input_ids"]))
            held_tokens += len(stream)
            if held_tokens >= GROUP_TOKENS:
                yield from packed()
                held, held_tokens = [], 0
        if held:
            yield from packed()

    schema = T.StructType([
        documents.schema["doc_id"], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("input_ids", T.BinaryType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    ])
    # The text is part of the hash, so rows without an id are spread too.
    return documents.select("doc_id", "text").repartition("doc_id", F.xxhash64("text")).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into 2,048-token sequences, with a checksum in place of the ids."""
    return pack_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("input_ids").alias("ids_crc32"), "sequence_id", "offset")
