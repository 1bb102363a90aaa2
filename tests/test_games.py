"""Game-catalogue jobs, checked against a plain-Python reading of the same rows and against DuckDB for raw mode."""

from __future__ import annotations

import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tesserae.plans import games
from tesserae.sources.files import read_csv
from tests.conftest import assert_same, rows, table

_ITEM = r"""'(?:[^'\\]|\\[\s\S])*'|"(?:[^"\\]|\\[\s\S])*\""""
_LIST = re.compile(rf"\[\s*(?:(?:{_ITEM})\s*(?:,\s*(?:{_ITEM})\s*)*(?:,\s*)?)?\]")
_ESC = re.compile(r"\\x[0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}|\\[\s\S]")
_SIMPLE = {"n": "\n", "t": "\t", "r": "\r", "\\": "\\", "'": "'", '"': '"', "a": "\x07", "b": "\x08", "f": "\x0c", "v": "\x0b", "\n": ""}


def _unescape(m):
    s = m.group(0)
    if s[1] in "xuU" and len(s) > 2:
        return chr(int(s[2:], 16))
    return _SIMPLE.get(s[1], s)


def parse_list(cell):
    if cell is None or not _LIST.fullmatch(cell):
        return None
    return [_ESC.sub(_unescape, item[1:-1]) for item in re.findall(_ITEM, cell)]


def parse_count(text):
    if text is None:
        return None
    if re.fullmatch(r"[0-9]+", text):
        return int(text)
    m = re.fullmatch(r"([0-9]+(?:\.[0-9]*)?|\.[0-9]+)([KM])", text)
    if not m:
        return None
    scale = 1000 if m.group(2) == "K" else 1000000
    return int((Decimal(m.group(1)) * scale).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def parse_rating(text):
    if text is None or not re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", text):
        return None
    return float(text)


def _catalog_rows(spark, folder):
    return [r.asDict() for r in table(spark, folder, "game_catalog").collect()]


def _keys(cell):
    items = parse_list(cell)
    return [] if items is None else [i.strip(" ") for i in items]


def _brute_top_title(data, column):
    best = {}
    for r in data:
        plays = parse_count(r["Plays"])
        for key in _keys(r[column]):
            cand = None if plays is None else (plays, r["Title"])
            cur = best.get(key, "unset")
            if cur == "unset" or (cand is not None and (cur is None or cand > cur)):
                best[key] = cand
    return rows([(k, None if v is None else v[1]) for k, v in best.items()])


def test_parse_list_matches_python_reading(spark, any_dir):
    checked = games.parse_game_catalog(table(spark, any_dir, "game_catalog"))
    got = rows((r.title, r.teams, r.genres, r.reviews, r.plays, r.rating, r.release_date) for r in checked.valid.collect())
    import datetime

    def date(text):
        try:
            return datetime.datetime.strptime(text, "%b %d, %Y").date()
        except (TypeError, ValueError):
            return None

    want = rows(
        (r["Title"], parse_list(r["Team"]), parse_list(r["Genres"]), parse_list(r["Reviews"]), parse_count(r["Plays"]),
         parse_rating(r["Rating"]), date(r["Release_Date"]))
        for r in _catalog_rows(spark, any_dir)
    )
    assert got == want
    bad = sum(1 for r in _catalog_rows(spark, any_dir) if any(r[c] is not None and parse_list(r[c]) is None for c in games.LIST_COLUMNS))
    assert checked.quarantine.count() == bad


@pytest.mark.parametrize("column,job", [("Genres", games.top_title_per_genre), ("Team", games.top_title_per_team)])
def test_top_title(spark, any_dir, column, job):
    got = rows(job(table(spark, any_dir, "game_catalog")).collect())
    assert got == _brute_top_title(_catalog_rows(spark, any_dir), column)


def test_top_title_raw(spark, any_dir):
    catalog = table(spark, any_dir, "game_catalog")
    assert_same(games.top_title_per_genre(catalog, mode="raw"), any_dir, games.TOP_TITLE_PER_GENRE_RAW_SQL)
    assert_same(games.top_title_per_team(catalog, mode="raw"), any_dir, games.TOP_TITLE_PER_TEAM_RAW_SQL)


def test_genre_review_summary_raw(spark, any_dir):
    catalog = table(spark, any_dir, "game_catalog")
    assert_same(games.genre_review_summary(catalog, mode="raw"), any_dir, games.GENRE_REVIEW_SUMMARY_RAW_SQL)


@pytest.mark.parametrize("column,job", [("Genres", games.genre_review_summary), ("Team", games.team_review_summary)])
def test_review_summary(spark, any_dir, column, job):
    acc: dict = {}
    for r in _catalog_rows(spark, any_dir):
        reviews = parse_list(r["Reviews"])
        rating = parse_rating(r["Rating"])
        for key in _keys(r[column]):
            for review in reviews or []:
                a = acc.setdefault(key, [0.0, 0, 0, 0])
                if rating is not None:
                    a[0] += rating
                    a[1] += 1
                a[2] += len(review)
                a[3] += 1
    want = rows((k, a[0] / a[1] if a[1] else None, a[2] / a[3]) for k, a in acc.items())
    got = rows(job(table(spark, any_dir, "game_catalog")).collect())
    assert got == want


def test_top_titles_per_genre_k(spark, any_dir):
    data = {tuple(sorted(r.items())) for r in _catalog_rows(spark, any_dir)}
    cands: dict = {}
    for t in data:
        r = dict(t)
        plays = parse_count(r["Plays"])
        if plays is None:
            continue
        for key in set(_keys(r["Genres"])):
            cands.setdefault(key, []).append((plays, r["Title"]))
    want = []
    for key, cs in cands.items():
        for i, (plays, title) in enumerate(sorted(cs, reverse=True)[:3]):
            want.append((key, i + 1, title, plays))
    got = rows(games.top_titles_per_genre_k(table(spark, any_dir, "game_catalog")).collect())
    assert got == rows(want)


def test_genre_game_counts(spark, any_dir):
    data = {tuple(sorted(r.items())) for r in _catalog_rows(spark, any_dir)}
    acc: dict = {}
    for t in data:
        r = dict(t)
        plays = parse_count(r["Plays"])
        for key in set(_keys(r["Genres"])):
            a = acc.setdefault(key, [0, None])
            a[0] += 1
            if plays is not None:
                a[1] = (a[1] or 0) + plays
    got = rows(games.genre_game_counts(table(spark, any_dir, "game_catalog")).collect())
    assert got == rows((k, a[0], a[1]) for k, a in acc.items())


def test_fixture_modes(spark, tmp_out):
    # Made-up catalogue rows in the scraped CSV layout: quoted commas, doubled quotes, an empty list.
    path = os.path.join(tmp_out, "games.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Title,Team,Genres,Plays,Rating,Reviews\n")
        f.write('Alpha,"[\'Acme, Inc.\']","[\'RPG\', \'Indie\']",992,4.0,"[\'good, fun\', \'ok\']"\n')
        f.write('Beta,"[""Jo\'s Lab""]",[\'RPG\'],17K,1.0,"[\'bad\nline\']"\n')
        f.write("Gamma,,[],5,3.0,[]\n")
    catalog = read_csv(spark, path, multiline=True)
    assert catalog.count() == 3
    assert rows(games.top_title_per_genre(catalog).collect()) == [("Indie", "Alpha"), ("RPG", "Beta")]
    assert rows(games.top_title_per_team(catalog).collect()) == [("Acme, Inc.", "Alpha"), ("Jo's Lab", "Beta")]
    raw = rows(games.top_title_per_genre(catalog, mode="raw").collect())
    assert raw == [("", "Gamma"), ("'Indie'", "Alpha"), ("'RPG'", "Alpha")]
    raw_team = rows(games.top_title_per_team(catalog, mode="raw").collect())
    assert raw_team == [('"Jo\'s Lab"', "Beta"), ("'Acme", "Alpha"), ("Inc.'", "Alpha")]
    summary = {r.genre: (r.avg_rating, r.avg_length) for r in games.genre_review_summary(catalog).collect()}
    assert summary["Indie"] == (4.0, 5.5)
    assert summary["RPG"][0] == pytest.approx(3.0) and summary["RPG"][1] == pytest.approx(19 / 3)  # 9, 2 and 8 code points


def test_escapes_decode(spark):
    # Made-up list cells exercising each escape form and a malformed cell.
    cells = [("['a\\xa0b', \"it's\", 'x\\U0001f600y', 'tab\\there']",), ("['unterminated]",), ("[]",), (None,)]
    df = spark.createDataFrame(cells, "c string")
    from tesserae.functions.lists import parse_list_literal
    from pyspark.sql import functions as F

    got = [r.p for r in df.select(parse_list_literal(F.col("c")).alias("p")).collect()]
    assert got == [["a\xa0b", "it's", "x\U0001f600y", "tab\there"], None, [], None]
    assert got == [parse_list(c[0]) for c in cells]


def test_team_review_summary_raw(spark, any_dir):
    catalog = table(spark, any_dir, "game_catalog")
    assert_same(games.team_review_summary(catalog, mode="raw"), any_dir, games.TEAM_REVIEW_SUMMARY_RAW_SQL)
