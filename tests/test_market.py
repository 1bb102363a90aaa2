"""Market jobs: checked against DuckDB on the test tables and on small hand-made inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tesserae.plans import market
from tests.conftest import assert_same, table


def _inputs(spark, folder):
    return table(spark, folder, "trades"), table(spark, folder, "companies")


def test_top_sector_per_year(spark, any_dir):
    trades, companies = _inputs(spark, any_dir)
    assert_same(market.top_sector_per_year(trades, companies), any_dir, market.TOP_SECTOR_PER_YEAR_SQL)


def test_top_sectors_per_year_k(spark, any_dir):
    trades, companies = _inputs(spark, any_dir)
    result = market.top_sectors_per_year_k(trades, companies)
    assert_same(result, any_dir, market.TOP_SECTORS_PER_YEAR_K_SQL)
    top1 = result.where("rank = 1").select("year", "sector", "volume")
    assert sorted(top1.collect()) == sorted(market.top_sector_per_year(trades, companies).collect())


def test_sector_year_volume(spark, any_dir):
    trades, companies = _inputs(spark, any_dir)
    assert_same(market.sector_year_volume(trades, companies), any_dir, market.SECTOR_YEAR_VOLUME_SQL)


def test_trades_with_sector_keeps_row_count(spark, any_dir):
    trades, companies = _inputs(spark, any_dir)
    result = market.trades_with_sector(trades, companies)
    assert result.count() == trades.count()
    assert_same(result, any_dir, market.TRADES_WITH_SECTOR_SQL)


def test_company_sectors(spark, any_dir):
    _, companies = _inputs(spark, any_dir)
    assert_same(market.company_sectors(companies), any_dir, market.COMPANY_SECTORS_SQL)


def test_symbol_year_volume(spark, any_dir):
    trades, _ = _inputs(spark, any_dir)
    assert_same(market.symbol_year_volume(trades), any_dir, market.SYMBOL_YEAR_VOLUME_SQL)


def test_unmatched_trade_symbols(spark, any_dir):
    trades, companies = _inputs(spark, any_dir)
    assert_same(market.unmatched_trade_symbols(trades, companies), any_dir, market.UNMATCHED_TRADE_SYMBOLS_SQL)


def test_parse_trade_records(spark, any_dir):
    trades, _ = _inputs(spark, any_dir)
    checked = market.parse_trade_records(trades)
    assert_same(checked.valid, any_dir, market.PARSE_TRADE_RECORDS_SQL)
    assert checked.valid.count() + checked.quarantine.count() == trades.count()


def test_fixture_case(spark):
    trades = spark.createDataFrame(
        [
            ("x", "AAA", "2020-01-02", 2000000000), ("x", "AAA", "2020-06-01", 1000000000),
            ("x", "BBB", "2020-01-02", 5), ("x", "AAA", "2021-01-04", 7), ("x", "BBB", "2021-01-04", 7),
            ("x", "CCC", "2021-01-04", 99), ("x", "ZZZ", "2022-01-03", 99), ("x", "AAA", "n/a", 5),
            ("x", "AAA", "2020-02-02", None),
        ],
        "exchange string, symbol string, trade_date string, volume bigint",
    )
    companies = spark.createDataFrame(
        [("AAA", "Energy"), ("BBB", "Retail"), ("CCC", "n/a"), ("BBB", "Apparel")], "symbol string, sector string"
    )
    got = sorted(tuple(r) for r in market.top_sector_per_year(trades, companies).collect())
    assert got == [("2020", "Energy", 3000000000), ("2021", "Retail", 7)]
    with_sector = market.trades_with_sector(trades, companies)
    assert with_sector.count() == trades.count()


def test_approx_median_volume_rank_error(spark, any_dir):
    trades, companies = _inputs(spark, any_dir)
    approx = {(r.year, r.sector): r.median_volume for r in market.approx_median_volume_per_sector_year(trades, companies).collect()}
    exact_rows = (
        market.trades_with_sector(trades, companies)
        .where(F.substring("trade_date", 1, 4).rlike("^[0-9]{4}$") & F.col("volume").isNotNull())
        .where(~F.col("sector").isin("Unknown", "n/a"))
        .select(F.substring("trade_date", 1, 4).alias("year"), "sector", "volume")
        .collect()
    )
    groups: dict = {}
    for r in exact_rows:
        groups.setdefault((r.year, r.sector), []).append(r.volume)
    assert set(groups) == set(approx)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        m = approx[key]
        assert m in values
        lo = values.index(m) + 1
        hi = n - values[::-1].index(m)
        assert lo - 0.01 * n - 1 <= n / 2 <= hi + 0.01 * n, (key, m, lo, hi, n)



def test_sector_share_per_year(spark, any_dir):
    trades, companies = _inputs(spark, any_dir)
    result = market.sector_share_per_year(trades, companies)
    assert_same(result, any_dir, market.SECTOR_SHARE_PER_YEAR_SQL)
    sums = result.groupBy("year").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_sector_yearly_returns(spark, any_dir):
    assert_same(market.sector_yearly_returns(*_inputs(spark, any_dir)), any_dir, market.SECTOR_YEARLY_RETURNS_SQL)


def test_sector_month_end_values(spark, any_dir):
    assert_same(market.sector_month_end_values(*_inputs(spark, any_dir)), any_dir, market.SECTOR_MONTH_END_VALUES_SQL)


def test_last_known_prices_are_carried_on(spark):
    companies = spark.createDataFrame([("A", "Tech"), ("B", "Tech"), ("C", "n/a")], "symbol string, sector string")
    trades = spark.createDataFrame(
        [("A", "2001-01-05", 9.0), ("A", "2001-01-20", 2.0), ("A", "2001-01-20", 3.0), ("A", "2001-04-01", 5.0), ("B", "2001-03-31", 1.0),
         ("B", "2001-02-30", 7.0), ("B", "2001-02-01", float("nan")), ("C", "2001-05-02", 4.0)], "symbol string, trade_date string, price_close double")
    got = [(str(r.month_end), r.n_symbols, r.value) for r in market.sector_month_end_values(trades, companies).orderBy("month_end").collect()]
    assert got == [("2001-01-31", 1, 3.0), ("2001-02-28", 1, 3.0), ("2001-03-31", 2, 4.0), ("2001-04-30", 2, 6.0), ("2001-05-31", 2, 6.0)]
