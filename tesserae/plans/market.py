"""Stock-exchange jobs: traded volume per company sector and year, with a symbol-to-sector lookup.

Inputs are a ``trades`` table (one row per symbol and day: ``exchange, symbol, trade_date, prices...,
volume``) and a ``companies`` list (``symbol, sector, ...``). Symbols compare exactly; a symbol listed
twice takes its greatest sector; unlisted symbols get the sector ``Unknown``. The year of a trade is
the first four characters of ``trade_date`` when they are four digits; the date is not parsed.

Plans aggregate trades per (symbol, year) before the sector lookup: a sector is a function of the
symbol, so the join then touches one row per symbol and year instead of one per trade, and the hot
symbols are combined in each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesserae.functions.values import to_iso_date, year_prefix
from tesserae.operators.quality import Checked, split_checked
from tesserae.operators.relational import exclude_values, lookup, top_per_group
from tesserae.streaming.runners import read_batches, write_batch

UNKNOWN = "Unknown"
PLACEHOLDERS = ("Unknown", "n/a")


def company_sectors(companies: DataFrame) -> DataFrame:
    """One row per distinct symbol: the greatest non-NULL sector and the number of listings."""
    return companies.groupBy("symbol").agg(F.max("sector").alias("sector"), F.count(F.lit(1)).alias("n_listings"))


COMPANY_SECTORS_SQL = """
SELECT symbol, max(sector) AS sector, count(*) AS n_listings FROM companies GROUP BY symbol
"""


def trades_with_sector(trades: DataFrame, companies: DataFrame, default: str = UNKNOWN) -> DataFrame:
    """Every trade row with its company sector (``default`` when unlisted); the row count never changes."""
    return lookup(trades, companies, on="symbol", value="sector", default=default)


TRADES_WITH_SECTOR_SQL = """
WITH dim AS (SELECT symbol, max(sector) AS sector FROM companies GROUP BY symbol)
SELECT t.*, coalesce(d.sector, 'Unknown') AS sector FROM trades t LEFT JOIN dim d ON t.symbol = d.symbol
"""


def _symbol_year(trades: DataFrame) -> DataFrame:
    """Per (symbol, year): 64-bit volume sum and row count, over rows with a year and a volume."""
    kept = trades.select("symbol", year_prefix(F.col("trade_date")).alias("year"), F.col("volume").cast("bigint").alias("volume"))
    kept = kept.where(F.col("year").isNotNull() & F.col("volume").isNotNull())
    return kept.groupBy("symbol", "year").agg(F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("n_rows"))


def symbol_year_volume(trades: DataFrame) -> DataFrame:
    """Total volume and number of rows per ticker symbol and year."""
    return _symbol_year(trades).select("symbol", "year", "volume", "n_rows")


SYMBOL_YEAR_VOLUME_SQL = """
SELECT symbol, substr(trade_date, 1, 4) AS year, sum(volume)::BIGINT AS volume, count(*) AS n_rows
FROM trades
WHERE regexp_full_match(substr(trade_date, 1, 4), '[0-9]{4}') AND volume IS NOT NULL
GROUP BY 1, 2
"""


def sector_year_volume(trades: DataFrame, companies: DataFrame) -> DataFrame:
    """Volume and trade rows per (year, sector), placeholder and unknown sectors included."""
    return _by_sector(_symbol_year(trades), companies)


def _by_sector(symbol_years: DataFrame, companies: DataFrame) -> DataFrame:
    per_symbol = lookup(symbol_years, companies, on="symbol", value="sector", default=UNKNOWN)
    return per_symbol.groupBy("year", "sector").agg(
        F.sum("volume").alias("volume"), F.sum("n_rows").alias("n_trades")
    )


SECTOR_YEAR_VOLUME_SQL = """
WITH dim AS (SELECT symbol, max(sector) AS sector FROM companies GROUP BY symbol)
SELECT substr(t.trade_date, 1, 4) AS year, coalesce(d.sector, 'Unknown') AS sector,
       sum(t.volume)::BIGINT AS volume, count(*) AS n_trades
FROM trades t LEFT JOIN dim d ON t.symbol = d.symbol
WHERE regexp_full_match(substr(t.trade_date, 1, 4), '[0-9]{4}') AND t.volume IS NOT NULL
GROUP BY 1, 2
"""


def _known_sector_volume(trades: DataFrame, companies: DataFrame, exclude: tuple[str, ...]) -> DataFrame:
    return exclude_values(sector_year_volume(trades, companies), "sector", exclude).where(F.col("sector").isNotNull())


def top_sectors_per_year_k(trades: DataFrame, companies: DataFrame, k: int = 3, exclude: tuple[str, ...] = PLACEHOLDERS) -> DataFrame:
    """The ``k`` known sectors with the largest volume in each year, ranked; ties go to the greater sector."""
    sums = _known_sector_volume(trades, companies, exclude)
    ranked = top_per_group(sums, "year", [F.col("volume").desc(), F.col("sector").desc()], k)
    return ranked.select("year", F.col("rank").cast("int"), "sector", "volume")


def top_sector_per_year(trades: DataFrame, companies: DataFrame, exclude: tuple[str, ...] = PLACEHOLDERS) -> DataFrame:
    """For each year, the known sector with the largest total volume (ties go to the greater sector)."""
    return top_sectors_per_year_k(trades, companies, 1, exclude).select("year", "sector", "volume")


_KNOWN_SECTOR_SUMS_SQL = """
WITH dim AS (SELECT symbol, max(sector) AS sector FROM companies GROUP BY symbol),
s AS (
  SELECT substr(t.trade_date, 1, 4) AS year, coalesce(d.sector, 'Unknown') AS sector, sum(t.volume)::BIGINT AS volume
  FROM trades t LEFT JOIN dim d ON t.symbol = d.symbol
  WHERE regexp_full_match(substr(t.trade_date, 1, 4), '[0-9]{4}') AND t.volume IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY volume DESC, sector DESC) AS rank
      FROM s WHERE sector NOT IN ('Unknown', 'n/a'))
"""

TOP_SECTOR_PER_YEAR_SQL = _KNOWN_SECTOR_SUMS_SQL + "SELECT year, sector, volume FROM r WHERE rank = 1"
TOP_SECTORS_PER_YEAR_K_SQL = _KNOWN_SECTOR_SUMS_SQL + "SELECT year, rank::INT AS rank, sector, volume FROM r WHERE rank <= 3"


def sector_share_per_year(trades: DataFrame, companies: DataFrame, exclude: tuple[str, ...] = PLACEHOLDERS) -> DataFrame:
    """Per year and known sector: traded volume and its share of the year's known-sector volume."""
    sums = _known_sector_volume(trades, companies, exclude)
    year_total = F.sum("volume").over(Window.partitionBy("year"))
    return sums.select("year", "sector", "volume", F.try_divide("volume", year_total).alias("share"))


SECTOR_SHARE_PER_YEAR_SQL = _KNOWN_SECTOR_SUMS_SQL + """
SELECT year, sector, volume, volume / sum(volume) OVER (PARTITION BY year) AS share FROM r
"""


def sector_yearly_returns(trades: DataFrame, companies: DataFrame, exclude: tuple[str, ...] = PLACEHOLDERS) -> DataFrame:
    """Per year and known sector: the mean return of its symbols, and their number.

    A symbol's return is its adjusted closing price on the year's last day that it has one for, over that
    on the first, minus 1. Several prices on one day count as the greatest; a symbol with one day has no return.
    """
    priced = trades.select("symbol", F.col("trade_date").alias("year"), to_iso_date(F.col("trade_date")).alias("day"), F.col("price_adj_close").alias("price"))
    priced = priced.where(F.col("day").isNotNull() & (F.col("price") > 0)).withColumn("year", year_prefix(F.col("year")))
    ends = priced.groupBy("symbol", "year").agg(
        F.min(F.struct("day", (-F.col("price")).alias("price"))).alias("first"), F.max(F.struct("day", "price")).alias("last"))
    returns = ends.where(F.col("first.day") < F.col("last.day")).select(
        "symbol", "year", (F.col("last.price") / -F.col("first.price") - 1).alias("return"))
    known = exclude_values(lookup(returns, companies, on="symbol", value="sector", default=UNKNOWN), "sector", exclude)
    return known.groupBy("year", "sector").agg(F.count(F.lit(1)).alias("n_symbols"), F.avg("return").alias("avg_return"))


SECTOR_YEARLY_RETURNS_SQL = """
WITH dim AS (SELECT symbol, max(sector) AS sector FROM companies GROUP BY symbol),
d AS (
  SELECT symbol, trade_date, max(price_adj_close) AS price FROM trades
  WHERE regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(trade_date, '%Y-%m-%d') IS NOT NULL AND price_adj_close > 0
  GROUP BY ALL),
r AS (
  SELECT symbol, substr(trade_date, 1, 4) AS year, arg_max(price, trade_date) / arg_min(price, trade_date) - 1 AS change
  FROM d GROUP BY ALL HAVING count(*) > 1)
SELECT year, sector, count(*) AS n_symbols, avg(change) AS avg_return
FROM r JOIN dim USING (symbol) WHERE sector NOT IN ('Unknown', 'n/a') GROUP BY year, sector
"""


def unmatched_trade_symbols(trades: DataFrame, companies: DataFrame) -> DataFrame:
    """Trade symbols missing from the company list, with their row count and 64-bit volume sum.

    Trades are aggregated per symbol before the anti-join, so the join sees one row per symbol.
    """
    per_symbol = trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("volume").cast("bigint")).alias("volume")
    )
    listed = companies.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    return per_symbol.join(listed, "symbol", "left_anti").select("symbol", "n_rows", "volume")


UNMATCHED_TRADE_SYMBOLS_SQL = """
SELECT symbol, count(*) AS n_rows, sum(volume)::BIGINT AS volume
FROM trades WHERE symbol NOT IN (SELECT symbol FROM companies WHERE symbol IS NOT NULL)
GROUP BY symbol
"""


def approx_median_volume_per_sector_year(
    trades: DataFrame, companies: DataFrame, exclude: tuple[str, ...] = PLACEHOLDERS, accuracy: int = 10000
) -> DataFrame:
    """Approximate median daily volume per known sector and year (rank error at most 1/accuracy of n).

    Each trade needs its sector here, so the lookup runs per trade; the dimension has one row per symbol.
    """
    rows = trades.select("symbol", year_prefix(F.col("trade_date")).alias("year"), F.col("volume").cast("bigint").alias("volume"))
    rows = rows.where(F.col("year").isNotNull() & F.col("volume").isNotNull())
    rows = exclude_values(lookup(rows, companies, on="symbol", value="sector", default=UNKNOWN), "sector", exclude)
    return rows.groupBy("year", "sector").agg(
        F.percentile_approx("volume", 0.5, accuracy).cast("bigint").alias("median_volume")
    )


def parse_trade_records(trades: DataFrame) -> Checked:
    """Typed trades with a real ``DATE`` and its year; rows with a bad date or NULL volume go to the quarantine."""
    date = to_iso_date(F.col("trade_date"))
    checked = split_checked(
        trades.withColumn("__date", date),
        [("bad trade_date", F.col("__date").isNotNull()), ("null volume", F.col("volume").isNotNull())],
    )
    valid = checked.valid.select(
        "exchange", "symbol", F.col("__date").alias("trade_date"), F.year("__date").alias("year"),
        "price_open", "price_high", "price_low", "price_close", "volume", "price_adj_close",
    )
    quarantine = checked.quarantine.drop("__date")
    return Checked(valid, quarantine)


PARSE_TRADE_RECORDS_SQL = """
SELECT exchange, symbol, try_strptime(trade_date, '%Y-%m-%d')::DATE AS trade_date,
       year(try_strptime(trade_date, '%Y-%m-%d'))::INT AS year,
       price_open, price_high, price_low, price_close, volume, price_adj_close
FROM trades
WHERE regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(trade_date, '%Y-%m-%d') IS NOT NULL AND volume IS NOT NULL
"""


def sector_month_end_values(trades: DataFrame, companies: DataFrame, exclude: tuple[str, ...] = PLACEHOLDERS) -> DataFrame:
    """What one share of every company in a known sector was worth at each month's end, by last known prices.

    A symbol keeps the greatest closing price of its latest day until a later one replaces it, up to the last
    month of any trade. Trades are first reduced to one price per symbol and month, so what is carried on to
    the months without trades has one row per symbol, never one per trade.
    """
    day, price = to_iso_date(F.col("trade_date")), F.col("price_close")
    priced = trades.select("symbol", day.alias("day"), price.alias("price")).where(
        F.col("day").isNotNull() & (price > 0) & (price < float("inf")))
    monthly = priced.groupBy("symbol", F.trunc("day", "month").alias("month")).agg(F.max(F.struct("day", "price"))["price"].alias("price"))
    last = monthly.select(F.max("month")).scalar()
    following = F.lead("month").over(Window.partitionBy("symbol").orderBy("month"))
    held = monthly.withColumn("until", F.coalesce(F.add_months(following, -1), last))
    known = exclude_values(lookup(held, companies, on="symbol", value="sector", default=UNKNOWN), "sector", exclude)
    months = known.select("sector", "price", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.groupBy("sector", F.last_day("month").alias("month_end")).agg(
        F.count(F.lit(1)).alias("n_symbols"), F.sum("price").alias("value"))


SECTOR_MONTH_END_VALUES_SQL = """
WITH dim AS (SELECT symbol, max(sector) AS sector FROM companies GROUP BY symbol HAVING max(sector) NOT IN ('Unknown', 'n/a')),
d AS (
  SELECT symbol, try_strptime(trade_date, '%Y-%m-%d')::DATE AS day, max(price_close) AS price FROM trades
  WHERE regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(trade_date, '%Y-%m-%d') IS NOT NULL
    AND price_close > 0 AND isfinite(price_close)
  GROUP BY ALL),
m AS (SELECT last_day(unnest(generate_series(date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH))::DATE) AS month_end FROM d)
SELECT q.sector, q.month_end, count(*) AS n_symbols, sum(d.price) AS value
FROM (SELECT * FROM dim, m) q ASOF JOIN d ON q.symbol = d.symbol AND q.month_end >= d.day GROUP BY ALL
"""

TRADE_SCHEMA = "symbol string, trade_date string, volume bigint"
ADDED_SCHEMA = "file string, changed timestamp, bytes bigint, symbol string, year string, volume bigint, n_rows bigint"
TOTALS_SCHEMA = "year string, sector string, volume bigint, n_trades bigint"


def update_sector_volumes(spark: SparkSession, folder: str, companies: DataFrame, store: str) -> bool:
    """Bring the stored volumes per year and sector up to date with the trade files in ``folder``; False if nothing changed.

    A trade file is a sub-folder of Parquet part files. Only files that are new or have changed since the last
    update are read; what a changed file brought before is replaced. ``store/added`` keeps what each file adds,
    summed per symbol and year, and ``store/totals`` the result. An update counts once its totals are written:
    one that stops before is done again from the start. Updates must not run at the same time.
    """
    write_batch(spark.createDataFrame([], TOTALS_SCHEMA), f"{store}/totals", 0)  # makes the tables, if there are none yet
    write_batch(spark.createDataFrame([], ADDED_SCHEMA), f"{store}/added", 0)
    done = read_batches(spark, f"{store}/totals", TOTALS_SCHEMA).agg(F.max("batch")).first()[0] or 0
    added = read_batches(spark, f"{store}/added", ADDED_SCHEMA)
    stored = added.where(F.col("batch") <= done)
    latest = stored.groupBy("file").agg(F.max(F.struct("batch", "changed", "bytes")).alias("last")).select("file", "last.*")

    name = F.element_at(F.split("path", "/"), -2)
    files = spark.read.format("binaryFile").load(f"{folder}/*").groupBy(name.alias("file")).agg(
        F.max("modificationTime").alias("changed"), F.sum("length").alias("bytes"))
    fresh = files.join(latest, ["file", "changed", "bytes"], "left_anti").cache()
    names = [r["file"] for r in fresh.select("file").collect()]
    if names:
        trades = spark.read.schema(TRADE_SCHEMA).parquet(*[f"{folder}/{n}" for n in names])
        year, volume = year_prefix(F.col("trade_date")), F.col("volume")
        sums = trades.where(year.isNotNull() & volume.isNotNull()).groupBy(
            F.element_at(F.split("_metadata.file_path", "/"), -2).alias("file"), "symbol", year.alias("year")).agg(
            F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("n_rows"))
        write_batch(fresh.join(sums, "file", "left"), f"{store}/added", done + 1)
        added = read_batches(spark, f"{store}/added", ADDED_SCHEMA)
        current = added.join(added.groupBy("file").agg(F.max("batch").alias("batch")), ["file", "batch"])
        write_batch(_by_sector(current.where("n_rows IS NOT NULL"), companies), f"{store}/totals", done + 1)
    fresh.unpersist()
    return bool(names)


def read_sector_volumes(spark: SparkSession, store: str) -> DataFrame:
    """The totals of the last finished :func:`update_sector_volumes`."""
    totals = read_batches(spark, f"{store}/totals", TOTALS_SCHEMA)
    return totals.where(F.col("batch") == totals.select(F.max("batch")).scalar()).drop("batch")
