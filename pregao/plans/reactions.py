"""Price moves after news: what a symbol named in a headline cost before it came out and one trading hour later.

Headlines are taken apart into words and matched with the stored codes by a join on
words, so titles never meet every symbol.  Times are turned into bar positions: how
many of the symbol's bars lie before them.  Bars are counted per symbol and day, so
neither a busy symbol nor its whole history lands in one task, and the wanted bars are
then found by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao.functions.numeric import pct_change
from pregao.plans.common import bar_prices, materialize
from pregao.plans.news import news_items
from pregao.sources.tables import read_symbols

BARS_AFTER = 12  # one trading hour
_WORD = r"[\p{L}\p{Nd}]+"
_MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
_DATE = r"^[A-Za-z]{3}, (\d{2}) ([A-Z][a-z]{2}) (\d{4}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d) GMT$"


def published_at(pub_date: Column) -> Column:
    """São Paulo wall-clock time of a date like ``Mon, 05 Jan 2026 13:00:00 GMT``; null for other forms and impossible dates."""
    day, month, year, hour, minute, second = (F.regexp_extract(pub_date, _DATE, i) for i in range(1, 7))
    number = F.array_position(F.array(*[F.lit(m) for m in _MONTHS]), month)
    parts = [year.try_cast("int"), number.cast("int"), day.try_cast("int"), hour.try_cast("int"), minute.try_cast("int"), second.try_cast("decimal(8,6)")]
    return F.try_make_timestamp_ntz(*parts) - F.expr("INTERVAL 3 HOURS")


def named_symbols(titles: DataFrame, symbols: DataFrame) -> DataFrame:
    """``titles`` with each symbol whose code they contain, with no letter or digit directly beside it.

    The code is the symbol without a final ``.SA``.
    """
    code = F.regexp_replace("symbol", r"\.SA$", "")
    codes = symbols.select("symbol_id", "symbol", code.alias("code"), F.regexp_extract(code, _WORD, 0).alias("word")).where("code != ''")
    # A word of a code is a whole word of the title too, since nothing may stand beside the code.
    words = F.array_distinct(F.concat(F.regexp_extract_all("title", F.lit(f"({_WORD})")), F.array(F.lit(""))))
    whole = F.concat(F.lit(r"(?<![\p{L}\p{Nd}])\Q"), F.col("code"), F.lit(r"\E(?![\p{L}\p{Nd}])"))
    found = titles.withColumn("word", F.explode(words)).join(codes, "word")
    return found.where(F.regexp_like("title", whole)).drop("word", "code")


def bars_up_to(probes: DataFrame, bars: DataFrame) -> DataFrame:
    """``probes`` (``symbol_id, ts, strict, ...``) with ``n``, how many of the symbol's bars lie at or before ``ts``; before it if ``strict``."""
    marks = bars.select("symbol_id", "ts", F.lit(1).alias("bar")).unionByName(
        probes.withColumn("bar", F.lit(0)), allowMissingColumns=True).withColumn("day", F.to_date("ts"))
    days = marks.groupBy("symbol_id", "day").agg(F.sum("bar").alias("n"))
    earlier = Window.partitionBy("symbol_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select("symbol_id", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    # At the same time a strict probe stands before the bar, any other after it.
    turn = F.when(F.col("bar") == 1, 1).when(F.col("strict"), 0).otherwise(2)
    so_far = Window.partitionBy("symbol_id", "day").orderBy("ts", turn).rowsBetween(Window.unboundedPreceding, 0)
    counted = marks.withColumn("n", F.sum("bar").over(so_far))
    return counted.join(offsets, ["symbol_id", "day"]).withColumn("n", F.col("n") + F.col("offset")).drop("offset", "day")


def news_price_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``symbol, title, published, before_close, after_close, pct_change`` for every headline that names a stored symbol.

    ``before_close`` is the last bar that had ended when the news came out, ``after_close``
    the twelfth bar from then on; each is null without such a bar.
    """
    items = news_items(spark, data_dir).select("title", published_at(F.col("pub_date")).alias("published"))
    named = named_symbols(items.where("published IS NOT NULL").distinct(), read_symbols(spark, data_dir))
    named = materialize(named.distinct())
    times = F.array(
        F.struct((F.col("published") - F.expr("INTERVAL 5 MINUTES")).alias("ts"), F.lit(False).alias("strict")),
        F.struct(F.col("published").alias("ts"), F.lit(True).alias("strict")),
    )
    probes = named.select("symbol_id", "title", "published", F.explode(times).alias("at")).select("*", "at.*").drop("at")
    bars = bar_prices(spark, data_dir).join(named.select("symbol_id").distinct(), "symbol_id", "left_semi")
    counted = materialize(bars_up_to(probes, bars))
    positions = counted.where("bar = 1").join(bars, ["symbol_id", "ts"]).select("symbol_id", "n", "close")
    wanted = counted.where("bar = 0").withColumn("n", F.col("n") + F.when(F.col("strict"), BARS_AFTER).otherwise(0))
    closes = wanted.join(positions, ["symbol_id", "n"], "left").groupBy("symbol_id", "title", "published").agg(
        F.max(F.when(~F.col("strict"), F.col("close"))).alias("before_close"), F.max(F.when(F.col("strict"), F.col("close"))).alias("after_close"))
    return closes.join(named, ["symbol_id", "title", "published"]).select(
        "symbol", "title", "published", "before_close", "after_close", pct_change(F.col("before_close"), F.col("after_close")).alias("pct_change"))


# Checked against items that are already parsed: DuckDB has no XML reader.
NEWS_PRICE_REACTIONS_SQL = r"""
WITH i AS (
  SELECT DISTINCT title, try_strptime(substr(pub_date, 6), '%d %b %Y %H:%M:%S GMT') - INTERVAL 3 HOUR AS published
  FROM news_items WHERE regexp_full_match(pub_date, '[A-Za-z]{3}, [0-9]{2} [A-Z][a-z]{2} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} GMT')),
n AS (
  SELECT i.*, symbol, symbol_id FROM i, (SELECT *, regexp_replace(symbol, '\.SA$', '') AS code FROM symbols)
  WHERE published IS NOT NULL AND code <> ''
    AND regexp_matches(' ' || title || ' ', '[^\p{L}\p{Nd}]' || regexp_escape(code) || '[^\p{L}\p{Nd}]')),
r AS (
  SELECT symbol, title, published,
    (SELECT arg_max(close, ts) FROM bars b WHERE b.symbol_id = n.symbol_id AND ts <= published - INTERVAL 5 MINUTE) AS before_close,
    (SELECT list(close ORDER BY ts)[12] FROM bars b WHERE b.symbol_id = n.symbol_id AND ts >= published) AS after_close
  FROM n)
SELECT *, CASE WHEN before_close <> 0 THEN
  round_even((CAST(after_close AS DOUBLE) / CAST(before_close AS DOUBLE) - 1.0) * 100.0 * 100.0, 0) / 100.0 + 0.0 END AS pct_change
FROM r"""
