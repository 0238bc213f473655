"""Quantiles and correlations of traffic readings over any span of days, from stored daily summaries.

Each day is summarised once into one small row: mergeable quantile sketches, or counts, means and
centred products.  A span is answered by merging the rows of its days, so the readings are never
read again, however many spans are asked for.  Summarising a day again replaces its row.
"""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepflow.plans.traffic import (
    DERIVED_FEATURES,
    PROFILE_PROBS,
    TRAFFIC_LOG_FEATURES_SQL,
    dedupe_readings,
    feature_rows,
    typed_readings,
    with_calendar,
    with_log_features,
)
from prepflow.sources.readers import read_table, spread_small_input
from prepflow.workspace import fresh_dir

QUANTILE_COLUMNS = ["traffic_volume", "speed"]
_PAIRS = list(combinations_with_replacement(DERIVED_FEATURES, 2))

#: Sketch size times rank error.  A sketch of size k errs by about 2.3 / k at 99% confidence.
_SKETCH_MARGIN = 10

Spans = Sequence[tuple[datetime.date, datetime.date]]


def store_days(summaries: DataFrame, path: str) -> None:
    """Write one row per ``day``, replacing the rows of these days and no others."""
    writer = summaries.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(path)


def months_and_whole(days: DataFrame) -> DataFrame:
    """Each calendar month with a stored day, and the span from the first day to the last."""
    months = days.select(F.trunc("day", "month").alias("first_day"), F.last_day("day").alias("last_day"))
    whole = days.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day")).where("first_day IS NOT NULL")
    return months.union(whole).distinct()


def _by_span(days: DataFrame, spans: Spans | None) -> DataFrame:
    """The stored rows of each span's days, with the span's ``first_day`` and ``last_day``."""
    spark = days.sparkSession
    asked = months_and_whole(days) if spans is None else spark.createDataFrame(list(spans), "first_day date, last_day date").distinct()
    listed = asked.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return listed.join(days, "day", "left" if spans is not None else "inner")


def quantile_summaries(readings: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per day, the number of values and a quantile sketch of volume and speed (NULL and NaN left out)."""
    size = min(65535, max(8, math.ceil(_SKETCH_MARGIN / relative_error)))
    known = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in QUANTILE_COLUMNS}
    sketches = [F.kll_sketch_agg_double(v, size).alias(f"{c}_sketch") for c, v in known.items()]
    counts = [F.count(v).alias(f"{c}_n") for c, v in known.items()]
    return readings.where("timestamp IS NOT NULL").groupBy(F.to_date("timestamp").alias("day")).agg(*counts, *sketches)


def period_quantiles(days: DataFrame, probs: Sequence[float] = PROFILE_PROBS, spans: Spans | None = None) -> DataFrame:
    """Approximate quantiles of each span from daily sketches; by default of all months and of the whole time.

    One row per span, column and probability, with the exact number ``n`` of values; ``value`` is one
    of them, NULL when there are none.
    """
    merged = [F.coalesce(F.sum(f"{c}_n"), F.lit(0)).alias(f"{c}_n") for c in QUANTILE_COLUMNS]
    merged += [F.kll_merge_agg_double(F.when(F.col(f"{c}_n") > 0, F.col(f"{c}_sketch"))).alias(f"{c}_sketch") for c in QUANTILE_COLUMNS]
    totals = _by_span(days, spans).groupBy("first_day", "last_day").agg(*merged)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"), F.lit(float(p)).alias("prob"), F.col(f"{c}_n").alias("n"),
            F.when(F.col(f"{c}_n") > 0, F.kll_sketch_get_quantile_double(f"{c}_sketch", F.lit(float(p)))).alias("value"),
        )
        for c in QUANTILE_COLUMNS for p in probs
    ]
    return totals.select("first_day", "last_day", F.inline(F.array(*rows)))


def comoment_summaries(features: DataFrame) -> DataFrame:
    """Per day, the number of rows and each feature's mean, extremes and centred products with the others."""
    stats = [f(c).alias(f"{n}_{c}") for c in DERIVED_FEATURES for n, f in (("mean", F.avg), ("min", F.min), ("max", F.max))]
    products = [(F.covar_pop(a, b) * F.count("*")).alias(f"{a}:{b}") for a, b in _PAIRS]
    return features.groupBy(F.to_date("timestamp").alias("day")).agg(F.count("*").alias("n"), *stats, *products)


def period_correlations(days: DataFrame, spans: Spans | None = None) -> DataFrame:
    """Pearson correlations of each span from daily summaries; by default of all months and of the whole time.

    One row per span and ordered pair of features; ``corr`` is NULL where one of them is constant.
    """
    span = Window.partitionBy("first_day", "last_day")
    rows = _by_span(days, spans)
    off = {c: F.col(f"mean_{c}") - F.sum(F.col("n") * F.col(f"mean_{c}")).over(span) / F.sum("n").over(span) for c in DERIVED_FEATURES}
    rows = rows.withColumns({f"off_{c}": v for c, v in off.items()})
    moments = [F.sum(F.col(f"`{a}:{b}`") + F.col("n") * F.col(f"off_{a}") * F.col(f"off_{b}")).alias(f"{a}:{b}") for a, b in _PAIRS]
    varies = [(F.max(f"max_{c}") > F.min(f"min_{c}")).alias(f"varies_{c}") for c in DERIVED_FEATURES]
    totals = rows.groupBy("first_day", "last_day").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), *moments, *varies)

    def corr(a: str, b: str):
        moment = lambda x, y: F.col(f"`{x}:{y}`" if (x, y) in _PAIRS else f"`{y}:{x}`")
        value = F.lit(1.0) if a == b else moment(a, b) / F.sqrt(moment(a, a) * moment(b, b))
        return F.when(F.col(f"varies_{a}") & F.col(f"varies_{b}"), value)

    pairs = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), "n", corr(a, b).alias("corr")) for a in DERIVED_FEATURES for b in DERIVED_FEATURES]
    return totals.select("first_day", "last_day", F.inline(F.array(*pairs)))


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_readings(typed_readings(spread_small_input(read_table(spark, folder, "traffic_readings"))))


def traffic_period_quantiles(spark: SparkSession, folder: str, relative_error: float = 0.01) -> DataFrame:
    """Summarise all days, then answer quantiles of each month and of the whole time from the summaries."""
    store = fresh_dir(spark, "traffic_period_quantiles")
    store_days(quantile_summaries(_readings(spark, folder), relative_error), store)
    return period_quantiles(spark.read.parquet(store))


def traffic_period_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise all days, then answer correlations of each month and of the whole time from the summaries."""
    store = fresh_dir(spark, "traffic_period_correlations")
    store_days(comoment_summaries(feature_rows(with_log_features(with_calendar(_readings(spark, folder))))), store)
    return period_correlations(spark.read.parquet(store))


# DuckDB SQL over the input tables: correlations of each month and of the whole time, from the rows.
TRAFFIC_PERIOD_CORRELATIONS_SQL = f"""
WITH kept AS (
  SELECT row_number() OVER () AS rid, CAST(timestamp AS DATE) AS day, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in DERIVED_FEATURES)}
  FROM ({TRAFFIC_LOG_FEATURES_SQL}) WHERE {' AND '.join(f'{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))' for c in DERIVED_FEATURES)}),
spans AS (SELECT CAST(date_trunc('month', day) AS DATE) AS first_day, last_day(day) AS last_day FROM kept
          UNION SELECT min(day), max(day) FROM kept HAVING min(day) IS NOT NULL),
long AS (UNPIVOT kept ON {', '.join(DERIVED_FEATURES)} INTO NAME col VALUE v)
SELECT first_day, last_day, a.col AS col_a, b.col AS col_b, count(*) AS n,
       CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN CASE WHEN a.col = b.col THEN 1.0 ELSE corr(a.v, b.v) END END AS corr
FROM long a JOIN long b USING (rid, day) JOIN spans ON a.day BETWEEN first_day AND last_day
GROUP BY first_day, last_day, a.col, b.col
"""
