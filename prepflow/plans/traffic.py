"""Traffic sensor preparation: raw headerless text to typed, de-duplicated, imputed, trimmed
readings, calendar and log features, scaled feature vectors and principal components.

The steps follow one order: type, de-duplicate, impute, trim.  Each statistic is a global
aggregate over the whole table (medians and trim bounds are mergeable quantile sketches),
so the only shuffle of the raw rows is the de-duplication, which pre-aggregates copies on
every task before exchanging them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.functions.features import (
    calendar_columns,
    interaction,
    log1p_feature,
    parse_decimal_number,
    parse_reading_time,
    parse_whole_number,
    rush_hour_flag,
)
from prepflow.operators.cleaning import (
    constant_columns,
    content_split,
    correlated_columns,
    impute_approx_median,
    trim_outliers,
)
from prepflow.operators.encoding import one_hot_category, one_hot_index
from prepflow.operators.relational import drop_duplicates, name_columns
from prepflow.operators.scaling import (
    fit_feature_stats,
    fit_standardized_components,
    minmax_columns,
    standard_columns,
    zscore,
)
from prepflow.operators.stats import (
    approx_quantiles,
    complete_rows,
    correlation_matrix,
    describe_columns,
    distinct_counts,
    exact_quantiles,
    mean_stddev,
)
from prepflow.sources.readers import read_csv_headerless, read_table, spread_small_input
from prepflow.sources.sinks import write_parquet
from prepflow.workspace import fresh_dir, materialize

logger = logging.getLogger(__name__)

# Names of the raw columns, by position (the short export has only the first three).
READING_COLUMNS = ["timestamp", "traffic_volume", "speed", "road_type"]
# The five derived features, in vector order.
DERIVED_FEATURES = [
    "log_traffic_volume", "log_speed", "hour", "rush_hour", "speed_rush_hour_interaction",
]
# Weekday numbers run 1 (Sunday) to 7 (Saturday); encoded with the last one dropped.
WEEKDAYS = 7
# Probabilities reported by the quantile profiles.
PROFILE_PROBS = (0.01, 0.5, 0.99)


def typed_readings(raw: DataFrame, short: bool = False) -> DataFrame:
    """Name the headerless text columns by position and cast them; bad text becomes NULL.

    Four columns are expected (three for the short export without road type); any other
    count is an error.
    """
    names = READING_COLUMNS[:3] if short else READING_COLUMNS
    named = name_columns(raw, names)
    typed = named.withColumns({
        "timestamp": parse_reading_time(F.col("timestamp")),
        "traffic_volume": parse_whole_number(F.col("traffic_volume"), "int"),
        "speed": parse_decimal_number(F.col("speed"), "float"),
    })
    # Emit the parsed line through a generator: Catalyst then never pushes a later filter
    # into the scan with the parsers inlined, so each line's text is parsed exactly once.
    return typed.select(F.inline(F.array(F.struct(*[F.col(c) for c in names]))))


def dedupe_readings(typed: DataFrame) -> DataFrame:
    """Each distinct typed reading once (NULL equals NULL, NaN equals NaN)."""
    return drop_duplicates(typed)


def impute_readings(deduped: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Fill missing volume and speed with an approximate median of each column."""
    return impute_approx_median(deduped, ["traffic_volume", "speed"], relative_error)


def trim_readings(imputed: DataFrame, relative_error: float = 1e-4) -> DataFrame:
    """Keep readings whose volume lies between its 1st and 99th percentiles, inclusive."""
    return trim_outliers(imputed, "traffic_volume", 0.01, 0.99, relative_error)


def with_calendar(df: DataFrame) -> DataFrame:
    """Add year, month, day_of_week (1 = Sunday), hour and the rush-hour flag."""
    cal = calendar_columns(F.col("timestamp"))
    return df.withColumns(cal).withColumn("rush_hour", rush_hour_flag(F.col("hour")))


def with_log_features(df: DataFrame) -> DataFrame:
    """Add log volume, log speed and the speed by rush-hour interaction (needs hour, rush_hour)."""
    return df.withColumns({
        "log_traffic_volume": log1p_feature(F.col("traffic_volume")),
        "log_speed": log1p_feature(F.col("speed")),
        "speed_rush_hour_interaction": interaction(F.col("speed"), F.col("rush_hour")),
    })


def feature_rows(log_features: DataFrame, features: list[str] = DERIVED_FEATURES) -> DataFrame:
    """Rows whose derived features are all present and not NaN."""
    return complete_rows(log_features, features)


def load_readings(spark: SparkSession, path: str, output: str, rejects: str) -> DataFrame:
    """Load headerless sensor files into a typed table at ``output`` and return it.

    Every line gives a row.  Lines that do not have four cells are ``rejected``, with NULL in the
    other columns; their text goes to the table ``rejects`` unchanged and their number to the log.
    """
    lines = read_csv_headerless(spark, path, len(READING_COLUMNS))
    cells = [F.when(F.col("malformed").isNull(), F.nullif(F.col(f"_c{i}"), F.lit(""))).alias(name) for i, name in enumerate(READING_COLUMNS)]
    typed = lines.select(*cells, "malformed").withColumns({
        "timestamp": parse_reading_time(F.col("timestamp")),
        "traffic_volume": parse_whole_number(F.col("traffic_volume"), "int"),
        "speed": parse_decimal_number(F.col("speed"), "float"),
        "rejected": F.col("malformed").isNotNull(),
    })
    write_parquet(typed, output)
    table = spark.read.parquet(output)
    write_parquet(table.where("rejected").select(F.col("malformed").alias("line")), rejects)
    logger.info("%d lines of %s were set aside in %s", spark.read.schema("line string").parquet(rejects).count(), path, rejects)
    return table.drop("malformed")


# ---------------------------------------------------------------------------------------
# Named queries over the traffic_readings table in a folder of Parquet tables.
# ---------------------------------------------------------------------------------------

def _typed(spark: SparkSession, folder: str) -> DataFrame:
    return typed_readings(spread_small_input(read_table(spark, folder, "traffic_readings")))


def _deduped(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_readings(_typed(spark, folder))


def _calendar(spark: SparkSession, folder: str) -> DataFrame:
    return with_calendar(_deduped(spark, folder))


def _log_features(spark: SparkSession, folder: str) -> DataFrame:
    return with_log_features(_calendar(spark, folder)).select(
        "timestamp", "traffic_volume", "speed", "road_type", "hour", "rush_hour",
        "log_traffic_volume", "log_speed", "speed_rush_hour_interaction",
    )


def traffic_typed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings: timestamp, integer volume, float speed, road type; bad text is NULL."""
    return _typed(spark, folder)


def traffic_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct typed readings."""
    return _deduped(spark, folder)


def _deduped_once(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicated readings written once, for queries that pass over them several times."""
    return materialize(_deduped(spark, folder))


def traffic_median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicated readings with missing volume and speed filled by approximate medians."""
    return impute_readings(_deduped_once(spark, folder))


def traffic_volume_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Imputed readings with volume between its 1st and 99th percentiles."""
    return trim_readings(impute_readings(_deduped_once(spark, folder)))


def traffic_calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicated readings with year, month, weekday, hour and rush-hour flag."""
    return _calendar(spark, folder)


def traffic_log_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar rows with log volume, log speed and the speed by rush-hour interaction."""
    return _log_features(spark, folder)


def road_profile(typed: DataFrame) -> DataFrame:
    """Readings and median volume and speed of each road type, weekday and hour.

    Road types are compared without case and outer spaces, and equal readings count once.  The
    medians are exact: each task counts the distinct volumes and speeds of a group, which are
    whole vehicles and tenths, so a busy road type sends counts and not its readings.
    """
    named = typed.withColumn("road_type", F.lower(F.trim("road_type")))
    rows = with_calendar(dedupe_readings(named)).where("timestamp IS NOT NULL AND road_type IS NOT NULL")
    speed = F.when(~F.isnan("speed"), F.col("speed").cast("double"))
    return rows.groupBy("road_type", "day_of_week", "hour").agg(
        F.count("*").alias("readings"), F.median("traffic_volume").alias("median_volume"), F.median(speed).alias("median_speed"),
    )


def traffic_road_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Typical volume and speed of each road type by weekday and hour."""
    return road_profile(_typed(spark, folder))


def traffic_constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Which calendar-feature columns hold a single value (or only NULLs)."""
    cal = _calendar(spark, folder)
    return constant_columns(cal, [
        "timestamp", "traffic_volume", "speed", "road_type",
        "year", "month", "day_of_week", "hour", "rush_hour",
    ])


def traffic_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of the five derived features."""
    return correlation_matrix(_kept_features(spark, folder), DERIVED_FEATURES)


def traffic_correlated_columns(spark: SparkSession, folder: str, threshold: float = 0.9) -> DataFrame:
    """Which derived features correlate above the threshold with an earlier feature."""
    rows = correlated_columns(_kept_features(spark, folder), DERIVED_FEATURES, threshold)
    return spark.createDataFrame(rows, "feature string, position int, dropped boolean")


def _kept_features(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(feature_rows(_log_features(spark, folder)))


def traffic_minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """The five derived features scaled to the unit range, one vector per reading."""
    kept = _kept_features(spark, folder)
    stats = fit_feature_stats(kept, DERIVED_FEATURES)
    return kept.select("timestamp", "traffic_volume", F.array(*minmax_columns(stats)).alias("features_scaled"))


def traffic_standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """The five derived features centred and divided by their sample standard deviation."""
    kept = _kept_features(spark, folder)
    stats = fit_feature_stats(kept, DERIVED_FEATURES)
    return kept.select(
        "timestamp", "traffic_volume", F.array(*standard_columns(stats)).alias("features_standardized")
    )


def traffic_scaler_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-feature n, min, max, mean and sample standard deviation behind both scalers."""
    return fit_feature_stats(_kept_features(spark, folder), DERIVED_FEATURES).to_frame(spark)


def _standardized_columns(spark: SparkSession, folder: str):
    kept = _kept_features(spark, folder)
    stats = fit_feature_stats(kept, DERIVED_FEATURES)
    names = [f"z_{c}" for c in DERIVED_FEATURES]
    z = kept.select(
        "timestamp", "traffic_volume",
        *[col.alias(n) for col, n in zip(standard_columns(stats), names)],
    )
    return kept, stats, z, names


def traffic_pca_projection(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Standardised derived features projected on their top ``k`` principal components."""
    kept, stats, z, names = _standardized_columns(spark, folder)
    pcs = fit_standardized_components(kept, stats, names)
    return z.select("timestamp", "traffic_volume", pcs.projection(k).alias("pca_features"))


def traffic_pca_components(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The top ``k`` principal components with eigenvalues and explained variance share."""
    kept, stats, _, _ = _standardized_columns(spark, folder)
    return fit_standardized_components(kept, stats).to_frame(spark, k)


def traffic_volume_mean_stddev(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and sample standard deviation of de-duplicated volume."""
    return mean_stddev(_deduped(spark, folder), "traffic_volume")


def traffic_volume_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Z-score of volume for every de-duplicated reading."""
    deduped = _deduped_once(spark, folder)
    s = mean_stddev(deduped, "traffic_volume").first()
    return deduped.select(
        "timestamp", "traffic_volume", zscore("traffic_volume", s["mean"], s["stddev"]).alias("zscore_traffic")
    )


def traffic_weekday_onehot(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday number one-hot encoded over 7 slots, Saturday (the last) dropped."""
    cal = _calendar(spark, folder)
    return one_hot_index(cal, "day_of_week", "day_of_week_encoded", size=WEEKDAYS).select(
        "timestamp", "day_of_week", "day_of_week_encoded"
    )


def traffic_road_type_onehot(spark: SparkSession, folder: str) -> DataFrame:
    """Road types indexed alphabetically and one-hot encoded, the last category dropped."""
    enc = one_hot_category(_deduped_once(spark, folder), "road_type", "road_type_index", "road_type_encoded")
    return enc.select("road_type", "road_type_index", "road_type_encoded")


def traffic_approx_quantiles(
    spark: SparkSession, folder: str, probs: tuple[float, ...] = PROFILE_PROBS, relative_error: float = 0.01
) -> DataFrame:
    """Approximate quantiles of de-duplicated volume and speed within a rank error."""
    return approx_quantiles(_deduped(spark, folder), ["traffic_volume", "speed"], probs, relative_error)


def traffic_exact_quantiles(
    spark: SparkSession, folder: str, probs: tuple[float, ...] = PROFILE_PROBS
) -> DataFrame:
    """Exact discrete quantiles of de-duplicated volume and speed."""
    return exact_quantiles(_deduped_once(spark, folder), ["traffic_volume", "speed"], probs)


def traffic_describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, mean, deviation and range of typed volume and speed (repeats included)."""
    return describe_columns(_typed(spark, folder), ["traffic_volume", "speed"])


def traffic_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct values of each typed column, NULL counted as a value."""
    return distinct_counts(_typed(spark, folder), READING_COLUMNS)


def split_train_validation(trimmed: DataFrame, share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` (``train`` or ``validation``) decided by a seeded hash of each row."""
    return content_split(trimmed, share, seed, ("train", "validation"))


def write_train_validation(split: DataFrame, path: str) -> dict[str, str]:
    """Write both parts in one pass, as ``<path>/split=train`` and ``<path>/split=validation``."""
    write_parquet(split, path, partition_by=["split"])
    return {"train": f"{path}/split=train", "validation": f"{path}/split=validation"}


def traffic_train_validation_split(
    spark: SparkSession, folder: str, share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Split trimmed readings into train and validation, write both parts, return them read back."""
    trimmed = trim_readings(impute_readings(_deduped_once(spark, folder)))
    out = fresh_dir(spark, "traffic_train_validation_split")
    write_train_validation(split_train_validation(trimmed, share, seed), out)
    return spark.read.parquet(out).select(
        "timestamp", "traffic_volume", "speed", "road_type", "split"
    )


# ---------------------------------------------------------------------------------------
# DuckDB SQL (over the input tables as views) stating what the queries return, for the tests.
# ---------------------------------------------------------------------------------------

# Typed readings: strict text patterns, anything else NULL.
TRAFFIC_TYPED_READINGS_SQL = r"""
SELECT
  CASE WHEN regexp_full_match(_c0, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
       THEN TRY_CAST(replace(_c0, 'T', ' ') AS TIMESTAMP) END AS timestamp,
  CASE WHEN regexp_full_match(trim(_c1), '[+-]?[0-9]+') THEN TRY_CAST(trim(_c1) AS INTEGER) END AS traffic_volume,
  CASE WHEN trim(_c2) = 'NaN' THEN CAST('NaN' AS FLOAT)
       WHEN regexp_full_match(trim(_c2), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(_c2) AS FLOAT) END AS speed,
  _c3 AS road_type
FROM traffic_readings
"""

# Distinct typed readings.
TRAFFIC_DEDUPE_SQL = f"SELECT DISTINCT * FROM ({TRAFFIC_TYPED_READINGS_SQL})"

# Calendar fields and the rush-hour flag of each distinct reading.
TRAFFIC_CALENDAR_FEATURES_SQL = f"""
SELECT timestamp, traffic_volume, speed, road_type,
       CAST(year(timestamp) AS INTEGER) AS year, CAST(month(timestamp) AS INTEGER) AS month,
       CAST(dayofweek(timestamp) + 1 AS INTEGER) AS day_of_week, CAST(hour(timestamp) AS INTEGER) AS hour,
       CASE WHEN hour(timestamp) BETWEEN 7 AND 10 OR hour(timestamp) BETWEEN 16 AND 19 THEN 1 ELSE 0 END AS rush_hour
FROM ({TRAFFIC_DEDUPE_SQL})
"""

# Typical volume and speed of each road type by weekday and hour.
TRAFFIC_ROAD_PROFILE_SQL = f"""
SELECT road_type, CAST(dayofweek(timestamp) + 1 AS INTEGER) AS day_of_week, CAST(hour(timestamp) AS INTEGER) AS hour,
       count(*) AS readings, median(CAST(traffic_volume AS DOUBLE)) AS median_volume,
       median(CAST(speed AS DOUBLE)) FILTER (WHERE NOT isnan(speed)) AS median_speed
FROM (SELECT DISTINCT timestamp, traffic_volume, speed, lower(trim(road_type, ' ')) AS road_type FROM ({TRAFFIC_TYPED_READINGS_SQL}))
WHERE timestamp IS NOT NULL AND road_type IS NOT NULL
GROUP BY ALL
"""

# Log features and the speed by rush-hour interaction.
TRAFFIC_LOG_FEATURES_SQL = f"""
SELECT timestamp, traffic_volume, speed, road_type, hour, rush_hour,
       CASE WHEN traffic_volume > -1 THEN ln(1 + CAST(traffic_volume AS DOUBLE)) END AS log_traffic_volume,
       CASE WHEN isnan(speed) THEN CAST('NaN' AS DOUBLE)
            WHEN speed > -1 THEN ln(1 + CAST(speed AS DOUBLE)) END AS log_speed,
       CAST(speed AS DOUBLE) * rush_hour AS speed_rush_hour_interaction
FROM ({TRAFFIC_CALENDAR_FEATURES_SQL})
"""

_FEATURES = DERIVED_FEATURES
_KEPT_SQL = (
    f"SELECT * FROM ({TRAFFIC_LOG_FEATURES_SQL}) WHERE "
    + " AND ".join(f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in _FEATURES)
)

# Which calendar-feature columns hold one value (or none).
TRAFFIC_CONSTANT_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, coalesce(min({c}) = max({c}), TRUE) AS is_constant FROM ({TRAFFIC_CALENDAR_FEATURES_SQL})"
    for c in ["timestamp", "traffic_volume", "speed", "road_type", "year", "month", "day_of_week", "hour", "rush_hour"]
)

# Typed profile of volume and speed, repeats included.
TRAFFIC_DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
       count(x) FILTER (WHERE NOT isnan(x)) AS count,
       count(*) FILTER (WHERE x IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(x)) AS nans,
       avg(x) FILTER (WHERE NOT isnan(x)) AS mean,
       stddev_samp(x) FILTER (WHERE NOT isnan(x)) AS stddev,
       min(x) FILTER (WHERE NOT isnan(x)) AS min,
       max(x) FILTER (WHERE NOT isnan(x)) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS x FROM ({TRAFFIC_TYPED_READINGS_SQL}))"""
    for c in ["traffic_volume", "speed"]
)

# Distinct values per typed column, NULL counted once.
TRAFFIC_DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) + CAST(count(*) FILTER (WHERE {c} IS NULL) > 0 AS BIGINT) AS distinct_count FROM ({TRAFFIC_TYPED_READINGS_SQL})"
    for c in READING_COLUMNS
)

# Exact discrete quantiles of distinct volume and speed.
TRAFFIC_EXACT_QUANTILES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {p} AS prob,
       (SELECT x FROM (SELECT x, row_number() OVER (ORDER BY x) AS k, count(*) OVER () AS n
                       FROM (SELECT CAST({c} AS DOUBLE) AS x FROM ({TRAFFIC_DEDUPE_SQL}) WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))))
        WHERE k = greatest(1, CAST(ceil({p} * n - 1e-9) AS BIGINT))) AS value"""
    for c in ["traffic_volume", "speed"] for p in PROFILE_PROBS
)

# Mean and sample standard deviation of distinct volume.
TRAFFIC_VOLUME_MEAN_STDDEV_SQL = f"""
SELECT count(traffic_volume) AS n, avg(traffic_volume) AS mean, stddev_samp(traffic_volume) AS stddev
FROM ({TRAFFIC_DEDUPE_SQL})
"""

# Z-score of every distinct reading's volume.
TRAFFIC_VOLUME_ZSCORE_SQL = f"""
SELECT d.timestamp, d.traffic_volume,
       CASE WHEN s.stddev IS NULL OR s.stddev = 0 THEN NULL ELSE (d.traffic_volume - s.mean) / s.stddev END AS zscore_traffic
FROM ({TRAFFIC_DEDUPE_SQL}) d CROSS JOIN ({TRAFFIC_VOLUME_MEAN_STDDEV_SQL}) s
"""

# Weekday one-hot over 7 slots, the last (Saturday) dropped.
TRAFFIC_WEEKDAY_ONEHOT_SQL = f"""
SELECT timestamp, day_of_week,
       CASE WHEN day_of_week IS NOT NULL THEN
         [{', '.join(f"CASE WHEN day_of_week = {i} THEN 1.0 ELSE 0.0 END" for i in range(7))}] END AS day_of_week_encoded
FROM ({TRAFFIC_CALENDAR_FEATURES_SQL})
"""

# Road types indexed by code point and one-hot encoded, the last dropped.
TRAFFIC_ROAD_TYPE_ONEHOT_SQL = f"""
WITH d AS ({TRAFFIC_DEDUPE_SQL}),
cats AS (SELECT road_type, CAST(row_number() OVER (ORDER BY road_type) - 1 AS INTEGER) AS idx
         FROM (SELECT DISTINCT road_type FROM d WHERE road_type IS NOT NULL)),
k AS (SELECT count(*) AS k FROM cats)
SELECT d.road_type, c.idx AS road_type_index,
       CASE WHEN c.idx IS NOT NULL THEN
         list_transform(range(k.k - 1), lambda i: CASE WHEN i = c.idx THEN 1.0 ELSE 0.0 END) END AS road_type_encoded
FROM d LEFT JOIN cats c ON d.road_type = c.road_type CROSS JOIN k
"""

_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS feature, {i + 1} AS position, count(*) AS n,
       min(CAST({c} AS DOUBLE)) AS min, max(CAST({c} AS DOUBLE)) AS max,
       avg(CAST({c} AS DOUBLE)) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS stddev FROM ({_KEPT_SQL})"""
    for i, c in enumerate(_FEATURES)
)

# Per-feature statistics behind both scalers.
TRAFFIC_SCALER_STATISTICS_SQL = _STATS_SQL


def _scaled_list(kind: str) -> str:
    parts = []
    for i, c in enumerate(_FEATURES):
        s = f"s{i}"
        if kind == "minmax":
            parts.append(f"CASE WHEN {s}.max = {s}.min THEN 0.5 ELSE (CAST(k.{c} AS DOUBLE) - {s}.min) / ({s}.max - {s}.min) END")
        else:
            parts.append(f"CASE WHEN {s}.stddev IS NULL OR {s}.stddev = 0 THEN 0.0 ELSE (CAST(k.{c} AS DOUBLE) - {s}.mean) / {s}.stddev END")
    joins = " ".join(f"CROSS JOIN (SELECT * FROM st WHERE position = {i + 1}) s{i}" for i in range(len(_FEATURES)))
    return f"[{', '.join(parts)}]", joins


_MINMAX_LIST, _STAT_JOINS = _scaled_list("minmax")
_STANDARD_LIST, _ = _scaled_list("standard")

# The five derived features scaled to the unit range.
TRAFFIC_MINMAX_SCALE_SQL = f"""
WITH st AS ({_STATS_SQL})
SELECT k.timestamp, k.traffic_volume, {_MINMAX_LIST} AS features_scaled
FROM ({_KEPT_SQL}) k {_STAT_JOINS}
"""

# The five derived features centred and divided by their sample standard deviation.
TRAFFIC_STANDARD_SCALE_SQL = f"""
WITH st AS ({_STATS_SQL})
SELECT k.timestamp, k.traffic_volume, {_STANDARD_LIST} AS features_standardized
FROM ({_KEPT_SQL}) k {_STAT_JOINS}
"""

# Pearson correlation of every ordered pair of the five derived features.
TRAFFIC_CORRELATION_MATRIX_SQL = f"""
WITH kept AS (SELECT row_number() OVER () AS rid, {', '.join(f"CAST({c} AS DOUBLE) AS {c}" for c in _FEATURES)} FROM ({_KEPT_SQL})),
long AS (UNPIVOT kept ON {', '.join(_FEATURES)} INTO NAME col VALUE v)
SELECT a.col AS col_a, b.col AS col_b,
       CASE WHEN stddev_samp(a.v) > 0 AND stddev_samp(b.v) > 0
            THEN CASE WHEN a.col = b.col THEN 1.0 ELSE corr(a.v, b.v) END END AS corr
FROM long a JOIN long b USING (rid)
GROUP BY a.col, b.col
"""

# Features dropped for correlating above 0.9 with an earlier feature.
TRAFFIC_CORRELATED_COLUMNS_SQL = f"""
WITH m AS ({TRAFFIC_CORRELATION_MATRIX_SQL}),
pos AS (SELECT * FROM (VALUES {', '.join(f"('{c}', {i + 1})" for i, c in enumerate(_FEATURES))}) AS t(feature, position))
SELECT p.feature, CAST(p.position AS INTEGER) AS position,
       coalesce((SELECT bool_or(abs(m.corr) > 0.9) FROM m JOIN pos q ON m.col_a = q.feature
                 WHERE m.col_b = p.feature AND q.position < p.position), FALSE) AS dropped
FROM pos p
"""
