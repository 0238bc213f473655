"""Cleaning operators: median imputation, outlier trimming, constant and correlated column
pruning, and reproducible train/test splits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from prepflow.operators.stats import (
    approx_quantile_values,
    correlation_values,
    exact_median_values,
)


def fill_missing(df: DataFrame, fills: Mapping[str, float | None]) -> DataFrame:
    """Replace NULL and NaN cells with the given value per column, keeping each column's type.

    A fractional fill in an integer column is truncated toward zero.  Columns whose fill
    is ``None`` (no observed value) are left unchanged.
    """
    updates = {}
    for c, value in fills.items():
        if value is None:
            continue
        dtype = df.schema[c].dataType
        missing = F.col(c).isNull()
        if isinstance(dtype, (DoubleType, FloatType)):
            missing = missing | F.isnan(F.col(c))
        updates[c] = F.when(missing, F.lit(value).cast(dtype)).otherwise(F.col(c))
    return df.withColumns(updates) if updates else df


def impute_approx_median(
    df: DataFrame, cols: Sequence[str], relative_error: float = 0.01
) -> DataFrame:
    """Fill NULL and NaN with an approximate median (an observed value within the rank error)."""
    medians = approx_quantile_values(df, cols, [0.5], relative_error)
    return fill_missing(df, {c: medians[c][0] for c in cols})


def impute_exact_median(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Fill NULL and NaN with each column's exact (interpolated) median."""
    cols = list(cols or [f.name for f in df.schema.fields if f.dataType.typeName() in (
        "integer", "long", "short", "byte", "float", "double", "decimal")])
    return fill_missing(df, exact_median_values(df, cols))


def quantile_bounds(
    df: DataFrame, col: str, lower: float = 0.01, upper: float = 0.99, relative_error: float = 1e-4
) -> tuple[float | None, float | None]:
    """The ``lower`` and ``upper`` quantiles of a column (exact when ``relative_error`` is 0)."""
    lo, hi = approx_quantile_values(df, [col], [lower, upper], relative_error)[col]
    return lo, hi


def trim_outliers(
    df: DataFrame, col: str, lower: float = 0.01, upper: float = 0.99, relative_error: float = 1e-4
) -> DataFrame:
    """Keep rows whose value lies between the two quantiles, both ends inclusive; NULL rows go."""
    lo, hi = quantile_bounds(df, col, lower, upper, relative_error)
    if lo is None:
        return df.where(F.lit(False))
    return df.where(F.col(col).between(F.lit(lo), F.lit(hi)))


def constant_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Table ``(column_name, is_constant)``: true when all non-NULL values are equal (NaN is a
    value) or when there is no non-NULL value.  One aggregate of minima and maxima."""
    cols = list(cols or df.columns)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.coalesce(F.min(c) == F.max(c), F.lit(True)).alias("is_constant"),
        )
        for c in cols
    ]
    return df.agg(F.array(*entries).alias("c")).select(F.inline("c"))


def drop_constant_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop the columns :func:`constant_columns` marks constant."""
    flags = constant_columns(df, cols).collect()
    return df.drop(*[r["column_name"] for r in flags if r["is_constant"]])


def correlated_columns(
    df: DataFrame, cols: Sequence[str], threshold: float = 0.9
) -> list[tuple[str, int, bool]]:
    """``(feature, position, dropped)`` per feature: feature ``j`` is dropped when some
    earlier feature ``i`` has ``|r(i, j)| > threshold``, whether or not ``i`` is dropped.
    An undefined correlation never causes a drop."""
    cols = list(cols)
    r = correlation_values(df, cols)
    out = []
    for j, c in enumerate(cols):
        dropped = any(r[i][j] is not None and abs(r[i][j]) > threshold for i in range(j))
        out.append((c, j + 1, dropped))
    return out


def drop_correlated_columns(df: DataFrame, cols: Sequence[str], threshold: float = 0.9) -> DataFrame:
    """Drop the features :func:`correlated_columns` marks."""
    return df.drop(*[c for c, _, dropped in correlated_columns(df, cols, threshold) if dropped])


def hash_bucket(key: str, seed: int = 42, buckets: int = 100):
    """Bucket of a key: first 8 hex digits of MD5(``'<seed>:<key>'``) as an integer, modulo ``buckets``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def keyed_split(
    df: DataFrame,
    key: str,
    weights: tuple[float, float] = (0.8, 0.2),
    seed: int = 42,
    names: tuple[str, str] = ("train", "test"),
) -> DataFrame:
    """Add ``bucket`` and ``split``: rows go to the second part when their key's bucket is at
    or above ``100 * weights[0] / sum(weights)``.  The same key always lands in the same part,
    on any cluster and any partitioning."""
    cut = round(Fraction(str(weights[0])) / (Fraction(str(weights[0])) + Fraction(str(weights[1]))) * 100)
    bucket = hash_bucket(key, seed)
    return df.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") >= cut, F.lit(names[1])).otherwise(F.lit(names[0]))
    )


def content_split(
    df: DataFrame,
    share: float = 0.2,
    seed: int = 42,
    names: tuple[str, str] = ("train", "validation"),
) -> DataFrame:
    """Add ``split``: a row goes to the second part with probability ``share``, decided by a
    seeded 64-bit hash of the row's values, so a retried task or a different layout assigns
    every row the same way."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    u = F.pmod(h, F.lit(1_000_000))
    return df.withColumn(
        "split", F.when(u < int(round(share * 1_000_000)), F.lit(names[1])).otherwise(F.lit(names[0]))
    )


def split_train_test(
    df: DataFrame,
    weights: tuple[float, float] = (0.8, 0.2),
    seed: int = 42,
    key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Seeded, unstratified split into two parts whose sizes follow ``weights`` approximately.

    With ``key`` a row's part is the hash bucket of its key (:func:`keyed_split`), so copies
    of a key share a part; without it the part is a seeded hash of the row's values
    (:func:`content_split`).  Either way the split repeats exactly on any cluster, unlike a
    sampler whose outcome depends on partitioning.
    """
    if key is not None:
        tagged = keyed_split(df, key, weights, seed).drop("bucket")
        first, second = "train", "test"
    else:
        share = weights[1] / (weights[0] + weights[1])
        tagged = content_split(df, share, seed, ("train", "test"))
        first, second = "train", "test"
    return (
        tagged.where(F.col("split") == first).drop("split"),
        tagged.where(F.col("split") == second).drop("split"),
    )
