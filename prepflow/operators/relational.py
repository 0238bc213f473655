"""Relational operators: naming, casting, selecting, de-duplicating, joining and JSON rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def name_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name columns by position; the number of names must equal the number of columns."""
    if len(names) != len(df.columns):
        raise ValueError(
            f"expected {len(names)} columns ({', '.join(names)}), found {len(df.columns)}"
        )
    return df.toDF(*names)


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast columns in place.  Unparseable values become NULL unless ``strict`` is set,
    in which case they raise (Spark's ANSI cast)."""
    return df.withColumns(
        {c: (F.col(c).cast(t) if strict else F.col(c).try_cast(t)) for c, t in types.items()}
    )


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the given columns, in the given order."""
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop columns; unknown or repeated names are ignored."""
    return df.drop(*dict.fromkeys(cols))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Whole-row distinct.  NULL equals NULL and NaN equals NaN.

    Spark de-duplicates with a partial aggregate on each task before the shuffle, so a
    group of copies that holds a large share of the table sends one row per task.
    """
    return df.dropDuplicates()


def rows_to_json(df: DataFrame, cols: Sequence[str], out: str = "value") -> DataFrame:
    """One JSON object per row, keys in column order, NULL fields left out."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in cols])).alias(out))


def not_nan(c: Column) -> Column:
    """The column with NaN turned into NULL (non-floating columns are unchanged)."""
    return F.when(~F.isnan(c), c)


# Parts into which the rows of a hot key are dealt.
HOT_PARTS = 64


def hot_keys(
    df: DataFrame, key: str, share: float = 0.01, sample_rows: int = 200_000, seed: int = 42
) -> list:
    """Keys that hold at least ``share`` of the rows, estimated from a seeded sample.

    At most ``1 / share`` keys qualify, so the list stays small however large the table.
    Only the key column is read.
    """
    keys = df.select(key).where(F.col(key).isNotNull())
    n = keys.count()
    if n == 0:
        return []
    fraction = min(1.0, sample_rows / n)
    sampled = keys.sample(fraction=fraction, seed=seed) if fraction < 1.0 else keys
    threshold = max(2.0, share * n * fraction)
    counts = sampled.groupBy(key).count().where(F.col("count") >= threshold)
    return [r[0] for r in counts.collect()]


def skew_split_join(
    big: DataFrame, dim: DataFrame, key: str, how: str = "inner", share: float = 0.01
) -> DataFrame:
    """Equi-join ``big`` to ``dim`` on ``key`` with the hot keys of ``big`` dealt over many tasks.

    Rows of ``big`` whose key is hot (see :func:`hot_keys`) are dealt into :data:`HOT_PARTS`
    parts by a hash of the row, and the rows of ``dim`` with that key are repeated for each
    part.  A key that holds a third of ``big`` therefore never lands in one task, whatever
    the size of ``dim``.  ``how`` is ``"inner"``, ``"left"`` or ``"left_anti"``; NULL keys
    behave as in a plain join.
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    hot = hot_keys(big, key, share)
    if not hot:
        return big.join(dim, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    part = F.when(is_hot, F.pmod(F.xxhash64(*big.columns), F.lit(HOT_PARTS)).cast("int")).otherwise(0)
    parts = F.when(is_hot, F.sequence(F.lit(0), F.lit(HOT_PARTS - 1))).otherwise(F.array(F.lit(0)))
    dealt, repeated = big.withColumn("_part", part), dim.withColumn("_part", F.explode(parts))
    return dealt.join(repeated, [key, "_part"], how).drop("_part")
