"""One-hot encoders: of an integer index and of a string category indexed alphabetically.

Encoded values are dense ``array<double>`` columns whose last category is dropped, so the
width is the number of categories minus one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepflow.operators.relational import skew_split_join
from prepflow.workspace import materialize


def one_hot(index: Column, width: int) -> Column:
    """Dense one-hot array of ``width`` slots: 1.0 at ``index``, 0.0 elsewhere; NULL index gives NULL.
    An index equal to ``width`` (the dropped last category) is all zeros.  The
    expression has the same size for any number of categories."""
    if width < 1:
        return F.when(index.isNotNull(), F.array().cast("array<double>"))
    slots = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.when(i == index, 1.0).otherwise(0.0))
    return F.when(index.isNotNull(), slots)


def one_hot_index(df: DataFrame, col: str, out: str, size: int | None = None) -> DataFrame:
    """Encode a non-negative integer index, dropping the last category.

    ``size`` is the largest index of the domain (weekdays: 7, giving 7 slots with slot 0
    never set and 7 all zeros); without it the largest index seen is used, at the cost of
    one aggregate pass."""
    if size is None:
        top = df.agg(F.max(col)).first()[0]
        size = int(top) if top is not None else 0
    return df.withColumn(out, one_hot(F.col(col), size))


def category_index(df: DataFrame, col: str, index_col: str) -> tuple[DataFrame, int]:
    """Table ``(<col>, <index_col>)`` of the distinct non-NULL values sorted by code point,
    numbered from 0, and the number of categories.

    The values are range-partitioned and written once with their partition number, so
    every value of partition ``p`` sorts before every value of ``p + 1``.  A value's rank is
    its position within its partition plus the sizes of all earlier partitions; only those
    sizes (one number per partition) reach the driver.
    """
    cats = df.select(col).where(F.col(col).isNotNull()).distinct()
    parts = max(1, cats.sparkSession.sparkContext.defaultParallelism)
    ranged = materialize(
        cats.repartitionByRange(parts, F.col(col)).withColumn("_part", F.spark_partition_id()),
        "category_ranges",
    )
    sizes = sorted((r["_part"], r["count"]) for r in ranged.groupBy("_part").count().collect())
    offsets, total = [], 0
    for part, size in sizes:
        offsets.append((part, total))
        total += size
    starts = cats.sparkSession.createDataFrame(offsets, "_part int, _start bigint")
    within = F.row_number().over(Window.partitionBy("_part").orderBy(F.col(col))) - 1
    index = ranged.join(F.broadcast(starts), "_part").select(
        col, (F.col("_start") + within).cast("int").alias(index_col)
    )
    return index, total


def one_hot_category(df: DataFrame, col: str, index_out: str, vector_out: str) -> DataFrame:
    """Index a string column alphabetically and one-hot encode it, dropping the last category.

    The text is not trimmed or case-folded.  NULL gives NULL index and vector.  A category
    that holds much of the table is dealt over many tasks.
    """
    indexed, k = category_index(df, col, index_out)
    joined = skew_split_join(df, indexed, col, "left")
    return joined.withColumn(vector_out, one_hot(F.col(index_out), max(k - 1, 0)))
