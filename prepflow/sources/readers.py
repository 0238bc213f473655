"""Readers for the inputs the jobs receive.

All readers are lazy: they return a DataFrame whose scan Catalyst can prune (columns) and
filter (pushed predicates) once the rest of the plan is known.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prepflow.workspace import table_path


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_if_there(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet folder that jobs add to; empty while nothing has been written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def stream_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet table ``name`` in ``folder``, a file or a folder of part files.

    Further files or folders called ``<name>*.parquet`` belong to it too.  What is added later
    arrives in later micro-batches, oldest first.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(table_path(folder, f"{name}*"))


def _csv_cells(spark: SparkSession, files: str | list[str], count: int, header: bool, line: str, **options) -> DataFrame:
    """Cells ``_c0``, ``_c1``, ... of CSV files as text, and in ``line`` each record with another number of cells."""
    schema = ", ".join([*(f"_c{i} string" for i in range(count)), f"`{line}` string"])
    reader = spark.read.schema(schema).options(header=header, escape='"', columnNameOfCorruptRecord=line, **options)
    return reader.csv(files)


def read_csv_named(spark: SparkSession, path: str, names: Sequence[str], line: str = "malformed") -> DataFrame:
    """Read the columns ``names`` of CSV files that start with a header, as text.

    Each file's own header says where its columns are, so files may order them differently, have
    more, or lack some (NULL).  A record with more or fewer cells than its header keeps those it
    has, and ``line`` holds its text; it is NULL for all others.  Files with the same header are
    read together.
    """
    lines = spark.read.text(path).where("_metadata.file_block_start = 0 AND trim(value) <> ''")
    lines = lines.select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("at"))
    headers = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    parts = []
    for row in headers.groupBy("header").agg(F.collect_list("file").alias("files")).collect():
        cells = [cell.strip() for cell in next(csv.reader([row.header.removeprefix("\ufeff")]))]
        files = [unquote(file) for file in row.files]
        column = lambda name: F.col(f"_c{cells.index(name)}") if name in cells else F.lit(None).cast("string")
        parts.append(_csv_cells(spark, files, len(cells), True, line).select(*(column(n).alias(n) for n in names), line))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"`{n}` string" for n in [*names, line]))
    return reduce(DataFrame.union, parts)


def read_csv_headerless(spark: SparkSession, path: str, columns: int, line: str = "malformed") -> DataFrame:
    """Read CSV files without a header as text columns ``_c0``, ``_c1``, ...

    Quoted cells may hold line breaks.  A record with another number of cells than ``columns`` is
    kept with its text in ``line``, which is NULL for all others.
    """
    return _csv_cells(spark, path, columns, False, line, multiLine=True)


def register_catalog_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> None:
    """Expose the Parquet tables in ``folder`` as session catalog tables under their names.

    Jobs that read "from the catalog" then use :func:`read_catalog_table`; on a cluster with
    a metastore the same jobs read the metastore's tables instead.
    """
    for name in names:
        spark.read.parquet(table_path(folder, name)).createOrReplaceTempView(name)


def read_catalog_table(
    spark: SparkSession, table: str, database: str | None = None
) -> DataFrame:
    """Read a table by name from the session catalog, optionally qualified by database."""
    return spark.table(f"{database}.{table}" if database else table)


def spread_small_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the cluster has cores.

    A table stored as one large row group is read by one task, which then does all of the
    per-row work (for example JSON parsing) alone.  Such an input is round-robin
    repartitioned over ``min_partitions`` (default: the default parallelism).  An input
    that is already split at least that finely is returned unchanged, so large inputs are
    never reshuffled.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
