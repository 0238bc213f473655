"""Boilerplate lines, found by how many pages of a site carry them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.sources.readers import read_table
from prepflow.workspace import materialize


def boilerplate_lines(
    pages: DataFrame, site_column: str, text_column: str, ratio: float = 0.02, least_pages: int = 3
) -> DataFrame:
    """Lines on more than ``ratio`` of a site's pages, and on ``least_pages`` pages or more.

    Returns ``site``, ``line`` (a 64-bit hash of the trimmed line), ``pages`` and ``site_pages``.
    A line counts once per page, and copies of a text on one site are one page: a text is not
    boilerplate because it was copied often.  Pages without a site form one site of their own;
    NULL texts count as one page without lines.  Copies are merged and counts are summed on each
    task first, so one site or one text may hold most of the rows.
    """
    rows = pages.select(F.col(site_column).alias("site"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("page"))
    totals = rows.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("site_pages"))
    hashes = F.expr("array_distinct(transform(filter(split(text, '\\n'), l -> trim(l) <> ''), l -> xxhash64(trim(l))))")
    distinct = rows.select("site", "page", hashes.alias("lines")).groupBy("site", "page").agg(F.first("lines").alias("lines"))
    lines = distinct.select("site", F.explode("lines").alias("line"))
    counts = lines.groupBy("site", "line").agg(F.count("*").alias("pages")).where(F.col("pages") >= least_pages)
    return (
        counts.alias("c")
        .join(totals.alias("t"), F.col("c.site").eqNullSafe(F.col("t.site")))
        .where(F.col("pages") > ratio * F.col("site_pages"))
        .select("c.site", "line", "pages", "site_pages")
    )


def drop_boilerplate_lines(
    pages: DataFrame, site_column: str = "source", text_column: str = "text", ratio: float = 0.02, least_pages: int = 3
) -> DataFrame:
    """Remove each site's boilerplate lines from its pages.

    All rows and columns of ``pages`` stay; the text column holds what is left, and the new
    columns ``n_lines`` and ``n_removed`` count the lines that are not blank and those removed
    (replacing columns of the same names).  NULL texts stay NULL with zero counts, and blank
    lines stay.  A site has at most ``lines per page / ratio`` such lines, so its whole list
    travels with the site's key and no page is taken apart and put together again.
    """
    lists = (
        boilerplate_lines(pages, site_column, text_column, ratio, least_pages)
        .groupBy("site")
        .agg(F.collect_list("line").alias("boilerplate"))
        .withColumnRenamed("site", "listed")
    )
    lists = materialize(lists, "line_dups")  # so that Spark knows its size and need not shuffle texts for a small one
    # The input's columns travel inside one column, so that their names may be any.
    rows = pages.select(F.struct("*").alias("page"), F.col(site_column).alias("site"), F.split(text_column, "\n").alias("whole"))
    joined = rows.join(lists, rows["site"].eqNullSafe(lists["listed"]), "left")
    hashes = F.transform("whole", lambda line: F.xxhash64(F.trim(line)))
    joined = joined.withColumn("found", F.array_intersect(hashes, "boilerplate"))
    left = F.when(
        F.size("found") > 0,
        F.filter("whole", lambda line: (F.trim(line) == "") | ~F.array_contains("found", F.xxhash64(F.trim(line)))),
    ).otherwise(F.col("whole"))
    filled = lambda lines: F.coalesce(F.size(F.filter(lines, lambda line: F.trim(line) != "")), F.lit(0))
    kept = joined.withColumn("left", left).withColumn("n_lines", filled("whole")).withColumn("n_removed", F.col("n_lines") - filled("left"))
    column = lambda c: F.array_join("left", "\n") if c == text_column else F.col("page").getField(c)
    return kept.select(*[column(c).alias(c) for c in pages.columns if c not in ("n_lines", "n_removed")], "n_lines", "n_removed")


def document_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on over 2% of its documents."""
    return drop_boilerplate_lines(read_table(spark, folder, "documents").drop("n_chars"))
