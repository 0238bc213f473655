"""Whole-table statistics: quantiles, medians, moments, profiles, distinct counts, correlation.

Every statistic here is a global aggregate that Spark computes with partial aggregation on
each task, so only small buffers cross the network and reach the driver.  Values are taken
over cells that are neither NULL nor NaN unless stated otherwise.

Exact quantiles (and medians) are found by distributed selection rather than by sorting
or buffering a whole column: the values of some random rows serve as pivots, and one counting
pass over all rows shows whether a pivot holds a wanted rank or between which two it lies.  Only
values between those two are then put in order, so any number of columns and ranks takes two
passes.  A value with many copies is settled by the counts.  Only pivots and counts reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from prepflow.workspace import materialize

# Approximate quantiles use a sketch this many times finer than the requested error, so a
# value never sits on the edge of the promised rank bound.
SKETCH_MARGIN = 2
# Random rows whose values are pivots for exact ranks (about n / accuracy values lie between two).
PIVOT_ACCURACY = 4096


def _is_floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def valid_value(df: DataFrame, c: str) -> Column:
    """Column ``c`` widened to double, with NaN turned into NULL."""
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v) if _is_floating(df, c) else v


# ---------------------------------------------------------------------------------------
# Approximate quantiles
# ---------------------------------------------------------------------------------------

def approx_quantile_values(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], relative_error: float = 0.01
) -> dict[str, list[float | None]]:
    """Approximate quantiles per column, computed in one aggregate.

    Each value is an observed value whose rank is within ``relative_error * n`` of
    ``p * n``.  A column with no valid value gives ``None`` for every probability.
    ``relative_error == 0`` gives exact discrete quantiles instead.
    """
    if relative_error == 0:
        return exact_quantile_values(df, cols, probs)
    accuracy = max(1, math.ceil(SKETCH_MARGIN / relative_error))
    row = df.agg(
        *[F.percentile_approx(valid_value(df, c), list(probs), accuracy).alias(c) for c in cols]
    ).first()
    return {c: (list(row[c]) if row[c] is not None else [None] * len(probs)) for c in cols}


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], relative_error: float = 0.01
) -> DataFrame:
    """Long table ``(column_name, prob, value)`` of approximate quantiles (see
    :func:`approx_quantile_values`), built as one aggregate and exploded on the executors."""
    if relative_error == 0:
        return exact_quantiles(df, cols, probs)
    accuracy = max(1, math.ceil(SKETCH_MARGIN / relative_error))
    entries = []
    for c in cols:
        q = F.percentile_approx(valid_value(df, c), list(probs), accuracy)
        for i, p in enumerate(probs):
            entries.append(F.struct(
                F.lit(c).alias("column_name"),
                F.lit(float(p)).alias("prob"),
                F.try_element_at(q, F.lit(i + 1)).cast("double").alias("value"),
            ))
    return df.agg(F.array(*entries).alias("q")).select(F.inline("q"))


# ---------------------------------------------------------------------------------------
# Exact order statistics by distributed selection
# ---------------------------------------------------------------------------------------

def _discrete_rank(p: float, n: int) -> int:
    """1-based rank of the smallest value with at least ``p * n`` values at or below it."""
    return min(n, max(1, math.ceil(Fraction(str(p)) * n)))


def exact_order_statistics(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    rank_rule: str = "discrete",
    weight: str | None = None,
) -> tuple[dict[str, int], dict[tuple[str, float], dict[int, float]]]:
    """Exact values at the ranks each probability asks for, per column.

    ``rank_rule`` is ``"discrete"`` (one rank, see :func:`_discrete_rank`) or
    ``"interpolated"`` (the two ranks around ``1 + (n - 1) * p``).  With the column ``weight``,
    each row counts as so many.  Returns the valid counts per column and, per
    ``(column, prob)``, a map from 1-based rank to value.
    """
    cols, probs = list(cols), [float(p) for p in probs]
    values = df.select(*(F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(cols)))
    drawn = values.orderBy(F.rand(0)).limit(PIVOT_ACCURACY).toArrow()
    pivots = [np.unique(_present(column)) for column in drawn.columns]
    if weight:
        values = df.select(*(F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(cols)), F.col(weight).cast("bigint").alias("n"))
    placed = values.mapInArrow(_place_counts(pivots), "col int, place int, n bigint").groupBy("col", "place")
    placed = placed.agg(F.sum("n").alias("n")).toPandas()

    counts: dict[str, int] = {}
    wanted: dict[tuple[str, float], list[int]] = {}
    found: dict[tuple[str, int], float] = {}
    sought: list[tuple[int, int, int, int]] = []
    for i, c in enumerate(cols):
        here = placed[placed["col"] == i].sort_values("place")
        place, upto = here["place"].to_numpy(), here["n"].to_numpy().cumsum()
        counts[c] = int(upto[-1]) if len(upto) else 0
        for p in probs if counts[c] else ():
            spread = Fraction(str(p)) * (counts[c] - 1)
            between = sorted({math.floor(spread) + 1, math.ceil(spread) + 1})
            wanted[(c, p)] = between if rank_rule == "interpolated" else [_discrete_rank(p, counts[c])]
        for rank in {rank for p in probs for rank in wanted.get((c, p), ())}:
            at = int(np.searchsorted(upto, rank))
            if place[at] % 2:
                found[(c, rank)] = float(pivots[i][place[at] // 2])
            else:
                sought.append((i, int(place[at]), rank, rank - int(upto[at - 1] if at else 0)))
    found |= {(cols[i], rank): value for i, rank, value in _values_between(values, pivots, sought)}
    return counts, {key: {rank: found[(key[0], rank)] for rank in ranks} for key, ranks in wanted.items()}


def _present(column: pa.ChunkedArray) -> np.ndarray:
    """The values that are neither NULL nor NaN."""
    x = column.to_numpy().astype(float)
    return x[~np.isnan(x)]


def _counted(batch: pa.RecordBatch, columns: int) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
    """The present values of each column, and how many rows each stands for (None: one) if the batch has a further column."""
    n = batch.column(columns).to_numpy() if batch.num_columns > columns else None
    for i in range(columns):
        x = batch.column(i).to_numpy(zero_copy_only=False).astype(float)
        present = ~np.isnan(x)
        yield x[present], None if n is None else n[present]


def _places(pivots: np.ndarray, x: np.ndarray) -> np.ndarray:
    """2i + 1 for the value of pivot i, 2i for values between pivots i - 1 and i."""
    return np.searchsorted(pivots, x) + np.searchsorted(pivots, x, side="right")


def _place_counts(pivots: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros(2 * len(p) + 1, np.int64) for p in pivots]
        for batch in batches:
            for p, n, (x, weight) in zip(pivots, total, _counted(batch, len(pivots))):
                n += np.bincount(_places(p, x), weight, len(n)).astype(np.int64)
        for i, n in enumerate(total):
            place = np.flatnonzero(n)
            yield pa.record_batch([pa.array(np.full(len(place), i), pa.int32()), pa.array(place, pa.int32()), pa.array(n[place])], ["col", "place", "n"])

    return run


def _values_between(
    values: DataFrame, pivots: list[np.ndarray], sought: list[tuple[int, int, int, int]]
) -> list[tuple[int, int, float]]:
    """``(column, rank, value)`` for ranks that lie between pivots.

    ``sought`` holds column, place, rank, and the rank among the values of that place.
    """
    if not sought:
        return []
    open_places = [np.unique([place for c, place, *_ in sought if c == i]) for i in range(len(pivots))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (p, some, (x, weight)) in enumerate(zip(pivots, open_places, _counted(batch, len(pivots)))):
                if len(some):
                    place = _places(p, x)
                    is_open = np.zeros(2 * len(p) + 1, bool)
                    is_open[some.astype(int)] = True
                    kept = is_open[place]
                    n = np.ones(kept.sum(), np.int64) if weight is None else weight[kept]
                    yield pa.record_batch([pa.array(np.full(len(n), i), pa.int32()), pa.array(place[kept], pa.int32()), pa.array(x[kept]), pa.array(n)], ["col", "place", "value", "n"])

    inside = values.mapInArrow(run, "col int, place int, value double, n bigint").groupBy("col", "place", "value").agg(F.sum("n").alias("n"))
    sofar = Window.partitionBy("col", "place").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranks = values.sparkSession.createDataFrame(sought, "col int, place int, rank bigint, nth bigint")
    ranked = inside.withColumn("upto", F.sum("n").over(sofar)).join(F.broadcast(ranks), ["col", "place"])
    return [tuple(r) for r in ranked.where("nth > upto - n AND nth <= upto").select("col", "rank", "value").collect()]


def exact_quantile_values(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], weight: str | None = None
) -> dict[str, list[float | None]]:
    """Exact discrete quantiles: the smallest observed value with at least ``p * n`` values at or below it.

    With the column ``weight``, each row counts as so many.
    """
    counts, found = exact_order_statistics(df, cols, probs, "discrete", weight)
    out = {}
    for c in cols:
        if counts[c] == 0:
            out[c] = [None] * len(probs)
            continue
        out[c] = [found[(c, float(p))][_discrete_rank(float(p), counts[c])] for p in probs]
    return out


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Long table ``(column_name, prob, value)`` of exact discrete quantiles."""
    values = exact_quantile_values(df, cols, probs)
    rows = [(c, float(p), values[c][i]) for c in cols for i, p in enumerate(probs)]
    return df.sparkSession.createDataFrame(rows, "column_name string, prob double, value double")


def exact_median_values(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact medians per column: the middle value, or the mean of the two middle values."""
    counts, found = exact_order_statistics(df, cols, [0.5], "interpolated")
    out: dict[str, float | None] = {}
    for c in cols:
        n = counts[c]
        if n == 0:
            out[c] = None
            continue
        got = found[(c, 0.5)]
        lo_rank, hi_rank = (n + 1) // 2, n // 2 + 1
        out[c] = got[lo_rank] if lo_rank == hi_rank else (got[lo_rank] + got[hi_rank]) / 2.0
    return out


def column_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long table ``(column_name, median)`` of exact medians."""
    medians = exact_median_values(df, cols)
    return df.sparkSession.createDataFrame(
        [(c, medians[c]) for c in cols], "column_name string, median double"
    )


# ---------------------------------------------------------------------------------------
# Moments, profiles and distinct counts
# ---------------------------------------------------------------------------------------

def mean_stddev(df: DataFrame, col: str) -> DataFrame:
    """One row ``(n, mean, stddev)``: count of valid values, their mean and sample standard deviation."""
    v = valid_value(df, col)
    return df.agg(
        F.count(v).cast("bigint").alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
    )


def describe_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Typed profile, one row per column: count, nulls, nans, mean, stddev, min, max.

    ``count`` and the moments cover values that are neither NULL nor NaN; ``stddev`` is the
    sample standard deviation (NULL below two values).  One aggregate for all columns.
    """
    cols = list(cols or df.columns)
    entries = []
    for c in cols:
        v = valid_value(df, c)
        nans = F.count_if(F.isnan(F.col(c))) if _is_floating(df, c) else F.lit(0)
        entries.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count(v).cast("bigint").alias("count"),
            F.count_if(F.col(c).isNull()).cast("bigint").alias("nulls"),
            nans.cast("bigint").alias("nans"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("stddev"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
        ))
    return df.agg(F.array(*entries).alias("d")).select(F.inline("d"))


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct values per column; NULL counts as one value, NaN as one value."""
    cols = list(cols or df.columns)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count_distinct(F.struct(F.col(c))).cast("bigint").alias("distinct_count"),
        )
        for c in cols
    ]
    return df.agg(F.array(*entries).alias("d")).select(F.inline("d"))


# ---------------------------------------------------------------------------------------
# Correlation
# ---------------------------------------------------------------------------------------

def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows in which every listed column is neither NULL nor NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & valid_value(df, c).isNotNull()
    return df.where(cond)


def correlation_values(
    df: DataFrame, cols: Sequence[str], constant: Sequence[bool] | None = None, rows: int | None = None
) -> list[list[float | None]]:
    """Pearson correlation matrix of ``cols`` over rows where all are valid, as nested lists.

    Spark ML computes the column means and then the centred co-moments in two passes of
    tree aggregation, so the data stays on the executors and only the small matrix reaches
    the driver.  A constant column has exactly zero centred variance; its entries
    (diagonal included) are reported as ``None``.  Callers that already know which
    columns are constant over the complete rows, and how many such rows there are, pass
    ``constant`` and ``rows`` to skip the aggregate that finds out.
    """
    cols = list(cols)
    kept = complete_rows(df, cols).select(*[F.col(c).cast("double").alias(c) for c in cols])
    if constant is None or rows is None:
        ranges = kept.agg(
            F.count(F.lit(1)).alias("n"),
            *[(F.min(c) == F.max(c)).alias(f"const{i}") for i, c in enumerate(cols)],
        ).first()
        rows = ranges["n"]
        constant = [bool(ranges[f"const{i}"]) for i in range(len(cols))]
    if rows < 2:
        return [[None] * len(cols) for _ in cols]
    vectors = VectorAssembler(inputCols=cols, outputCol="_v").transform(kept).select("_v")
    matrix = Correlation.corr(vectors, "_v", "pearson").head()[0].toArray()
    out: list[list[float | None]] = []
    for i in range(len(cols)):
        row = []
        for j in range(len(cols)):
            v = float(matrix[i, j])
            if constant[i] or constant[j] or math.isnan(v):
                row.append(None)
            else:
                row.append(1.0 if i == j else max(-1.0, min(1.0, v)))
        out.append(row)
    return out


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` as a long table ``(col_a, col_b, corr)``.

    Computed over rows where all columns are valid.  The matrix is symmetric with 1 on the
    diagonal; ``corr`` is NULL when either column is constant.
    """
    cols = list(cols)
    values = correlation_values(df, cols)
    rows = [(a, b, values[i][j]) for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, corr double")


# ---------------------------------------------------------------------------------------
# Running totals
# ---------------------------------------------------------------------------------------

def running_sums(df: DataFrame, groups: Sequence[str], order: Column, cols: Sequence[str]) -> DataFrame:
    """Add ``<column>_upto`` for each of ``cols``: its total over the group's rows so far in ``order``.

    ``order`` must tell the rows of a group apart, and groups must not be NULL.  Rows are split
    into ranges of group and order, totalled within each range, and raised by the totals of the
    ranges before, so one group may hold most of the table without landing in one task.
    """
    ranged = materialize(df.repartitionByRange(*groups, order).withColumn("_range", F.spark_partition_id()), "running_sums")
    sofar = Window.partitionBy("_range", *groups).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range", *groups).agg(*[F.sum(c).alias(f"_{c}") for c in cols])
    totals = totals.withColumns({f"_{c}": F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)) for c in cols})
    within = ranged.withColumns({f"{c}_upto": F.sum(c).over(sofar) for c in cols})
    joined = within.join(totals, ["_range", *groups])
    return joined.select(*df.columns, *[(F.col(f"{c}_upto") + F.col(f"_{c}")).alias(f"{c}_upto") for c in cols])
