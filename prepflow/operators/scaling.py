"""Fitted scalers and principal components over a fixed list of numeric feature columns.

Fitting is one global aggregate; the fitted numbers are a handful of floats per feature,
so they are held as literals and applied as plain column arithmetic, inside whole-stage
code generation, to this table, another table or a stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.operators.stats import complete_rows, correlation_values


@dataclass(frozen=True)
class FeatureStats:
    """Per-feature statistics over the rows a scaler was fitted on."""

    features: tuple[str, ...]
    n: int
    minimum: tuple[float | None, ...]
    maximum: tuple[float | None, ...]
    mean: tuple[float | None, ...]
    stddev: tuple[float | None, ...]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Table ``(feature, position, n, min, max, mean, stddev)``."""
        rows = [
            (f, i + 1, self.n, self.minimum[i], self.maximum[i], self.mean[i], self.stddev[i])
            for i, f in enumerate(self.features)
        ]
        return spark.createDataFrame(
            rows,
            "feature string, position int, n bigint, min double, max double, mean double, stddev double",
        )


def fit_feature_stats(df: DataFrame, features: Sequence[str]) -> FeatureStats:
    """Count, min, max, mean and sample standard deviation of each feature, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        aggs += [
            F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"),
            F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"),
        ]
    row = df.agg(*aggs).first()
    k = range(len(features))
    return FeatureStats(
        tuple(features), int(row["n"]),
        tuple(row[f"min{i}"] for i in k), tuple(row[f"max{i}"] for i in k),
        tuple(row[f"mean{i}"] for i in k), tuple(row[f"sd{i}"] for i in k),
    )


def minmax_columns(stats: FeatureStats) -> list[Column]:
    """``(x - min) / (max - min)`` per feature; a constant feature gives 0.5."""
    out = []
    for i, c in enumerate(stats.features):
        lo, hi = stats.minimum[i], stats.maximum[i]
        x = F.col(c).cast("double")
        if lo is None or hi is None or hi == lo:
            out.append(F.when(x.isNotNull(), F.lit(0.5)))
        else:
            out.append((x - F.lit(lo)) / F.lit(hi - lo))
    return out


def standard_columns(stats: FeatureStats) -> list[Column]:
    """``(x - mean) / stddev`` per feature; a constant feature (or one row) gives 0."""
    out = []
    for i, c in enumerate(stats.features):
        mu, sd = stats.mean[i], stats.stddev[i]
        x = F.col(c).cast("double")
        if mu is None or sd is None or sd == 0:
            out.append(F.when(x.isNotNull(), F.lit(0.0)))
        else:
            out.append((x - F.lit(mu)) / F.lit(sd))
    return out


def zscore(col: str, mean: float | None, stddev: float | None) -> Column:
    """``(x - mean) / stddev``; NULL when the value or the standard deviation is NULL or 0."""
    if mean is None or stddev is None or stddev == 0:
        return F.lit(None).cast("double")
    return (F.col(col).cast("double") - F.lit(mean)) / F.lit(stddev)


@dataclass(frozen=True)
class PrincipalComponents:
    """Eigen-decomposition of a sample covariance matrix, components by decreasing eigenvalue.

    Each component is a unit vector signed so that its entry of largest absolute value is
    positive.
    """

    features: tuple[str, ...]
    eigenvalues: tuple[float, ...]
    components: tuple[tuple[float, ...], ...]

    def explained_share(self, i: int) -> float | None:
        total = sum(self.eigenvalues)
        return self.eigenvalues[i] / total if total > 0 else None

    def to_frame(self, spark: SparkSession, k: int) -> DataFrame:
        """Table ``(component, eigenvalue, explained_share, loadings)`` for the top ``k``."""
        rows = [
            (i + 1, float(self.eigenvalues[i]), self.explained_share(i), list(map(float, self.components[i])))
            for i in range(min(k, len(self.eigenvalues)))
        ]
        return spark.createDataFrame(
            rows, "component int, eigenvalue double, explained_share double, loadings array<double>"
        )

    def projection(self, k: int) -> Column:
        """Array of the dot products of the feature columns with the top ``k`` components.

        The features form one array and each component is a literal array, so the
        expression stays the same small size whatever the number of features."""
        x = F.array(*[F.col(c).cast("double") for c in self.features])
        dots = []
        for comp in self.components[:k]:
            w = F.array(*[F.lit(float(v)) for v in comp])
            products = F.zip_with(x, w, lambda a, b: a * b)
            dots.append(F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v))
        return F.array(*dots)


def covariance_values(df: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Sample covariance matrix of the features over rows where all are valid.

    Built as ``corr(i, j) * sd(i) * sd(j)`` from Spark ML's correlation (a tree aggregate of
    centred co-moments) and one aggregate of standard deviations, so its cost and memory
    grow with the square of the feature count only, never with the rows.  A constant
    feature has zero covariance with everything.
    """
    features = list(features)
    kept = complete_rows(df, features)
    sds = kept.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(features)]).first()
    corr = correlation_values(kept, features)
    d = len(features)
    m = np.zeros((d, d))
    for i in range(d):
        for j in range(d):
            r, si, sj = corr[i][j], sds[f"s{i}"], sds[f"s{j}"]
            m[i, j] = 0.0 if r is None or si is None or sj is None else r * si * sj
    return m


def fit_standardized_components(
    df: DataFrame, stats: FeatureStats, names: Sequence[str] | None = None
) -> PrincipalComponents:
    """Principal components of the standardised features, from the raw features.

    The sample covariance of ``(x - mean) / stddev`` is the correlation matrix of ``x``
    (zero rows and columns for constant features), so the components come from one
    correlation aggregate over ``df``, reusing the fitted statistics to know which
    features are constant.  ``names`` labels the standardised columns the components will
    be applied to (default: the raw feature names).
    """
    features = list(stats.features)
    constant = [
        lo is None or hi is None or lo == hi for lo, hi in zip(stats.minimum, stats.maximum)
    ]
    corr = correlation_values(df, features, constant, stats.n)
    d = len(features)
    m = np.array([[0.0 if corr[i][j] is None else corr[i][j] for j in range(d)] for i in range(d)])
    return _components(m, names or features)


def _components(cov: np.ndarray, features: Sequence[str]) -> PrincipalComponents:
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    comps = []
    for idx in order:
        v = vectors[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(tuple(float(x) for x in v))
    return PrincipalComponents(
        tuple(features), tuple(float(max(values[i], 0.0)) for i in order), tuple(comps)
    )


def fit_principal_components(df: DataFrame, features: Sequence[str]) -> PrincipalComponents:
    """Principal components of the sample covariance of ``features`` (no centring is applied
    when projecting, so pass centred or standardised features)."""
    return _components(covariance_values(df, features), features)
