"""Property tests on small generated tables: de-duplication, splits and scaling."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from prepflow.operators.cleaning import split_train_test
from prepflow.operators.relational import drop_duplicates
from prepflow.operators.scaling import fit_feature_stats, minmax_columns

ROWS = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=5),
        st.one_of(st.none(), st.sampled_from([0.0, 1.5, -2.0, float("nan")])),
        st.one_of(st.none(), st.sampled_from(["a", "A", " a"])),
    ),
    min_size=0,
    max_size=40,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _df(spark, rows):
    return spark.createDataFrame(rows, "k int, x double, s string")


@SETTINGS
@given(rows=ROWS)
def test_dedupe_is_idempotent_and_complete(spark, rows):
    df = _df(spark, rows)
    once = drop_duplicates(df)
    assert drop_duplicates(once).count() == once.count()
    assert df.subtract(once).count() == 0
    assert once.count() == len({(k, "nan" if x is not None and x != x else x, s) for k, x, s in rows})


@SETTINGS
@given(rows=ROWS, seed=st.integers(min_value=0, max_value=1000))
def test_splits_are_disjoint_and_complete(spark, rows, seed):
    df = _df(spark, [(i, *r[1:]) for i, r in enumerate(rows)])
    for key in ("k", None):
        a, b = split_train_test(df, (0.8, 0.2), seed, key)
        assert a.count() + b.count() == df.count()
        assert a.join(b, ["k"], "inner").count() == 0


@SETTINGS
@given(values=st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=30))
def test_minmax_stays_in_unit_range(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    stats = fit_feature_stats(df, ["x"])
    scaled = [r[0] for r in df.select(minmax_columns(stats)[0]).collect()]
    assert all(0.0 <= v <= 1.0 for v in scaled)
    if min(values) == max(values):
        assert set(scaled) == {0.5}
