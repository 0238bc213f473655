"""Periodic runs of words: against a direct search for every period, and on odd texts."""

import random

import numpy as np

from prepflow.llm.periodic_runs import collapse_runs, find_runs, run_digests, text_runs


def every_period(ids: list[int], least_words: int, least_repeats: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(ids) // least_repeats + 1):
        start = None
        for i in range(len(ids) - period + 1):
            if i + period < len(ids) and ids[i] == ids[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(least_words, least_repeats * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((s, e - s, period) for (s, e), period in found.items())


def test_runs_equal_a_search_for_every_period():
    draw = random.Random(7)
    for _ in range(1500):
        words, n = draw.choice([1, 2, 3, 5]), draw.randrange(70)
        ids = [draw.randrange(words) for _ in range(n)]
        if n > 9 and draw.random() < 0.5:
            a, p = draw.randrange(n - 8), draw.randrange(1, 8)
            ids = [ids[i if i < a else a + (i - a) % p] for i in range(n)]
        for limits in ((24, 3), (4, 2), (9, 4)):
            assert find_runs(np.array(ids, np.int64), *limits) == every_period(ids, *limits), (ids, limits)


def test_first_period_stays():
    loop = "one two three " * 10
    n, runs, collapsed = text_runs(f"start {loop} end")
    assert (n, runs, collapsed) == (32, [(1, 30, 3)], "start one two three end")
    assert text_runs("a\tb\x0bc d") == (3, [], "a b c d")


def test_long_loops_end_in_time():
    n, runs, collapsed = text_runs("ha " * 50_000)
    assert (n, runs, collapsed) == (50_000, [(0, 50_000, 1)], "ha")


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n ", "x"), (4, "no " * 30, "x"), (4, "no " * 30, "x"), (None, "short text", "x")]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id int, text string, runs string"))
    assert found.columns == ["doc_id", "text", "n_words", "runs", "collapsed"]
    kept = sorted((r.doc_id or 0, r.n_words, len(r.runs), r.collapsed) for r in found.collect())
    assert kept == [(0, 2, 0, "short text"), (1, 0, 0, ""), (2, 0, 0, ""), (3, 0, 0, ""), (4, 30, 1, "no"), (4, 30, 1, "no")]
    assert collapse_runs(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_strongest_run_is_reported(spark):
    text = " ".join(["a b c d e f g h"] * 4 + ["x y"] * 16 + ["p q"] * 16)
    row = run_digests(collapse_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string"))).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 32, 32, 2, 16000)
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None)
    # SHA-256 of the empty string.
    assert row[1].runs_sha256 == row[1].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
