"""Near-duplicate documents and vectors, repeated strings and boilerplate lines, against brute force.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from prepflow.llm import components, embedding_dups, repeats
from prepflow.llm.components import connected_components
from prepflow.llm.embedding_dups import near_duplicate_vectors
from prepflow.llm.line_dups import drop_boilerplate_lines
from prepflow.llm.near_dups import near_duplicates
from prepflow.llm.repeats import LENGTH, remove_repeats


def _components(n: int, linked) -> list[int]:
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a in range(n):
            for b in range(a):
                if label[a] != label[b] and linked(a, b):
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, 60), (60, 50), (70, 70), (None, 3)] + [(100, i) for i in range(200, 260)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {50: 50, 60: 50, 100: 100} | {i: 100 for i in range(200, 260)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "one two", "One  TWO", "a b c d e", "x " * 5000]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([12, 60, 300]))
        for edits in (0, 0, 1, 2, 5):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    want = _components(len(texts), lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "one two", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = near_duplicates(docs, percent=85).collect()
    none = [r for r in got if r.doc_id is None]
    assert len(none) == 1 and none[0].component_id is None and none[0].kept
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in range(len(texts))
    }
    assert near_duplicates(docs.limit(0)).count() == 0


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(30, 16))
    vectors = np.concatenate([base, base[:10] + rng.normal(size=(10, 16)) * 0.1, np.tile(base[0], (40, 1)) + rng.normal(size=(40, 16)) * 0.08, base[:3]])
    labels = [i % 2 for i in range(30)] + [i % 2 for i in range(10)] + [0] * 40 + [0, 1, 0]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    n = len(vectors)
    linked = np.array([[labels[a] == labels[b] and a != b and unit[a] @ unit[b] >= 0.98 for b in range(n)] for a in range(n)])
    want = _components(n, lambda a, b: linked[a, b])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0] * 3]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        **{i: (int(linked[i].sum()), want[i], want[i] == i) for i in range(n)},
        **{i: (0, i, True) for i in [*range(1000, 1000 + len(odd)), 2000]},
    }


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeats_match_brute_force(spark, keep_first):
    rng = random.Random(2)
    text = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    shared, line = text(400), text(LENGTH - 1)
    texts = [None, "", shared[:150], text(300) + shared + text(50), shared, text(20) + shared[100:350] + text(400), line + "x" + text(90), line + "y" + text(90)]
    texts += ["z" * 700, text(500)]
    data = [(t or "").encode() for t in texts]
    places: dict[bytes, list[tuple[int, int]]] = {}
    for i, d in enumerate(data):
        for s in range(len(d) - LENGTH + 1):
            places.setdefault(d[s : s + LENGTH], []).append((i, s))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in remove_repeats(docs, keep_first=keep_first).collect()}
    assert [got[i].n_bytes for i in range(len(data))] == [len(d) for d in data]
    if keep_first:
        left = {bytes(r.kept[s : s + LENGTH]) for r in got.values() for s in range(len(r.kept) - LENGTH + 1)}
        assert shared.encode()[:LENGTH] in left and sum(len(r.kept) for r in got.values()) < sum(map(len, data)) - 900
        return
    for i, d in enumerate(data):
        cut = [False] * len(d)
        for s in range(len(d) - LENGTH + 1):
            if len(places[d[s : s + LENGTH]]) > 1:
                cut[s : s + LENGTH] = [True] * LENGTH
        assert bytes(got[i].kept) == bytes(b for b, c in zip(d, cut) if not c)


def test_boilerplate_lines(spark):
    rows = [(i, f"Menu\nown {i}\n\n Menu ", "a") for i in range(10)] + [(10, "Menu\nown", "b"), (11, None, None), (12, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in drop_boilerplate_lines(docs, ratio=0.5).collect()}
    assert len(got) == 13 and got[3].text == "own 3\n" and (got[3].n_lines, got[3].n_removed) == (3, 2)
    assert got[10].text == "Menu\nown" and got[11].text is None and got[12].text == ""


def test_a_text_copied_often_is_not_boilerplate(spark):
    rows = [(i, "Menu\nfirst line\nsecond line", "a") for i in range(30)] + [(30 + i, f"Menu\nown {i}", "a") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in drop_boilerplate_lines(docs, ratio=0.2).collect()}
    assert got == {i: "first line\nsecond line" if i < 30 else f"own {i - 30}" for i in range(35)}


def test_a_common_header_is_dealt_to_many_blocks(spark, monkeypatch):
    rng = random.Random(3)
    header = "".join(rng.choices("abcdefgh ", k=300))
    docs = spark.createDataFrame([(i, header + "".join(rng.choices("abcdefgh ", k=300))) for i in range(200)], "doc_id long, text string")
    largest = []

    def by_task(rows):
        largest.append(rows.groupBy("task").count().agg({"count": "max"}).first()[0])
        return components.by_task(rows)

    monkeypatch.setattr(repeats, "BLOCK_ROWS", 20)
    monkeypatch.setattr(repeats, "by_task", by_task)
    assert all(300 <= r.n_bytes - len(r.kept) < 310 for r in remove_repeats(docs, keep_first=False).collect())
    assert largest[0] < 100


def test_rare_links_are_audited_and_count_for_both_ends(spark, monkeypatch):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(1500, 16))
    vectors = np.concatenate([base, base[:300] + rng.normal(size=(300, 16)) * 0.12])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & ~np.eye(len(unit), dtype=bool)
    docs = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    monkeypatch.setattr(embedding_dups, "SHARD_ROWS", 10)
    monkeypatch.setattr(embedding_dups, "OVERLAP", 2)
    monkeypatch.setattr(embedding_dups, "AUDITED", 1)
    got = {r.vec_id: r for r in near_duplicate_vectors(docs).collect()}
    pairs = [(a, b) for a, b in zip(*np.nonzero(linked)) if linked[a].sum() == linked[b].sum() == 1]
    assert len(pairs) > 100 and all(got[a].n_links == got[b].n_links for a, b in pairs)
    assert all(got[a].component_id == got[b].component_id for a, b in pairs if got[a].n_links)
    assert sum(r.n_links for r in got.values()) >= 0.99 * linked.sum()
