"""Toxic passages: the segment scan against its definition, and learning from a small made-up corpus."""

import random

import pytest

from prepflow.llm.toxicity import document_toxicity, held_out, maximal_segments, score_toxicity, train_toxicity_model

DOCUMENTS, LABELS = "doc_id int, text string, score string", "doc_id int, toxic int"


def split_at_best(scores: list[float], first: int = 0) -> list[tuple[int, int]]:
    """Maximal segments by definition: the best one, then those of what lies left and right of it."""
    best = max(((sum(scores[i:j]), i - j, -i, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    i, j = best[3:]
    return split_at_best(scores[:i], first) + [(first + i, first + j - 1)] + split_at_best(scores[j:], first + j)


def test_segments_follow_their_definition():
    draw = random.Random(5)
    for _ in range(400):
        # Odd multiples of different powers of two keep totals exact and apart.
        places = sorted(draw.sample(range(14), draw.randrange(6)))
        scores = [draw.randrange(1, 40) + draw.random() for _ in places]
        whole = [-7.3] * 14
        for place, score in zip(places, scores):
            whole[place] = score
        found = maximal_segments(places, scores, 7.3)
        assert sorted(s[:2] for s in found) == sorted(split_at_best(whole))
        assert all(s[2] == pytest.approx(sum(whole[s[0] : s[1] + 1])) for s in found)


@pytest.fixture(scope="module")
def corpus(spark):
    # Made-up texts: random syllables, half of them with insults.
    draw = random.Random(11)
    word = lambda: "".join(draw.choice(["ba", "ne", "ti", "ro", "su"]) for _ in range(3))
    texts = []
    for i in range(200):
        words = [word() for _ in range(40)]
        if i % 2:
            words[10:14] = draw.choices(["idiot", "moronic", "moron", "scum"], k=4)
        texts.append((i, " ".join(words), None))
    return spark.createDataFrame(texts, DOCUMENTS), spark.createDataFrame([(i, i % 2) for i in range(0, 150)], LABELS)


def test_unseen_texts_are_told_apart(spark, corpus):
    documents, labels = corpus
    model = train_toxicity_model(documents, labels)
    found = score_toxicity(documents.where("doc_id >= 150"), model).collect()
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in found)
    assert all(r.passages[0].start in range(8, 12) and r.passages[0].length in range(2, 8) for r in found if r.doc_id % 2)
    assert model.judge("these morons")[0] > model.judge("these people")[0]


def test_odd_rows(spark, corpus):
    documents, labels = corpus
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 !", "x"), (3, "12 !", "x"), (None, "idiot scum " * 9, "x")], DOCUMENTS)
    found = sorted((r.doc_id or 0, r.score >= 0.5, len(r.passages)) for r in score_toxicity(odd, train_toxicity_model(documents, labels)).collect())
    assert found == [(0, True, 1), (1, False, 0), (2, False, 0), (3, False, 0), (3, False, 0)]
    assert score_toxicity(odd.limit(0), train_toxicity_model(documents, labels.limit(0))).count() == 0


@pytest.mark.parametrize("label", [0, 1])
def test_single_label_decides(spark, corpus, label):
    documents, labels = corpus
    model = train_toxicity_model(documents, labels.where(f"toxic = {label}"))
    assert list({r.score for r in score_toxicity(documents, model).collect()}) == [pytest.approx(float(label))]


def test_held_out_documents_are_judged_right(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic").where(held_out("doc_id")).dropna()
    judged = document_toxicity(spark, sf001).where("held_out").join(labels, "doc_id")
    total, right = judged.count(), judged.where("predicted = toxic").count()
    assert total > 50 and right / total > 0.95
