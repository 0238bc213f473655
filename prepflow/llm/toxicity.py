"""Toxic passages of texts, found by scanning for stretches of words that speak for a toxic text.

Learning: for words and their beginnings, count the toxic and the clean texts that have them
between neighbours not seen in another text, so that copies of a text or of a line add nothing.
Where the difference is significant, the log-odds under a Dirichlet prior say how strongly a
word speaks for toxicity; all other words speak a little against it.

Scoring: one linear scan finds all maximal scoring segments of a text, its toxic passages.  The
best scores that clean text reaches by chance grow with the logarithm of its length (the
extreme-value law of local scores), so the joint strength of the passages is weighed against
that length to give the text's probability of being toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.llm.language import words_of
from prepflow.sources.readers import read_table
from prepflow.workspace import materialize

#: Texts learned from at most, in expectation, for each of the two labels.
TEXTS_PER_LABEL = 10_000

#: Lengths of word beginnings that are scored beside whole words.
BEGINNINGS = range(3, 9)

#: Share of the prior that follows the words' overall frequencies, and what each word gets at least.
PRIOR_WEIGHT, LEAST_PRIOR = 10.0, 0.5

#: Likelihood-ratio statistic and log-odds from which on a word counts as toxic.
LEAST_RATIO, LEAST_SCORE = 16.0, 1.5

#: What every other word takes off a passage.
DRIFT = 0.03

#: Texts with fewer words are weighed as if they had so many.
SHORTEST = 32

#: A passage is reported when clean texts of the same length hold fewer than this many as strong.
SIGNIFICANCE = 0.05

PASSAGES_TYPE = "array<struct<start:bigint,length:bigint,score:double>>"

#: Words whose scores a task remembers.
_REMEMBERED = 500_000


def maximal_segments(places: list[int], scores: list[float], drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last, score)`` of a sequence.

    The sequence has ``scores`` at ``places`` and ``-drift`` everywhere else.  The scan keeps the
    candidate segments on a stack with the total before and after each, and merges a new one with
    those it outgrows.
    """
    found: list[tuple[int, int, float, float]] = []
    total, at = 0.0, 0
    for place, score in zip(places, scores):
        total -= drift * (place - at)
        first, before = place, total
        total += score
        at = place + 1
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k -= 1
            if k < 0 or found[k][3] >= total:
                found.append((first, place, before, total))
                break
            first, before = found[k][0], found[k][2]
            del found[k:]
    return [(first, last, after - before) for first, last, before, after in found]


class _WordScores(dict):
    """Score of every word, 0 for words that are not toxic; forgets them all when there are too many."""

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, word: str) -> float:
        get = self.pieces.get
        score = max(get(word + ">", 0.0), *(get(word[:k], 0.0) for k in BEGINNINGS if k <= len(word)), 0.0)
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = score
        return score


@dataclass
class ToxicityModel:
    """Scores of words (ending in ``>``) and word beginnings, and how a text's evidence is weighed.

    ``weights`` belong to the joint strength of the passages, the logarithm of the length and a
    constant; ``rate`` is how many passages of score 0 a word of clean text opens, on average.
    """

    pieces: dict[str, float] = field(default_factory=dict)
    weights: tuple[float, float, float] = (0.0, 0.0, -np.inf)
    rate: float = 1.0

    def __post_init__(self) -> None:
        self.scores = _WordScores(self.pieces)

    def __getstate__(self) -> tuple:
        return self.pieces, self.weights, self.rate

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    def segments(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words of a text and its maximal scoring segments; a word said twice in a row counts once."""
        words = words_of(text)
        known, places, scores, before = self.scores, [], [], None
        for place, word in enumerate(words):
            score = known[word]
            if score and word != before:
                places.append(place)
                scores.append(score)
            before = word
        return len(words), maximal_segments(places, scores, DRIFT)

    def judge(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Probability that a text is toxic, and its significant passages."""
        n, segments = self.segments(text)
        x = np.dot(self.weights[:2], evidence(n, segments)) + self.weights[2]
        passages = [s for s in segments if self.rate * n * np.exp(-s[2]) < SIGNIFICANCE]
        return float(1 / (1 + np.exp(-np.clip(x, -700, 700)))), passages


def evidence(n: int, segments: list[tuple[int, int, float]]) -> tuple[float, float]:
    """Joint strength of all segments, and the logarithm of the length it is weighed against."""
    return float(np.logaddexp.reduce([0.0, *(s[2] for s in segments)])), float(np.log(max(n, SHORTEST)))


def fit_weights(features: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic regression of few columns by Newton steps; each row counts ``counts`` times."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -500, 500)))
        slope = x.T @ (counts * (toxic - p)) - 1e-3 * weights
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(x.shape[1])
        step = np.linalg.solve(curve, slope)
        step *= min(1.0, 5.0 / max(1e-12, np.abs(step).max()))
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with both neighbours, the text's label and one text that has them, each combination once a batch."""
    for batch in batches:
        seen: dict[tuple, int] = {}
        for text, label, source in zip(batch.column(0), *(c.to_pylist() for c in batch.columns[1:])):
            words = words_of(text.as_py())
            for context in zip(["", *words], words, [*words[1:], ""]):
                seen.setdefault((*context, label), source)
        if seen:
            yield pa.record_batch([*(pa.array(c) for c in zip(*seen)), pa.array(seen.values())], ["before", "word", "after", "toxic", "source"])


def toxic_pieces(texts: DataFrame) -> dict[str, float]:
    """Words and word beginnings that speak for toxicity in ``texts`` (text, toxic), with their scores."""
    sources = texts.select("text", "toxic", F.xxhash64("text").alias("source"))
    contexts = sources.mapInArrow(_contexts, "before string, word string, after string, toxic bigint, source bigint")
    contexts = contexts.groupBy("word", "toxic", F.xxhash64("before", "word", "after")).agg(F.min("source").alias("source"))
    contexts = contexts.select("word", "toxic", "source").distinct()
    counts = [F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good")]
    words = materialize(contexts.groupBy("word").agg(*counts), "toxicity")
    bad, good = words.agg(F.sum("bad"), F.sum("good")).first()
    if not bad or not good:
        return {}
    parts = F.array(F.concat("word", F.lit(">")), *[F.when(F.length("word") >= k, F.left("word", F.lit(k))) for k in BEGINNINGS])
    sums = words.select(F.explode(F.array_compact(parts)).alias("piece"), "bad", "good")
    sums = sums.groupBy("piece").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    both = F.col("bad") + F.col("good")
    prior = LEAST_PRIOR + PRIOR_WEIGHT * both / (bad + good)
    odds = lambda n, total: F.ln((n + prior) / (total + LEAST_PRIOR + PRIOR_WEIGHT - n))
    gain = lambda n, total: F.when(n > 0, n * F.ln(n * (bad + good) / (both * total))).otherwise(0.0)
    ratio = 2 * (gain(F.col("bad"), bad) + gain(F.col("good"), good))
    scored = sums.where(ratio >= LEAST_RATIO).select("piece", (odds(F.col("bad"), bad) - odds(F.col("good"), good)).alias("score"))
    scored = scored.where(F.col("score") >= LEAST_SCORE)
    return {r.piece: r.score for r in scored.collect()}


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "toxic", texts_per_label: int = TEXTS_PER_LABEL,
) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks 1 (toxic) or 0.

    About ``texts_per_label`` documents of either label are used, picked by a hash of the id, or all
    when there are fewer; this bounds what reaches the driver.  Other labels and NULL ids are left
    out, and 1 wins when an id has both.  Without toxic documents every text scores 0, and without
    clean ones 1.
    """
    marks = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
    marks = marks.groupBy(F.col(id_column).alias("_id")).agg(F.max(F.col(label_column).cast("bigint")).alias("toxic"))
    marks = materialize(marks, "toxicity")
    sizes = {r.toxic: r.n for r in marks.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel(weights=(0.0, 0.0, np.inf if 1 in sizes else -np.inf))
    share = F.when(F.col("toxic") == 1, texts_per_label / sizes[1]).otherwise(texts_per_label / sizes[0])
    chosen = marks.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text"))
    texts = materialize(texts.join(F.broadcast(chosen), "_id").select("text", "toxic"), "toxicity")
    model = ToxicityModel(toxic_pieces(texts))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.segments(text.as_py()) for text in batch.column(0)]
            strength, length = zip(*(evidence(*f) for f in found)) if found else ((), ())
            best = [max((s[2] for s in segments), default=0.0) for _, segments in found]
            columns = [batch.column(1), *(pa.array(c, pa.float64()) for c in (strength, length, best))]
            yield pa.RecordBatch.from_arrays(columns, ["toxic", "strength", "length", "best"])

    rows = texts.distinct().mapInArrow(measure, "toxic bigint, strength double, length double, best double").toPandas()
    toxic = rows["toxic"].to_numpy(float)
    if len(set(toxic)) < 2:
        return ToxicityModel(weights=(0.0, 0.0, np.inf if toxic.any() else -np.inf))
    # Either label counts as often as it occurs among all labelled documents.
    counts = np.where(toxic == 1, sizes[1] / toxic.sum(), sizes[0] / (1 - toxic).sum()) * len(toxic) / sum(sizes.values())
    weights = fit_weights(rows[["strength", "length"]].to_numpy(), toxic, counts)
    clean = rows[rows["toxic"] == 0]
    rate = len(clean) / max(1.0, float(np.exp(clean["length"] - clean["best"]).sum()))
    return ToxicityModel(model.pieces, tuple(weights), rate)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``passages`` to every row, replacing columns of these names.

    The whole text counts and nothing else.  ``passages`` lists start and length in words, and the
    score, of the significant toxic passages.  NULL and empty texts have none, and the score of a
    text of length 0.
    """
    rows = documents.drop("score", "passages")
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place = rows.columns.index(text_column)
    passages_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [model.judge(text.as_py()) for text in batch.column(place)]
            passages = [[{"start": a, "length": b - a + 1, "score": s} for a, b, s in p] for _, p in found]
            columns = [pa.array([f[0] for f in found], pa.float64()), pa.array(passages, passages_type)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "score", "passages"])

    schema = rows.select("*", F.lit(0.0).alias("score"), F.lit(None).cast(PASSAGES_TYPE).alias("passages")).schema
    for column in schema:
        column.nullable = True
    return rows.mapInArrow(run, schema)


def held_out(id_column: str) -> Column:
    """Whether a document is kept from training: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of those that are not held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id"))
    scored = score_toxicity(documents, train_toxicity_model(documents, labels))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"), "passages",
    )
