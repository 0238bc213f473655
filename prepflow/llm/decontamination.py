"""Benchmark decontamination: every passage of a corpus as a query against indexed test items.

The test items form a BM25 inverted index.  Scores are stated as a share of what an item scores
against itself, so one threshold serves short and long items.  The search follows block-max
WAND: a passage is dropped when the highest impacts of its words cannot reach the threshold,
then blocks of items are dropped by the highest impacts within them, and only the rest is
scored exactly.  What is retrieved is verified on the words of its question and answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.llm.words import joined_ranges, shingle_hashes, text_pieces, without_punctuation, word_hashes, word_spans
from prepflow.sources.readers import read_table

#: Words of a passage, and words from one passage to the next.
PASSAGE_WORDS, PASSAGE_STEP = 120, 60

#: Words of an item that are indexed together; longer items are indexed in parts.
PART_WORDS = 60

#: Items indexed at once.  More items are searched in further passes over the corpus.
ITEMS_PER_PASS = 8192

BLOCK_PARTS = 16
K1, B = 1.2, 0.75
LEAK_TYPE = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>>"


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of runs of texts without punctuation: first text, hashes, borders of the texts."""
    for first, _, data, offsets in text_pieces(texts):
        data = without_punctuation(data)
        starts, firsts = word_spans(data, offsets)
        yield first, word_hashes(data, starts), firsts


def _split_words(texts: list[str | None]) -> list[np.ndarray]:
    return [h[a:b] for _, h, firsts in _words(pa.array(texts, pa.string())) for a, b in zip(firsts, firsts[1:])]


def _runs(words: np.ndarray, n: int) -> np.ndarray:
    return shingle_hashes(words, np.array([0, len(words)]), n)[0] if len(words) >= n else np.zeros(0, np.uint64)


def overlap(wanted: np.ndarray, words: np.ndarray, run: int = 5) -> float:
    """Share of the runs of ``run`` words (or of all its words, if fewer) of one text in another."""
    run = min(run, len(wanted))
    return float(np.isin(_runs(wanted, run), _runs(words, run)).mean()) if run else 1.0


def item_parts(questions: list[np.ndarray], answers: list[np.ndarray]) -> tuple[list[np.ndarray], list[int]]:
    """The words of all item parts, and the item that each part belongs to."""
    parts, item_of_part = [], []
    for i, both in enumerate(zip(questions, answers)):
        words = np.concatenate(both)
        n = -(-len(words) // PART_WORDS)
        parts += np.array_split(words, n) if n else []
        item_of_part += [i] * n
    return parts, item_of_part


def _part_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts, _ = item_parts(*(_split_words(batch.column(c).to_pylist()) for c in ("question", "answer")))
        if parts:
            terms, spread = np.unique(np.concatenate([np.unique(p) for p in parts]), return_counts=True)
            yield pa.record_batch([pa.array(terms.view(np.int64)), pa.array(spread), pa.array(np.zeros_like(spread))], ["term", "parts", "words"])
            yield pa.record_batch([pa.array([None], pa.int64()), pa.array([len(parts)]), pa.array([sum(map(len, parts))])], ["term", "parts", "words"])


class PartStatistics:
    """How many parts all items have, their mean length, and how many parts hold each word."""

    def __init__(self, items: DataFrame):
        counts = items.mapInArrow(_part_counts, "term long, parts long, words long").groupBy("term")
        table = counts.agg(F.sum("parts").alias("parts"), F.sum("words").alias("words")).toArrow()
        whole = table.filter(pc.is_null(table["term"]))
        self.parts = sum(whole["parts"].to_pylist())
        self.mean_length = sum(whole["words"].to_pylist()) / max(1, self.parts)
        words = table.filter(pc.is_valid(table["term"]))
        terms = words["term"].to_numpy().view(np.uint64)
        order = np.argsort(terms)
        self.terms, self.holding = terms[order], words["parts"].to_numpy()[order]

    def spread(self, terms: np.ndarray) -> np.ndarray:
        """How many parts hold each of these words, all of which occur in the items."""
        return self.holding[np.searchsorted(self.terms, terms)]


class ItemIndex:
    """Inverted index of test items; each word's list is cut into blocks with their highest impact.

    A word has entries only for the parts and blocks that hold it, so the index grows with the
    length of the items.
    An index of some of the items takes the ``statistics`` of all, so that scores do not depend
    on which items are indexed together.
    """

    def __init__(self, ids: list[int], questions: list[str | None], answers: list[str | None], statistics: PartStatistics | None = None):
        self.ids, self.questions, self.answers = ids, _split_words(questions), _split_words(answers)
        parts, self.item_of_part = item_parts(self.questions, self.answers)
        counted = [np.unique(p, return_counts=True) for p in parts]
        all_terms = np.concatenate([t for t, _ in counted]) if parts else np.zeros(0, np.uint64)
        self.terms, place, spread = np.unique(all_terms, return_inverse=True, return_counts=True)
        part = np.repeat(np.arange(len(parts)), [len(t) for t, _ in counted])
        times = np.concatenate([n for _, n in counted]) if parts else np.zeros(0)
        lengths = np.array([len(p) for p in parts], float)
        count, mean_length = len(parts), lengths.mean() if parts else 1.0
        if statistics:
            count, mean_length, spread = statistics.parts, statistics.mean_length, statistics.spread(self.terms)
        rarity = np.log1p((count - spread + 0.5) / (spread + 0.5))
        impact = rarity[place] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[part] / max(1.0, mean_length)))
        if parts:
            impact /= np.bincount(part, impact)[part]
        order = np.lexsort((part, place))
        self.part, self.impact = part[order], impact[order]
        self.first = np.searchsorted(place[order], np.arange(len(self.terms) + 1))
        term, block = place[order], self.part // BLOCK_PARTS
        opens = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(block, prepend=-1))
        self.block, self.blocks = block[opens], -(-len(parts) // BLOCK_PARTS)
        self.block_highest = np.maximum.reduceat(self.impact, opens) if parts else np.zeros(0)
        self.first_block = np.searchsorted(term[opens], np.arange(len(self.terms) + 1))
        highest = np.maximum.reduceat(self.impact, self.first[:-1]) if parts else np.zeros(0)
        self.highest = np.append(highest, 0.0)

    def term_ids(self, words: np.ndarray) -> np.ndarray:
        """Places of words in the index; unknown words get the last place, which has no impact."""
        place = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[place] == words, place, len(self.terms))

    def search(self, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray, threshold: float) -> Iterator[tuple[int, int, float]]:
        """All ``(passage, item, score)`` with a score of ``threshold`` or more.

        Passages are stretches ``starts .. ends`` of ``terms``.
        """
        slack = threshold - 1e-4
        sums = np.concatenate([[0.0], np.cumsum(self.highest[terms])])
        for passage in np.flatnonzero(sums[ends] - sums[starts] >= slack).tolist():
            own = np.unique(terms[starts[passage] : ends[passage]])
            if self.highest[own].sum() < slack:
                continue
            own = own[own < len(self.terms)]
            held = joined_ranges(self.first_block[own], self.first_block[own + 1])
            blocks = np.bincount(self.block[held], self.block_highest[held], self.blocks) >= slack
            if not blocks.any():
                continue
            postings = joined_ranges(self.first[own], self.first[own + 1])
            postings = postings[blocks[self.part[postings] // BLOCK_PARTS]]
            scores = np.bincount(self.part[postings], self.impact[postings])
            for part in np.flatnonzero(scores >= threshold).tolist():
                yield passage, self.item_of_part[part], float(scores[part])


def mark_leaks(
    documents: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    threshold: float = 0.6,
    question_overlap: float = 0.6,
    answer_overlap: float = 0.5,
) -> DataFrame:
    """Add ``leaks``, the test items that each document contains, replacing such a column.

    ``items`` has ``item_id``, ``question`` and ``answer`` (NULL when there is none).  A document
    contains an item when one of its passages scores at least ``threshold`` of the item's own
    score (or of a part's, for long items), and the document holds the stated shares of the
    five-word runs of its question and of its answer.  Case and punctuation do not matter.
    Items without an id or without words are never found, and repeated items once for each
    copy.  NULL and empty texts contain nothing.  Every input row gives one row.
    """
    found = documents.withColumn("leaks", F.lit(None).cast(LEAK_TYPE))
    numbered = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), "question", "answer")
    passes = max(1, -(-numbered.count() // ITEMS_PER_PASS))
    statistics = PartStatistics(numbered) if passes > 1 else None
    schema = found.schema
    for field in schema:
        field.nullable = True
    place, last = found.columns.index(text_column), len(schema) - 1
    for turn in range(passes):
        rows = numbered.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn).collect()
        index = ItemIndex([r.item_id for r in rows], [r.question for r in rows], [r.answer for r in rows], statistics)
        if len(index.terms):
            shared = documents.sparkSession.sparkContext.broadcast(index)
            found = found.mapInArrow(_marker(shared, place, last, threshold, question_overlap, answer_overlap), schema)
    return found.withColumn("leaks", F.coalesce("leaks", F.array().cast(LEAK_TYPE)))


def _marker(shared, place: int, last: int, threshold: float, question_overlap: float, answer_overlap: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            leaks = batch.column(last).to_pylist()
            for first, words, firsts in _words(batch.column(place)):
                for i, item, score in _best_matches(index, words, firsts, threshold):
                    own = words[firsts[i] : firsts[i + 1]]
                    question, answer = overlap(index.questions[item], own), overlap(index.answers[item], own)
                    if question >= question_overlap and answer >= answer_overlap:
                        leak = {"item_id": index.ids[item], "score": score, "question_overlap": question, "answer_overlap": answer}
                        leaks[first + i] = [*(leaks[first + i] or ()), leak]
            column = pa.array(leaks, batch.schema.field(last).type)
            yield pa.RecordBatch.from_arrays([*batch.columns[:last], column], batch.schema.names)

    return run


def _best_matches(index: ItemIndex, words: np.ndarray, firsts: np.ndarray, threshold: float) -> list[tuple[int, int, float]]:
    """Each text and item that meet in some passage, with their best score."""
    counts = np.diff(firsts)
    passages = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - PASSAGE_WORDS) // PASSAGE_STEP)), 0)
    text = np.repeat(np.arange(len(counts)), passages)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(passages) - passages, passages)
    starts = firsts[text] + turn * PASSAGE_STEP
    ends = np.minimum(starts + PASSAGE_WORDS, firsts[text + 1])
    best: dict[tuple[int, int], float] = {}
    for passage, item, score in index.search(index.term_ids(words), starts, ends, threshold):
        key = int(text[passage]), item
        best[key] = max(score, best.get(key, 0.0))
    return [(i, item, score) for (i, item), score in best.items()]


def questions_and_answers(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Split plain test items: the last line, or else the last sentence, is the answer."""
    text = F.trim(text_column)
    parts = r"^(?s)(.*\n|.*[.?!]\s)(.*)$"
    answer = F.nullif(F.regexp_extract(text, parts, 2), F.lit(""))
    question = F.when(answer.isNull(), text).otherwise(F.regexp_extract(text, parts, 1))
    return items.select(F.col(id_column).alias("item_id"), question.alias("question"), answer.alias("answer"))


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in each document, a row for each document and item."""
    items = questions_and_answers(read_table(spark, folder, "benchmark"))
    marked = mark_leaks(read_table(spark, folder, "documents").select("doc_id", "text"), items)
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
