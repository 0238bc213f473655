"""Language identification: word frequencies first, then ever shorter character n-grams."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepflow.llm.words import joined_ranges
from prepflow.sources.readers import read_table
from prepflow.workspace import materialize

#: Labelled documents learned from at most, in expectation.
TRAINING_DOCUMENTS = 10_000

#: Words kept per language, most frequent first, and n-grams kept per language and length.
WORDS, GRAMS, LONGEST_GRAM = 50_000, 20_000, 5

#: Scores of words that a task remembers, one for each language of a word.
_CACHED_SCORES = 800_000

#: What a word's evidence loses for each step to shorter n-grams.
BACKOFF = 0.7

UNDETERMINED = "und"

_word = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Runs of letters, in lower case."""
    return _word.findall(text.lower()) if text else []


def grams_of(word: str, n: int) -> list[str]:
    """Character n-grams of a word with its borders marked."""
    marked = f"<{word}>"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts.update((lang, w) for w in words_of(text.as_py()) if w.isalpha())
        if counts:
            langs, words = zip(*counts)
            yield pa.record_batch([pa.array(langs), pa.array(words), pa.array(counts.values(), pa.int64())], ["lang", "word", "n"])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for lang, word, n in zip(*(c.to_pylist() for c in batch.columns)):
            for size in range(1, LONGEST_GRAM + 1):
                for gram in grams_of(word, size):
                    counts[lang, size, gram] += n
        if counts:
            langs, sizes, grams = zip(*counts)
            columns = [pa.array(langs), pa.array(sizes, pa.int32()), pa.array(grams), pa.array(counts.values(), pa.int64())]
            yield pa.record_batch(columns, ["lang", "size", "gram", "n"])


class LanguageModel:
    """Log frequencies per language of known words and n-grams; size 0 stands for words.

    An item has an entry only for the languages it was seen in.  In the others it counts half a
    time, which is one number for each language and size.
    """

    def __init__(self, counts: list[tuple[str, int, str, int]], totals: dict[tuple[str, int], int]):
        self.languages = sorted({lang for lang, _, _, _ in counts})
        place = {lang: i for i, lang in enumerate(self.languages)}
        self.rows: dict[int, dict[str, int]] = {size: {} for size in range(LONGEST_GRAM + 1)}
        row_of = np.zeros(len(counts), np.int64)
        total = 0
        for i, (_, size, item, _) in enumerate(counts):
            row_of[i] = self.rows[size].setdefault(item, total)
            total += row_of[i] == total
        order = np.argsort(row_of, kind="stable")
        self.first = np.searchsorted(row_of[order], np.arange(total + 1))
        self.langs = np.array([place[lang] for lang, _, _, _ in counts], np.int64)[order]
        self.gains = np.log1p(2.0 * np.array([n for _, _, _, n in counts], float))[order]
        whole = [[totals.get((lang, size), 0) + 0.5 * len(items) + 1 for lang in self.languages] for size, items in self.rows.items()]
        self.unseen = np.log(0.5 / np.array(whole))
        self.cached_words = max(2, _CACHED_SCORES // max(1, len(place)))
        self.cache: dict[str, int] = {}
        self.evidence: np.ndarray | None = None

    def _known_parts(self, word: str) -> tuple[float, int, list[int]]:
        """What the word's score counts, and the size and rows of it or its longest known n-grams."""
        row = self.rows[0].get(word)
        if row is not None:
            return 1.0, 0, [row]
        weight = 1.0
        for size in range(LONGEST_GRAM, 0, -1):
            weight *= BACKOFF
            rows = self.rows[size]
            if known := [rows[g] for g in grams_of(word, size) if g in rows]:
                return weight, size, known
        return 0.0, 0, [0]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log frequency of words in each language, backing off to n-grams for unknown ones."""
        weights, sizes, parts = zip(*map(self._known_parts, words))
        counts = np.array([len(p) for p in parts])
        rows = np.array([r for p in parts for r in p])
        starts, ends = self.first[rows], self.first[rows + 1]
        seen, word = joined_ranges(starts, ends), np.repeat(np.repeat(np.arange(len(words)), counts), ends - starts)
        gains = np.bincount(word * len(self.languages) + self.langs[seen], self.gains[seen], len(words) * len(self.languages))
        mean = gains.reshape(len(words), -1) / counts[:, None] + self.unseen[list(sizes)]
        return mean * np.array(weights)[:, None]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the evidence; ``und`` without any letter."""
        words = words_of(text)
        if not self.languages or not any(c.isalpha() for w in words for c in w):
            return UNDETERMINED, 0.0
        if self.evidence is None:
            self.evidence = np.zeros((self.cached_words, len(self.languages)))
        total = np.zeros(len(self.languages))
        for start in range(0, len(words), self.cached_words // 2):
            part = words[start : start + self.cached_words // 2]
            if len(self.cache) + len(part) > self.cached_words:
                self.cache.clear()
            rows = list(map(self.cache.get, part))
            if None in rows:
                new = list(set(part).difference(self.cache))
                n = len(self.cache)
                self.evidence[n : n + len(new)] = self.word_scores(new)
                self.cache.update(zip(new, range(n, n + len(new))))
                rows = list(map(self.cache.get, part))
            total += self.evidence[rows].sum(axis=0)
        total /= np.sqrt(len(words))
        share = np.exp(total - total.max())
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum())


def equal_share(sizes: list[int], total: int) -> float:
    """The most that each group may give so that all give ``total`` together, small groups all they have."""
    left = float(total)
    for i, size in enumerate(sorted(sizes)):
        share = left / (len(sizes) - i)
        if size > share:
            return share
        left -= size
    return float(max(sizes, default=0))


def train_language_model(
    labelled: DataFrame, text_column: str, lang_column: str, documents: int = TRAINING_DOCUMENTS,
    most_words: int | None = WORDS, most_grams: int | None = GRAMS,
) -> LanguageModel:
    """Count words and n-grams per language in about ``documents`` rows, picked by a hash of the text.

    Each language gives an equal share of them, or all its rows when it has fewer, so that rare
    languages are learned beside very common ones.  Rows without a language are left out.  The
    model holds at most ``most_words`` words and, for each length, ``most_grams`` n-grams of a
    language (None: all), each seen more than once.
    """
    rows = labelled.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    rows = rows.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text"))
    sizes = materialize(rows.groupBy("lang").agg(F.count("*").alias("rows")), "language")
    counts = [r.rows for r in sizes.select("rows").collect()]
    if sum(counts) > documents:
        wanted = F.lit(1_000_000.0 * equal_share(counts, documents)) / F.col("rows")
        rows = rows.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < wanted).select("lang", "text")
    words = rows.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = materialize(words, "language")
    grams = words.mapInArrow(_count_grams, "lang string, size int, gram string, n long").groupBy("lang", "size", "gram")
    both = materialize(
        words.select("lang", F.lit(0).alias("size"), F.col("word").alias("item"), "n").union(grams.agg(F.sum("n").alias("n"))),
        "language",
    )
    totals = {(r.lang, r["size"]): r.n for r in both.groupBy("lang", "size").agg(F.sum("n").alias("n")).collect()}
    order = Window.partitionBy("lang", "size").orderBy(F.desc("n"), "item")
    most = F.when(F.col("size") == 0, F.lit(most_words)).otherwise(F.lit(most_grams))
    within = F.coalesce(F.col("_place") <= most, F.lit(True))
    kept = both.where("n > 1").withColumn("_place", F.row_number().over(order)).where(within).drop("_place")
    table = kept.toArrow()
    return LanguageModel(list(zip(*(table.column(c).to_pylist() for c in ("lang", "size", "item", "n")))), totals)


def predict_languages(documents: DataFrame, text_column: str, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, replacing columns of these names.

    The prediction looks at the whole text and at nothing else.  NULL texts and texts without a
    letter get ``und`` and 0.
    """
    rows = documents.drop("lang_pred", "score")
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place = rows.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(place)]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "lang_pred", "score"])

    schema = rows.withColumn("lang_pred", F.lit("").cast("string")).withColumn("score", F.lit(0.0).cast("double")).schema
    for field in schema:
        field.nullable = True
    return rows.mapInArrow(run, schema)


def held_out(id_column: str) -> Column:
    """Whether a document is kept from training: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    documents = read_table(spark, folder, "documents")
    model = train_language_model(documents.where(~held_out("doc_id")), "text", "lang")
    marked = documents.select("doc_id", "text", held_out("doc_id").alias("held_out"))
    return predict_languages(marked, "text", model).drop("text")
