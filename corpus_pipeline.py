"""Prepare a corpus for training: language, boilerplate, near-duplicates, benchmarks, mixture.

Each stage takes ``(spark, docs, sf_dir)`` and returns what it keeps of ``docs``.  All stages but
the last keep the columns of ``documents`` (doc_id, text, lang, source, n_chars); the last adds
the domain and the epoch of every document drawn.  ``run`` writes each stage's result to the
shared folder before the next stage reads it, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.llm import decontamination, language, line_dups, mixing, near_dups
from prepflow.sources.readers import read_table
from prepflow.workspace import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter; fill in missing languages.

    They are learned from the documents that have one, and stay NULL when none has.
    """
    model = language.train_language_model(docs, "text", "lang")
    written = language.predict_languages(docs.where(F.col("text").rlike(r"\p{L}")), "text", model)
    predicted = F.nullif("lang_pred", F.lit(language.UNDETERMINED))
    return written.withColumn("lang", F.coalesce("lang", predicted)).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines that a source repeats across its documents."""
    cleaned = line_dups.drop_boilerplate_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row for each id and text.

    Documents without words belong to no group.  Those without an id are only compared with each
    other, and only for equal texts.
    """
    copies = near_dups.near_duplicates(docs).where("NOT kept").select("doc_id")
    left = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = materialize(docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("id")), "repeated_ids")
    if repeated.isEmpty():
        return left
    same = F.col("doc_id").eqNullSafe(F.col("id"))
    once = left.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, same, "left_anti").union(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = decontamination.questions_and_answers(read_table(spark, sf_dir, "benchmark"))
    return decontamination.mark_leaks(docs, items).where(F.size("leaks") == 0).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents to the target weights of domains, languages and sources."""
    return mixing.mix_documents(docs)


STAGES = [
    ("language", identify_language),
    ("boilerplate", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
