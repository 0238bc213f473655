"""Sampling of a corpus to target weights in a tree of domains, languages and sources.

The token budget runs down the tree.  At each node the children get shares by weight, and what
a child cannot supply goes to its siblings first; only when a whole subtree falls short does
the rest pass to the siblings of its parent.  Each leaf then gives whole epochs and, for the
rest of its budget, the prefix of one more epoch in a seeded random order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepflow.sources.readers import read_table
from prepflow.workspace import materialize

#: Parts of a leaf's random order that are summed before single documents are looked at.
PARTS = 4096

#: Levels of the documents' tree: the large crawl stands apart from the curated sources.
DOCUMENT_LEVELS = ["domain", "lang", "source"]
DOCUMENT_DOMAIN = "CASE WHEN source = 'src0' THEN 'crawl' ELSE 'curated' END"
DOCUMENT_WEIGHTS = {("crawl",): 1.0, ("curated",): 3.0, ("crawl", "en"): 2.0, ("curated", "en"): 2.0}


def _weight(path: Sequence[Column], weights: Mapping[tuple, float]) -> Column:
    """The weight given for a node's path, 1 where none is given."""
    value = F.lit(1.0)
    for key, weight in weights.items():
        if len(key) == len(path):
            same = F.lit(True)
            for column, name in zip(path, key):
                same = same & column.eqNullSafe(F.lit(name))
            value = F.when(same, F.lit(float(weight))).otherwise(value)
    return value


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], budget: float, epochs: int
) -> DataFrame:
    """Split ``budget`` tokens over the leaves of a tree.

    ``leaves`` has the columns ``levels`` and ``tokens``.  ``weights`` maps paths from the root,
    such as ``("web", "en")``, to weights above zero among siblings; other nodes weigh 1.  A leaf
    supplies at most ``epochs`` times its tokens.  Adds the column ``budget``.
    """
    nodes = leaves.withColumn("_room", F.col("tokens").cast("double") * epochs)
    above = nodes.withColumn("_budget", F.lit(float(budget)))
    for depth in range(1, len(levels) + 1):
        path = list(levels[:depth])
        level = above.groupBy(*path).agg(F.sum("_room").alias("_cap"), F.first("_budget").alias("_parent"))
        level = level.withColumn("_w", _weight([F.col(c) for c in path], weights))
        order = [F.col("_cap") / F.col("_w"), *[F.col(path[-1])]]
        family = Window.partitionBy(*(path[:-1] or [F.lit(0)])).orderBy(*order)
        upto = family.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        after = family.rowsBetween(1, Window.unboundedFollowing)
        whole = Window.partitionBy(*(path[:-1] or [F.lit(0)]))
        level = level.withColumn("_caps", F.sum("_cap").over(upto)).withColumn("_rest", F.coalesce(F.sum("_w").over(after), F.lit(0.0)))
        full = F.col("_caps") + F.col("_cap") / F.col("_w") * F.col("_rest") <= F.col("_parent")
        level = level.withColumn("_full", full)
        taken = F.coalesce(F.sum(F.when(F.col("_full"), F.col("_cap"))).over(whole), F.lit(0.0))
        open_weight = F.sum(F.when(~F.col("_full"), F.col("_w"))).over(whole)
        share = F.when(F.col("_full"), F.col("_cap")).otherwise(
            F.least("_cap", F.greatest(F.lit(0.0), F.col("_parent") - taken) * F.col("_w") / open_weight)
        )
        shares = level.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(path)], share.alias("_budget"))
        match = [F.col(c).eqNullSafe(F.col(f"_{i}")) for i, c in enumerate(path)]
        both = match[0]
        for m in match[1:]:
            both = both & m
        above = above.drop("_budget").join(shares, both).drop(*[f"_{i}" for i in range(depth)])
    return above.drop("_room").withColumnRenamed("_budget", "budget")


def mix_to_weights(
    documents: DataFrame,
    levels: Sequence[str],
    weights: Mapping[tuple, float],
    tokens: Column,
    share: float = 0.5,
    epochs: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Sample ``documents`` so that their tokens follow the weights of a tree.

    ``share`` is the size of the sample in relation to all tokens.  ``tokens`` gives a row's
    tokens; NULL counts as none.  Returns the rows drawn with all their columns and ``epoch``
    (0 for the first time a document is used; a column of that name is replaced).  In each epoch
    a leaf's documents stand in a random order that follows from ``seed`` and the id, and the
    last epoch ends before the document that would exceed the leaf's budget.  NULL levels are
    nodes of their own.  Rows with equal ids in a leaf are drawn together.  Without tokens or
    rows the result is empty or holds only documents without tokens.

    The border of each leaf is found from sums over parts of its random order, then within the
    one part that holds it, so no task orders a whole leaf.
    """
    turn = F.xxhash64(F.lit(seed), F.col("_epoch"), F.col(id_column).cast("string"))
    names = [f"_l{i}" for i in range(len(levels))]
    rows = documents.select(
        *[F.col(c).alias(n) for c, n in zip(levels, names)],
        F.col(id_column),
        F.coalesce(tokens.cast("double"), F.lit(0.0)).alias("tokens"),
    )
    rows = materialize(rows, "mixing")
    leaves = rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0.0
    by_name = {n: F.col(n) for n in names}
    plan = leaf_budgets(leaves, list(by_name), weights, share * total, epochs)
    plan = materialize(
        plan.withColumn("_epoch", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0).cast("int"))
        .withColumn("_left", F.col("budget") - F.col("_epoch") * F.col("tokens"))
        .select(*names, "_epoch", "_left"),
        "mixing",
    )
    same = F.lit(True)
    for n in names:
        same = same & F.col(f"r.{n}").eqNullSafe(F.col(f"p.{n}"))
    last = rows.alias("r").join(plan.alias("p"), same).select(*[f"p.{n}" for n in names], "_epoch", "_left", id_column, "tokens")
    last = last.withColumn("_turn", turn).withColumn("_part", F.shiftrightunsigned("_turn", 52))
    parts = last.groupBy(*names, "_part").agg(F.sum("tokens").alias("_sum"), F.first("_left").alias("_left"))
    before = F.sum("_sum").over(Window.partitionBy(*names).orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    parts = parts.withColumn("_upto", before)
    border = (
        parts.where("_upto > _left")
        .groupBy(*names)
        .agg(F.min_by(F.struct("_part", (F.col("_upto") - F.col("_sum")).alias("_before")), "_part").alias("_b"))
        .select(*[F.col(n).alias(f"{n}b") for n in names], "_b._part", "_b._before")
    )
    at = F.col("_part") == F.col("_bpart")
    for n in names:
        at = at & F.col(n).eqNullSafe(F.col(f"{n}b"))
    inside = last.join(border.withColumnRenamed("_part", "_bpart"), at)
    running = F.sum("tokens").over(
        Window.partitionBy(*names).orderBy(F.expr("_turn + 0")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cuts = (
        inside.withColumn("_upto", F.col("_before") + running)
        .groupBy(*names)
        .agg(F.first("_part").alias("_cut_part"), F.max(F.when(F.col("_upto") <= F.col("_left"), F.col("_turn"))).alias("_cut"))
    )
    known = F.lit(True)
    for n in names:
        known = known & F.col(f"p.{n}").eqNullSafe(F.col(f"c.{n}"))
    plan = plan.alias("p").join(cuts.alias("c"), known, "left").select(*[f"p.{n}" for n in names], "_epoch", "_cut_part", "_cut")
    plan = materialize(plan, "mixing")  # so that Spark knows its size and need not shuffle texts for a small one
    # The input's columns travel inside one column, so that their names may be any.
    whole = documents.select(F.struct("*").alias("_row"), *[F.col(c).alias(f"_d{n}") for c, n in zip(levels, names)], id_column)
    matched = F.lit(True)
    for n in names:
        matched = matched & whole[f"_d{n}"].eqNullSafe(plan[n])
    drawn = whole.join(plan, matched).withColumn("_turn", turn)
    part = F.shiftrightunsigned("_turn", 52)
    again = F.col("_cut_part").isNull() | (part < F.col("_cut_part")) | (
        (part == F.col("_cut_part")) & F.coalesce(F.col("_turn") <= F.col("_cut"), F.lit(False))
    )
    times = F.col("_epoch") + again.cast("int")
    drawn = drawn.withColumn("_times", times).where("_times > 0")
    return drawn.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1))).select(
        *[F.col("_row").getField(c).alias(c) for c in documents.columns if c != "epoch"], "epoch"
    )


def estimated_tokens(text: str = "text") -> Column:
    """Tokens of a text, estimated as a quarter of its UTF-8 bytes."""
    return F.ceil(F.octet_length(text) / 4)


def mix_documents(documents: DataFrame) -> DataFrame:
    """Half of ``documents`` by tokens, one part from the large crawl to three from curated sources."""
    documents = documents.withColumn("domain", F.expr(DOCUMENT_DOMAIN))
    return mix_to_weights(documents, DOCUMENT_LEVELS, DOCUMENT_WEIGHTS, estimated_tokens())


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of all documents in the proportions of the training mixture."""
    return mix_documents(read_table(spark, folder, "documents"))
