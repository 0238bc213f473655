"""URL verdicts from host and path rules, and from boosted trees on lexical features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.sources.readers import read_table
from prepflow.workspace import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (verdict, host, path) rules of the crawl.
PAGE_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

#: Words in a host name that label a URL as unwanted when no labelled list is given.
UNWANTED_WORDS = ["adult", "ads", "bets", "casino", "pills", "spam"]

#: Labelled URLs used for training at most, in expectation.
TRAINING_URLS = 20_000

FEATURES = ["url_length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "hyphens", "suffix_rate", "suffix_count"]


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z as a-z; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host to ``?``, ``#`` or the end; empty for a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``; NULL when none does.

    ``rules`` is a short list kept by people, and becomes part of the expression.  A rule fits
    its host and all subdomains, if the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(rule_path))
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_suffix(host: Column) -> Column:
    """The last two labels of a host name."""
    return F.substring_index(host, ".", -2)


def lexical_features(urls: DataFrame, url_column: str = "url") -> DataFrame:
    """Add the lexical features of a URL; a NULL URL counts as an empty one."""
    url = F.coalesce(F.col(url_column), F.lit(""))
    host, path = url_host(url), url_path(url)
    length = F.greatest(F.length(url), F.lit(1))
    share = lambda c: (F.length("_u") - F.length(F.replace(F.col("_u"), c))) / F.greatest(F.length("_u"), F.lit(1))
    entropy = F.aggregate(
        F.array_distinct(F.filter(F.split(F.col("_u"), ""), lambda c: c != "")), F.lit(0.0), lambda s, c: s - share(c) * F.log2(share(c))
    )
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    columns = {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "depth": F.size(F.filter(F.split(path, "/"), lambda p: p != "")),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / length,
        "entropy": entropy,
        "parameters": F.size(F.filter(F.split(query, "&"), lambda p: p != "")),
        "hyphens": F.length(F.regexp_replace(host, "[^-]", "")),
        "_suffix": host_suffix(host),
    }
    columns = {k: v.cast("double") if k != "_suffix" else v for k, v in columns.items()}
    return urls.withColumn("_u", url).withColumns(columns).drop("_u")


class UrlClassifier:
    """Boosted trees on lexical features, with per-suffix rates learned from the same labels.

    ``fit`` takes URLs with a label of 1 (unwanted) or 0.  With labels of one kind only, every
    URL gets that label; without any, 0.  Rows without a URL or label are not learned from.
    """

    def __init__(self, url_column: str = "url", label_column: str = "label", trees: int = 10, depth: int = 4, seed: int = 7):
        self.url_column, self.label_column = url_column, label_column
        self.trees, self.depth, self.seed = trees, depth, seed
        self.model: GBTClassificationModel | None = None
        self.constant = 0.0

    def _features(self, urls: DataFrame) -> DataFrame:
        rows = lexical_features(urls, self.url_column).join(self.suffixes, "_suffix", "left")
        rows = rows.fillna({"suffix_rate": self.base_rate, "suffix_count": 0.0})
        return VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(rows).drop(*FEATURES, "_suffix")

    def fit(self, labelled: DataFrame, training_urls: int = TRAINING_URLS) -> UrlClassifier:
        """Learn suffix rates from all labelled URLs, and trees from about ``training_urls`` of them.

        These are picked by a hash of the URL.  If they all have one label although others exist,
        no tree can be learned and every URL gets the share of unwanted ones.
        """
        rows = labelled.select(F.col(self.url_column), F.col(self.label_column).cast("double").alias("_label")).dropna()
        rows = materialize(rows, "url_filter")
        n, ones = rows.agg(F.count("*"), F.sum("_label")).first()
        self.base_rate = (ones or 0.0) / max(n, 1)
        suffix = host_suffix(url_host(F.col(self.url_column)))
        self.suffixes = materialize(
            rows.groupBy(suffix.alias("_suffix")).agg(
                ((F.sum("_label") + 10 * self.base_rate) / (F.count("*") + 10)).alias("suffix_rate"),
                F.log1p(F.count("*")).alias("suffix_count"),
            ),
            "url_filter",
        )
        self.constant = self.base_rate
        if n > training_urls:
            rows = rows.where(F.pmod(F.xxhash64(self.url_column), F.lit(1_000_000)) < F.lit(1_000_000.0 * training_urls / n))
        training = materialize(self._features(rows), "url_filter").cache()
        if training.select("_label").distinct().count() < 2:
            return self
        trees = GBTClassifier(featuresCol="_features", labelCol="_label", maxIter=self.trees, maxDepth=self.depth, seed=self.seed)
        self.model = trees.fit(training)
        training.unpersist()
        return self

    def predict(self, urls: DataFrame) -> DataFrame:
        """Add ``unwanted``, the probability that a URL is unwanted; replaces such a column."""
        urls = urls.drop("unwanted")
        if self.model is None:
            return urls.withColumn("unwanted", F.lit(self.constant))
        scored = self.model.setProbabilityCol("_probability").setRawPredictionCol("_raw").setPredictionCol("_prediction").transform(self._features(urls))
        return scored.withColumn("unwanted", vector_to_array("_probability")[1]).select(*urls.columns, "unwanted")


def judge_urls(
    urls: DataFrame, rules: Sequence[tuple[str, str, str]], labelled: DataFrame, url_column: str = "url", threshold: float = 0.5
) -> DataFrame:
    """Judge every URL by the longest rule that fits it, or else by a classifier.

    The classifier is trained on ``labelled`` (the URL column and ``label``).  Adds ``host``,
    ``path``, ``rule``, ``verdict`` (allow or block) and ``unwanted`` (the classifier's
    probability), replacing columns of the same names.  NULL URLs and those without ``://`` have
    an empty host and path and fit no rule, so the classifier judges them.
    """
    scored = UrlClassifier(url_column).fit(labelled).predict(urls.drop("host", "path", "rule", "verdict"))
    url = F.col(url_column)
    judged = scored.withColumn("host", url_host(url)).withColumn("path", url_path(url))
    judged = judged.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("unwanted") >= threshold, "block").otherwise("allow")
    return judged.withColumn("rule", F.col("_rule.rule")).withColumn("verdict", F.coalesce("_rule.verdict", own)).drop("_rule")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL.

    The crawl comes without labelled URLs, so those whose host names a known unwanted trade are
    labelled as unwanted and all others as wanted.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    unwanted = url_host(F.col("url")).rlike(rf"\b({'|'.join(UNWANTED_WORDS)})\b")
    labelled = pages.select("url", unwanted.cast("int").alias("label"))
    return judge_urls(pages, PAGE_RULES, labelled).select("page_id", "host", "path", "rule", "verdict", "unwanted")
