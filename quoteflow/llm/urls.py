"""Filter web addresses by a list of rules and, where none applies, by a classifier.

The classifier is a gradient-boosted tree model over what an address looks like: lengths, depth,
share of digits, entropy, parameters, and how often labelled addresses with the same host ending
are bad. It is trained from labelled addresses.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)$"
FEATURES = ["url_chars", "host_chars", "path_chars", "labels", "depth", "hyphens", "digit_share", "host_entropy", "parameters",
            "rate_1", "rate_2", "rate_3"]


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (``host/path``) that fits a host or its parent domains, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _ending(host: Column, labels: int) -> Column:
    return F.substring_index(host, ".", -labels)


def _entropy(text: Column) -> Column:
    chars = F.filter(F.split(text, ""), lambda c: c != "")
    shares = F.transform(F.array_distinct(chars), lambda c: F.size(F.filter(chars, lambda x: x == c)) / F.size(chars))
    return F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p))


def look(urls: DataFrame) -> DataFrame:
    """Add the lexical features to rows with ``url``, ``host`` and ``path``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    return urls.withColumns({
        "url_chars": F.length(url), "host_chars": F.length("host"), "path_chars": F.length("path"),
        "labels": F.regexp_count("host", F.lit("[.]")), "depth": F.regexp_count("path", F.lit("/[^/]")),
        "hyphens": F.regexp_count("host", F.lit("-")), "digit_share": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "host_entropy": _entropy(F.col("host")), "parameters": F.regexp_count(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit("[^&]+")),
    })


class UrlClassifier:
    """Gradient-boosted trees over lexical features of addresses."""

    def __init__(self, labelled: DataFrame, max_rows: int = 20_000, trees: int = 12, depth: int = 4):
        """``labelled`` has url, host, path and ``bad`` (0 or 1); ``max_rows`` of them, chosen by hash, are used."""
        sample = (labelled.select("url", "host", "path", F.col("bad").cast("double").alias("bad"))
                  .orderBy(F.xxhash64("url"), "url").limit(max_rows))
        self.rate = sample.agg(F.avg("bad")).first()[0] or 0.0
        # Endings of the sampled hosts only, so at most max_rows for each number of labels.
        endings = sample.select("bad", F.explode(F.array(*(F.struct(F.lit(k).alias("labels"), _ending(F.col("host"), k).alias("ending")) for k in (1, 2, 3)))).alias("e"))
        self.endings = (endings.groupBy("e.labels", "e.ending").agg(((F.sum("bad") + 2 * self.rate) / (F.count("*") + 2)).alias("rate")))
        self.endings = labelled.sparkSession.createDataFrame(self.endings.collect(), "labels int, ending string, rate double")
        self.vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        self.model = None
        if 0 < self.rate < 1:
            self.model = GBTClassifier(labelCol="bad", maxIter=trees, maxDepth=depth, seed=7).fit(self.vectors.transform(self._features(sample)))

    def _features(self, urls: DataFrame) -> DataFrame:
        rows = look(urls)
        for k in (1, 2, 3):
            known = self.endings.where(F.col("labels") == k).select(F.col("ending").alias("__ending"), F.col("rate").alias(f"rate_{k}"))
            rows = rows.join(F.broadcast(known), _ending(F.col("host"), k) == F.col("__ending"), "left").drop("__ending")
        return rows.fillna(self.rate, [f"rate_{k}" for k in (1, 2, 3)])

    def predict(self, urls: DataFrame) -> DataFrame:
        """Add ``bad`` to rows with url, host and path; with one class in training, that class."""
        if self.model is None:
            return urls.withColumn("bad", F.lit(self.rate >= 1))
        scored = self.model.transform(self.vectors.transform(self._features(urls)))
        return scored.withColumn("bad", F.col("prediction") == 1).drop(*FEATURES, "features", "rawPrediction", "probability", "prediction")


def filter_urls(pages: DataFrame, rules: dict[str, str], bad_words: list[str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every address: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` maps ``host/path`` prefixes to allow or block; the longest that fits decides. Other
    addresses are judged by a classifier that learns from all given ones, labelled bad where the
    host has one of ``bad_words`` between dots or hyphens. An address that is null or has no
    ``://`` has an empty host and path and is judged likewise. Other columns are ignored.
    """
    url = F.col(f"`{url_col}`").cast("string")
    parts = pages.select(F.col(f"`{id_col}`").alias("page_id"), url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
    bad = F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, bad_words)))
    classifier = UrlClassifier(parts.where("host <> ''").withColumn("bad", bad.cast("int")))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = F.lit(None).cast("string")
    for name, verdict in rules.items():
        ruled = F.when(F.col("rule") == name, F.lit(verdict)).otherwise(ruled)
    judged = classifier.predict(parts).withColumn("rule", rule)
    return judged.select("page_id", "host", "path", "rule", F.coalesce(ruled, F.when(F.col("bad"), "block").otherwise("allow")).alias("verdict"))
