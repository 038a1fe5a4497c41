"""URL filtering: allow and block rules first, gradient-boosted trees on lexical features for the rest."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.sources.tables import materialize, read_table

# host, path, verdict; a rule covers subdomains and every path that begins with its own
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
TRAIN_ROWS = 20_000  # labelled urls learned from at most
FEATURES = ["url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio", "entropy",
            "parameters", "hyphens", "suffix_share", "suffix_block_rate"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty when it is null or has no ``://``."""
    def part(pattern: str) -> Column:
        return F.coalesce(F.regexp_extract(url, "(?s)^.*?://" + pattern, 1), F.lit(""))
    return (F.translate(part("([^/?#]*)"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            part("[^/?#]*([^?#]*)"))


def matching_rule(rules=URL_RULES) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of ``rule`` and ``verdict``; else null."""
    longest_first = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    return F.coalesce(*[
        F.when(((F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host)))
               & F.startswith(F.col("path"), F.lit(path)),
               F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")))
        for host, path, verdict in longest_first])


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds the features that can be read off ``url``, ``host`` and ``path`` alone, and the host's ``suffix``."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))

    def count(text: Column, character: str) -> Column:
        return F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))

    entropy = F.expr("""aggregate(array_distinct(split(coalesce(url, ''), '')), 0D, (total, c) ->
        total - IF(c = '', 0D, (length(url) - length(replace(url, c, ''))) / length(url)
                               * log2((length(url) - length(replace(url, c, ''))) / length(url))))""")
    digits = reduce(lambda a, b: a + b, [count(url, d) for d in "0123456789"])
    return urls.withColumns({
        "url_length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "host_depth": count(F.col("host"), "."), "path_depth": count(F.col("path"), "/"),
        "digit_ratio": digits / size, "entropy": F.coalesce(entropy, F.lit(0.0)),
        "parameters": count(url, "=") + count(url, "&"), "hyphens": count(F.col("host"), "-"),
        "suffix": F.substring_index("host", ".", -1)})


def suffix_statistics(labelled: DataFrame) -> DataFrame:
    """For each host suffix among the labelled urls: its share of them and its smoothed rate of blocked ones."""
    total = labelled.agg(F.count("*").alias("n"), F.sum("label").alias("blocked")).first()
    base = ((total["blocked"] or 0) + 1) / (total["n"] + 2)
    return labelled.groupBy("suffix").agg(
        (F.count("*") / max(total["n"], 1)).alias("suffix_share"),
        ((F.sum("label") + 10 * base) / (F.count("*") + 10)).alias("suffix_block_rate"))


def judge_urls(urls: DataFrame, rules=URL_RULES, train_rows: int = TRAIN_ROWS, seed: int = 0) -> DataFrame:
    """Every row of ``urls`` (page_id, url) with ``host, path, rule, verdict, block_probability``.

    A url that a rule covers gets the rule's verdict.  These urls also are the
    labelled examples from which the trees learn to judge the others.  Host
    suffixes are counted over all of them; the trees are fitted on at most
    ``train_rows``, picked by a hash of the url.  The host and path themselves
    are not features, only their form.

    A null url, or one without ``://``, has an empty host and path and is
    judged by its form.  Where the rules cover no url, the model has nothing to learn
    from and allows; where they give one verdict only, it repeats that.
    Repeated rows get equal verdicts.  Other columns are not looked at.
    """
    host, path = url_parts(F.col("url"))
    judged = (urls.select("page_id", "url", host.alias("host"), path.alias("path"))
              .withColumn("match", matching_rule(rules)))
    labelled = (judged.where("match IS NOT NULL")
                .withColumn("label", (F.col("match.verdict") == "block").cast("double")))
    sample = labelled.orderBy(F.xxhash64(F.lit(seed), "url"), "page_id").limit(train_rows)
    sample = materialize(lexical_features(sample), "url-sample")
    suffixes = materialize(suffix_statistics(lexical_features(labelled).select("suffix", "label")), "url-suffixes")
    labels = [r["label"] for r in sample.select("label").distinct().collect()]

    def vectors(rows: DataFrame) -> DataFrame:
        known = rows.join(suffixes, "suffix", "left").fillna(
            {"suffix_share": 0.0, "suffix_block_rate": 0.5})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)

    if len(labels) == 2:
        model = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.2, seed=seed, maxMemoryInMB=64).fit(
            vectors(sample).select("features", "label").coalesce(4))
        scored = model.transform(vectors(lexical_features(judged)))
        probability = vector_to_array("probability")[1]
    else:
        scored, probability = judged, F.lit(labels[0] if labels else 0.0)
    return scored.withColumn("block_probability", probability).select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")).alias("verdict"),
        "block_probability")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for the url of every page."""
    return judge_urls(read_table(spark, folder, "pages"))
