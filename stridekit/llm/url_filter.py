"""URL filtering: rules for hosts and paths, and boosted trees for the URLs that no rule names.

A rule like ``example.com/en/`` fits its host, all subdomains of it, and
every path that starts with the rule's path; the longest fitting rule wins.
URLs with a rule are the labelled examples.  Gradient-boosted trees learn
from their lexical features and judge the rest.  Features, training and
prediction are DataFrame and MLlib operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridekit.llm.staging import stage

RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))
TRAINING_ROWS = 20_000
FEATURES = ("n_chars", "host_chars", "host_labels", "depth", "digit_ratio", "entropy", "parameters", "hyphens",
            "extension", "suffix_share")


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty for null or without it."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def url_host(url: Column) -> Column:
    """Host with A-Z in lower case, port and user name included."""
    return F.translate(F.regexp_extract(after_scheme(url), r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Path up to ``?``, ``#`` or the end."""
    return F.regexp_extract(after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (verdict, rule) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def character_entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size
    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                       lambda total, c: total - F.when(c != "", share(c) * F.log2(share(c))).otherwise(0.0))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the columns of ``FEATURES`` to rows with url, host and path."""
    url = F.coalesce("url", F.lit(""))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    suffix = F.substring_index("host", ".", -1)
    shares = urls.groupBy(suffix.alias("suffix")).count()
    total = shares.agg(F.sum("count").alias("total"))
    shares = shares.crossJoin(total).select("suffix", (F.col("count") / F.col("total")).alias("suffix_share"))
    return urls.withColumns({
        "n_chars": F.length(url).cast("double"), "host_chars": F.length("host").cast("double"),
        "host_labels": count(F.col("host"), r"\."), "depth": count(F.col("path"), "/"),
        "digit_ratio": count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
        "entropy": character_entropy(url), "parameters": count(url, "[?&]"), "hyphens": count(url, "-"),
        "extension": F.col("path").rlike(r"\.[A-Za-z0-9]+$").cast("double"), "suffix": suffix,
    }).join(shares, "suffix", "left").drop("suffix")


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
                training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Judge the url of every row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule (null when none fits), verdict (allow
    or block) and block_score (the trees' probability; null under a rule).
    The trees are trained on at most about ``training_rows`` labelled URLs,
    chosen by hash.  A null url, or one without ``://``, has an empty host
    and path and is judged by the trees.  When all labels are alike they are
    the verdict for the rest, and without any label the rest is allowed.
    Repeated rows are judged each; other columns are ignored.
    """
    urls = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    rows = stage(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(lexical_features(urls))
                 .select("page_id", "url", "host", "path", "found", "features"), "url-features")
    labels = {r.verdict: r["count"] for r in rows.filter("found is not null").groupBy("found.verdict").count().collect()}
    if len(labels) < 2:
        judged = rows.withColumn("block_score", F.lit(float("block" in labels)))
    else:
        judged = _boosted_trees(rows, sum(labels.values()), training_rows).transform(rows).withColumn(
            "block_score", vector_to_array("probability")[1])
    by_score = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", by_score).alias("verdict"),
                         F.when(F.col("found").isNull(), F.col("block_score")).alias("block_score"))


def _boosted_trees(rows: DataFrame, labelled: int, most: int):
    share = min(1.0, most / labelled)
    chosen = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(share * 1_000_000)
    examples = (rows.filter(F.col("found").isNotNull() & chosen)
                .select("features", (F.col("found.verdict") == "block").cast("double").alias("label")))
    trees = GBTClassifier(maxIter=12, maxDepth=4, seed=7, featureSubsetStrategy="all")
    return trees.fit(stage(examples.coalesce(4), "url-examples"))
