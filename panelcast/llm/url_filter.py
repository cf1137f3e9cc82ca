"""Allow or block web pages by their URL.

Hand-written rules decide the hosts and paths they name, the most specific one
first. A logistic regression on hashed character trigrams of host and path
judges all other URLs; it learns from a small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Prefixes ``host/path`` with their verdicts; a host covers its subdomains.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z
    lower-cased; empty without ``://`` or for null."""
    upper, lower = (F.lit("".join(map(chr, range(a, a + 26)))) for a in (65, 97))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.call_function("translate", host, upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. Rules are a short, fixed list."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        inside = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(inside & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def trigrams(text: Column) -> Column:
    """All runs of three characters, found in one pass over the text."""
    return F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), F.lit(1))


def _features(urls: DataFrame) -> DataFrame:
    """Hashed counts of the trigrams of ``^host`` and ``path$``."""
    grams = trigrams(F.concat(F.lit("^"), "host", F.lit(" "), "path", F.lit("$")))
    return HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 14).transform(urls.withColumn("grams", grams))


def train_url_model(labelled: DataFrame):
    """Fit on ``labelled(host, path, label)`` with label 1 for block.

    Returns None when the labels do not hold both classes.
    """
    if labelled.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(regParam=0.001, maxIter=50).fit(_features(labelled))


def filter_urls(
    pages: DataFrame, labelled: DataFrame | None = None, rules: dict[str, str] = RULES, max_labelled: int = 20_000
) -> DataFrame:
    """Judge every row of ``pages(page_id, url)``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` and ``block_score``, the model's probability, null where a rule
    decides. ``labelled(url, label)`` trains the model; by default it is a
    sample of about ``max_labelled`` different URLs that the rules decide. Without both
    labels the other URLs are allowed. Null URLs have an empty host and path
    and are judged like any other. Repeated rows and other columns do no harm.
    """
    parts = lambda df, *more: df.select(*more, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = parts(pages, "page_id").withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    urls = urls.withColumn("verdict", verdict)
    if labelled is not None:
        known = parts(labelled, F.col("label").cast("double").alias("label"))
    else:
        decided, place = urls.where("rule is not null"), F.xxhash64("host", "path")
        share = min(1.0, max_labelled / max(1, decided.agg(F.approx_count_distinct(place)).first()[0]))
        known = decided.where(F.pmod(place, F.lit(1_000_000)) < round(share * 1_000_000))
        known = known.select("host", "path", (F.col("verdict") == "block").cast("double").alias("label")).distinct()
    model = train_url_model(known)
    out = ["page_id", "host", "path", "rule"]
    if model is None:
        return urls.select(*out, F.coalesce("verdict", F.lit("allow")).alias("verdict"), F.lit(None).cast("double").alias("block_score"))
    judged = model.transform(_features(urls))
    score = vector_to_array("probability")[1]
    return judged.select(
        *out,
        F.coalesce("verdict", F.when(score > 0.5, "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("rule").isNull(), score).alias("block_score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page."""
    return filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
