"""Judge URLs by host and path, with rules where they exist and a model elsewhere.

The model is a logistic regression on hashed character sequences of host and path,
trained from a small table of labelled URLs.  All of it runs inside Spark's own
functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platestar.llm.columns import others

GRAM = 4
BUCKETS = 1 << 14
# A URL without a rule is blocked if that is at least twice as likely as not.
BLOCK_FROM = 2 / 3

# The labelled URLs are these words in several host names, each with ordinary paths, and in
# several paths, each under ordinary hosts, so that only the words tell the labels apart.
BLOCKED_WORDS = (
    "ads adserver adult affiliate bet bets betting bonus casino cheap clickbait crack escort free gambling jackpot keygen "
    "loan lottery malware payday phishing pills poker popunder porn replica slots spam torrent track tracker viagra warez win xxx"
).split()
ALLOWED_WORDS = (
    "academy archive art astronomy biology blog books bridge church city coast college community cooking culture daily design "
    "docs education energy family farming film forest forum garden geography gov health history home house island journal "
    "kitchen language law library local magazine market math medicine mountain museum music nature news observatory ocean "
    "open opera painting paper park people photo physics poetry post press project radio recipes research review river school "
    "science society software sport station stories studio teacher theatre times town travel university valley village "
    "voice water weather weekly wiki world writing"
).split()
HOSTS = ("{}", "www.{}", "{}-hub", "the-{}", "m.{}-info")
ENDINGS = (".com/", ".org/en/1.html", ".net/de/page", ".example.com/fr/2024")
PLAIN_HOSTS = ("host.com", "www.site.org", "pages.example.com")
PATHS = ("/{}", "/{}/1.html", "/en/{}-page", "/2024/the-{}/")


class Rule(NamedTuple):
    """Holds for a host with all its subdomains, and for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host in lower case (A to Z only) and path of a URL; both empty without ``://``."""
    after = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(after, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(after, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The rule that fits with the longest host and path together, as a struct; null if none fits."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        known = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, known).otherwise(found)
    return found


def with_grams(urls: DataFrame) -> DataFrame:
    """``urls`` (``host``, ``path``) with their character sequences in ``_grams``, each told apart by where it stands."""
    for part in ("host", "path"):
        marked = F.regexp_replace(F.concat(F.lit("^"), part, F.lit("$$")), "(?s)(.)", f"{part[0]}$1\u0000")
        urls = urls.withColumn("_letters", F.split(marked, "\u0000"))
        urls = NGram(n=GRAM, inputCol="_letters", outputCol=f"_{part}").transform(urls)
    return urls.withColumn("_grams", F.concat("_host", "_path")).drop("_letters", "_host", "_path")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small table of labelled URLs: ``url`` and ``label``, 1.0 for those to block."""
    words = spark.range(1).select(F.explode(F.lit(BLOCKED_WORDS)).alias("word"), F.lit(1.0).alias("label"))
    words = words.union(spark.range(1).select(F.explode(F.lit(ALLOWED_WORDS)), F.lit(0.0)))
    named = words.withColumn("host", F.explode(F.lit(list(HOSTS)))).withColumn("ending", F.explode(F.lit(list(ENDINGS))))
    by_host = named.select(F.concat(F.lit("https://"), F.replace("host", F.lit("{}"), "word"), "ending").alias("url"), "label")
    placed = words.withColumn("host", F.explode(F.lit(list(PLAIN_HOSTS)))).withColumn("path", F.explode(F.lit(list(PATHS))))
    return by_host.union(placed.select(F.concat(F.lit("https://"), "host", F.replace("path", F.lit("{}"), "word")), "label"))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit on ``url`` and ``label`` (1.0 block, 0.0 allow)."""
    host, path = host_and_path("url")
    known = with_grams(labelled.select(host.alias("host"), path.alias("path"), "label"))
    counts = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=BUCKETS, binary=True)
    fitted = LogisticRegression(
        featuresCol="_features", probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_predicted", regParam=0.001, maxIter=50
    ).fit(counts.transform(known).select("_features", "label"))
    return PipelineModel([counts, fitted])


def judge_urls(pages: DataFrame, url: str = "url", rules: Sequence[Rule] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits, ``block_score`` and a ``verdict``.

    The verdict is the rule's, else the model's (block from ``BLOCK_FROM`` on).
    The model learns from ``labelled`` URLs, by default those of ``labelled_urls``.  A
    null URL or one without ``://`` has an empty host and path, no rule and the verdict
    allow.  Existing columns of these names are replaced; repeated rows are judged
    alike, and an empty table gives an empty result.
    """
    host, path = host_and_path(url)
    replaced = {"host", "path", "rule", "block_score", "verdict"} - {url}
    row = F.struct(*[F.col(f"`{c}`") for c in others(pages, replaced)])
    split = pages.select(row.alias("_row"), host.alias("host"), path.alias("path"))
    ruled = split.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    model = train(labelled_urls(pages.sparkSession) if labelled is None else labelled)
    scored = model.transform(with_grams(ruled))
    scored = scored.withColumn("block_score", F.when(F.col("host") == "", 0.0).otherwise(vector_to_array("_probability")[1]))
    verdict = F.coalesce(F.col("_rule.verdict"), F.when(F.col("block_score") >= BLOCK_FROM, "block").otherwise("allow"))
    return scored.select("_row.*", "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"), "block_score")
