"""URL filter: fixed host and path rules, and a model of character n-grams for what no rule covers."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import hash_sample, keep, read_table

#: Verdict, host and start of the path. A rule holds for the host and its subdomains; the longest one decides.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: The model learns from about so many labelled URLs at most.
TRAINING_ROWS = 20_000
GRAMS, FEATURES = (3, 4), 1 << 14


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, in lower case (A to Z), and path of a URL; both empty if it is null or has no ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that holds, as a struct of ``verdict`` and ``rule``; null if none does."""
    found = F.lit(None)
    for verdict, at, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        holds = ((host == at) | host.endswith(f".{at}")) & path.startswith(start)
        found = F.when(holds, F.struct(F.lit(verdict).alias("verdict"), F.lit(at + start).alias("rule"))).otherwise(found)
    return found


def url_grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, marked by where they stand."""
    def grams(characters: Column, n: int, mark: str) -> Column:
        starts = F.slice(characters, F.lit(1), F.greatest(F.size(characters) - (n - 1), F.lit(0)))
        return F.transform(starts, lambda first, i: F.concat(F.lit(mark), first, *[F.get(characters, i + k) for k in range(1, n)]))

    def all_grams(text: Column, mark: str) -> Column:
        # The text is split once, and its characters are looked up in the array: to find one in a text takes time in proportion to its place.
        return F.flatten(F.transform(F.array(F.split(text, "")), lambda characters: F.concat(*[grams(characters, n, mark) for n in GRAMS])))

    framed = [(F.concat(F.lit("^"), host, F.lit("$")), "h"), (F.concat(F.lit("^"), path, F.lit("$")), "p")]
    return F.concat(*[all_grams(text, mark) for text, mark in framed])


def _hashed(urls: DataFrame) -> DataFrame:
    grams = urls.withColumn("_grams", url_grams(F.col("host"), F.col("path")))
    return HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True).transform(grams)


def train_url_model(labelled: DataFrame, rows: int = TRAINING_ROWS) -> LogisticRegressionModel | None:
    """Logistic regression on the hashed n-grams of ``host`` and ``path``; ``label`` is 1 for URLs to block.

    It takes about ``rows`` distinct labelled URLs, chosen by a hash.  URLs labelled
    both ways count as ones to block.  Without URLs there is no model.
    """
    urls = labelled.groupBy(F.struct("host", "path").alias("url")).agg(F.max(F.col("label").cast("double")).alias("label"))
    sample = keep(hash_sample(urls, "url", rows).select("url.*", "label"))
    if sample.isEmpty():
        return None
    return LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.01, maxIter=50).fit(_hashed(sample))


def score_urls(urls: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """``urls`` with ``score``, the probability that the URL is one to block; 0 without a model."""
    if model is None:
        return urls.withColumn("score", F.lit(0.0))
    scored = model.setProbabilityCol("_probability").setRawPredictionCol("").setPredictionCol("").transform(_hashed(urls))
    share = vector_to_array("_probability")[1] if model.numClasses > 1 else F.lit(0.0)
    return scored.withColumn("score", share).drop("_grams", "_features", "_probability")


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every row of ``pages``.

    A rule's verdict holds where one fits; the model decides on the other URLs.
    It is trained from ``labelled`` (``url``, ``label``), or without that table
    from the URLs that the rules decide.  Null and malformed URLs have an empty
    host and path and are judged like any other.
    """
    def parted(table: DataFrame, *columns) -> DataFrame:
        host, path = split_url(F.col("url"))
        return table.select(*columns, host.alias("host"), path.alias("path"))

    urls = parted(pages, "page_id").withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    known = urls.where("_rule is not null").withColumn("label", F.col("_rule.verdict") == "block") if labelled is None else parted(labelled, "label")
    judged = score_urls(urls, train_url_model(known))
    verdict = F.coalesce(F.col("_rule.verdict"), F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"), "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return filter_urls(read_table(spark, folder, "pages"))
