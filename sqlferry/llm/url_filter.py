"""Judge page addresses: explicit rules first, a learned classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path, fitted on a small table of labelled addresses.  It is fitted by Spark ML and
applied as a plain column expression, so judging pages is one map-only pass.

An address is cut by hand-made rules rather than a parser, because crawled addresses
are often broken: the host runs from the first ``://`` to the next ``/``, ``?``, ``#``
or the end; the path follows, up to ``?``, ``#`` or the end.  NULL and texts without
``://`` have an empty host and path; the classifier still judges them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlferry.llm.words import ascii_lower, carry_row, let

# Example addresses by topic, written for this table: what a crawl for prose should
# skip, and ordinary sites.  Hosts are reserved example names.
BLOCKED = (
    "casino-royal", "online-casino", "win-casino", "poker-bonus", "free-slots", "slots-jackpot", "best-bets",
    "sports-betting", "free-bets", "adult-video", "adult-dating", "xxx-cams", "porn-tube", "hot-sex", "spam-links",
    "link-farm", "spam-offers", "cheap-pills", "viagra-store", "payday-loans", "warez-crack", "torrent-keygen",
    "free-prizes", "click-win-money", "replica-watches", "malware-download",
)
ALLOWED = (
    "news", "library", "university", "museum", "weather", "science", "history", "garden", "recipes", "city-council",
    "health", "travel", "docs", "wiki", "blog.writer", "forum.cycling", "journal", "school", "music", "photos",
    "research", "the-times", "station", "theatre", "nature", "mountain",
)
PATHS = ("/", "/en/12", "/de/345.html", "/fr/78/", "/es/901", "/2024/05/article.html")


@dataclass(frozen=True)
class Rule:
    """``verdict`` for ``host`` and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in table of labelled addresses: ``url``, ``blocked`` (0 or 1)."""
    rows = []
    for blocked, names in ((1, BLOCKED), (0, ALLOWED)):
        for i, name in enumerate(names):
            for k in (0, 1, 2):
                path = PATHS[(i + k) % len(PATHS)]
                rows.append((f"https://{('', 'www.', 'm.')[k]}{name}.example.{('com', 'org', 'net')[(i + k) % 3]}{path}", blocked))
    return spark.createDataFrame(rows, "url string, blocked int")


def host(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def gram_buckets(text: Column, sizes: tuple[int, ...], buckets: int) -> Column:
    """Hash buckets of the distinct character n-grams of ``text``."""
    grams = [
        F.when(
            F.length(text) >= n,
            F.transform(
                F.sequence(F.lit(1), F.length(text) - (n - 1)),
                lambda i, n=n: F.pmod(F.xxhash64(F.substring(text, i, F.lit(n))), F.lit(buckets)).cast("int"),
            ),
        ).otherwise(F.array().cast("array<int>"))
        for n in sizes
    ]
    return F.array_distinct(F.concat(*grams))


def _features(df: DataFrame, sizes: tuple[int, ...], buckets: int) -> DataFrame:
    """Add ``grams`` from columns ``host`` and ``path``; host and path keep apart by their marks."""
    return df.withColumn("address", F.concat(F.lit("^"), "host", F.lit("$ "), F.lower("path"))).withColumn(
        "grams", gram_buckets(F.col("address"), sizes, buckets)
    ).drop("address")


@dataclass(frozen=True)
class UrlModel:
    weights: tuple[float, ...]
    intercept: float
    sizes: tuple[int, ...]

    def blocked_probability(self, grams: Column) -> Column:
        # The optimizer folds this once into an array constant, whatever its length.
        table = F.split(F.lit(",".join(f"{w:.6g}" for w in self.weights)), ",").cast("array<double>")
        total = F.aggregate(F.transform(grams, lambda g: F.get(table, g)), F.lit(0.0), lambda a, x: a + x)
        return 1 / (1 + F.exp(-(total + self.intercept)))


def fit(labelled: DataFrame, sizes: tuple[int, ...] = (3, 4, 5), buckets: int = 2048, penalty: float = 0.0003) -> UrlModel:
    """Fit on ``labelled`` (``url``, ``blocked``); rows without a label are ignored."""
    df = labelled.where("blocked IS NOT NULL").select(
        F.col("blocked").cast("double").alias("label"), host(F.col("url")).alias("host"), path(F.col("url")).alias("path")
    )
    df = _features(df, sizes, buckets)
    every = F.sequence(F.lit(0), F.lit(buckets - 1))
    dense = let(F.col("grams"), lambda g: F.transform(every, lambda i: F.array_contains(g, i).cast("double")))
    df = df.select("label", array_to_vector(dense).alias("features")).persist()
    model = LogisticRegression(regParam=penalty, maxIter=60, standardization=False).fit(df)
    df.unpersist()
    return UrlModel(tuple(float(x) for x in model.coefficients), float(model.intercept), sizes)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL if none fits.

    ``rules`` is a hand-kept list; it is compared within the row, so nothing is joined.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: list[Rule], model: UrlModel, url: str = "url", threshold: float = 0.5) -> DataFrame:
    """Judge every row of ``pages``: ``row`` (the input columns), ``host``, ``path``, ``rule``, ``verdict``, ``blocked_score``."""
    df = carry_row(pages)
    at = F.col(f"row.`{url}`")
    df = df.withColumn("host", host(at)).withColumn("path", path(at))
    df = _features(df, model.sizes, len(model.weights))
    df = df.withColumn("blocked_score", model.blocked_probability(F.col("grams"))).drop("grams")
    df = df.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    learned = F.when(F.col("blocked_score") >= threshold, "block").otherwise("allow")
    return df.select(
        "row", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", learned).alias("verdict"), "blocked_score",
    )
