"""Allow or block web pages by their URL.

Rules on host and path prefixes decide where they apply, the longest first. All
other URLs are judged by a logistic regression on hashed character n-grams of
host and path, trained from a small table of labelled URLs. Everything runs as
DataFrame operations and Spark ML inside the JVM.

Defined cases: a NULL URL or one without ``://`` has an empty host and path and
is judged by the model like any other, which finds no n-gram in it and goes by
the share of blocked URLs it learned from. Rules of equal length are tried in
the order of their text.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.sources.store import new_run_folder

NGRAMS = (3, 4, 5)
BUCKETS = 1 << 14

RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

# Labelled URLs to learn from where the user has none of their own.
BLOCKED_URLS = (
    "http://www.casino-royal-bonus.example/slots/play",
    "http://online-casino.example/win/jackpot",
    "http://free-bets-today.example/sports/odds",
    "https://best-bets.example/poker/bonus",
    "http://cheap-pills-online.example/buy",
    "http://pills-without-prescription.example/cheap/order",
    "http://adult-videos.example/watch",
    "http://www.adult-x-rated.example/cams/live",
    "http://ads-server.example/track/click",
    "http://ad-track-pixel.example/ads/banner",
    "http://spam-links-farm.example/seo/backlinks",
    "http://link-farm.example/spam/submit",
    "http://casino-lucky.example/roulette",
    "http://m.casino-spin.example/blackjack",
    "http://bets-live.example/casino/offers",
    "http://discount-pills.example/cheap/shipping",
    "http://adult-dating.example/chat",
    "http://www.adult-x.example/gallery",
    "http://ads-network.example/popunder",
    "http://cdn.track-ads.example/pixel",
    "http://spam-farm.example/guestbook",
)
ALLOWED_URLS = (
    "https://www.city-library.example/catalogue/books",
    "https://news.daily-herald.example/world/politics",
    "https://www.university.example/research/physics",
    "https://blog.gardening.example/spring/seeds",
    "https://docs.software.example/guide/install",
    "https://museum.example/collections/paintings",
    "https://weather.example/forecast/week",
    "https://www.recipes.example/soups/lentil",
    "https://history.example/articles/medieval",
    "https://m.travel-notes.example/trains/alps",
    "https://www.health-ministry.example/advice/sleep",
    "https://school.example/lessons/maths",
    "https://forum.cycling.example/threads/repairs",
    "https://www.parliament.example/records/debates",
    "https://encyclopedia.example/wiki/volcano",
    "https://blog.astronomy.example/telescopes",
    "https://shop.stationery.example/pencils",
    "https://www.music-school.example/violin/scores",
    "https://en.dictionary.example/words/letter",
    "https://www.farmers-union.example/harvest/report",
    "https://open-data.example/datasets/rivers",
    "https://theatre.example/plays/season",
    "https://www.science-journal.example/issues/biology",
    "https://maps.example/regions/north",
    "https://city-hall.example/permits",
    "https://www.art-museum.example/visit",
    "https://data-archive.example/census/tables",
    "https://river-valley-school.example/timetable",
    "https://tree-nursery.example/apples",
    "https://old-town-choir.example/concerts",
    "https://blog.bird-watching.example/herons",
    "https://state-library.example/maps",
)


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]], part: int) -> Column:
    """Part 0 (text) or 1 (verdict) of the longest rule for this host or a domain above it, else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        domain, slash, prefix = rule[0].partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + prefix)
        found = F.when(fits, F.lit(rule[part])).otherwise(found)
    return found


def _ngrams(text: Column, mark: str) -> Column:
    """Character n-grams of the text between two marks, told apart by ``mark``."""
    marked = F.concat(F.lit(mark), text, F.lit(mark))
    grams = [
        F.when(F.length(marked) < n, F.array().cast("array<string>")).otherwise(
            F.transform(F.sequence(F.lit(1), F.length(marked) - (n - 1)), lambda i, n=n: F.concat(F.lit(mark), F.substring(marked, i, F.lit(n))))
        )
        for n in NGRAMS
    ]
    return F.concat(*grams)


def with_features(urls: DataFrame) -> DataFrame:
    """Adds hashed n-gram ``features`` to rows with ``host`` and ``path``."""
    hashing = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="ngrams", outputCol="features")
    return hashing.transform(urls.withColumn("ngrams", F.concat(_ngrams(F.col("host"), "^"), _ngrams(F.col("path"), "|"))))


def labelled_urls(spark: SparkSession, allowed: Sequence[str] = ALLOWED_URLS, blocked: Sequence[str] = BLOCKED_URLS) -> DataFrame:
    """``url, blocked`` for lists of URLs."""
    rows = [F.struct(F.lit(u).alias("url"), F.lit(label).alias("blocked")) for label, urls in ((0.0, allowed), (1.0, blocked)) for u in urls]
    return spark.range(1).select(F.inline(F.array(*rows)))


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the classifier to ``url, blocked`` (0 or 1), and store it in the shared folder.

    The stored model lacks the training summary, which holds on to the session
    and so cannot go to tasks once the session has observed a metric.
    """
    urls = labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("blocked").cast("double").alias("label"))
    # A blocked URL weighs double, as there are fewer of them to learn from.
    rows = with_features(urls).select("features", "label", (F.col("label") + 1).alias("weight"))
    fitted = LogisticRegression(regParam=0.001, maxIter=30, standardization=False, weightCol="weight").fit(rows.coalesce(1))
    path = f"{new_run_folder(labelled.sparkSession, 'url_classifier')}/model"
    fitted.save(path)
    return LogisticRegressionModel.load(path)


def judge(pages: DataFrame, model: LogisticRegressionModel, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, blocked_score`` for every row of ``pages`` (``page_id, url``)."""
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    host, path = F.col("host"), F.col("path")
    scored = model.transform(with_features(urls)).withColumn("blocked_score", vector_to_array("probability")[1])
    learned = F.when(F.col("blocked_score") >= 0.5, "block").otherwise("allow")
    return scored.select(
        "page_id",
        "host",
        "path",
        matching_rule(host, path, rules, 0).alias("rule"),
        F.coalesce(matching_rule(host, path, rules, 1), learned).alias("verdict"),
        "blocked_score",
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page may be used, by its URL."""
    return judge(spark.read.parquet(f"{sf_dir}/pages.parquet"), train(labelled_urls(spark)))
