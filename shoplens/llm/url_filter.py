"""Allow or block web pages by their address.

Rules for hosts and paths decide first.  Other addresses are judged by a
logistic regression on hashed character n-grams of host and path, trained from
a small table of labelled addresses (LABELLED, or the caller's own).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM, FEATURES, PENALTY = 4, 1 << 14, 0.01

# Addresses that are typical of advertising farms, and of pages worth reading.
BLOCKED = """
casino-royal.test/play casino-bonus.test/slots www.best-casino.test/win online-casino-win.test/ m.win-big.test/jackpot
cheap-pills.test/buy pills-online.test/order www.cheap-meds.test/no-prescription buy-cheap-pills.test/shop
free-bets.test/today sport-bets.test/odds www.free-bets-now.test/tips bets-bonus.test/play free-spins.test/go
spam-farm.test/links link-farm.test/a seo-spam.test/backlinks www.spam-links.test/out click-farm.test/traffic
adult-videos.test/watch www.adult-chat.test/live payday-loan.test/apply ads-track.test/pixel crack-keygen.test/download
""".split()
ALLOWED = """
dailynews.test/en/112 www.library.test/en/4410.html blog.gardening.test/en/77 m.weather.test/en/3105
university.test/en/7 museum.test/en/2021/ docs.manual.test/en/640 schoolboard.test/en/9321.html
recipes.test/en/77/ www.history.test/en/1840 travel.test/fr/551 health.test/de/318 therapy.test/en/61
journal.test/en/98.html www.theatre.test/de/26 blog.astronomy.test/en/310 m.encyclopedia.test/en/5521
poetry.test/de/1478 films.test/fr/203 www.opendata.test/es/87 forum.bicycles.test/es/940 the-other-page.test/en/15
mountains.test/en/5.html radio.test/fr/8802 timetable.test/en/480 parish.test/en/3333 hathaway.test/en/2750
thread.test/en/6119 www.anthem.test/en/8 renting.test/en/47 northern.test/fr/606.html shared-notes.test/en/52
""".split()
LABELLED = [(address, 0) for address in BLOCKED] + [(address, 1) for address in ALLOWED]


class Rule(NamedTuple):
    """Applies to a host and its subdomains, for paths that start with the rule's."""

    address: str
    allow: bool


RULES = (
    Rule("org/", allow=True),
    Rule("example.org/es/", allow=False),
    Rule("example.org/en/1", allow=False),
    Rule("com/fr/", allow=True),
    Rule("com/de/", allow=False),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null or where :// is missing."""
    parts = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    upper = "".join(map(chr, range(0x41, 0x5B)))
    return F.translate(parts(1), upper, upper.lower()), parts(2)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest rule that applies, as a struct of address and allow; null without one."""
    found = []
    for rule in sorted(rules, key=lambda rule: -len(rule.address)):
        own_host, slash, own_path = rule.address.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)
        found.append(F.when(fits, F.struct(F.lit(rule.address).alias("address"), F.lit(rule.allow).alias("allow"))))
    return F.coalesce(*found)


def _with_grams(pages: DataFrame) -> DataFrame:
    """grams: the character n-grams of host and path, with marks at the ends of the host."""
    address = F.concat(F.lit("^"), "host", F.lit("$"), "path", F.lit("$$"))
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.length(address) - GRAM + 1, F.lit(1))), lambda k: F.substr(address, k, F.lit(GRAM)))
    return pages.withColumn("grams", grams)


def fit(labelled: DataFrame) -> PipelineModel:
    """Train on a small table of host, path and label (1 allow, 0 block)."""
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    rows = hashing.transform(_with_grams(labelled)).select("features", F.col("label").cast("double").alias("label"))
    return PipelineModel([hashing, LogisticRegression(regParam=PENALTY, maxIter=50).fit(rows)])


def labelled_addresses(spark: SparkSession) -> DataFrame:
    """The built-in table of labelled addresses."""
    table = spark.createDataFrame(LABELLED, "address string, label int").coalesce(1)
    host, path = split_url(F.concat(F.lit("http://"), "address"))
    return table.select(host.alias("host"), path.alias("path"), "label")


def filter_urls(pages: DataFrame, labelled: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """page_id, host, path, rule (null if the model decided) and verdict (allow or block) of every page.

    A null url, or one without ://, has an empty host and path and is judged by the model.
    """
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    model = fit(labelled_addresses(pages.sparkSession) if labelled is None else labelled)
    judged = model.transform(_with_grams(ruled))
    allow = F.coalesce("rule.allow", F.col("prediction") == 1)
    return judged.select("page_id", "host", "path", F.col("rule.address").alias("rule"), F.when(allow, "allow").otherwise("block").alias("verdict"))
