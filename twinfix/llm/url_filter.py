"""URL filter: allow and block rules first, boosted trees on lexical features for the rest.

All features are built-in column functions; the trees come from Spark's own
library. Suffix statistics are the shrunk block rates of a host's last labels
among the labelled URLs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfix.llm.common import read_table

#: (verdict, host and start of path). The longest rule that fits decides.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Host words that label a URL as unwanted when no list of labelled URLs is given.
UNWANTED = ("adult", "casino", "bets", "pills", "spam", "ads-")
#: The trees are fitted on at most about so many labelled URLs.
TRAINING_ROWS = 20_000
#: Suffixes of one to three host labels have statistics.
SUFFIX_LABELS = (1, 2, 3)
BLOCK_FROM = 0.5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_parts(urls: DataFrame) -> DataFrame:
    """Add host and path to rows with a url; both are empty for a null url or one without `://`."""
    start = F.locate("://", F.col("url"))
    rest = F.when(start > 0, F.substring(F.col("url"), start + 3, F.length("url"))).otherwise(F.lit(""))
    return urls.withColumns(
        {
            "host": F.coalesce(F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER), F.lit("")),
            "path": F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit("")),
        }
    )


def fitting_rule(rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits host and path, as struct(rule, verdict); null without one."""
    chosen = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _suffix(labels: int) -> Column:
    parts = F.split("host", "\\.")
    return F.array_join(F.slice(parts, -F.least(F.size(parts), F.lit(labels)), F.lit(labels)), ".")


def suffix_rates(labelled: DataFrame) -> list[DataFrame]:
    """Per number of host labels: suffix, its shrunk block rate and the log of its count."""
    mean = F.lit(labelled.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0])
    return [
        labelled.groupBy(_suffix(n).alias(f"suffix_{n}")).agg(
            ((F.sum("label") + 2 * mean) / (F.count("*") + 2)).alias(f"rate_{n}"),
            F.log1p(F.count("*")).alias(f"seen_{n}"),
        )
        for n in SUFFIX_LABELS
    ]


def with_features(urls: DataFrame, rates: list[DataFrame], mean: float) -> DataFrame:
    """Add the lexical features; rows need url, host and path. A suffix never seen has the mean rate."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    count = lambda text, chars: F.length(text) - F.length(F.translate(text, chars, ""))
    share = lambda char: (F.length(url) - F.length(F.replace(url, char))) / length
    entropy = F.aggregate(
        F.filter(F.array_distinct(F.split(url, "")), lambda char: char != ""),
        F.lit(0.0),
        lambda total, char: total - share(char) * F.log2(share(char)),
    )
    features = urls.withColumns(
        {
            "url_length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "host_labels": count(F.col("host"), ".").cast("double"),
            "depth": count(F.col("path"), "/").cast("double"),
            "digit_ratio": count(url, "0123456789") / length,
            "parameters": count(url, "=").cast("double"),
            "hyphens": count(F.col("host"), "-").cast("double"),
            "entropy": entropy,
            **{f"suffix_{n}": _suffix(n) for n in SUFFIX_LABELS},
        }
    )
    # Labelled URLs are bounded in number, and so are their suffixes.
    joined = reduce(lambda rows, rate: rows.join(F.broadcast(rate), rate.columns[0], "left"), rates, features)
    return joined.fillna({f"rate_{n}": mean for n in SUFFIX_LABELS} | {f"seen_{n}": 0.0 for n in SUFFIX_LABELS})


FEATURES = [
    *("url_length", "host_length", "host_labels", "depth", "digit_ratio", "parameters", "hyphens", "entropy"),
    *(f"rate_{n}" for n in SUFFIX_LABELS),
    *(f"seen_{n}" for n in SUFFIX_LABELS),
]


def block_scores(urls: DataFrame, labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Add `block_score` (0 to 1) to rows of url, host and path, learned from (url, label) with label 1 for unwanted.

    About `training_rows` labelled URLs, chosen by hash, fit the model. With
    labels of one kind only, every URL gets that kind's score.
    """
    labelled = labelled.where("label is not null and url is not null").select("url", F.col("label").cast("double"))
    known = labelled.count()
    chosen = F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < (1 << 20) * min(1.0, training_rows / max(known, 1))
    sample = with_parts(labelled.where(chosen)).checkpoint()
    mean, lowest, highest = sample.agg(F.avg("label"), F.min("label"), F.max("label")).first()
    if lowest == highest:
        return urls.withColumn("block_score", F.lit(mean or 0.0).cast("double"))
    rates = [rate.checkpoint() for rate in suffix_rates(sample)]
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    training = assemble.transform(with_features(sample, rates, mean)).select("features", "label")
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(training)
    scored = PipelineModel([assemble, trees]).transform(with_features(urls, rates, mean))
    return scored.select(*urls.columns, F.get(vector_to_array("probability"), 1).alias("block_score"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block) and block_score for every row of (page_id, url).

    The verdict is the rule's, else block for scores from BLOCK_FROM. Null urls
    have an empty host and path and are judged by the model like any other;
    repeated rows are judged alike.
    """
    urls = with_parts(pages.select("page_id", "url"))
    scored = block_scores(urls, labelled).withColumn("chosen", fitting_rule(rules))
    by_model = F.when(F.col("block_score") >= BLOCK_FROM, "block").otherwise("allow")
    return scored.select(
        "page_id",
        "host",
        "path",
        F.col("chosen.rule").alias("rule"),
        F.coalesce("chosen.verdict", by_model).alias("verdict"),
        "block_score",
    )


def label_by_host_words(urls: DataFrame, words: tuple[str, ...] = UNWANTED) -> DataFrame:
    """(url, label): 1 where the host has an unwanted word, a start where nobody has labelled URLs by hand."""
    unwanted = reduce(Column.__or__, (F.col("host").contains(word) for word in words))
    return with_parts(urls.select("url")).select("url", unwanted.cast("double").alias("label"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """URL verdicts for every page in a folder of tables."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, label_by_host_words(pages))
