"""Quality rules per document and per host, in built-in column functions only.

Documents are tested against text rules. Failures are then counted by host,
each host's failure rate is shrunk towards the corpus with a beta prior fitted
to all hosts, and the host's verdict joins back to its documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfix.llm.common import read_table, with_ids

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
#: Markup and placeholder characters; running text has next to none.
SYMBOLS = "#*$%&|<>"
MAX_SYMBOL_SHARE = 0.02
#: Share of duplicate lines in a text; one or two of them are common in clean short texts and always pass.
MAX_DUPLICATE_LINES = 0.3
FEW_DUPLICATE_LINES = 2
#: A host is rejected when this share of its documents is expected to fail.
MAX_HOST_FAILURES = 0.5

_SPACE = " \t\n\x0b\x0c\r"


def _repeated_words(places: Column) -> Column:
    """Words inside windows that occur twice; `places` has the sorted starts of such windows."""
    next_place = lambda i: F.coalesce(F.get(places, i + 1), F.lit(1 << 30))
    return F.aggregate(
        F.transform(places, lambda at, i: F.least(F.lit(WINDOW), next_place(i) - at)),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )


def text_measures(docs: DataFrame) -> DataFrame:
    """n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words (all long) beside each row of (doc_id, text, host).

    Words are parted by ASCII white space. Lines without a word do not count. A duplicate line has a word and
    equals an earlier line of its text. A repeated word lies in a window of five
    words found at least twice in the text. Null and empty texts count zero.
    """
    text = F.coalesce("text", F.lit(""))
    # Most texts have no symbol; looking for one costs far less than counting.
    has_symbol = reduce(Column.__or__, (text.contains(symbol) for symbol in SYMBOLS))
    symbols = F.when(has_symbol, F.length(text) - F.length(F.translate(text, SYMBOLS, "")))
    words = docs.select(
        "doc_id",
        "host",
        F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "").alias("words"),
        F.coalesce(symbols, F.lit(0)).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(_SPACE)) != "").alias("lines"),
    )
    windows = words.select(
        "doc_id",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(
            F.size("words") >= WINDOW,
            F.transform(
                F.slice("words", F.lit(1), F.size("words") - (WINDOW - 1)),
                lambda word, i: F.xxhash64(word, *(F.get(F.col("words"), i + k) for k in range(1, WINDOW))),
            ),
        ).alias("windows"),
    )
    # Only texts that repeat a window are sorted; the others are done here.
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    ranked = windows.withColumn(
        "ranked",
        F.when(repeats, F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))),
    )
    ranked = ranked.drop("windows").withColumn(
        "places",
        F.sort_array(
            F.transform(
                F.filter(
                    "ranked",
                    lambda x, i: (x.w == F.get(F.col("ranked"), i + 1).w)
                    | ((i > 0) & (x.w == F.get(F.col("ranked"), F.greatest(i - 1, F.lit(0))).w)),
                ),
                lambda x: x.i,
            )
        ),
    )
    return ranked.select(
        "doc_id",
        "host",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        F.coalesce(_repeated_words(F.col("places")), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def host_verdicts(tested: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """host, documents, failures, failure_rate (shrunk) and host_kept, from rows of (host, failed).

    The beta prior has the mean and variance of the hosts' own rates (method of
    moments), so a host with few documents stays near the corpus.
    """
    hosts = tested.groupBy("host").agg(
        F.count("*").alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures")
    )
    rate = F.col("failures") / F.col("documents")
    corpus = hosts.agg(
        (F.sum("failures") / F.sum("documents")).alias("mean"), F.coalesce(F.var_pop(rate), F.lit(0.0)).alias("spread")
    )
    # mean * (1 - mean) / spread - 1 documents' worth of prior; hosts that hardly differ get a strong one.
    weight = F.least(
        F.lit(1000.0),
        F.greatest(F.lit(1.0), F.col("mean") * (1 - F.col("mean")) / F.greatest("spread", F.lit(1e-9)) - 1),
    )
    shrunk = (F.col("failures") + F.col("mean") * weight) / (F.col("documents") + weight)
    return hosts.crossJoin(F.broadcast(corpus)).select(
        "host", "documents", "failures", shrunk.alias("failure_rate"), (shrunk <= max_failures).alias("host_kept")
    )


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, the measures of `text_measures`, base_failed, failure_rate of the host, and kept.

    base_failed: under ten words, or over 20 percent of the words repeated. kept:
    not base_failed, few symbols and repeated lines, and a host that is kept.
    Rows without a host share the verdict of a nameless one. Repeated rows are
    judged alike. An empty table gives no rows.
    """
    measured = text_measures(docs.select("doc_id", "text", F.coalesce(F.col(host), F.lit("")).alias("host")))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    untidy = (F.col("n_symbols") > MAX_SYMBOL_SHARE * F.col("word_chars")) | (
        (F.col("n_dup_lines") > FEW_DUPLICATE_LINES)
        & (F.col("n_dup_lines") > MAX_DUPLICATE_LINES * F.col("n_lines"))
    )
    tested = measured.select("*", base_failed.alias("base_failed"), (base_failed | untidy).alias("failed"))
    tested = tested.checkpoint()
    verdicts = host_verdicts(tested).select("host", "failure_rate", "host_kept")
    return tested.join(verdicts, "host").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("failed") & F.col("host_kept")).alias("kept"),
        "failure_rate",
    )


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents, all columns, that the rules keep."""
    kept = judge_documents(docs, host).where("kept").select("doc_id")
    return with_ids(docs, kept)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule results and verdict for every document in a folder of tables."""
    return judge_documents(read_table(spark, folder, "documents"))
