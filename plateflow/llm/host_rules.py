"""Quality rules per document, and a verdict per host from how often its documents fail.

Every text is measured with built-in SQL functions only.  Failures are then
counted per host.  A host with few documents says little about itself, so
its failure rate is drawn towards that of all hosts by a beta prior fitted
to the hosts' rates; a host whose rate stays high loses all its documents.

Only one narrow row per document is ever shuffled or stored, never its text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.session import ensure_checkpoint_dir

SPACES = "\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """The runs of anything but ASCII white space, as an array."""
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def repeated_words(words: Column) -> Column:
    """Number of words inside runs of eight words that the text holds twice or more."""

    def covered(windows: Column) -> Column:
        # Equal windows are neighbours once sorted.
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bind(
            ordered,
            lambda o: F.filter(o, lambda x, k: F.equal_null(F.get(o, k + 1)["h"], x["h"]) | ((k > 0) & (F.get(o, F.greatest(k - 1, F.lit(0)))["h"] == x["h"]))),
        )
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        # Overlapping windows count their words once.
        zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        step = lambda acc, s: F.struct((acc["n"] + s + WINDOW - F.greatest(s, acc["end"])).alias("n"), (s + WINDOW).alias("end"))
        return F.aggregate(starts, zero, step, lambda acc: acc["n"])

    def counted(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(w) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(w, i, WINDOW)))
        return F.when(F.size(w) <= WINDOW, 0).otherwise(
            bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
        )

    return bind(words, counted)


def document_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``host``, the measures of its whole text, and ``base_failed``.

    A null text counts as empty, and an empty text fails for having under 20 words.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, " " + SPACES, "") != "")
    measured = docs.select(
        F.col("doc_id"),
        F.col(host).alias("host"),
        words_of(text).alias("words"),
        F.length(F.translate(text, " " + SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        bind(lines, lambda rows: F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
    )
    counted = measured.select(
        "doc_id", "host", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )
    return counted.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))


def host_verdicts(rules: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """Per host: documents, failures, shrunken failure rate, and whether the host is rejected.

    The prior's mean and strength come from the mean and variance of the
    hosts' own rates (method of moments), less the variance that chance alone
    gives hosts of few documents.  Its strength is at least two documents;
    where hosts differ no more than by chance, it is that of a thousand.
    """
    hosts = rules.filter("host is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("host_docs"), F.count_if("base_failed").alias("host_failed")
    )
    rate = F.col("host_failed") / F.col("host_docs")
    mean, spread, thin = (v or 0.0 for v in hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("host_docs"))).first())
    spread = max(0.0, spread - mean * (1 - mean) * thin) / max(1 - thin, 1e-9)
    strength = min(1000.0, max(2.0, mean * (1 - mean) / spread - 1)) if spread else 1000.0
    shrunken = (F.col("host_failed") + mean * strength) / (F.col("host_docs") + strength)
    return hosts.withColumn("host_rate", shrunken).withColumn("host_rejected", shrunken > max_rate)


def host_quality(docs: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: its measures, ``base_failed``, its host's rate, and ``kept``.

    A document is kept if it passes the rules itself and its host is not
    rejected.  Documents without a host are judged by the rules alone.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rules = document_rules(docs, host).checkpoint()
    verdicts = host_verdicts(rules, max_rate).select("host", "host_rate", "host_rejected")
    kept = ~F.col("base_failed") & ~F.coalesce("host_rejected", F.lit(False))
    return rules.join(verdicts, "host", "left").withColumn("kept", kept).drop("host_rejected")
