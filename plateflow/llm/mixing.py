"""Mixing sources to target weights by weighted fair queueing.

Each source has a target share of the words.  Its documents, shuffled, queue
up; a document's virtual finish time is the number of words its source has
sent up to and including it, divided by the source's target.  Sorting all
documents by that time interleaves the sources in proportion to their
targets at every point, and the mix is cut where its word budget is spent.
A source with too little text goes through its documents again, up to a
limit; what it still lacks goes to the other sources.

Running totals are taken in ranges of the ordering column, so neither a
source with a third of all rows nor the global order meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.llm.host_rules import words_of
from plateflow.operators.ordered import running_total
from plateflow.session import ensure_checkpoint_dir

# Rows that one range of the global order should hold.
RANGE_ROWS = 4000
TICKS = 1 << 40


def cycling_weight(position: Column, cycle: int = 3) -> Column:
    """Weights 1, 2, ..., cycle, repeating, for positions 1, 2, ..."""
    return (position - 1) % cycle + 1


def source_targets(sized: DataFrame, max_repeats: int = 3) -> tuple[DataFrame, int]:
    """Per source: ``position``, ``source_size`` and ``target`` in words; and the total budget.

    Sources are numbered by code point, null last.  All words are shared out
    by weight; no target exceeds ``max_repeats`` times its source's size, and
    the excess is shared again by weight among the others: every source gets
    its weight times a common level, or its limit if that is less.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sources.withColumn("position", F.row_number().over(order))
    sources = sources.withColumn("weight", cycling_weight(F.col("position"))).withColumn("most", max_repeats * F.col("source_size"))
    sources = sources.checkpoint()
    budget, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    budget = budget or 0
    reach = F.col("most") / F.col("weight")
    before = Window.orderBy(reach, "position").rowsBetween(Window.unboundedPreceding, -1)
    spent, served = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("most", "weight"))
    levels = sources.select("position", reach.alias("reach"), ((budget - spent) / (F.lit(weights) - served)).alias("level"))
    level = levels.filter("level <= reach").agg(F.max("level")).first()[0] or 0.0
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.lit(float(level)))
    return sources.select("source", "position", "source_size", target.alias("target")), budget


def mix_sources(docs: DataFrame, max_repeats: int = 3, seed: int = 11) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, source, size, source_size, target, taken``.

    ``size`` is the number of words (null text: 0) and ``taken`` the words
    that the mix takes from the document, repeats counted, so
    ``taken / size`` is how often it appears.  The order within a source
    follows a hash of ``doc_id`` and ``seed``: reruns agree.  Empty
    documents and documents of an empty table take nothing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.size(words_of(F.coalesce(F.col("text").cast("string"), F.lit("")))).cast("long")
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size"))
    sized = sized.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    targets, budget = source_targets(sized, max_repeats)
    ranges = sized.count() // RANGE_ROWS + 1

    rows = sized.join(targets, F.equal_null(sized.source, targets.source)).drop(targets.source)
    rows = rows.withColumn("turn", F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 2))
    sent = running_total(rows, ["position"], ["turn", "doc_id", "size", "row"], F.col("size"), "sent", chunk=2**62 // ranges + 1)
    # Every pass through the source that starts before its target is met.
    passes = F.sequence(F.lit(0), F.least(F.lit(max_repeats - 1), F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("int")))
    copies = sent.withColumn("pass", F.explode(passes))
    finish = (F.col("pass") * F.col("source_size") + F.col("sent")) / F.greatest("target", F.lit(1e-9))
    copies = copies.withColumn("finish", F.least(finish * TICKS, F.lit(float(4 * TICKS))).cast("long"))
    # Documents far beyond the cut never enter the global order.
    due = F.col("finish") <= TICKS + TICKS // 8
    queue = copies.filter(due & (F.col("size") > 0)).select("row", "size", "finish", "position", "pass", "doc_id")
    queue = running_total(queue, [], ["finish", "position", "pass", "doc_id", "row"], F.col("size"), "total", chunk=TICKS // ranges + 1)
    taken = queue.filter(F.col("total") <= budget).groupBy("row").agg(F.sum("size").alias("taken"))
    return sent.join(taken, "row", "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken")
    )
