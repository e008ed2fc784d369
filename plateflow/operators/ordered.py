"""Ordered computations that stay parallel when one key holds most rows.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to
one task.  When one restaurant, courier, topic or log partition carries a
large share of the data that task becomes the whole job.  The helpers here
split each key's rows into ranges of the ordering column ("chunks"), work
inside ``(key, chunk)`` partitions, and carry state across chunks through a
small table with one row per ``(key, chunk)``:

* :func:`running_total` – running sum, count or max per key, exclusive or
  inclusive of the current row (a distributed prefix scan);
* :func:`sums_before` – sums of several columns over all earlier times of the key;
* :func:`sessionize` – sessions per key for a gap rule, looking back only
  one gap, which a halo copy of the previous chunk's tail provides;
* :func:`range_sum` – sums over a trailing range frame ``[t - width, t]``,
  with the same halo.

Choosing the chunk width: one task sorts the rows of one key in one chunk,
and the per-chunk summary holds at most one row per key and chunk that has
rows.  Narrow chunks therefore bound task size even for a key with a third
of all rows, at the cost of a longer (but still small) summary; with a halo,
each row near a chunk end is copied once, so a chunk of a few look-back
widths keeps the copies to a fraction of the rows.

Each step is a window over bounded ``(key, chunk)`` groups, a partial
aggregation, or an equi-join; none collects a group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.session import ensure_checkpoint_dir

_CHUNK = "_chunk"


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str | Sequence[str],
    value: Column,
    out: str,
    how: str = "sum",
    inclusive: bool = True,
    chunk: int = 1 << 20,
) -> DataFrame:
    """Add ``out``: the running ``sum`` or ``max`` of ``value`` per key by ``order_col``.

    ``order_col`` is a long (an offset, a time in micros), or a list whose
    first column is that long and whose further columns break its ties; the
    order must be total within a key.  ``chunk`` is the width of one range
    of the first ordering column; each range is scanned by one task and the
    totals of earlier ranges come from a per-chunk summary.
    """
    keys = list(keys)
    order_cols = [order_col] if isinstance(order_col, str) else list(order_col)
    order_col = order_cols[0]
    agg = {"sum": F.sum, "max": F.max}[how]
    # A non-nullable chunk id keeps the optimiser from adding a null filter
    # to one branch only, so the input's shuffle can be reused by both.
    chunk_of = F.coalesce(F.floor(F.col(order_col) / F.lit(chunk)).cast("long"), F.lit(0).cast("long"))
    with_chunk = df.withColumn(_CHUNK, chunk_of).withColumn("_v", value)
    upper = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy(*keys, _CHUNK).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, upper)
    local = with_chunk.withColumn("_local", agg("_v").over(local_w))

    per_chunk = with_chunk.groupBy(*keys, _CHUNK).agg(agg("_v").alias("_chunk_total"))
    prior_w = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_chunk.select(*keys, _CHUNK, agg("_chunk_total").over(prior_w).alias("_prior"))

    joined = local.join(prior, on=keys + [_CHUNK], how="inner")
    if how == "sum":
        total = F.coalesce(F.col("_prior"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    else:
        total = F.greatest(F.col("_prior"), F.col("_local"))
    return joined.withColumn(out, total).drop(_CHUNK, "_v", "_local", "_prior")


def sums_before(changes: DataFrame, key: str, t_col: str, columns: Sequence[str], chunk: int) -> DataFrame:
    """For each key and time in ``changes``: the sum of each column over the key's strictly earlier rows.

    Returns one row per ``key`` and ``t_col`` (a long); several rows may
    share a time.  ``chunk`` is the width of the time range one task scans.
    """
    at = changes.groupBy(key, t_col).agg(*[F.sum(c).alias(c) for c in columns])
    at = at.withColumn(_CHUNK, F.floor(F.col(t_col) / F.lit(chunk)).cast("long"))
    earlier = Window.partitionBy(key, _CHUNK).orderBy(t_col).rowsBetween(Window.unboundedPreceding, -1)
    chunks = at.groupBy(key, _CHUNK).agg(*[F.sum(c).alias(c) for c in columns])
    before = Window.partitionBy(key).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(key, _CHUNK, *[F.sum(c).over(before).alias(f"_{c}") for c in columns])
    local = at.select(key, _CHUNK, t_col, *[F.sum(c).over(earlier).alias(c) for c in columns])
    total = [(F.coalesce(c, F.lit(0)) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in columns]
    return local.join(carried, [key, _CHUNK]).select(key, t_col, *total)


def _with_halo(points: DataFrame, t_col: str, width: int, chunk: int) -> DataFrame:
    """Tag rows with their chunk, and copy rows near a chunk's end into the next chunk.

    A row at ``t`` is also emitted into chunk ``c + 1`` when ``t + width``
    reaches it; copies carry ``_halo = true``.  One generator pass (no
    union), so the input is read once.  Needs ``chunk >= width``.
    """
    if chunk < width:
        raise ValueError("chunk must be at least the look-back width")
    own = F.floor(F.col(t_col) / F.lit(chunk)).cast("long")
    reach = F.floor((F.col(t_col) + F.lit(width)) / F.lit(chunk)).cast("long")
    home = F.struct(own.alias("c"), F.lit(False).alias("h"))
    copy = F.struct(reach.alias("c"), F.lit(True).alias("h"))
    targets = F.when(reach != own, F.array(home, copy)).otherwise(F.array(home))
    tagged = points.withColumn("_target", F.explode(targets))
    return tagged.withColumn(_CHUNK, F.col("_target.c")).withColumn("_halo", F.col("_target.h")).drop("_target")


def sessionize(
    points: DataFrame,
    keys: Sequence[str],
    t_col: str,
    gap: int,
    chunk: int,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Sessions of each key for a gap rule, one row per session.

    ``points`` holds one row per key and distinct ``t_col`` (a long, e.g.
    epoch microseconds).  A point starts a new session when the previous
    point of its key lies more than ``gap`` before it; points exactly one gap
    apart stay together.  Returns ``keys``, ``session_seq`` (1, 2, ... in
    time order), ``_start`` and ``_end`` (first and last point) and the sum
    of each column in ``sums``.

    The points are read once: inside each (key, chunk) a window marks
    session starts and numbers them locally, and the points fold into
    per-chunk session pieces, which are checkpointed.  Only those pieces,
    far fewer than the points, go through the cross-chunk numbering and the
    final merge.
    """
    keys = list(keys)
    tagged = _with_halo(points, t_col, gap, chunk)
    w = Window.partitionBy(*keys, _CHUNK).orderBy(t_col)
    prev = F.lag(t_col).over(w)
    flagged = tagged.withColumn(
        "_opens", F.when(prev.isNull() | (F.col(t_col) - prev > F.lit(gap)), 1).otherwise(0)
    ).filter(~F.col("_halo"))
    local = Window.partitionBy(*keys, _CHUNK).orderBy(t_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = flagged.withColumn("_piece", F.sum("_opens").over(local))
    pieces = flagged.groupBy(*keys, F.col(_CHUNK).alias("_in_chunk"), "_piece").agg(
        F.min(t_col).alias("_start"),
        F.max(t_col).alias("_end"),
        *[F.sum(c).alias(c) for c in sums],
    )
    # A piece numbered 0 continues the last session of an earlier chunk.
    # The pieces are written to the cluster's checkpoint folder once, so
    # the two branches of the cross-chunk numbering read them instead of
    # recomputing the points.
    ensure_checkpoint_dir(points.sparkSession)
    pieces = pieces.withColumn("_new", (F.col("_piece") > 0).cast("long")).checkpoint()
    numbered = running_total(pieces, keys, ["_in_chunk", "_piece"], F.col("_new"), "session_seq", "sum", True, 1 << 16)
    return numbered.groupBy(*keys, "session_seq").agg(
        F.min("_start").alias("_start"),
        F.max("_end").alias("_end"),
        *[F.sum(c).alias(c) for c in sums],
    )


def range_sum(
    rows: DataFrame,
    keys: Sequence[str],
    t_col: str,
    weight: str,
    width: int,
    chunk: int,
    out: str,
) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over rows of the key with time in ``[t - width, t]``.

    Rows may repeat a time; all rows at the same time see each other.
    """
    keys = list(keys)
    tagged = _with_halo(rows, t_col, width, chunk)
    w = Window.partitionBy(*keys, _CHUNK).orderBy(t_col).rangeBetween(-width, 0)
    return tagged.withColumn(out, F.sum(weight).over(w)).filter(~F.col("_halo")).drop(_CHUNK, "_halo")
