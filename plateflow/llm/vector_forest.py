"""Near-duplicate vectors found with a forest of random-projection trees.

Each tree splits the vectors at the median of a random projection, again and
again.  A vector close to the split goes to both sides.  How close follows from
the distance of linked vectors, not from how far the node's vectors spread, so
linked pairs rarely part however dense their surroundings, and a pair that
parts in one tree meets in another.  Where such a split would not save
comparisons, as in a dense group, the node stays whole.  The splits are fitted
on a bounded sample; every vector is then sent down every tree, and vectors
are compared with those in their leaves only.

Pairs are never listed.  A leaf adds up how many partners each of its vectors
has, counting a pair only in the first leaf that both share, and passes on
one link per vector towards the least member of its component.  Equal
vectors fold into one first.  A leaf with too many vectors, as a tight
cluster makes, is cut into blocks that meet in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plateflow.operators.graph import connected_components
from plateflow.session import ensure_checkpoint_dir

TREES = 6
# Vectors that the splits are fitted on.  More rows than a few hundred times this make leaves large;
# they are then compared in blocks, which costs time but loses nothing.
SAMPLE = 10_000
LEAF_ROWS = 1000
# Half-width of the band that goes to both sides, in distances of the farthest linked pair.  Projected on a
# random direction, such a pair lies a normally distributed number of these distances apart.
SPILL = 0.6
# Both sides of a split together need fewer comparisons than the node if each has less than this share of it.
WORTHWHILE = 0.7
BLOCK_ROWS = 1500


@dataclass
class Split:
    """One inner node: a direction, the band around its median, and the nodes or leaf numbers below."""

    direction: np.ndarray
    low: float
    high: float
    left: Split | int
    right: Split | int


def grow_forest(sample: np.ndarray, leaf: float, least: float, seed: int = 5) -> list[Split | int]:
    """Trees over unit vectors that keep pairs with a cosine of ``least`` together.

    Leaves hold about ``leaf`` of the sample, or more where vectors are dense; they are numbered throughout.
    """
    rng = np.random.default_rng(seed)
    spread = SPILL * max(0.0, 2 - 2 * least) ** 0.5
    leaves = iter(range(1 << 31))

    def grow(rows: np.ndarray) -> Split | int:
        if len(rows) > max(leaf, 8):
            direction = rng.standard_normal(rows.shape[1])
            at = rows @ direction
            middle = np.median(at)
            left, right = rows[at <= middle + spread], rows[at >= middle - spread]
            if max(len(left), len(right)) < WORTHWHILE * len(rows):
                return Split(direction, middle - spread, middle + spread, grow(left), grow(right))
        return next(leaves)

    return [grow(sample) for _ in range(TREES)]


def leaves_of(forest: list[Split | int], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and leaf numbers: one entry for each leaf that a vector falls into."""
    found = []

    def descend(node: Split | int, rows: np.ndarray) -> None:
        if isinstance(node, int):
            found.append((rows, np.full(len(rows), node)))
        elif len(rows):
            at = vectors[rows] @ node.direction
            descend(node.left, rows[at <= node.high])
            descend(node.right, rows[at >= node.low])

    for tree in forest:
        descend(tree, np.arange(len(vectors)))
    return np.concatenate([r for r, _ in found]), np.concatenate([n for _, n in found])


def unit_rows(packed: pd.Series, kind: str) -> np.ndarray:
    """Packed vectors as rows of length one, in double precision."""
    rows = np.frombuffer(b"".join(packed), kind).reshape(len(packed), -1).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _pack(vectors: DataFrame, kind: str) -> DataFrame:
    """``vec_id`` and the vector's bytes; null for vectors that can have no neighbours."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for vector in batch["embedding"]:
                row = np.array([] if vector is None else vector, np.float64)
                fine = len(row) and np.isfinite(row).all() and row.any()
                out.append((row + 0.0).astype(kind).tobytes() if fine else None)
            yield pd.DataFrame({"vec_id": batch["vec_id"].to_numpy(), "packed": out})

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInPandas(pack, "vec_id long, packed binary")


def _count_links(kind: str, least: float):
    """Partners and one link per vector of a leaf, or of two blocks of it."""

    def count(group: pd.DataFrame) -> pd.DataFrame:
        rows, leaf = unit_rows(group["packed"], kind), group["leaf"].iloc[0]
        nodes, copies, block = (group[c].to_numpy() for c in ("node", "copies", "block"))
        across = group["low"].iloc[0] != group["high"].iloc[0]
        # Which earlier leaves each vector is in: a pair that shares one was counted there.
        members = np.repeat(np.arange(len(group)), group["leaves"].map(len))
        earlier = np.concatenate(group["leaves"].to_list())
        members, earlier = members[earlier < leaf], earlier[earlier < leaf]
        names, column = np.unique(earlier, return_inverse=True)
        before = np.zeros((len(group), len(names)), np.float32)
        before[members, column] = 1
        # Vectors that met in one large leaf before come first, and are compared with the rest only.
        met = before[:, before.sum(axis=0).argmax()] if len(names) else np.zeros(len(group))
        order, known = np.argsort(-met, kind="stable"), int(met.sum())
        rows, nodes, copies, block, before = rows[order], nodes[order], copies[order], block[order], before[order]
        partners, root = np.zeros(len(group), np.int64), np.arange(len(group))
        for start in range(0, len(group), 512):
            part = slice(start, start + 512)
            new = known if start + 512 <= known else 0
            close = rows[part] @ rows[new:].T >= least
            if not new:
                close[np.arange(len(close)), np.arange(start, start + len(close))] = False
            if across:
                close &= block[part, None] != block[None, new:]
            linked = np.flatnonzero(close.any(axis=1))
            partners[start + linked] = (close[linked] & (before[start + linked] @ before[new:].T == 0)) @ copies[new:]
            for a in linked:
                near = np.unique(root[np.append(np.flatnonzero(close[a]) + new, start + a)])
                if len(near) > 1:
                    root[np.isin(root, near)] = near[0]
        top = pd.Series(nodes).groupby(root).transform("min").to_numpy()
        linked = (partners > 0) | (top != nodes)
        return pd.DataFrame({"node": nodes[linked], "partners": partners[linked], "top": top[linked]})

    return count


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``): ``vec_id, n_links, component_id, kept``.

    Vectors are linked when their cosine is ``least`` or more.  ``n_links``
    counts the other vectors linked to one, ``component_id`` is the least
    ``vec_id`` reachable over links, and ``kept`` marks that vector.

    Vectors that are null, empty, zero, or hold null or non-finite
    components are linked with nothing; so are vectors of another dimension
    than most.  Repeated rows count as equal vectors.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    element = vectors.schema["embedding"].dataType.elementType
    kind = "<f4" if isinstance(element, T.FloatType) else "<f8"
    packed = _pack(vectors, kind).checkpoint()
    size = F.length("packed").alias("size")
    usual = packed.filter("packed is not null").groupBy(size).count().orderBy(F.desc("count"), "size").first()
    usable = packed.filter("vec_id is not null").filter(F.length("packed") == (usual["size"] if usual else -1))
    nodes = usable.groupBy("packed").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")).checkpoint()

    sample = nodes.orderBy(F.xxhash64("node")).limit(SAMPLE).toPandas()
    share = len(sample) / max(1, nodes.count())
    forest = grow_forest(unit_rows(sample["packed"], kind), LEAF_ROWS * share, least) if len(sample) else [0]

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.iloc[start : start + 2000]
                rows, leaf = leaves_of(forest, unit_rows(part["packed"], kind))
                order = np.argsort(rows, kind="stable")
                lists = np.split(leaf[order], np.cumsum(np.bincount(rows, minlength=len(part)))[:-1])
                yield part.assign(leaves=lists)

    placed = nodes.mapInPandas(send, "packed binary, node long, copies long, leaves array<long>").withColumn("leaf", F.explode("leaves"))
    sizes = placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    placed = placed.join(sizes, "leaf").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")
    found = placed.groupBy("leaf", "low", "high").applyInPandas(_count_links(kind, least), "node long, partners long, top long").checkpoint()

    partners = found.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = connected_components(found.select(F.col("node").alias("u"), F.col("top").alias("v")).distinct())
    known = nodes.join(partners, "node", "left").join(components, "node", "left").select(
        "packed",
        (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    component = F.coalesce("component_id", "vec_id")
    return packed.join(known, "packed", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        F.equal_null("vec_id", component).alias("kept"),
    )
