"""A Merkle manifest of a dataset: one digest for all of it, and a short proof per row.

Rows are the leaves of a tree per source, three children to a parent; the
roots of the sources are the leaves of one tree more.  A parent's digest is the
SHA-256 of its children's, written as hexadecimal text.  That text is exactly
one block of SHA-256 per child, so the state of the hash before each child is a
plain value of 32 bytes.  Parents keep these states.  Checking a changed row
then resumes, at every level, the state before its place, and reads the new
digest and the siblings to the right of it; those to the left are in the state.

Trees grow from the leaves in subtrees of a fixed height.  Each subtree is
worked out in one task, and its top is a leaf of the next, far smaller table,
so a source of any size needs a few steps only, all of them parallel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from plateflow.session import ensure_checkpoint_dir

CHILDREN = 3
# Levels that one task works out at once.
HEIGHT = 8
# Nodes that one group of subtrees should hold.
GROUP_NODES = 30_000


def _root_bits(numbers: Sequence[int], power: float) -> np.ndarray:
    """The first 32 bits of the fractional parts of the numbers' roots."""
    return np.array([int((n**power % 1) * 2**32) for n in numbers], np.uint32)


_PRIMES = [n for n in range(2, 312) if all(n % d for d in range(2, n))]
START = _root_bits(_PRIMES[:8], 1 / 2)
ROUNDS = _root_bits(_PRIMES, 1 / 3)
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)

# One step of a proof, from a node to its parent: the hash state before the node, its place among
# the parent's children, their number, and the digests of the others from left to right.
STEP = np.dtype([("state", np.uint32, 8), ("place", np.uint8), ("children", np.uint8), ("others", np.uint8, (CHILDREN - 1, 32))])


def absorb(state: np.ndarray, block: np.ndarray) -> np.ndarray:
    """SHA-256 states (one per row) after one more block of 16 words each."""
    turn = lambda x, n: (x >> np.uint32(n)) | (x << np.uint32(32 - n))
    words = list(block.T)
    for i in range(16, 64):
        x, y = words[i - 15], words[i - 2]
        words.append(words[i - 16] + words[i - 7] + (turn(x, 7) ^ turn(x, 18) ^ (x >> np.uint32(3))) + (turn(y, 17) ^ turn(y, 19) ^ (y >> np.uint32(10))))
    a, b, c, d, e, f, g, h = state.T
    for word, constant in zip(words, ROUNDS, strict=True):
        first = h + (turn(e, 6) ^ turn(e, 11) ^ turn(e, 25)) + ((e & f) ^ (~e & g)) + constant + word
        second = (turn(a, 2) ^ turn(a, 13) ^ turn(a, 22)) + ((a & b) ^ (a & c) ^ (b & c))
        a, b, c, d, e, f, g, h = first + second, a, b, c, d + first, e, f, g
    return state + np.stack([a, b, c, d, e, f, g, h], axis=1)


def absorb_digests(state: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """States after a child's digest (32 bytes), read as 64 hexadecimal digits."""
    text = np.stack([_HEX[digests >> 4], _HEX[digests & 15]], axis=2).reshape(len(digests), 64)
    return absorb(state, text.view(">u4").astype(np.uint32))


def finish(state: np.ndarray, children: np.ndarray) -> np.ndarray:
    """Digests (32 bytes) of states that have read so many children."""
    last = np.zeros((len(state), 16), np.uint32)
    last[:, 0], last[:, 15] = 0x80000000, children.astype(np.uint32) * 512
    return absorb(state, last).astype(">u4").view(np.uint8).reshape(len(state), 32)


def climb(digests: np.ndarray, tree: np.ndarray, place: np.ndarray, height: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tops and proofs of subtrees whose nodes are given in order.

    ``tree`` numbers the subtrees 0, 1, ..., ``place`` is a node's place in its
    subtree and ``height`` the number of levels above it.  Returns the top
    digest per subtree, and one row of steps per node (as many as the highest
    subtree has; those beyond a node's own ``height`` are empty).
    """
    steps = np.zeros((len(digests), int(height.max(initial=0))), STEP)
    at = np.arange(len(digests))  # each node's ancestor among the nodes of this level
    for level in range(steps.shape[1]):
        # Trees that have reached their top carry it along unchanged.
        grows = height > level
        parent = np.where(grows, place // CHILDREN, place)
        first = np.append(True, (parent[1:] != parent[:-1]) | (tree[1:] != tree[:-1]))
        group, starts = np.cumsum(first) - 1, np.flatnonzero(first)
        count, slot = np.diff(np.append(starts, len(tree))), np.arange(len(tree)) - starts[np.cumsum(first) - 1]
        state = np.tile(START, (len(starts), 1))
        step = np.zeros(len(tree), STEP)
        step["place"], step["children"] = slot, count[group]
        for child in range(CHILDREN):
            here = (slot == child) & grows
            step["state"][here] = state[group[here]]
            state[group[here]] = absorb_digests(state[group[here]], digests[here])
        for own, other in permutations(range(CHILDREN), 2):
            sees = np.flatnonzero(grows & (slot == own) & (count[group] > other))
            step["others"][sees, other - (other > own)] = digests[starts[group[sees]] + other]
        step[~grows] = 0
        steps[:, level] = step[at]
        done = digests[starts]
        done[grows[starts]] = finish(state[grows[starts]], count[grows[starts]])
        digests, at = done, group[at]
        tree, place, height = tree[starts], parent[starts], height[starts]
    return digests, steps


def fold(digests: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The top that each row's digest leads to over its steps, from resumed hash states."""
    digests = digests.copy()
    for step in steps.T:
        rows = np.flatnonzero(step["children"])
        if len(rows):
            step = step[rows]
            state = absorb_digests(step["state"], digests[rows])
            for place in range(1, CHILDREN):
                right = (place > step["place"]) & (place < step["children"])
                state[right] = absorb_digests(state[right], step["others"][right, place - 1])
            digests[rows] = finish(state, step["children"])
    return digests


def siblings(steps: np.ndarray) -> list[str]:
    """Per row, the digests of all siblings on the way up, as one hexadecimal text."""
    there = np.arange(CHILDREN - 1) < np.maximum(steps["children"].astype(int) - 1, 0)[..., None]
    return [others[known].tobytes().hex() for others, known in zip(steps["others"], there, strict=True)]


def _packed(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(len(column), 32)


def _subtrees(nodes: pd.DataFrame, levels: int) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """The nodes in order, with the tops of their subtrees and each node's steps."""
    nodes = nodes.sort_values(["tree", "place"], ignore_index=True)
    block = nodes["place"].to_numpy() // CHILDREN**levels
    tree = nodes["tree"].to_numpy()
    number = np.cumsum(np.append(0, (tree[1:] != tree[:-1]) | (block[1:] != block[:-1])))
    size, height = nodes["size"].to_numpy(), np.zeros(len(nodes), int)
    for level in range(levels):
        height += size > CHILDREN**level
    tops, steps = climb(_packed(nodes["digest"]), number, nodes["place"].to_numpy() % CHILDREN**levels, height)
    return nodes, tops[number], steps


def _tops(nodes: pd.DataFrame, levels: int) -> pd.DataFrame:
    """One row per subtree: a node of the next table."""
    nodes, tops, _ = _subtrees(nodes, levels)
    width = CHILDREN**levels
    first = (nodes["place"] % width == 0).to_numpy()
    size = -(-nodes["size"] // width)
    return pd.DataFrame({"tree": nodes["tree"], "place": nodes["place"] // width, "size": size, "digest": [t.tobytes() for t in tops]})[first]


def _joined_steps(steps: np.ndarray, numbers: np.ndarray, above: list[bytes]) -> np.ndarray:
    """Each row's steps, followed by those from the top of its subtree, ``above[number]``."""
    longest = max((len(a) for a in above), default=0) // STEP.itemsize
    more = np.zeros((len(above), longest), STEP)
    for row, packed in enumerate(above):
        found = np.frombuffer(packed, STEP)
        more[row, : len(found)] = found
    return np.concatenate([steps, more[numbers]], axis=1)


def _with_upper(nodes: pd.DataFrame, upper: pd.DataFrame, levels: int) -> tuple[pd.DataFrame, np.ndarray, pd.DataFrame]:
    """Nodes in order, their whole ways to the root, and the row of ``upper`` that each belongs to."""
    nodes, _, steps = _subtrees(nodes, levels)
    keys = pd.MultiIndex.from_arrays([upper["tree"], upper["place"]])
    numbers = keys.get_indexer(pd.MultiIndex.from_arrays([nodes["tree"], nodes["place"] // CHILDREN**levels]))
    return nodes, _joined_steps(steps, numbers, upper["steps"].to_list()), upper.iloc[numbers].reset_index(drop=True)


def _ways(nodes: pd.DataFrame, upper: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The steps from each node to the root."""
    if nodes.empty:
        return pd.DataFrame({"tree": [], "place": [], "steps": []})
    nodes, steps, _ = _with_upper(nodes, upper, levels)
    return nodes[["tree", "place"]].assign(steps=[row[row["children"] > 0].tobytes() for row in steps])


def _proofs(nodes: pd.DataFrame, upper: pd.DataFrame, levels: int) -> pd.DataFrame:
    """Per leaf, what its way to the root proves."""
    if nodes.empty:
        return pd.DataFrame({"row": [], "subroot": [], "proof_sha256": [], "folded_root": []})
    nodes, steps, above = _with_upper(nodes, upper, levels)
    folded = fold(_packed(nodes["changed"]), steps)
    proofs = [hashlib.sha256(text.encode()).hexdigest() for text in siblings(steps)]
    return nodes[["row"]].assign(subroot=above["subroot"], proof_sha256=proofs, folded_root=[f.tobytes().hex() for f in folded])


def positions(rows: DataFrame, order: Sequence[str | Column], out: str) -> DataFrame:
    """Stored ``rows`` with their place (0, 1, ...) in a global order, counted range by range."""
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    # One row per partition from here on.
    sizes = ranges.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("_part", before.alias("_before"))
    placed = ranges.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return placed.withColumn(out, F.col("_before") + F.col("_at").bitwiseAND(2**33 - 1)).drop("_at", "_part", "_before")


def _grouped(nodes: DataFrame, groups: int, levels: int = 0) -> GroupedData:
    """Nodes grouped so that subtrees of so many levels stay whole, several to a group."""
    subtree = F.floor(F.col("place") / CHILDREN**levels)
    return nodes.withColumn("group", F.pmod(F.xxhash64("tree", subtree), F.lit(groups))).groupBy("group")


def _grow(leaves: DataFrame, largest: int, total: int, levels: int) -> list[tuple[DataFrame, int]]:
    """The tables of nodes from ``leaves`` up to one node per tree, each with its number of groups."""
    tables = [(leaves, total // GROUP_NODES + 1)]
    while largest > 1:
        nodes, groups = tables[-1]
        subtrees = _grouped(nodes.select("tree", "place", "size", "digest"), groups, levels)
        tops = subtrees.applyInPandas(lambda g: _tops(g, levels), "tree long, place long, size long, digest binary").checkpoint()
        largest = -(-largest // CHILDREN**levels)
        tables.append((tops, tops.count() // GROUP_NODES + 1))
    return tables


def _descend(tables: list[tuple[DataFrame, int]], ways: DataFrame, levels: int) -> DataFrame:
    """Ways to the root of all nodes of the lowest table, from ``ways`` of the one above the highest."""
    for nodes, groups in reversed(tables):
        below = _grouped(nodes.select("tree", "place", "size", "digest"), groups, levels)
        ways = below.cogroup(_grouped(ways, groups)).applyInPandas(lambda n, u: _ways(n, u, levels), "tree long, place long, steps binary")
    return ways


def prove_rows(rows: DataFrame, levels: int = HEIGHT) -> DataFrame:
    """Build the manifest of ``rows`` and check each row against it.

    ``rows`` holds ``doc_id``, ``source``, ``leaf`` (hexadecimal SHA-256 of a
    row) and ``changed``, the digest of the same row as found later.  Leaves
    stand by ``doc_id``, then ``leaf``; sources by their UTF-8 bytes.  Nulls come
    first in both.  Repeated rows are leaves of their own.  ``levels`` is the
    height of the subtrees that tasks work on; it changes no result.

    Returned per row: ``doc_id, leaf, subroot`` (of its source), ``root``,
    ``proof_sha256`` (digest of all siblings on the way up, each level from left
    to right), ``folded_root`` (the root that ``changed`` leads to over the
    original siblings) and ``verified``: whether that is ``root``.  An empty
    table has no rows and no root.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.select("doc_id", "source", "leaf", "changed").checkpoint()
    placed = positions(rows, [F.col(c).asc_nulls_first() for c in ("source", "doc_id", "leaf")], "row")
    sources = placed.groupBy("source").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("size")).checkpoint()
    largest, total, trees = (n or 0 for n in sources.agg(F.max("size"), F.sum("size"), F.count(F.lit(1))).first())
    # Sources are numbered by the place of their first row, which keeps their order.
    numbered = positions(sources, ["first"], "tree").withColumnRenamed("source", "of")
    leaves = placed.join(numbered, F.equal_null("source", "of")).select(
        "row", "tree", (F.col("row") - F.col("first")).alias("place"), "size", F.unhex("leaf").alias("digest"), F.unhex("changed").alias("changed")
    )
    leaves = leaves.checkpoint()

    lower = _grow(leaves, largest, total, levels)
    subroots = lower[-1][0].select("tree", F.lower(F.hex("digest")).alias("subroot"), "digest")
    zero = F.lit(0).cast("long")
    tops = subroots.select(zero.alias("tree"), F.col("tree").alias("place"), F.lit(trees).cast("long").alias("size"), "digest")
    upper = _grow(tops, trees, trees, levels)
    top = upper[-1][0].select(F.lower(F.hex("digest"))).first()

    ways = _descend(upper[:-1], upper[-1][0].select("tree", "place", F.lit(b"").alias("steps")), levels)
    ways = ways.select(F.col("place").alias("tree"), zero.alias("place"), "steps")
    ways = _descend(lower[1:-1], ways, levels).join(subroots.drop("digest"), "tree")
    groups = lower[0][1]
    proofs = _grouped(leaves, groups, levels).cogroup(_grouped(ways, groups)).applyInPandas(
        lambda n, u: _proofs(n, u, levels), "row long, subroot string, proof_sha256 string, folded_root string"
    )
    root = F.lit(top[0] if top else None).cast("string")
    return placed.join(proofs, "row").select(
        "doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")
    )


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; a null as a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)
