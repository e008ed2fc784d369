"""Groups of near copies: b-bit minwise hashing for candidates, full shingle sets for the decision.

1. Each text becomes its set of word shingles and a signature of 192 minima.
   Texts with equal sets fold into one representative at once, so a text
   copied a million times counts once from here on.
2. Runs of minima ("bands") are bucket keys.  Representatives that share a
   bucket form a *family*; a family is found through links to the least
   member of each bucket, so a bucket of n texts makes n links, not n * n.
3. Inside a family, packed low bits of the minima give a collision-corrected
   estimate of the similarity; pairs whose estimate is far below the limit
   are dropped, the others are decided on their full sets.  Large families
   are cut into blocks, and each pair of blocks is a group of its own.
4. Linked texts are joined into components.

The band layout finds a pair at the limit with a chance above 0.999999.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.operators.graph import connected_components
from plateflow.session import ensure_checkpoint_dir

HASHES = 192
BITS = 2
# Shingles in one block of a family; two blocks meet in one group.
BLOCK_SHINGLES = 100_000

_ODD = np.random.default_rng(20).integers(0, 2**31, (2, HASHES), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * _FACTORS[3]
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer words than ``width`` has one shingle, all its words;
    a text without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(width, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = _mix(total * _FACTORS[0] + hashes[k : len(words) - size + 1 + k])
    return np.unique(total)


def minima(items: np.ndarray) -> np.ndarray:
    """The least value of each hash function over the items of a non-empty set."""
    short = (items >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(short), 1024):
        values = short[start : start + 1024, None] * _ODD[0] + _ODD[1]
        np.minimum(least, values.min(axis=0), out=least)
    return least


def rows_per_band(similarity: float) -> int:
    """The longest band that still misses a pair at the limit less than once in a million."""
    return max(r for r in range(1, 17) if r == 1 or (1 - similarity**r) ** (HASHES // r) < 1e-6)


def band_keys(least: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit bucket key per band of minima."""
    bands = least[: HASHES // rows * rows].reshape(-1, rows).astype(np.uint64)
    keys = np.arange(len(bands), dtype=np.uint64)
    for k in range(rows):
        keys = _mix(keys * _FACTORS[1] + bands[:, k])
    return keys.view(np.int64)


def low_bits(least: np.ndarray) -> bytes:
    """The lowest bits of each minimum, packed."""
    mixed = least ^ (least >> np.uint32(15))
    return np.packbits((mixed[:, None] >> np.arange(BITS, dtype=np.uint32)) & np.uint32(1) == 1).tobytes()


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity from packed bits, less what equal bits of different minima add by chance."""
    different = one ^ others
    pairs = (different | (different >> 1)) & np.uint8(0x55)
    equal = 1 - np.bitwise_count(pairs).sum(axis=1) / HASHES
    chance = 0.5**BITS
    return (equal - chance) / (1 - chance)


def _signatures(docs: DataFrame, width: int, rows: int) -> DataFrame:
    """Per row: ``doc_id``, number of shingles, digest of the set, bucket keys and packed bits."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                items = shingles(text, width)
                if len(items):
                    least = minima(items)
                    out.append((len(items), xxhash.xxh3_128_digest(items.tobytes()), band_keys(least, rows), low_bits(least)))
                else:
                    out.append((0, None, None, None))
            result = pd.DataFrame(out, columns=["n_shingles", "digest", "bands", "bits"])
            result.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield result

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        sign, "doc_id long, n_shingles long, digest binary, bands array<long>, bits binary"
    )


def _family_links(width: int, percent: int):
    """Links inside one group of families or blocks, as a star around the least member of each component."""

    def components(group: pd.DataFrame) -> list[tuple[int, int]]:
        sets = [shingles(text, width) for text in group["text"]]
        right = [xxhash.xxh3_128_digest(s.tobytes()) == digest for s, digest in zip(sets, group["digest"], strict=True)]
        group = group[right].reset_index(drop=True)
        sets = [s for s, ok in zip(sets, right, strict=True) if ok]
        if len(sets) < 2:
            return []
        sizes = np.array([len(s) for s in sets])
        numbers = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
        bits = np.frombuffer(b"".join(group["bits"]), np.uint8).reshape(len(sets), -1)
        nodes, block = group["node"].to_numpy(), group["block"].to_numpy()
        across = group["low"].iloc[0] != group["high"].iloc[0]
        label = np.arange(len(sets))
        seen = np.zeros(max(n.max() for n in numbers) + 1, bool)
        # Five standard deviations of the estimate below the limit.
        spare = 5 * (percent / 100 * (1 - percent / 100) / HASHES) ** 0.5 / (1 - 0.5**BITS)
        for a in range(len(sets) - 1):
            near = estimated_similarity(bits[a], bits[a + 1 :]) >= percent / 100 - spare
            fits = 100 * np.minimum(sizes[a], sizes[a + 1 :]) >= percent * np.maximum(sizes[a], sizes[a + 1 :])
            open_ = near & fits & (label[a + 1 :] != label[a])
            if across:
                open_ &= block[a + 1 :] != block[a]
            seen[numbers[a]] = True
            for b in np.flatnonzero(open_) + a + 1:
                if label[a] != label[b]:
                    both = int(np.count_nonzero(seen[numbers[b]]))
                    if 100 * both >= percent * (sizes[a] + sizes[b] - both):
                        label[label == label[b]] = label[a]
            seen[numbers[a]] = False
        least = pd.Series(nodes).groupby(label).transform("min")
        return [(u, v) for u, v in zip(nodes.tolist(), least.tolist(), strict=True) if u != v]

    def links(task: pd.DataFrame) -> pd.DataFrame:
        found = [link for _, group in task.groupby(["family", "low", "high"]) for link in components(group)]
        return pd.DataFrame(found, columns=["u", "v"], dtype="int64")

    return links


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id, n_shingles, component_id, kept``.

    Two texts are linked when ``100 * shared shingles >= percent * all their
    shingles``; ``component_id`` is the least ``doc_id`` reachable over links
    and ``kept`` marks the document that stands for its component.

    Texts that are null or hold no word are linked with nothing.  Rows that
    share a ``doc_id`` count as one document.  A row without ``doc_id`` has
    no component of its own (null unless it copies a numbered document) and
    is kept only in the first case.  Other columns are ignored; an empty
    table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signed = _signatures(docs, width, rows_per_band(percent / 100)).checkpoint()
    full = signed.filter("doc_id is not null and n_shingles > 0")
    # One representative per distinct set.
    texts = full.groupBy("digest").agg(
        F.min("doc_id").alias("node"), *[F.any_value(c).alias(c) for c in ("n_shingles", "bands", "bits")]
    ).checkpoint()

    members = texts.select("node", F.explode("bands").alias("bucket"))
    hubs = members.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub < last")
    loose = members.join(hubs, "bucket").filter("node != hub").select(F.col("node").alias("u"), F.col("hub").alias("v"))
    families = connected_components(loose.distinct()).withColumnRenamed("component", "family")

    related = texts.join(families, "node").select("node", "family", "digest", "bits", "n_shingles").checkpoint()
    sizes = related.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    packs = related.agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).first()[0] or 1
    placed = related.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    # Small families share a group; each pair of blocks of a large family has one.
    placed = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string").alias("text")).join(placed, "node")
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    alone = F.pmod(F.xxhash64("family"), F.lit(packs))
    placed = placed.withColumn("task", F.when(F.col("blocks") == 1, alone).otherwise(F.xxhash64("family", "low", "high")))
    columns = ["task", "family", "low", "high", "block", "node", "digest", "bits", "text"]
    links = placed.select(*columns).groupBy("task").applyInPandas(_family_links(width, percent), "u long, v long")
    components = connected_components(links)

    found = texts.join(components, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    rows = signed.select("doc_id", "n_shingles", "digest").join(found, "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.equal_null("doc_id", component).alias("kept"))
