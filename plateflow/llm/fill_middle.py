"""Fill-in-the-middle training texts, put together by a sorted shuffle.

A model learns to fill gaps from texts whose middle has been moved to the end:
marks tell it which part is the prefix, which the suffix and which the middle.

1. Every text is cut into its three parts, and those into pieces of so many
   units.  A piece carries the place it takes in the rearranged text.
2. One shuffle deals the pieces out by document and sorts them by place, so
   that each task can stream rearranged texts, one piece at a time.
3. Taking a text apart again reads nothing but its rearranged pieces: the marks
   tell where each part belongs, and a second sort, within the same task, puts
   the parts back in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Units (words with the white space before them) in one piece.
PIECE_UNITS = 2048
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Where a marked part stands in the original text.
ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}

KEY = "turn long, row long, pieces long, doc_id string, n long, form string, prefix_chars long, middle_chars long"
_NAMES = [field.split()[0] for field in KEY.split(", ")]
PIECES = f"{KEY}, place long, piece binary"


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit of a UTF-8 text ends: a word with the white space before it, or white space at the end."""
    codes = np.frombuffer(text, np.uint8)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return np.append(ends, len(codes)) if len(codes) and space[-1] else ends


def draws(seed: int, doc_id: str | None) -> list[int]:
    """Four random numbers of 32 bits that depend on the seed and the document only."""
    digest = hashlib.sha256(f"{seed}:{doc_id or ''}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def characters(text: bytes) -> int:
    """Code points of a piece of UTF-8 text."""
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def rearranged(text: bytes, doc_id: str | None, seed: int, rate: int, suffix_first: int) -> tuple[tuple, list[bytes]]:
    """``(n, form, prefix_chars, middle_chars)`` of a text, and its pieces in their new order."""
    ends = unit_ends(text)
    n = len(ends)
    one, two, chance, kind = draws(seed, doc_id)
    edges = np.concatenate([[0], ends])

    def pieces(first: int, last: int, mark: bytes = b"") -> list[bytes]:
        stops = [*range(first, last, PIECE_UNITS), last]
        parts = [text[edges[a] : edges[b]] for a, b in zip(stops, stops[1:], strict=False)]
        return [mark + (parts[0] if parts else b""), *parts[1:]]

    if not text or any(mark in text for mark in ORDER) or chance % 100 >= rate:
        return (n, "plain", None, None), pieces(0, n)
    low, high = sorted((one % (n + 1), two % (n + 1)))
    sizes = characters(text[: edges[low]]), characters(text[edges[low] : edges[high]])
    prefix, middle, suffix = pieces(0, low, PREFIX), pieces(low, high, MIDDLE), pieces(high, n, SUFFIX)
    if kind % 100 < suffix_first:
        return (n, "spm", *sizes), suffix + prefix + middle
    return (n, "psm", *sizes), prefix + suffix + middle


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """The rearranged texts of ``docs`` (``doc_id``, ``text``) as sorted pieces.

    ``rate`` per cent of the texts are rearranged, ``suffix_first`` per cent
    of those as suffix, prefix, middle (``spm``), the others as prefix,
    suffix, middle (``psm``).  Empty and null texts and texts that hold one of
    the marks stay as they are (``plain``).  The choice and the cuts follow
    from ``seed`` and ``doc_id`` alone; rows without an id share one choice.

    Returned per piece: ``turn`` and ``row``, which tell rows apart, ``pieces``
    (how many the row has), ``doc_id`` as text, ``n`` (units), ``form``,
    ``prefix_chars`` and ``middle_chars`` (null if plain), ``place`` and
    ``piece`` (UTF-8).  All pieces of a document are in one partition, next to
    each other and in order; joined, they are the rearranged text.  Repeated
    rows each get their own pieces.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for turn, row, doc_id, text in batch[["turn", "row", "doc_id", "text"]].itertuples(index=False, name=None):
                facts, pieces = rearranged(bytes(text), doc_id, seed, rate, suffix_first)
                out += [(turn, row, len(pieces), doc_id, *facts, place, piece) for place, piece in enumerate(pieces)]
            yield pd.DataFrame(out, columns=[*_NAMES, "place", "piece"])

    # Equal rows meet in one task, where the row number keeps them apart.
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), text.alias("text"))
    rows = rows.select(F.xxhash64("doc_id", "text").alias("turn"), F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return rows.mapInPandas(cut, PIECES).repartition("turn").sortWithinPartitions("turn", "row", "place")


def _digests(pieces: pd.Series, counts: pd.Series, state: list) -> list[str | None]:
    """Per piece, the digest of its text if the text ends there.  ``state`` holds the open digest and its number of pieces."""
    found = []
    for piece, count in zip(pieces, counts, strict=True):
        state[0].update(piece)
        state[1] += 1
        found.append(state[0].hexdigest() if state[1] == count else None)
        if found[-1]:
            state[:] = hashlib.sha256(), 0
    return found


def fill_digests(pieces: DataFrame) -> DataFrame:
    """One row per document of :func:`fill_in_middle`: its facts, ``output_sha256`` and ``restored_sha256``.

    The first digest is that of the rearranged text, the second that of the
    original text as rebuilt from the rearranged pieces and ``form``.
    """

    def take_apart(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state, part = [hashlib.sha256(), 0], 0
        for batch in batches:
            digests = _digests(batch["piece"], batch["pieces"], state)
            parts, plain = [], []
            for form, piece in zip(batch["form"], batch["piece"], strict=True):
                mark = bytes(piece[:3]) if form != "plain" else b""
                part = ORDER.get(mark, part if form != "plain" else 0)
                parts.append(part)
                plain.append(piece[3:] if mark in ORDER else piece)
            yield batch.assign(piece=plain, part=parts, output_sha256=digests)

    def restore(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state, output = [hashlib.sha256(), 0], None
        for batch in batches:
            digests, outputs = _digests(batch["piece"], batch["pieces"], state), []
            for found in batch["output_sha256"]:
                output = found or output  # it came with one of the pieces, maybe in an earlier batch
                outputs.append(output)
            done = batch[_NAMES].assign(output_sha256=outputs, restored_sha256=digests)
            yield done[done["restored_sha256"].notna()]

    apart = pieces.mapInPandas(take_apart, f"{PIECES}, part int, output_sha256 string")
    found = apart.sortWithinPartitions("turn", "row", "part", "place").mapInPandas(restore, f"{KEY}, output_sha256 string, restored_sha256 string")
    return found.drop("turn", "row", "pieces").withColumn("doc_id", F.col("doc_id").cast("long"))
