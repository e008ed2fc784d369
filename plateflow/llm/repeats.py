"""Passages that an earlier document holds already, found by recompression.

Recompression shortens a text in rounds.  Each round names runs of one symbol,
and pairs of neighbouring symbols, by one new symbol.  Whether two neighbours
merge depends on the two alone, and a new symbol's name on what it stands for, so
equal passages turn into equal symbols wherever they occur, but for a few at
their edges.  Names are hashes, so all tasks agree on them without a common
dictionary, which would have to cross the network for every word in every round.

1. After the last round, every border between two symbols is known by the
   symbols that its survival depended on: its *context*.  Of all contexts inside
   a window, the one with the least name speaks for the window.  Equal windows so
   have an equal context at the same place, and some sixteen neighbouring windows
   share one: a *stretch*.
2. Contexts found in one document only are dropped, and most text with them.
3. Where a context always stands in the same stretch, all its windows are
   repeats, but for those of the first document.
4. Where stretches differ, as at the ends of a repeated passage, the first
   document of each stretch compares its windows one by one.

Every decision compares two hashes of 64 bits each, made from different parts of
a window in different ways.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.session import ensure_checkpoint_dir

WINDOW = 50
# Words that two merged symbols may stand for, one number per round.
ROUNDS = (2, 4, 8, 16)
# Words that are worked through at once, and words whose hashes a worker remembers.
SLICE_WORDS = 250_000
MEMO_WORDS = 1_000_000

_FACTOR, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_FAR = 1 << 40


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * _SPREAD
    return x ^ (x >> np.uint64(29))


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


class SpanHashes:
    """Hashes of any runs of words of a text, from one pass over it."""

    def __init__(self, words: np.ndarray):
        powers = lambda base: np.cumprod(np.append(np.uint64(1), np.full(len(words), base)))
        self.sums = np.append(np.uint64(0), np.cumsum(mixed(words) * powers(_FACTOR)[:-1]))
        self.back = powers(_INVERSE)

    def __call__(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mixed((self.sums[last] - self.sums[first]) * self.back[first] + (last - first).astype(np.uint64))


def contexts(words: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of the context of every border left after all rounds.

    ``words`` are the hashes of several texts in a row, ``edges`` the places
    where texts begin and end.  Borders whose survival depends on an edge are
    left out: elsewhere, the passage may go on.
    """
    at = np.arange(len(words) + 1)
    edge = np.isin(at, edges)
    # Before the first round there is a border beside every word, whatever its neighbours.
    first, last = at.copy(), at.copy()
    names = words
    for number, most in enumerate(ROUNDS):
        left = mixed(names + np.uint64(number)) >> np.uint64(63) == 1
        size = np.diff(at)
        merge = (names[:-1] == names[1:]) | (left[:-1] & ~left[1:])
        keep = edge.copy()
        keep[1:-1] |= ~(merge & (size[:-1] + size[1:] <= most))
        # A border stands because of the symbols on both sides, so it depends on all that these depend on.
        first[1:-1] = np.minimum(np.minimum(first[:-2], first[2:]), first[1:-1])
        last[1:-1] = np.maximum(np.maximum(last[:-2], last[2:]), last[1:-1])
        kept = np.flatnonzero(keep)
        place = np.arange(len(names)) - np.repeat(kept[:-1], np.diff(kept))
        names = mixed(np.add.reduceat(mixed(names + place.astype(np.uint64) * _FACTOR), kept[:-1]))
        at, edge = at[kept], edge[kept]
        first, last = np.where(edge, -_FAR, first[kept]), np.where(edge, _FAR, last[kept])
    inside = (first >= 0) & (last <= len(words))
    return first[inside], last[inside]


def least_between(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each range ``low`` to ``high`` (exclusive, not empty), where the first of its least values stands."""
    tables = [np.arange(len(values))]
    widest = int((high - low).max(initial=1))
    while 2 << (len(tables) - 1) <= widest:
        a, b = tables[-1][: -(1 << (len(tables) - 1))], tables[-1][1 << (len(tables) - 1) :]
        tables.append(np.where(values[b] < values[a], b, a))
    level = np.frexp(high - low)[1] - 1
    found = np.empty(len(low), np.int64)
    for n, table in enumerate(tables):
        here = level == n
        a, b = table[low[here]], table[high[here] - (1 << n)]
        found[here] = np.where(values[b] < values[a], b, a)
    return found


def stretches(words: np.ndarray, sizes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows of several texts: ``context``, ``stretch`` (hashes), and first and last window.

    A window is known by its first word.  Windows without any context inside,
    as in long runs of one word, speak for themselves.
    """
    edges = np.append(0, np.cumsum(sizes))
    hashes = SpanHashes(words)
    first, last = contexts(words, edges)
    short = last - first <= window
    first, last = first[short], last[short]
    names = hashes(first, last) * _SPREAD
    # All windows that lie inside one text.
    starts = np.arange(len(words))
    starts = starts[starts + window <= np.repeat(edges[1:], sizes)]
    low, high = np.searchsorted(first, starts), np.searchsorted(last, starts + window, side="right")
    alone = high <= low
    chosen = np.empty(len(starts), np.int64)
    chosen[~alone] = least_between(names, low[~alone], high[~alone])
    own = hashes(starts[alone], starts[alone] + window)
    context = np.empty(len(starts), np.uint64)
    context[~alone], context[alone] = names[chosen[~alone]], own * _SPREAD
    # Negative numbers tell windows that speak for themselves from those with a context.
    chosen[alone] = -1
    new = np.append(True, (chosen[1:] != chosen[:-1]) | (context[1:] != context[:-1]) | (starts[1:] != starts[:-1] + 1))
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(starts)) - 1
    begin, end = (begin, end) if len(starts) else (begin[:0], end[:0])
    # Equal windows in a row are all the same: so is the stretch, however long.
    reach = np.where(chosen[begin] < 0, starts[begin], starts[end]) + window
    return context[begin], hashes(starts[begin], reach), starts[begin], starts[end]


_KEY = "doc long, text_key long"


def _stretches_of(texts: DataFrame, window: int) -> DataFrame:
    """All stretches of the texts: ``doc, text_key, context, stretch, first, last``."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            rows, size = [], 0
            for n, text in enumerate(batch["text"]):
                hashes = known.of(text.split())
                if len(hashes) >= window:
                    rows.append((n, hashes))
                    size += len(hashes)
                if rows and (size >= SLICE_WORDS or n == len(batch) - 1):
                    yield one_slice(batch, rows)
                    rows, size = [], 0
            if rows:
                yield one_slice(batch, rows)

    def one_slice(batch: pd.DataFrame, rows: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
        numbers, sizes = np.array([n for n, _ in rows]), np.array([len(h) for _, h in rows])
        context, stretch, first, last = stretches(np.concatenate([h for _, h in rows]), sizes, window)
        edges = np.append(0, np.cumsum(sizes))
        text = np.searchsorted(edges, first, side="right") - 1
        keys = batch[["doc", "text_key"]].iloc[numbers[text]].reset_index(drop=True)
        offset = edges[text]
        return keys.assign(context=context.view(np.int64), stretch=stretch.view(np.int64), first=first - offset, last=last - offset)

    return texts.mapInPandas(find, f"{_KEY}, context long, stretch long, first int, last int")


def _windows_of(texts: DataFrame, window: int) -> DataFrame:
    """The single windows of the stretches listed in ``open``: ``doc, text_key, context, words, first``."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            rows = []
            for n, (packed, listed) in enumerate(zip(batch["packed"], batch["open"], strict=True)):
                hashes = SpanHashes(known.of(zstandard.decompress(packed).split()))
                begin, end = (np.array([row[c] for row in listed], np.int64) for c in ("first", "last"))
                count = end - begin + 1
                first = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(begin, count)
                context = np.repeat(np.array([row["context"] for row in listed], np.int64), count)
                rows.append((np.full(len(first), n), context, hashes(first, first + window).view(np.int64), first))
            if rows:
                text, context, words, first = map(np.concatenate, zip(*rows, strict=True))
                keys = batch[["doc", "text_key"]].iloc[text].reset_index(drop=True)
                yield keys.assign(context=context, words=words, first=first)

    return texts.mapInPandas(compare, f"{_KEY}, context long, words long, first int")


def _covered(size: int, spans: list | None, window: int) -> np.ndarray:
    """Which of a text's words lie in one of the repeated windows."""
    steps = np.zeros(size + 1, np.int64)
    if spans is not None:
        np.add.at(steps, [s["first"] for s in spans], 1)
        np.add.at(steps, [s["last"] + window for s in spans], -1)
    return np.cumsum(steps)[:-1] > 0


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without passages that an earlier document holds.

    Words are runs of anything but ASCII white space.  A word goes if it lies in
    a run of ``window`` words that also occurs in a document with a smaller
    ``doc_id``; repeats within one document stay.  All runs are compared as they
    are in ``docs``, whatever is removed elsewhere.

    Returned per row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the
    words that stay, joined by single spaces.  A null text counts as empty.  Rows
    without an id come after all others.  Rows that share an id count as one
    document, so none of them takes words from another.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    keyed = docs.select("doc_id", doc.alias("doc"), text.alias("text")).withColumn("text_key", F.xxhash64("text"))
    found = _stretches_of(keyed.select("doc", "text_key", "text"), window).checkpoint()

    # A context in one document only repeats nothing.
    shared = found.groupBy("context").agg(
        F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"), F.min("stretch").alias("one"), F.max("stretch").alias("other")
    )
    shared = shared.filter("first_doc < last_doc").select("context", "first_doc", (F.col("one") != F.col("other")).alias("differs"))
    found = found.join(shared, "context").filter("differs or doc > first_doc").checkpoint()
    place = ["doc", "text_key", "first", "last"]
    whole = found.filter("not differs").select(place)
    differing = found.filter("differs").drop("first_doc", "differs")
    homes = differing.groupBy("context", "stretch").agg(F.min("doc").alias("home"))
    differing = differing.join(homes, ["context", "stretch"]).checkpoint()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            yield batch.drop(columns="text").assign(packed=[compress(t) for t in batch["text"]])

    # All joins with texts below read the same shuffle.  That is why windows are found twice instead of stored.
    key = [F.coalesce(c, F.lit(0)).alias(c) for c in ("doc", "text_key")]
    texts = keyed.select("doc", "text_key", "text", F.col("doc_id").isNull().alias("no_id")).mapInPandas(pack, f"{_KEY}, no_id boolean, packed binary")
    texts = texts.select(*key, "no_id", "packed").repartition("doc", "text_key")
    open_ = differing.filter("doc = home").groupBy("doc", "text_key").agg(F.collect_list(F.struct("context", "first", "last")).alias("open"))
    windows = _windows_of(texts.join(open_, ["doc", "text_key"]).select("doc", "text_key", "packed", "open"), window)
    earliest = windows.groupBy("context", "words").agg(F.min("doc").alias("home"), F.max("doc").alias("end")).filter("home < end").drop("end")
    single = windows.join(earliest, ["context", "words"]).filter("doc > home").select("doc", "text_key", "first", F.col("first").alias("last"))
    repeats = whole.union(differing.filter("doc > home").select(place)).union(single)
    repeats = repeats.groupBy("doc", "text_key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for packed, spans in zip(batch["packed"], batch["spans"], strict=True):
                words = zstandard.decompress(packed).split()
                gone = _covered(len(words), spans, window)
                kept = b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g])
                rows.append((len(words), int(gone.sum()), kept.decode("utf-8", "replace")))
            yield pd.concat([batch[["doc", "no_id"]].reset_index(drop=True), pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])], axis=1)

    kept = texts.join(repeats, ["doc", "text_key"], "left").select("doc", "no_id", "packed", "spans")
    kept = kept.mapInPandas(remove, "doc long, no_id boolean, n_words long, n_removed long, kept string")
    return kept.select(F.when(~F.col("no_id"), F.col("doc")).alias("doc_id"), "n_words", "n_removed", "kept")
