"""Text quality by the perplexity of a letter model trained on trusted text.

The model is an interpolated modified Kneser-Ney model over runs of four
UTF-16 units ("grams").  Counts, their discounts and the probability of every
gram of the corpus are equi-joins and aggregations keyed by gram, so the
model is spread over the cluster and may grow with the corpus.

To score, documents are dealt into blocks.  Each block asks for the grams it
contains, once, and gets their probabilities back; texts are shuffled once.
A document is rejected when its perplexity lies outside what trusted text of
its language shows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.session import ensure_checkpoint_dir

ORDER = 4
UNIT = 16
# Characters in one block of documents, on average.
BLOCK_CHARS = 4_000_000
# Characters that a task looks at together.
SLICE_CHARS = 1_000_000
# More trusted ids than this (8 bytes each) are joined by shuffling instead of sent to every task.
SENT_IDS = 2_000_000
# A short text says little: perplexity is taken as if so many characters of average trusted text preceded it.
PRIOR_CHARS = 100
# Largest lookup table, in entries.
TABLE = 1 << 26


def _number(values: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values (below ``most``), and each value's place among them."""
    if most > TABLE:
        return np.unique(values, return_inverse=True)
    seen = np.zeros(most, bool)
    seen[values] = True
    distinct = np.flatnonzero(seen)
    place = np.zeros(most, np.int32)
    place[distinct] = np.arange(len(distinct), dtype=np.int32)
    return distinct, place[values]


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct grams of all texts as 64-bit numbers, the gram at each position, and each text's first position.

    Every text is preceded by three empty units and followed by one, so a
    text of n units has n + 1 positions.
    """
    encoded = [t.replace("\0", " ").encode("utf-16-le", "surrogatepass") for t in texts]
    gap = bytes(2 * (ORDER - 1))
    units = np.frombuffer(gap + b"".join(e + gap for e in encoded), np.uint16)
    alphabet, letters = _number(units, 1 << UNIT)
    keys, ids = alphabet.astype(np.int64), letters
    for k in range(1, ORDER):
        distinct, ids = _number(ids[:-1].astype(np.int64) * len(alphabet) + letters[k:], len(keys) * len(alphabet))
        keys = (keys[distinct // len(alphabet)] << UNIT) | alphabet[distinct % len(alphabet)]
    # Of the three units after a text, only the first is predicted.
    ends = np.cumsum([len(e) // 2 + ORDER - 1 for e in encoded])
    real = np.ones(len(ids), bool)
    for k in range(1, ORDER - 1):
        real[ends - k] = False
    starts = np.concatenate([[0], np.cumsum([len(e) // 2 + 1 for e in encoded])[:-1]])
    return keys, ids[real], starts.astype(int)


def slices(texts: list[str]) -> Iterator[slice]:
    """Runs of texts of about a million characters; longer texts stand alone."""
    start = chars = 0
    for n, text in enumerate(texts):
        if n > start and chars + len(text) > SLICE_CHARS:
            yield slice(start, n)
            start, chars = n, 0
        chars += len(text)
    if texts:
        yield slice(start, len(texts))


def gram_counts(texts: DataFrame) -> DataFrame:
    """``gram, n``: how often each gram occurs in ``texts`` (column ``text``)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].to_list()
            for part in slices(texts):
                keys, ids, _ = grams(texts[part])
                n = np.bincount(ids, minlength=len(keys))
                yield pd.DataFrame({"gram": keys[n > 0], "n": n[n > 0]})

    return texts.select("text").mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _cut(order: int) -> Column:
    """The last ``order`` units of a gram."""
    return F.col("gram").bitwiseAND(F.lit((1 << UNIT * order) - 1))


def discounts(counts: DataFrame) -> tuple[float, float, float]:
    """What modified Kneser-Ney takes off counts of one, two, and three or more."""
    row = counts.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
    if not all(row):
        return 0.5, 1.0, 1.5
    y = row[0] / (row[0] + 2 * row[1])
    return tuple(min(k, max(0.05, k - (k + 1) * y * row[k] / row[k - 1])) for k in (1, 2, 3))


def gram_chances(trained: DataFrame, wanted: DataFrame) -> DataFrame:
    """``gram, chance``: the model's probability of the last unit of each gram in ``wanted``, given the others.

    ``trained`` has the model's grams and their counts.  Shorter grams count
    the different units seen before them.
    """
    levels = {ORDER: trained}
    for order in range(ORDER - 1, 0, -1):
        levels[order] = levels[order + 1].select(_cut(order).alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    asked = {ORDER: wanted.select("gram").distinct()}
    for order in range(ORDER - 1, 0, -1):
        asked[order] = asked[order + 1].select(_cut(order).alias("gram")).distinct()

    # Below single units, all units are equally likely.
    shorter = None
    for order in range(1, ORDER + 1):
        once, twice, more = discounts(levels[order])
        off = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
        context = F.shiftrightunsigned("gram", UNIT).alias("context")
        contexts = levels[order].groupBy(context).agg(F.sum("n").alias("total"), F.sum(off).alias("spared"))
        seen = asked[order].join(levels[order], "gram", "left").withColumn("context", context).join(contexts, "context", "left")
        if shorter is None:
            seen = seen.withColumn("below", F.lit(1.0 / (1 << UNIT)))
        else:
            seen = seen.withColumn("rest", _cut(order - 1)).join(shorter, "rest")
        own = F.coalesce(F.greatest(F.col("n") - off, F.lit(0.0)), F.lit(0.0))
        chance = F.coalesce((own + F.col("spared") * F.col("below")) / F.col("total"), F.col("below"))
        shorter = seen.select(F.col("gram").alias("rest"), chance.alias("below"))
    return shorter.select(F.col("rest").alias("gram"), F.col("below").alias("chance"))


def surprise(docs: DataFrame, chances: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``lang``, ``text``): its units and their total surprise in nats."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id"), F.lit(chars // BLOCK_CHARS + 1)).alias("block")

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            batch["text"] = [pack(text.encode("utf-8", "surrogatepass")) for text in batch["text"]]
            yield batch

    def plain(packed: pd.Series) -> list[str]:
        return [zstandard.decompress(text).decode("utf-8", "surrogatepass") for text in packed]

    stored = docs.select(block, "doc_id", "lang", "text").mapInPandas(compress, "block long, doc_id long, lang string, text binary")
    dealt = stored.groupBy("block")

    def ask(group: pd.DataFrame) -> pd.DataFrame:
        texts = plain(group["text"])
        asked = np.unique(np.concatenate([grams(texts[part])[0] for part in slices(texts)]))
        return pd.DataFrame({"asks": group["block"].iloc[0], "gram": asked})

    def score(group: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("gram")
        names, surprises = known["gram"].to_numpy(), -np.log(known["chance"].to_numpy())
        texts, units, nats = plain(group["text"]), [], []
        for part in slices(texts):
            keys, ids, starts = grams(texts[part])
            # Grams across the end of one text and the start of the next have no chance and are not among ids.
            place = np.searchsorted(names, keys).clip(0, len(names) - 1)
            nats.append(np.add.reduceat(surprises[place][ids], starts))
            units.append(np.diff(np.append(starts, len(ids))))
        if not texts:
            return pd.DataFrame({"doc_id": [], "lang": [], "units": [], "nats": []})
        return pd.DataFrame({"doc_id": group["doc_id"], "lang": group["lang"], "units": np.concatenate(units), "nats": np.concatenate(nats)})

    # Both uses of the dealt texts read the same shuffle.
    asked = dealt.applyInPandas(ask, "asks long, gram long")
    answers = asked.join(chances, "gram").select(F.col("asks").alias("block"), "gram", "chance")
    return dealt.cogroup(answers.groupBy("block")).applyInPandas(score, "doc_id long, lang string, units long, nats double")


def text_quality(docs: DataFrame, labels: DataFrame, tail: float = 0.001, slack: float = 0.15) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, lang, perplexity, lowest, highest, kept``.

    Trusted text is that of documents with ``quality`` 1 in ``labels``.  A
    fifth of them, by checksum of their id, is kept from the model: text it
    has seen looks better than it is.  Per language, ``lowest`` and
    ``highest`` are the ``tail`` and ``1 - tail`` quantiles of that fifth's
    perplexity, widened by ``slack``.  Few documents say little about what
    else is usual in their language, so limits from n of them are widened
    further, by the n-th part (in logarithms) of the range that all trusted
    text spans.  A language of which none were kept from the model is judged
    by those it has seen, as if by one.

    The model knows nothing of a language without trusted documents: its
    documents are kept and have no limits.  Documents without a language
    count as a language of their own.  A null text counts as empty; an empty
    text has the average perplexity and is kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), text)
    trusted = labels.filter("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct().checkpoint()
    unseen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    taught, judges = trusted.filter(~unseen), trusted.filter(unseen)
    if taught.isEmpty() or judges.isEmpty():  # too few to set any apart
        taught = judges = trusted
    ids = F.broadcast(taught) if taught.count() <= SENT_IDS else taught
    trained = gram_counts(docs.join(ids, "doc_id")).checkpoint()
    chances = gram_chances(trained, gram_counts(docs).checkpoint()).checkpoint()
    scored = surprise(docs, chances).checkpoint()

    known = scored.join(trusted, "doc_id").join(judges.withColumn("judge", F.lit(True)), "doc_id", "left")
    average = known.filter("judge").agg(F.sum("nats") / F.sum("units")).first()[0]
    if average is None:
        average = 0.0
    # An empty text still has one unit, its end.
    nats = F.when(F.col("units") > 1, F.col("nats")).otherwise(0.0)
    units = F.when(F.col("units") > 1, F.col("units")).otherwise(0)
    perplexity = F.exp((nats + PRIOR_CHARS * average) / (units + PRIOR_CHARS)).alias("perplexity")
    known = known.select("lang", "judge", perplexity)
    judged = F.when(F.col("judge"), F.col("perplexity"))
    ends = [
        F.coalesce(*[F.percentile_approx(values, q, 10_000) for values in (judged, F.col("perplexity"))]) * k
        for q, k in ((tail, 1 - slack), (1 - tail, 1 + slack))
    ]
    lowest, highest = known.agg(*ends).first()
    wider = F.pow(F.lit(highest / lowest if lowest else 1.0), 1 / F.greatest(F.count("judge"), F.lit(1)))
    limits = known.groupBy(F.col("lang").alias("spoken")).agg((ends[0] / wider).alias("lowest"), (ends[1] * wider).alias("highest"))
    rows = scored.select("doc_id", "lang", perplexity).join(F.broadcast(limits), F.equal_null("lang", "spoken"), "left").drop("spoken")
    return rows.withColumn("kept", F.coalesce(F.col("perplexity").between(F.col("lowest"), F.col("highest")), F.lit(True)))
