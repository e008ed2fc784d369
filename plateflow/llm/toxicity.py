"""Toxic documents, found by a support vector machine with a string subsequence kernel.

The kernel compares two words by the letter triples they share as
subsequences: letters in order, gaps allowed, each triple weighted down with
its span.  An insult with inserted, dropped or accented characters, or with
another ending, so stays close to the plain one.

The kernel matrix of all training words would be far too large.  Nyström
landmarks, some dozens of words, span the space instead.  As the kernel is a
sum over letter triples, the trained machine folds into one weight per
triple, and scoring a word takes a few table look-ups.

Training sentences carry the label of their document, so most words of a
toxic document are innocent.  Training therefore alternates: the machine
picks the worst words of each toxic document, and is trained again on those
against the words of clean documents.  A sentence, and a document, is as
toxic as its worst word.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The machine is fitted on at most so many labelled documents per label, of any length, chosen by a hash of their
# id, and on at most so many different words of each, chosen by hash too.  All documents are scored, and scored whole.
TRAINING_DOCUMENTS = 1500
TRAINING_WORDS = 20_000
LANDMARKS = 160
DECAY = 0.7
SPAN = 6
# Longer words are scored in overlapping pieces of this length.
PIECE = 24
MEMO_WORDS = 400_000
# A word that clean documents hold too is still suspect if it is in so many toxic documents, and in so many
# times the share of them: clean documents may quote an insult or be labelled wrongly.
SUSPECT_DOCUMENTS = 5
SUSPECT_RATIO = 5

# Words that so many clean training documents hold, and that are no suspects, are known to be innocent; the machine
# judges all others.  At most so many are remembered, the commonest first.
INNOCENT_DOCUMENTS = 2
INNOCENT_WORDS = 200_000

# Weights of letter triples: those of Latin letters come first, each with a place of its own; all others share the rest.
LATIN_TRIPLES = 32768
TRIPLES = 4 * LATIN_TRIPLES

_OFFSETS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+")
# Letters set apart by spaces, as in "i d i o t": made-up spellings to slip past a word list.
_SPELLED = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")


def _letter_codes() -> np.ndarray:
    """1 to 26 for a to z with or without accents, 27 to 31 for other Latin characters, from 32 on one for each letter of other scripts."""
    codes = 32 + np.arange(0x10000)
    codes[:0x250] = 27 + np.arange(0x250) % 5
    for c in range(0x250):
        base = unicodedata.normalize("NFKD", chr(c).lower())[0]
        if "a" <= base <= "z":
            codes[c] = ord(base) - 96
    return codes.astype(np.int32)


_CODES = _letter_codes()


_NO_LETTERS = re.compile(r"[\W\d_]+")
_RUNS = re.compile(r"(.)\1{2,}")


def spelled(word: str) -> str:
    """A word without inserted digits and signs, and with no letter more than twice in a row."""
    return _RUNS.sub(r"\1\1", word if word.isalpha() else _NO_LETTERS.sub("", word))


def units(text: str) -> list[str]:
    """The words of a text; single letters in a row count as one word."""
    words = text.split()
    if _SPELLED.search(text):
        words += [run.replace(" ", "") for run in _SPELLED.findall(text)]
    return words


def letters(words: Sequence[str]) -> np.ndarray:
    """One row of letter codes per word of at most 24 characters, padded with zeros."""
    width = max(max(map(len, words), default=0), SPAN)
    packed = "".join(w.ljust(width, "\0") for w in words).encode("utf-16-le", "surrogatepass")
    raw = np.frombuffer(packed, np.uint16)
    if len(raw) != width * len(words):  # characters beyond 16 bits
        # They take the places of private characters.
        raw = np.array([[ord(c) if ord(c) < 0x10000 else 0xE000 + ord(c) % 0x1900 for c in w.ljust(width, "\0")] for w in words], np.uint16)
    raw = raw.reshape(len(words), width)
    return np.where(raw == 0, 0, _CODES[raw])


def triple_places(first: np.ndarray, second: np.ndarray, third: np.ndarray, latin: bool) -> np.ndarray:
    """Where the weights of letter triples stand; 0 if the third letter is missing.  ``latin``: no code is above 31."""
    places = first * 1024 + second * 32 + third
    if not latin:
        mixed = first.astype(np.uint32) * np.uint32(0x9E3779B1) + second.astype(np.uint32) * np.uint32(0x85EBCA77)
        mixed = (mixed + third.astype(np.uint32)) * np.uint32(0xC2B2AE3D)
        spread = LATIN_TRIPLES + (mixed >> np.uint32(8)) % np.uint32(TRIPLES - LATIN_TRIPLES)
        places = np.where((first | second | third) > 31, spread.astype(np.int64), places)
    return np.where(third > 0, places, 0)


def triple_sums(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Per word, the sum of ``table`` over its letter triples, weighted down by span and word length."""
    width, latin = codes.shape[1], codes.max(initial=0) < 32
    total = np.zeros((len(codes), *table.shape[1:]), np.float32)
    norm = np.zeros(len(codes), np.float32)
    for a, b in _OFFSETS:
        first, second, third = codes[:, : width - b], codes[:, a : width - b + a], codes[:, b:]
        weight = DECAY ** (b + 1)
        here = third > 0
        total += weight * table[triple_places(first, second, third, latin)].sum(axis=1)
        norm += weight**2 * here.sum(axis=1)
    return total / np.sqrt(np.maximum(norm, DECAY**6)).reshape(-1, *[1] * (total.ndim - 1))


def feature_rows(codes: np.ndarray) -> np.ndarray:
    """The weights of all letter triples of a few words, one column per word."""
    rows = np.zeros((TRIPLES, len(codes)), np.float32)
    for n, word in enumerate(codes):
        norm = 0.0
        for a, b in _OFFSETS:
            weight, end = DECAY ** (b + 1), len(word) - b
            places = triple_places(word[:end], word[a : end + a], word[b:], word.max() < 32)
            places = places[places > 0]
            np.add.at(rows[:, n], places, weight)
            norm += weight**2 * len(places)
        rows[:, n] /= max(norm, DECAY**6) ** 0.5
    return rows


def squared_hinge(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Coefficients of a linear support vector machine, by Newton steps on the squared hinge loss."""
    beta = np.zeros(x.shape[1])
    for _ in range(12):
        inside = y * (x @ beta) < 1
        xs, ws = x[inside], weight[inside, None]
        new = np.linalg.solve(xs.T @ (xs * ws) + ridge * np.eye(x.shape[1]), xs.T @ (ws[:, 0] * y[inside]))
        if np.allclose(new, beta, atol=1e-6):
            break
        beta = new
    return beta


@dataclass
class ToxicWords:
    """A trained machine: one weight per letter triple, an offset, the map from margins to chances, and words known to be innocent."""

    table: np.ndarray
    offset: float
    slope: float
    middle: float
    innocent: frozenset[str] = frozenset()

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """One value per word; a long word is as toxic as its worst piece."""
        plain = (spelled(w.lower()) for w in words)
        judged = ((n, w) for n, w in enumerate(plain) if w not in self.innocent)
        pieces = [(n, w[i : i + PIECE]) for n, w in judged for i in range(0, max(1, len(w) - PIECE // 2), PIECE // 2)]
        out = np.full(len(words), -np.inf)
        for start in range(0, len(pieces), 8192):
            where, parts = zip(*pieces[start : start + 8192], strict=True)
            np.maximum.at(out, list(where), triple_sums(letters(parts), self.table) + self.offset)
        return out

    def chance(self, margin: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * (margin - self.middle), -30, 30))))


def training_words(text: str) -> list[str]:
    """The different words of a text's sentences, as the machine is trained on them."""
    words = {spelled(w.lower())[:PIECE] for s in _SENTENCE.split(text) for w in units(s)}
    if len(words) > TRAINING_WORDS:
        words = sorted(words, key=lambda w: xxhash.xxh64_intdigest(w.encode("utf-8", "surrogatepass")))[:TRAINING_WORDS]
    return sorted(words)


def train(bags: Sequence[Sequence[str]], toxic: Sequence[int], seed: int = 3) -> ToxicWords:
    """Fit the machine to the :func:`training_words` of labelled texts."""
    rng = np.random.default_rng(seed)
    toxic = np.asarray(toxic, bool)
    if toxic.all() or not toxic.any():
        # Nothing to tell apart: every text gets the one label there is, clean if there is none.
        return ToxicWords(np.zeros(TRIPLES, np.float32), 0.0, 1.0, -30.0 if len(toxic) and toxic.all() else 30.0)
    vocabulary = {w: n for n, w in enumerate(sorted({w for bag in bags for w in bag}))}
    words, members = list(vocabulary), [np.array([vocabulary[w] for w in bag], int) for bag in bags]
    clean_docs, toxic_docs = (
        np.bincount(np.concatenate([b for b, bad in zip(members, toxic, strict=True) if bad == k]), minlength=len(words)) for k in (False, True)
    )
    ratio = (toxic_docs / toxic.sum()) / ((clean_docs + 1) / (~toxic).sum())
    clean_words = (clean_docs > 0) & ((toxic_docs < SUSPECT_DOCUMENTS) | (ratio < SUSPECT_RATIO))
    codes = letters(words)
    # How much likelier each letter triple is in toxic documents, counted once per document and by its length.
    counts = np.full((2, TRIPLES), 1e-3)
    for bag, bad in zip(members, toxic, strict=True):
        if len(bag):
            new = bag[~clean_words[bag]] if bad else bag
            for a, b in _OFFSETS:
                width = codes.shape[1]
                third = codes[new, b:]
                triples = triple_places(codes[new, : width - b], codes[new, a : width - b + a], third, False)[third > 0]
                np.add.at(counts[int(bad)], np.unique(triples), 1 / len(bag))
    lift = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    lift[0] = 0
    score = triple_sums(codes, lift.astype(np.float32))
    score[clean_words] = -np.inf
    worst = lambda values, most: np.unique(np.concatenate([b[np.argsort(-values[b])[:most]] for b, bad in zip(members, toxic, strict=True) if bad and len(b)]))
    clean = np.flatnonzero(clean_words)
    # Words that many toxic documents and hardly any clean one hold are suspects whatever their letters.
    common = np.flatnonzero((toxic_docs >= max(5, 0.02 * toxic.sum())) & ~clean_words)
    for _ in range(3):
        suspects = np.union1d(worst(score, 1), common)
        suspects = suspects[~clean_words[suspects]]
        hard = clean[np.argsort(-score[clean])[: len(suspects)]] if np.isfinite(score[clean]).any() else clean[:0]
        others = np.union1d(rng.choice(clean, min(len(clean), 6000), replace=False), hard)
        marks = np.concatenate([rng.choice(g, min(len(g), LANDMARKS // 2), replace=False) for g in (suspects, others)])
        basis = feature_rows(codes[marks])
        values, vectors = np.linalg.eigh((basis.T @ basis).astype(np.float64))
        keep = values > 1e-4
        used = basis.any(axis=1)
        spanned = np.zeros((TRIPLES, int(keep.sum())), np.float32)
        spanned[used] = basis[used] @ (vectors[:, keep] / np.sqrt(values[keep]))
        basis = spanned
        chosen = np.concatenate([suspects, others])
        y = np.where(np.arange(len(chosen)) < len(suspects), 1.0, -1.0)
        x = np.concatenate([triple_sums(codes[chosen[i : i + 2000]], basis) for i in range(0, len(chosen), 2000)])
        x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
        # A suspect counts for as many documents as hold it, which leaves innocent bystanders little weight.
        weight = np.concatenate([np.maximum(toxic_docs[suspects], 0.5), np.ones(len(others))])
        beta = squared_hinge(x, y, weight)
        table, offset = (basis @ beta[:-1]).astype(np.float32), float(beta[-1])
        table[0] = 0
        score = triple_sums(codes, table) + offset
    # A clean document does not vouch for its own words here, as documents that are scored later cannot either.
    others = clean_docs - INNOCENT_DOCUMENTS
    judged = [b[~(clean_words[b] & (others[b] >= (not bad)))] for b, bad in zip(members, toxic, strict=True)]
    tops = np.array([score[b].max() if len(b) else -5.0 for b in judged])
    # The border between the documents: where fewest fall on the wrong side, half-way between its neighbours.
    order = np.argsort(tops)
    wrong = np.concatenate([[0], np.cumsum(toxic[order])]) + (~toxic).sum() - np.concatenate([[0], np.cumsum(~toxic[order])])
    best = np.flatnonzero(wrong == wrong.min())
    edges = np.concatenate([[tops.min() - 1], tops[order], [tops.max() + 1]])
    middle = (edges[best[0]] + edges[best[-1] + 1]) / 2
    innocent = np.flatnonzero(clean_words & (others >= 0))
    innocent = innocent[np.argsort(-clean_docs[innocent], kind="stable")][:INNOCENT_WORDS]
    return ToxicWords(table, offset, 4.0, float(middle), frozenset(words[n] for n in innocent))


def training_sample(docs: DataFrame, labels: DataFrame, usable: str) -> tuple[list[list[str]], list[int]]:
    """The words of a bounded sample of labelled texts for which the SQL condition ``usable`` holds, and their labels."""

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"turn": batch["turn"], "toxic": batch["toxic"], "words": [training_words(t) for t in batch["text"]]})

    marked = labels.filter("toxic in (0, 1) and doc_id is not null").filter(usable).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    marked = marked.join(docs.filter("text is not null").select("doc_id"), "doc_id", "left_semi")
    sample = [marked.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id")).limit(TRAINING_DOCUMENTS) for k in (0, 1)]
    texts = docs.filter("text is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    chosen = texts.join(F.broadcast(sample[0].union(sample[1])), "doc_id").select(F.xxhash64("doc_id").alias("turn"), "toxic", "text")
    found = sorted(chosen.mapInPandas(words, "turn long, toxic int, words array<string>").collect())
    return [row.words for row in found], [row.toxic for row in found]


def score_toxicity(docs: DataFrame, machine: ToxicWords) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Texts are scored whole.  Null texts and texts without words score lowest.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                bags = [set(units(text)) if text else set() for text in part["text"]]
                if len(known) > MEMO_WORDS:
                    known = {}
                new = list(set().union(*bags).difference(known))
                known.update(zip(new, machine.margins(new).tolist(), strict=True))
                scores = [machine.chance(max(map(known.__getitem__, bag), default=-np.inf)) for bag in bags]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "score": scores})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = texts.mapInPandas(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``toxic``) and score all ``docs``: see :func:`score_toxicity`.

    A fifth of the documents, by checksum of their id, is never trained on;
    ``held_out`` marks them, so the scores can be judged there.  Without
    labels of both kinds, all documents get the label there is (clean if
    there is none).
    """
    machine = train(*training_sample(docs, labels, "crc32(cast(doc_id as string)) % 5 != 0"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return score_toxicity(docs, machine).select("doc_id", held_out.alias("held_out"), "score", "predicted")
