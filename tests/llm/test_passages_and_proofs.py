"""Repeated passages, fill-in-the-middle texts and the manifest against plain Python versions, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from plateflow.llm import fill_middle, manifest, repeats

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, row long, place string, turn string, tree string, doc string"


def made_up_texts():
    rng = np.random.default_rng(4)
    words = np.array([f"w{n}" for n in range(300)])
    text = lambda n: " ".join(rng.choice(words, n))
    passage, other = text(80), text(50)
    base = text(400)
    return [
        None, "", " \n\t", "one", "  lead and trail  ", "<P>marked text", text(49), other, f"{text(30)} {other}\n{text(3)}", base, base,
        base.replace(" w5 ", " changed "), f"{passage} {passage}", f"{text(10)}\t{passage}\x0b{text(70)}", f"{passage[:-3]}", "same " * 120, "same " * 90,
        "tick tock " * 100, "tock tick " * 60, "a b c d e f g " * 30, "b c d e f g a " * 20, "é 漢字\x85x " * 40, f"{base} {passage} {base}", "x" * 50_000,
        " ".join([base] * 40),
    ]


def rows(texts):
    # Ids do not follow the order of the rows; one row has none, and two share one.
    ids = [(n * 7) % len(texts) for n in range(len(texts))]
    found = [(i, t, [None, "b", "a", "a", "é"][n % 5], None, n, 1, "x", "y", "z", "v") for n, (i, t) in enumerate(zip(ids, texts, strict=True))]
    return found + [(None, texts[9], "a", "en", 1, 1, "x", "y", "z", "v"), (7, texts[12], "a", "en", 1, 1, "x", "y", "z", "v"), found[8]]


@pytest.fixture(scope="module")
def table():
    return rows(made_up_texts())


@pytest.fixture(scope="module")
def docs(spark, table):
    return spark.createDataFrame(table, SCHEMA).repartition(3)


def ordered(found):
    return sorted(found, key=lambda row: [(v is not None, v) for v in row])


@pytest.mark.parametrize("window", [50, 20])
def test_repeats_match_brute_force(docs, table, window):
    order = lambda row: float("inf") if row[0] is None else row[0]
    first = {}
    for row in table:
        words = (row[1] or "").encode().split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(order(row), first.get(key, float("inf")))
    expected = []
    for row in table:
        words = (row[1] or "").encode().split()
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - window + 1):
            gone[i : i + window] |= first[tuple(words[i : i + window])] < order(row)
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode()
        expected.append((row[0], len(words), int(gone.sum()), kept))
    found = [tuple(row) for row in repeats.without_repeats(docs, window).collect()]
    assert ordered(found) == ordered(expected)
    assert sum(row[2] for row in expected) > 1000


def test_every_window_has_its_stretch():
    rng = np.random.default_rng(2)
    words = repeats.mixed(np.concatenate([rng.integers(0, 40, 3000), np.zeros(200, int), np.tile([1, 2], 100)]).astype(np.uint64) + np.uint64(7))
    _, _, first, last = repeats.stretches(words, np.array([1000, 2400]), 50)
    covered = np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last, strict=True)])
    assert sorted(covered) == [*range(951), *range(1000, 3351)]


def test_filled_middles_match_a_plain_version(docs, table, monkeypatch):
    monkeypatch.setattr(fill_middle, "PIECE_UNITS", 7)
    unit = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for doc_id, text, *_ in table:
        text = text or ""
        units = unit.findall(text)
        drawn = digest(f"42:{'' if doc_id is None else doc_id}")
        one, two, chance, kind = (int(drawn[i : i + 8], 16) for i in (0, 8, 16, 24))
        low, high = sorted((one % (len(units) + 1), two % (len(units) + 1)))
        prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
        facts = ("plain", None, None, digest(text))
        if text and "<P>" not in text and chance % 100 < 50:
            spm = kind % 100 < 80
            output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
            facts = ("spm" if spm else "psm", len(prefix), len(middle), digest(output))
        expected.append((doc_id, len(units), *facts, digest(text)))
    found = [tuple(row) for row in fill_middle.fill_digests(fill_middle.fill_in_middle(docs)).collect()]
    assert ordered(found) == ordered(expected)
    assert {row[2] for row in expected} == {"plain", "spm", "psm"}


def plain_tree(leaves):
    """The root, and each leaf's way up: its place and the digests of the others of its run, per level."""
    ways, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for n, place in enumerate(at):
            start = place // 3 * 3
            ways[n].append((place - start, leaves[start:place] + leaves[place + 1 : start + 3]))
            at[n] = place // 3
        leaves = [hashlib.sha256("".join(leaves[i : i + 3]).encode()).hexdigest() for i in range(0, len(leaves), 3)]
    return leaves[0], ways


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_matches_a_plain_tree(spark, levels):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    data = [(n, "big", digest(f"l{n}"), digest(f"c{n // 3}")) for n in range(60, 0, -1)] + [(n % 3, f"s{n // 3}", digest(f"l{n}"), digest(f"l{n}")) for n in range(12)]
    # A row without an id, one without a source, and one that occurs twice.
    data += [(None, "big", digest("l"), digest("c")), (5, None, digest("n"), digest("n")), data[0]]
    found = manifest.prove_rows(spark.createDataFrame(data, "doc_id long, source string, leaf string, changed string").repartition(4), levels).collect()
    null_first = lambda v: (v is not None, v)
    sources = sorted({row[1] for row in data}, key=null_first)
    groups = [sorted((row for row in data if row[1] == s), key=lambda row: (null_first(row[0]), row[2])) for s in sources]
    trees = [plain_tree([row[2] for row in group]) for group in groups]
    root, upper = plain_tree([tree[0] for tree in trees])
    expected = []
    for group, (subroot, ways), above in zip(groups, trees, upper, strict=True):
        for (doc_id, _, leaf, value), way in zip(group, ways, strict=True):
            for place, others in way + above:
                value = digest("".join([*others[:place], value, *others[place:]]))
            proof = digest("".join(other for _, others in way + above for other in others))
            expected.append((doc_id, leaf, subroot, root, proof, value, value == root))
    assert ordered(map(tuple, found)) == ordered(expected)


def test_row_digest_tells_nulls_from_text(spark):
    frame = spark.createDataFrame([(1, None), (1, ""), (1, "-"), (None, "é")], "n long, text string")
    found = [row[0] for row in frame.select(manifest.row_digest(F.col("n"), F.col("text"))).collect()]
    assert found == [hashlib.sha256(text.encode()).hexdigest() for text in ("1:1-", "1:10:", "1:11:-", "-2:é")]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    leaves = none.select("doc_id", "source", F.col("text").alias("leaf"), F.col("text").alias("changed"))
    frames = [repeats.without_repeats(none), fill_middle.fill_digests(fill_middle.fill_in_middle(none)), manifest.prove_rows(leaves)]
    assert [frame.count() for frame in frames] == [0, 0, 0]
