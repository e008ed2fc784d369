"""Text operators against plain Python readings of the same rules, on small rows with odd ones among them."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from plateflow.llm import chunk_bpe, host_rules, licences, mixing, near_copies, perplexity, token_lengths, toxicity

WORD = re.compile("[^\x20\x09-\x0d]+")
BASE = " ".join(f"word{n % 97}x{n % 31}" for n in range(400))
# Made-up texts: empty and long ones, copies, near copies, odd white space and signs.
TEXTS = [
    None, "", " \n ", "one", "one two", "One TWO", BASE, BASE, BASE.replace("word5x5", "other"), BASE.upper(), "a b c d e f g h " * 40,
    "line one here\nline one here\n\nline two | < >\n", "é É naïve café.\x1cnext\x85line", "don't <|endoftext|> stop, now.", "x" * 3000, BASE * 20,
    "Licensed under the Apache License, Version 2.0.\n" + BASE, "Start. " + BASE[200:1900], "End. " + BASE[200:1900],
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, node string"


def rows(texts):
    return [(n, text, [None, "en", "de"][n % 3], [None, "a", "b", "b"][n % 4], None, "x", "y", "z") for n, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(TEXTS), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(n, 1, 0) for n in range(6, 10)] + [(11, None, None)], "doc_id long, quality int, toxic int")


def by_id(frame):
    found = {row.doc_id: row for row in frame.collect()}
    assert len(found) == len(TEXTS)
    return found


def test_encoding_equals_the_tokenizer(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for n, row in by_id(chunk_bpe.encode_documents(docs)).items():
        ids = tokenizer.encode(TEXTS[n] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_joined_chunks_are_repaired_wherever_they_are_cut():
    encoder = chunk_bpe.word_encoder(chunk_bpe._read(None))
    text = "Grüße, don't stop now.  Next\nline 2024 <|endoftext|> é"
    for a in range(len(text)):
        pieces = [p for p in (text[:a], text[a : a + 9], text[a + 9 :]) if p]
        known = {n: encoder.encode(p) for n, p in enumerate(pieces)}
        assert chunk_bpe.join_chunks(pieces, known, encoder.encode) == encoder.encode(text)


def test_host_rules_match_a_plain_count(docs):
    for n, row in by_id(host_rules.host_quality(docs)).items():
        text = TEXTS[n] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_a_host_that_keeps_failing_loses_its_good_documents(spark):
    data = [(n, BASE if n % 10 == 0 else "short", None, "bad", None) for n in range(60)]
    data += [(100 + n, BASE, None, f"good{n % 4}", None) for n in range(60)] + [(300, "short", None, "new", None)]
    frame = spark.createDataFrame(data, "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: r for r in host_rules.host_quality(frame).collect()}
    assert not found[0].kept and not found[0].base_failed
    assert all(found[100 + n].kept for n in range(60))
    assert found[300].host_rate < 1


def test_mix_meets_its_targets(spark):
    data = [(n, "w " * (1 + n % 7), None, "a" if n % 3 else f"s{n % 5}", None) for n in range(3000)] + [(5000, None, None, None, None)]
    frame = spark.createDataFrame(data, "doc_id long, text string, lang string, source string, n_chars long")
    found = mixing.mix_sources(frame).toPandas()
    assert len(found) == 3001 and (found.taken <= 3 * found["size"]).all()
    assert sorted(found.taken) == sorted(mixing.mix_sources(frame.repartition(5)).toPandas().taken)
    per = found.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(per.target.sum() - per["size"].sum()) < 1e-3 and (per.target <= 3 * per["size"] + 1e-6).all()
    assert (abs(per.taken - per.target) <= 30).all()


def test_near_copies_match_brute_force(docs):
    sets = {}
    for n, text in enumerate(TEXTS):
        words = [w.decode() for w in (text or "").encode().lower().split()]
        sets[n] = set(zip(words, words[1:], words[2:], strict=False)) if len(words) > 2 else {tuple(words)} if words else set()
    root = {n: n for n in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    for n, row in by_id(near_copies.near_copies(docs, 3, 85)).items():
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[n]), root[n], root[n] == n)


def test_licences(docs):
    found = by_id(licences.licence_notices(docs))
    assert (found[16].licence, found[16].dice, found[16].licences) == ("Apache-2.0", 1.0, ["Apache-2.0"])
    assert all(row.licence is None and row.licences == [] for n, row in found.items() if n != 16)


def test_licences_inside_longer_lines(spark):
    # Made-up footers.
    texts = ["(c) 2020 Foo. Released under the MIT License. All rights reserved.", BASE + " this work is licensed under the gnu general public license version 2 " + BASE]
    found = licences.licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [row.licences for row in found] == [["MIT"], ["GPL-2.0"]]


def test_common_licence_headers_and_texts(spark):
    header = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.\n"
    texts = [f"{BASE}\n\n{header.format(kind)}\n{BASE}" for kind in ("General", "Lesser General", "Affero General")]
    texts.append(licences.NOTICES["MPL-2.0 (full text)"])
    found = licences.licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    # The full text holds the notice as well, which is first by name.
    assert [row.licence for row in found] == ["GPL-3.0 (header)", "LGPL-3.0 (header)", "AGPL-3.0 (header)", "MPL-2.0"]
    assert "MPL-2.0 (full text)" in found[3].licences


def test_length_histogram_answers_limits(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as file:
        encode = token_lengths._encoding(file.read()).encode_ordinary
    lengths = [len(encode(text or "")) for text in TEXTS]
    found = {row.length: row for row in token_lengths.context_limits(docs).collect()}
    assert set(found) == set(lengths)
    for limit, row in found.items():
        assert row.truncated_tokens == sum(min(n, limit) for n in lengths)
        assert row.longer_docs == sum(n > limit for n in lengths)


def test_long_white_space_is_counted():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoding = token_lengths._encoding(file.read())
    for text in ("a" + " " * 30_000 + "b\n" + "\n" * 20_000 + "c", "\t " * 9_000, " " * 15_000 + "\nword"):
        assert token_lengths.token_count(encoding, text) == len(encoding.encode_ordinary(text))
    assert token_lengths.token_count(encoding, "a" + " " * 1_000_000 + "b") > 2


def test_small_hosts_are_not_judged_by_chance(spark):
    good = np.random.default_rng(5).random(3000) > 0.3
    data = [(n, BASE if good[n] else "short", None, f"h{n // 3}", None) for n in range(3000)]
    frame = spark.createDataFrame(data, "doc_id long, text string, lang string, source string, n_chars long").repartition(8)
    assert host_rules.host_quality(frame).filter("not kept and not base_failed").count() == 0


def test_letter_model_chances_add_up(spark):
    texts = spark.createDataFrame([("abab abc",), ("cab bac",)], "text string")
    trained = perplexity.gram_counts(texts)
    grams = trained.toPandas()
    assert grams.n.sum() == len("abab abc") + len("cab bac") + 2
    units = sorted({g & 0xFFFF for g in grams.gram.tolist()})
    context = int(grams.gram.iloc[0]) >> 16 << 16
    wanted = spark.createDataFrame([(context | u,) for u in units] + [(context | 9999,)], "gram long")
    chances = {r.gram & 0xFFFF: r.chance for r in perplexity.gram_chances(trained.checkpoint(), wanted).collect()}
    rest = chances.pop(9999) * ((1 << 16) - len(units))
    assert abs(sum(chances.values()) + rest - 1) < 1e-6


def test_letter_model_keeps_trusted_text(docs, labels):
    found = by_id(perplexity.text_quality(docs, labels))
    assert all(found[n].kept for n in (0, 1, 6, 7, 8)) and not found[14].kept


def test_letter_model_keeps_languages_it_cannot_judge(spark):
    # Made-up texts of random words.
    rng = np.random.default_rng(3)
    text = lambda letters: " ".join("".join(rng.choice(list(letters), 5)) for _ in range(80))
    data = [(n, "en", text("aeinrst")) for n in range(200)] + [(n, "el", text("αεινρστ")) for n in range(200, 220)]
    data += [(n, "fi", text("aeiklnu")) for n in range(220, 240)] + [(240, "en", text("#$%&*<>")), (241, None, text("αεινρστ"))]
    docs = spark.createDataFrame(data, "doc_id long, lang string, text string")
    one = next(n for n in range(220, 240) if zlib.crc32(str(n).encode()) % 5 == 0)
    marks = spark.createDataFrame([(n, 1) for n in [*range(200), one]], "doc_id long, quality int")
    found = {row.doc_id: row for row in perplexity.text_quality(docs, marks).collect()}
    assert [n for n, row in found.items() if not row.kept] == [240]
    assert found[200].lowest is None and found[one].highest > 1.2 * found[one].perplexity


def test_toxic_words_are_found_with_letters_inserted():
    # Made-up training texts: "grumbel" and "snorf" stand for insults.
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(list("aeioulnrst"), 6))
    texts = [" ".join(word() for _ in range(30)) + (f" {('grumbel', 'snorf')[n % 8 == 0]} end." if n % 4 == 0 else " end.") for n in range(600)]
    machine = toxicity.train([toxicity.training_words(t) for t in texts], [int(n % 4 == 0) for n in range(600)])
    score = lambda text: machine.chance(max(machine.margins(toxicity.units(text))))
    assert min(map(score, ["oh grumbel", "a gru-mbel!", "Snorf", "g r u m b e l", "grummbel"])) > 0.5
    assert max(map(score, ["oh linear", "resolute sailor"])) < 0.5


def test_an_insult_in_a_few_clean_documents_stays_toxic():
    # Made-up training texts: "grumbel" and "snorf" stand for insults, also quoted in a few texts labelled clean.
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(list("aeioulnrst"), 6))
    insult = lambda n: ("grumbel", "snorf")[n % 8 == 0] if n % 4 == 0 else {101: "grumbel", 203: "snorf", 301: "snorf"}.get(n, "")
    texts = [" ".join(word() for _ in range(30)) + f" {insult(n)} end." for n in range(600)]
    machine = toxicity.train([toxicity.training_words(t) for t in texts], [int(n % 4 == 0) for n in range(600)])
    score = lambda text: machine.chance(max(machine.margins(toxicity.units(text))))
    assert min(map(score, ["oh grumbel", "a gru-mbel!", "Snorf"])) > 0.5
    assert max(map(score, ["oh linear", "resolute sailor"])) < 0.5


def test_toxic_words_in_another_script():
    # Made-up training texts of random Cyrillic letters: "грумбель" stands for an insult.
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(list("абвгдежзиклмнопрстуфхцчшыьэюя"), 8))
    texts = [" ".join(word() for _ in range(30)) + " грумбель" * (n % 4 == 0) for n in range(600)]
    machine = toxicity.train([toxicity.training_words(t) for t in texts], [int(n % 4 == 0) for n in range(600)])
    score = lambda text: machine.chance(max(machine.margins(toxicity.units(text))))
    assert min(map(score, ["грумбель", "Грумбель!", "ГРУМБЕЛЬ"])) > 0.5
    # Each letter of the insult moved on by five places of the alphabet makes another word.
    moved = "".join(chr(ord(c) + 5) for c in "грумбель")
    assert max(map(score, ["хорошая погода", moved, *(word() for _ in range(300))])) < 0.5


@pytest.mark.parametrize("words", [500, 3000])
def test_toxic_words_are_found_in_long_texts(spark, words):
    # Made-up texts: "grumbel" and "snorf" stand for insults, one in each toxic text.
    rng = np.random.default_rng(1)
    known = ["".join(rng.choice(list("aeioulnrst"), 6)) for _ in range(4000)]
    data = []
    for n in range(400):
        text = rng.choice(known, words).tolist()
        if n % 4 == 0:
            text[n % words] = ("grumbel", "snorf")[n % 8 == 0]
        data.append((n, " ".join(text), int(n % 4 == 0)))
    docs = spark.createDataFrame(data, "doc_id long, text string, toxic int").repartition(8)
    found = toxicity.toxic_documents(docs.drop("toxic"), docs.select("doc_id", "toxic")).filter("held_out").collect()
    assert {row.doc_id for row in found if row.predicted} == {row.doc_id for row in found if row.doc_id % 4 == 0}


def test_the_subsequence_kernel_matches_a_plain_count():
    def triples(word):
        found = Counter()
        for i in range(len(word)):
            for j in range(i + 1, len(word)):
                for k in range(j + 1, min(len(word), i + toxicity.SPAN)):
                    found[word[i] + word[j] + word[k]] += toxicity.DECAY ** (k - i + 1)
        return found

    one, two = triples("grumbel"), triples("grummbl")
    basis = toxicity.feature_rows(toxicity.letters(["grumbel", "grummbl"]))
    norm = lambda w: sum(toxicity.DECAY ** (2 * (k - i + 1)) for i in range(len(w)) for k in range(i + 2, min(len(w), i + toxicity.SPAN)) for _ in range(i + 1, k)) ** 0.5
    expected = sum(one[t] * two[t] for t in one) / norm("grumbel") / norm("grummbl")
    assert abs(float(basis[:, 0] @ basis[:, 1]) - expected) < 1e-5


def test_toxicity_without_labels_of_both_kinds(docs, labels):
    found = by_id(toxicity.toxic_documents(docs, labels))
    assert all(row.predicted == 0 and 0 <= row.score <= 1 for row in found.values())
    assert all(row.held_out == (zlib.crc32(str(n).encode()) % 5 == 0) for n, row in found.items())


def test_empty_tables(spark, labels):
    none = spark.createDataFrame([], SCHEMA)
    frames = [
        chunk_bpe.encode_documents(none), host_rules.host_quality(none), mixing.mix_sources(none), near_copies.near_copies(none),
        licences.licence_notices(none), token_lengths.context_limits(none), perplexity.text_quality(none, labels), toxicity.toxic_documents(none, labels),
    ]
    assert [frame.count() for frame in frames] == [0] * len(frames)


