"""Near-duplicate vectors against brute force, and archives there and back."""

from __future__ import annotations

import hashlib

import numpy as np

from plateflow.llm import arc, vector_forest


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_forest, "LEAF_ROWS", 60)
    monkeypatch.setattr(vector_forest, "BLOCK_ROWS", 80)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 16))
    spread = np.concatenate([centres, centres[rng.integers(0, 40, 300)] + 0.15 * rng.standard_normal((300, 16)), centres[:1] + 0.05 * rng.standard_normal((200, 16))])
    rows = [(n, v.tolist()) for n, v in enumerate(spread)] + [(900, spread[3].tolist()), (901, (2 * spread[3]).tolist())]
    odd = [(950, None), (951, []), (952, [0.0] * 16), (953, [float("nan")] * 16), (954, [None] + [1.0] * 15), (955, [1.0, 2.0])]
    found = {r.vec_id: r for r in vector_forest.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    ids, unit = np.array([n for n, _ in rows]), np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    label = ids.copy()
    for _ in ids:
        label = np.where(close, label, 10**6).min(axis=1)
    for n, links, component in zip(ids.tolist(), (close.sum(axis=1) - 1).tolist(), label.tolist(), strict=True):
        assert (found[n].n_links, found[n].component_id, found[n].kept) == (links, component, n == component)
    assert all((found[n].n_links, found[n].component_id, found[n].kept) == (0, n, True) for n, _ in odd)
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_forest.near_vectors(empty).count() == 0


def test_links_inside_a_dense_group_many_leaves_large(spark, monkeypatch):
    monkeypatch.setattr(vector_forest, "LEAF_ROWS", 40)
    rng = np.random.default_rng(4)
    centre = rng.standard_normal(64)
    # Cosines in the group are about 0.91 to 0.94.
    group = centre / np.linalg.norm(centre) + 0.0355 * rng.standard_normal((2000, 64))
    unit = np.concatenate([group, rng.standard_normal((4000, 64))])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = vector_forest.near_vectors(spark.createDataFrame(list(enumerate(unit.tolist())), "vec_id long, embedding array<double>"))
    assert links[:2000].min() > 100
    assert [r.n_links for r in found.orderBy("vec_id").collect()] == links.tolist()


def record(version: int, number: int, payload: bytes) -> bytes:
    head = b"HTTP/1.1 200 OK\r\nX-Capture-Number: %d\r\nContent-Length: %d\r\n\r\n" % (number, len(payload))
    extra = b"200 - - 0 file.arc " if version == 2 else b""
    return b"http://example.org/%d 192.0.2.1 20260302101500 text/html %s%d\n" % (number, extra, len(head) + len(payload)) + head + payload + b"\n"


def archive(version: int, *records: bytes) -> bytes:
    block = b"%d 0 test\nfields\n" % version
    return b"filedesc://test.arc 0.0.0.0 20260302000000 text/plain %d\n" % len(block) + block + b"\n" + b"".join(records)


def test_archives_keep_every_payload(spark, tmp_path):
    # Made-up payloads: one that looks like record separators, one that is no text, copies, and an empty one.
    long = b"WARC/1.1\r\n\r\n" * 20
    payloads = {5: long, 3: long, 9: b"\xff\x00\xfe" * 50, 4: b"", 8: b"short", 7: b"short", 6: long}
    parts = [record(1 + n % 2, n, p) for n, p in payloads.items()]
    first = archive(2, *[r for n, r in zip(payloads, parts, strict=True) if n % 2])
    second = archive(1, b"torn line\n", *[r for n, r in zip(payloads, parts, strict=True) if n % 2 == 0])
    files = spark.createDataFrame([(bytearray(first),), (bytearray(second),), (None,), (bytearray(b""),)], "content binary")
    found = {r["rank"]: r for r in arc.convert_arc(files, str(tmp_path / "warc")).collect()}
    assert set(found) == set(payloads)
    for n, payload in payloads.items():
        row = found[n]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 3) if n in (5, 6) else ("response", None))


def test_revisits_know_their_payload_without_a_content_length(spark, tmp_path):
    # Made-up captures of one chunked response.
    payload = b"chunked " * 40
    block = lambda n: b"HTTP/1.1 200 OK\r\nX-Capture-Number: %d\r\nTransfer-Encoding: chunked\r\n\r\n" % n + payload
    parts = [b"http://example.org/%d 192.0.2.1 20260302101500 text/html %d\n" % (n, len(block(n))) + block(n) + b"\n" for n in (1, 2)]
    files = spark.createDataFrame([(bytearray(archive(1, *parts)),)], "content binary")
    found = {(r.record_type, r.payload_bytes) for r in arc.convert_arc(files, str(tmp_path / "warc")).collect()}
    assert found == {("response", len(payload)), ("revisit", len(payload))}
