"""Values that the order topics' JSON reader accepts or rejects."""

from __future__ import annotations

import pytest

from plateflow import schemas as S
from plateflow.operators import log as L

# Made-up and deliberately corrupted values.
ACCEPTED = {
    b"{}": None,
    b'\n\t {"orderId":"a"} \r\n': "a",
    b'{"orderId":5,"extra":{"x":[1]}}': "5",
    b'{"orderId":"a","items":["x",null,3],"totalAmount":"12.50"}': "a",
    b'{"orderId":"a","totalAmount":12.500}': "a",
    b'{"orderId":"a","totalAmount":1.25e1}': "a",
    b'{"orderId":"a","totalAmount":null,"placedAt":"2026-03-02T10:00"}': "a",
}
REJECTED = [
    None, b"", b" ", b"null", b"[]", b'"x"', b'{"orderId":"a"', b"\xff{}",
    b'{"orderId":"a"}{"orderId":"b"}', b'{"orderId":"a"} tail', b'{"orderId":"a"},{}', b'{"orderId":"a"}]', b"{'orderId':'a'}",
    b'{"orderId":{"x":1}}', b'{"orderId":["a"]}', b'{"items":[{"x":1}]}', b'{"items":"x"}',
    b'{"totalAmount":"1,2"}', b'{"totalAmount":"abc"}', b'{"totalAmount":9.9999999999999999999}', b'{"totalAmount":1.005}', b'{"totalAmount":1e-3}',
    b'{"totalAmount":true}', b'{"totalAmount":1e30}', b'{"placedAt":"yesterday"}', b'{"placedAt":20260302}',
]


@pytest.fixture(scope="module")
def decoded(spark):
    data = [(S.PLACED_TOPIC, n, value) for n, value in enumerate([*ACCEPTED, *REJECTED])]
    log = spark.createDataFrame(data, "topic string, offset long, value binary").selectExpr("*", "0 AS partition")
    return L.log_decode_quarantine(log)


def test_each_value_is_decided_as_the_reader_does(decoded):
    found = {row.offset: (row.accepted, row.order_id) for row in decoded.collect()}
    expected = [(True, order_id) for order_id in ACCEPTED.values()] + [(False, None)] * len(REJECTED)
    wrong = {n: (value, found[n]) for n, value in enumerate([*ACCEPTED, *REJECTED]) if found[n] != expected[n]}
    assert not wrong


def test_values_are_parsed_once(decoded):
    plan = decoded.filter("accepted and order_id is not null")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json") == 1 or plan.count("parseJson") == 1
