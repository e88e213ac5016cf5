"""Request decoding, routing and rejects against a plain-Python strict decoder."""

from __future__ import annotations

import json

import pytest

from conftest import scale_dir
from ledgerline.plans import requests as request_plans
from ledgerline.streaming import routing

INT64 = (-(2 ** 63), 2 ** 63 - 1)


class _Float:
    pass


def python_decode(body):
    """Brute-force strict decoder: (data_id, type, malformed)."""
    if body is None:
        return 0, "", False

    def no_constant(_):
        raise ValueError("constant")

    try:
        value = json.loads(body, parse_float=lambda s: _Float(), parse_constant=no_constant)
    except (ValueError, RecursionError):
        return None, None, True
    if value is None:
        return 0, "", False
    if not isinstance(value, dict):
        return None, None, True
    fields = {k.lower(): v for k, v in value.items()}
    data_id, type_ = fields.get("data_id"), fields.get("type")
    if data_id is not None and not (type(data_id) is int and INT64[0] <= data_id <= INT64[1]):
        return None, None, True
    if type_ is not None and not isinstance(type_, str):
        return None, None, True
    return (0 if data_id is None else data_id), ("" if type_ is None else type_), False


# Bodies from the request format's edge cases, made up for the test.
EDGE_BODIES = [
    ('{"data_id":4,"type":"csv"}', (4, "csv", False)),
    ('{"type":"pdf"}', (0, "pdf", False)),
    ('{"data_id":null,"type":"txt"}', (0, "txt", False)),
    ('{"type":"csv","x":[1]}', (0, "csv", False)),
    ('{"TYPE":"csv"}', (0, "csv", False)),
    ('{"type":"CSV"}', (0, "CSV", False)),
    ('{}', (0, "", False)),
    ('null', (0, "", False)),
    ('{"type":null}', (0, "", False)),
    ('  {"data_id" : 7 ,\n "type" : "xlsx" }  ', (7, "xlsx", False)),
    ('{"type":"\\u0063sv"}', (0, "csv", False)),
    ('{"data_id":-9223372036854775808}', (-(2 ** 63), "", False)),
    ('{"data_id":"3","type":"csv"}', (None, None, True)),
    ('{"data_id":3.5}', (None, None, True)),
    ('{"data_id":3.0}', (None, None, True)),
    ('{"data_id":1e2}', (None, None, True)),
    ('{"data_id":9223372036854775808}', (None, None, True)),
    ('{"data_id":true}', (None, None, True)),
    ('{"data_id":3,"type":7}', (None, None, True)),
    ('[{"type":"csv"}]', (None, None, True)),
    ("{'type':'csv'}", (None, None, True)),
    ('{"type":"csv"} x', (None, None, True)),
    ('{"type":"csv"}] x', (None, None, True)),
    ('{"type":', (None, None, True)),
    ('', (None, None, True)),
    ('generate csv please', (None, None, True)),
    ('7', (None, None, True)),
    ('"csv"', (None, None, True)),
    ('{"data_id":NaN}', (None, None, True)),
    (None, (0, "", False)),
]


def test_edge_bodies(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(EDGE_BODIES)],
                               "request_id bigint, body string")
    got = {r["request_id"]: (r["data_id"], r["type"], r["malformed"])
           for r in routing.decode(df).collect()}
    for i, (body, want) in enumerate(EDGE_BODIES):
        assert got[i] == want, body
        assert python_decode(body) == want, body


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_python_on_stored_bodies(spark, scale):
    root = scale_dir(scale)
    rows = request_plans.decode_requests(spark, root).collect()
    bodies = {r["request_id"]: r["body"] for r in
              spark.read.parquet(f"{root}/report_requests.parquet").collect()}
    assert rows
    for r in rows:
        assert (r["data_id"], r["type"], r["malformed"]) == python_decode(bodies[r["request_id"]]), \
            bodies[r["request_id"]]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_route_and_reject_partition_the_queue(spark, scale):
    root = scale_dir(scale)
    stored = spark.read.parquet(f"{root}/report_requests.parquet").collect()
    types = {r["report_type"] for r in spark.read.parquet(f"{root}/report_catalog.parquet").collect()}
    routed = request_plans.route_requests(spark, root).collect()
    rejects = request_plans.reject_requests(spark, root).collect()
    assert len(routed) + len(rejects) == len(stored)
    want_routed, want_rejects = [], []
    for r in stored:
        data_id, type_, bad = python_decode(r["body"])
        if bad:
            want_rejects.append((r["request_id"], r["body"], "malformed"))
        elif type_ in types:
            want_routed.append((r["request_id"], data_id, type_))
        else:
            want_rejects.append((r["request_id"], r["body"], "invalid_type"))
    assert sorted((r["request_id"], r["data_id"], r["report_type"]) for r in routed) == \
        sorted(want_routed)
    assert sorted((r["request_id"], r["body"], r["reason"]) for r in rejects) == \
        sorted(want_rejects, key=lambda x: (x[0], x[1] or "", x[2]))


def test_encode_round_trips(spark):
    root = scale_dir("sf0.01")
    encoded = request_plans.encode_requests(spark, root).collect()
    stored = {r["request_id"]: r["body"] for r in
              spark.read.parquet(f"{root}/report_requests.parquet").collect()}
    assert encoded
    assert len({r["request_id"] for r in encoded}) == len(encoded)
    for r in encoded:
        data_id, type_, bad = python_decode(r["body"])
        assert not bad
        assert (data_id, type_) == python_decode(stored[r["request_id"]])[:2]
        assert r["body"] == json.dumps({"data_id": data_id, "type": type_},
                                       separators=(",", ":"), ensure_ascii=False)


def test_requeue_reads_back(spark):
    root = scale_dir("sf0.01")
    rows = request_plans.requeue_valid_requests(spark, root).collect()
    routed = {r["request_id"] for r in request_plans.route_requests(spark, root).collect()}
    assert rows
    assert sorted(r["request_id"] for r in rows) == sorted(routed)
