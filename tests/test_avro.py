"""Registry-framed Avro payloads: decoding with the writer schema, reader-schema
resolution, and rejection of bad frames and payloads."""

from __future__ import annotations

import datetime as dt
import json
import struct
from riffle.operators.avro_ingest import (avro_rejects, ingest_avro_transactions,
                                          ingest_avro_with_reader_schema, latest_reader_schema)
from riffle.sources.topic import ENVELOPE_SCHEMA

UTC = dt.timezone.utc

V1 = {"type": "record", "name": "T", "fields": [
    {"name": "cc_num", "type": "string"}, {"name": "transId", "type": "string"},
    {"name": "transTime", "type": "string"}, {"name": "category", "type": "string"},
    {"name": "merchant", "type": "string"}, {"name": "amt", "type": "double"},
    {"name": "merchLatitude", "type": "double"}, {"name": "merchLongitude", "type": "double"}]}
V2 = {"type": "record", "name": "T", "fields": [
    {"name": "cc_num", "type": "string"}, {"name": "transId", "type": "string"},
    {"name": "transTime", "type": "string"}, {"name": "amt", "type": "double"},
    {"name": "category", "type": "string"}, {"name": "merchant", "type": "string"},
    {"name": "merchLatitude", "type": "double"}, {"name": "merchLongitude", "type": "double"},
    {"name": "channel", "type": ["null", "string"], "default": None}]}


def _long(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _encode(schema: dict, record: dict) -> bytes:
    """Minimal Avro binary writer for the flat test schemas."""
    out = b""
    for f in schema["fields"]:
        v, t = record.get(f["name"]), f["type"]
        if isinstance(t, list):
            out += _long(0) if v is None else _long(1) + _long(len(v.encode())) + v.encode()
        elif t == "string":
            out += _long(len(v.encode())) + v.encode()
        elif t == "double":
            out += struct.pack("<d", v)
    return out


def _frame(schema_id: int, body: bytes) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big") + body


REC = {"cc_num": "4001", "transId": "t1", "transTime": "2026-05-04T05:30:01.000+05:30",
       "category": "grocery", "merchant": "Café", "amt": 12.5, "merchLatitude": 40.5,
       "merchLongitude": -74.25, "channel": "pos"}


def test_frames_schemas_and_resolution(spark):
    registry = spark.createDataFrame(
        [(41, "card-txn-avro-value", 1, json.dumps(V1), dt.datetime(2026, 1, 1, tzinfo=UTC)),
         (42, "card-txn-avro-value", 2, json.dumps(V2), dt.datetime(2026, 2, 1, tzinfo=UTC))],
        "schema_id bigint, subject string, version int, schema string, registered_at timestamp")
    bad_time = dict(REC, transTime="2026-05-04")
    payloads = [_frame(41, _encode(V1, REC)), _frame(42, _encode(V2, REC)),
                _frame(77, _encode(V1, REC)), b"\x01" + _frame(41, _encode(V1, REC))[1:],
                _frame(42, _encode(V2, REC))[:-3], _frame(41, _encode(V1, bad_time)), b"\x00\x00", None]
    rows = [(None, p, "card-txn-avro", 0, i, dt.datetime(2026, 5, 4, tzinfo=UTC), 0)
            for i, p in enumerate(payloads)]
    recs = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    valid = {r.offset: r for r in ingest_avro_transactions(recs, registry).collect()}
    assert sorted(valid) == [0, 1]
    assert valid[0].schema_id == 41 and valid[1].schema_id == 42 and valid[1].merchant == "Café"
    reasons = {r.offset: r.reason for r in avro_rejects(recs, registry).collect()}
    assert reasons == {2: "unknown_schema", 3: "bad_magic", 4: "bad_payload", 5: "bad_time",
                       6: "short_frame", 7: "null_value"}
    reader = latest_reader_schema(registry)
    resolved = {r.offset: r for r in ingest_avro_with_reader_schema(recs, registry, reader).collect()}
    assert sorted(resolved) == [0, 1, 5]
    assert resolved[0].channel is None and resolved[1].channel == "pos"
    assert resolved[5].transTime == "2026-05-04"
