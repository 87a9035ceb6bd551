"""Decoding and validation of raw payloads."""

from __future__ import annotations

import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest

from trapscore.operators import decode
from trapscore.schemas import EVENT_FIELDS, RAW_RECORD_SCHEMA

TS = dt.datetime(2024, 1, 1, 0, 0, 10, tzinfo=dt.timezone.utc)

# Payloads made up for the test, one per rule; expected (reason, probability, image_count).
CASES = [
    (b"{}", None, 0.0, 0),
    (b'{"probability":null}', None, 0.0, 0),
    (b'{"probability":"0.2"}', None, 0.2, 0),
    (b'{"probability":""}', None, 0.0, 0),
    (b'{"probability":"NaN"}', None, float("nan"), 0),
    (b'{"probability":NaN}', "not_json", None, None),
    (b'{"probability":"abc"}', "bad_type", None, None),
    (b'{"probability":true}', "bad_type", None, None),
    (b'{"image_count":3.7}', None, 0.0, 3),
    (b'{"image_count":-3.7}', None, 0.0, -3),
    (b'{"image_count":"3"}', None, 0.0, 3),
    (b'{"image_count":3000000000}', "bad_type", None, None),
    (b'{"extra":1}', "unknown_field", None, None),
    (b'{"uuid":"a"}', "unknown_field", None, None),
    (b'{"model_id":7}', None, 0.0, 0),
    (b'{"model_id":[1]}', "bad_type", None, None),
    (b'{"UUID":"a","UUID":"b"}', None, 0.0, 0),
    (b'{"UUID":"a"} x', None, 0.0, 0),
    (b"  {\"UUID\":\"a\"}", None, 0.0, 0),
    (b"{bad", "not_json", None, None),
    (b"{'UUID':'a'}", "not_json", None, None),
    (b'[{"UUID":"a"}]', "not_json", None, None),
    (b"null", "null_literal", None, None),
    (b" null \n", "null_literal", None, None),
    (b"", "not_json", None, None),
    (None, "not_json", None, None),
    (b'{"UUID":"\xff\xfe"}', "not_json", None, None),
    (b'{"gps":{"lat":1}}', "unknown_field", None, None),
    (b'{"label":{"a":1,"a":2}}', "bad_type", None, None),
    (b'{"gps":{"a":1,"a":2}}', "unknown_field", None, None),
    (b'{"label":{"a":1,"a":2}', "not_json", None, None),
]

# Text fields that were sent as numbers keep their digits.
NUMBERS = [
    (b'{"label": 1.50}', "1.50"),
    (b'{"UUID":"a,\\"label\\":7", "label" :1e3 , "user_id":"x"}', "1e3"),
    (b'{"label":12345678901234567890123456789012345678901234}', "12345678901234567890123456789012345678901234"),
    (b'{"label":7.10,"label":-0.0} "label":5', "-0.0"),
    (b'{"label":7.10,"label":"x"}', "x"),
    (b'{"probability":0.50,"label":"1.50"}', "1.50"),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(b"k", v, "t", 0, i, TS) for i, (v, *_rest) in enumerate(CASES)]
    raw = spark.createDataFrame(rows, RAW_RECORD_SCHEMA)
    out = decode.classify_records(decode.read_events(raw))
    return {r["source_offset"]: r for r in out.select(
        "source_offset", "reason", "_event.probability", "_event.image_count", "_event.UUID",
        "_event.model_id").collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_payload_rules(classified, i):
    payload, reason, prob, count = CASES[i]
    row = classified[i]
    assert row["reason"] == reason, (payload, row["reason"])
    if reason is None:
        if isinstance(prob, float) and math.isnan(prob):
            assert math.isnan(row["probability"])
        else:
            assert row["probability"] == prob
        assert row["image_count"] == count


def test_numbers_in_text_fields_keep_their_digits(spark):
    raw = spark.createDataFrame([(b"k", v, "t", 0, i, TS) for i, (v, _) in enumerate(NUMBERS)], RAW_RECORD_SCHEMA)
    found = decode.decode_events(decode.read_events(raw)).orderBy("source_offset").collect()
    assert [r["label"] for r in found] == [text for _, text in NUMBERS]


def test_repeated_key_takes_last_value_and_numbers_keep_text(classified):
    assert classified[16]["UUID"] == "b"
    assert classified[14]["model_id"] == "7"


def _python_rule(value: bytes | None):
    """Brute-force statement of the validity rule with Python's JSON parser."""
    if value is None:
        return None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    if text.strip() == "null":
        return None
    pairs_seen = []

    def hook(pairs):
        pairs_seen.append(pairs)
        return dict(pairs)
    try:
        obj, _ = json.JSONDecoder(object_pairs_hook=hook, parse_constant=lambda c: ValueError(c)) \
            .raw_decode(text.lstrip())
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    top = pairs_seen[-1]
    if any(k not in EVENT_FIELDS for k, _ in top):
        return None
    out = {}
    for k in EVENT_FIELDS:
        v = obj.get(k)
        if isinstance(v, ValueError):
            return None
        if k == "probability":
            if v is None:
                out[k] = 0.0
            elif isinstance(v, bool):
                return None
            elif isinstance(v, (int, float)):
                out[k] = float(v)
            elif isinstance(v, str):
                if v == "":
                    out[k] = 0.0
                elif v == "NaN":
                    out[k] = float("nan")
                else:
                    try:
                        json.loads(v)
                        out[k] = float(v)
                    except ValueError:
                        return None
            else:
                return None
        elif k == "image_count":
            if v is None:
                out[k] = 0
            elif isinstance(v, bool):
                return None
            elif isinstance(v, (int, float)):
                if not -2 ** 31 <= v <= 2 ** 31 - 1:
                    return None
                out[k] = int(v)
            elif isinstance(v, str) and v.lstrip("-").isdigit():
                n = int(v)
                if not -2 ** 31 <= n <= 2 ** 31 - 1:
                    return None
                out[k] = n
            else:
                return None
        elif not (v is None or isinstance(v, str) or (isinstance(v, (int, float)) and not isinstance(v, bool))):
            return None
    return out


def test_decode_matches_brute_force_on_records(spark, sf001):
    raw = pq.read_table(f"{sf001}/score_records.parquet").to_pandas()
    raw = raw.drop_duplicates(["source_topic", "source_partition", "source_offset"])
    expected = {}
    for _, r in raw.iterrows():
        ev = _python_rule(r["record_value"])
        if ev is not None:
            expected[(r["source_partition"], r["source_offset"])] = ev
    got = decode.decode_events(decode.read_events(spark.read.parquet(f"{sf001}/score_records.parquet")))
    rows = got.select("source_partition", "source_offset", "probability", "image_count").collect()
    assert len(rows) == len(expected)
    for r in rows:
        ev = expected[(r["source_partition"], r["source_offset"])]
        p = ev["probability"]
        assert (math.isnan(p) and math.isnan(r["probability"])) or p == r["probability"]
        assert ev["image_count"] == r["image_count"]


def test_quarantine_and_decode_partition_the_records(spark, sf001):
    records = decode.read_events(spark.read.parquet(f"{sf001}/score_records.parquet"))
    good = decode.decode_events(records).select("source_partition", "source_offset")
    bad = decode.quarantine_records(records).select("source_partition", "source_offset")
    assert good.count() + bad.count() == records.count()
    assert good.intersect(bad).count() == 0


def test_validate_fails_naming_a_record(spark, sf001):
    records = decode.read_events(spark.read.parquet(f"{sf001}/score_records.parquet"))
    with pytest.raises(Exception, match="source_offset="):
        decode.validate_events_fail(records).collect()


def test_validate_passes_clean_records(spark):
    rows = [(b"k", b'{"probability": 0.5, "device_id": "d"}', "t", 0, 1, TS)]
    raw = spark.createDataFrame(rows, RAW_RECORD_SCHEMA)
    out = decode.validate_events_fail(decode.read_events(raw)).collect()
    assert len(out) == 1 and out[0]["probability"] == 0.5


def test_drop_null_events_keeps_empty_and_missing(spark):
    rows = [(b"k", v, "t", 0, i, TS) for i, v in enumerate([b"null", b" null ", b"", None, b"{}"])]
    raw = spark.createDataFrame(rows, RAW_RECORD_SCHEMA)
    kept = decode.drop_null_events(decode.read_events(raw))
    assert sorted(r["source_offset"] for r in kept.collect()) == [2, 3, 4]
