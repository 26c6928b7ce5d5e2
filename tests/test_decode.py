"""Strict payload decoding, quarantine reasons and the positive filter."""

import math

import pytest
from pyspark.sql import functions as F

from helpers import at, envelope
from sensorflow.operators import readings

E = '"sensor_type":"energy"'

# Payload text and the decoded value, or the rejection reason. Some payloads are
# deliberately corrupted for the test.
CASES = [
    ('{%s,"value":1.5}' % E, 1.5),
    ('{%s,"value":"1.5"}' % E, 1.5),
    ('{%s,"value":2}' % E, 2.0),
    ('{%s,"value":1,"value":2}' % E, 2.0),
    ('{%s,"value":1,"device_id":7}' % E, 1.0),
    ('{%s,"value":1,"timestamp":"junk"}' % E, 1.0),
    ('{%s,"value":1e40}' % E, math.inf),
    ('{"value":1}', 1.0),
    ('{%s,"unit":"kWh"}' % E, 0.0),
    ('{%s,"value":null}' % E, 0.0),
    ('{%s,"value":0}' % E, 0.0),
    ('{%s,"value":1e-50}' % E, 0.0),
    ('{%s,"value":-1}' % E, -1.0),
    ('{%s,"value":"NaN"}' % E, "nan"),
    ('{%s,"value":"abc"}' % E, "bad_value"),
    ('{%s,"value":true}' % E, "bad_value"),
    ('{%s,"value":""}' % E, "bad_value"),
    ('{%s,"value":1,"x":2}' % E, "unknown_field"),
    ('{%s,"Value":1}' % E, "unknown_field"),
    ('{%s,"value":NaN}' % E, "malformed"),
    ('{"value":', "malformed"),
    ("{'value':1}", "malformed"),
    ('[{"value":1}]', "malformed"),
    ("", "malformed"),
    ("null", "malformed"),
    ('{"value":1} trailing', "malformed"),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [("energy_stream", "s0", f"{i:04d}", "k", p, at(0, i)) for i, (p, _) in enumerate(CASES)]
    feed = envelope(spark, rows)
    ok = {r.seq: r for r in readings.decode_readings(feed).collect()}
    bad = {r.seq: r.reason for r in readings.quarantine_records(feed).collect()}
    return ok, bad


@pytest.mark.parametrize("i", range(len(CASES)))
def test_decoding_case(decoded, i):
    ok, bad = decoded
    seq = f"{i:04d}"
    expected = CASES[i][1]
    assert (seq in ok) != (seq in bad), "each record is in exactly one of the two outputs"
    if isinstance(expected, str) and expected != "nan":
        assert bad.get(seq) == expected
    elif expected == "nan":
        assert math.isnan(ok[seq].value)
    else:
        assert ok[seq].value == pytest.approx(expected)


def test_numeric_device_id_becomes_text(decoded):
    ok, _ = decoded
    assert ok["0004"].device_id == "7"


def test_filter_drops_zero_negative_nan_and_keeps_infinity(spark, decoded):
    rows = [("energy_stream", "s0", f"{i:04d}", "k", p, at(0, i)) for i, (p, _) in enumerate(CASES)]
    kept = {r.seq for r in readings.positive_readings(envelope(spark, rows)).collect()}
    assert kept == {"0000", "0001", "0002", "0003", "0004", "0005", "0006", "0007"}


def test_repeated_delivery_counts_once(spark):
    p = '{"sensor_type":"energy","value":1.5}'
    rows = [("energy_stream", "s0", "0001", "k", p, at(0))] * 3
    assert readings.decode_readings(envelope(spark, rows)).count() == 1


def test_strict_mode_fails_on_a_bad_record(spark):
    rows = [("energy_stream", "s0", "0001", "k", "{'value':1}", at(0))]
    with pytest.raises(Exception):
        readings.fail_on_rejected(envelope(spark, rows)).collect()


def test_encode_then_decode_round_trip(spark):
    rows = [("energy_stream", "s0", f"{i:04d}", "k", p, at(0, i)) for i, (p, _) in enumerate(CASES)]
    dec = readings.decode_readings(envelope(spark, rows))
    enc = readings.encode_readings(dec).select(
        "stream", "shard", "seq", F.col("partition_key"), F.col("payload"), F.lit(None).cast("timestamp").alias("arrival_ts")
    )
    again = readings.decode_readings(enc.withColumn("arrival_ts", F.current_timestamp()))
    a = {r.seq: (r.device_id, r.timestamp, r.sensor_type, r.value, r.unit) for r in dec.collect()}
    b = {r.seq: (r.device_id, r.timestamp, r.sensor_type, r.value, r.unit) for r in again.collect()}
    assert a.keys() == b.keys()
    for k in a:
        x, y = a[k], b[k]
        assert x[:3] == y[:3] and x[4] == y[4]
        assert (math.isnan(x[3]) and math.isnan(y[3])) or x[3] == y[3]


def test_strict_payload_edges(spark):
    """Payloads here are deliberately corrupt or odd, made up for the test."""
    from sensorflow.functions.payload import parse_payload

    cases = [
        (b'{"value":1} {"value":2}', "malformed", None, None),
        (b'{"value":1}}', "malformed", None, None),
        (b'{"value":1} junk}', "malformed", None, None),
        (b'{"value":1}],[{"value":2}', "malformed", None, None),
        (b'{"value":1,"unit":"\xff"}', "malformed", None, None),
        (b'{"value":1e400}', None, float("inf"), None),
        (b'{"value":"1.5\\n"}', "bad_value", None, None),
        (b'{"value":1,"device_id":1.50}', None, 1.0, "1.50"),
        (b'{"device_id":1.0,"value":1,"device_id":"1.00"}', None, 1.0, "1.00"),
        (b'{"device_id":"1.00","value":1,"device_id": 1.0}', None, 1.0, "1.0"),
        (b'{"value":1,"device_id":1e2}', None, 1.0, "1e2"),
        (b'{"value":1,"device_id":"1e2"}', None, 1.0, "1e2"),
        (b'{"value":1,"device_id":"a}b"}', None, 1.0, "a}b"),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, payload binary")
    got = {r.i: r.p for r in df.select("i", parse_payload(F.col("payload")).alias("p")).collect()}
    for i, (payload, reason, value, device) in enumerate(cases):
        assert got[i].reason == reason, payload
        if reason is None:
            assert (got[i].value, got[i].device_id) == (value, device), payload
