"""Senders against a made-up service that rejects some records at first."""

import json
import os
import uuid

import pytest

from sensorflow.operators import readings
from sensorflow.sinks import outbound
from sensorflow.sources.tables import read_table


class Flaky:
    """Keeps accepted records in files; rejects every third record twice, and one for ever."""

    def __init__(self, folder, limit):
        self.folder, self.limit, self.seen = folder, limit, {}

    def send(self, records):
        assert 0 < len(records) <= self.limit
        errors = []
        for key, _ in records:
            self.seen[key] = self.seen.get(key, 0) + 1
            errors.append("busy" if (sum(key.encode()) % 3 == 0 and self.seen[key] < 3) or key == "never" else None)
        taken = [r for r, e in zip(records, errors, strict=True) if e is None]
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as f:
            json.dump(taken, f)
        return errors


def received(folder):
    return [tuple(r) for name in os.listdir(folder) for r in json.load(open(os.path.join(folder, name)))]


@pytest.mark.parametrize("shape", ["search", "delivery"])
def test_every_record_arrives_once(spark, data_root, tmp_path, shape):
    positive = readings.positive_readings(read_table(spark, f"{data_root}/odd", "sensor_feed"))
    if shape == "search":
        records = outbound.bulk_records(outbound.bulk_actions(positive))
    else:
        records = outbound.delivery_records(readings.encode_readings(positive))
    records = records.persist()
    folder = str(tmp_path)
    done = outbound.send_records(records, lambda: Flaky(folder, 50), max_records=50, wait_s=0).collect()
    want = sorted(tuple(r) for r in records.collect())
    assert sorted(received(folder)) == want and len(want) > 50
    assert sorted(r.record_id for r in done) == [w[0] for w in want]
    assert all(r.error is None for r in done) and {r.attempts for r in done} == {1, 3}


def test_a_record_that_is_never_accepted_is_reported(spark, tmp_path):
    folder = str(tmp_path)
    records = spark.createDataFrame([("never", "x"), ("b", "y" * 100)], "record_id string, body string").coalesce(1)
    done = {r.record_id: (r.error, r.attempts) for r in outbound.send_records(records, lambda: Flaky(folder, 1), max_bytes=50, retries=2, wait_s=0).collect()}
    assert done["never"] == ("busy", 3) and done["b"][0] is None
    assert received(folder) == [("b", "y" * 100)]
    assert outbound.send_records(records.limit(0), lambda: Flaky(folder, 1)).count() == 0
