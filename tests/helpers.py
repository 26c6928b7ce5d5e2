"""Builders for small test inputs."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pandas as pd

from sensorflow.schemas import ENVELOPE
from sensorflow.session import local_path

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def at(minutes: float = 0.0, seconds: float = 0.0) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def payload(**fields) -> bytes:
    return json.dumps(fields).encode()


def envelope(spark, rows):
    """rows: (stream, shard, seq, key, payload bytes or str, arrival datetime)."""
    out = []
    for stream, shard, seq, key, p, ts in rows:
        out.append((stream, shard, seq, key, p.encode() if isinstance(p, str) else p, ts))
    return spark.createDataFrame(out, ENVELOPE)


def reading_rows(spark, rows):
    """rows: (device_id, sensor_type, value, arrival datetime[, stream]) as a feed DataFrame."""
    env = []
    for i, r in enumerate(rows):
        device, kind, value, ts = r[:4]
        stream = r[4] if len(r) > 4 else "temp_stream"
        body = payload(device_id=device, timestamp=ts.isoformat() + "+00:00", sensor_type=kind, value=value, unit="u")
        env.append((stream, "shardId-000000000000", f"{i:056d}", device, body, ts))
    return envelope(spark, env)


class DirectoryStreamClient:
    """Stands in for a stream service: appends record batches as files, one folder per stream and shard."""

    def __init__(self, root: str):
        self.root = local_path(root)

    def put_records(self, stream: str, shard: str, records: pd.DataFrame) -> list[str | None]:
        import pyarrow as pa
        import pyarrow.parquet as pq

        folder = os.path.join(self.root, f"stream={stream}", f"shard={shard}")
        os.makedirs(folder, exist_ok=True)
        out = records[["seq", "partition_key", "payload", "arrival_ts"]].reset_index(drop=True)
        ts = pd.to_datetime(out["arrival_ts"])
        out["arrival_ts"] = ts.dt.tz_localize("UTC") if ts.dt.tz is None else ts.dt.tz_convert("UTC")
        table = pa.Table.from_pandas(out, preserve_index=False)
        tmp = os.path.join(folder, f".{uuid.uuid4().hex}.tmp")
        pq.write_table(table, tmp, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.replace(tmp, os.path.join(folder, f"part-{records['seq'].iloc[0]}.parquet"))
        return [None] * len(records)
