"""State per key on streams of readings in arrival order.

Each job keeps a small state per device or site; every micro-batch writes it beside its
rows, for the next one. Spark sorts the new readings by key and time, and a task takes them up a few
thousand at a time, so a busy device needs no more memory than any other. Since a
micro-batch never holds readings from before an earlier one
(:mod:`sensorflow.streaming.arrival`), the results are those of one pass over all
readings, however the stream was cut and whether or not it was restarted.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.schemas import RECORD_KEY
from sensorflow.session import ship_package
from sensorflow.sinks import tables as tb
from sensorflow.streaming.jobs import checkpoint_dir

ORDER = ["arrival_ts", *RECORD_KEY]
READING_OF_DEVICE = "stream string, shard string, seq string, device_id string, arrival_ts timestamp, value float"

# From a key, some of its new readings in order and its state to rows and the new state.
# States are what JSON can hold; a new key has None.
Advance = Callable[[tuple, pd.DataFrame, object], tuple[pd.DataFrame, object]]
STATE = "_state"


class Keyed(NamedTuple):
    """A job with a state per key over a stream of readings; :func:`run_with_state` runs it.

    Readings with a null key are left out.
    """

    readings: DataFrame
    key: list[str]
    advance: Advance


def advance_all(new: DataFrame, before: DataFrame, job: Keyed, schema: T.StructType) -> DataFrame:
    """Rows of ``schema`` from the new readings, and the state of each key in rows that have :data:`STATE`.

    ``before`` has the columns of the key and :data:`STATE`, one row per key seen so far.
    """
    key, advance = job.key, job.advance
    kept = [f"_{k}" for k in key]

    def states(of: list[tuple]) -> pd.DataFrame:
        rows = [(*[None] * len(schema), *group, json.dumps(state)) for *group, state in of]
        return pd.DataFrame(rows, columns=[*schema.names, *kept, STATE], dtype=object)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for rows in batches:
            found, done = [], []
            starts = np.flatnonzero((rows[key] != rows[key].shift()).any(axis=1)).tolist()
            for a, b in zip(starts, [*starts[1:], len(rows)], strict=True):
                part = rows.iloc[a:b]
                group = tuple(part[key].iloc[0].tolist())
                if group != current:
                    done += [(*current, state)] if current else []
                    current, state = group, None
                if part[STATE].iloc[0] is not None:
                    state, part = json.loads(part[STATE].iloc[0]), part.iloc[1:]
                if len(part):
                    out, state = advance(group, part, state)
                    found += [out[schema.names]] if len(out) else []
            if found:
                yield pd.concat(found, ignore_index=True).assign(**dict.fromkeys([*kept, STATE]))
            if done:
                yield states(done)
        if current:
            yield states([(*current, state)])

    rows = new.dropna(subset=key).withColumn(STATE, F.lit(None).cast("string")).unionByName(before, allowMissingColumns=True)
    # The state of a key comes before its readings.
    ordered = rows.repartition(*key).sortWithinPartitions(*key, F.col(STATE).isNull(), *[F.col(c).asc_nulls_last() for c in ORDER])
    fields = [T.StructField(f"_{k}", new.schema[k].dataType) for k in key]
    return ordered.mapInPandas(run, T.StructType([*schema.fields, *fields, T.StructField(STATE, T.StringType())]))


def run_with_state(job: Keyed, root: str, name: str, schema: str) -> DataFrame:
    """Append the rows of a job to the table ``name`` until its input is used up; read it."""
    spark: SparkSession = job.readings.sparkSession
    ship_package(spark)
    path, columns = tb.table_dir(root, name), T.StructType.fromDDL(schema)
    states = [T.StructField(f"_{k}", job.readings.schema[k].dataType) for k in job.key]
    full = T.StructType([*columns.fields, *states, T.StructField(STATE, T.StringType()), T.StructField(tb.BATCH_COL, T.LongType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = spark.read.schema(full).parquet(path) if tb.path_exists(spark, path) else spark.createDataFrame([], full)
        before = rows.filter((F.col(tb.BATCH_COL) == batch_id - 1) & F.col(STATE).isNotNull())
        before = before.select(*[F.col(f"_{k}").alias(k) for k in job.key], STATE)
        tb.write_batch(advance_all(batch, before, job, columns), path, batch_id)

    query = job.readings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir(root, name)).trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.schema(full).parquet(path).filter(F.col(STATE).isNull()).select(columns.names)


# --- running values -------------------------------------------------------------


def running_stats(readings: DataFrame) -> Keyed:
    """Running count and mean of each device's readings; see :data:`RUNNING_STATS`."""

    def advance(key: tuple, rows: pd.DataFrame, state: list | None) -> tuple[pd.DataFrame, list]:
        n, total = state or (0, 0.0)
        counts = n + np.arange(1, len(rows) + 1)
        totals = total + np.cumsum(rows["value"].to_numpy(float))
        return rows.assign(running_count=counts, running_mean=totals / counts), [int(counts[-1]), float(totals[-1])]

    return Keyed(readings.select(*RECORD_KEY, "device_id", "arrival_ts", "value"), ["device_id"], advance)


RUNNING_STATS = f"{READING_OF_DEVICE}, running_count long, running_mean double"


def moving_average(readings: DataFrame, alpha: float = 0.2) -> Keyed:
    """Exponentially weighted moving average of each device's finite readings."""

    def advance(key: tuple, rows: pd.DataFrame, last: float | None) -> tuple[pd.DataFrame, float]:
        out = []
        for value in rows["value"].tolist():
            last = value if last is None else alpha * value + (1 - alpha) * last
            out.append(last)
        return rows.assign(ewma=out), last

    finite = readings.filter(F.abs("value") < float("inf")).select(*RECORD_KEY, "device_id", "arrival_ts", "value")
    return Keyed(finite, ["device_id"], advance)


MOVING_AVERAGE = f"{READING_OF_DEVICE}, ewma double"


# --- three rising readings ----------------------------------------------------------


def rising_readings(readings: DataFrame, within_s: int = 600) -> Keyed:
    """Three adjacent readings of a device that strictly rise within ``within_s`` seconds."""

    def advance(key: tuple, rows: pd.DataFrame, state: list | None) -> tuple[pd.DataFrame, list]:
        new = [[*r[:3], r[3].value, r[4]] for r in rows[[*RECORD_KEY, "arrival_ts", "value"]].itertuples(index=False)]
        seen = (state or []) + new
        found = [(*a[:3], key[0], a[3], c[3], a[4], b[4], c[4]) for a, b, c in zip(seen, seen[1:], seen[2:], strict=False) if a[4] < b[4] < c[4] and c[3] - a[3] <= within_s * 10**9]
        out = pd.DataFrame(found, columns=[*RECORD_KEY, "device_id", "start_ts", "end_ts", "v1", "v2", "v3"])
        return out.assign(start_ts=pd.to_datetime(out["start_ts"]), end_ts=pd.to_datetime(out["end_ts"])), seen[-2:]

    return Keyed(readings.select(*RECORD_KEY, "device_id", "arrival_ts", "value"), ["device_id"], advance)


RISING_READINGS = "stream string, shard string, seq string, device_id string, start_ts timestamp, end_ts timestamp, v1 float, v2 float, v3 float"


# --- alerts -----------------------------------------------------------------------------

NORMAL_RANGES = {"temperature": (18.0, 25.0), "humidity": (3.0, 70.0), "energy": (0.5, 5.0)}
ALERTS = "stream string, shard string, seq string, device_id string, sensor_type string, opened_at timestamp, closed_at timestamp, readings long, min_value float, max_value float"


def alert_events(readings: DataFrame, ranges: dict[str, tuple[float, float]] = NORMAL_RANGES) -> Keyed:
    """An event when an alert opens, when it has grown, and when it closes.

    An alert spans adjacent readings of one device and sensor type outside the type's
    range, bounds included. Each event describes the whole alert so far;
    :func:`current_alerts` keeps the last one.
    """

    def advance(key: tuple, rows: pd.DataFrame, alert: list | None) -> tuple[pd.DataFrame, list | None]:
        low, high = ranges[key[1]]
        events = []
        for *record, at, value in rows[[*RECORD_KEY, "arrival_ts", "value"]].itertuples(index=False):
            if low <= value <= high:
                if alert:
                    events.append([*alert[:4], at.value, *alert[4:]])
                alert = None
            elif alert:
                alert = [*alert[:4], alert[4] + 1, min(alert[5], value), max(alert[6], value)]
            else:
                alert = [*record, at.value, 1, value, value]
        if alert:
            events.append([*alert[:4], None, *alert[4:]])
        events = [[*e[:3], pd.Timestamp(e[3]), pd.NaT if e[4] is None else pd.Timestamp(e[4]), *e[5:]] for e in events]
        out = pd.DataFrame(events, columns=[*RECORD_KEY, "opened_at", "closed_at", "readings", "min_value", "max_value"])
        return out.assign(device_id=key[0], sensor_type=key[1]), alert

    known = readings.filter(F.col("sensor_type").isin(list(ranges))).select(*RECORD_KEY, "device_id", "sensor_type", "arrival_ts", "value")
    return Keyed(known, ["device_id", "sensor_type"], advance)


def current_alerts(events: DataFrame) -> DataFrame:
    """One row per alert, as its last event describes it."""
    state = F.struct(F.col("closed_at").isNotNull().alias("closed"), "readings")
    names = [c for c in events.columns if c not in RECORD_KEY]
    last = events.groupBy(*RECORD_KEY).agg(F.max_by(F.struct(*names), state).alias("last"))
    return last.select(*RECORD_KEY, "last.*")


# --- patterns ----------------------------------------------------------------------------


class Step(NamedTuple):
    """What a reading must meet: its type, bounds that it must pass, and at most this share of the step before."""

    sensor_type: str | None = None
    above: float | None = None
    below: float | None = None
    share_of_last: float | None = None

    def meets(self, sensor_type: str | None, value: float) -> bool:
        """Whether a reading meets the conditions that do not depend on the step before."""
        return (self.sensor_type in (None, sensor_type)) and (self.above is None or value > self.above) and (self.below is None or value < self.below)


class Pattern(NamedTuple):
    """Steps that the readings of one key must meet in turn, the last within ``within_s`` of the first."""

    name: str
    key: str
    steps: tuple[Step, ...]
    within_s: int


MATCHES = "pattern string, match_key string, steps array<struct<stream string, shard string, seq string, arrival_ts timestamp, value float>>"


def follow(pattern: Pattern, readings: Iterable[tuple], waiting: list[list]) -> Iterator[list]:
    """Matches that end with one of the readings, which are ``(stream, shard, seq, ns, type, value)``.

    ``waiting[k]`` is a heap of the attempts that need step ``k + 1`` next, the most
    easily met first: ``(-limit, first ns, readings so far)``. Every reading that meets
    the first step starts an attempt, and an attempt takes the first reading that meets
    its next step. Attempts whose time has passed are dropped.
    """
    limit_ns, last = pattern.within_s * 10**9, len(pattern.steps) - 1
    for *record, at, kind, value in readings:
        row = [*record, at, value]
        for k in range(last, 0, -1):
            heap = waiting[k - 1]
            if not pattern.steps[k].meets(kind, value):
                continue
            while heap and -heap[0][0] >= value:
                _, first, so_far = heappop(heap)
                if at - first > limit_ns:
                    continue
                if k == last:
                    yield [*so_far, row]
                else:
                    heappush(waiting[k], [-allowed(pattern.steps[k + 1], value), first, [*so_far, row]])
        if pattern.steps[0].meets(kind, value):
            heappush(waiting[0], [-allowed(pattern.steps[1], value), at, [row]])


def allowed(step: Step, before: float) -> float:
    """The greatest value that meets a step after a reading of ``before``."""
    return float("inf") if step.share_of_last is None else step.share_of_last * before


def match_rows(pattern: Pattern, key: object, found: Iterable[list]) -> pd.DataFrame:
    names = ["stream", "shard", "seq", "arrival_ts", "value"]
    steps = [[dict(zip(names, [*r[:3], pd.Timestamp(r[3]), r[4]], strict=True)) for r in match] for match in found]
    return pd.DataFrame({"pattern": pattern.name, "match_key": str(key), "steps": pd.Series(steps, dtype=object)}, columns=["pattern", "match_key", "steps"])


def _records(rows: pd.DataFrame) -> Iterator[tuple]:
    for stream, shard, seq, at, kind, value in rows[[*RECORD_KEY, "arrival_ts", "sensor_type", "value"]].itertuples(index=False):
        yield stream, shard, seq, at.value, kind, value


def _columns_for(readings: DataFrame, pattern: Pattern) -> DataFrame:
    return readings.select(*dict.fromkeys([*RECORD_KEY, pattern.key, "arrival_ts", "sensor_type", "value"]))


def find_pattern(readings: DataFrame, pattern: Pattern) -> Keyed:
    """Matches of a pattern of two or more steps on a stream; attempts are kept across batches."""

    def advance(key: tuple, rows: pd.DataFrame, waiting: list | None) -> tuple[pd.DataFrame, list]:
        waiting = waiting or [[] for _ in pattern.steps[1:]]
        out = match_rows(pattern, key[0], list(follow(pattern, _records(rows), waiting)))
        oldest = rows["arrival_ts"].iloc[-1].value - pattern.within_s * 10**9
        kept = [sorted(a for a in heap if a[1] >= oldest) for heap in waiting]  # a sorted list is a heap
        return out, kept

    return Keyed(_columns_for(readings, pattern), [pattern.key], advance)


def find_pattern_in_table(readings: DataFrame, pattern: Pattern) -> DataFrame:
    """Matches of a pattern in stored readings.

    A key's readings are cut into spans of time. Each span also gets the readings that
    follow it within the time limit, so attempts that start in it can end, and a busy
    key is shared by many tasks.
    """
    ship_package(readings.sparkSession)
    span = 4 * pattern.within_s * 1_000_000
    at = F.unix_micros("arrival_ts")
    own, before = F.floor(at / span), F.floor((at - pattern.within_s * 1_000_000) / span)
    rows = _columns_for(readings, pattern).dropna(subset=[pattern.key])
    rows = rows.withColumn("span", F.explode(F.array_distinct(F.array(own, before))))

    def search(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        end = (key[1] + 1) * span * 1000
        found = follow(pattern, _records(group.sort_values(ORDER)), [[] for _ in pattern.steps[1:]])
        return match_rows(pattern, key[0], [m for m in found if m[0][3] < end])

    return rows.groupBy(pattern.key, "span").applyInPandas(search, MATCHES)
