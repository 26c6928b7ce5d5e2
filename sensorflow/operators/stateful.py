"""Per-device ordered computations on stored readings (batch forms).

Each operator scans a device's readings in order ``(arrival_ts, stream, shard,
seq)`` using the segmented scan of :mod:`sensorflow.operators.ordered`, so a
device with a large share of the rows is processed by many tasks. The streaming
forms in :mod:`sensorflow.streaming.keyed` keep the same carry as
per-device state and give the same rows whatever the micro-batch boundaries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.functions.timefmt import epoch_seconds
from sensorflow.operators.ordered import SEG, carries, segment, segment_window, with_carries
from sensorflow.session import ship_package

ORDER = ("arrival_ts", "stream", "shard", "seq")


def _devices(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("device_id").isNotNull())


# --- running count and mean -----------------------------------------------------


def running_stats(readings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Running count and mean of values per device, as of each reading."""
    seg = segment(
        _devices(readings).select("stream", "shard", "seq", "device_id", "arrival_ts", "value"),
        "device_id", ORDER, partitions,
    )
    v = F.col("value").cast("double")
    carry = carries(
        seg, "device_id",
        [F.count(F.lit(1)).alias("n"), F.sum(v).alias("s")],
        fold=lambda st, r: (r["n"], r["s"]) if st is None else (st[0] + r["n"], st[1] + r["s"]),
        to_row=lambda st: st,
        carry_schema=T.StructType([T.StructField("c_n", T.LongType()), T.StructField("c_s", T.DoubleType())]),
    )
    w = segment_window("device_id", ORDER).rowsBetween(Window.unboundedPreceding, 0)
    local = seg.withColumn("_ln", F.count(F.lit(1)).over(w)).withColumn("_ls", F.sum(v).over(w))
    joined = with_carries(local, "device_id", carry)
    n = F.col("_ln") + F.coalesce(F.col("c_n"), F.lit(0))
    s = F.col("_ls") + F.coalesce(F.col("c_s"), F.lit(0.0))
    return joined.select(
        "stream", "shard", "seq", "device_id", "arrival_ts", "value",
        n.cast("long").alias("running_count"), (s / n).alias("running_mean"),
    )


# --- exponentially weighted moving average ------------------------------------


def _ewma_from_zero(values: np.ndarray, alpha: float, chunk: int = 256) -> np.ndarray:
    """L_i = alpha*v_i + (1-alpha)*L_{i-1} with L_0 = 0, vectorised in chunks."""
    out = np.empty(len(values), dtype=np.float64)
    beta = 1.0 - alpha
    prev = 0.0
    for start in range(0, len(values), chunk):
        v = values[start:start + chunk]
        j = np.arange(1, len(v) + 1, dtype=np.float64)
        decay = beta ** j
        local = decay * np.cumsum(alpha * v / decay)
        out[start:start + len(v)] = local + decay * prev
        prev = out[start + len(v) - 1]
    return out


def ewma(readings: DataFrame, alpha: float = 0.2, partitions: int | None = None) -> DataFrame:
    """EWMA per device: first value, then alpha*value + (1-alpha)*previous."""
    df = _devices(readings).filter(
        ~F.isnan("value") & (F.col("value") != F.lit(float("inf"))) & (F.col("value") != F.lit(float("-inf")))
    ).select("stream", "shard", "seq", "device_id", "arrival_ts", "value")
    seg = segment(df, "device_id", ORDER, partitions)

    local_schema = T.StructType(
        list(seg.schema.fields)
        + [T.StructField("_L", T.DoubleType()), T.StructField("_i", T.LongType()), T.StructField("_v1", T.DoubleType())]
    )

    def local(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(list(ORDER), kind="mergesort")
        vals = pdf["value"].to_numpy(dtype=np.float64)
        pdf["_L"] = _ewma_from_zero(vals, alpha)
        pdf["_i"] = np.arange(1, len(pdf) + 1, dtype=np.int64)
        pdf["_v1"] = float(vals[0]) if len(vals) else None
        return pdf

    ship_package(seg.sparkSession)
    # The pandas pass feeds both the carries and the final rows; storing it once
    # in the checkpoint folder keeps it from running twice.
    loc = seg.groupBy("device_id", SEG).applyInPandas(local, local_schema).checkpoint(eager=True)
    beta = 1.0 - alpha

    def fold(state, r):
        e0 = r["v1"] if state is None else state
        return r["l_end"] + (beta ** r["m"]) * e0

    carry = carries(
        loc, "device_id",
        [F.max_by("_L", "_i").alias("l_end"), F.max("_i").alias("m"), F.first("_v1").alias("v1")],
        fold=fold,
        to_row=lambda st: (float(st),),
        carry_schema=T.StructType([T.StructField("c_e", T.DoubleType())]),
    )
    joined = with_carries(loc, "device_id", carry)
    e0 = F.coalesce(F.col("c_e"), F.col("_v1"))
    e = F.col("_L") + F.pow(F.lit(beta), F.col("_i").cast("double")) * e0
    return joined.select("stream", "shard", "seq", "device_id", "arrival_ts", "value", e.alias("ewma"))


# --- three rising readings -----------------------------------------------------

_ROW = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("shard", T.StringType()),
    T.StructField("seq", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.FloatType()),
])


def rising_sequences(readings: DataFrame, within: str = "10 minutes", partitions: int | None = None) -> DataFrame:
    """Three adjacent readings of a device with strictly rising values within ``within``.

    Overlapping matches all count; each is identified by its first row.
    """
    df = _devices(readings).select("stream", "shard", "seq", "device_id", "arrival_ts", "value")
    seg = segment(df, "device_id", ORDER, partitions)
    me = F.struct("stream", "shard", "seq", "arrival_ts", "value")
    w = segment_window("device_id", ORDER)
    local = (
        seg.withColumn("_i", F.row_number().over(w))
        .withColumn("_p1", F.lag(me, 1).over(w))
        .withColumn("_p2", F.lag(me, 2).over(w))
    )

    def fold(state, r):
        last2 = [x for x in ((state or (None, None))[1], (state or (None, None))[0]) if x is not None]
        tail = [t for t in (r["t2"], r["t1"]) if t is not None]
        seq = (last2 + tail)[-2:]
        last1 = seq[-1] if seq else None
        prev = seq[-2] if len(seq) > 1 else None
        return (last1, prev)

    carry = carries(
        local, "device_id",
        [F.max_by(me, F.col("_i")).alias("t1"),
         F.max_by(F.when(F.col("_i") > 1, F.col("_p1")), F.col("_i")).alias("t2")],
        fold=fold,
        to_row=lambda st: (st[0], st[1]),
        carry_schema=T.StructType([T.StructField("c1", _ROW), T.StructField("c2", _ROW)]),
    )
    j = with_carries(local, "device_id", carry)
    p1 = F.when(F.col("_i") == 1, F.col("c1")).otherwise(F.col("_p1"))
    p2 = F.when(F.col("_i") == 1, F.col("c2")).when(F.col("_i") == 2, F.col("c1")).otherwise(F.col("_p2"))
    j = j.withColumn("p1", p1).withColumn("p2", p2)
    span_ok = F.col("arrival_ts") <= F.col("p2.arrival_ts") + F.expr(f"INTERVAL {within}")
    match = (
        F.col("p2").isNotNull()
        & (F.col("p2.value") < F.col("p1.value"))
        & (F.col("p1.value") < F.col("value"))
        & span_ok
    )
    return j.filter(match).select(
        F.col("p2.stream").alias("stream"),
        F.col("p2.shard").alias("shard"),
        F.col("p2.seq").alias("seq"),
        "device_id",
        F.col("p2.arrival_ts").alias("start_ts"),
        F.col("arrival_ts").alias("end_ts"),
        F.col("p2.value").alias("v1"),
        F.col("p1.value").alias("v2"),
        F.col("value").alias("v3"),
    )


# --- gaps between readings -----------------------------------------------------


def reading_gaps(readings: DataFrame, min_gap_s: float = 600.0, partitions: int | None = None) -> DataFrame:
    """Consecutive distinct arrival times of a device more than ``min_gap_s`` apart."""
    times = _devices(readings).select("device_id", "arrival_ts").distinct()
    seg = segment(times, "device_id", ("arrival_ts",), partitions)
    w = segment_window("device_id", ("arrival_ts",))
    local = seg.withColumn("_prev", F.lag("arrival_ts").over(w))
    carry = carries(
        local, "device_id",
        [F.max("arrival_ts").alias("last")],
        fold=lambda st, r: r["last"] if st is None or r["last"] > st else st,
        to_row=lambda st: (st,),
        carry_schema=T.StructType([T.StructField("c_last", T.TimestampType())]),
    )
    j = with_carries(local, "device_id", carry).withColumn(
        "_prev", F.coalesce(F.col("_prev"), F.col("c_last"))
    )
    gap = epoch_seconds(F.col("arrival_ts")) - epoch_seconds(F.col("_prev"))
    return j.filter(gap > F.lit(min_gap_s)).select(
        "device_id",
        F.col("_prev").alias("gap_start"),
        F.col("arrival_ts").alias("gap_end"),
        gap.alias("gap_s"),
    )


# --- runs of identical values ---------------------------------------------------


def stuck_runs(readings: DataFrame, min_length: int = 10, partitions: int | None = None) -> DataFrame:
    """Maximal runs of equal consecutive values per device with at least ``min_length`` rows.

    NaN equals NaN here (as in Spark's equality). A run may span many segments;
    rows take their run's start from the carry, then runs are counted with an
    ordinary aggregation.
    """
    df = _devices(readings).select("stream", "shard", "seq", "device_id", "arrival_ts", "value")
    seg = segment(df, "device_id", ORDER, partitions)
    w = segment_window("device_id", ORDER)
    start_key = F.struct("arrival_ts", "stream", "shard", "seq")
    local = seg.withColumn("_prev_v", F.lag("value").over(w)).withColumn("_i", F.row_number().over(w))

    # Whether a segment contains a run start of its own other than its first row
    # is decided on the rows themselves; the first row's start depends on the carry.
    inner_start = (F.col("_i") > 1) & ~F.col("value").eqNullSafe(F.col("_prev_v"))
    local = local.withColumn("_inner_start", inner_start)
    carry = carries(
        local, "device_id",
        [
            F.max_by("value", "_i").alias("last_v"),
            F.min_by("value", "_i").alias("first_v"),
            F.max_by(F.when(F.col("_inner_start"), start_key), F.when(F.col("_inner_start"), F.col("_i"))).alias("last_inner"),
            F.min_by(start_key, "_i").alias("first_key"),
        ],
        fold=lambda st, r: _fold_run(st, r),
        to_row=lambda st: (st[0], st[1]),
        carry_schema=T.StructType([
            T.StructField("c_v", T.FloatType()),
            T.StructField("c_start", T.StructType([
                T.StructField("arrival_ts", T.TimestampType()),
                T.StructField("stream", T.StringType()),
                T.StructField("shard", T.StringType()),
                T.StructField("seq", T.StringType()),
            ])),
        ]),
    )
    j = with_carries(local, "device_id", carry)
    continues = (F.col("_i") == 1) & F.col("c_v").isNotNull() & F.col("value").eqNullSafe(F.col("c_v"))
    is_start = F.when(F.col("_i") == 1, ~continues).otherwise(F.col("_inner_start"))
    j = j.withColumn("_start", F.when(is_start, start_key))
    w_run = segment_window("device_id", ORDER).rowsBetween(Window.unboundedPreceding, 0)
    j = j.withColumn("_run", F.coalesce(F.last("_start", ignorenulls=True).over(w_run), F.col("c_start")))
    runs = j.groupBy("device_id", "_run").agg(
        F.first("value").alias("value"),
        F.count(F.lit(1)).alias("run_length"),
        F.min("arrival_ts").alias("run_start"),
        F.max("arrival_ts").alias("run_end"),
    )
    return runs.filter(F.col("run_length") >= min_length).select(
        "device_id", "value", "run_start", "run_end", "run_length"
    )


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float) and np.isnan(a) and np.isnan(b):
        return True
    return a == b


def _fold_run(state, r):
    """State after a segment: (last value, start key of the run open at its end)."""
    if r["last_inner"] is not None:
        return (r["last_v"], r["last_inner"])
    # No run starts inside the segment: the open run began at its first row,
    # unless that row continued the run carried in from earlier segments.
    if state is not None and _same(r["first_v"], state[0]):
        return (r["last_v"], state[1])
    return (r["last_v"], r["first_key"])

