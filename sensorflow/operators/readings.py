"""Record-level operators: decode, quarantine, filter, merge, project and encode.

All operators accept batch or streaming DataFrames. Decoding is a projection
(no shuffle); collapsing repeated deliveries of one record is a hash aggregate on
the record key ``(stream, shard, seq)``. Rows with the same key are identical
copies, so per-row steps (decode, filter) run before the de-duplication and
shrink what it shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.payload import classify, encode_payload, parse_steps
from sensorflow.operators.ids import with_ids
from sensorflow.schemas import READING_COLUMNS, READING_FIELDS, RECORD_KEY, SENSOR_STREAMS


def only_streams(feed: DataFrame, streams: Iterable[str] | None) -> DataFrame:
    """Keep records of the named streams (all records when ``streams`` is None)."""
    if streams is None:
        return feed
    return feed.filter(F.col("stream").isin(list(streams)))


def distinct_records(
    df: DataFrame,
    key: Sequence[str] = RECORD_KEY,
    event_time: str | None = "arrival_ts",
    delay: str = "10 minutes",
) -> DataFrame:
    """One row per record key, collapsing repeated deliveries.

    On a stream the de-duplication state is bounded by a watermark on
    ``event_time`` (copies of a record are identical, so they share it).
    """
    if df.isStreaming and event_time is not None:
        return df.withWatermark(event_time, delay).dropDuplicates([*key, event_time])
    # Rows sharing a key are identical copies, so collapsing equal rows is the
    # same as keeping one row per key, and runs as a hash aggregate on the rows.
    return df.distinct()


def decode_all(feed: DataFrame, payload_col: str = "payload", names: Sequence[str] = READING_FIELDS) -> DataFrame:
    """Every input row with its decoded fields and ``reason`` (null when accepted).

    ``names`` are the fields to decode; those left out cost nothing.

    The parse results feed a generator (``inline`` of a one-element array), so
    later filters on the decoded fields are not pushed below it and each payload
    is parsed exactly once, however many decoded columns are used downstream.
    """
    text, parsed, keys = parse_steps(F.col(payload_col))
    staged = feed.select(*feed.columns, text.alias("_text"), parsed.alias("_parsed"), keys.alias("_keys"))
    fields = classify(F.col("_text"), F.col("_parsed"), F.col("_keys"))
    renamed = F.struct(*[fields[name].alias(f"_{name}") for name in (*names, "reason")])
    return staged.select(*feed.columns, F.inline(F.array(renamed)))


def _accepted(decoded: DataFrame, keep: Sequence[str], names: Sequence[str] = READING_FIELDS) -> DataFrame:
    fields = [F.col(f"_{name}").alias(name) for name in names]
    return decoded.filter(F.col("_reason").isNull()).select(*[F.col(c) for c in keep], *fields)


def decoded_rows(feed: DataFrame, names: Sequence[str] = READING_FIELDS) -> DataFrame:
    """Accepted readings per input row, before collapsing repeated deliveries."""
    return _accepted(decode_all(feed, names=names), ("stream", "shard", "seq", "arrival_ts"), names)


def decode_readings(feed: DataFrame, streams: Iterable[str] | None = None) -> DataFrame:
    """Typed readings, one per distinct record whose payload decodes."""
    return distinct_records(decoded_rows(only_streams(feed, streams))).select(*READING_COLUMNS)


def quarantine_records(feed: DataFrame, streams: Iterable[str] | None = None) -> DataFrame:
    """Records whose payload fails strict decoding, unchanged, with the reason."""
    decoded = decode_all(only_streams(feed, streams))
    rejected = decoded.filter(F.col("_reason").isNotNull()).select(
        "stream", "shard", "seq", "arrival_ts", "payload", F.col("_reason").alias("reason")
    )
    return distinct_records(rejected)


def fail_on_rejected(feed: DataFrame) -> DataFrame:
    """Strict mode: decode, and stop the job on the first record that fails."""
    decoded = decode_all(feed)
    checked = decoded.withColumn(
        "_reason",
        F.when(
            F.col("_reason").isNotNull(),
            F.raise_error(
                F.concat(
                    F.lit("undecodable record "),
                    F.concat_ws("/", "stream", "shard", "seq"),
                    F.lit(": "),
                    F.col("_reason"),
                )
            ),
        ),
    )
    return _accepted(checked, ("stream", "shard", "seq", "arrival_ts"))


def positive(value: Column | None = None) -> Column:
    """Strictly positive and not NaN (NaN compares greater than numbers in Spark)."""
    v = F.col("value") if value is None else value
    return (v > F.lit(0.0)) & ~F.isnan(v)


def filter_positive(readings: DataFrame) -> DataFrame:
    """Keep readings whose value is greater than zero and not NaN."""
    return readings.filter(positive())


def positive_readings(
    feed: DataFrame, streams: Iterable[str] | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """Distinct decoded records with positive values: the input of every sink.

    The filter runs before de-duplication, so the shuffle carries only kept rows;
    ``columns`` narrows the rows to the record key and the named columns first.
    """
    names = [f for f in READING_FIELDS if columns is None or f == "value" or f in columns]
    kept = filter_positive(decoded_rows(only_streams(feed, streams), names))
    if columns is not None:
        wanted = [*RECORD_KEY, *[c for c in columns if c not in RECORD_KEY]]
        return distinct_records(kept.select(*wanted))
    return distinct_records(kept).select(*READING_COLUMNS)


def union_streams(parts: Sequence[DataFrame]) -> DataFrame:
    """Merge readings of several streams by column name, keeping every row."""
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return merged


def decode_each_stream(
    feed: DataFrame, streams: Sequence[str] = SENSOR_STREAMS
) -> list[DataFrame]:
    """Decoded readings of each named stream, as separate DataFrames."""
    return [decode_readings(feed, [name]) for name in streams]


def project_log_rows(readings: DataFrame) -> DataFrame:
    """Log-table columns of readings with a unique surrogate ``id``."""
    columns = ["stream", "shard", "seq", "device_id", "sensor_type", "timestamp", "value", "unit"]
    return with_ids(readings.select(columns))[0]


def encode_readings(readings: DataFrame) -> DataFrame:
    """JSON payload and partition key (device id) for each reading."""
    return readings.select(
        "stream",
        "shard",
        "seq",
        F.col("device_id").alias("partition_key"),
        encode_payload(
            F.col("device_id"),
            F.col("timestamp"),
            F.col("sensor_type"),
            F.col("value"),
            F.col("unit"),
        ).alias("payload"),
    )
