"""Schemas of the envelope, readings and output tables, and the reading vocabulary."""

from __future__ import annotations

from pyspark.sql import types as T

# The five fields of a reading payload, in the order the producer writes them.
READING_FIELDS = ("device_id", "timestamp", "sensor_type", "value", "unit")

# The three sensor streams and the type each one carries.
STREAM_OF_TYPE = {
    "temperature": "temp_stream",
    "humidity": "humidity_stream",
    "energy": "energy_stream",
}
SENSOR_STREAMS = tuple(STREAM_OF_TYPE.values())

# Unit that belongs to each sensor type.
UNIT_OF_TYPE = {
    "temperature": "Celsius",
    "humidity": "Percent",
    "energy": "kWh",
}

# Envelope of one stream record as the consumer receives it.
ENVELOPE = T.StructType(
    [
        T.StructField("stream", T.StringType()),
        T.StructField("shard", T.StringType()),
        T.StructField("seq", T.StringType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

RECORD_KEY = ("stream", "shard", "seq")

# A decoded reading with the identity of its record.
READING = T.StructType(
    [
        T.StructField("stream", T.StringType()),
        T.StructField("shard", T.StringType()),
        T.StructField("seq", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("value", T.FloatType()),
        T.StructField("unit", T.StringType()),
    ]
)
READING_COLUMNS = tuple(f.name for f in READING.fields)

# Rows of the append-only reading log.
LOG_COLUMNS = (
    "id", "stream", "shard", "seq", "device_id", "sensor_type", "timestamp", "value", "unit",
)

# Message-bus record, as a Kafka consumer returns it.
BUS_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Row of the device registry as carried in change events.
REGISTRY_ROW = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("stream", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("label", T.StringType()),
    ]
)
REGISTRY_FIELDS = tuple(f.name for f in REGISTRY_ROW.fields)
