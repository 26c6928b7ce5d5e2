"""Reference SQL for DuckDB: an independent statement of what the named jobs return.

Each constant is one complete DuckDB query over the landed tables registered as
views under their own names (``sensor_feed``, ``devices``, ...). The tests run
them next to the Spark jobs and compare the rows. The decoding rules are
restated here with DuckDB's own JSON functions, so the Spark decoder is checked
against a second implementation rather than against itself.
"""

from __future__ import annotations

# A number as text: digits with an optional point and exponent, or a special float.
NUMBER = "[-+]?(\\d+\\.?\\d*|\\.\\d+)([eE][-+]?\\d+)?|NaN|[-+]?Infinity"
# Date, time to the second, up to six decimals, and Z or an offset.
INSTANT = "\\d{4}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d(\\.\\d{1,6})?(Z|[-+]\\d\\d:\\d\\d)"

# One row per distinct stream record with its decoded fields and the reason it
# is rejected (null when accepted).
DECODED_CTE = f"""
recs AS (
  SELECT stream, shard, seq, any_value(arrival_ts) AS arrival_ts, any_value(partition_key) AS partition_key,
         any_value(payload) AS payload
  FROM sensor_feed GROUP BY stream, shard, seq
),
txt AS (SELECT *, try(decode(payload)) AS p FROM recs),
valid AS (
  SELECT *, coalesce(json_type(try_cast(p AS JSON)) = 'OBJECT', false) AS is_obj FROM txt
),
kv AS (
  SELECT v.stream, v.shard, v.seq, e.key, arg_max(e.value, e.id) AS val, arg_max(e.type, e.id) AS ty,
         bool_or(e.type = 'DOUBLE' AND e.value::VARCHAR IN ('NaN', 'Infinity', '-Infinity')) AS bare
  FROM (SELECT * FROM valid WHERE is_obj) v, json_each(v.p::JSON) e
  GROUP BY ALL
),
kvt AS (
  SELECT *, CASE WHEN ty = 'NULL' THEN NULL WHEN ty = 'VARCHAR' THEN val ->> '$' ELSE val::VARCHAR END AS txt
  FROM kv
),
fields AS (
  SELECT stream, shard, seq,
         bool_or(key NOT IN ('device_id', 'timestamp', 'sensor_type', 'value', 'unit')) AS unknown,
         bool_or(bare) AS bare,
         max(CASE WHEN key = 'device_id' THEN txt END) AS device_id,
         max(CASE WHEN key = 'timestamp' THEN txt END) AS "timestamp",
         max(CASE WHEN key = 'sensor_type' THEN txt END) AS sensor_type,
         max(CASE WHEN key = 'unit' THEN txt END) AS unit,
         max(CASE WHEN key = 'value' THEN txt END) AS value_text
  FROM kvt GROUP BY ALL
),
decoded AS (
  SELECT v.stream, v.shard, v.seq, v.arrival_ts, v.partition_key, v.payload,
         f.device_id, f."timestamp", f.sensor_type, f.unit,
         CASE WHEN NOT v.is_obj OR coalesce(f.bare, false) THEN 'malformed'
              WHEN coalesce(f.unknown, false) THEN 'unknown_field'
              WHEN f.value_text IS NOT NULL AND NOT regexp_full_match(f.value_text, '{NUMBER}') THEN 'bad_value'
         END AS reason,
         CASE WHEN f.value_text IS NULL THEN 0.0::FLOAT ELSE try_cast(f.value_text AS FLOAT) END AS value
  FROM valid v LEFT JOIN fields f USING (stream, shard, seq)
),
readings AS (
  SELECT stream, shard, seq, arrival_ts, device_id, "timestamp", sensor_type, value, unit
  FROM decoded WHERE reason IS NULL
),
positive AS (
  SELECT * FROM readings WHERE value > 0 AND NOT isnan(value)
),
timed AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '{INSTANT}')
                 THEN try_cast("timestamp" AS TIMESTAMPTZ) END AS event_ts
  FROM positive
)
"""


def _with(body: str) -> str:
    return "WITH " + DECODED_CTE + body


DECODE_READINGS_SQL = _with(
    "SELECT stream, shard, seq, arrival_ts, device_id, \"timestamp\", sensor_type, value, unit FROM readings"
)

QUARANTINE_BAD_RECORDS_SQL = _with(
    "SELECT stream, shard, seq, arrival_ts, payload, reason FROM decoded WHERE reason IS NOT NULL"
)

FILTER_POSITIVE_SQL = _with("SELECT * FROM positive")

MINUTE_TYPE_SUMMARY_SQL = _with("""
SELECT sensor_type, date_trunc('minute', arrival_ts) AS window_start,
       avg(value::DOUBLE) AS avg_value, count(*) AS event_count
FROM positive WHERE sensor_type IS NOT NULL GROUP BY 1, 2
""")

GROUP_BY_SENSOR_TYPE_SQL = _with("""
SELECT sensor_type, count(*) AS event_count, avg(value::DOUBLE) AS avg_value
FROM positive WHERE sensor_type IS NOT NULL GROUP BY 1
""")

WINDOW_AVG_SQL = _with("""
SELECT sensor_type, date_trunc('hour', arrival_ts) AS window_start,
       date_trunc('hour', arrival_ts) + INTERVAL 1 HOUR AS window_end, avg(value::DOUBLE) AS avg_value
FROM positive WHERE sensor_type IS NOT NULL GROUP BY 1, 2
""")

WINDOW_COUNT_SQL = _with("""
SELECT sensor_type, date_trunc('hour', arrival_ts) AS window_start,
       date_trunc('hour', arrival_ts) + INTERVAL 1 HOUR AS window_end, count(*) AS event_count
FROM positive WHERE sensor_type IS NOT NULL GROUP BY 1, 2
""")

SUMMARY_STATS_SQL = _with("""
SELECT device_id, count(*) AS event_count, sum(value::DOUBLE) AS sum_value, avg(value::DOUBLE) AS avg_value,
       min(value) AS min_value, max(value) AS max_value
FROM positive WHERE device_id IS NOT NULL GROUP BY 1
""")

DECODE_ERROR_PROFILE_SQL = _with("""
SELECT stream, date_trunc('hour', arrival_ts) AS hour_start, coalesce(reason, 'ok') AS outcome, count(*) AS records
FROM decoded GROUP BY 1, 2, 3
""")

REDELIVERY_DEDUP_SQL = """
SELECT stream, shard, seq, any_value(partition_key) AS partition_key, any_value(arrival_ts) AS arrival_ts,
       count(*) AS copies
FROM sensor_feed GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

WRONG_STREAM_READINGS_SQL = _with("""
SELECT stream, shard, seq, device_id, sensor_type, expected_stream FROM (
  SELECT *, CASE lower(trim(sensor_type)) WHEN 'temperature' THEN 'temp_stream'
                 WHEN 'humidity' THEN 'humidity_stream' WHEN 'energy' THEN 'energy_stream' END AS expected_stream
  FROM readings)
WHERE expected_stream IS NOT NULL AND stream <> expected_stream
""")

REGISTRY_MISMATCH_SQL = _with("""
SELECT r.device_id, count(*) AS readings,
       count(*) FILTER (WHERE r.sensor_type IS DISTINCT FROM d.sensor_type) AS type_mismatch,
       count(*) FILTER (WHERE r.unit IS DISTINCT FROM d.unit) AS unit_mismatch,
       count(*) FILTER (WHERE r.stream IS DISTINCT FROM d.stream) AS stream_mismatch
FROM readings r JOIN devices d ON r.device_id = d.device_id GROUP BY 1
""")

UNKNOWN_DEVICE_READINGS_SQL = _with("""
SELECT device_id, stream, count(*) AS readings, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM readings r WHERE NOT EXISTS (SELECT 1 FROM devices d WHERE d.device_id = r.device_id)
GROUP BY 1, 2
""")

STREAM_KEY_SKEW_SQL = """
WITH recs AS (SELECT DISTINCT stream, shard, seq, partition_key FROM sensor_feed),
per_key AS (SELECT stream, partition_key, count(*) AS n FROM recs GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY stream ORDER BY n DESC, partition_key) AS rk FROM per_key)
SELECT stream, sum(n) AS records, count(partition_key) AS distinct_keys,
       max(CASE WHEN rk = 1 THEN partition_key END) AS top_key,
       max(CASE WHEN rk = 1 THEN n END) AS top_records,
       max(CASE WHEN rk = 1 THEN n END)::DOUBLE / sum(n) AS top_share
FROM ranked GROUP BY 1
"""

SHARD_THROUGHPUT_SQL = """
WITH recs AS (SELECT DISTINCT stream, shard, seq, arrival_ts FROM sensor_feed),
per_min AS (SELECT stream, shard, date_trunc('minute', arrival_ts) AS m, count(*) AS n FROM recs GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY stream, shard ORDER BY n DESC, m) AS rk FROM per_min)
SELECT stream, shard, sum(n) AS records, count(*) AS active_minutes,
       max(CASE WHEN rk = 1 THEN m END) AS peak_minute, max(CASE WHEN rk = 1 THEN n END) AS peak_records
FROM ranked GROUP BY 1, 2
"""

LATEST_VALUE_PER_DEVICE_SQL = _with("""
SELECT device_id, stream, shard, seq, arrival_ts, sensor_type, value, unit, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY arrival_ts DESC, stream DESC, shard DESC, seq DESC) AS rk
  FROM positive WHERE device_id IS NOT NULL)
WHERE rk = 1
""")

TOP_DEVICES_DAILY_SQL = _with("""
SELECT day, rk::INT AS rank, device_id, readings FROM (
  SELECT day, device_id, readings, row_number() OVER (PARTITION BY day ORDER BY readings DESC, device_id) AS rk
  FROM (SELECT CAST(arrival_ts AS DATE) AS day, device_id, count(*) AS readings
        FROM positive WHERE device_id IS NOT NULL GROUP BY 1, 2))
WHERE rk <= 10
""")

HOURLY_PERCENTILES_SQL = _with(""",
v AS (
  SELECT sensor_type, date_trunc('hour', arrival_ts) AS hour_start, value,
         row_number() OVER (PARTITION BY sensor_type, date_trunc('hour', arrival_ts) ORDER BY value) AS pos,
         count(*) OVER (PARTITION BY sensor_type, date_trunc('hour', arrival_ts)) AS n
  FROM positive WHERE sensor_type IS NOT NULL AND value <> 'inf'::FLOAT)
SELECT sensor_type, hour_start,
       max(CASE WHEN pos = ceil(0.5 * n) THEN value END) AS p50,
       max(CASE WHEN pos = ceil(0.95 * n) THEN value END) AS p95,
       max(n) AS event_count
FROM v GROUP BY 1, 2
""")

JOIN_STREAM_TABLE_SQL = _with("""
SELECT p.stream, p.shard, p.seq, p.device_id, p.sensor_type, p.value, p.arrival_ts,
       d.sensor_type AS registry_type, d.site_id, s.site_code, s.city, s.country, s.tz
FROM positive p LEFT JOIN devices d ON p.device_id = d.device_id LEFT JOIN sites s ON d.site_id = s.site_id
""")

HOURLY_SITE_ROLLUP_SQL = _with("""
SELECT d.site_id, p.sensor_type, date_trunc('hour', p.arrival_ts) AS hour_start, avg(p.value::DOUBLE) AS avg_value,
       min(p.value) AS min_value, max(p.value) AS max_value, count(*) AS event_count, count(DISTINCT p.device_id) AS devices
FROM positive p JOIN devices d ON p.device_id = d.device_id
WHERE d.site_id IS NOT NULL AND p.sensor_type IS NOT NULL GROUP BY 1, 2, 3
""")

DAILY_ENERGY_PER_SITE_SQL = _with("""
SELECT d.site_id, CAST(timezone(s.tz, p.arrival_ts) AS DATE) AS local_date, sum(p.value::DOUBLE) AS kwh,
       count(*) AS readings, count(DISTINCT p.device_id) AS devices
FROM positive p JOIN devices d ON p.device_id = d.device_id JOIN sites s ON d.site_id = s.site_id
WHERE p.sensor_type = 'energy' AND s.tz IS NOT NULL GROUP BY 1, 2
""")

TYPE_HOUR_OF_DAY_PROFILE_SQL = _with("""
SELECT p.sensor_type, hour(timezone(s.tz, p.arrival_ts))::INT AS local_hour, avg(p.value::DOUBLE) AS avg_value,
       count(*) AS event_count, count(DISTINCT d.site_id) AS sites
FROM positive p JOIN devices d ON p.device_id = d.device_id JOIN sites s ON d.site_id = s.site_id
WHERE p.sensor_type IS NOT NULL AND s.tz IS NOT NULL AND p.value <> 'inf'::FLOAT GROUP BY 1, 2
""")

BACKLOG_AFTER_CHECKPOINT_SQL = """
WITH recs AS (SELECT DISTINCT stream, shard, seq, arrival_ts FROM sensor_feed),
now AS (SELECT max(arrival_ts) AS t FROM sensor_feed),
tagged AS (SELECT r.*, o.last_seq FROM recs r LEFT JOIN (SELECT DISTINCT stream, shard, last_seq FROM feed_offsets) o
           USING (stream, shard))
SELECT stream, shard, bool_or(last_seq IS NOT NULL) AS committed,
       count(*) FILTER (WHERE last_seq IS NULL OR seq > last_seq) AS pending,
       min(arrival_ts) FILTER (WHERE last_seq IS NULL OR seq > last_seq) AS oldest_pending,
       epoch_us((SELECT t FROM now)) / 1e6 - epoch_us(min(arrival_ts) FILTER (WHERE last_seq IS NULL OR seq > last_seq)) / 1e6 AS lag_s
FROM tagged GROUP BY 1, 2
"""

SILENT_DEVICES_SQL = _with("""
SELECT d.device_id, d.sensor_type, d.stream, l.last_seen
FROM devices d LEFT JOIN (SELECT device_id, max(arrival_ts) AS last_seen FROM positive GROUP BY 1) l USING (device_id)
WHERE l.last_seen IS NULL OR l.last_seen <= (SELECT max(arrival_ts) FROM sensor_feed) - INTERVAL 6 HOUR
""")

MEASUREMENT_QUALITY_SQL = """
WITH per_row AS (SELECT device_id, measured_at, raw_value, count(*) AS n FROM measurements GROUP BY ALL)
SELECT p.device_id, sum(n)::BIGINT AS rows, sum(n - 1)::BIGINT AS repeats,
       sum(CASE WHEN raw_value IS NULL THEN n ELSE 0 END)::BIGINT AS missing,
       sum(CASE WHEN isnan(raw_value) THEN n ELSE 0 END)::BIGINT AS nan,
       bool_or(d.device_id IS NOT NULL) AS registered
FROM per_row p LEFT JOIN devices d ON p.device_id = d.device_id GROUP BY 1
"""

REGISTRY_CDC_APPLY_SQL = """
WITH ch AS (SELECT DISTINCT * FROM registry_changes),
keyed AS (SELECT CASE WHEN op = 'd' THEN before.device_id ELSE after.device_id END AS device_id, op, ts_ms,
                 source.lsn AS lsn, after FROM ch),
last AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY lsn DESC) AS rk FROM keyed
         WHERE device_id IS NOT NULL)
SELECT device_id, after.sensor_type AS sensor_type, after.stream AS stream, after.unit AS unit,
       after.site_id AS site_id, after.label AS label, lsn AS last_lsn, ts_ms AS last_ts_ms
FROM last WHERE rk = 1 AND op <> 'd'
"""

REGISTRY_SCD2_HISTORY_SQL = """
WITH ch AS (SELECT DISTINCT * FROM registry_changes),
keyed AS (SELECT CASE WHEN op = 'd' THEN before.device_id ELSE after.device_id END AS device_id, op, ts_ms,
                 source.lsn AS lsn, after FROM ch),
nxt AS (SELECT *, lead(ts_ms) OVER (PARTITION BY device_id ORDER BY lsn) AS next_ts FROM keyed
        WHERE device_id IS NOT NULL)
SELECT device_id, make_timestamp(ts_ms * 1000) AS valid_from,
       CASE WHEN next_ts IS NOT NULL THEN make_timestamp(next_ts * 1000) END AS valid_to, lsn,
       after.sensor_type AS sensor_type, after.stream AS stream, after.unit AS unit, after.site_id AS site_id,
       after.label AS label, next_ts IS NULL AS is_current
FROM nxt WHERE op <> 'd'
"""

SITE_DEVICE_COUNTS_SQL = """
WITH current AS (""" + REGISTRY_CDC_APPLY_SQL + """)
SELECT c.site_id, c.sensor_type, s.site_code, s.city, count(*) AS devices
FROM current c LEFT JOIN sites s ON c.site_id = s.site_id GROUP BY 1, 2, 3, 4
"""

TOPIC_COMPACTED_VIEW_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") * FROM topic_records
           WHERE topic = 'plant.sensor-readings' AND key IS NOT NULL),
last AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY partition DESC, "offset" DESC) AS rk FROM r)
SELECT decode(key) AS key, partition, "offset", value, "timestamp" FROM last WHERE rk = 1 AND value IS NOT NULL
"""

TOPIC_PARTITION_HEALTH_SQL = """
WITH rows_ AS (SELECT topic, partition, count(*) AS rows FROM topic_records GROUP BY 1, 2),
d AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_records),
o AS (SELECT *, lag("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev_ts FROM d),
s AS (SELECT topic, partition, count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
             count(*) FILTER (WHERE "timestamp" < prev_ts) AS out_of_order,
             count(*) FILTER (WHERE value IS NULL) AS tombstones FROM o GROUP BY 1, 2)
SELECT s.topic, s.partition, r.rows, s.records, r.rows - s.records AS redelivered, s.min_offset, s.max_offset,
       s.max_offset - s.min_offset + 1 - s.records AS missing, s.out_of_order, s.tombstones
FROM s JOIN rows_ r USING (topic, partition)
"""

SOURCE_KAFKA_SQL = """
SELECT DISTINCT topic AS stream, CAST(partition AS VARCHAR) AS shard, lpad(CAST("offset" AS VARCHAR), 20, '0') AS seq,
       decode(key) AS partition_key, value AS payload, "timestamp" AS arrival_ts
FROM topic_records
"""

ROUTE_BY_DEVICE_SQL = """
SELECT m.device_id, m.measured_at, m.raw_value, d.sensor_type, d.stream
FROM measurements m JOIN devices d ON m.device_id = d.device_id
"""

STATEFUL_RUNNING_STATS_SQL = _with("""
SELECT stream, shard, seq, device_id, arrival_ts, value,
       count(*) OVER w AS running_count, avg(value::DOUBLE) OVER w AS running_mean
FROM positive WHERE device_id IS NOT NULL
WINDOW w AS (PARTITION BY device_id ORDER BY arrival_ts, stream, shard, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""")

CEP_SEQUENCE_SQL = _with("""
SELECT stream, shard, seq, device_id, arrival_ts AS start_ts, ts3 AS end_ts, value AS v1, v2, v3 FROM (
  SELECT *, lead(value, 1) OVER w AS v2, lead(value, 2) OVER w AS v3, lead(arrival_ts, 2) OVER w AS ts3
  FROM positive WHERE device_id IS NOT NULL
  WINDOW w AS (PARTITION BY device_id ORDER BY arrival_ts, stream, shard, seq))
WHERE v3 IS NOT NULL AND value < v2 AND v2 < v3 AND ts3 <= arrival_ts + INTERVAL 10 MINUTE
""")

READING_GAPS_SQL = _with("""
SELECT device_id, prev AS gap_start, arrival_ts AS gap_end, epoch_us(arrival_ts) / 1e6 - epoch_us(prev) / 1e6 AS gap_s
FROM (SELECT device_id, arrival_ts, lag(arrival_ts) OVER (PARTITION BY device_id ORDER BY arrival_ts) AS prev
      FROM (SELECT DISTINCT device_id, arrival_ts FROM readings WHERE device_id IS NOT NULL))
WHERE epoch_us(arrival_ts) - epoch_us(prev) > 600000000
""")

STUCK_SENSOR_RUNS_SQL = _with(""",
o AS (
  SELECT device_id, arrival_ts, value,
         CASE WHEN lag(value) OVER w IS NOT DISTINCT FROM value
                   OR (isnan(lag(value) OVER w) AND isnan(value)) THEN 0 ELSE 1 END AS brk
  FROM readings WHERE device_id IS NOT NULL
  WINDOW w AS (PARTITION BY device_id ORDER BY arrival_ts, stream, shard, seq)),
g AS (SELECT *, sum(brk) OVER (PARTITION BY device_id ORDER BY arrival_ts ROWS UNBOUNDED PRECEDING) AS run FROM o)
SELECT device_id, any_value(value) AS value, min(arrival_ts) AS run_start, max(arrival_ts) AS run_end, count(*) AS run_length
FROM g GROUP BY device_id, run HAVING count(*) >= 10
""")

WINDOW_SLIDING_SQL = _with(""",
t AS (SELECT * FROM timed WHERE sensor_type IS NOT NULL AND event_ts IS NOT NULL),
w AS (SELECT t.*, time_bucket(INTERVAL 15 MINUTE, event_ts) - INTERVAL 15 MINUTE * k AS window_start
      FROM t, range(4) r(k))
SELECT sensor_type, window_start, window_start + INTERVAL 1 HOUR AS window_end, avg(value::DOUBLE) AS avg_value,
       count(*) AS event_count
FROM w GROUP BY 1, 2
""")

WINDOW_SESSION_SQL = _with(""",
t AS (SELECT * FROM timed WHERE device_id IS NOT NULL AND event_ts IS NOT NULL),
o AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS brk
      FROM t WINDOW w AS (PARTITION BY device_id ORDER BY event_ts)),
g AS (SELECT *, sum(brk) OVER (PARTITION BY device_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT device_id, min(event_ts) AS session_start, max(event_ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS event_count, avg(value::DOUBLE) AS avg_value
FROM g GROUP BY device_id, sid
""")


DEVICE_CLOCK_DRIFT_SQL = _with(f"""
, offsets AS (
  SELECT device_id, arrival_ts::DATE AS day,
         epoch_us(CASE WHEN regexp_full_match("timestamp", '{INSTANT}') THEN try_cast("timestamp" AS TIMESTAMPTZ) END)
           - epoch_us(arrival_ts) AS off
  FROM readings WHERE device_id IS NOT NULL
),
daily AS (
  SELECT device_id, day, count(*) AS n, median(off) / 1e6 AS med FROM offsets WHERE off IS NOT NULL GROUP BY ALL
)
SELECT device_id, sum(n)::BIGINT AS readings, count(*) AS days, arg_min(med, day) AS first_offset_s,
       arg_max(med, day) AS last_offset_s,
       CASE WHEN count(*) > 1 THEN regr_slope(med, (day - DATE '2026-01-01')::DOUBLE) END AS drift_s_per_day
FROM daily GROUP BY device_id
""").replace("FROM sensor_feed", "FROM (FROM sensor_feed UNION ALL BY NAME FROM resharded_feed)")


# Reference SQL by job name.
REFERENCE_SQL = {
    "decode_readings": DECODE_READINGS_SQL,
    "union_streams": DECODE_READINGS_SQL,
    "quarantine_bad_records": QUARANTINE_BAD_RECORDS_SQL,
    "filter_positive": FILTER_POSITIVE_SQL,
    "minute_type_summary": MINUTE_TYPE_SUMMARY_SQL,
    "group_by_sensor_type": GROUP_BY_SENSOR_TYPE_SQL,
    "window_avg": WINDOW_AVG_SQL,
    "window_count": WINDOW_COUNT_SQL,
    "summary_stats": SUMMARY_STATS_SQL,
    "decode_error_profile": DECODE_ERROR_PROFILE_SQL,
    "redelivery_dedup": REDELIVERY_DEDUP_SQL,
    "device_clock_drift": DEVICE_CLOCK_DRIFT_SQL,
    "wrong_stream_readings": WRONG_STREAM_READINGS_SQL,
    "registry_mismatch": REGISTRY_MISMATCH_SQL,
    "unknown_device_readings": UNKNOWN_DEVICE_READINGS_SQL,
    "stream_key_skew": STREAM_KEY_SKEW_SQL,
    "shard_throughput": SHARD_THROUGHPUT_SQL,
    "latest_value_per_device": LATEST_VALUE_PER_DEVICE_SQL,
    "top_devices_daily": TOP_DEVICES_DAILY_SQL,
    "hourly_percentiles": HOURLY_PERCENTILES_SQL,
    "join_stream_table": JOIN_STREAM_TABLE_SQL,
    "hourly_site_rollup": HOURLY_SITE_ROLLUP_SQL,
    "daily_energy_per_site": DAILY_ENERGY_PER_SITE_SQL,
    "type_hour_of_day_profile": TYPE_HOUR_OF_DAY_PROFILE_SQL,
    "backlog_after_checkpoint": BACKLOG_AFTER_CHECKPOINT_SQL,
    "silent_devices": SILENT_DEVICES_SQL,
    "measurement_quality": MEASUREMENT_QUALITY_SQL,
    "registry_cdc_apply": REGISTRY_CDC_APPLY_SQL,
    "registry_scd2_history": REGISTRY_SCD2_HISTORY_SQL,
    "site_device_counts": SITE_DEVICE_COUNTS_SQL,
    "topic_compacted_view": TOPIC_COMPACTED_VIEW_SQL,
    "topic_partition_health": TOPIC_PARTITION_HEALTH_SQL,
    "source_kafka": SOURCE_KAFKA_SQL,
    "route_by_device": ROUTE_BY_DEVICE_SQL,
    "stateful_running_stats": STATEFUL_RUNNING_STATS_SQL,
    "cep_sequence": CEP_SEQUENCE_SQL,
    "reading_gaps": READING_GAPS_SQL,
    "stuck_sensor_runs": STUCK_SENSOR_RUNS_SQL,
    "window_sliding": WINDOW_SLIDING_SQL,
    "window_session": WINDOW_SESSION_SQL,
}

# The ids of the log rows are left out: their values are open.
SHARD_SPLIT_RESUME_SQL = _with("""
, resumed AS (
  SELECT d.* FROM decoded d LEFT JOIN shard_leases l USING (stream, shard)
  WHERE l.last_seq IS NULL OR d.seq > l.last_seq
)
SELECT stream, shard, seq, partition_key, device_id, "timestamp", sensor_type, value, unit,
       row_number() OVER (PARTITION BY stream, partition_key ORDER BY seq, shard) AS device_order
FROM resumed WHERE reason IS NULL AND value > 0 AND NOT isnan(value)
""").replace("FROM sensor_feed", "FROM resharded_feed")
