"""sensorflow: sensor-telemetry processing on Spark DataFrames and Structured Streaming.

The library turns raw stream records (JSON payloads from sharded sensor streams and
message-bus topics) into typed readings, filters them, summarises them in windows,
and writes append-only logs and latest-value tables that stay correct across
restarts. Every operator is a ``DataFrame -> DataFrame`` function, so the same code
runs on stored tables and on live streams.

Sub-packages:

* ``functions``  column expressions: strict JSON codec, time parsing and formatting
* ``sources``    table, file, sharded-stream and message-bus readers
* ``operators``  record, window, join, stateful, change-data and analytics operators
* ``sinks``      log, latest-value, file, bus, search-index and delivery-batch writers
* ``streaming``  streaming jobs: live windows, the fan-out job, restartable ingest
* ``plans``      named end-to-end jobs over a folder of input tables
"""

__version__ = "0.1.0"
