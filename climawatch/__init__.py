"""Threshold alerting on building-sensor readings, built on Spark.

Readings arrive as message-log records (key and value bytes plus topic,
partition, offset and broker time). The library decodes their JSON payloads,
averages temperature and humidity per sensor over sliding event-time windows,
matches the averages against a table of range rules and encodes the alerts as
keyed JSON records. Every step is a DataFrame function, so the same code runs
on a landed table in batch and on a live stream.

Subpackages:

* ``functions``  column expressions (payload parsing, event time, encoding)
* ``operators``  DataFrame -> DataFrame building blocks
* ``sources``    readers for landed tables, record streams and rule files
* ``plans``      named batch jobs over a folder of tables
* ``streaming``  Structured Streaming jobs, sinks and triggers
"""

__all__ = ["settings"]
