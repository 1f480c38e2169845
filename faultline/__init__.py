"""faultline: equipment sensor failure analytics on Spark.

The package loads an equipment master export, a sensor-to-equipment map and
raw failure log lines through bronze, silver and gold layers, keeps equipment
history as a type-2 slowly changing dimension, and builds a daily failure mart
with reports by level, equipment, group and sensor.

Subpackages:

* ``functions``  column expressions: log parsing, surrogate keys, rounding.
* ``sources``    readers for raw files and tables, sinks, the layer catalog.
* ``operators``  DataFrame-to-DataFrame jobs: SCD2, mart, reports, checks.
* ``plans``      the layer loads and the named jobs over a folder of tables.
* ``streaming``  Structured Streaming versions of the log and dimension loads.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
