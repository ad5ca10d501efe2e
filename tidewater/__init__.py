"""tidewater: load streams of schemaless JSON messages into tables whose schema grows.

The library is a set of DataFrame-in, DataFrame-out functions on Spark:

* ``sources``   read landed broker messages, archive lines and table field lists
  with declared schemas, as batches or streams.
* ``functions`` column expressions: strict JSON decoding into VARIANT, JSON kinds,
  timestamp layouts, windows and time formats.
* ``operators`` the data work: unnesting change arrays, keeping the latest record
  per key and window, watermark lateness, schema profiling, inference, merging and
  conformance checks.
* ``sinks``     archive, table, quarantine and dead-letter writers that are safe to
  replay.
* ``streaming`` the Structured Streaming jobs built from the operators.
* ``plans``     named queries over a folder of tables, one function per query.
"""

from tidewater.session import prepare

__all__ = ["prepare"]
