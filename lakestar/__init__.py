"""lakestar: a Spark-native toolkit for building dimensional warehouses from raw file feeds.

Layers:

* ``sources``   -- readers for landed bronze tables and for CSV landing folders.
* ``functions`` -- column expressions: strict casts, hashed keys, calendar parts, distances.
* ``operators`` -- reusable DataFrame operators: row rules, per-key survivors, lookups,
  type-2 history, data tests and bounded-memory sketches.
* ``streaming`` -- incremental file ingest and table-to-table streams with checkpoints.
* ``plans``     -- the marketplace-orders warehouse composed from the above: silver tables,
  the gold star schema, customer history, quality reports and analytic marts.
"""

__version__ = "0.1.0"
