"""starmart: a PySpark library that turns raw CRM and ERP extracts into a star-schema warehouse.

The package is layered the way a Spark job is written:

* ``functions``  - column expressions (parsing, decoding, repair rules); usable in batch and streaming.
* ``sources``    - reading the landed feed tables, routing files, landing CSV text, table sinks.
* ``operators``  - reusable DataFrame operators: keyed history (type 1 / type 2), quality rules,
                   size-checked joins, sketches, graph and similarity joins.
* ``plans``      - the warehouse jobs composed from the operators (silver, gold, reports, refresh).
* ``streaming``  - Structured Streaming versions of the incremental jobs.

``starmart.jobs`` exposes every job as ``job(spark, base_path) -> DataFrame``.
"""

__version__ = "0.1.0"
