"""Document extraction and statistics on Apache Spark.

The package turns files into document records (text plus a multi-valued
metadata map), moves those records through a message topic, and reports
statistics over them, in batch or with Structured Streaming:

* ``functions``  column expressions (tokens, years, metadata lookups, rendering)
* ``sources``    file scans, topic reads and consumer-offset tables
* ``operators``  DataFrame-to-DataFrame transforms: validation, extraction,
                 statistics, word counts, sketches, offset arithmetic
* ``sinks``      text dump, topic publishing, partitioned tables, the archive
* ``streaming``  checkpointed streaming jobs built from the same operators
* ``plans``      composed jobs and the named queries over a folder of tables
"""

__version__ = "0.1.0"
