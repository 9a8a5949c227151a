"""voltaic: distributed analytics for a vehicle-registration open-data registry.

The package loads positional JSON feed pages into a typed vehicle table, sets
malformed rows aside with a reason, keeps dated snapshots, and computes the
tables behind an exploratory report (counts, shares, histograms, box
statistics, kernel densities, correlations, hierarchical totals and column
profiles).  Every operator is a DataFrame-to-DataFrame function on Spark, so
no step needs the whole table on one machine.

Sub-packages:

* ``sources``   - readers for stored tables and landed feed documents.
* ``sinks``     - writers: table overwrite, dated snapshots, load metrics.
* ``functions`` - column expressions shared by operators (cell parsing, ids).
* ``operators`` - the statistical and relational operators.
* ``plans``     - whole jobs (ingest, process, report, refresh) and the
  named queries that run them against a folder of tables.
* ``streaming`` - Structured Streaming jobs over landed feed documents.

``python -m voltaic <command>`` runs the scheduled jobs (ingest, process,
report, refresh, upsert, history) from the command line.
"""

__version__ = "0.1.0"
