"""scorebook: ball-by-ball cricket match data on Apache Spark.

The package loads archives of nested JSON match documents into four Parquet
tables (a load ledger, matches, deliveries and players) and builds team and
player reports from them, all as DataFrame plans that Catalyst optimises and
executors run in parallel.

Subpackages:

* ``functions`` - column expressions (match year, win share, strike rate, ...).
* ``sources``   - table schemas, readers for stored tables and archives, the
  document parser and validator, and the committed-load warehouse.
* ``operators`` - reusable DataFrame-to-DataFrame steps: team records,
  batting and bowling figures, rankings, data-quality checks and document
  unnesting.
* ``plans``     - end-to-end jobs: the archive load, revisions, layout
  rewrites and one job per report that reads a folder of tables.
* ``streaming`` - Structured Streaming versions of the load and reports.
"""

__version__ = "0.1.0"
