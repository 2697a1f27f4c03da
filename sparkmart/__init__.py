"""sparkmart: ETL, cleaning and district-datamart jobs written as Spark DataFrame plans.

The package is a set of plain functions from DataFrame to DataFrame (and Column to
Column), grouped by role:

* ``sparkmart.sources``   reading and writing tables: Parquet, CSV, JDBC, the catalog, SQL text
* ``sparkmart.operators`` relational steps: projections, filters, aggregates, joins, sorts
* ``sparkmart.functions`` scalar column functions: lenient number parsing, JSON, time
* ``sparkmart.plans``     end-to-end jobs: market ETL and datamart, cleaning ETL, bronze
                          ingest, run-log analytics and interval backfills
* ``sparkmart.streaming`` the incremental forms of those jobs on Structured Streaming
"""

__version__ = "0.1.0"
