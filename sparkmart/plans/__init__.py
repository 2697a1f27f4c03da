"""End-to-end jobs built from the sources, operators and functions.

* ``market``        market-potential ETL, the district datamart and POI versions
* ``density``       retail POI density per district
* ``cleaning``      Australian cleaning ETL (accidents, properties, population)
* ``profiles``      summaries of the cleaned accident and listing tables
* ``district_copy`` district copy without geometry, with a row-count report
* ``bronze``        stamped copies into the bronze layer, with a command line
* ``adhoc``         SQL text over registered tables, schema inspection, CSV round trips
* ``intervals``     schedule interval totals, missed intervals, date-partitioned backfills
* ``runlog``        readiness, deadlines, latest runs, long form, alerts, JSON conf
* ``manifest``      running independent per-table chains side by side

The ``*_sql`` modules state the expected results of the jobs as DuckDB SQL for tests.
"""
