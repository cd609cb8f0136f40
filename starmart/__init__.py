"""starmart: star-schema modelling and sales KPIs as Spark DataFrame jobs.

The package turns one wide sales sheet into a de-duplicated fact table and
dimension tables, stores them as Parquet, joins them back on demand and
computes sales KPIs over the joined table.  Every step is a lazy DataFrame
transformation, so Catalyst prunes columns, pushes filters into the Parquet
scans and chooses join strategies from table sizes.

Sub-packages:

* ``functions`` - column-level helpers (header names, dates, months, money).
* ``operators`` - table operators (star split and join, KPIs, change feed,
  sketches, sampling, identity resolution, learning).
* ``sources``   - readers and writers (input tables, the star store,
  workbook ingest, file-system helpers).
* ``plans``     - end-to-end jobs that take ``(spark, folder)`` and return a
  DataFrame.
* ``streaming`` - Structured Streaming jobs over the change feed.
"""

__version__ = "0.1.0"
