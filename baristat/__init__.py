"""Retail point-of-sale analytics on Spark.

The package turns a table of product transaction records (one row per product
line rung up at a register) into the analyses a coffee-shop chain asks for:
revenue, unit and record KPIs at any grain, top products per store, revenue
against frequency ranks, month-over-month change, weekday and hourly demand and
holiday activity against a same-weekday baseline.

Every analysis is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark's built-in functions, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans partial (map-side) aggregation before every shuffle.

Layout:

* ``functions`` - column expressions: measures, exact rounding, calendar parts.
* ``operators`` - general relational building blocks (summaries, ranks,
  period change, baselines, profiling, approximations, demand model).
* ``sources`` - readers for the transaction table, the holiday calendar and raw
  register exports, and the validating export loader.
* ``plans`` - the named analyses, report pages and batch jobs; ``plans.jobs``
  holds one ``(spark, data_dir)`` entry point per analysis.
* ``streaming`` - Structured Streaming jobs that keep summaries current.
"""

__version__ = "0.1.0"
