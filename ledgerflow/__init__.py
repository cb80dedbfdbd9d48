"""ledgerflow: bank accounts and transactions on Spark.

The package ingests a paginated bank-aggregator feed, lands it into raw
tables, cleanses those into typed tables and answers listings, reports,
analytics and ad-hoc SQL over them, all as DataFrame plans:

* ``sources``    reading tables and feed responses, parsing pages, fetching
* ``functions``  column expressions shared by many jobs (parsing, money)
* ``operators``  DataFrame -> DataFrame transformations (cleanse, search,
                 reports, account joins, history windows, data quality)
* ``sinks``      CSV / JSON / workbook exports
* ``plans``      multi-step jobs that write tables (landing, refresh, upsert,
                 ad-hoc SQL)
* ``streaming``  incremental versions of the ingestion over a page stream
* ``jobs``       one function per named job, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
