"""Retail order analytics on Spark.

The library turns three raw inputs -- a customer sheet, a product catalog and
order lines delivered as landing files -- into typed tables, an enriched order
table, customer and product metrics, a profit mart, a set of SQL-style reports
and data-quality reports.  Every operator is a function from DataFrames to a
DataFrame; nothing is collected to the driver.

Packages:

* ``orderlens.functions``  shared Column expressions: exact rounding, ratios,
  classification rules and a distributed global ranking helper.
* ``orderlens.sources``    declared schemas, file readers (CSV, JSON arrays,
  spreadsheet workbooks) and the typed raw tables.
* ``orderlens.operators``  enrichment, metrics, profit mart, reports, trends,
  approximate reports and data-quality checks.
* ``orderlens.plans``      batch jobs that read a data folder and run one
  report, plus incremental ingest, upserts and the nightly rebuild.
* ``orderlens.streaming``  Structured Streaming versions of two reports.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
