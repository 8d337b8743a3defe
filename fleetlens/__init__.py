"""fleetlens: analytics for a business that sells, deploys and services equipment.

The package is a set of plain functions from Spark DataFrames to Spark DataFrames:

* ``fleetlens.functions``  column expressions (cleaning, rounding, calendar arithmetic)
* ``fleetlens.operators``  analyses over whole tables (field data, fleet, sales, market,
  investment, data quality, consumables, forecasting)
* ``fleetlens.sources``    readers and writers (Parquet tables, workbooks, CSV)
* ``fleetlens.plans``      jobs that load a folder of tables and run an analysis end to end
* ``fleetlens.streaming``  Structured Streaming loads of arriving field workbooks
"""

__version__ = "0.1.0"
