"""hearth: lakehouse ETL and data-quality jobs for housing-management data, on Spark.

Layers:
  sources    readers for landing folders, delimited/JSON files, warehouses and paged web APIs
  sinks      writers: schema-merging overwrite, partition replacement, staging, run logs
  functions  column expressions (parsing, status rules, row fingerprints)
  operators  DataFrame -> DataFrame transforms (cleansing, dedup, joins, quality, SCD-2, ...)
  plans      the end-to-end jobs: Silver loads, Gold builds, reports, reconciliation, refreshes
  streaming  Structured Streaming versions of the landing-file loads
"""

__version__ = "0.1.0"
