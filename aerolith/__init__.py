"""aerolith: weather and air-quality time-series pipelines on Spark.

The package turns hourly readings, received from history HTTP APIs, into linked
Parquet layers (raw, bronze, silver, gold, ml) and reports over them, using
Spark's DataFrame, SQL and Structured Streaming APIs only.

Sub-packages:

- ``functions``  scalar column expressions (times, keys, paths, slugs)
- ``sources``    readers for raw history, API responses, place lists and cost exports
- ``operators``  normalisation, quality, ingestion, cost, sketch and model jobs
- ``plans``      the bronze staging job and the SQL model chain (silver, gold, ml)
- ``streaming``  incremental versions of staging, de-duplication and reporting
"""

__version__ = "0.1.0"
