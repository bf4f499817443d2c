"""Bronze staging, the SQL model chain and its models, layer storage and the end-to-end pipeline.

- ``bronze``    raw nested records to stamped all-text tables
- ``chain``     run SQL model files in order, each stored and registered under its name
- ``models/``   the silver, gold and ml models (Spark SQL) and example user models
- ``pipeline``  refresh every layer, dry runs, and the run from API responses onwards
- ``reports``   reports over model tables (conditions, pairs, next-day rain, label balance)
- ``catalog``   expose the Parquet tables of a layer under their stems
- ``lake``      ``<root>/<layer>/<table>.parquet`` storage
- ``duckdb/``   DuckDB statements restating what the model jobs return, used by the tests
"""
