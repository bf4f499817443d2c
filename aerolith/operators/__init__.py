"""Distributed jobs over raw history, API responses, places and costs.

- ``normalize``    nested records to linked text tables (schema walk, explode per array)
- ``json_tables``  the same for drifting JSON text, in one pass
- ``quality``      repeats, latest copies, completeness, gaps, lateness, runs, quarantine
- ``ingest``       request plans, resume windows, latest records, raw writes, page coverage
- ``fetch``        calling a history API from executors with retries and continuation
- ``costs``        cost projection, periods and reports
- ``sketches``     HyperLogLog distinct counts and approximate quantiles
- ``learning``     MLlib climate clusters and the next-day rain classifier
- ``duckdb/``      DuckDB statements restating what these jobs return, used by the tests
"""
