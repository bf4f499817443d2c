"""DuckDB statements that restate what a job returns, used to test the jobs.

Each ``duckdb/<job name>.sql`` file beside the code of a job is a plain SQL statement over
the input tables registered as views under their names (``weather_hourly``,
``air_hourly``, ``api_pages``, ``place_list``, ``geo_hits``, ``cost_export``), written
independently of the Spark implementation.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).parent
FOLDERS = ("plans/duckdb", "operators/duckdb", "sources/duckdb")


def statements() -> dict[str, str]:
    out: dict[str, str] = {}
    for folder in FOLDERS:
        for path in sorted((PACKAGE / folder).glob("*.sql")):
            out[path.stem] = path.read_text(encoding="utf-8")
    return out
