"""The history API as a Spark data source, for batch reads and as a stream of whole days.

Register it once in a session, then read pages by its name::

    spark.dataSource.register(history_source(transport, places))
    spark.read.format("history_api").options(start="2025-12-01", end="2025-12-07").load()
    spark.readStream.format("history_api").option("start", "2025-12-01").load()

Rows are attempts of requests as :mod:`aerolith.operators.fetch` returns them, so the jobs for recorded pages apply to them.
A batch read covers the days from ``start`` to ``end``. A stream begins at ``start`` and takes up each day once it is over, up to
``end`` if given. Its offset is the next day to fetch: with a checkpoint, a stopped stream goes on where it was.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone

import pandas as pd
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from aerolith.operators.fetch import PAGE_SCHEMA, _fetch_partition

EPOCH = date(1970, 1, 1)
DAY_SECONDS = 86_400
DAY_IDS = 1 << 46       # request ids set aside for each day


@dataclass
class PlaceDays(InputPartition):
    """Some places' requests for one endpoint and UTC day (counted from 1970)."""

    endpoint: str
    day: int
    places: list[tuple[float, float]]


def history_source(transport, places: Sequence[tuple[float, float]], endpoints: Sequence[str] = ("weather", "air_pollution"),
                   name: str = "history_api", places_per_task: int = 200, max_attempts: int = 3, backoff: float = 1.0) -> type[DataSource]:
    """A data source that asks ``transport`` for the days of ``places`` (latitude and longitude).

    ``places`` is held by the driver and sent to tasks in parts of ``places_per_task``. A task that is lost is run
    again, which repeats its requests.
    """
    places = [(float(lat), float(lon)) for lat, lon in places]

    def planned(first: int, after: int) -> list[PlaceDays]:
        return [PlaceDays(endpoint, day, places[at:at + places_per_task]) for day in range(first, after)
                for endpoint in endpoints for at in range(0, len(places), places_per_task)]

    def fetched(part: PlaceDays) -> Iterator[tuple]:
        start = part.day * DAY_SECONDS
        requests = pd.DataFrame([(part.endpoint, lat, lon, start, start + DAY_SECONDS - 1) for lat, lon in part.places],
                                columns=["endpoint", "lat", "lon", "req_start", "req_end"])
        for at in range(len(requests)):     # one place's pages at a time in memory
            for pages in _fetch_partition(transport, max_attempts, backoff)(iter([requests[at:at + 1]])):
                for request_id, *rest in pages.itertuples(index=False, name=None):
                    yield part.day * DAY_IDS + (at << 16) + request_id, *rest

    def day_of(text: str) -> int:
        return (date.fromisoformat(text) - EPOCH).days

    class Batch(DataSourceReader):
        def __init__(self, options):
            self.first, self.after = day_of(options["start"]), day_of(options["end"]) + 1

        def partitions(self):
            return planned(self.first, self.after)

        def read(self, partition):
            return fetched(partition)

    class Stream(DataSourceStreamReader):
        def __init__(self, options):
            self.first, self.end = day_of(options["start"]), options.get("end")

        def initialOffset(self):
            return {"next_day": self.first}

        def latestOffset(self):
            today = (datetime.now(timezone.utc).date() - EPOCH).days
            after = min(today, day_of(self.end) + 1) if self.end else today
            return {"next_day": max(after, self.first)}

        def partitions(self, start, end):
            return planned(start["next_day"], end["next_day"])

        def read(self, partition):
            return fetched(partition)

        def commit(self, end):
            pass

    class History(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return PAGE_SCHEMA

        def reader(self, schema):
            return Batch(self.options)

        def streamReader(self, schema):
            return Stream(self.options)

    return History
