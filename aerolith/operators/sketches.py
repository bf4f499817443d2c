"""Approximate aggregates with mergeable sketches.

- distinct places per endpoint and day: HyperLogLog sketches (``hll_sketch_agg``); in
  their exact small-cardinality mode they give exact counts for small groups, and the
  relative error at ``lg_config_k=14`` is below 1%;
- pollutant quantiles per place: ``percentile_approx`` (Greenwald-Khanna summaries),
  whose answer is always one of the values with a rank error of at most n/accuracy.

Both aggregate partially on the map side, so a skewed group costs one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.functions import file_stem, utc_day
from aerolith.sources.raw import history

QUANTILES = (0.5, 0.9, 0.99)


def distinct_places_per_day(weather: DataFrame, air: DataFrame, lg_config_k: int = 14) -> DataFrame:
    h = history(weather, air).select("endpoint", utc_day("dt").alias("day"), "location")
    return h.groupBy("endpoint", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("location", lg_config_k)).alias("places")
    )


def pollutant_quantiles(air: DataFrame, columns=("pm2_5", "no2"), accuracy: int = 10000) -> DataFrame:
    rows = air.select(file_stem("path").alias("location"),
                      *[F.col(f"components.{c}").cast("double").alias(c) for c in columns])
    probs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = rows.groupBy("location").agg(*[F.percentile_approx(c, probs, accuracy).alias(c) for c in columns])
    out = [F.col("location")]
    for c in columns:
        for i, q in enumerate(QUANTILES):
            out.append(F.col(c)[i].alias(f"{c}_p{round(q * 100)}"))
    return agg.select(*out)
