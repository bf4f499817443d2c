"""Stage raw files of which some are damaged: whole ones reach bronze, damaged ones are set aside and named."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from aerolith.plans import bronze
from aerolith.plans.lake import Lake
from aerolith.sources.api import variant_kind
from aerolith.sources.raw import AIR_POLLUTION, WEATHER

SET_ASIDE = "damaged_files"


def stage_files(files: DataFrame, schemas: dict[str, StructType], lake: Lake, run_id: str, run_time: datetime) -> DataFrame:
    """Write the bronze tables from the whole files among ``files`` (endpoint, path, text).

    A file is whole if its text is one complete JSON array; ``schemas`` has the fields of an endpoint's records, without ``path``.
    All others go unchanged to the bronze table ``damaged_files``, and none of their records are used, even where some could be read.
    Returns a row per file: endpoint, path, damaged, and how many of its records the bronze table holds. A file without
    text counts as damaged.
    """
    # Spark stops reading after a first complete value; within brackets of both kinds, anything behind it is an error
    value = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"file":'), "text", F.lit("}"))), "$.file", "variant")
    alone = F.try_parse_json(F.concat(F.lit("["), "text", F.lit("]"))).isNotNull()
    whole = F.coalesce((variant_kind(value) == "ARRAY") & alone, F.lit(False))
    files = files.select("endpoint", "path", "text", (~whole).alias("damaged")).checkpoint()   # judged once
    aside = lake.write(files.where("damaged").select("endpoint", "path", "text"), "bronze", SET_ASIDE)

    found = aside.select("endpoint", "path", F.lit(True).alias("damaged"), F.lit(0).cast("bigint").alias("records"))
    for endpoint, stage in ((WEATHER, bronze.stage_weather), (AIR_POLLUTION, bronze.stage_air_pollution)):
        mine = files.where((F.col("endpoint") == endpoint) & ~F.col("damaged"))
        records = (mine.select("path", F.explode(F.from_json("text", ArrayType(schemas[endpoint]), {"mode": "FAILFAST"})).alias("record"))
                   .select("path", "record.*"))
        staged = bronze.write_bronze(lake, stage(records, run_id, run_time))[endpoint]
        counts = staged.groupBy(F.col("path").alias("of")).agg(F.count("*").alias("n"))
        found = found.unionByName(mine.join(counts, F.col("path") == F.col("of"), "left").select(
            "endpoint", "path", "damaged", F.coalesce("n", F.lit(0)).cast("bigint").alias("records")))
    return found
