"""Reports derived from the silver, gold and ml tables.

Each function takes the DataFrames of the tables it reads, so it works the same on
freshly computed models and on tables read back from a lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POLLUTANTS = ("co", "nh3", "no", "no2", "o3", "pm10", "pm2_5", "so2")


def collapse_conditions(conditions_parsed: DataFrame) -> DataFrame:
    """One row per reading key: the greatest condition name and, separately, description.

    ``max`` on strings compares UTF-8 bytes, i.e. Unicode code points; NULLs are ignored.
    A plain aggregate, so map-side partial aggregation absorbs repeated readings.
    """
    return conditions_parsed.groupBy("parent_id").agg(
        F.max("weather_name").alias("weather_name"),
        F.max("weather_description").alias("weather_description"),
    )


def condition_conflicts(conditions_parsed: DataFrame) -> DataFrame:
    """Reading keys whose collapsed name and description appear together in no condition row.

    With M the greatest name and D the greatest description of a key, take the greatest
    (name, description) pair: its name is M and its description the greatest among rows
    named M. A row holding both M and D exists exactly when that description is D. All
    three are plain maxima, so one partially aggregated ``groupBy`` answers it and a
    key with many copies is reduced before the shuffle.
    """
    agg = conditions_parsed.groupBy("parent_id").agg(
        F.max("weather_name").alias("weather_name"),
        F.max("weather_description").alias("weather_description"),
        F.max(F.struct("weather_name", "weather_description")).alias("top"),
    )
    return agg.where(~F.col("top.weather_description").eqNullSafe(F.col("weather_description"))).select(
        "parent_id", "weather_name", "weather_description"
    )


def weather_with_pollution(weather_rich: DataFrame, air_pollution_parsed: DataFrame) -> DataFrame:
    """Readings left-joined to pollution records of the same place and second."""
    air = air_pollution_parsed.select("air_pollution_id", *POLLUTANTS, "air_quality_index")
    return weather_rich.join(air, weather_rich.weather_id == air.air_pollution_id, "left").select(
        "weather_id", "location", "recorded_at", "avg_temperature", "rain", *POLLUTANTS, "air_quality_index"
    )


def next_day_rain(daily_report: DataFrame) -> DataFrame:
    """Each place-day beside the place's next reported day: its rain, peak rain and the gap.

    The window is partitioned by place, one row per reported day, so a partition holds
    at most one row per calendar day whatever the data volume.
    """
    w = Window.partitionBy("location").orderBy("recorded_day")
    nxt = F.lead("recorded_day").over(w)
    return daily_report.select(
        "location",
        "recorded_day",
        "rain",
        "max_rain",
        nxt.alias("next_day"),
        F.datediff(nxt, F.col("recorded_day")).cast("int").alias("days_to_next"),
        F.lead("rain").over(w).alias("next_day_rain"),
        F.lead("max_rain").over(w).alias("next_day_max_rain"),
    )


def rain_label_balance(rain_prediction: DataFrame, next_rain: DataFrame) -> DataFrame:
    """Rows per label, with how many are a place's last row or precede a calendar gap."""
    joined = rain_prediction.select("location", "recorded_day", "rain_prediction").join(
        next_rain.select("location", "recorded_day", "next_day", "days_to_next"), ["location", "recorded_day"]
    )
    return joined.groupBy("rain_prediction").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("next_day").isNull()).alias("last_rows"),
        F.count_if(F.col("days_to_next") > 1).alias("gap_rows"),
    )


def pollution_without_weather(weather_parsed: DataFrame, air_pollution_parsed: DataFrame) -> DataFrame:
    """Per place and UTC day, pollution records no reading shares a key with (the report drops them)."""
    keys = weather_parsed.select(F.col("weather_id").alias("air_pollution_id")).distinct().withColumn(
        "has_reading", F.lit(True)
    )
    air = air_pollution_parsed.select("air_pollution_id", "location", F.to_date("recorded_at").alias("day"))
    return (
        air.join(keys, "air_pollution_id", "left")
        .groupBy("location", "day")
        .agg(
            F.count_if(F.col("has_reading").isNull()).alias("orphans"),
            F.count(F.lit(1)).alias("records"),
        )
        .where(F.col("orphans") > 0)
    )
