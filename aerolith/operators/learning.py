"""Models trained on the daily report: place climate clusters and a next-day rain classifier.

Both use Spark MLlib, so training is distributed over the executors. The only values
brought to the driver are model parameters: ``k`` cluster centres of five numbers, and
the fitted classifier.
"""

from __future__ import annotations

import json
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CLIMATE_FEATURES = ("avg_temperature", "humidity", "pressure", "wind_speed", "rain")
RAIN_FEATURES = (
    "clouds", "temperature_feels_like", "avg_temperature", "max_temperature", "min_temperature", "humidity",
    "pressure", "degrees", "wind_gusts", "wind_speed", "rain", "max_rain",
)
DRY = "dry"
MIN_LEAF = 5


# --- climate clusters ---------------------------------------------------------------------

def climate_features(daily_report: DataFrame) -> DataFrame:
    """Per place: means of the climate measures (no rain counts as 0), standardised across places.

    Standardising needs the mean and deviation over places: one global aggregate whose
    ten numbers come back to the driver and are applied as literals.
    """
    means = daily_report.groupBy("location").agg(*[
        F.avg(F.coalesce(F.col(c), F.lit(0.0)) if c == "rain" else F.col(c)).alias(c) for c in CLIMATE_FEATURES
    ]).cache()
    stats = means.agg(*[F.avg(c).alias(f"{c}_mean") for c in CLIMATE_FEATURES],
                      *[F.stddev_pop(c).alias(f"{c}_sd") for c in CLIMATE_FEATURES]).first()
    scaled = []
    for c in CLIMATE_FEATURES:
        mean, sd = stats[f"{c}_mean"], stats[f"{c}_sd"]
        if mean is None or sd is None or sd <= 1e-12:
            scaled.append(F.lit(0.0))
        else:
            scaled.append(F.coalesce((F.col(c) - F.lit(mean)) / F.lit(sd), F.lit(0.0)))
    return means.select("location", F.array(*scaled).alias("x"))


def _sq_dist(x: Column, centre: list[float]) -> Column:
    return sum(((x[i] - F.lit(float(v))) ** 2 for i, v in enumerate(centre)), F.lit(0.0))


def _assign(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    dists = F.array(*[_sq_dist(F.col("x"), c) for c in centres])
    nearest = F.array_position(dists, F.array_min(dists)) - 1
    return points.withColumn("cluster", nearest.cast("int"))


def _means(assigned: DataFrame, dims: int) -> dict[int, list[float]]:
    rows = assigned.groupBy("cluster").agg(*[F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(dims)]).collect()
    return {r["cluster"]: [r[f"m{i}"] for i in range(dims)] for r in rows}


def _refilled(points: DataFrame, means: dict[int, list[float]], k: int) -> list[list[float]]:
    """``k`` centres: the means, and for each empty cluster one of the places farthest from all of them."""
    empty = [i for i in range(k) if i not in means]
    if empty:
        nearest = F.array_min(F.array(*[_sq_dist(F.col("x"), c) for c in means.values()]))
        far = points.select("x").distinct().orderBy(nearest.desc(), "x").limit(len(empty)).collect()
        means = means | {i: list(row["x"]) for i, row in zip(empty, far)}
    return [means[i] for i in range(k)]


def climate_clusters(daily_report: DataFrame, k: int = 4, seed: int = 7, max_rounds: int = 100) -> DataFrame:
    """Places grouped into ``k`` climate types as a converged k-means partition.

    MLlib's k-means (k-means|| start, Lloyd iterations) gives the initial partition; then
    Lloyd steps are repeated on the final assignment until no place moves, so every
    centre is the mean of its members and every place sits at its nearest centre.
    Each step is one distributed aggregate of ``k`` rows. A cluster that loses all its places starts
    anew at the place farthest from its centre, so labels are 0..m-1 with m = min(k, distinct
    feature vectors). Raises if places still move after ``max_rounds`` steps.
    """
    points = climate_features(daily_report).cache()
    dims = len(CLIMATE_FEATURES)
    distinct = points.select("x").distinct().count()
    k_eff = max(1, min(k, distinct))
    vec = points.select("location", "x", array_to_vector(F.col("x")).alias("features"))
    model = KMeans(k=k_eff, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = _assign(points, centres)
    for _ in range(max_rounds):
        means = _means(assigned, dims)
        new_centres = _refilled(points, means, k_eff)
        reassigned = _assign(points, new_centres).cache()
        moved = (
            reassigned.alias("n").join(assigned.alias("o"), "location")
            .where(F.col("n.cluster") != F.col("o.cluster"))
            .count()
        )
        assigned, centres = reassigned, new_centres
        if moved == 0:
            break
    else:
        raise RuntimeError(f"places still change clusters after {max_rounds} steps")
    dist = F.sqrt(F.element_at(F.array(*[_sq_dist(F.col("x"), c) for c in centres]), F.col("cluster") + 1))
    out = assigned.select("location", "cluster", dist.alias("distance"))
    points.unpersist()
    return out


# --- next-day rain classifier -------------------------------------------------------------

def _features(df: DataFrame) -> DataFrame:
    return df.select("location", "recorded_day", "rain_prediction",
                     *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in RAIN_FEATURES])


def split_rain_rows(rain_prediction: DataFrame, cutoff: date = date(2025, 12, 1)) -> tuple[DataFrame, DataFrame]:
    """Training rows (before ``cutoff``) and held-out rows (from ``cutoff``, last rows excluded)."""
    w = Window.partitionBy("location").orderBy("recorded_day")
    marked = rain_prediction.withColumn("has_next", F.lead("recorded_day").over(w).isNotNull())
    train = marked.where(F.col("recorded_day") < F.lit(cutoff)).drop("has_next")
    held = marked.where((F.col("recorded_day") >= F.lit(cutoff)) & F.col("has_next")).drop("has_next")
    return train, held


def fit_rain_classifier(train: DataFrame, seed: int = 11) -> PipelineModel:
    """A random forest over the twelve daily measures, in which dry days and rainy days weigh the same.

    Half of the weight goes to dry days, the other half in equal parts to the classes of rain. So a
    probability of one half parts dry from wet, however rare rain is. Leaves of at least MIN_LEAF days keep the
    trees simple where rows are few.
    """
    rows = _features(train).where(F.col("rain_prediction").isNotNull())
    counts = rows.groupBy("rain_prediction").count()
    total, wet = counts.agg(F.sum("count"), F.count_if(F.col("rain_prediction") != DRY)).first()
    share = F.when(F.col("rain_prediction") == DRY, 0.5).otherwise(0.5 / max(wet, 1))
    weights = counts.select("rain_prediction", (share * float(total) / F.col("count")).alias("w"))
    weighted = rows.join(F.broadcast(weights), "rain_prediction")  # at most four classes
    indexer = StringIndexer(inputCol="rain_prediction", outputCol="label", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=list(RAIN_FEATURES), outputCol="features")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", weightCol="w", numTrees=30,
                                    maxDepth=6, minInstancesPerNode=MIN_LEAF, seed=seed)
    return Pipeline(stages=[indexer, assembler, forest]).fit(weighted)


def score_rain(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """First wet or dry, whichever is likelier, then the likeliest class of rain."""
    scored = model.stages[2].transform(model.stages[1].transform(_features(rows)))
    chances = vector_to_array("probability")
    classes = {label: chances[i] for i, label in enumerate(model.stages[0].labels)}
    dry = classes.pop(DRY, F.lit(0.0))
    rain = F.array_max(F.array(*[F.struct(chance, F.lit(label).alias("label")) for label, chance in classes.items()]))
    predicted = F.when(dry >= 0.5, DRY).otherwise(rain["label"]) if classes else F.lit(DRY)
    return scored.select("location", "recorded_day", predicted.alias("predicted"))


def save_rain_model(spark: SparkSession, model: PipelineModel, path: str, cutoff: date) -> None:
    """Store the fitted pipeline with its training period beside it."""
    model.write().overwrite().save(f"{path}/model")
    meta = json.dumps({"trained_before": cutoff.isoformat(), "features": list(RAIN_FEATURES)})
    spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/training")
