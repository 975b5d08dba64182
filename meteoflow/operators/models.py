"""Learned views of the stored observations, trained with Spark.

All three train on distributed frames: the temperature forecast from grouped
aggregates, the rain classifier and the climate groups with ``pyspark.ml``.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.timefmt import MICROS_PER_DAY, local_hour
from meteoflow.functions.weather import RAIN_GROUPS
from meteoflow.operators.backfill import as_of_column
from meteoflow.workspace import ensure_checkpoint_dir, stored

# Observations before this instant train, later ones are scored:
# 2026-03-24 00:00 local time (UTC+7).
DEFAULT_CUTOFF = dt.datetime(2026, 3, 23, 17, 0, tzinfo=dt.timezone.utc)

RAIN_FEATURES = ["temp", "feels_like", "pressure", "humidity", "clouds", "visibility", "wind_speed", "wind_deg"]


def _split(obs: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    c = as_of_column(cutoff)
    return obs.filter(F.col("timestamp") < c), obs.filter(F.col("timestamp") >= c)


def temp_forecast(obs: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF, min_train: int = 50,
                  recent_days: int = 7) -> DataFrame:
    """Predicted temperature for every observation at or after ``cutoff``.

    The model is each district's mean temperature per local hour of day over
    the training period, shifted by the district's mean deviation from that
    profile over the last ``recent_days`` before the cutoff, which carries the
    seasonal trend.  Only districts with ``min_train`` training observations
    are scored; predictions use no measured value at or after the cutoff.

    Training groups the rows once, into sums per district and hour. The model is
    a small table of one row per district, joined once to the rows to score.
    """
    rows = obs.select("district", "timestamp", F.col("temp").cast("double").alias("t"),
                      local_hour(F.col("timestamp")).alias("hour"))
    train, test = _split(rows, cutoff)
    recent_start = F.timestamp_micros(F.unix_micros(as_of_column(cutoff)) - F.lit(recent_days * MICROS_PER_DAY))
    recent = F.when(F.col("timestamp") >= recent_start, F.col("t"))
    hourly = (train.groupBy("district", "hour")
              .agg(F.count(F.lit(1)).alias("rows"), F.count("t").alias("n"), F.sum("t").alias("total"),
                   F.count(recent).alias("recent_n"), F.sum(recent).alias("recent_total"))
              .withColumn("typical", F.try_divide("total", "n")))
    model = (hourly.groupBy("district")
             .agg(F.sum("rows").alias("rows"), F.try_divide(F.sum("total"), F.sum("n")).alias("level"),
                  F.try_divide(F.sum(F.col("recent_total") - F.col("recent_n") * F.col("typical")),
                               F.sum("recent_n")).alias("drift"),
                  F.map_from_entries(F.collect_list(F.struct("hour", "typical"))).alias("profile"))
             .filter(F.col("rows") >= min_train).drop("rows"))
    # Read back from a table, the model has a known size, so a small one is broadcast.
    scored = test.join(stored(model, "temperature-model"), "district")
    predicted = F.coalesce(F.try_element_at("profile", "hour"), "level") + F.coalesce("drift", F.lit(0.0))
    return scored.select("district", "timestamp", predicted.alias("predicted"))


def _rain_frame(obs: DataFrame) -> DataFrame:
    hour = local_hour(F.col("timestamp")).cast("double") * F.lit(2 * math.pi / 24)
    feats = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in RAIN_FEATURES]
    return obs.select("district", "timestamp", *feats, F.sin(hour).alias("hour_sin"), F.cos(hour).alias("hour_cos"),
                      F.col("weather_main").isin(RAIN_GROUPS).cast("double").alias("label"))


def rain_nowcast(obs: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Probability that each observation at or after ``cutoff`` reports rain.

    A standardized logistic regression on the measured values and the local
    hour; condition fields are never used as features.
    """
    # The scaler, the regression and the scoring each read the frame; one
    # checkpoint replaces three recomputations of the distinct observations.
    ensure_checkpoint_dir(obs.sparkSession)
    frame = _rain_frame(obs).checkpoint()
    train, test = _split(frame, cutoff)
    assembler = VectorAssembler(inputCols=RAIN_FEATURES + ["hour_sin", "hour_cos"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    model = Pipeline(stages=[assembler, scaler, LogisticRegression(maxIter=100, regParam=0.001)]).fit(train)
    return model.transform(test).select("district", "timestamp",
                                        vector_to_array("probability")[1].alias("p_rain"))


def climate_groups(obs: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Districts clustered into k groups by their daily temperature and humidity cycle.

    Each district is described by its mean temperature and humidity for each
    local hour (missing hours imputed with the hour's mean over districts);
    features are standardized before k-means.  Hours that no district reports,
    as in a feed of every third hour, are left out.  One pass over the
    observations gives per-hour counts and sums, from which both the features
    and the per-district summary are derived.
    """
    hours = list(range(24))
    prof = (obs.withColumn("hour", local_hour(F.col("timestamp")))
            .groupBy("district").pivot("hour", hours)
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("temp").cast("double")).alias("st"),
                 F.sum(F.col("humidity").cast("double")).alias("sh")))
    # One row per district: checkpointed so that the fitting passes and the
    # final transform read it instead of re-deriving it from the observations.
    ensure_checkpoint_dir(obs.sparkSession)
    prof = prof.checkpoint()
    n_total = sum(F.coalesce(F.col(f"{h}_n"), F.lit(0)) for h in hours)
    t_total = sum(F.coalesce(F.col(f"{h}_st"), F.lit(0.0)) for h in hours)
    h_total = sum(F.coalesce(F.col(f"{h}_sh"), F.lit(0.0)) for h in hours)
    feats = prof.select(
        "district", n_total.alias("n"), (t_total / n_total).alias("mean_temp"),
        (h_total / n_total).alias("mean_humidity"),
        *[(F.col(f"{h}_st") / F.col(f"{h}_n")).alias(f"{h}_t") for h in hours],
        *[(F.col(f"{h}_sh") / F.col(f"{h}_n")).alias(f"{h}_h") for h in hours])
    candidates = [f"{h}_{s}" for h in hours for s in ("t", "h")]
    reported = feats.agg(*[F.count(F.nanvl(c, F.lit(None))).alias(c) for c in candidates]).first()
    feature_cols = [c for c in candidates if reported[c]]
    imputed = [f"{c}_i" for c in feature_cols]
    stages = [Imputer(inputCols=feature_cols, outputCols=imputed),
              VectorAssembler(inputCols=imputed, outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
              KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")]
    model = Pipeline(stages=stages).fit(feats)
    return model.transform(feats).select("district", F.col("cluster").cast("int").alias("cluster"),
                                         "n", "mean_temp", "mean_humidity")
