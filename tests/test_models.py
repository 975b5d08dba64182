"""Learned queries meet their accuracy bars on held-out later observations."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from meteoflow.operators.backfill import as_of_column
from meteoflow.operators.models import DEFAULT_CUTOFF
from meteoflow.operators.observations import observations
from meteoflow.plans import jobs
from meteoflow.sources.tables import Warehouse


def _obs(spark, root):
    w = Warehouse(spark, root)
    return observations(w.archive(), w.readings())


def test_temp_forecast_beats_district_mean(spark, roots):
    root = roots["sf0.01"]
    obs = _obs(spark, root)
    cutoff = as_of_column(DEFAULT_CUTOFF)
    train = obs.filter(F.col("timestamp") < cutoff)
    means = train.groupBy("district").agg(F.avg(F.col("temp").cast("double")).alias("m"),
                                          F.count(F.lit(1)).alias("c")).filter("c >= 50")
    truth = (obs.filter(F.col("timestamp") >= cutoff)
             .select("district", "timestamp", F.col("temp").cast("double").alias("t")))
    pred = jobs.temp_forecast(spark, root)
    scored = truth.join(means, "district").join(pred, ["district", "timestamp"], "left")
    assert scored.filter(F.col("predicted").isNull()).count() == 0
    mae, base = scored.agg(F.avg(F.abs(F.col("t") - F.col("predicted"))), F.avg(F.abs(F.col("t") - F.col("m")))).first()
    assert mae <= 0.6 * base


def test_rain_nowcast_auc(spark, roots):
    root = roots["sf0.01"]
    obs = _obs(spark, root)
    labels = obs.select("district", "timestamp",
                        F.col("weather_main").isin("Rain", "Thunderstorm").cast("double").alias("label"))
    pred = jobs.rain_nowcast(spark, root)
    test = obs.filter(F.col("timestamp") >= as_of_column(DEFAULT_CUTOFF))
    assert pred.count() == test.count()
    assert pred.filter((F.col("p_rain") < 0) | (F.col("p_rain") > 1)).count() == 0
    scored = pred.join(labels.distinct(), ["district", "timestamp"])
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_rain", labelCol="label").evaluate(scored)
    assert auc >= 0.70


def test_climate_groups_cover_every_district(spark, roots):
    root = roots["sf0.01"]
    got = jobs.climate_kmeans(spark, root, k=3)
    districts = _obs(spark, root).select("district").distinct().count()
    assert got.count() == districts
    assert got.select("cluster").distinct().count() <= 3
