"""Summaries of the stored observations.

All inputs are observation frames as produced by
:func:`meteoflow.operators.observations.observations`.  Groupings aggregate
map-side before they shuffle, so a district holding a large share of the rows
sends one partial row per task, not its rows.  Order-dependent operators split
each district's time line into hourly buckets and carry what crosses a bucket
edge through small per-bucket tables, so no task holds more than an hour of a
district however dense its readings are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions.timefmt import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    local_date,
    local_hour,
    local_month,
    parse_iso,
)
from meteoflow.functions.weather import is_rain
from meteoflow.workspace import ensure_checkpoint_dir, stored


def daily_district_summary(obs: DataFrame) -> DataFrame:
    """Per district and local date: count, temperature range and means, rain count."""
    return (obs.groupBy("district", local_date(F.col("timestamp")).alias("date"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min("temp").alias("min_temp"),
                 F.max("temp").alias("max_temp"),
                 F.avg(F.col("temp").cast("double")).alias("mean_temp"),
                 F.avg(F.col("humidity").cast("double")).alias("mean_humidity"),
                 F.count(F.when(F.col("weather_main") == "Rain", 1)).alias("rain_n")))


def monthly_condition_counts(obs: DataFrame) -> DataFrame:
    """Per district, local month and condition group: count and share of the month."""
    counts = (obs.groupBy("district", local_month(F.col("timestamp")).alias("month"), "weather_main")
              .agg(F.count(F.lit(1)).alias("n")))
    month = Window.partitionBy("district", "month")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(month))


def condition_rollup(obs: DataFrame) -> DataFrame:
    """Counts per local date, condition group and description, with subtotals.

    level 0 is the finest grouping, level 1 the group subtotal, level 2 the
    date total and level 3 the grand total.
    """
    rolled = (obs.withColumn("date", local_date(F.col("timestamp")))
              .rollup("date", "weather_main", "weather_description")
              .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1)
             .when(F.col("gid") == 3, 2).otherwise(3))
    return rolled.select("date", "weather_main", "weather_description", level.cast("int").alias("level"), "n")


def day_length(obs: DataFrame) -> DataFrame:
    """Daylight minutes per district and reported sunrise/sunset pair."""
    pairs = obs.select("district", "sunrise", "sunset").distinct()
    rise, set_ = parse_iso(F.col("sunrise")), parse_iso(F.col("sunset"))
    minutes = (F.unix_micros(set_) - F.unix_micros(rise)).cast("double") / F.lit(60_000_000.0)
    return pairs.select("district", "sunrise", "sunset", local_date(rise).alias("date"), minutes.alias("minutes"))


def hourly_profile(obs: DataFrame) -> DataFrame:
    """Mean temperature and humidity per district and local hour of day."""
    return (obs.groupBy("district", local_hour(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(F.col("temp").cast("double")).alias("mean_temp"),
                 F.avg(F.col("humidity").cast("double")).alias("mean_humidity")))


def district_coverage_daily(obs: DataFrame, places: DataFrame) -> DataFrame:
    """How many configured places reported per local date, and their share."""
    names = places.select(F.col("name").alias("district"), F.lit(True).alias("configured")).distinct()
    per_district = (obs.groupBy(local_date(F.col("timestamp")).alias("date"), "district")
                    .agg(F.count(F.lit(1)).alias("rows")))
    configured = places.select(F.count_distinct("name")).scalar()
    return (per_district.join(names, "district", "left")
            .groupBy("date")
            .agg(F.count(F.when(F.col("configured"), 1)).alias("reporting"),
                 F.sum("rows").alias("observations"))
            .select("date", "reporting", (F.col("reporting") / configured).alias("share"), "observations"))


def approx_temp_quantiles(obs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """10th, 50th and 90th percentile temperature per district from a mergeable sketch.

    The rank error is at most n / accuracy; the count n is exact.
    """
    q = F.percentile_approx("temp", [0.1, 0.5, 0.9], accuracy)
    return (obs.groupBy("district").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("district", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def temperature_anomalies(obs: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Observations at least ``sigmas`` sample deviations from their district's mean."""
    t = F.col("temp").cast("double")
    # Statistics and the scan for outliers both read the observations; a
    # checkpoint of the three needed columns evaluates the distinct once.
    ensure_checkpoint_dir(obs.sparkSession)
    obs = obs.select("district", "timestamp", "temp").checkpoint()
    stats = (obs.groupBy("district")
             .agg(F.count(F.lit(1)).alias("cnt"), F.avg(t).alias("mean"), F.stddev_samp(t).alias("sd"))
             .filter((F.col("cnt") >= 2) & (F.col("sd") > 0)))
    # Read back from a table, the statistics have a known size: small ones are
    # broadcast, and the observations are not shuffled.
    stats = stored(stats, "district-statistics")
    return (obs.select("district", "timestamp", "temp").join(stats, "district")
            .filter(F.abs(t - F.col("mean")) >= F.lit(sigmas) * F.col("sd"))
            .select("district", "timestamp", "temp", ((t - F.col("mean")) / F.col("sd")).alias("z")))


def rolling_mean(obs: DataFrame, span_micros: int = 24 * MICROS_PER_HOUR,
                 bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Per observation: count and mean temperature of its district over the
    preceding span, both ends included.

    Observations are reduced to one point per (district, instant) and split by
    (district, hour), so no task holds more than an hour of a district.  With
    K = span / bucket, the window of a point at t in bucket b is

    * the points of b up to t (a running sum over b),
    * the whole buckets b-K+1 .. b-1 (a range window over per-bucket totals),
    * the points of bucket b-K from t - span on: a sum over what follows a
      probe row placed in b-K just before t - span.

    Nothing is subtracted, so a NaN counts only in the windows that hold it.

    A point keeps the temperatures of its observations (rows sharing one
    district and instant, normally one) to emit one output row each.
    """
    if span_micros % bucket_micros:
        raise ValueError("the span must be a whole number of buckets")
    k = span_micros // bucket_micros
    points = (obs.groupBy("district", "timestamp")
              .agg(F.count(F.lit(1)).alias("c"), F.sum(F.col("temp").cast("double")).alias("s"),
                   F.collect_list("temp").alias("temps"))
              .withColumn("t", F.unix_micros("timestamp"))
              .withColumn("b", F.floor(F.col("t") / F.lit(bucket_micros))))
    event = F.explode(F.array(
        F.struct(F.col("b").alias("b"), F.col("t").alias("at"), F.col("c").alias("c"), F.col("s").alias("s"),
                 F.lit(False).alias("probe"), F.col("temps").alias("temps")),
        F.struct((F.col("b") - k).alias("b"), (F.col("t") - F.lit(span_micros + 1)).alias("at"),
                 F.lit(0).cast("bigint").alias("c"), F.lit(0.0).alias("s"), F.lit(True).alias("probe"),
                 F.lit(None).cast("array<float>").alias("temps"))))
    events = points.select("district", "t", event.alias("e")).select("district", "t", "e.*")
    upto = Window.partitionBy("district", "b").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("district", "b").orderBy("at").rangeBetween(1, Window.unboundedFollowing)
    events = events.select("district", "t", "b", "probe", "temps", "c", "s",
                           F.sum("c").over(upto).alias("run_c"), F.sum("s").over(upto).alias("run_s"),
                           F.coalesce(F.sum("c").over(after), F.lit(0)).alias("tail_c"),
                           F.coalesce(F.sum("s").over(after), F.lit(0.0)).alias("tail_s"))
    # Three branches read the events; a checkpoint computes them once and cuts the lineage.
    ensure_checkpoint_dir(obs.sparkSession)
    events = events.checkpoint()
    between = Window.partitionBy("district").orderBy("b").rangeBetween(-(k - 1), -1)
    fulls = (events.filter(~F.col("probe")).groupBy("district", "b")
             .agg(F.sum("c").alias("tot_c"), F.sum("s").alias("tot_s"))
             .select("district", "b", F.coalesce(F.sum("tot_c").over(between), F.lit(0)).alias("full_c"),
                     F.coalesce(F.sum("tot_s").over(between), F.lit(0.0)).alias("full_s")))
    heads = (events.filter(~F.col("probe")).drop("tail_c", "tail_s").join(fulls, ["district", "b"])
             .select("district", "t", "temps", (F.col("run_c") + F.col("full_c")).alias("head_c"),
                     (F.col("run_s") + F.col("full_s")).alias("head_s")))
    tails = events.filter(F.col("probe")).select("district", "t", "tail_c", "tail_s")
    # Each point carries the temperatures of its observations, one output row each.
    return (heads.join(tails, ["district", "t"])
            .select("district", F.timestamp_micros("t").alias("timestamp"), F.explode("temps").alias("temp"),
                    (F.col("head_c") + F.col("tail_c")).alias("n_24h"),
                    ((F.col("head_s") + F.col("tail_s")) / (F.col("head_c") + F.col("tail_c"))).alias("avg_24h")))


def rain_spells(obs: DataFrame, max_gap_micros: int = 6 * MICROS_PER_HOUR,
                bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Runs of rainy instants per district with no dry instant and no gap
    over ``max_gap_micros`` between consecutive ones.

    The work is split by (district, hour).  Within a bucket each instant's
    predecessor comes from a window over that bucket alone; the first instant
    of a bucket takes the last instant of the district's previous non-empty
    bucket, from a window over the per-bucket summaries, which hold one row
    per bucket.  Only the first piece of a bucket can continue an earlier spell;
    it finds that spell's start in a second window with one row per bucket.
    """
    instants = (obs.groupBy("district", "timestamp")
                .agg(F.max(is_rain(F.col("weather_main")).cast("int")).alias("rainy"))
                .withColumn("t", F.unix_micros("timestamp"))
                .withColumn("bucket", F.floor(F.col("t") / F.lit(bucket_micros))))
    w = Window.partitionBy("district", "bucket").orderBy("t")
    lagged = (instants.withColumn("prev_t", F.lag("t").over(w))
              .withColumn("prev_rainy", F.lag("rainy").over(w)))
    # Two branches read the instants; a checkpoint computes them once.
    ensure_checkpoint_dir(obs.sparkSession)
    lagged = lagged.checkpoint()
    last = (lagged.groupBy("district", "bucket").agg(F.max(F.struct("t", "rainy")).alias("last"))
            .withColumn("before", F.lag("last").over(Window.partitionBy("district").orderBy("bucket")))
            .select("district", "bucket", F.col("before.t").alias("before_t"),
                    F.col("before.rainy").alias("before_rainy")))
    flagged = (lagged.filter(F.col("rainy") == 1)
               .join(last, ["district", "bucket"])
               .withColumn("prev_rainy", F.when(F.col("prev_t").isNull(), F.col("before_rainy"))
                           .otherwise(F.col("prev_rainy")))
               .withColumn("prev_t", F.coalesce("prev_t", "before_t")))
    continues = (F.col("prev_rainy") == 1) & (F.col("t") - F.col("prev_t") <= F.lit(max_gap_micros))
    flagged = flagged.withColumn("start", ~F.coalesce(continues, F.lit(False)))
    wn = Window.partitionBy("district", "bucket").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    pieces = (flagged.withColumn("seg_start", F.max(F.when(F.col("start"), F.col("t"))).over(wn))
              .groupBy("district", "bucket", "seg_start")
              .agg(F.max("t").alias("last_t"), F.count(F.lit(1)).alias("cnt")))
    begun = pieces.filter(F.col("seg_start").isNotNull())
    earlier = Window.partitionBy("district").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.col("seg_start").isNull()
    continued = (pieces.groupBy("district", "bucket")
                 .agg(F.max("seg_start").alias("begun"), F.max(F.when(carried, F.col("last_t"))).alias("last_t"),
                      F.max(F.when(carried, F.col("cnt"))).alias("cnt"))
                 .withColumn("spell", F.last("begun", ignorenulls=True).over(earlier))
                 .filter(F.col("cnt").isNotNull()))
    spells = (begun.select("district", F.col("seg_start").alias("spell"), "last_t", "cnt")
              .unionByName(continued.select("district", "spell", "last_t", "cnt")))
    return (spells.groupBy("district", "spell")
            .agg(F.max("last_t").alias("last_t"), F.sum("cnt").alias("readings"))
            .select("district", F.timestamp_micros("spell").alias("start"),
                    F.timestamp_micros("last_t").alias("end"), F.col("readings").cast("int").alias("readings")))
