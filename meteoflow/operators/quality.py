"""Data-quality checks over the raw and merged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions.names import canonical_name, nfc_trimmed
from meteoflow.functions.timefmt import local_date, slot_index, slot_start
from meteoflow.functions.weather import dew_point
from meteoflow.schemas import OBSERVATION_COLUMNS

SLOT_SECONDS = 3 * 3600


def dedup_rows(readings: DataFrame) -> DataFrame:
    """Each distinct raw row once, comparing all 16 columns byte for byte."""
    return readings.select(*OBSERVATION_COLUMNS).distinct()


def replay_report(readings: DataFrame) -> DataFrame:
    """Replayed rows per district and local date.

    Rows are first counted per distinct row (a map-side combine), then per
    group, so skewed districts never gather their rows in one task.
    """
    copies = readings.groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (copies.groupBy("district", local_date(F.col("timestamp")).alias("date"))
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.max("copies").alias("most"))
            .filter(F.col("most") > 1)
            .select("district", "date", "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("extra")))


def district_row_counts(*tables: DataFrame) -> DataFrame:
    """(district, rows) over the given tables, aggregated before the union."""
    parts = [t.groupBy("district").agg(F.count(F.lit(1)).alias("rows")) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("district").agg(F.sum("rows").alias("rows"))


def unknown_districts(readings: DataFrame, archive: DataFrame, places: DataFrame) -> DataFrame:
    """Stored district names that match no configured place byte for byte.

    near_match tells whether the name matches after NFC and trimming, the
    usual cause being a payload name in another Unicode form.
    """
    names = places.select(F.col("name").alias("district")).distinct()
    unknown = district_row_counts(readings, archive).join(names, "district", "left_anti")
    near = places.select(nfc_trimmed(F.col("name")).alias("key")).distinct().withColumn("near_match", F.lit(True))
    keyed = unknown.withColumn("key", nfc_trimmed(F.col("district")))
    # A null-safe key keeps the optimizer from adding a not-null filter that
    # would evaluate the normalization a second time.
    return (keyed.join(near, keyed["key"].eqNullSafe(near["key"]), "left")
            .select("district", "rows", F.coalesce("near_match", F.lit(False)).alias("near_match")))


def district_name_variants(places: DataFrame, readings: DataFrame, archive: DataFrame) -> DataFrame:
    """Canonical place names that are spelled in two or more raw ways."""
    counts = district_row_counts(readings, archive)
    listed = places.select(F.col("name").alias("district")).distinct().withColumn("rows", F.lit(0).cast("bigint"))
    spellings = (counts.unionByName(listed).groupBy("district").agg(F.sum("rows").alias("rows"))
                 .withColumn("canonical", canonical_name(F.col("district"))))
    return (spellings.groupBy("canonical")
            .agg(F.count(F.lit(1)).cast("int").alias("spellings"), F.sum("rows").alias("rows"))
            .filter(F.col("spellings") >= 2))


def dew_point_check(readings: DataFrame, limit: float = 0.05) -> DataFrame:
    """Per district: rows whose stored dew point disagrees with the formula."""
    expected = dew_point(F.col("temp"), F.col("humidity"))
    diff = F.abs(F.col("dew_point").cast("double") - F.col("expected"))
    return (readings.select("district", "dew_point", expected.alias("expected"))
            .groupBy("district")
            .agg(F.count("expected").alias("n"),
                 F.count(F.when(diff > limit, 1)).alias("mismatched"),
                 F.max(diff).alias("max_diff")))


def observation_conflicts(readings: DataFrame, archive: DataFrame) -> DataFrame:
    """(district, timestamp) pairs stored with two or more different rows."""
    rows = (archive.select(*OBSERVATION_COLUMNS).unionByName(readings.select(*OBSERVATION_COLUMNS))
            .filter(F.col("timestamp").isNotNull()).distinct())
    return (rows.groupBy("district", "timestamp").agg(F.count(F.lit(1)).cast("int").alias("variants"))
            .filter(F.col("variants") >= 2))


def slot_coverage_gaps(hist: DataFrame, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Runs of absent slots between each district's first and last stored slot.

    Times are reduced to distinct slots first, so the per-district ordering
    runs over at most one row per slot, however many readings a slot holds.
    """
    slots = hist.select("district", slot_index(F.col("timestamp"), slot_seconds).alias("s")).distinct()
    w = Window.partitionBy("district").orderBy("s")
    return (slots.withColumn("next", F.lead("s").over(w))
            .filter(F.col("next") - F.col("s") > 1)
            .select("district",
                    slot_start(F.col("s") + 1, slot_seconds).alias("gap_start"),
                    slot_start(F.col("next") - 1, slot_seconds).alias("gap_end"),
                    (F.col("next") - F.col("s") - 1).cast("int").alias("missing")))


def already_archived(readings: DataFrame, archive: DataFrame) -> DataFrame:
    """Per local date touched by the raw table: raw rows, raw rows already in
    the merged table, and the merged table's rows of that date.

    Merged rows are compared by the date of their time, whatever date they are
    filed under. Both tables are counted per distinct row, which combines copies
    before the shuffle.
    """
    raw = readings.select(*OBSERVATION_COLUMNS)
    day = local_date(F.col("timestamp"))
    touched = raw.select(day.alias("touched")).distinct()
    merged = archive.select(*OBSERVATION_COLUMNS).join(touched, day.eqNullSafe(F.col("touched")), "left_semi")
    per_date = (raw.withColumns({"raw": F.lit(1), "merged": F.lit(0)})
                .unionByName(merged.withColumns({"raw": F.lit(0), "merged": F.lit(1)}))
                .groupBy(*OBSERVATION_COLUMNS).agg(F.sum("raw").alias("raw"), F.max("merged").alias("merged"))
                .filter(F.col("raw") > 0)
                .groupBy(day.alias("date"))
                .agg(F.sum("raw").alias("raw_rows"), F.sum(F.col("raw") * F.col("merged")).alias("already")))
    stored = archive.groupBy(F.col("date").alias("stored_date")).agg(F.count(F.lit(1)).alias("archive_rows"))
    return (per_date.join(stored, F.col("date").eqNullSafe(F.col("stored_date")), "left")
            .select("date", "raw_rows", "already", F.coalesce("archive_rows", F.lit(0)).alias("archive_rows")))


def district_volume(readings: DataFrame) -> DataFrame:
    """Rows per district with their share and rank (ties share a rank)."""
    counts = readings.groupBy("district").agg(F.count(F.lit(1)).alias("n"))
    total = readings.select(F.count(F.lit(1))).scalar()
    # The ranking window holds each distinct count once, however many districts there are.
    larger = Window.orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (counts.groupBy("n").agg(F.count(F.lit(1)).alias("ties"))
             .select("n", (F.coalesce(F.sum("ties").over(larger), F.lit(0)) + 1).cast("int").alias("rank")))
    return counts.join(ranks, "n").select("district", "n", (F.col("n") / total).alias("share"), "rank")


def top_districts(readings: DataFrame, k: int = 20, min_share: float = 0.01) -> DataFrame:
    """The heaviest districts by raw rows: at most k, each with at least
    ``min_share`` of all rows.

    Counts are exact; a grouped count combines map-side, so each task sends at
    most one partial count per district.
    """
    counts = readings.groupBy("district").agg(F.count(F.lit(1)).alias("est_n"))
    total = readings.select(F.count(F.lit(1))).scalar()
    return (counts.filter(F.col("est_n") >= total * F.lit(min_share))
            .orderBy(F.col("est_n").desc(), F.col("district")).limit(k))
