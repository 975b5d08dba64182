"""Near-duplicate documents by MinHash: bands gather likely sets, odd sketches screen them, whole shingle sets decide."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.buckets import screen_buckets
from meteoflow.llm.marks import mark, marked
from meteoflow.llm.shingles import shingle_sets
from meteoflow.llm.similar import link_clusters, set_id
from meteoflow.llm.sketches import band_keys, band_rows, most_bits, odd_sketch, samples
from meteoflow.operators.components import connected_components
from meteoflow.workspace import run_folder, stored

#: A cluster is compared in blocks of about so many shingles and at most so many sets.
BLOCK_SHINGLES, BLOCK_SETS = 1 << 20, 1024


def sketch_documents(texts: DataFrame, width: int, similarity: float) -> DataFrame:
    """(id, n, set_id, keys, sketch) of documents (id, text); keys and sketch only once per task for equal sets."""
    rows = band_rows(similarity)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, ids, keys, sketches = [], [], [], []
            for shingles in shingle_sets(batch["text"], width):
                own = set_id(shingles) if len(shingles) else None
                new = own is not None and own not in seen
                values = samples(shingles) if new else None
                sizes.append(len(shingles))
                ids.append(own)
                keys.append(band_keys(values, rows).view(np.int64) if new else None)
                sketches.append(odd_sketch(values) if new else None)
                seen.add(own)
            yield pa.record_batch({"id": batch["id"], "n": pa.array(sizes, pa.int64()), "set_id": pa.array(ids, pa.int64()),
                                   "keys": pa.array(keys, pa.list_(pa.int64())), "sketch": pa.array(sketches, pa.list_(pa.int64()))})

    return texts.mapInArrow(sketched, "id long, n long, set_id long, keys array<long>, sketch array<long>")


def compare_clusters(texts: DataFrame, clusters: DataFrame, width: int, p: int, q: int) -> DataFrame:
    """Edges (a, b) that join the sets of each cluster whose shingles have a Jaccard similarity of p/q or more, directly or in steps.

    `clusters` has set_id, cluster and n, the size of the set. The shingles are read from the texts (text).
    """
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)).cast("int").alias("blocks"))
    groups = (clusters.agg(F.sum("n")).first()[0] or 0) // BLOCK_SHINGLES + 1
    shared = texts.sparkSession.sparkContext.broadcast(mark(clusters, "set_id"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found = {}
            for shingles in shingle_sets(batch["text"], width):
                if len(shingles) and (own := set_id(shingles)) not in seen and marked(shared.value, np.array([own], np.uint64))[0]:
                    seen.add(own)
                    found[own] = shingles.view(np.int64)
            yield pa.record_batch({"set_id": pa.array(found, pa.int64()), "shingles": pa.array(found.values(), pa.list_(pa.int64()))})

    # Small clusters share groups; each pair of blocks of a large one is a group.
    places = clusters.join(blocks, "cluster").select(
        "set_id", "cluster", F.pmod(F.xxhash64("set_id"), "blocks").cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
        F.when(F.col("blocks") > 1, F.col("cluster")).otherwise(-1 - F.pmod(F.xxhash64("cluster"), F.lit(groups))).alias("bin"))
    dealt = texts.select("text").mapInArrow(hashed, "set_id long, shingles array<long>").join(places, "set_id").select(
        "bin", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        F.signum(F.col("own") - F.col("other")).cast("int").alias("side"), "set_id", F.lit(1).alias("copies"), "shingles")
    return link_clusters(dealt, p, q).select("a", "b")


def near_duplicates(docs: DataFrame, *, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose sets of `width`-word shingles have a Jaccard similarity of `percent` % or more.

    Returns one row per document: its id under `id_column`, n_shingles (size of its set), component_id
    (smallest id that it reaches over links, its own included) and kept (whether it has that id). A
    text with fewer than `width` words has one shingle, its whole word sequence. Null, empty and
    wordless texts have no shingles and link with nothing. Repeated rows count as documents of their own; of
    rows that repeat the smallest id all are kept. A null id is reached only where no other is, and
    then kept. Other columns of `docs` are ignored; an empty table gives no rows.

    Bands miss a pair at the limit of similarity with a chance of 10^-8. Sets of a bucket with like
    sketches form clusters, and all sets of a cluster are compared exactly, in blocks.
    """
    work = run_folder(docs.sparkSession, "near")
    p, q, similarity = percent, 100, percent / 100
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketch_documents(texts, width, similarity).write.parquet(f"{work}/documents")
    members = docs.sparkSession.read.parquet(f"{work}/documents")
    sets = members.where("n > 0").groupBy("set_id").agg(F.min("id").alias("first"), F.first("n").alias("n"))
    sketches = members.where("sketch is not null").groupBy("set_id").agg(F.first("sketch").alias("sketch"))
    keyed = members.select("set_id", F.explode("keys").alias("key"))
    buckets = keyed.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high").select("key")
    crowded = keyed.join(buckets, "key").distinct().join(sketches, "set_id")
    near = stored(screen_buckets(crowded, most_bits(similarity)), "edges")
    clusters = stored(connected_components(near).select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))
                      .join(sets.select("set_id", "n"), "set_id"), "clusters")
    links = stored(compare_clusters(texts, clusters, width, p, q), "links")
    components = connected_components(links).withColumnRenamed("node", "set_id")

    known = sets.join(components, "set_id", "left").select("set_id", "first", F.coalesce("component", "set_id").alias("component"))
    lowest = known.groupBy("component").agg(F.min("first").alias("component_id"))
    lowest = known.join(lowest, "component").select("set_id", "component_id")
    found = members.join(lowest, "set_id", "left").select("id", "n", F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
    return found.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
