"""Exact Jaccard self-join of documents on word shingles, by partitioning the shingle universe.

Two sets of sizes r <= s with a Jaccard similarity of at least p/q differ in at most
(r + s)(q - p)/(q + p) shingles. Sets are banded by size, so that linked ones lie in the same or in
neighbouring bands. A band deals all possible shingles to segments by hash; when it has more segments
than linked sets can have differences, some segment holds the same subset of both (the pigeonhole).
Hashes of these subsets are the join keys. Unrelated sets share keys too where many texts hold the
same passage; sketches tell most of them apart. Sets that share a key and are alike by their sketches
fall into clusters, and inside each cluster every pair is compared exactly.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.buckets import screen_buckets
from meteoflow.llm.shingles import mix, shingle_sets
from meteoflow.llm.sketches import most_bits, odd_sketch, samples
from meteoflow.operators.components import connected_components
from meteoflow.workspace import run_folder, stored

#: Cost of comparing two sets that only seem alike, counted in join keys.
COMPARE_COST = 20
#: Rough chance that the shingles of two unrelated sets in a segment agree, if there are so many at least.
CHANCES = {2: 1e-5, 1: 2e-4}
#: A cluster is compared in blocks of about so many shingles and at most so many sets.
BLOCK_SHINGLES, BLOCK_SETS = 1 << 20, 1024
#: Size of the bitmap that marks clustered sets. It bounds memory; exact joins follow.
FILTER_BITS = 1 << 26
#: Keys are cut to 5 bytes, and the others are 0, which packs better in a shuffle. Sets that meet by chance are told apart later.
KEY_BYTES = np.uint64(2**64 - 2**24)
#: Keys are shuffled by their first bits. Those of a set that go the same way share a row, as their next 32 bits.
WAY_BITS = 6


@dataclass(frozen=True)
class Band:
    """How sets of `low` to `high` - 1 shingles, and linked ones of the next band, are keyed.

    With `spare` >= 0, each segment's subset is a key; subsets of under `least` shingles are left
    out by sets that have at most `spare` of them. Of two linked sets, more than `spare` segments
    are equal, so one of a longer subset remains, or both sets keep the short ones. With `spare` < 0
    each segment is also keyed without any one of its shingles, which tolerates one difference a
    segment and needs only half the segments.
    """

    low: int
    high: int
    segments: int
    spare: int
    least: int = 1


def band_edges(p: int, q: int) -> Iterator[int]:
    """First size of every band; a set's linked larger sets lie in its band or the next."""
    low = 1
    while True:
        yield low
        low = max(low + 1, -(-low * q // p))


def allocate(low: int, high: int, p: int, q: int, sets: int) -> Band:
    """The cheaper way to key a band of `sets` sets: exact subsets, or fewer with one-deletion neighbours.

    A way costs its keys and the expected comparisons of unrelated sets that agree on a segment.
    """
    size = high - 1
    most = (size + size * q // p) * (q - p) // (q + p)
    halves = most // 2 + 1
    per = low / halves
    deletion = halves * (1 + per) * (1 + COMPARE_COST * sets * math.exp(-2 * per))
    ways = [(deletion, Band(low, high, halves, -1))]
    for least, chance in CHANCES.items():
        for spare in range(most + 1):
            segments = most + 1 + spare
            per = low / segments
            short = segments * math.exp(-per) * (1 + per * (least - 1))
            if short + 3 * math.sqrt(short) < spare + 1:
                cost = segments * (1 + COMPARE_COST * sets * chance * math.exp(-2 * per))
                ways.append((cost, Band(low, high, segments, spare, least)))
                break
    return min(ways, key=lambda way: way[0])[1]


def join_keys(shingles: np.ndarray, band: Band) -> np.ndarray:
    """The keys of one set under a band's scheme."""
    part = mix(shingles ^ np.uint64(band.low)) % np.uint64(band.segments)
    part = part.astype(np.int64)
    token = mix(shingles + np.uint64(0x51ED270B))
    sums = np.zeros(band.segments, np.uint64)
    np.add.at(sums, part, token)
    tag = mix(np.arange(band.segments, dtype=np.uint64) + np.uint64(band.low << 32))
    if band.spare < 0:
        return np.unique(mix(np.concatenate((sums + tag, (sums + tag)[part] - token))) & KEY_BYTES)
    light = np.bincount(part, minlength=band.segments) < band.least
    keys = mix(sums + tag) & KEY_BYTES
    return keys[~light] if light.sum() <= band.spare else keys


def packed_keys(keys: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
    """(way, set_id, keys): a row for each set and way, of keys and the sets that own them."""
    way = (keys >> np.uint64(64 - WAY_BITS)).astype(np.int32)
    order = np.lexsort((way, owners))
    way, owners = way[order], owners[order]
    first = np.ones(len(way), bool)
    first[1:] = (way[1:] != way[:-1]) | (owners[1:] != owners[:-1])
    rest = (keys[order] >> np.uint64(32 - WAY_BITS)).astype(np.uint32).view(np.int32)
    offsets = np.append(np.flatnonzero(first), len(way)).astype(np.int32)
    return pa.record_batch({"way": way[first], "set_id": owners[first], "keys": pa.ListArray.from_arrays(offsets, rest)})


def set_id(shingles: np.ndarray) -> int:
    """A 63-bit hash of a whole set."""
    return int(np.bitwise_xor.reduce(mix(shingles * np.uint64(3) + np.uint64(len(shingles)))) >> np.uint64(1))


def compare(ids: np.ndarray, side: np.ndarray, copies: np.ndarray, sizes: np.ndarray, tokens: np.ndarray,
            p: int, q: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare all pairs of the sets, or only those of different sides unless all are 0.

    Returns for each set the smallest id that it reaches over links, and the copies of its linked sets.
    """
    n = len(ids)
    owner = np.repeat(np.arange(n), sizes)
    _, column, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = counts > 1  # a shingle of one set takes no part in an intersection
    keep = shared[column]
    column, owner = (np.cumsum(shared) - 1)[column[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((n, n), np.float32)
    for at in range(0, int(shared.sum()), 2048):
        first, last = np.searchsorted(column, (at, at + 2048))
        block = np.zeros((n, min(2048, int(column[last - 1]) + 1 - at)), np.float32)
        block[owner[first:last], column[first:last] - at] = 1
        common += block @ block.T
    common = common.astype(np.float64)
    link = (p + q) * common >= p * (sizes[:, None] + sizes[None, :])
    np.fill_diagonal(link, False)
    if side[0]:
        link &= side[:, None] != side[None, :]
    root = np.arange(n)
    while True:
        lower = np.minimum(root, np.where(link, root[None, :], n).min(axis=1))
        lower = np.minimum(lower, lower[lower])
        if (lower == root).all():
            return ids[root], link @ copies
        root = lower


def link_clusters(sets: DataFrame, p: int, q: int) -> DataFrame:
    """Compare the sets of each cluster: (a, b, links), a set, one that it reaches, and its linked documents.

    `sets` has bin, cluster, i, j, side, set_id, copies, shingles. Rows of one (bin, i, j) meet in
    one group; a set may return from several.
    """

    def compared(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by([("cluster", "ascending"), ("set_id", "ascending")])
        ids = rows["set_id"].to_numpy()
        rows = rows.filter(pa.array(np.append(True, ids[1:] != ids[:-1]))).combine_chunks()  # repeated rows
        cluster, ids, side, copies = (rows[c].to_numpy() for c in ("cluster", "set_id", "side", "copies"))
        shingles = rows["shingles"].combine_chunks()
        sizes, tokens = shingles.value_lengths().to_numpy().astype(np.int64), shingles.flatten().to_numpy()
        starts = np.append(0, np.cumsum(sizes))
        edges = np.flatnonzero(np.append(True, cluster[1:] != cluster[:-1])).tolist() + [len(ids)]
        reached, links = np.copy(ids), np.zeros(len(ids), np.int64)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            reached[a:b], links[a:b] = compare(ids[a:b], side[a:b], copies[a:b], sizes[a:b], tokens[starts[a] : starts[b]], p, q)
        return pa.table({"a": ids, "b": reached, "links": links})

    return sets.groupBy("bin", "i", "j").applyInArrow(compared, "a long, b long, links long")


def similar_documents(docs: DataFrame, *, width: int = 5, percent: int = 80,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose sets of `width`-word shingles have a Jaccard similarity of `percent` % or more.

    Returns one row per document: its id under `id_column`, n_shingles (size of its set),
    component_id (smallest id that it reaches over links, its own included) and n_links (documents
    that it links with directly). A text with fewer than `width` words has one shingle, its whole
    word sequence. Null, empty and wordless texts have no shingles and link with nothing. Repeated
    rows count as documents of their own. A null id is the smallest only where no other is. Other
    columns of `docs` are ignored.

    Sets are compared as sets of 64-bit shingle hashes. The text is read three times: to measure the
    sets, to key them, and to compare those that share a key.
    """
    spark = docs.sparkSession
    work = run_folder(spark, "similar")
    p, q = percent, 100
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int | None] = {None}  # a task sketches copies once
        for batch in batches:
            sizes, ids, sketches = [], [], []
            for s in shingle_sets(batch["text"], width):
                own = set_id(s) if len(s) else None
                sizes.append(len(s))
                ids.append(own)
                sketches.append(None if own in seen else odd_sketch(samples(s)))
                seen.add(own)
            yield pa.record_batch({"id": batch["id"], "n": pa.array(sizes, pa.int64()), "set_id": pa.array(ids, pa.int64()),
                                   "sketch": pa.array(sketches, pa.list_(pa.int64()))})

    texts.mapInArrow(measured, "id long, n long, set_id long, sketch array<long>").write.parquet(f"{work}/documents")
    members = spark.read.parquet(f"{work}/documents")
    sets = members.where("n > 0").groupBy("set_id").agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.first("n").alias("n"))

    # One count per band of sizes; there are fewer than 250 bands at 90 %.
    lows = list(takewhile(lambda low: low < 1 << 31, band_edges(p, q)))
    band = F.size(F.filter(F.lit(lows), lambda low: low <= F.col("n"))) - 1
    counts = {r["band"]: r["count"] for r in sets.groupBy(band.alias("band")).count().collect()}
    bands = {k: allocate(lows[k], lows[k + 1], p, q, counts[k] + counts.get(k + 1, 0)) for k in counts}

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # a task keys copies once
        for batch in batches:
            keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for shingles in shingle_sets(batch["text"], width):
                if not len(shingles) or (own := set_id(shingles)) in seen:
                    continue
                seen.add(own)
                k = bisect_right(lows, len(shingles)) - 1
                for scheme in (bands.get(k), bands.get(k - 1)):
                    if scheme:
                        keys.append(join_keys(shingles, scheme))
                        owners.append(np.full(len(keys[-1]), own, np.int64))
            yield packed_keys(np.concatenate(keys), np.concatenate(owners))

    # Keys with the same sets are screened once.
    sharing = [F.expr(f"{end}(set_id) over (partition by key, way)").alias(end) for end in ("min", "max")]
    sketches = members.where("sketch is not null").groupBy("set_id").agg(F.first("sketch").alias("sketch"))
    crowded = (texts.select("text").mapInArrow(keyed, "way int, set_id long, keys array<int>")
               .repartition("way").select("way", "set_id", F.explode("keys").alias("key"))
               .select("set_id", *sharing, F.expr("bit_xor(xxhash64(set_id)) over (partition by key, way)").alias("all"))
               .where("min < max").select(F.xxhash64("min", "max", "all").alias("key"), "set_id").distinct())
    screen_buckets(stored(crowded.join(sketches, "set_id"), "crowded"), most_bits(p / q)).write.parquet(f"{work}/candidates")
    clusters = connected_components(spark.read.parquet(f"{work}/candidates")).withColumnRenamed("component", "cluster")
    (sets.join(clusters, F.col("node") == F.col("set_id")).select("set_id", "cluster", "copies", "n")
     .write.parquet(f"{work}/clusters"))
    clustered = spark.read.parquet(f"{work}/clusters")
    bins = (clustered.agg(F.sum("n")).first()[0] or 0) // BLOCK_SHINGLES + 1
    blocks = clustered.groupBy("cluster").agg(
        F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("set_id"), "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # Small clusters share groups; each pair of blocks of a large one is a group.
    places = clustered.join(blocks, "cluster").select(
        "set_id", "cluster", "copies", own.alias("own"), "blocks",
        F.when(F.col("blocks") > 1, F.col("cluster")).otherwise(-1 - F.pmod(F.xxhash64("cluster"), F.lit(bins))).alias("bin"))

    # Only sets in clusters are worth moving; a bitmap of fixed size tells most others apart.
    word = F.shiftright(F.pmod("set_id", F.lit(FILTER_BITS)), 6)
    bits = clustered.groupBy(word.alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(set_id % 64 as int))")).alias("bits"))
    words = bits.toPandas()
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[words["word"]] = words["bits"]
    shared = spark.sparkContext.broadcast(bitmap)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found = {}
            for shingles in shingle_sets(batch["text"], width):
                if len(shingles) and (own := set_id(shingles)) not in seen and shared.value[own % FILTER_BITS >> 6] >> (own & 63) & 1:
                    found[own] = shingles.view(np.int64)
            seen.update(found)
            yield pa.record_batch({"set_id": pa.array(found, pa.int64()), "shingles": pa.array(found.values(), pa.list_(pa.int64()))})

    found = texts.select("text").mapInArrow(hashed, "set_id long, shingles array<long>").join(places, "set_id")
    dealt = found.select("*", other.alias("other")).select(
        "bin", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        F.signum(F.col("own") - F.col("other")).cast("int").alias("side"), "set_id", "copies", "shingles")
    link_clusters(dealt, p, q).write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")
    groups = connected_components(links.select("a", "b")).withColumnRenamed("node", "set_id")
    degrees = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    known = (sets.join(groups, "set_id", "left").join(degrees, "set_id", "left")
             .select("set_id", "first", F.coalesce("component", "set_id").alias("component"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    lowest = known.groupBy("component").agg(F.min("first").alias("component_id"))
    known = known.join(lowest, "component").select("set_id", "component_id", "n_links")
    return members.join(known, "set_id", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
