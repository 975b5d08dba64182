"""Sample documents so that their tokens meet target shares by several attributes at once.

Token counts by attribute values are raked: scaled to the targets of one attribute after the other
until all hold (iterative proportional fitting). Each cell's result against its tokens gives the
probability with which its documents are taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.workspace import ensure_checkpoint_dir

#: Stands for a null attribute value.
NONE = "\0"
#: Passes over all attributes before the fit is looked at.
SWEEPS = 3


def tempered_shares(cells: DataFrame, dim: str, power: float) -> DataFrame:
    """Target shares (value, share) that flatten the present token shares by a power below 1."""
    totals = cells.groupBy(F.col(dim).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("part"))
    everything = totals.agg(F.sum("part")).first()[0] or 1.0
    return totals.select("value", (F.col("part") / everything).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], *, tolerance: float = 1e-3, rounds: int = 12) -> DataFrame:
    """Fit `cells` (a column for each key of `targets`, and tokens) to target shares (value, share).

    Adds `weight`, the cell's share of all tokens after fitting. A value without a target, or with a
    target of 0, gets a weight of 0. A round is SWEEPS passes over all attributes. Ends when the last
    of them changes no weight by more than `tolerance` of itself, or after so many rounds if the
    targets can't all be met. The work is on one row per cell, however many documents there are.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    for dim, goal in targets.items():
        shares = goal.select(F.coalesce(F.col("value"), F.lit(NONE)).alias(dim), F.col("share").alias(f"share of {dim}"))
        cells = cells.join(shares, dim, "left")
    cells = cells.withColumn("weight", F.col("tokens").cast("double")).checkpoint()
    for _ in range(rounds):
        for _ in range(SWEEPS):
            cells = cells.withColumn("before", F.col("weight"))
            for dim in targets:
                of_value = F.sum("weight").over(Window.partitionBy(dim))
                factor = F.coalesce(F.try_divide(F.col(f"share of {dim}"), of_value), F.lit(0.0))
                cells = cells.withColumn("weight", F.col("weight") * factor)
        cells = cells.checkpoint()
        change = cells.agg(F.max(F.abs(F.col("weight") - F.col("before")) / F.greatest("weight", F.lit(1e-12)))).first()[0]
        if change is None or change <= tolerance:
            break
    return cells.drop("before", *[f"share of {dim}" for dim in targets])


def mix_documents(docs: DataFrame, dims: dict[str, Column], tokens: Column, *, targets: dict[str, DataFrame] | None = None,
                  power: float = 0.7, keep: float = 0.8, id_column: str = "doc_id", seed: int = 0) -> DataFrame:
    """Take documents so that about `keep` of all tokens remain, in the target shares of every attribute.

    `dims` names the attributes and how to get them from `docs`, `targets` the shares (value, share)
    of some; the others are flattened by `power`. Returns the rows taken with a struct `mix` (a column
    of that name is replaced): the attributes, tokens, probability, and weight, by which a document
    counts so that the shares hold exactly on average. The weight is over 1 where a cell has fewer
    tokens than it should: all its documents are taken. Null is an attribute value like any other.
    A document without tokens is taken with its cell's probability. Repeated rows share their fate.
    """
    kept = [c for c in docs.columns if c != "mix"]
    rows = docs.select(F.struct(*[docs[c] for c in kept]).alias("row"), F.xxhash64(F.lit(seed), docs[id_column]).alias("draw"),
                       F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"),
                       *[F.coalesce(value.cast("string"), F.lit(NONE)).alias(dim) for dim, value in dims.items()])
    ensure_checkpoint_dir(docs.sparkSession)
    cells = rows.groupBy(*dims).agg(F.sum("tokens").alias("tokens")).checkpoint()
    goals = {dim: (targets or {}).get(dim) or tempered_shares(cells, dim, power) for dim in dims}
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    rates = rake(cells, goals).select(*dims, F.when(F.col("tokens") > 0, F.col("weight") * keep * total / F.col("tokens")).otherwise(keep).alias("rate"))
    taken = F.least("rate", F.lit(1.0))
    chosen = rows.join(rates, list(dims)).where(F.pmod("draw", F.lit(1 << 30)) < taken * (1 << 30))
    return chosen.select("row.*", F.struct(*[F.when(F.col(d) != NONE, F.col(d)).alias(d) for d in dims], "tokens",
                                           taken.alias("probability"), F.try_divide(F.col("rate"), taken).alias("weight")).alias("mix"))
