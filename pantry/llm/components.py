"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.session import ensure_checkpoint_dir

# A group with more than this share of all rows is joined by broadcast; there are at most 1,000 such groups.
LARGE_SHARE = 0.001


def with_groups(rows: DataFrame, key: str, value: Column) -> DataFrame:
    """`rows` with an aggregated `value` of their group by `key`, without gathering a large group in one task."""
    groups = rows.groupBy(F.col(key).alias("group_key")).agg(value, F.count("*").alias("group_rows")).checkpoint()
    limit = LARGE_SHARE * (groups.agg(F.sum("group_rows")).first()[0] or 0)
    large = F.broadcast(groups.where(F.col("group_rows") > limit))
    same = F.col(key) == F.col("group_key")
    spread = rows.join(large, same)
    others = rows.join(large, same, "left_anti").join(groups.where(F.col("group_rows") <= limit), same)
    return spread.union(others).drop("group_key", "group_rows")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Columns `node` and `component` (the smallest node reachable) for every node of `edges`.

    Each round hangs the larger neighbours of a node onto its smallest neighbour,
    then the smaller ones, which shortens every path about by half; it ends when
    all edges lead straight to a root. Only minima are gathered per node, so a
    node with very many edges is aggregated before it is shuffled, and each
    round is written to the shared checkpoint folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    stars = (edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
             .where("node > root").distinct().checkpoint())
    state = None
    while True:
        both = stars.union(stars.select("root", "node"))
        large = (with_groups(both, "node", F.min("root").alias("low"))
                 .where("root > node").select(F.col("root").alias("node"), F.least("low", "node").alias("root"))
                 .distinct().checkpoint())
        small = with_groups(large, "node", F.min("root").alias("low")).select(
            F.explode(F.array(F.struct(F.col("node").alias("node"), F.col("low").alias("root")),
                              F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("edge"))
        stars = small.select("edge.*").where("node > root").distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = stars.select(F.col("root").alias("node")).distinct()
    return stars.select("node", F.col("root").alias("component")).union(roots.select("node", F.col("node").alias("component")))
