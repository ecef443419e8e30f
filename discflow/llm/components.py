"""Connected components of a large graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 100_000


def in_few_parts(stored: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """A stored table of short rows in as many partitions as its size needs.

    Otherwise a small table keeps the partitions of the large one it came from,
    and every exchange after it writes files for each of them.
    """
    return stored.coalesce(1 + stored.count() // rows_per_task)


def components(links: DataFrame) -> DataFrame:
    """Columns node and component, the smallest node reachable, from links (a, b).

    Every node is moved to the smallest node around it, first from above, then
    from below, until nothing moves. Only minima are gathered per node, never
    lists of neighbours, so a hub of any degree is safe. Each step is
    checkpointed, and goes on in as few tasks as the remaining pairs need. Nodes without a link to another node are not returned.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    pairs = links.select(high.alias("node"), low.alias("component")).where("node != component").distinct()
    seen = None
    while True:
        both = pairs.union(pairs.select(F.col("component"), F.col("node"))).toDF("u", "v")
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        ends = F.explode(F.array("u", "v")).alias("node")
        pairs = (large.join(smallest, "u").select(ends, F.col("m").alias("component"))
                 .where("node != component").distinct().checkpoint())
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == seen:
            return pairs
        seen = state
        pairs = pairs.coalesce(1 + state[0] // ROWS_PER_TASK)
