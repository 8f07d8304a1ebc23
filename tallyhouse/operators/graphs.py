"""Join-based iterative graph algorithms that checkpoint to shared storage to truncate lineage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    lit,
    nullif,
    pmod,
    posexplode,
    struct,
)

from tallyhouse.operators.joins import (
    Join,
    fits_broadcast,
    choose_join_strategy,
    lookup_join,
)
from tallyhouse.sources.scratch import materialize, scratch_tables

# Target number of edges per adjacency list row, so a high-degree node is spread over many tasks.
LINKS_PER_ROW = 2_000

_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node of its ``component``. That root node has no row.

    ``edge_list`` has two node columns. Uses the alternating large-star and small-star algorithm
    (Kiveris et al., 2014), which converges in about log(n) iterations on a path of n nodes.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("child"),
        least(*edge_list.columns).alias("parent"),
    ).where(col("child") != col("parent"))

    with scratch_tables(edge_list.sparkSession, "components") as checkpoint:
        edges = checkpoint(edges.distinct())
        while not _is_star_forest(edges):
            # Neither step adds edges, so one size check is enough for both joins.
            join_fn = choose_join_strategy(edges)
            edges = checkpoint(
                _large_star(
                    materialize(_small_star(edges, join_fn)), join_fn
                ).distinct()
            )
        return materialize(edges.toDF("node", "component"))


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame, join_fn: Join) -> DataFrame:
    """Reattach each child to its parent's smallest parent, if there is one."""
    joined = join_fn(
        edges, _min_parents(edges).toDF("parent", "smallest"), ["parent"], "left"
    )
    return joined.select("child", coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame, join_fn: Join) -> DataFrame:
    """Keep only each child's smallest parent, and attach its other parents to that node."""
    joined = join_fn(edges, _min_parents(edges), ["child"], "inner")
    new_child = coalesce(nullif("parent", "smallest"), "child")
    return joined.select(new_child.alias("child"), col("smallest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every child has exactly one edge, which then leads to its component's root."""
    return (
        edges.select(posexplode(array("parent", "child")).alias("is_child", "node"))
        .groupBy("node")
        .agg(F.max("is_child").alias("is_child"), count("*").alias("edges"))
        .where("is_child = 1 AND edges > 1")
        .isEmpty()
    )


def weighted_pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank on an undirected graph.

    ``edges`` should be materialized and have the columns ``a``, ``b`` and ``weight``. Returns each
    ``node`` with its number of ``neighbours``, total ``link_weight`` and ``score``.
    """

    def make_edge(source: str, target: str) -> Column:
        return struct(col(source).alias("node"), col(target).alias("target"))

    directed_edges = edges.select(
        inline(array(make_edge("a", "b"), make_edge("b", "a"))), "weight"
    )
    degree_aggs = count("*").alias("neighbours"), F.sum("weight").alias("link_weight")
    nodes = materialize(directed_edges.groupBy("node").agg(*degree_aggs))
    num_nodes = max(nodes.count(), 1)
    can_broadcast_scores = fits_broadcast(nodes)

    num_chunks = ceil(col("neighbours") / LINKS_PER_ROW).cast("int")
    transition_prob = (col("weight") / col("link_weight")).alias("share")
    adjacency = (
        lookup_join(directed_edges, nodes, ["node"], "inner")
        .groupBy("node", pmod(F.hash("target"), num_chunks).alias("part"))
        .agg(collect_list(struct("target", transition_prob)).alias("targets"))
        .persist()
    )
    chunks = materialize(adjacency.select("node", "part"))

    def join_scores(scores: DataFrame) -> DataFrame:
        """Join the scores to the cached adjacency lists without reshuffling the lists."""
        if can_broadcast_scores:
            return adjacency.join(broadcast(scores), "node")
        return adjacency.join(
            chunks.join(scores, "node").hint("shuffle_hash"), ["node", "part"]
        )

    scores = nodes.select("node", lit(1 / num_nodes).alias("score"))
    contribution_sum = F.sum(col("score") * col("share"))
    try:
        for iteration in range(1, iterations + 1):
            scores = (
                join_scores(scores)
                .select(inline("targets"), "score")
                .groupBy(col("target").alias("node"))
                .agg(
                    ((1 - damping) / num_nodes + damping * contribution_sum).alias(
                        "score"
                    )
                )
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
    finally:
        adjacency.unpersist()
    return nodes.join(scores, "node")
