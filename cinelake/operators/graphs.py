"""Graph algorithms built on joins and partial aggregations, without collecting adjacency lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cinelake.operators.joins import skew_safe_join
from cinelake.storage import materialize, release

# Number of iterations that share one plan, and so one shuffle of the edges, before lineage is truncated.
ITERATIONS_PER_PLAN = 5


def connected_components(
    edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Return (node, component), labelling each component by its minimum node. The minimum nodes are omitted.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), so a chain of n nodes
    needs about log n iterations and the number of edges never grows.
    """
    links = edges.select(
        F.greatest(source_col, target_col).alias("high"),
        F.least(source_col, target_col).alias("low"),
    )
    links = materialize(
        links.filter(F.col("high") != F.col("low")).distinct(), "components"
    )
    while not _is_star_forest(links):
        links = _checkpoint_iteration(
            links, _small_star(_large_star(links)), "components"
        )
    return links.toDF("node", "component")


def _checkpoint_iteration(
    previous_state: DataFrame, next_state: DataFrame, label: str
) -> DataFrame:
    """Materialize the next iteration's state and release the previous one."""
    checkpoint = materialize(next_state, label)
    release(previous_state)
    return checkpoint


def _min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", node_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    joined = skew_safe_join(edges, _min_neighbour(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined = skew_safe_join(edges, _min_neighbour(edges, "high"), "high")
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()


def bipartite_core(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return (kind, id, degree) for the k-core: the largest subgraph with no degree below `min_degree`.

    `edges` has two columns, whose names become the node kinds. Each iteration prunes nodes below
    `min_degree` and decrements their neighbours' degrees, until no such nodes remain. Spark broadcasts
    the pruned nodes when there are few, so only their edges are shuffled. The edge table is compacted
    whenever pruned edges make up at least a quarter of it.
    """
    kinds = edges.columns
    edges = materialize(edges.distinct(), "edges")
    endpoints = edges.unpivot([], kinds, "kind", "id")
    degrees = materialize(
        endpoints.groupBy("kind", "id").agg(F.count("*").alias("degree")), "degrees"
    )
    is_low_degree = F.col("degree") < min_degree
    n_stored_edges = edges.count()
    while not (
        low_degree_nodes := materialize(degrees.filter(is_low_degree), "weak")
    ).isEmpty():
        degree_updates = degrees.filter(~is_low_degree)
        for kind, neighbour_kind in (kinds, reversed(kinds)):
            pruned_nodes = low_degree_nodes.filter(F.col("kind") == kind).select(
                F.col("id").alias(kind)
            )
            pruned_edges = skew_safe_join(edges, pruned_nodes, kind, "semi")
            degree_updates = degree_updates.union(
                pruned_edges.select(F.lit(neighbour_kind), neighbour_kind, F.lit(-1))
            )
        # Previously pruned nodes have only decrements, so their sums are negative.
        remaining = degree_updates.groupBy("kind", "id").agg(
            F.sum("degree").alias("degree")
        )
        observation = Observation()
        remaining = remaining.filter(F.col("degree") > 0).observe(
            observation, F.zeroifnull(F.sum("degree")).alias("ends")
        )
        degrees = _checkpoint_iteration(degrees, remaining, "degrees")
        release(low_degree_nodes)
        if (n_active_edges := observation.get["ends"] / 2) <= 0.75 * n_stored_edges:
            active_edges = edges
            for kind in kinds:
                nodes = degrees.filter(F.col("kind") == kind).select(
                    F.col("id").alias(kind)
                )
                active_edges = skew_safe_join(active_edges, nodes, kind, "semi")
            edges = _checkpoint_iteration(edges, active_edges, "edges")
            n_stored_edges = n_active_edges
    return degrees


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run weighted PageRank on nodes (node) and edges (source, target, weight), returning (node, score).

    Dangling nodes (no outgoing edges) distribute their score uniformly. Their total is tracked in a
    virtual `pool` node, so each iteration is one join and one sum, with no global aggregate.
    """
    transitions = materialize(_build_transitions(nodes, edges), "moves")
    scores = _sum_incoming_scores(transitions.filter("pool"), F.col("share"))
    # The pool node also distributes the teleport probability, 1 - damping.
    contribution = F.col("share") * (
        damping * F.col("score") + F.when(F.col("pool"), 1 - damping).otherwise(0.0)
    )
    for iteration in range(1, iterations + 1):
        # Use a shuffle hash join to avoid sorting all edges in each iteration.
        scores = _sum_incoming_scores(
            skew_safe_join(transitions, scores.hint("shuffle_hash"), ["pool", "node"]),
            contribution,
        )
        if iteration % ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores, "scores")
    return scores.filter(~F.col("pool")).select("node", "score")


def _build_transitions(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Build the transition table: the `share` of its score that each (pool, node) sends to each (to_pool, target)."""
    outgoing_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("outgoing")
    )
    nodes = materialize(nodes.join(outgoing_weights, "node", "left"), "nodes")
    targets = nodes.select(
        F.col("node").alias("target"), F.col("outgoing").isNull().alias("dead_end")
    )
    uniform_share = F.lit(1 / max(nodes.count(), 1))
    from_pool = targets.withColumns(
        {"pool": F.lit(True), "node": F.lit(0), "share": uniform_share}
    )
    from_nodes = skew_safe_join(
        edges.withColumnRenamed("source", "node"), nodes, "node"
    ).select(
        F.lit(False).alias("pool"),
        "node",
        "target",
        (F.col("weight") / F.col("outgoing")).alias("share"),
    )
    to_nodes = skew_safe_join(from_nodes, targets, "target").unionByName(from_pool)
    # Score sent to a dangling node is also added to the pool. The pool always has a self-loop, even with zero weight.
    to_pool = (
        to_nodes.filter("dead_end or pool")
        .groupBy("pool", "node")
        .agg(F.sum(F.col("share") * F.col("dead_end").cast("int")).alias("share"))
        .withColumns({"target": F.lit(0), "to_pool": F.lit(True)})
    )
    return (
        to_nodes.drop("dead_end")
        .withColumn("to_pool", F.lit(False))
        .unionByName(to_pool)
    )


def _sum_incoming_scores(transitions: DataFrame, contribution: Column) -> DataFrame:
    return (
        transitions.groupBy("to_pool", "target")
        .agg(F.sum(contribution))
        .toDF("pool", "node", "score")
    )
