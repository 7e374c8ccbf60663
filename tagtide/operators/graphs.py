"""Join-based iterative graph algorithms. Each iteration is materialized in the shared folder."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.frames import checkpointed, staged, union_all
from tagtide.operators.joins import Join, choose_join_strategy
from tagtide.operators.ranking import top_n_per_group


def find_forest_roots(
    edges: DataFrame, keys: Sequence[str] = (), join: Join | None = None
) -> DataFrame:
    """Resolve parent edges `(*keys, node, parent)`, one per node, to `(*keys, node, root, depth)`.

    A root is an ancestor with no parent edge. Nodes that lead into a cycle are excluded.
    Pointer jumping doubles the distance covered per iteration, so depth n takes log n iterations.
    """
    unresolved = staged(
        edges.select(*keys, "node", F.col("parent").alias("root"))
        .withColumn("depth", F.lit(1).cast("long"))
        .withColumn("arrived", F.lit(False))
    )
    resolved = []
    join = join or choose_join_strategy(unresolved)
    while True:
        ancestors = union_all([unresolved, *resolved]).select(
            *keys,
            F.col("node").alias("root"),
            F.struct("root", "depth", "arrived").alias("above"),
        )
        updated = staged(
            join(unresolved, ancestors, [*keys, "root"], "left").select(
                *keys,
                "node",
                F.coalesce("above.root", "root").alias("root"),
                (F.col("depth") + F.zeroifnull("above.depth")).alias("depth"),
                F.coalesce("above.arrived", F.lit(True)).alias("arrived"),
            )
        )
        resolved.append(updated.filter("arrived"))
        unresolved = updated.filter(~F.col("arrived"))
        # Each iteration resolves at least one node unless all remaining nodes lead into cycles.
        any_resolved, all_resolved = updated.agg(
            F.bool_or("arrived"), F.bool_and("arrived")
        ).first()
        if all_resolved or not any_resolved:
            return union_all(resolved).drop("arrived")


def connected_components(edges: DataFrame, join: Join | None = None) -> DataFrame:
    """Assign each node of the undirected edges `(a, b)` its component's minimum node as `label`.

    Each iteration links every node to its minimum neighbour, if smaller than itself, and contracts
    the resulting trees to their roots. Any two iterations at least halve the non-isolated nodes.
    """
    edges = staged(_orient_edges(edges))
    join = join or choose_join_strategy(edges)
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = labels.withColumn("label", F.col("node"))
    edges = edges.filter(F.col("a") != F.col("b"))
    while not edges.isEmpty():
        parents = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        root_labels = find_forest_roots(parents, join=join).select(
            "node", F.col("root").alias("label")
        )
        labels = _relabel(labels, root_labels, join, "label")
        contracted = _relabel(edges, root_labels, join, "a", "b").filter(
            F.col("a") != F.col("b")
        )
        edges = staged(_orient_edges(contracted).distinct())
    return labels


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def modularity_communities(
    edges: DataFrame, resolution: float = 1.0, min_gain: float = 0.002
) -> DataFrame:
    """Assign a community `label` to each node of the undirected edges `(a, b, weight)`.

    Uses greedy agglomeration with many merges per iteration: each community selects its
    best-scoring neighbour and merges into it if that neighbour is larger and is not itself merging
    into another. Communities therefore stay connected, and a hub absorbs only those with no better
    candidate. Stops when an iteration improves modularity by less than `min_gain`. The result is
    deterministic for integer weights.
    """
    reversed_edges = edges.select(
        F.col("b").alias("a"), F.col("a").alias("b"), "weight"
    )
    arcs = staged(edges.select("a", "b", "weight").unionByName(reversed_edges))
    labels = staged(
        arcs.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct()
    )
    total_weight = arcs.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return labels
    join = choose_join_strategy(labels)
    for seed in count():
        merges = checkpointed(
            _select_merges(arcs, total_weight / resolution, seed, join)
        )
        labels = _relabel(labels, merges, join, "label")
        if 2 * (merges.agg(F.sum("gain")).first()[0] or 0) < min_gain * total_weight:
            return labels
        contracted = _relabel(arcs, merges, join, "a", "b")
        arcs = staged(contracted.groupBy("a", "b").agg(F.sum("weight").alias("weight")))


def _select_merges(arcs: DataFrame, scale: float, seed: int, join: Join) -> DataFrame:
    """Select one iteration's merges `(node, label, gain)`. No community is both source and target."""
    a, b, size_a, size_b = map(F.col, ("a", "b", "size_a", "size_b"))
    sizes = arcs.groupBy("a").agg(F.sum("weight").cast("double"))
    with_source_size = join(
        arcs.filter(a != b), sizes.toDF("a", "size_a"), ["a"], "inner"
    )
    gains = (
        join(with_source_size, sizes.toDF("b", "size_b"), ["b"], "inner")
        .withColumn("gain", F.col("weight") - size_a * size_b / scale)
        .filter(F.col("gain") > 0)
    )
    score = F.col("gain") / F.sqrt(size_b)
    is_target_larger = (size_b > size_a) | ((size_b == size_a) & (b < a))
    best_targets = top_n_per_group(gains, ["a"], [score.desc(), b], 1)
    candidates = checkpointed(
        best_targets.filter(is_target_larger).select(a, b, "gain")
    )

    # Only the last merge in a chain would be accepted, so drop others pseudorandomly to break it up.
    sources = candidates.select(a.alias("b"), F.lit(True).alias("is_chained"))
    eligible = join(candidates, sources, ["b"], "left").filter(
        F.col("is_chained").isNull() | (F.xxhash64(a, F.lit(seed)) < 0)
    )
    accepted = join(eligible, eligible.select(a.alias("b")), ["b"], "left_anti")
    return accepted.select(a.alias("node"), b.alias("label"), "gain")


def _relabel(
    rows: DataFrame, new_labels: DataFrame, join: Join, *columns: str
) -> DataFrame:
    """Replace the nodes in `columns` with their `new_labels`, leaving unmatched nodes unchanged."""
    for column in columns:
        rows = (
            join(
                rows,
                new_labels.select("node", "label").toDF(column, "moved_to"),
                [column],
                "left",
            )
            .withColumn(column, F.coalesce("moved_to", column))
            .select(*rows.columns)
        )
    return rows
