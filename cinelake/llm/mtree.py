"""Exact top-k inner-product search in a forest of M-trees (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so each vector is augmented with a coordinate that gives all vectors
in its tree the same norm. Maximizing the inner product then minimizes the Euclidean distance, and the
triangle inequality applies. Distances are used only for pruning; results are ranked by integer score.

Vectors are hash-partitioned by id into trees of bounded size, so duplicate vectors do not cause skew.
Each task searches one tree for one block of queries, and Spark merges the top k results from every tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cinelake.llm import batches
from cinelake.operators.ranking import top_k
from cinelake.storage import materialize

QUERY_BATCH_SIZE = 512
TASKS_PER_CORE = 16
# Squared norms below this limit guarantee that inner products do not overflow int64.
MAX_SQUARED_NORM = 9.2e18

_PAGE_SCHEMA = (
    "tree long, page long, is_leaf boolean, refs array<long>, vectors array<long>, "
    "radii array<double>, parent_distances array<double>"
)
_HIT_SCHEMA = "query_id long, id long, score long"
_NO_SCORE = -np.iinfo(np.int64).max


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component to floor(scale * x) as a long. Null and non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(vector, quantize_component)


def build_index(
    vectors: DataFrame, tree_rows: int = 16_384, page_rows: int = 48
) -> DataFrame:
    """Index integer (id, vector) rows and return a table of pages that can be persisted and reused.

    Each page entry holds a vector and its distance to the page's routing vector. In leaf pages, `refs`
    holds vector ids; in internal pages it holds child page ids, each with its subtree's covering radius.

    Rows are skipped if the id, the vector or any component is null, or if the squared norm overflows
    int64. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically
    greatest vector. Other columns are ignored, and an empty input produces no pages.
    """
    if page_rows < 4:
        raise ValueError("a page must hold at least four entries")
    partitioned, _ = _hash_partition(vectors, tree_rows, "tree")
    return materialize(
        partitioned.groupBy("tree").applyInArrow(
            lambda rows: _build_tree(rows, page_rows), _PAGE_SCHEMA
        ),
        "pages",
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return (query_id, rank, id, score) for each query's top `k` inner products, or all if there are fewer.

    Ties are broken by ascending id. `queries` has (id, vector) and follows the input rules of `build_index`.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_blocks, n_blocks = _hash_partition(queries, block_rows, "block")
    n_trees = (index.agg(F.max("tree")).first()[0] or 0) + 1

    def group_by_tile(rows: DataFrame) -> GroupedData:
        # Repartition explicitly: Spark would coalesce tiles by data size, which underestimates their compute cost.
        n_tasks = min(
            n_trees * n_blocks,
            TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism,
        )
        task = F.pmod(F.col("block") * n_trees + F.col("tree"), F.lit(n_tasks)).cast(
            "int"
        )
        return (
            rows.withColumn("task", task)
            .repartitionById(n_tasks, "task")
            .groupBy("task", "tree", "block")
        )

    pages = index.withColumn("block", _explode_indices(n_blocks))
    query_blocks = query_blocks.withColumn("tree", _explode_indices(n_trees))
    tiles = group_by_tile(pages).cogroup(group_by_tile(query_blocks))
    hits = tiles.applyInArrow(
        lambda tree, block: _search_tile(tree, block, k, skip_own_id), _HIT_SCHEMA
    )
    return top_k(hits, ["query_id"], [F.desc("score"), "id"], k).select(
        "query_id", "rank", "id", "score"
    )


def _explode_indices(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _hash_partition(
    vectors: DataFrame, partition_rows: int, partition_column: str
) -> tuple[DataFrame, int]:
    """Hash valid rows into partitions of about `partition_rows`, and return them with the partition count."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid = vectors.filter(F.col("id").isNotNull() & (squared_norm < MAX_SQUARED_NORM))
    rows = valid.groupBy(F.col("id").cast("long").alias("id")).agg(
        F.max("vector").cast("array<long>").alias("vector")
    )
    n_partitions = max(math.ceil(vectors.count() / partition_rows), 1)
    return (
        rows.withColumn(
            partition_column, F.pmod(F.xxhash64("id"), F.lit(n_partitions))
        ),
        n_partitions,
    )


def _to_padded_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert a list column to a zero-padded matrix with one row per list."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), max(lengths.max(), 1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _build_tree(rows: pa.Table, page_rows: int) -> pa.Table:
    """Bulk-load an M-tree bottom-up, grouping nearby entries into pages at each level. The root is the last page."""
    rows = rows.sort_by("id")
    vectors = _to_padded_matrix(rows["vector"])
    refs = rows["id"].to_numpy()
    squared_norms = np.square(vectors, dtype=float).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    entries, radii, descendants = (
        np.arange(len(points)),
        np.zeros(len(points)),
        np.arange(len(points))[:, None],
    )
    pages = []
    while not pages or len(entries) > 1:
        is_leaf, parents = not pages, []
        for members in _split_by_proximity(
            points[entries], np.arange(len(entries)), page_rows
        ):
            covered = np.concatenate([descendants[member] for member in members])
            routing_idx = covered[
                _distances(points[covered], points[covered].mean(axis=0)).argmin()
            ]
            parents.append(
                (
                    routing_idx,
                    _distances(points[covered], points[routing_idx]).max(),
                    len(pages),
                    covered,
                )
            )
            pages.append(
                {
                    "tree": rows["tree"][0].as_py(),
                    "page": len(pages),
                    "is_leaf": is_leaf,
                    "refs": refs[members],
                    "vectors": vectors[entries[members]].ravel(),
                    "radii": radii[members],
                    "parent_distances": _distances(
                        points[entries[members]], points[routing_idx]
                    ),
                }
            )
        *columns, descendants = zip(*parents)
        entries, radii, refs = map(np.array, columns)
    return pa.Table.from_pylist(pages)


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - point, axis=1)


def _split_by_proximity(
    points: np.ndarray, members: np.ndarray, max_size: int
) -> Iterator[np.ndarray]:
    """Recursively split along the axis between two distant points until each group fits `max_size`.

    Each side gets at least a quarter of the points, even if they are identical.
    """
    if len(members) <= max_size:
        yield members
        return
    subset = points[members]
    pivot = subset[_distances(subset, subset[0]).argmax()]
    projections = subset @ (subset[_distances(subset, pivot).argmax()] - pivot)
    min_size = max(len(subset) // 4, 2)
    split_idx = np.clip(
        np.count_nonzero(projections < (projections.min() + projections.max()) / 2),
        min_size,
        len(subset) - min_size,
    )
    for side in np.split(members[np.argsort(projections, kind="stable")], [split_idx]):
        yield from _split_by_proximity(points, side, max_size)


class MTree:
    """An M-tree with its pages stored as arrays. `n_products` counts the inner products computed by searches."""

    def __init__(self, pages: pa.Table):
        pages = pages.sort_by("page")
        self.is_leaf = pages["is_leaf"].to_numpy()
        self.refs = _to_padded_matrix(pages["refs"])
        self.radii = _to_padded_matrix(pages["radii"])
        n_entries = pages["refs"].combine_chunks().value_lengths().to_numpy()
        self.is_filled = np.arange(self.refs.shape[1]) < n_entries[:, None]
        self.parent_distances = _to_padded_matrix(pages["parent_distances"])
        self.vectors = _to_padded_matrix(pages["vectors"]).reshape(*self.refs.shape, -1)
        self.squared_length = np.square(self.vectors, dtype=float).sum(axis=2).max()
        self.n_products = 0

    def best_first(
        self, queries: np.ndarray, k: int, exclude_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `k` ids and scores, using a vectorized best-first search with a queue per query.

        A query visits the queued page with the smallest lower bound until that bound exceeds its k-th distance.
        Entries are pruned before scoring by the triangle inequality on distances to the page's routing vector.
        """
        n_dims = self.vectors.shape[2]
        queries = np.pad(queries, ((0, 0), (0, max(n_dims - queries.shape[1], 0))))[
            :, :n_dims
        ]
        squared_norm_sums = (
            np.square(queries, dtype=float).sum(axis=1) + self.squared_length
        )
        tolerance = 1e-6 * np.sqrt(squared_norm_sums)
        ids = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), _NO_SCORE)
        search_radii = np.full(len(queries), np.finfo(float).max)
        queue = np.full((len(queries), len(self.refs)), np.inf)
        routing_distances = np.zeros_like(queue)
        queue[:, -1] = 0
        while True:
            page = queue.argmin(axis=1)
            active = np.flatnonzero(
                queue[np.arange(len(queries)), page] <= search_radii
            )
            if not len(active):
                return ids, scores
            page = page[active]
            queue[active, page] = np.inf
            lower_bound = (
                np.abs(
                    routing_distances[active, page][:, None]
                    - self.parent_distances[page]
                )
                - self.radii[page]
            )
            active_idx, entry = np.nonzero(
                self.is_filled[page] & (lower_bound <= search_radii[active, None])
            )
            query, page = active[active_idx], page[active_idx]
            score = np.einsum("ij,ij->i", queries[query], self.vectors[page, entry])
            ref = self.refs[page, entry]
            self.n_products += len(score)

            internal = np.flatnonzero(~self.is_leaf[page])
            distance = np.sqrt(
                np.maximum(
                    squared_norm_sums[query[internal]] - 2.0 * score[internal], 0
                )
            )
            routing_distances[query[internal], ref[internal]] = distance
            queue[query[internal], ref[internal]] = (
                distance - self.radii[page[internal], entry[internal]]
            )

            is_hit = self.is_leaf[page] & (score >= scores[query, -1])
            if exclude_ids is not None:
                is_hit &= ref != exclude_ids[query]
            updated = _merge_hits(
                ids, scores, query[is_hit], ref[is_hit], score[is_hit]
            )
            with_k_hits = updated[scores[updated, -1] > _NO_SCORE]
            search_radii[with_k_hits] = (
                np.sqrt(
                    np.maximum(
                        squared_norm_sums[with_k_hits] - 2.0 * scores[with_k_hits, -1],
                        0,
                    )
                )
                + tolerance[with_k_hits]
            )


def _merge_hits(
    ids: np.ndarray,
    scores: np.ndarray,
    hit_queries: np.ndarray,
    hit_ids: np.ndarray,
    hit_scores: np.ndarray,
) -> np.ndarray:
    """Merge new hits into each query's top k in place, and return the indices of the affected queries."""
    updated, k = np.unique(hit_queries), ids.shape[1]
    all_queries = np.concatenate([np.repeat(updated, k), hit_queries])
    all_ids = np.append(ids[updated], hit_ids)
    all_scores = np.append(scores[updated], hit_scores)
    order = np.lexsort((all_ids, -all_scores, all_queries))
    top_indices = order[
        batches.run_offsets(all_queries[order])[:-1, None] + np.arange(k)
    ]
    ids[updated], scores[updated] = all_ids[top_indices], all_scores[top_indices]
    return updated


def _search_tile(
    pages: pa.Table, queries: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if len(pages) and len(queries):
        tree = MTree(pages)
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = queries.slice(start, QUERY_BATCH_SIZE)
            query_ids = batch["id"].to_numpy()
            ids, scores = tree.best_first(
                _to_padded_matrix(batch["vector"]),
                k,
                query_ids if skip_own_id else None,
            )
            hits.append(
                np.stack([np.repeat(query_ids, k), ids.ravel(), scores.ravel()])[
                    :, scores.ravel() > _NO_SCORE
                ]
            )
    return pa.table(
        list(np.ascontiguousarray(np.hstack(hits))), ["query_id", "id", "score"]
    )
