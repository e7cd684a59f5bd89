"""Approximate nearest neighbours with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantised separately, and each pair of centroids defines a cell. A
query probes cells in order of summed distance until it has enough candidates, which are then
reranked by exact distance. The search depth is tuned against brute force when the index is built,
so the target recall holds for any data distribution and size.

Entries are partitioned into shards of bounded size, and a large cell can span several shards.
Queries are routed to the shards that hold their cells and processed there in blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    xxhash64,
)

from bookgauge.llm.ragged import RaggedArray, concat_ranges
from bookgauge.llm.sampling import sample
from bookgauge.llm.workers import Columns, add_columns, map_batches, map_groups
from bookgauge.operators.joins import get_shuffle_partitions
from bookgauge.sources.scratch import materialize

# Approximate entries per cell. Cells grow beyond this once the codebooks reach `max_centroids`.
TARGET_ROWS_PER_CELL = 8

# Limits on the entries a task holds in memory and the queries it compares with them at once.
TARGET_ROWS_PER_SHARD = 8192
QUERY_BLOCK_SIZE = 256

# A shard emits `k` entries per query, so it must hold many times that to reduce the data volume.
MIN_SHARD_ROWS_PER_NEIGHBOUR = 50


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, num_centroids: int) -> Codebooks:
        """Fit k-means on each half, using the first vectors as initial centroids."""
        return cls(
            *(_fit_k_means(half, num_centroids) for half in _split_subvectors(vectors))
        )

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each half of each vector to that half's centroids."""
        first, second = _split_subvectors(vectors)
        return _squared_distances(first, self.first), _squared_distances(
            second, self.second
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the nearest cell for each vector."""
        first, second = self.distances(vectors)
        return first.argmin(axis=1) * len(self.second) + second.argmin(axis=1)

    def traverse(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first, using a heap over the two sorted distance lists."""
        first, second = (half[0] for half in self.distances(vector[None]))
        rows, columns = (
            half.argsort(kind="stable").tolist() for half in (first, second)
        )
        row_dists = first[rows].tolist()
        column_dists = second[columns].tolist()
        frontier = [(row_dists[0] + column_dists[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(frontier, (row_dists[i] + column_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(frontier, (row_dists[i + 1] + column_dists[0], i + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """Vectors and their cells (`entries`), of which each query reranks at least `depth`."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    depth: int


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.97
) -> DataFrame:
    """Return each query's `k` nearest embeddings as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need an integer `vec_id` and an `embedding`; other columns are ignored. `score` is
    the exact Euclidean distance, and ties are broken by the smaller id. Rows with the query's own
    id are excluded. Duplicate embedding rows are separate candidates, while queries are
    deduplicated by id, keeping the lexicographically smallest vector.

    A row is skipped if its id is null, or if its vector is null, is zero, contains a null or
    non-finite component, or does not have the most common dimension. The result is empty if either
    input has no valid rows.
    """
    index = build_index(embeddings, k, recall)
    if index is None:
        schema = "query_id bigint, rank int, vec_id bigint, score double"
        return embeddings.sparkSession.createDataFrame([], schema)
    return search(index, queries, k)


def build_index(
    embeddings: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    max_centroids: int = 512,
    sample_size: int = 10_000,
    num_tuning_queries: int = 256,
) -> MultiIndex | None:
    """Build an index over all valid rows, or return None if there are none.

    Centroids are fitted on at most `sample_size` vectors. For `num_tuning_queries` of these, the
    true `k` nearest neighbours among all rows are used to tune the search depth to `recall`.
    """
    valid_df = _filter_valid_embeddings(embeddings)
    dim_counts = valid_df.groupBy(size("embedding").alias("length")).count()
    most_common_dim = dim_counts.orderBy(desc("count"), "length").first()
    if most_common_dim is None:
        return None
    vectors = valid_df.where(size("embedding") == most_common_dim.length)
    sampled = np.array(
        sample(vectors, col("embedding"), col("embedding"), sample_size), float
    )
    num_centroids = min(
        isqrt(most_common_dim["count"] // TARGET_ROWS_PER_CELL) + 1, max_centroids
    )
    codebooks = Codebooks.fit(sampled, num_centroids)

    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        return ([codebooks.cells(_to_matrix(batch))] for batch in batches)

    quantised = add_columns(vectors, "cell int", assign_cells, col("embedding"))
    entries = materialize(
        quantised.withColumn("lot", xxhash64(monotonically_increasing_id()))
    )
    counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    depth = _tune_search_depth(
        entries, codebooks, sizes, sampled[-num_tuning_queries:], k, recall
    )
    return MultiIndex(entries, codebooks, sizes, depth)


def search(index: MultiIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Search the index for each query's `k` nearest entries; see `nearest_neighbours`."""
    spark = queries.sparkSession
    sizes = index.cell_sizes
    codebooks = index.codebooks
    balanced_rows = ceil(sizes.sum() / (4 * get_shuffle_partitions(spark)))
    shard_rows = min(
        max(balanced_rows, MIN_SHARD_ROWS_PER_NEIGHBOUR * k), TARGET_ROWS_PER_SHARD
    )
    layout = {
        "cell": np.arange(len(sizes)),
        "first": np.cumsum(sizes) - sizes,
        "size": sizes,
    }
    # Safe to broadcast: the layout has one row per centroid pair, regardless of the entry count.
    with_layout = index.entries.join(
        broadcast(spark.createDataFrame(pa.table(layout))), "cell"
    )
    shard_expr = f"(first + pmod(lot, size)) div {shard_rows} AS shard"
    entries = with_layout.selectExpr(
        shard_expr, "false AS is_query", "vec_id", "embedding", "cell"
    )

    dimensions = codebooks.first.shape[1] + codebooks.second.shape[1]
    queries_by_id = (
        _filter_valid_embeddings(queries)
        .where(size("embedding") == dimensions)
        .groupBy("vec_id")
    )
    depth = count("*") + max(index.depth, k)
    unique_queries = queries_by_id.agg(
        F.min("embedding").alias("embedding"), depth.alias("depth")
    )
    probes = _route_queries_to_shards(
        unique_queries.repartition(get_shuffle_partitions(spark)), index, shard_rows
    )

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _rerank_shard(batches, k)

    combined = entries.unionByName(probes.withColumn("is_query", lit(True)), True)
    schema = "query_id bigint, vec_id bigint, score double"
    candidates = map_groups(combined, "shard", "is_query", schema, rerank)
    return _top_k_per_query(candidates, k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    # Spark orders NaN above infinity, so the upper bound also rejects NaN.
    is_valid = (
        col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    return df.where(is_valid).select(col("vec_id").cast("bigint"), "embedding")


def _tune_search_depth(
    entries: DataFrame,
    codebooks: Codebooks,
    cell_sizes: np.ndarray,
    queries: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Return the number of entries these queries must scan to reach the target recall."""

    def brute_force_search(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            mask = np.ones((len(queries), len(batch)), bool)
            vectors = _to_matrix(batch["embedding"])
            query_idx, entry_idx, scores = _find_k_nearest(
                queries, vectors, ids, mask, k + 1
            )
            yield query_idx, ids[entry_idx], scores, batch["cell"].take(entry_idx)

    schema = "query_id bigint, vec_id bigint, score double, cell int"
    # Each query is also an index entry, so drop its top result, which is the query itself.
    ground_truth = _top_k_per_query(
        map_batches(entries, schema, brute_force_search), k + 1
    ).where("rank > 1")
    first, second = codebooks.distances(queries)
    scan_counts = [0]
    for query_idx, cells in (
        ground_truth.groupBy("query_id").agg(collect_list("cell")).collect()
    ):
        cell_dists = np.add.outer(first[query_idx], second[query_idx]).ravel()
        scan_counts += [
            cell_sizes[cell_dists < cell_dists[cell]].sum() for cell in cells
        ]
    return int(np.quantile(scan_counts, recall, method="higher")) + 1


def _route_queries_to_shards(
    queries: DataFrame, index: MultiIndex, shard_rows: int
) -> DataFrame:
    """Return one row per query and shard to probe, listing the query's cells in that shard."""
    index_broadcast = queries.sparkSession.sparkContext.broadcast(
        (index.codebooks, index.cell_sizes)
    )

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        codebooks, sizes = index_broadcast.value
        size_by_cell = sizes.tolist()
        ends = np.cumsum(sizes)
        for batch in batches:
            for row, vector in enumerate(_to_matrix(batch["embedding"])):
                cells, remaining = [], batch["depth"][row].as_py()
                for cell in filter(
                    size_by_cell.__getitem__, codebooks.traverse(vector)
                ):
                    cells.append(cell)
                    remaining -= size_by_cell[cell]
                    if remaining <= 0:
                        break
                cells = np.sort(cells)
                first_shards = (ends[cells] - sizes[cells]) // shard_rows
                spans = (ends[cells] - 1) // shard_rows - first_shards + 1
                shards, counts = np.unique(
                    concat_ranges(first_shards, spans), return_counts=True
                )
                query = batch.select(["vec_id", "embedding"]).take(
                    np.full(len(shards), row)
                )
                cells_by_shard = RaggedArray.of_lengths(np.repeat(cells, spans), counts)
                yield *query.columns, shards, cells_by_shard.to_lists()

    passthrough_ddl = queries.select("vec_id", "embedding").schema.toNullable().toDDL()
    return map_batches(
        queries, f"{passthrough_ddl}, shard bigint, cells array<int>", route
    )


def _rerank_shard(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[Columns]:
    """Buffer a shard's entries, which arrive first, then rerank them for each block of queries."""
    entry_batches = []
    for batch in batches:
        entry_count = batch["is_query"].false_count
        if entry_count:
            entry_batches.append(batch[:entry_count])
        if not entry_batches or entry_count == len(batch):
            continue
        entries = pa.concat_batches(entry_batches)
        ids = entries["vec_id"].to_numpy()
        vectors = _to_matrix(entries["embedding"])
        cells, entry_cell_idx = np.unique(
            entries["cell"].to_numpy(), return_inverse=True
        )
        for start in range(entry_count, len(batch), QUERY_BLOCK_SIZE):
            block = batch[start : start + QUERY_BLOCK_SIZE]
            query_ids = block["vec_id"].to_numpy()
            query_cells = RaggedArray.of_lists(block["cells"])
            query_cells = query_cells.where(np.isin(query_cells.values, cells))
            is_probed = (
                query_cells.histograms(
                    cells.searchsorted(query_cells.values), len(cells)
                )
                > 0
            )
            mask = is_probed[:, entry_cell_idx] & (query_ids[:, None] != ids)
            query_idx, entry_idx, scores = _find_k_nearest(
                _to_matrix(block["embedding"]), vectors, ids, mask, k
            )
            yield query_ids[query_idx], ids[entry_idx], scores


def _find_k_nearest(
    queries: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    candidate_mask: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return query indices, vector indices and exact distances for the `k` nearest candidates.

    Candidates are prefiltered with a matrix product, using a tolerance for its cancellation error.
    """
    approx_dists = np.where(
        candidate_mask, _squared_distances(queries, vectors), np.inf
    )
    kth = min(k, len(vectors)) - 1
    tolerance = 1e-9 * (
        np.square(queries).sum(axis=1) + np.square(vectors).sum(axis=1).max()
    )
    cutoffs = np.partition(approx_dists, kth, axis=1)[:, kth] + tolerance
    results = []
    for query_idx, shortlisted in enumerate(
        candidate_mask & (approx_dists <= cutoffs[:, None])
    ):
        rows = np.flatnonzero(shortlisted)
        exact_dists = np.sqrt(
            np.square(vectors[rows] - queries[query_idx]).cumsum(axis=1)[:, -1]
        )
        top_k = np.lexsort((ids[rows], exact_dists))[:k]
        results.append(
            (np.full(len(top_k), query_idx), rows[top_k], exact_dists[top_k])
        )
    return tuple(map(np.concatenate, zip(*results)))


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.withColumn("rank", rank).where(col("rank") <= k)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norms = np.add.outer(np.square(left).sum(axis=1), np.square(right).sum(axis=1))
    return norms - 2 * left @ right.T


def _fit_k_means(
    points: np.ndarray, num_centroids: int, iterations: int = 12
) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    for _ in range(iterations):
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        for cluster in np.unique(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
    return centroids
