"""Exact top-k inner product search, using a pivot table to prune candidates (LAESA; Micó et al., 1994).

Each vector's distances to a set of pivots are computed once. By the triangle inequality, the largest difference
between a query's and a candidate's pivot distances is a lower bound on the distance d between them. Since
2<q, x> = |q|^2 + |x|^2 - d^2, this gives an upper bound on their score. Candidates are scored in descending order of
upper bound, until the next bound is below the k-th best score.

Queries and candidates are each partitioned into blocks of bounded size. A task searches one candidate block for one
query block, and only its top k results per query are shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from panelcast.llm.batches import to_list_array
from panelcast.sources.workspace import materialize

NUM_PIVOTS = 32
PIVOT_SAMPLE_SIZE = 2048
CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 8_192

# Below this squared norm, inner products cannot overflow int64.
_MAX_SQUARED_NORM = 2.0**62
# Safety margin added to score bounds, as a fraction of the squared norms; far larger than any rounding error.
_PRUNING_TOLERANCE = 1e-9


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Return floor(scale * x) for each component x; a component that is null, not finite or too large becomes null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < _MAX_SQUARED_NORM, floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    n_pivots: int = NUM_PIVOTS,
    pivot_sample: int = PIVOT_SAMPLE_SIZE,
    block_sizes: tuple[int, int] = (QUERIES_PER_BLOCK, CANDIDATES_PER_BLOCK),
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top k candidates, or all if there are fewer.

    Both inputs need a `vec_id` and an integer `vector`. A query never matches the candidate with the same id, and ties
    are broken by the smaller id. Pivots are selected from `pivot_sample` candidates, which only affects performance.

    Rows are dropped if their id, their vector or any component is null, or if their norm is at least 2**31, where
    scores could overflow. Duplicate ids keep the lexicographically smallest vector. Shorter vectors are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(_clean_vectors(queries))
    candidates = materialize(_clean_vectors(candidates))
    sample = candidates.orderBy(xxhash64("vec_id")).limit(pivot_sample).toArrow()
    pivots = select_farthest_first_pivots(
        _to_padded_matrix(sample["vector"].combine_chunks()).astype(float), n_pivots
    )
    add_distances = partial(_with_pivot_distances, pivots=pivots)

    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    block_counts = {
        "query_block": queries.count() // block_sizes[0] + 1,
        "candidate_block": max(candidates.count() // block_sizes[1] + 1, parallelism),
    }

    def replicate_to_blocks(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        with_distances = df.mapInArrow(
            add_distances, "vec_id long, vector array<long>, distances array<double>"
        )
        return with_distances.select(
            "*",
            lit(block_col == "query_block").alias("is_query"),
            pmod(xxhash64("vec_id"), lit(block_counts[block_col]))
            .cast("int")
            .alias(block_col),
            explode(sequence(lit(0), lit(block_counts[other_block_col] - 1))).alias(
                other_block_col
            ),
        )

    def search_block(block: pa.Table) -> pa.Table:
        return _search_block(block, k)

    block_grid = replicate_to_blocks(queries, *block_counts).unionByName(
        replicate_to_blocks(candidates, *reversed(block_counts))
    )
    # The search is CPU-bound, so set the partition count explicitly instead of letting data size determine it.
    n_partitions = max(
        parallelism, int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    groups = block_grid.repartition(n_partitions, *block_counts).groupBy(*block_counts)
    block_results = groups.applyInArrow(
        search_block, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return block_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _clean_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = df.filter(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def select_farthest_first_pivots(points: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by starting at the origin and repeatedly adding the point farthest from its nearest pivot."""
    pivots = [np.zeros(points.shape[1])]
    min_distances = np.full(len(points), np.inf)
    while len(pivots) < min(n_pivots, len(points) + 1):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - pivots[-1], axis=1)
        )
        pivots.append(points[min_distances.argmax()])
    return np.array(pivots)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per vector and one column per pivot."""
    n_dims = max(vectors.shape[1], pivots.shape[1])
    vectors, pivots = (
        np.pad(matrix.astype(float), ((0, 0), (0, n_dims - matrix.shape[1])))
        for matrix in (vectors, pivots)
    )
    return np.column_stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
    )


def _with_pivot_distances(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distances = pivot_distances(_to_padded_matrix(batch["vector"]), pivots)
        yield batch.append_column(
            "distances",
            to_list_array(distances.ravel(), np.arange(len(batch) + 1) * len(pivots)),
        )


class PivotTable:
    """One block of candidates with their pivot distances. `evaluated` counts the inner products computed."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.by_pivot = np.ascontiguousarray(distances.T)
        self.squared_norms = np.square(vectors, dtype=float).sum(axis=1)
        self.evaluated = 0

    def search(
        self, query_id: int, query: np.ndarray, distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k candidates, in descending score order."""
        upper_bounds = self._score_bounds(query, distances)
        pending = np.argsort(-upper_bounds)
        pending = pending[self.ids[pending] != query_id]
        ids = self.ids[:0]
        scores = np.empty(0, np.int64)
        batch_size = k
        while len(pending):
            rows = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            self.evaluated += len(rows)
            batch_scores = np.einsum("ij,j->i", self.vectors[rows], query)
            meets_cutoff = (
                batch_scores >= scores[-1] if len(scores) == k else slice(None)
            )
            ids = np.append(ids, self.ids[rows[meets_cutoff]])
            scores = np.append(scores, batch_scores[meets_cutoff])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            pending = pending[upper_bounds[pending] >= scores[-1]]
        return ids, scores

    def _score_bounds(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        lower_bounds = np.zeros(len(self.ids))
        for candidate_distances, query_distance in zip(self.by_pivot, distances):
            np.maximum(
                lower_bounds,
                np.abs(candidate_distances - query_distance),
                out=lower_bounds,
            )
        lower_bounds = np.maximum(
            lower_bounds - _PRUNING_TOLERANCE * distances.max(), 0
        )
        squared_norms = self.squared_norms + np.square(query, dtype=float).sum()
        return (squared_norms * (1 + _PRUNING_TOLERANCE) - lower_bounds**2) / 2


def _search_block(block: pa.Table, k: int) -> pa.Table:
    ids = block["vec_id"].to_numpy()
    is_query = block["is_query"].to_numpy()
    vectors, distances = (
        _to_padded_matrix(block[name].combine_chunks())
        for name in ("vector", "distances")
    )
    pivot_table = PivotTable(ids[~is_query], vectors[~is_query], distances[~is_query])
    results = [
        pivot_table.search(ids[row], vectors[row], distances[row], k)
        for row in np.flatnonzero(is_query)
    ]
    top_ids, scores = (
        np.concatenate(column) for column in zip((ids[:0], ids[:0]), *results)
    )
    counts = np.array([len(result_ids) for result_ids, _ in results], np.int64)
    return pa.table(
        {
            "query_id": np.repeat(ids[is_query], counts),
            "vec_id": top_ids,
            "score": scores,
        }
    )


def _to_padded_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one zero-padded row per list."""
    lengths = list_array.value_lengths().to_numpy()
    values = list_array.flatten().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
