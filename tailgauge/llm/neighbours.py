"""Euclidean nearest neighbour search using multi-probe LSH with exact re-ranking.

Vectors are hash-partitioned by id into bounded-size blocks, each with its own hash tables. This
spreads a skewed bucket across all tasks and keeps exact distance computation local: candidates are
never shuffled, only each block's top k per query. Queries are partitioned into blocks too.

Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. Rows are dropped if their
id is null or their vector is null, empty, zero, or has a null or non-finite component. Rows are
deduplicated by id, keeping the lexicographically smallest vector. Only vectors of the same
dimension are compared.
"""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tailgauge.llm.batches import concat_ranges
from tailgauge.llm.multiprobe import CANDIDATE_PROBES_PER_TABLE, LshHasher, LshConfig
from tailgauge.operators.lineage import materialize
from tailgauge.operators.partitions import repartition_by_keys

_TABLES = 16
_MAX_PROBES = _TABLES * CANDIDATE_PROBES_PER_TABLE // 2
_WIDTH_GROWTH_FACTOR = 1.15

# Approximate number of values per block, including the per-vector overhead for hashes.
_BLOCK_NUMBERS = 2**22
_HASH_NUMBERS = 3 * _TABLES
_HASH_BATCH_SIZE = 4096

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    hashing: LshConfig | None = None,
) -> DataFrame:
    """Find the approximate k nearest neighbours: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the exact distance in double precision. Ranks start at 1, ties go to the smaller
    id, and a query never matches its own id. A query whose probes find fewer than k neighbours
    falls back to brute force, so it has fewer than k rows only if no more exist. Empty input
    returns no rows. If ``hashing`` is omitted, it is tuned as in ``tune_hashing``.
    """
    vectors = _prepare_vectors(vectors)
    queries = _prepare_vectors(queries)
    lsh_results = materialize(
        _search(vectors, queries, k, hashing or _tune(vectors, queries, k))
    )
    complete_ids = lsh_results.where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id")
    )
    fallback_queries = materialize(queries.join(complete_ids, "vec_id", "anti"))
    if fallback_queries.isEmpty():
        return lsh_results
    complete_results = lsh_results.join(
        fallback_queries.select(F.col("vec_id").alias("query_id")), "query_id", "anti"
    )
    return complete_results.unionByName(_search(vectors, fallback_queries, k, None))


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Find the k nearest neighbours by brute force, as ground truth for recall on a few queries."""
    return _search(_prepare_vectors(vectors), _prepare_vectors(queries), k, None)


def tune_hashing(
    vectors: DataFrame, queries: DataFrame, k: int = 10, **tuning_options
) -> LshConfig:
    """Find the smallest slot width, then the fewest probes, that reach ``recall`` (default 0.97).

    Recall is measured on ``sample`` queries (default 200), against their true neighbours among all
    vectors. Only those pairs are collected to the driver.
    """
    return _tune(
        _prepare_vectors(vectors), _prepare_vectors(queries), k, **tuning_options
    )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists(vector, lambda value: value != 0)
    valid_rows = rows.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    grouped = valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return materialize(grouped.agg(F.min(vector).alias("vector")))


def _tune(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    sample: int = 200,
) -> LshConfig:
    sampled_queries = materialize(queries.orderBy(F.xxhash64("vec_id")).limit(sample))
    query_lookup = F.broadcast(sampled_queries.toDF("query_id", "query"))
    ground_truth = _search(vectors, sampled_queries, k, None).join(
        query_lookup, "query_id"
    )
    pairs = vectors.join(F.broadcast(ground_truth), "vec_id").toArrow().to_pandas()
    eval_cases = [
        (g["query"].iloc[0], np.stack(g["vector"]))
        for _, g in pairs.groupby("query_id")
    ]
    distances = pairs["score"][pairs["score"].between(0, math.inf, "neither")]

    # Scale the number of projections with the vector count to keep buckets small.
    projections = max(4, round(0.8 * math.log2(vectors.count() + 1)))
    width = float(distances.median()) if len(distances) else 1.0
    hashing = LshConfig(width, projections, _TABLES, _MAX_PROBES)
    while eval_cases:
        required_probes = np.quantile(
            _count_required_probes(hashing, eval_cases), recall, method="higher"
        )
        if required_probes <= _MAX_PROBES:
            return replace(hashing, probes=max(int(required_probes), _TABLES))
        hashing = replace(hashing, width=hashing.width * _WIDTH_GROWTH_FACTOR)
    return hashing


def _count_required_probes(
    hashing: LshConfig, eval_cases: list[tuple[np.ndarray, np.ndarray]]
) -> list[int]:
    """Count the probes each query needs to find each neighbour; ``hashing.probes + 1`` on a miss."""
    hashers = {
        dim: LshHasher(hashing, dim) for dim in {len(query) for query, _ in eval_cases}
    }
    required_probes = []
    for query, neighbours in eval_cases:
        hasher = hashers[len(query)]
        probe_ranks = {
            key: rank
            for rank, key in enumerate(hasher.probe_sequence(query).tolist(), 1)
        }
        for keys in hasher.keys(neighbours).tolist():
            required_probes.append(
                min(probe_ranks.get(key, hashing.probes + 1) for key in keys)
            )
    return required_probes


def _search(
    vectors: DataFrame, queries: DataFrame, k: int, hashing: LshConfig | None
) -> DataFrame:
    """Search every (query block, vector block) cell and merge the per-cell top k results."""
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    query_blocks = _blocks(queries)
    vector_blocks = max(_blocks(vectors), parallelism // query_blocks)

    def replicate_to_cells(
        rows: DataFrame, num_blocks: int, num_replicas: int, is_query: bool
    ) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), num_blocks)
        other_block = F.col("other").cast("long")
        cell = (
            block * vector_blocks + other_block
            if is_query
            else other_block * vector_blocks + block
        )
        return rows.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        ).select(
            cell.alias("cell"),
            F.size("vector").alias("dimension"),
            F.lit(is_query).alias("is_query"),
            *rows.columns,
        )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    cells = replicate_to_cells(vectors, vector_blocks, query_blocks, is_query=False)
    cells = cells.union(
        replicate_to_cells(queries, query_blocks, vector_blocks, is_query=True)
    )
    return (
        repartition_by_keys(cells, "cell")
        .groupBy("cell", "dimension")
        .applyInArrow(
            lambda cell: _search_cell(cell, k, hashing),
            from_arrow_schema(_RESULT_SCHEMA),
        )
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )


def _blocks(rows: DataFrame) -> int:
    total_values = rows.agg(F.sum(F.size("vector") + _HASH_NUMBERS)).first()[0]
    return (total_values or 0) // _BLOCK_NUMBERS + 1


def _search_cell(cell: pa.Table, k: int, hashing: LshConfig | None) -> pa.Table:
    cell = cell.sort_by("vec_id")
    is_query = cell["is_query"].to_numpy()
    all_ids = cell["vec_id"].to_numpy()
    points = cell["vector"].combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
    ids = all_ids[~is_query]
    vectors = points[~is_query]
    if is_query.all() or not is_query.any():
        return _RESULT_SCHEMA.empty_table()
    find_candidates = (
        _index(vectors, hashing) if hashing else lambda _: np.arange(len(ids))
    )

    results = []
    for query_id, query in zip(all_ids[is_query], points[is_query]):
        candidates = find_candidates(query)
        candidates = candidates[ids[candidates] != query_id]
        diffs = vectors[candidates]
        diffs -= query
        distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
        top_k = _smallest_k_indices(distances, k)
        results.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], distances[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )


def _index(vectors: np.ndarray, hashing: LshConfig):
    """Build a block's LSH index and return a function that finds a query's distinct candidates."""
    hasher = LshHasher(hashing, vectors.shape[1])
    batches = np.array_split(vectors, len(vectors) // _HASH_BATCH_SIZE + 1)
    keys = np.concatenate([hasher.keys(batch) for batch in batches]).ravel()
    order = np.argsort(keys)
    keys, vector_indices = keys[order], order // hashing.tables

    def find_candidates(query: np.ndarray) -> np.ndarray:
        probes = hasher.probe_sequence(query)
        starts, ends = (
            np.searchsorted(keys, probes, side) for side in ("left", "right")
        )
        is_candidate = np.zeros(len(vectors), bool)
        is_candidate[vector_indices[concat_ranges(starts, ends - starts)]] = True
        return np.flatnonzero(is_candidate)

    return find_candidates


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the k smallest values, breaking ties by lowest index."""
    indices = np.arange(len(values))
    if len(values) > k:
        indices = indices[values <= np.partition(values, k - 1)[k - 1]]
    return indices[np.argsort(values[indices], kind="stable")[:k]]
