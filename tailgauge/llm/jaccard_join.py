"""Chosen Path self-join of documents on the Jaccard similarity of their word shingles.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (ICDE 2018):

1. Documents with identical shingle sets are deduplicated into a single set.
2. Each bucket of sets is split on a few randomly chosen MinHash values: sets with the same value go
   to the same child bucket. Large buckets are split recursively until they are small, or so dense
   that splitting no longer shrinks them. Enough runs to reach the target recall execute in parallel.
3. Each leaf bucket is searched by brute force in tiles of bounded size. Candidates are filtered by
   sketch and then verified exactly. A pair is counted only in the first bucket that contains it.

Pairs are never shuffled. For each set, a tile emits its link count and one set it is connected to
(its anchor), so output size scales with the number of sets even if a cluster has millions of links.

Counting a cluster's links requires comparing all of its pairs, but clustering alone does not: most
of an oversized bucket is connected through a few hub sets, and only the remaining sets are compared
against the whole bucket.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.llm.batches import map_texts, sanitize_utf8, find_runs, slice_by_bytes
from tailgauge.llm.columns import unique_column_name, expand_struct
from tailgauge.llm.shingles import (
    NUM_PERMUTATIONS,
    min_component_labels,
    intersection_sizes,
    minhash_signatures,
    shingle_sets,
)
from tailgauge.operators.components import label_connected_components
from tailgauge.operators.joins import materialize_lookup, join_null_safe
from tailgauge.operators.lineage import materialize
from tailgauge.operators.partitions import repartition_by_keys

_MAX_DEPTH = 6

# Stop splitting a bucket once the fraction of its parent's pairs that it retains reaches this
# multiple of the similarity threshold.
_DENSE_THRESHOLD = 0.9

# Approximate limits on the sets and shingles per side of a tile, whichever is reached first.
_TILE_SETS = 512
_TILE_SHINGLES = 2**19

# Number of hub sets used to connect a multi-tile bucket before it is searched.
_HUBS = 16

# Fraction of the false negative budget given to the sketch filter; bucket splitting gets the rest.
_SKETCH_MISS_RATE = 0.01

# Maps tile assignments to the links found in those tiles.
_TileSearch = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class JoinSettings:
    """Match criteria and search parameters for the similarity join.

    ``recall`` applies to the worst case: a pair exactly at ``threshold`` whose buckets are split to
    the maximum depth. Other links have higher recall. Buckets of up to ``bucket_size`` sets are not
    split.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_size: int = 250
    seed: int = 0

    def __post_init__(self):
        if not 0.1 <= self.threshold <= 1 or not 0 < self.recall <= 0.99999:
            raise ValueError(
                "threshold must lie in [0.1, 1], and recall in (0, 0.99999]"
            )
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")

    def branch_chances(self) -> list[float]:
        """Return the probability of taking each branch when splitting a bucket.

        A pair at the threshold shares one child bucket in expectation.
        """
        return [
            min(1.0, 1 / self.threshold - branch)
            for branch in range(math.ceil(1 / self.threshold))
        ]

    def runs(self) -> int:
        """Return the fewest runs that reach ``recall``, given a pair's path survival probability."""
        agreement, survival = np.arange(NUM_PERMUTATIONS + 1) / NUM_PERMUTATIONS, 1.0
        for _ in range(_MAX_DEPTH):
            survival = 1 - math.prod(
                1 - p * agreement * survival for p in self.branch_chances()
            )
        max_miss_rate = (1 - self.recall) * (1 - _SKETCH_MISS_RATE)
        n_runs = 1
        while self._agreement_odds() @ (1 - survival) ** n_runs > max_miss_rate:
            n_runs += 1
        return n_runs

    def min_agreement(self) -> int:
        """Return the number of sketch positions that must match for a pair to be verified."""
        max_miss_rate = (1 - self.recall) * _SKETCH_MISS_RATE
        return int(np.searchsorted(np.cumsum(self._agreement_odds()), max_miss_rate))

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the MinHash match count for a pair at the threshold."""
        p, q = self.threshold, 1 - self.threshold
        counts = range(NUM_PERMUTATIONS + 1)
        return np.array(
            [
                math.comb(NUM_PERMUTATIONS, n) * p**n * q ** (NUM_PERMUTATIONS - n)
                for n in counts
            ]
        )


def cluster_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each row of ``docs``.

    Two documents are linked if the similarity of their full lowercased texts is at least the
    threshold, which includes exact duplicates. A cluster is a connected component of these links,
    identified by its minimum id. A text shorter than a shingle is linked only to texts with the same
    words, and null and empty texts are linked to each other. Rows with null or duplicate ids are
    treated as ordinary documents, other columns are ignored, and empty input gives no rows.
    """
    clustered = _assign_clusters(docs, settings, _find_all_links)
    return clustered.select("doc_id", "class_id", "class_size", "n_links")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum id in each cluster unchanged.

    Clusters match those of ``cluster_near_duplicates``, including edge cases, but links are not
    counted. This avoids comparing every pair in a large cluster of near duplicates.
    """
    temp_col = unique_column_name(docs, "verdict")
    membership = F.col(temp_col)
    duplicates = _assign_clusters(docs, settings, _find_spanning_links).filter(
        F.col("class_size") > 1
    )
    lookup = materialize_lookup(
        duplicates.select(F.struct("row", "class", "leads").alias(temp_col)).distinct()
    )
    joined = docs.join(lookup, _row_key() == membership["row"], "left")
    # A cluster's representative row may itself have exact duplicates.
    representatives = joined.filter(membership["leads"]).withColumn(
        temp_col, membership["class"]
    )
    representatives = representatives.dropDuplicates([temp_col])
    return (
        joined.filter(membership.isNull())
        .drop(temp_col)
        .union(representatives.drop(temp_col))
    )


def _row_key() -> Column:
    """Build a key that distinguishes texts with the same id and sorts by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("is_unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _assign_clusters(
    docs: DataFrame, settings: JoinSettings, find_links: Callable[..., DataFrame]
) -> DataFrame:
    sketch = map_texts(
        "text",
        lambda: partial(_compute_sketches, settings),
        "digest binary, n_shingles long, samples array<int>, sketch binary",
    )
    keyed = docs.select(_row_key().alias("row"), "text")
    doc_sketches = materialize(expand_struct(keyed, sketch).drop("text"))
    sketch_aggs = (
        F.first(name).alias(name) for name in ("n_shingles", "samples", "sketch")
    )
    sets = materialize(
        doc_sketches.groupBy("digest")
        .agg(
            F.min("row").alias("first_row"), F.count("*").alias("copies"), *sketch_aggs
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    search = partial(_search_tiles, sets=sets, docs=docs, settings=settings)
    links = find_links(_build_leaf_buckets(sets, settings), sets, search)
    members = materialize(_label_components(links, sets).drop("set_id"))
    clusters = members.groupBy("class").agg(
        F.min("first_row").alias("leader"), F.sum("copies").alias("class_size")
    )
    clusters_by_digest = join_null_safe(members, clusters, ["class"])
    return join_null_safe(
        doc_sketches.select("row", "digest"), clusters_by_digest, ["digest"]
    ).withColumns(
        {
            "doc_id": F.col("row.doc_id"),
            "class_id": F.col("leader.doc_id"),
            "leads": F.col("row") == F.col("leader"),
        }
    )


def _build_leaf_buckets(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the sets in each leaf bucket, with the bucket's ``size`` and total ``shingles``."""
    sets = sets.select("set_id", "n_shingles", "samples")
    roots = [
        F.struct(F.xxhash64(F.lit(settings.seed), F.lit(run)), F.lit(math.inf))
        for run in range(settings.runs())
    ]
    parents_type = "array<struct<parent: bigint, parent_size: double>>"
    frontier = sets.withColumn("parents", F.array(*roots).cast(parents_type))
    pair_retention = (F.col("size") / F.col("parent_size")) ** 2
    is_leaf = (F.col("size") <= settings.bucket_size) | (
        pair_retention >= _DENSE_THRESHOLD * settings.threshold
    )

    levels = []
    for depth in range(1, _MAX_DEPTH + 1):
        assignments = frontier.select(*sets.columns, F.inline("parents"))
        assignments = assignments.withColumn(
            "bucket", F.explode(_child_buckets(settings))
        ).drop("samples", "parent")
        sizes = assignments.groupBy("bucket").agg(
            F.count("*").alias("size"), F.sum("n_shingles").alias("shingles")
        )
        level = materialize(
            join_null_safe(assignments, sizes.filter(F.col("size") > 1), ["bucket"])
        )
        to_split = level.filter(~is_leaf)
        if depth == _MAX_DEPTH or to_split.isEmpty():
            break
        levels.append(level.filter(is_leaf))
        parents = (
            F.collect_list(F.struct("bucket", "size"))
            .cast(parents_type)
            .alias("parents")
        )
        frontier = sets.join(
            materialize_lookup(to_split.groupBy("set_id").agg(parents)), "set_id"
        )
    return reduce(DataFrame.unionByName, levels, level)


def _child_buckets(settings: JoinSettings) -> Column:
    """Return a set's child buckets. The hash of ``parent`` selects the MinHash values to split on."""
    children = []
    for branch, probability in enumerate(settings.branch_chances()):
        branch_hash = F.xxhash64("parent", F.lit(branch))
        token = F.get("samples", F.pmod(branch_hash, NUM_PERMUTATIONS).cast("int"))
        is_selected = F.shiftrightunsigned(branch_hash, 32) < probability * 2**32
        children.append(F.when(is_selected, F.xxhash64(branch_hash, token)))
    return F.array_compact(F.array(*children))


def _find_all_links(
    buckets: DataFrame, sets: DataFrame, search: _TileSearch
) -> DataFrame:
    """Compare every pair that shares a bucket."""
    return search(_assign_to_tiles(_partition_buckets(buckets), sets))


def _find_spanning_links(
    buckets: DataFrame, sets: DataFrame, search: _TileSearch
) -> DataFrame:
    """Find enough links to form the same clusters, skipping only already connected pairs."""
    is_oversized = _num_partitions(F.col("size"), F.col("shingles")) > 1
    oversized = buckets.filter(is_oversized)
    if oversized.isEmpty():
        return _find_all_links(buckets, sets, search)
    hub_links = materialize(search(_assign_to_hub_tiles(oversized, sets)))
    clusters = _label_components(hub_links, sets).select("set_id", "class")
    partitioned = _partition_buckets_by_largest_cluster(
        materialize(oversized.join(clusters, "set_id"))
    )
    partitioned = partitioned.unionByName(
        _partition_buckets(buckets.filter(~is_oversized))
    )
    return hub_links.unionByName(search(_assign_to_tiles(partitioned, sets)))


def _num_partitions(size: Column, n_shingles: Column) -> Column:
    """Return how many partitions ``size`` sets need for each to fit one side of a tile."""
    return F.least(
        F.ceil(F.greatest(size / _TILE_SETS, n_shingles / _TILE_SHINGLES)), size
    )


def _hash_partition_id(n_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("set_id"), n_partitions)


def _partition_buckets(buckets: DataFrame) -> DataFrame:
    """Hash-partition each bucket, setting ``meets`` so each ``part`` is compared with all parts."""
    n_partitions = _num_partitions(F.col("size"), F.col("shingles"))
    partition_id = _hash_partition_id(n_partitions).alias("part")
    return buckets.select(
        "set_id", "size", "bucket", partition_id, n_partitions.alias("meets")
    )


def _partition_buckets_by_largest_cluster(buckets: DataFrame) -> DataFrame:
    """Like ``_partition_buckets``, but skip comparisons within each bucket's largest cluster.

    That cluster takes the last partitions and is compared only with the rest of the bucket.
    """
    largest_agg = F.max(F.struct("size", "shingles", "class")).alias("core")
    largest_clusters = (
        buckets.groupBy("bucket", "class")
        .agg(F.count("*").alias("size"), F.sum("n_shingles").alias("shingles"))
        .groupBy("bucket")
        .agg(largest_agg)
    )
    largest = F.col("core")
    n_largest_parts = _num_partitions(largest["size"], largest["shingles"])
    n_other_parts = _num_partitions(
        F.col("size") - largest["size"], F.col("shingles") - largest["shingles"]
    )
    in_largest = F.col("class") == largest["class"]
    return join_null_safe(buckets, largest_clusters, ["bucket"]).select(
        "set_id",
        "size",
        "bucket",
        F.when(in_largest, n_other_parts + _hash_partition_id(n_largest_parts))
        .otherwise(_hash_partition_id(n_other_parts))
        .alias("part"),
        F.when(in_largest, n_other_parts)
        .otherwise(n_other_parts + n_largest_parts)
        .alias("meets"),
    )


def _assign_to_hub_tiles(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Assign each set to one tile, where it is compared with the hubs of its largest bucket.

    Hubs are the sets with the highest total bucket size, as they are similar to the most other sets.
    Each hub is also assigned within its own largest bucket, which connects a cluster's buckets.
    """
    buckets = buckets.withColumn(
        "parts", _num_partitions(F.col("size"), F.col("shingles"))
    )
    largest_buckets = buckets.groupBy("set_id").agg(
        F.sum("size").alias("company"),
        F.max(F.struct("size", "bucket", "parts")).alias("home"),
    )
    n_hubs = F.least(F.lit(_HUBS), F.floor(F.col("size") / F.col("parts")))
    hubs = (
        buckets.join(largest_buckets, "set_id")
        .groupBy("bucket", "parts", _hash_partition_id(n_hubs))
        .agg(F.max(F.struct("company", "set_id"))["set_id"].alias("set_id"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )

    def assign_tile(df: DataFrame, tile: Column, is_hub: bool) -> DataFrame:
        side_flags = (
            F.lit(is_hub).alias("is_left"),
            F.lit(not is_hub).alias("is_right"),
        )
        earlier_buckets = F.array().cast("array<bigint>").alias("earlier")
        return df.select(tile.alias("tile"), "set_id", *side_flags, earlier_buckets)

    return (
        assign_tile(hubs, F.xxhash64("bucket", "part"), is_hub=True)
        .union(
            assign_tile(
                largest_buckets,
                F.xxhash64("home.bucket", _hash_partition_id(F.col("home.parts"))),
                is_hub=False,
            )
        )
        .join(sets.select("set_id", "sketch"), "set_id")
    )


def _assign_to_tiles(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Assign each set to the tiles that pair its ``part`` with a bucket's first ``meets`` parts.

    ``earlier`` lists the set's buckets that precede the current one, in descending order of size.
    """
    ranked_buckets = F.sort_array(
        F.collect_list(F.struct("size", "bucket", "part", "meets")), asc=False
    )
    part = F.col("current.part")
    other_part = F.col("other")
    n_paired_parts = F.col("current.meets")
    return (
        buckets.groupBy("set_id")
        .agg(ranked_buckets.alias("ranked"))
        .join(sets.select("set_id", "sketch"), "set_id")
        .select("*", F.posexplode("ranked").alias("place", "current"))
        .withColumn(
            "other",
            F.explode(
                F.when(n_paired_parts > 0, F.sequence(F.lit(0), n_paired_parts - 1))
            ),
        )
        .select(
            F.xxhash64(
                "current.bucket",
                F.least(part, other_part),
                F.greatest(part, other_part),
            ).alias("tile"),
            "set_id",
            (part <= other_part).alias("is_left"),
            (part >= other_part).alias("is_right"),
            F.slice("ranked.bucket", 1, F.col("place")).alias("earlier"),
            "sketch",
        )
    )


def _search_tiles(
    seats: DataFrame, sets: DataFrame, docs: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Filter the tile assignments in ``seats`` by sketch, then verify candidates on their texts."""
    candidates = materialize(
        _apply_by_tile(
            seats, partial(_filter_by_sketch, settings), seats.drop("sketch").schema
        )
    )
    return _apply_by_tile(
        candidates.join(_get_candidate_texts(candidates, sets, docs), "set_id"),
        partial(_verify_candidates, settings),
        "set_id long, links long, anchor long",
    )


def _get_candidate_texts(
    candidates: DataFrame, sets: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return one representative text per candidate set, with its number of ``copies``."""
    lookup = sets.join(candidates, "set_id", "semi")
    lookup = materialize_lookup(
        lookup.select(F.col("first_row").alias("row"), "set_id", "copies")
    )
    texts = docs.select(_row_key().alias("row"), sanitize_utf8("text").alias("text"))
    return texts.join(lookup, "row").drop("row").dropDuplicates(["set_id"])


def _label_components(links: DataFrame, sets: DataFrame) -> DataFrame:
    """Label each set with ``n_links`` and ``class``, running connected components on anchors only."""
    linked_sets = materialize(
        links.groupBy("set_id").agg(
            F.sum("links").alias("links"),
            F.min("anchor").alias("anchor"),
            F.collect_set("anchor").alias("anchors"),
        )
    )
    anchor_edges = linked_sets.select("anchor", F.explode("anchors").alias("other"))
    anchor_edges = anchor_edges.filter(F.col("anchor") != F.col("other")).distinct()
    labelled_edges = label_connected_components(
        anchor_edges.withColumn("ends", F.array("*")), "anchor", "other"
    )
    components = labelled_edges.select(
        F.explode("ends").alias("anchor"), "component"
    ).distinct()
    labelled_sets = join_null_safe(linked_sets, components, ["anchor"], "left")
    return sets.join(labelled_sets, "set_id", "left").select(
        "set_id",
        "digest",
        "first_row",
        "copies",
        (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        F.coalesce("component", "anchor", "set_id").alias("class"),
    )


def _apply_by_tile(seats: DataFrame, search, result_schema) -> DataFrame:
    """Apply ``search`` to batches of complete tiles, as most are too small to justify a call each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_tile = find_runs(batch["tile"].to_numpy())[-1]
            pending = [batch[last_tile]]
            if last_tile.start:
                yield search(batch[: last_tile.start])
        yield from map(search, pending)

    sorted_by_tile = repartition_by_keys(seats, "tile").sortWithinPartitions(
        "tile", "set_id"
    )
    return sorted_by_tile.mapInArrow(run, result_schema)


def _compute_sketches(settings: JoinSettings, texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, settings.shingle_words)
    signatures = minhash_signatures(sets, settings.seed)
    columns = {
        "digest": pa.array([xxhash.xxh3_128_digest(tokens) for tokens in sets]),
        "n_shingles": pa.array([len(tokens) for tokens in sets]),
        "samples": pa.array(list(signatures.view(np.int32))),
        "sketch": pa.array([row.tobytes() for row in signatures.astype(np.uint8)]),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _iter_candidate_pairs(
    seats: pa.RecordBatch,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile's row slice, left and right indices, and mask of candidate pairs.

    Pairs that share an earlier bucket are excluded.
    """
    is_left, is_right, earlier_buckets = (
        seats[name].to_numpy(zero_copy_only=False)
        for name in ("is_left", "is_right", "earlier")
    )
    for tile in find_runs(seats["tile"].to_numpy()):
        first_buckets = {
            buckets[0] if len(buckets) else None for buckets in earlier_buckets[tile]
        }
        if len(first_buckets) == 1 and None not in first_buckets:
            continue
        left = np.flatnonzero(is_left[tile])
        right = np.flatnonzero(is_right[tile])
        pair_mask = intersection_sizes(earlier_buckets[tile], left, right) == 0
        if is_left[tile.start] and is_right[tile.start]:
            pair_mask &= left[:, None] < right
        if pair_mask.any():
            yield tile, left, right, pair_mask


def _filter_by_sketch(settings: JoinSettings, seats: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the tile assignments of sets that are in a candidate pair with similar sketches."""
    sketches = np.frombuffer(b"".join(seats["sketch"].to_pylist()), np.uint8).reshape(
        -1, NUM_PERMUTATIONS
    )
    is_candidate = np.zeros(len(seats), bool)
    min_matches = settings.min_agreement()
    for tile, left, right, pair_mask in _iter_candidate_pairs(seats):
        left_idx, right_idx = np.nonzero(pair_mask)
        left_idx = tile.start + left[left_idx]
        right_idx = tile.start + right[right_idx]
        is_similar = (sketches[left_idx] == sketches[right_idx]).sum(
            axis=1, dtype=np.uint8
        ) >= min_matches
        is_candidate[left_idx[is_similar]] = is_candidate[right_idx[is_similar]] = True
    return seats.drop_columns("sketch").filter(is_candidate)


def _verify_candidates(settings: JoinSettings, seats: pa.RecordBatch) -> pa.RecordBatch:
    """Verify candidate pairs by exact Jaccard similarity.

    Returns one row per linked set and tile, with the number of documents it is linked to and the
    minimum set id in its connected component.
    """
    texts = seats["text"]
    ids = seats["set_id"].to_numpy()
    copies = seats["copies"].to_numpy()
    sets = [
        s
        for row_slice in slice_by_bytes(texts)
        for s in shingle_sets(texts[row_slice], settings.shingle_words)
    ]
    sizes = np.array([len(tokens) for tokens in sets])
    link_counts = np.zeros(len(seats), np.int64)
    anchors = ids.copy()
    for tile, left, right, pair_mask in _iter_candidate_pairs(seats):
        intersection = intersection_sizes(sets[tile], left, right)
        union = sizes[tile][left, None] + sizes[tile][right] - intersection
        is_link = pair_mask & (intersection / union >= settings.threshold)
        link_counts[tile.start + left] += is_link @ copies[tile][right]
        link_counts[tile.start + right] += copies[tile][left] @ is_link
        left_idx, right_idx = np.nonzero(is_link)
        anchors[tile] = ids[tile][
            min_component_labels(len(ids[tile]), left[left_idx], right[right_idx])
        ]
    return pa.record_batch(
        {"set_id": ids, "links": link_counts, "anchor": anchors}
    ).filter(link_counts > 0)
