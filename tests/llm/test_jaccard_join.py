"""Tests that the chosen-path join's clusters and link counts match an all-pairs comparison."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from tailgauge.llm import jaccard_join
from tailgauge.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tailgauge.llm.queries import near_duplicate_classes
from tailgauge.llm.shingles import NUM_PERMUTATIONS, minhash_signatures
from tailgauge.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    make_documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import assert_proportion, collect_tuples


def reference_clusters(
    texts: list, threshold: float = 0.8, shingle_size: int = 5
) -> list[tuple]:
    words = [(text or "").lower().encode().split() for text in texts]
    shingle_sets = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, 1))
        }
        for w in words
    ]
    labels, link_counts = list(range(len(shingle_sets))), Counter()
    for left_id, left_set in enumerate(shingle_sets):
        for right_id, right_set in enumerate(shingle_sets[:left_id]):
            overlap = len(left_set & right_set)
            if overlap / (len(left_set) + len(right_set) - overlap) >= threshold:
                link_counts.update([left_id, right_id])
                low, high = sorted([labels[left_id], labels[right_id]])
                if low != high:
                    labels = [low if label == high else label for label in labels]
    return [
        (doc_id, label, labels.count(label), link_counts[doc_id])
        for doc_id, label in enumerate(labels)
    ]


def generate_variants(
    rng: Random, length: int, count: int, max_changes: int
) -> list[str]:
    original = generate_words(rng, length)
    variants = []
    for _ in range(count):
        words = list(original)
        for word in generate_words(rng, rng.randint(0, max_changes)):
            words[rng.randrange(length)] = word
        variants.append(" ".join(words))
    return variants


def make_near_duplicate_corpus() -> list:
    rng = Random(1)
    words = generate_words(rng, 600)
    passage = generate_text(rng, 70)
    texts = [*generate_variants(rng, 120, 200, 3), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 500, 8)]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 60))}" for _ in range(150)]
    rng.shuffle(texts)
    return texts


def test_clusters_match_brute_force_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_TILE_SETS", 40)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    texts = make_near_duplicate_corpus()

    result = cluster_near_duplicates(
        make_documents(spark, texts), JoinSettings(bucket_size=10)
    )

    assert sorted(collect_tuples(result)) == reference_clusters(texts)


def test_deduplicates_sets_not_matched_by_any_hub(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_TILE_SETS", 20)
    monkeypatch.setattr(jaccard_join, "_HUBS", 1)
    rng = Random(5)
    words = generate_words(rng, 200)
    texts = make_near_duplicate_corpus()
    texts += [" ".join(words[start : start + 100]) for start in range(100)]

    deduplicated = drop_near_duplicates(make_documents(spark, texts))

    representatives = {(label,) for _, label, _, _ in reference_clusters(texts)}
    assert sorted(collect_tuples(deduplicated, "doc_id")) == sorted(representatives)


def test_deduplication_work_is_linear_in_cluster_size(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_TILE_SETS", 40)
    monkeypatch.setattr(jaccard_join, "_HUBS", 2)
    search_tiles = jaccard_join._search_tiles
    assignment_counts = []

    def search_tiles_spy(assignments, **tables):
        assignment_counts.append(assignments.count())
        return search_tiles(assignments, **tables)

    monkeypatch.setattr(jaccard_join, "_search_tiles", search_tiles_spy)
    original = generate_text(Random(6), 150)
    texts = [f"{original} {number}" for number in range(2000)]

    assert collect_tuples(
        drop_near_duplicates(make_documents(spark, texts)), "doc_id"
    ) == [(0,)]
    assert sum(assignment_counts) < 3 * len(texts)


def test_links_pairs_at_threshold_but_not_below(spark):
    rng, texts = Random(2), []
    for prefix_length in [84, 83] * 150:
        words = generate_words(rng, 104)
        texts += [" ".join(words), " ".join(words[:prefix_length])]

    result = sorted(
        collect_tuples(
            cluster_near_duplicates(make_documents(spark, texts)), "doc_id", "n_links"
        )
    )

    assert [link_count for _, link_count in result] == [1, 1, 0, 0] * 150


def test_handles_custom_threshold_and_very_long_texts(spark):
    rng = Random(3)
    long_text = generate_text(rng, 100_000)
    longer_text = f"{long_text} {generate_text(rng, 150_000)}"
    texts = [
        *generate_variants(rng, 30, 60, 12),
        long_text,
        f"{long_text} more",
        longer_text,
    ]

    result = cluster_near_duplicates(
        make_documents(spark, texts), JoinSettings(threshold=0.5, shingle_words=2)
    )

    assert sorted(collect_tuples(result)) == reference_clusters(texts, 0.5, 2)


def test_minhash_estimates_jaccard_and_run_count_grows_with_recall():
    tokens = np.random.default_rng(4).integers(2**63, size=(200, 2000), dtype=np.uint64)

    matches = minhash_signatures(tokens[:, :1800], 0) == minhash_signatures(
        tokens[:, 200:], 0
    )

    assert_proportion(matches.sum(), 200 * NUM_PERMUTATIONS, 0.8)
    assert matches.sum(axis=1).var() == pytest.approx(
        NUM_PERMUTATIONS * 0.8 * 0.2, rel=0.35
    )
    assert JoinSettings(threshold=1).runs() == 1
    assert 1 < JoinSettings(recall=0.9).runs() < JoinSettings().runs()


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    rows = [
        (7, "same"),
        (7, "same"),
        (8, "SAME"),
        (None, "same"),
        (7, "other"),
        (None, "alone"),
    ]
    rows += [(None, "twice"), (None, "twice"), (3, None), (4, "")]
    docs = with_conflicting_columns(
        documents(spark, rows), "verdict", "row", "class", "digest"
    )

    deduplicated = drop_near_duplicates(docs)

    assert deduplicated.columns == docs.columns
    assert Counter(collect_tuples(deduplicated, "doc_id", "text")) == Counter(
        [(7, "same"), (7, "other"), (None, "alone"), (None, "twice"), (3, None)]
    )
    assert drop_near_duplicates(docs.limit(0)).isEmpty()


def test_corpus_clusters_match_brute_force(spark, small_tables):
    result = sorted(collect_tuples(near_duplicate_classes(spark, small_tables)))

    assert result == reference_clusters(read_texts(small_tables))
