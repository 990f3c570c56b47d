"""Source mixing meets its targets, respects upsampling caps and is deterministic."""

from collections import Counter

import pytest

from tailgauge.llm import mixing
from tailgauge.llm.queries import mixing_rates, source_mix
from tailgauge.operators import joins
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_proportion, group_rows, collect_rows, collect_tuples


def test_round_robin_weights_use_code_point_order_with_nulls_last_across_partitions(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = sorted([*(f"s{n}" for n in range(200)), "", "Z", "é", "\uffff", "😀"]) + [
        None
    ]
    docs = documents(session, [(1, "a", name) for name in reversed(names)] * 2)

    weights = dict(collect_tuples(mixing.round_robin_weights(docs, [1, 2, 3])))

    assert weights == {name: index % 3 + 1 for index, name in enumerate(names)}


def test_excess_budget_from_capped_sources_is_redistributed_iteratively(spark):
    sizes = {"a": 820, "b": 110, "c": 20, "d": 0, None: 50}
    docs = documents(spark, [(1, "w " * size, name) for name, size in sizes.items()])

    rates = {row[0]: row[1:] for row in collect_tuples(mixing_rates(docs))}

    assert rates == {
        "a": (820, pytest.approx(460), pytest.approx(460 / 820)),
        "b": (110, 330, 3),
        "c": (20, 60, 3),
        "d": (0, 0, 0),
        None: (50, 150, 3),
    }


def test_rates_are_zero_for_unweighted_sources_and_capped_for_large_budgets(spark):
    docs = documents(spark, [(1, "w w", name) for name in "abcde"])
    weight_rows = [
        ("a", 1.0),
        ("a", 0.0),
        ("b", -1.0),
        ("c", None),
        ("d", float("nan")),
        ("z", 9.0),
    ]
    weights = spark.createDataFrame(weight_rows, "source string, weight double")

    rates = mixing.compute_sampling_rates(docs, weights, budget_share=10)

    assert dict(collect_tuples(rates, "source", "rate")) == {
        "a": 3,
        "b": 0,
        "c": 0,
        "d": 0,
        "e": 0,
    }


def test_copy_counts_use_unbiased_reproducible_stochastic_rounding(spark, monkeypatch):
    docs = documents(
        spark, [(n, "w", "big" if n % 4 else "small") for n in range(8000)]
    )
    rates = mixing_rates(docs)

    sampled = collect_rows(mixing.sample_copy_counts(docs, rates))
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    mixed_counts = Counter(
        collect_tuples(mixing.resample_corpus(docs.repartition(5), rates), "doc_id")
    )

    by_source = group_rows(sampled, "source")
    copies = {
        name: Counter(row["copies"] for row in rows) for name, rows in by_source.items()
    }
    assert set(copies["big"]) == {0, 1} and set(copies["small"]) == {2, 3}
    assert_proportion(copies["big"][1], 6000, 4 / 9)
    assert_proportion(copies["small"][3], 2000, 2 / 3)
    assert mixed_counts == +Counter(
        {(row["doc_id"],): row["copies"] for row in sampled}
    )
    assert collect_rows(mixing.sample_copy_counts(docs, rates, seed=1)) != sampled


def test_resampling_handles_edge_cases_and_preserves_columns(spark):
    rows = [(None, None, None), (1, "", None), (2, "w\x0bw", None), (2, "w\x0bw", None)]
    docs = documents(spark, [*rows, (3, "w " * 500_000, "long"), (4, " ", "blank")])
    docs = with_conflicting_columns(
        docs, "draw", "rate", "copies", "weight", "target", "row"
    )

    mixed = mixing.resample_corpus(docs, mixing_rates(docs))

    assert mixed.columns == docs.columns
    assert Counter(
        collect_tuples(mixed.filter("source IS DISTINCT FROM 'long'"), "doc_id", "rate")
    ) == {
        (None, "extra"): 3,
        (1, "extra"): 3,
        (2, "extra"): 6,
    }
    assert mixing.resample_corpus(docs.limit(0), mixing_rates(docs.limit(0))).isEmpty()


def test_source_mix_meets_targets_within_sampling_error(spark, large_tables):
    rows = collect_rows(source_mix(spark, large_tables))
    by_source_size = group_rows(rows, "source_size")

    assert sum(docs[0]["target"] for docs in by_source_size.values()) == pytest.approx(
        sum(by_source_size)
    )
    for size, docs in by_source_size.items():
        max_std = sum(doc["size"] ** 2 / 4 for doc in docs) ** 0.5
        assert sum(doc["size"] for doc in docs) == size
        assert sum(doc["taken"] for doc in docs) == pytest.approx(
            docs[0]["target"], abs=4 * max_std
        )
    assert all(row["taken"] <= 3 * row["size"] for row in rows)
