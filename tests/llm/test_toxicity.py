"""Tests for k-nearest-neighbour toxicity scoring. The insults are made-up words."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tailgauge.llm.batches import lengths_to_offsets
from tailgauge.llm.block_max import BlockMaxIndex, SparseRows
from tailgauge.llm.queries import read_corpus_table, toxicity_scores
from tailgauge.llm.toxicity import count_terms, drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows, collect_tuples

INSULTS = ["zorgwit", "Fluxhead!", "quäzzler"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def examples(spark):
    rng = Random(1)
    texts = [
        generate_text(rng, 60) + (f" {INSULTS[n % 3]}" if n % 5 == 0 else "")
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
    ]
    return make_documents(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples)


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    return SparseRows(
        lengths_to_offsets((dense > 0).sum(axis=1)),
        dense.nonzero()[1],
        dense[dense > 0],
    )


def test_block_max_search_is_exact_with_ties_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(1)
    term_probs = 0.8 / np.arange(1, 41)
    dense = rng.integers(1, 3, (3200, 40)) * (rng.random((3200, 40)) < term_probs)
    dense = dense * (1 - np.log(term_probs))
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    index = BlockMaxIndex(to_sparse_rows(dense[200:]), 40)
    scored_counts = []
    original_score = BlockMaxIndex._score

    def score_spy(self, entries, factors):
        result = original_score(self, entries, factors)
        scored_counts.append(len(result[0]))
        return result

    monkeypatch.setattr(BlockMaxIndex, "_score", score_spy)
    similarities = (dense[:200] @ dense[200:].T).round(12)
    for query_id, row in enumerate(similarities):
        expected = [
            doc_id for doc_id in np.argsort(-row, kind="stable")[:7] if row[doc_id] > 0
        ]
        neighbour_ids, scores = index.search(
            *to_sparse_rows(dense[:200]).row(query_id), 7
        )
        assert neighbour_ids.tolist() == expected
        assert scores == pytest.approx(row[expected])
    assert sum(scored_counts) < 0.8 * np.count_nonzero(similarities)


def test_terms_include_words_and_prefixes():
    vocabulary, (counts, word_counts) = count_terms(
        pa.array(["Été, été-ABCD", "", "?"])
    )

    assert dict(zip(vocabulary.take(counts.terms).to_pylist(), counts.values)) == {
        "été": 2,
        "été-": 2,
        "abcd": 1,
        "abc-": 1,
        "abcd-": 1,
    }
    assert counts.offsets.tolist() == [0, 5, 5, 5] and word_counts.tolist() == [2, 0, 1]


def test_detects_insults_at_end_of_long_text_and_returns_evidence(spark, model):
    text = f"{generate_text(Random(2), 200_000)} ZORGWITS, zorgwit"

    scored = score_toxicity(make_documents(spark, [text]), model)

    [row] = collect_rows(scored)
    assert row["score"] > 0.9 and "zorgwit-" in row["terms"]
    neighbours = [(example["doc_id"], example["toxic"]) for example in row["evidence"]]
    assert neighbours == [(15 * n, True) for n in range(20)]
    assert "Exchange" not in get_physical_plan(scored)


def test_edge_cases_score_low_and_only_toxic_rows_are_dropped(spark, model):
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, "you fluxhead"]] * 2
    docs = with_conflicting_columns(documents(spark, rows), "score", "verdict")

    scores = [
        score for (score,) in collect_tuples(score_toxicity(docs, model), "score")
    ]
    filtered = drop_toxic(docs, model, 0.7)

    assert [0 < score < 0.05 for score in scores] == [
        text != "you fluxhead" for _, text in rows
    ]
    assert filtered.columns == docs.columns
    assert (
        collect_tuples(filtered, "text", "score")
        == [(text, "extra") for text in EDGE_CASE_TEXTS] * 2
    )
    assert get_physical_plan(filtered).count(") ArrowEvalPython") == 1
    assert drop_toxic(docs.limit(0), model, 0.7).isEmpty()


def test_fit_respects_sample_and_index_size_limits(examples):
    assert len(fit_toxicity(*examples, max_examples=100).doc_ids) == 100
    assert len(fit_toxicity(*examples, max_terms=4).vocabulary) == 4
    assert len(fit_toxicity(*examples, max_postings=45).vocabulary) == 2


def test_score_defaults_to_one_half_without_training_examples(examples):
    docs, labels = examples

    scored = score_toxicity(docs, fit_toxicity(docs, labels.limit(0)))

    assert set(collect_tuples(scored, "score")) == {(0.5,)}


def test_held_out_documents_are_scored_accurately_without_leakage(spark, large_tables):
    scores = toxicity_scores(spark, large_tables).toPandas()
    labels = read_corpus_table(spark, large_tables, "labels").where(
        F.col("toxic").isNotNull()
    )
    holdout = scores[scores.held_out].merge(labels.toPandas())

    assert holdout[holdout.toxic == 1].predicted.mean() > 0.9
    assert holdout[holdout.toxic == 0].predicted.mean() < 0.01
    assert holdout.score.mean() == pytest.approx(holdout.toxic.mean(), abs=0.015)
    assert ((holdout.score - holdout.toxic) ** 2).mean() < 0.015
    assert not scores.nearest_example.isin(scores[scores.held_out].doc_id).any()
