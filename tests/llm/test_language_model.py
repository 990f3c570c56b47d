"""Tests for the Pitman-Yor model against exact enumeration and reference scores."""

from collections import Counter
from itertools import pairwise, product
from math import log10
from random import Random
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tailgauge.llm import restaurants
from tailgauge.llm.language_model import score_texts
from tailgauge.llm.packing import unpack_numbers
from tailgauge.llm.queries import language_model_scores
from tailgauge.llm.restaurants import ShardLayout, PitmanYor
from tailgauge.llm.seating import TableCountSampler
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    make_documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, collect_tuples


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def reference_counts(rows: list[tuple]) -> list[dict]:
    """Compute the deterministic output columns for ``(doc_id, text, held_out)`` rows."""
    training_texts = (text for _, text, held_out in rows if not held_out)
    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    return [
        {
            "doc_id": doc_id,
            "held_out": held_out,
            "n_tokens": len(tokenize(text)),
            "n_known": sum(token in counts for token in tokenize(text)),
            "train_tokens": smoothed_total - len(counts) - 1,
            "base_score": sum(
                log10((counts[token] + 1) / smoothed_total) for token in tokenize(text)
            ),
        }
        for doc_id, text, held_out in rows
    ]


def table_count_probabilities(
    customers: int, rate: float, discount: float
) -> np.ndarray:
    """Compute the Chinese restaurant process table count distribution, one customer at a time."""
    probs = np.eye(customers + 1)[1]
    tables = np.arange(customers + 1)
    for seated in range(1, customers):
        probs = (
            probs * (seated - discount * tables) + np.roll(probs, 1) * discount * rate
        )
        probs /= probs.sum()
    return probs


def generalized_stirling(customers: int, tables: int, discount: float) -> float:
    if not 0 < tables < customers:
        return float(tables == customers)
    existing_table_term = (customers - 1 - discount * tables) * generalized_stirling(
        customers - 1, tables, discount
    )
    return (
        generalized_stirling(customers - 1, tables - 1, discount) + existing_table_term
    )


@pytest.mark.parametrize(
    "customers, rate", list(product([2, 7, 64, 65, 900], [0.1, 5.0, 400.0]))
)
def test_sampled_table_counts_match_conditional_distribution(customers, rate):
    probs = table_count_probabilities(customers, rate, 0.85)
    tables = np.arange(customers + 1)
    mean = probs @ tables
    std = (probs @ (tables - mean) ** 2) ** 0.5
    sampler = TableCountSampler(np.r_[0, 1, np.full(20_000, customers)], 0.85)

    empty, single, *samples = sampler.draw_tables(
        np.full(20_002, rate), np.random.default_rng(1)
    )

    assert (empty, single) == (0, 1) and 1 <= min(samples) and max(samples) <= customers
    assert np.mean(samples) == pytest.approx(
        mean, abs=std * (0.04 if customers <= 64 else 0.5)
    )
    assert np.std(samples) == pytest.approx(std, rel=0.25, abs=0.01)


def test_counts_are_exact_for_edge_case_duplicate_and_very_long_texts(spark):
    rng = Random(2)
    rows = [(n % 5, text, n % 5 == 0) for n, text in enumerate([*EDGE_CASE_TEXTS] * 2)]
    rows += [(None, "One two", True), (9, "ba be " * 50_000, False)]
    rows += [(7, "same row", False)] * 300
    rows += [(n, generate_text(rng, 200), n % 5 == 0) for n in range(10, 200)]
    docs = with_conflicting_columns(
        documents(spark, [row[:2] for row in rows]), "key", "trains", "score"
    )

    scored = collect_rows(score_texts(docs, F.col("doc_id") % 5 != 0))

    assert all(
        row.pop("perplexity") > 1 and -1e7 < row.pop("score") < 0 for row in scored
    )
    assert_same_rows(scored, reference_counts(rows))


def test_scores_match_closed_form_when_table_counts_are_deterministic(spark):
    model = PitmanYor(discount=0.5, strength=2.0)
    training_text = "a b c d"
    seen_bigrams = set(pairwise([b"", *tokenize(training_text)]))

    def reference_score(text: str) -> float:
        score = 0.0
        for context, word in pairwise([b"", *tokenize(text)]):
            prob = ((word != b"x") * 0.5 + (2 + 0.5 * 5) / 6) / (2 + 5)
            if context != b"x":
                prob = (((context, word) in seen_bigrams) * 0.5 + 2.5 * prob) / 3
            score += log10(prob)
        return score

    texts = [training_text, "", "d c b a", "a b x x c", "x"]

    scores = collect_column_by_id(
        score_texts(make_documents(spark, texts), F.col("doc_id") == 0, model), "score"
    )

    assert scores == pytest.approx([reference_score(text) for text in texts])


def test_averaged_chains_converge_to_exact_posterior(spark):
    d, strength = 0.6, 1.0
    model = PitmanYor(d, strength, chains=150, exchanges=2, sweeps=2)

    def new_tables_weight(tables: int) -> float:
        return np.prod(strength + d * np.arange(tables))

    def rising_factorial(customers: int) -> float:
        return np.prod(strength + np.arange(customers))

    # Training on seven "a" tokens leaves two latent table counts: bigram "a a" and unigram "a".
    weights = []
    start_probs = []
    repeat_probs = []
    end_probs = []
    for bigram_tables in range(1, 7):
        for unigram_tables in range(1, bigram_tables + 2):
            stirling_weight = generalized_stirling(
                6, bigram_tables, d
            ) * generalized_stirling(bigram_tables + 1, unigram_tables, d)
            prior = (
                new_tables_weight(bigram_tables + 1)
                * new_tables_weight(unigram_tables + 1)
                / rising_factorial(bigram_tables + 2)
                / 3 ** (unigram_tables + 1)
            )
            weights.append(stirling_weight * prior)
            base_word_prob = model.predict(
                bigram_tables + 1,
                unigram_tables,
                bigram_tables + 2,
                unigram_tables + 1,
                1 / 3,
            )
            base_end_prob = model.predict(
                1, 1, bigram_tables + 2, unigram_tables + 1, 1 / 3
            )
            start_probs.append(model.predict(1, 1, 1, 1, base_word_prob))
            repeat_probs.append(
                model.predict(6, bigram_tables, 7, bigram_tables + 1, base_word_prob)
            )
            end_probs.append(model.predict(1, 1, 7, bigram_tables + 1, base_end_prob))
    factors = (start_probs, repeat_probs, end_probs)
    start_score, repeat_score, end_score = (
        log10(np.average(probs, weights=weights)) for probs in factors
    )

    scored = score_texts(
        make_documents(spark, ["a " * 7, "a", "a a"]), F.col("doc_id") == 0, model
    )

    expected = [start_score + end_score, start_score + repeat_score + end_score]
    assert collect_column_by_id(scored, "score")[1:] == pytest.approx(
        expected, abs=0.03
    )


def test_skewed_corpus_is_balanced_across_shards():
    texts = pa.array(["buy now " * 20] * 4000)
    keys = np.random.default_rng(4).integers(-(2**63), 0, 4000)
    batch = pa.record_batch({"key": keys, "trains": np.ones(4000, bool), "text": texts})
    [hash_counts] = restaurants.tally_hashes([batch])

    [sharded_batch] = restaurants.deal(
        ShardLayout(10, pd.Index(hash_counts["hash"].to_numpy())), [batch]
    )

    runs = [
        unpack_numbers(sharded_batch["runs"][shard : shard + 1], 3)
        for shard in range(10)
    ]
    assert max(lengths.sum() for _, _, lengths in runs) < 1.2 * 4000 * 41 / 10
    assert sum(customers @ lengths for _, customers, lengths in runs) == 4000 * 41


def test_handles_empty_training_set_and_empty_input(spark):
    docs = make_documents(spark, ["a b"])

    assert collect_tuples(score_texts(docs, F.lit(False))) == [
        (0, True, 3, 0, 0, 0, 0, 1)
    ]
    assert score_texts(docs.limit(0), F.lit(True)).isEmpty()


def test_scores_are_reproducible_and_beat_unigram_baseline_on_held_out_data(
    spark, small_tables
):
    texts = read_texts(small_tables)
    rows = [(n, text, crc32(str(n).encode()) % 7 == 2) for n, text in enumerate(texts)]
    is_training = F.col("doc_id").isin([n for n, _, held_out in rows if not held_out])

    scored = collect_rows(language_model_scores(spark, small_tables))

    assert_same_rows(
        collect_rows(
            score_texts(make_documents(spark, texts).repartition(3), is_training)
        ),
        scored,
    )
    scores_pdf = pd.DataFrame(scored)
    held_out = scores_pdf[scores_pdf.held_out].sum()
    assert (held_out.score - held_out.base_score) / held_out.n_tokens > 0.2
    assert_same_rows(scores_pdf.iloc[:, :6].to_dict("records"), reference_counts(rows))
