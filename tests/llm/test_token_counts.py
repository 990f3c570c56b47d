"""Token counts match the tokenizers library."""

import json
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tailgauge.llm import batches
from tailgauge.llm.queries import COUNTING_TOKENIZER, token_counts, tokenizer_file
from tailgauge.llm.token_counts import MergeVocabulary, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    make_documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import collect_tuples

FRAGMENTS = [*" \n\u00a0\u3000a1Σ\u0301", "  ", "aa", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[COUNTING_TOKENIZER, "byte_bpe_50k.json"])
def path(request):
    return tokenizer_file(request.param)


@pytest.fixture(scope="module")
def both(path):
    return MergeVocabulary(path), Tokenizer.from_file(path)


def reference_token_counts(tokenizer: Tokenizer, texts: list) -> list[int]:
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_counts_edge_cases_and_long_texts_without_truncation(spark, path, both):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 300_000),
        generate_text(rng, 5000).replace(" ", ""),
        "=" * 50_001,
    ]

    result = count_tokens(make_documents(spark, texts), path)

    assert collect_column_by_id(result, "n_tokens") == reference_token_counts(
        both[1], texts
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5)).map("".join))
def test_counts_match_reference_tokenizer_for_arbitrary_text(both, text):
    vocabulary, tokenizer = both
    words = batches.split_before_spaces(pa.array([text]))

    counts = vocabulary.count(words.distinct.to_pylist())

    assert [sum(counts[code] for code in words.codes)] == reference_token_counts(
        tokenizer, [text]
    )


def test_corpus_counts_match_reference_tokenizer(spark, small_tables):
    texts = read_texts(small_tables)
    counts = reference_token_counts(
        Tokenizer.from_file(tokenizer_file(COUNTING_TOKENIZER)), texts
    )

    result = token_counts(spark, small_tables).orderBy("doc_id")

    assert collect_tuples(result, "n_bytes", "n_tokens", "over_limit") == [
        (len(text.encode()), count, count > 2048) for text, count in zip(texts, counts)
    ]


def test_count_tokens_preserves_rows_and_other_columns(spark):
    path = tokenizer_file(COUNTING_TOKENIZER)
    docs = with_conflicting_columns(
        documents(spark, [(1, "a b"), (1, "a b"), (None, None)]), "N_Tokens"
    )

    result = count_tokens(docs, path)

    assert collect_tuples(result, "n_tokens", "`a.b`") == [
        (2, "extra"),
        (2, "extra"),
        (0, "extra"),
    ]
    assert count_tokens(docs.limit(0), path).isEmpty()


def test_rejects_out_of_order_merges(path, tmp_path):
    config = json.loads(Tokenizer.from_file(path).to_str())
    config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(config))

    with pytest.raises(ValueError, match="comes before"):
        MergeVocabulary(tmp_path / "reversed.json")


def test_full_cache_evicts_entries_without_changing_results(monkeypatch):
    monkeypatch.setattr(batches, "_MEMO_BYTES", 200)
    cache_misses = []
    cache = batches.WordCache(
        lambda words: cache_misses.append(words) or map(len, words)
    )

    results = [cache(pa.array(words)) for words in (["a"], ["a", "bb"], ["a", "ccc"])]

    assert results == [[1], [1, 2], [1, 3]]
    assert cache_misses == [["a"], ["bb"], ["a", "ccc"]]
