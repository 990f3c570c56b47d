"""End-to-end tests for the corpus pipeline. Insults and credentials are synthetic."""

from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tailgauge.llm.queries import PIECE_MODEL, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def write_corpus(data_dir, rows: list[tuple], labels_by_id: dict[int, int]) -> str:
    labels = {"doc_id": list(labels_by_id), "toxic": list(labels_by_id.values())}
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(table(rows), data_dir / "documents.parquet")
    pq.write_table(pa.table(labels, schema), data_dir / "labels.parquet")
    return str(data_dir)


def test_drops_duplicate_and_toxic_docs_masks_secrets_and_keeps_clean_docs(
    spark, tmp_path
):
    rng = Random(1)
    labels_by_id = {n: int(n % 4 == 0) for n in range(100, 400)}
    rows = [
        (n, generate_text(rng, 50) + " zorgwit" * label, "bulk")
        for n, label in labels_by_id.items()
    ]
    essay = generate_text(rng, 200)
    rare_texts = [
        essay,
        essay,
        f"{essay} Thanks.",
        "A zorgwit!",
        "My password=hunter2222 is safe",
    ]
    rows += [(n, text, "rare") for n, text in enumerate(rare_texts)]

    result = corpus_pipeline.run(spark, write_corpus(tmp_path, rows, labels_by_id))

    tokenizer = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    copy_counts = Counter(
        (n, tokenizer.decode(ids))
        for n, ids in collect_tuples(result, "doc_id", "token_ids")
    )
    rare_counts = {
        row: copies for row, copies in copy_counts.items() if row[0] not in labels_by_id
    }
    assert rare_counts == {(0, essay): 3, (4, "My [SECRET] is safe"): 3}
    assert not any(labels_by_id.get(n) for n, _ in copy_counts)
    assert len(copy_counts) > 200


def test_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [], {})
    long_text = generate_text(Random(2), 100_000)
    rows = [(None, text, None) for text in EDGE_CASE_TEXTS] + [
        (1, f"{long_text} token=abcdefgh", None)
    ]
    docs = with_conflicting_columns(
        documents(spark, rows * 2), "original", "verdict", "secrets", "n_tokens"
    )
    expected_dtypes = docs.dtypes

    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, data_dir).toArrow())
        assert docs.dtypes == expected_dtypes

    assert collect_tuples(docs.filter("doc_id = 1"), "n_chars") == [
        (len(f"{long_text} [SECRET]"),)
    ]
    distinct_texts = {tuple((text or "").split()) for _, text, _ in rows}
    encoded = corpus_pipeline.tokenize(spark, docs, data_dir)
    assert encoded.filter("n_tokens > 0").count() == len(distinct_texts)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {})).isEmpty()
