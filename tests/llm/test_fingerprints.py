"""Tests for Merkle fingerprints: root hashes, similarity and edit locations."""

import re
from collections import Counter
from hashlib import sha256
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from tailgauge.llm.fingerprints import (
    add_fingerprint,
    tree_similarity,
    locate_edits,
    merkle_tree,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_tuples


def split_sentences(text: str) -> list[str]:
    return re.split(r"\n|(?<=[.!?]) ", text)


def reference_merkle_root(text: str) -> str:
    def digest(level: str, content: str) -> str:
        return sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for line in text.split("\n"):
        leaf = digest(
            "paragraph", "".join(digest("sentence", s) for s in split_sentences(line))
        )
        sections[-1] += leaf
        if not line or leaf[0] in "01":
            sections.append("")
    return digest(
        "text", "".join(digest("section", leaves) for leaves in sections if leaves)
    )


def locate_pair_edits(spark, pairs: list[tuple]) -> list[tuple]:
    trees = spark.createDataFrame(pairs, "old string, new string").select(
        merkle_tree("old").alias("old"), merkle_tree("new").alias("new")
    )
    similarity = tree_similarity(F.col("old"), F.col("new")).alias("near")
    return collect_tuples(locate_edits(trees, "old", "new").select(similarity, "edits"))


def test_roots_are_equal_iff_texts_are_equal(spark):
    rng = Random(1)
    long_text = "\n".join(generate_text(rng, 10) for _ in range(20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "a\n\nb",
        "a\nb\n",
        "b\na",
        "ab",
        long_text,
        long_text + ".",
    ]
    texts += [
        "a. b",
        "a.\nb",
        "a.  b",
        "a.b",
        "a. ",
        "a.",
        long_text.replace("\n", ". "),
    ]

    roots = [
        tree["root"]
        for tree in collect_column_by_id(
            add_fingerprint(make_documents(spark, texts)), "tree"
        )
    ]

    assert roots == [reference_merkle_root(text or "") for text in texts]
    assert len(set(roots)) == len({text or "" for text in texts})


def test_edits_reconstruct_new_text_and_similarity_matches_sentence_overlap(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb\na\n😀",
        "a\na\nb",
        "b\na\n\n😀\n",
        "a. b! a",
        "b! 😀? \na.",
    ]
    pairs = list(product(texts, texts))

    for (old, new), (similarity, edits) in zip(pairs, locate_pair_edits(spark, pairs)):
        old, new = (old or "") + "\n", (new or "") + "\n"
        common = Counter(split_sentences(old)[:-1]) & Counter(split_sentences(new)[:-1])
        shared_chars = sum(len(sentence) + 1 for sentence in common.elements())
        assert similarity == pytest.approx(2 * shared_chars / (len(old) + len(new)))
        assert bool(edits) == (old != new)
        for edit in reversed(edits):
            start, end, new_start, new_end = edit.values()
            old = old[:start] + new[new_start:new_end] + old[end:]
        assert old == new


def test_locates_insertion_and_replacement_at_paragraph_level(spark):
    lines = [f"paragraph {number:04}" for number in range(1000)]
    revised = [*lines[:100], "inserted", *lines[100:700], "changed", *lines[701:]]

    [(_, edits)] = locate_pair_edits(spark, [("\n".join(lines), "\n".join(revised))])

    assert [tuple(edit.values()) for edit in edits] == [
        (1500, 1500, 1500, 1509),
        (10500, 10515, 10509, 10517),
    ]


def test_single_paragraph_similarity_counts_unchanged_sentences(spark):
    [(similarity, edits)] = locate_pair_edits(
        spark, [("One. Two! Six? Ten.", "One. Two! Six? End.")]
    )

    assert similarity == 0.75
    assert [tuple(edit.values()) for edit in edits] == [(0, 20, 0, 20)]


def test_null_tree_yields_null_similarity_and_edits(spark):
    tree = merkle_tree(F.lit("a"))
    trees = spark.range(1).select(
        tree.alias("old"), F.when(F.col("id") > 0, tree).alias("new")
    )

    result = locate_edits(trees, "old", "new")
    result = result.withColumn("near", tree_similarity(F.col("old"), F.col("new")))

    assert collect_tuples(result, "near", "edits") == [(None, None)]


def test_preserves_rows_and_other_columns_without_shuffle(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a"), (1, "a"), (None, None)]), "TREE", "root"
    )

    result = add_fingerprint(docs)

    assert result.columns == [*docs.drop("TREE").columns, "tree"]
    assert collect_tuples(result, "tree.root") == [
        (reference_merkle_root(text),) for text in ("a", "a", "")
    ]
    assert "Exchange" not in get_physical_plan(result)
    assert add_fingerprint(docs.limit(0)).isEmpty()
