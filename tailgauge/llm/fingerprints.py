"""Document fingerprints as Merkle trees over paragraphs and sections.

Each line of a text is a paragraph. A paragraph's SHA-256 digest is computed from its sentence
digests, a section's from its paragraphs and the root from the sections, so two roots are equal if
and only if the texts are. A section ends at a blank line or at a content-defined boundary, chosen
by digest for about one paragraph in eight. Texts without blank lines therefore have sections too,
and an insertion leaves other sections unchanged. Sentence digests measure how much of an edited
paragraph is preserved.

Trees can be stored and compared without the source texts. Rows are processed independently with no
shuffle, so duplicate rows are preserved and empty input gives empty output.
"""

from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.llm.columns import bind, null_to_empty, expand_struct

# A paragraph ends its section if its digest starts with one of these hex digits.
_SECTION_BOUNDARY_DIGITS = ("0", "1")

# Matches the space after sentence-ending punctuation.
_SENTENCE_SEPARATOR = r"\x20(?<=[.!?]\x20)"

_EDIT_FIELDS = ("start", "end", "new_start", "new_end")


def add_fingerprint(
    docs: DataFrame, text_col: str = "text", output_col: str = "tree"
) -> DataFrame:
    """Add the ``merkle_tree`` of each full text as ``output_col``."""
    return expand_struct(docs, F.struct(merkle_tree(text_col).alias(output_col)))


def merkle_tree(text: Column | str) -> Column:
    """Build a struct of ``root`` and ``sections`` (digest, paragraphs (digest, size, sentences)).

    Sentences also have a digest and a size. Sizes are in code points, plus one for the trailing
    space or newline. Null text produces the same tree as empty text: one empty paragraph.
    """
    sections = F.transform(
        bind(
            F.transform(F.split(null_to_empty(text), "\n"), _build_paragraph_node),
            _group_into_sections,
        ),
        lambda paragraphs: F.struct(
            _parent_digest("section", paragraphs).alias("digest"),
            paragraphs.alias("paragraphs"),
        ),
    )
    return bind(
        sections,
        lambda nodes: F.struct(
            _parent_digest("text", nodes).alias("root"), nodes.alias("sections")
        ),
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of two texts' characters that are in shared sentences, from 0 to 1.

    Equal roots short-circuit to 1. Sentences are compared as multisets: order is ignored, and a
    duplicate counts as many times as it occurs in both texts. Returns null if either tree is null.
    """
    left_leaves = _flatten_sentences(left)
    right_leaves = _flatten_sentences(right)
    negated_right = F.transform(
        right_leaves, lambda leaf: leaf.withField("size", -leaf["size"])
    )

    def make_state(
        digest: Column, balance: Column, unmatched: Column, total: Column
    ) -> Column:
        counters = {"balance": balance, "unmatched": unmatched, "total": total}
        fields = [
            counter.cast("long").alias(name) for name, counter in counters.items()
        ]
        return F.struct(digest.alias("digest"), *fields)

    def update_state(acc: Column, leaf: Column) -> Column:
        prev_balance = F.when(
            acc["digest"] == leaf["digest"], acc["balance"]
        ).otherwise(0)
        balance = prev_balance + leaf["size"]
        unmatched = acc["unmatched"] - F.abs(prev_balance) + F.abs(balance)
        return make_state(
            leaf["digest"], balance, unmatched, acc["total"] + F.abs(leaf["size"])
        )

    similarity = F.aggregate(
        F.sort_array(F.concat(left_leaves, negated_right)),
        make_state(F.lit(""), F.lit(0), F.lit(0), F.lit(0)),
        update_state,
        lambda acc: 1 - acc["unmatched"] / acc["total"],
    )
    return F.when(left["root"] == right["root"], 1.0).otherwise(similarity)


def locate_edits(df: DataFrame, old_tree_col: str, new_tree_col: str) -> DataFrame:
    """Add ``edits``: the ``start``, ``end``, ``new_start`` and ``new_end`` of each difference.

    Only sections with different digests are traversed. Spans cover whole paragraphs and are code
    point offsets into the texts with a newline appended. Replacing each old span with its new span
    turns the old text into the new one. Equal roots give an empty array; a null tree gives null.
    """
    arrow_type = pa.list_(pa.struct([(name, pa.int64()) for name in _EDIT_FIELDS]))

    def diff_batch(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        pairs = ((old.as_py(), new.as_py()) for old, new in zip(old_trees, new_trees))
        return pa.array(
            [list(_diff_trees(*pair)) if all(pair) else None for pair in pairs],
            arrow_type,
        )

    fields = ", ".join(f"{name}: bigint" for name in _EDIT_FIELDS)
    edits = F.arrow_udf(diff_batch, f"array<struct<{fields}>>")(
        old_tree_col, new_tree_col
    )
    # Spark cannot pass an expression containing lambdas to a Python UDF, so compute the trees first.
    return expand_struct(df, F.struct(old_tree_col, new_tree_col)).withColumn(
        "edits", edits
    )


def _digest(level: str, content: Column) -> Column:
    """Hash content prefixed with its tree level, so nodes at different levels cannot collide."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _parent_digest(level: str, children: Column) -> Column:
    return _digest(level, F.array_join(children["digest"], ""))


def _size(text: Column) -> Column:
    return (F.length(text) + 1).alias("size")


def _build_paragraph_node(line: Column) -> Column:
    def build_leaf(sentence: Column) -> Column:
        return F.struct(_digest("sentence", sentence).alias("digest"), _size(sentence))

    def build_node(leaves: Column) -> Column:
        digest = _parent_digest("paragraph", leaves).alias("digest")
        return F.struct(digest, _size(line), leaves.alias("sentences"))

    return bind(F.transform(F.split(line, _SENTENCE_SEPARATOR), build_leaf), build_node)


def _group_into_sections(paragraphs: Column) -> Column:
    def is_section_end(position: Column) -> Column:
        paragraph = F.get(paragraphs, position - 1)
        is_hash_boundary = F.substring(paragraph["digest"], 1, 1).isin(
            *_SECTION_BOUNDARY_DIGITS
        )
        return (
            (position == F.size(paragraphs))
            | (paragraph["size"] == 1)
            | is_hash_boundary
        )

    def split_at(ends: Column) -> Column:
        def slice_section(end: Column, index: Column) -> Column:
            start = F.zeroifnull(F.get(ends, index - 1))
            return F.slice(paragraphs, start + 1, end - start)

        return F.transform(ends, slice_section)

    return bind(
        F.filter(F.sequence(F.lit(1), F.size(paragraphs)), is_section_end), split_at
    )


def _flatten_sentences(tree: Column) -> Column:
    return F.flatten(F.flatten(tree["sections"]["paragraphs"])["sentences"])


def _diff_trees(old: dict, new: dict) -> Iterator[tuple[int, int, int, int]]:
    if old["root"] == new["root"]:
        return
    old_starts = _section_starts(old)
    new_starts = _section_starts(new)
    for old_slice, new_slice in _diff_nodes(old["sections"], new["sections"]):
        old_paragraphs, old_offsets = _expand_sections(
            old["sections"][old_slice], old_starts[old_slice.start]
        )
        new_paragraphs, new_offsets = _expand_sections(
            new["sections"][new_slice], new_starts[new_slice.start]
        )
        for removed, added in _diff_nodes(old_paragraphs, new_paragraphs):
            yield old_offsets[removed.start], old_offsets[removed.stop], new_offsets[
                added.start
            ], new_offsets[added.stop]


def _diff_nodes(old: list[dict], new: list[dict]) -> list[tuple[slice, slice]]:
    """Return the (old, new) slices where two node lists have different digests."""
    matcher = SequenceMatcher(
        None, *([node["digest"] for node in nodes] for nodes in (old, new))
    )
    return [
        (slice(start, end), slice(new_start, new_end))
        for tag, start, end, new_start, new_end in matcher.get_opcodes()
        if tag != "equal"
    ]


def _section_starts(tree: dict) -> list[int]:
    sizes = (
        sum(paragraph["size"] for paragraph in section["paragraphs"])
        for section in tree["sections"]
    )
    return list(accumulate(sizes, initial=0))


def _expand_sections(sections: list[dict], start: int) -> tuple[list[dict], list[int]]:
    paragraphs = [
        paragraph for section in sections for paragraph in section["paragraphs"]
    ]
    return paragraphs, list(
        accumulate((paragraph["size"] for paragraph in paragraphs), initial=start)
    )
