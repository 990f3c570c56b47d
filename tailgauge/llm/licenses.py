"""Detect licences by sentence matching.

The method follows German, Manabe and Inoue, "A sentence-matching method for automatic license
identification of source code files" (ASE 2010): licensing sentences are normalised and mapped to
ids, and the id sequence is matched against ordered rules. The scan is a single projection of
built-in functions, with no Python UDFs or shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.llm.columns import bind, null_to_empty, expand_struct
from tailgauge.llm.license_rules import (
    EQUIVALENTS,
    KEYWORDS,
    PREAMBLE,
    RULES,
    SENTENCE_PATTERNS,
    LICENSE_CATEGORIES,
)

UNKNOWN = "UNKNOWN"

# Terminal punctuation (except in the abbreviation "v."), or a line with no letters or digits.
_SENTENCE_END = r"""[.!?](?<!\b[vV]\.)["')]*(?:\s|$)|\n[^\p{L}\p{N}\n]*\n"""
# Any character except letters, digits and the dot in a version number.
_PUNCTUATION = r"[^\p{L}\p{N}.]|(?<!\d)\.|\.(?!\d)"

PatternTable = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    text_col: str = "text",
    keywords: Sequence[str] = KEYWORDS,
    sentence_patterns: PatternTable = SENTENCE_PATTERNS,
    rules: PatternTable = RULES,
) -> DataFrame:
    """Scan the full text of each document and add its licensing columns.

    - ``sentence_ids``: the ids of its licensing sentences, in order; ``UNKNOWN`` if unmatched.
      An unknown sentence breaks a sequence, so a licence with an added clause is not recognised.
    - ``licenses``: the distinct licences matched by the rules, in order of first appearance.
    - ``terms``: the most restrictive category among those licences, or null if there are none.

    Null and empty texts yield empty arrays. Rows are scanned independently, so duplicates are kept
    and empty input returns no rows. See ``license_rules`` for the format of ``keywords``,
    ``sentence_patterns`` and ``rules``.
    """
    keyword_pattern = f"(?i){'|'.join(keywords)}"
    candidate_text = F.when(
        null_to_empty(text_col).rlike(keyword_pattern), F.col(text_col)
    ).otherwise("")
    sentences = F.filter(
        F.split(candidate_text, _SENTENCE_END),
        lambda sentence: sentence.rlike(keyword_pattern),
    )
    normalised = F.transform(sentences, _normalise_sentence)
    sentence_ids = F.flatten(
        F.transform(
            normalised,
            lambda sentence: _match_sentence_ids(sentence, sentence_patterns),
        )
    )

    scanned = expand_struct(docs, F.struct(sentence_ids.alias("sentence_ids")))
    scanned = expand_struct(
        scanned,
        F.struct(_apply_license_rules(F.col("sentence_ids"), rules).alias("licenses")),
    )
    license_names = F.array_join("licenses", " ")
    strictest_category = F.coalesce(
        *(
            F.when(license_names.rlike(pattern), category)
            for category, pattern in LICENSE_CATEGORIES
        )
    )
    return scanned.withColumn("terms", strictest_category)


def _normalise_sentence(sentence: Column) -> Column:
    expanded = F.replace(F.lower(sentence), F.lit("©"), F.lit(" copyright "))
    sentence = F.trim(
        F.regexp_replace(F.regexp_replace(expanded, _PUNCTUATION, " "), " +", " ")
    )
    for pattern, canonical_form in EQUIVALENTS:
        sentence = F.regexp_replace(sentence, pattern, canonical_form)
    return sentence


def _match_sentence_ids(sentence: Column, sentence_patterns: PatternTable) -> Column:
    """Return the ids of all matching patterns, ordered by position, or ``[UNKNOWN]`` if none match.

    Lines without terminal punctuation are not split, so one sentence may match several patterns.
    """

    def match_pattern(sentence_id: str, regex: str) -> Column:
        pattern = rf"\b(?:{regex})\b"
        name = F.lit(sentence_id)
        if "$" in sentence_id:
            substituted = F.regexp_replace(
                F.regexp_extract(sentence, pattern, 0), pattern, sentence_id
            )
            name = F.translate(F.upper(substituted), " ", "-")
        position = F.regexp_instr(sentence, F.lit(pattern))
        return F.when(
            sentence.rlike(pattern),
            F.struct(position.alias("place"), name.alias("name")),
        )

    matches = F.filter(
        F.array(*(match_pattern(*entry) for entry in sentence_patterns)),
        lambda match: match.isNotNull(),
    )
    return bind(
        F.sort_array(matches)["name"],
        lambda names: F.when(F.size(names) > 0, names).otherwise(
            F.array(F.lit(UNKNOWN))
        ),
    )


def _apply_license_rules(sentence_ids: Column, rules: PatternTable) -> Column:
    """Return the distinct licences matched by the rules.

    Rules are applied in order, each replacing the id sequence it matches with ``<licence>``.
    """
    sequence = F.array_join(sentence_ids, " ")
    for name, pattern in rules:
        sequence = F.regexp_replace(
            sequence, rf"(?<!\S){PREAMBLE}{pattern}(?!\S)", f"<{name}>"
        )
    return F.array_distinct(F.regexp_extract_all(sequence, F.lit("<([^>]+)>"), 1))
