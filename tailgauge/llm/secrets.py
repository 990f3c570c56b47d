"""Finding and masking credentials, with a trigram index in front of the regular expressions.

Each rule's pattern gives a Boolean query over trigrams. The postings of those trigrams name the
documents that can match, and only there is the pattern run. A rule without a mandatory trigram is
run on every text. All work on rows is done by built-in functions. Only postings are shuffled, and
the texts too if the list of candidates measures too large to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.llm.columns import (
    bind,
    named,
    null_to_empty,
    prefix_scan,
    unique_column_name,
    expand_struct,
)
from tailgauge.llm.trigrams import (
    MATCH_ALL,
    find_candidates,
    build_inverted_index,
    trigram_query,
)
from tailgauge.operators.joins import materialize_lookup

_MATCHES_SCHEMA = "array<array<struct<gap: int, size: int, is_secret: boolean>>>"
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: the leftmost, non-overlapping matches of a Java regular expression.

    A match whose ``group`` has fewer than ``min_length`` characters is dropped. The pattern must
    not be able to match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to telling names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# Publicly documented formats of keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9+/_.~=-]{20,}"),
    SecretRule("url_login", r"://[^\s/:@\[]+:[^\s/@\[]+@"),
)

RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    text: str = "text",
    output: str = "secrets",
) -> DataFrame:
    """Add ``output``: the ``kind``, ``start`` and ``end`` of every secret in each whole text.

    Spans are whole matches, in code points from 0 with the end excluded, ordered by start and then
    by rule. Spans of different rules may overlap. Null and empty texts have none. Null or repeated
    ids and repeated rows change nothing: each row gets the spans of its own text. An empty table
    stays empty.
    """
    queries = {
        str(number): trigram_query(rule.pattern) for number, rule in enumerate(rules)
    }
    indexed = {name: query for name, query in queries.items() if query != MATCH_ALL}
    trigrams = set().union(*(query.trigrams() for query in indexed.values()))
    # Texts whose keys collide pool their trigrams, which can only add candidates.
    key = F.xxhash64("doc_id", text)
    hit = unique_column_name(docs, f"{output}_candidate")
    hits = find_candidates(build_inverted_index(docs, key, text, trigrams), indexed)
    lookup = materialize_lookup(hits.select(F.struct("key", "names").alias(hit)))

    def verified(number: int, rule: SecretRule) -> Column:
        matches = null_to_empty(text).rlike(rule.pattern)
        if str(number) in indexed:
            is_candidate = F.array_contains(
                F.col(hit)["names"], str(number)
            ).eqNullSafe(True)
            matches = is_candidate & matches
        return F.when(matches, _find_matches(F.col(text), rule))

    by_rule = F.array(
        *(verified(number, rule) for number, rule in enumerate(rules))
    ).cast(_MATCHES_SCHEMA)
    kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")
    ordered = F.transform(
        F.sort_array(F.flatten(F.transform(by_rule, _matches_to_spans))),
        lambda span: F.struct(kinds[span["rule"]], span["start"], span["end"]),
    ).cast(_SPANS_SCHEMA)
    joined = docs.join(lookup, key == F.col(hit)["key"], "left")
    return expand_struct(joined, F.struct(ordered.alias(output))).drop(hit)


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    text: str = "text",
    mask: str = "[SECRET]",
) -> DataFrame:
    """The same rows, with ``mask`` in place of each secret. Spans that overlap share one mask.

    Texts without a secret, null ones included, stay as they are.
    """
    found = unique_column_name(docs, "secrets")
    spans, original = F.col(found), F.col(text)

    def rebuilt(covered: Column) -> Column:
        def up_to(span: Column, number: Column) -> Column:
            start = F.zeroifnull(F.get(covered, number - 1))
            clear = original.substr(start + 1, span["start"] - start)
            return F.when(span["start"] >= start, F.concat(clear, F.lit(mask)))

        rest = F.substr(original, F.element_at(covered, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, up_to), ""), rest)

    masked = bind(prefix_scan(spans["end"], F.greatest), rebuilt)
    return (
        scan_secrets(docs, rules, text, found)
        .withColumn(text, F.when(F.size(spans) > 0, masked).otherwise(original))
        .select(*map(named, docs.columns))
    )


def _find_matches(text: Column, rule: SecretRule) -> Column:
    """For each match: the length of the gap before it, its own, and whether it is long enough."""
    pattern = F.lit(rule.pattern)
    groups = F.regexp_extract_all(text, pattern, rule.group)
    return F.arrays_zip(
        F.transform(F.split(text, rule.pattern), lambda gap: F.length(gap)),
        F.transform(
            F.regexp_extract_all(text, pattern, 0), lambda match: F.length(match)
        ),
        F.transform(groups, lambda group: F.length(group) >= rule.min_length),
    )


def _matches_to_spans(matches: Column, rule: Column) -> Column:
    """A numbered rule's spans. Matches and the gaps before them add up to where each one ends."""

    def span(match: Column, end: Column) -> Column:
        start = (end - match["size"]).alias("start")
        return F.when(
            match["is_secret"], F.struct(start, rule.alias("rule"), end.alias("end"))
        )

    ends = prefix_scan(
        F.transform(matches, lambda match: match["gap"] + match["size"]), add
    )
    spans = F.filter(F.zip_with(matches, ends, span), lambda found: found.isNotNull())
    return F.when(matches.isNotNull(), spans).otherwise(F.array())
