"""Build a trigram index of texts and convert regular expressions to Boolean queries against it.

Based on Cox, "Regular expression matching with a trigram index" (2012). Trigrams are lowercase
ASCII, so one index supports both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.llm.columns import null_to_empty

# Maximum number of exact matches to enumerate for a subpattern.
_MAX_EXACT_STRINGS = 8


@dataclass(frozen=True)
class Query:
    """A Boolean AND or OR over trigrams and nested queries."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({p} if isinstance(p, str) else p.trigrams() for p in self.parts)
        )

    def holds(self, trigrams: Column) -> Column:
        """Return a predicate that tests whether an array of trigrams satisfies the query."""
        conditions = (
            (
                F.array_contains(trigrams, part)
                if isinstance(part, str)
                else part.holds(trigrams)
            )
            for part in self.parts
        )
        return reduce(
            and_ if self.needs_all else or_, conditions, F.lit(self.needs_all)
        )


# Matches every text. Used for patterns with no required trigram.
MATCH_ALL = Query(True, ())


def trigram_query(pattern: str) -> Query:
    """Build a trigram query satisfied by every text that matches ``pattern``.

    Returns ``MATCH_ALL`` for Java regex syntax that Python lacks, such as nested character classes.
    """
    if re.search(r"\[(?:\\.|[^]\\])*(?:\[|&&)|\\v", pattern):
        return MATCH_ALL
    try:
        return _to_query(_analyse_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def build_inverted_index(
    docs: DataFrame,
    key: Column,
    text: str = "text",
    only: Collection[str] | None = None,
) -> DataFrame:
    """Build an inverted index with one (``trigram``, ``key``) row per distinct trigram per text.

    For a few known queries, it is much cheaper to index just their trigrams by passing ``only``.
    """
    lower_text = F.col("folded")
    if only is None:
        trigrams = F.array_distinct(
            F.regexp_extract_all(lower_text, F.lit(r"(?=(\p{ASCII}{3}))"), 1)
        )
    else:
        trigrams = F.filter(
            F.lit(sorted(only)).cast("array<string>"), lambda t: lower_text.contains(t)
        )
    lower_expr = F.lower(null_to_empty(text)).alias("folded")
    keyed_docs = docs.select(key.alias("key"), F.inline(F.array(F.struct(lower_expr))))
    keyed_docs = keyed_docs.select("key", trigrams.alias("trigrams"))
    # With plain explode, Spark would scan each text a second time to filter out empty arrays early.
    postings = keyed_docs.select(F.explode_outer("trigrams").alias("trigram"), "key")
    return postings.filter(F.col("trigram").isNotNull())


def find_candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each matching ``key`` in the index with the ``names`` of the queries it satisfies.

    Postings are grouped by key rather than trigram, so common trigrams do not cause data skew.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    trigrams_by_key = index.filter(F.col("trigram").isin(query_trigrams)).groupBy("key")
    trigrams_by_key = trigrams_by_key.agg(F.collect_set("trigram").alias("trigrams"))
    names = [
        F.when(query.holds(F.col("trigrams")), name) for name, query in queries.items()
    ]
    matched_names = F.array_compact(F.array(*names).cast("array<string>"))
    return trigrams_by_key.select("key", matched_names.alias("names")).filter(
        F.size("names") > 0
    )


# Result of analysing a subpattern: its set of exact matches, or a query that all matches satisfy.
MatchInfo = set[str] | Query


def _analyse_sequence(nodes: Iterable[tuple]) -> MatchInfo:
    """Concatenate adjacent exact matches, up to a limit, to capture trigrams that span nodes."""
    segments, exact_strings = [], {""}
    for match_info in (_analyse_node(*node) for node in nodes):
        if isinstance(match_info, Query):
            segments += [exact_strings, match_info]
            exact_strings = {""}
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            segments.append(exact_strings)
            exact_strings = match_info
        else:
            exact_strings = {
                left + right for left in exact_strings for right in match_info
            }
    return (
        _all_of(map(_to_query, [*segments, exact_strings]))
        if segments
        else exact_strings
    )


def _analyse_node(opcode, args) -> MatchInfo:
    match opcode.name, args:
        case "LITERAL", code_point if code_point < 128:
            return {chr(code_point).lower()}
        case "RANGE", (low, high) if high < 128:
            return {chr(code_point).lower() for code_point in range(low, high + 1)}
        case "IN", members:
            return _analyse_alternation([_analyse_node(*member) for member in members])
        case "BRANCH", (_, branches):
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in branches]
            )
        case "SUBPATTERN", (*_, subpattern):
            return _analyse_sequence(subpattern)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            max_count,
            subpattern,
        ):
            if (min_count, max_count) == (0, 1):
                return _analyse_alternation([{""}, _analyse_sequence(subpattern)])
            return _to_query(_analyse_sequence(list(subpattern) * min(min_count, 3)))
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {""}
    return MATCH_ALL


def _analyse_alternation(branches: list[MatchInfo]) -> MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        exact_strings = set().union(*branches)
        if len(exact_strings) <= _MAX_EXACT_STRINGS:
            return exact_strings
    return _any_of(map(_to_query, branches))


def _to_query(known: MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(literal[i : i + 3] for i in range(len(literal) - 2))
        for literal in sorted(known)
    )


def _all_of(parts: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _any_of(queries: Iterable[Query]) -> Query:
    queries = tuple(dict.fromkeys(queries))
    return MATCH_ALL if MATCH_ALL in queries else Query(False, queries)
