"""The trigram-indexed secret scan matches a plain regex search. All credentials are fake."""

import re
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tailgauge.llm.queries import secret_scan
from tailgauge.llm.secrets import (
    BASE_RULES,
    RULES,
    SecretRule,
    mask_secrets,
    scan_secrets,
)
from tailgauge.llm.trigrams import (
    MATCH_ALL,
    Query,
    find_candidates,
    build_inverted_index,
    trigram_query,
)
from tailgauge.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    make_documents,
    read_texts,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_tuples

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]

FRAGMENTS = [
    *"password PassWd secret ſecret token toKen API_KEY apikey AKIA akia = : \" ' 😀 x".split(),
    *(" ", "\n", "abcd", "ABCD1234", "0123456789abcdef"),
]


def reference_spans(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_spans(df) -> list[list[tuple]]:
    return [
        [tuple(span.values()) for span in spans]
        for spans in collect_column_by_id(df, "secrets")
    ]


def satisfies(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        satisfies(part, text) for part in query.parts
    )


@pytest.mark.parametrize("broadcast_limit", [2**26, -1])
def test_spans_match_reference_regex_search(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(120))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, 'token=token="abcdefghi"', "é token=abcdefgh" * 20_000]

    expected = [reference_spans(text) for text in texts]

    assert {kind for spans in expected for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert (
        collect_spans(scan_secrets(make_documents(spark, texts), BASE_RULES))
        == expected
    )


def test_detects_common_credential_formats(spark):
    marker = "-----{} RSA PRIVATE KEY-----"
    samples = {
        "private_key": f"{marker.format('BEGIN')}\nbWFkZSB1cA==\n{marker.format('END')}",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "X" * 12,
        "stripe": "sk_live_" + "X" * 16,
        "google": "AIza" + "X" * 35,
        "jwt": ".".join(["eyJ" + "X" * 8] * 3),
        "bearer": "Bearer " + "X" * 20,
        "url_login": "://nobody:nothing@",
    }

    spans = collect_spans(
        scan_secrets(
            make_documents(spark, [f"é {text} z" for text in samples.values()])
        )
    )

    assert spans == [[(kind, 2, 2 + len(text))] for kind, text in samples.items()]


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [r.kind for r in RULES if trigram_query(r.pattern) == MATCH_ALL] == ["hex"]
    assert trigram_query("AKIA[A-Z0-9]{12,}").trigrams() == {"aki", "kia"}
    assert trigram_query("api_?key").trigrams() == {
        "api",
        "pi_",
        "i_k",
        "_ke",
        "key",
        "pik",
        "ike",
    }
    assert not satisfies(
        trigram_query(BASE_RULES[0].pattern), "a passing word, a secre, a toke"
    )
    for pattern in ("abc|d", "(abc)*", "[^a]bc", r"\p{L}abc", "[a-c[x]]abc", "ab.c"):
        assert trigram_query(pattern) == MATCH_ALL, pattern


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "ab", "abc", "Bca", "[ab]", "[^a]", "[a-c]", ".", r"\d", r"\b", "(?=a)"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "{0,2}", "{2}", "{1,2}", "{4}"]),
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=400, deadline=None, database=None)
@given(PATTERNS)
def test_trigram_query_has_no_false_negatives(pattern):
    query = trigram_query(pattern)
    text = "".join(Random(2).choices("aabBc1 ", k=5000))

    assert all(
        satisfies(query, hit)
        for hit in {m[0] for m in re.finditer(pattern, text, re.I)}
    )


def test_full_index_supports_ad_hoc_queries(spark):
    index = build_inverted_index(
        make_documents(spark, ["ABCD", "abc bcd", "bcd", "xyz", None]), F.col("doc_id")
    )

    candidates = find_candidates(
        index, {"first": trigram_query("abcd"), "second": trigram_query("xyz|abc")}
    )

    assert dict(collect_tuples(candidates)) == {
        0: ["first", "second"],
        1: ["first", "second"],
        3: ["second"],
    }


def test_masking_covers_overlapping_spans_and_preserves_other_data(spark):
    expected = {
        f"😀 token={'a' * 40} and password: abcdefgh": "😀 [SECRET] and [SECRET]",
        f"{'1' * 32}apikey=12345678!": "[SECRET]!",
        "password=short": "password=short",
        "": "",
        None: None,
    }
    rows = [(None, text) for text in expected] * 2
    docs = with_conflicting_columns(
        documents(spark, rows), "secrets", "key", "names", "secrets__candidate"
    )

    result = mask_secrets(docs)

    assert result.columns == docs.columns
    assert (
        collect_tuples(result, "text", "secrets")
        == [(text, "extra") for text in expected.values()] * 2
    )
    assert mask_secrets(docs.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "rules, expected", [([], []), ([SecretRule("n", r"\d+")], [("n", 1, 3)])]
)
def test_scan_works_without_indexed_rules(spark, rules, expected):
    assert collect_spans(scan_secrets(make_documents(spark, ["a12"]), rules)) == [
        expected
    ]


def test_corpus_scan_matches_reference_without_python_udfs(spark, medium_tables):
    def build_expected_row(text: str) -> tuple:
        spans = reference_spans(text)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        return *counts, sha256(serialized.encode()).hexdigest(), serialized

    result = secret_scan(spark, medium_tables)

    assert collect_tuples(result.orderBy("doc_id").drop("doc_id")) == [
        build_expected_row(text) for text in read_texts(medium_tables)
    ]
    assert not re.search("Python|Arrow", get_physical_plan(result))
