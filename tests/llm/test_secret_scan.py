"""Test secret scanning. All credentials in this module are fake."""

import re
from random import Random

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tidemart.llm.secret_scan import scan_secrets

BASE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
ACCESS_KEY = "AKIA" + "Q7ZK2M9XW4T8R5V3"
HEX_KEY = "9f3a7c1e5b8d2046ae71"


def find_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(BASE_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def run_secret_scan(docs_df, *fields: str, **options) -> list[tuple]:
    rows = scan_secrets(docs_df, **options).orderBy("doc_id").collect()
    return [
        (doc_id, [tuple(secret[field] for field in fields) for secret in secrets])
        for doc_id, secrets in rows
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "AKIA",
        "abc",
    ]
    fragments += [
        ACCESS_KEY,
        ACCESS_KEY[:17],
        HEX_KEY,
        HEX_KEY[:15],
        "token=secret: ",
        "secret = '",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(25)))) for n in range(400)
    ]
    findings = run_secret_scan(documents(spark, rows), "kind", "start", "end")
    base_spans = [
        (n, [span for span in spans if span[0] != "owned"]) for n, spans in findings
    ]
    assert base_spans == [(n, find_base_spans(text)) for n, text in rows]


def test_assignment_span_includes_keyword_and_owners_are_counted_by_value(spark):
    rows = [
        (0, f'😀 token = "{HEX_KEY}"', None, "a"),
        (1, f"API_KEY:{HEX_KEY}", None, "b"),
    ]
    rows += [(2, "password = elevenchars secret=twelve_chars", None, "c")]
    assert run_secret_scan(
        documents(spark, rows), "kind", "start", "end", "owners"
    ) == [
        (0, [("assign", 2, 31, 2), ("hex", 11, 31, 2)]),
        (1, [("assign", 0, 28, 2), ("hex", 8, 28, 2)]),
        (2, [("assign", 23, 42, 1)]),
    ]


def test_owner_count_distinguishes_copied_examples_from_live_keys(spark):
    rows = [(n, f"use {ACCESS_KEY}", None, f"owner {n % 3}") for n in range(6)]
    rows += [(n, f"use {HEX_KEY}", None, "one owner") for n in range(6, 16)]
    rows += [(16, "password=your_password_here", None, "another")]
    findings = dict(
        run_secret_scan(documents(spark, rows), "owners", "repositories", "verdict")
    )
    assert (findings[0], findings[6], findings[16]) == (
        [(3, 6, "example")],
        [(1, 10, "live")],
        [(1, 1, "placeholder")],
    )


def test_unknown_format_token_is_flagged_only_with_few_owners(spark):
    unique_token = "zz_Q8mV2kLw9RtY4nXp7Hs3"
    shared_token = "zz_B5cJ1qNe6UaG0dWf8Ko2"
    rows = [
        (0, f"{unique_token} {shared_token}", None, "a"),
        (1, shared_token, None, "b"),
        (2, f"{shared_token} {'long' * 9}", None, "c"),
    ]
    assert run_secret_scan(documents(spark, rows), "kind", "start", "end") == [
        (0, [("owned", 0, len(unique_token))]),
        (1, []),
        (2, []),
    ]


def test_handles_long_text_with_many_secrets(spark):
    text = "é ".join(f"{n:040x}" for n in range(30_000))
    assert run_secret_scan(documents(spark, [(1, text)]), "kind", "start", "end") == [
        (1, find_base_spans(text))
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = make_edge_case_rows() + [
        (9, HEX_KEY),
        (9, HEX_KEY),
        (None, f"{generate_text(1, 50_000)} {HEX_KEY}"),
    ]
    findings = run_secret_scan(
        with_conflicting_columns(documents(spark, rows)),
        "owners",
        "repositories",
        "verdict",
    )
    assert len(findings) == len(rows)
    assert [row for row in findings if row[1]] == [
        (doc_id, [(1, 2, "live")]) for doc_id in (None, 9, 9)
    ]


def test_handles_empty_corpus(spark):
    assert run_secret_scan(documents(spark, [])) == []
