"""Tests for secret detection and redaction. All keys, tokens and passwords here are fake."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm.kernels.automata import compile_anchored_dfa, compile_search_dfa
from reeltally.llm.queries import secret_findings
from reeltally.llm.secret_scan import FORMAT_RULES, find_secrets, redact_secrets
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, read_dataset_rows
from tests.support import to_multiset

BASE_KINDS = ("assign", "access", "hex")
ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
)
BACKTRACKING_RULES = [
    ("assign", ASSIGNMENT_PATTERN + r"(?P<it>[A-Za-z0-9+/_.=-]+)", 8),
    ("access", r"(?P<it>AKIA[A-Z0-9]+)", 16),
    ("hex", r"(?P<it>[0-9a-f]+)", 32),
    *(
        (rule.kind, f"{rule.context}(?P<it>{rule.secret})", rule.min_bytes)
        for rule in FORMAT_RULES
    ),
]

FRAGMENTS = [
    *(
        "token",
        "API_key",
        "passwd",
        "Secret",
        "toKen",
        "=",
        ": ",
        ' = "',
        "'",
        " ",
        "\n",
    ),
    *(
        "AKIA",
        "EXAMPLE0",
        "0123456789abcdef",
        "f" * 15,
        "é🙂",
        "made-up.",
        "x" * 18,
        "token=",
    ),
    *("ghp_", "xoxb-", "AIza", "sk_live_", "eyJx.", "Authorization: Bearer "),
    *("-----BEGIN FAKE PRIVATE KEY-----", "\n-----END FAKE PRIVATE KEY-----"),
]

PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", ".", r"\x41", "(?i:a)"]),
    lambda subpatterns: (
        st.builds("{}{}".format, subpatterns, subpatterns)
        | st.builds("({}|{})".format, subpatterns, subpatterns)
        | st.builds(
            "(?:{}){}".format,
            subpatterns,
            st.sampled_from([*"?*+", "{2}", "{2,}", "{0,2}"]),
        )
    ),
    max_leaves=6,
)


def backtracking_scan(text, whole_kinds=()):
    matches = [
        (
            match.start(0 if kind in whole_kinds else "it"),
            rule_index,
            match.end("it"),
            kind,
        )
        for rule_index, (kind, pattern, min_length) in enumerate(BACKTRACKING_RULES)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match["it"]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


@settings(max_examples=150, deadline=None)
@given(PATTERNS, st.lists(st.text("abA", max_size=7), min_size=5))
def test_dfa_longest_match_agrees_with_re(pattern, texts):
    dfa = compile_anchored_dfa(pattern)
    for text in texts:
        match_ends = [
            end for end in range(len(text) + 1) if re.fullmatch(pattern, text[:end])
        ]
        assert dfa.longest_match(text.encode(), 0, len(text)) == max(
            match_ends, default=0
        )


def test_compiled_dfa_is_minimal():
    assert len(compile_anchored_dfa("(a|b)*abb").moves) == 4 + 1
    assert (
        len(compile_anchored_dfa("aa*|a+a|a").moves)
        == len(compile_anchored_dfa("a+").moves)
        == 2 + 1
    )


def test_vectorized_scan_matches_sequential_scan():
    dfa = compile_search_dfa(["x[ab]*y", "a{7}"])
    data = "".join(random.Random(0).choices("abxy", [600, 400, 1, 1], k=9000)).encode()
    states = [dfa.start]
    for byte in data:
        states.append(dfa.moves[states[-1], byte])
    assert dfa.run(np.frombuffer(data, np.uint8)).tolist() == states[1:]


@pytest.mark.parametrize(
    "pattern", ["(a", "a)", "^a", r"\ba", "a+?", "(?=a)b", "a*", "é"]
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_search_dfa([pattern])


def test_spans_match_backtracking_scan(spark):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=n % 90))) for n in range(3000)]
    rows += [
        (1, 'token=token = "hidden-by-the-first"'),
        (2, "secret=" + "a" * 100_000),
        *EDGE_CASE_ROWS,
    ]
    rows += [(3, "token="), (4, "next-document"), (5, f"eyJx.eyJx.{'x' * 30}")]
    findings = find_secrets(create_documents_df(spark, rows)).collect()
    expected = [backtracking_scan(text) for _, text in rows]
    assert [list(map(tuple, row.secrets)) for row in findings] == expected
    assert {span[0] for spans in expected for span in spans} == {
        rule[0] for rule in BACKTRACKING_RULES
    }
    assert find_secrets(create_documents_df(spark, [])).isEmpty()


def test_redaction_changes_only_the_secrets(spark):
    rows_with_secrets = [(20, f'é token = "{"0f" * 20}" and AKIA{"X" * 16}.')]
    expected_rows = [(20, 'é token = "[REDACTED]" and [REDACTED].')]
    redacted_df = redact_secrets(
        create_documents_df(spark, EDGE_CASE_ROWS[:10] + rows_with_secrets)
    )
    assert to_multiset(redacted_df) == to_multiset(
        create_documents_df(spark, EDGE_CASE_ROWS[:10] + expected_rows)
    )


def test_findings_match_reference_on_sample_dataset(spark, medium_dir):
    def build_expected_row(doc_id, text):
        spans = backtracking_scan(text, BASE_KINDS)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (serialized_spans.count(kind) for kind in ("assign", "access", "hex"))
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    expected = [
        build_expected_row(*row)
        for row in read_dataset_rows(medium_dir, "documents", "doc_id", "text")
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(secret_findings(spark, medium_dir)) == to_multiset(expected)


def test_assignment_findings_start_at_key_name(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        f'é🙂 Token = "{"0f" * 16}" passwd=short',
        *(text for _, text in EDGE_CASE_ROWS),
    ]
    texts += [
        "".join(rng.choices([*FRAGMENTS, "\0", "\t", "ſ"], k=n % 200))
        for n in range(2000)
    ]
    create_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    findings = sorted(secret_findings(spark, str(tmp_path)).collect())
    expected_spans = [
        [span for span in backtracking_scan(text, BASE_KINDS) if span[0] in BASE_KINDS]
        for text in texts
    ]
    expected_counts = [
        tuple(sum(span[0] == kind for span in spans) for kind in BASE_KINDS)
        for spans in expected_spans
    ]
    assert [
        (row.n_assign, row.n_access, row.n_hex) for row in findings
    ] == expected_counts
    assert findings[0].spans == "assign:3:44,hex:12:44"
    serialized_spans = (
        ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        for spans in expected_spans
    )
    assert [row.base_sha256 for row in findings] == [
        hashlib.sha256(x).hexdigest() for x in serialized_spans
    ]
