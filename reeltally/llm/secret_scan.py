"""Detect and redact credentials using a single DFA for all rules.

The combined DFA scans each byte once, regardless of the number of rules, and never backtracks.
Smaller per-rule DFAs run only where it accepts, to locate the start and end of each match.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from reeltally.llm.documents import apply_text_kernel
from reeltally.llm.kernels.arrays import Ragged, make_struct_array
from reeltally.llm.kernels.automata import (
    SEPARATOR,
    compile_anchored_dfa,
    compile_reverse_dfa,
    compile_search_dfa,
)
from reeltally.llm.kernels.words import UTF8_START_BYTES, in_byte_class


@dataclass(frozen=True)
class SecretRule:
    """Rule matching a `secret` preceded by a `context`. Both are `kernels.automata` patterns.

    A rule's matches are leftmost-longest and non-overlapping. A match whose secret is shorter than
    `min_bytes` is dropped but still consumes its input. The reported span covers only the secret,
    unless `spans_context` is set.
    """

    kind: str
    secret: str
    min_bytes: int = 1
    context: str = ""
    spans_context: bool = False


# Values assigned to sensitive key names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_bytes=8,
        context=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_bytes=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The published formats of widely used keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(\r?\n[A-Za-z0-9+/=]+)*"
        r"(\r?\n-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+", min_bytes=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_bytes=24),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", min_bytes=39),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_bytes=32),
    SecretRule(
        "jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_bytes=32
    ),
    SecretRule(
        "bearer", r"[A-Za-z0-9+/_.=~-]+", 20, context=r"(?i:authorization: *bearer) +"
    ),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of ``kind``, ``start`` and ``end`` structs.

    Secret values are not included. Offsets are in code points, and ends are exclusive. The array is
    sorted by start, then by rule, and is empty for null text. Secrets of different kinds may
    overlap.
    """
    return_type = "array<struct<kind string, start bigint, end bigint>>"
    secrets = apply_text_kernel(
        docs.sparkSession, _SecretScanner(rules).spans, return_type
    )
    return docs.select("doc_id", secrets.alias("secrets"))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, in ``text`` with `placeholder`.

    All rows and other columns are preserved. Null texts and texts without secrets are unchanged.
    """
    scanner = _SecretScanner(rules)
    kernel = partial(scanner.redacted, placeholder=placeholder)
    redacted = apply_text_kernel(docs.sparkSession, kernel, "string")
    return docs.withColumn("text", coalesce(redacted, "text"))


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]) -> None:
        patterns = [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
        self._rules = list(rules)
        self._combined = compile_search_dfa(patterns)
        self._backwards = [compile_reverse_dfa(pattern) for pattern in patterns]
        self._forwards = [compile_anchored_dfa(pattern) for pattern in patterns]
        self._contexts = [compile_anchored_dfa(rule.context) for rule in rules]

    def spans(self, texts: Ragged) -> pa.ListArray:
        data = np.insert(texts.values, texts.offsets[1:], SEPARATOR)
        text_offsets = texts.offsets + np.arange(len(texts) + 1)
        starts, rule_ids, ends = (
            np.array(sorted(self._matches(data)), np.int64).reshape(-1, 3).T
        )
        by_text = Ragged(starts, np.searchsorted(starts, text_offsets))
        continuation_offsets = np.flatnonzero(~in_byte_class(data, UTF8_START_BYTES))
        byte_offsets = np.array([text_offsets[by_text.owners()], starts, ends])
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        kinds = pa.array([rule.kind for rule in self._rules], pa.string()).take(
            rule_ids
        )
        return by_text.to_lists(
            make_struct_array(
                kind=kinds, start=start - text_start, end=end - text_start
            )
        )

    def redacted(self, texts: Ragged, placeholder: str) -> pa.StringArray:
        """Return the redacted text for each input, or null if it contains no secrets."""
        findings = zip(texts, self.spans(texts).to_pylist())
        results = [
            _redact_spans(data, spans, placeholder) if spans else None
            for data, spans in findings
        ]
        return pa.array(results, pa.string())

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, rule_id, end)`` for each match, with offsets in bytes."""
        states = self._combined.run(data)
        positions = np.flatnonzero((self._combined.accepts != 0).take(states))
        rule_masks = self._combined.accepts[states[positions]]
        buffer = data.tobytes()
        for rule_id, rule in enumerate(self._rules):
            first_ends = positions[rule_masks >> rule_id & 1 == 1] + 1
            end = 0
            for start in self._backwards[rule_id].match_starts(
                buffer, first_ends.tolist()
            ):
                if start >= end:
                    end = self._forwards[rule_id].longest_match(
                        buffer, start, len(buffer)
                    )
                    secret_start = self._contexts[rule_id].longest_match(
                        buffer, start, end
                    )
                    if end - secret_start >= rule.min_bytes:
                        yield (
                            start if rule.spans_context else secret_start
                        ), rule_id, end


def _redact_spans(data: np.ndarray, spans: list[dict], placeholder: str) -> str:
    text = data.tobytes().decode()
    parts = []
    cursor = 0
    for span in spans:
        if span["start"] >= cursor:
            parts.append(text[cursor : span["start"]])
        cursor = max(cursor, span["end"])
    return placeholder.join([*parts, text[cursor:]])
