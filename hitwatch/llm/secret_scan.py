"""Detect and mask credentials using a single automaton for all rules.

The rules are compiled once and shipped to the tasks as transition arrays. Each task makes one reverse pass over
its bytes, which finds the match start positions for all rules at once. Only the matched bytes are read again,
to find the end positions. The scan needs no shuffle and never backtracks, whatever the input.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwatch.llm.automata import (
    SEPARATOR,
    build_match_automaton,
    build_reverse_automaton,
)
from hitwatch.llm.batches import slice_by_weight, flatten_binary_array
from hitwatch.llm.spans import replace_spans

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, secret_start: long>>"
CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that matches the prefix pattern `lead` followed by a `secret` of at least `min_chars` characters.

    Matches of a rule are leftmost-longest and non-overlapping. A match whose secret is too short is discarded,
    and the search resumes after it.
    """

    kind: str
    lead: str
    secret: str
    min_chars: int = 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "[A-Za-z0-9+/_.=-]+",
        12,
    ),
    SecretRule("access", "", "AKIA[A-Z0-9]+", 18),
    SecretRule("hex", "", "[0-9a-f]{16,}"),
)
FORMAT_RULES = (
    SecretRule("session-access", "", "ASIA[A-Z0-9]+", 20),
    SecretRule("github", "", "(gh[pousr]_|github_pat_)[A-Za-z0-9_]+", 40),
    SecretRule("gitlab", "", "glpat-[A-Za-z0-9_-]+", 26),
    SecretRule("slack", "", "xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("slack-webhook", r"hooks\.slack\.com/services/", "[A-Za-z0-9/]+", 24),
    SecretRule("stripe", "", "[sr]k_(live|test)_[A-Za-z0-9]+", 24),
    SecretRule("google", "", "AIza[A-Za-z0-9_-]+", 39),
    SecretRule("npm", "", "npm_[A-Za-z0-9]+", 40),
    SecretRule("pypi", "", "pypi-AgE[A-Za-z0-9_-]+", 50),
    SecretRule("sendgrid", "", r"SG\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 60),
    SecretRule("jwt", "", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 36),
    SecretRule(
        "authorization",
        "(?i:authorization: *(bearer|basic) +)",
        "[A-Za-z0-9+/_.=-]+",
        12,
    ),
    SecretRule("url-password", "://[A-Za-z0-9._-]+:", "[A-Za-z0-9._%+!$*=-]+@", 4),
    SecretRule(
        "private-key",
        "-----BEGIN [A-Z ]*PRIVATE KEY-----",
        r"[A-Za-z0-9+/=\\\r\n]+",
        32,
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return `doc_id` and the secret `spans` for every row, sorted by start offset and then by rule order.

    Each span has its rule's `kind`, the `start` and exclusive `end` of the match, and `secret_start`, where the
    `lead` prefix ends. Offsets are in code points. Spans from different rules may overlap. A null or empty text
    has no spans.
    """
    scanner = _Scanner(rules)
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "secret_start": pa.int64(),
        }
    )

    @F.arrow_udf(SPANS_SCHEMA)
    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array(list(scanner.scan(texts)), pa.list_(span_type))

    return docs.select("doc_id", scan_texts("text").alias("spans"))


def mask_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in `docs` with `mask`. Prefixes such as `password=` and null texts are preserved."""
    scanner = _Scanner(rules)

    @F.arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        masked_texts = [
            (
                replace_spans(
                    text,
                    [(secret_start, end, mask) for _, _, end, secret_start in spans],
                )
                if spans
                else text
            )
            for text, spans in zip(texts.to_pylist(), scanner.scan(texts))
        ]
        return pa.array(masked_texts, texts.type)

    return docs.withColumn("text", mask_texts("text"))


class _Scanner:
    """Scans texts with automata compiled from a set of secret rules."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        full_patterns = [f"(?:{rule.lead})(?:{rule.secret})" for rule in rules]
        self.rules = tuple(rules)
        self.starts = build_reverse_automaton(full_patterns)
        self.wholes = [build_match_automaton(pattern) for pattern in full_patterns]
        self.leads = [build_match_automaton(rule.lead) for rule in rules]
        if self.starts.accepts[0].any():
            raise ValueError("A rule cannot match the empty text")

    def scan(self, texts: pa.Array) -> Iterator[list[tuple[str, int, int, int]]]:
        """Yield the list of spans for each text."""
        data, offsets = flatten_binary_array(texts.fill_null(""))
        is_accepting = self.starts.accepts.any(axis=1)
        for row_slice in slice_by_weight(np.diff(offsets), CHUNK_BYTES):
            bounds = offsets[row_slice.start : row_slice.stop + 1]
            buffer = np.insert(
                data[bounds[0] : bounds[-1]], bounds[1:] - bounds[0], SEPARATOR
            )
            bounds = bounds - bounds[0] + np.arange(len(bounds))
            states = self.starts.states(buffer[::-1])[::-1]
            match_starts = np.flatnonzero(is_accepting[states])
            for start, end, row_matches in zip(
                bounds,
                bounds[1:] - 1,
                np.split(match_starts, np.searchsorted(match_starts, bounds[1:-1])),
            ):
                yield (
                    self._spans(
                        buffer[start:end], row_matches - start, states[row_matches]
                    )
                    if len(row_matches)
                    else []
                )

    def _spans(
        self, text: np.ndarray, match_starts: np.ndarray, states: np.ndarray
    ) -> list[tuple[str, int, int, int]]:
        """Build the spans for one text from the byte offsets where matches start and the automaton state at each."""
        text_bytes = text.tobytes()
        accepts = self.starts.accepts[states]
        spans = []
        continuation_offsets = np.flatnonzero((text & 0xC0) == 0x80)
        for rule_index in np.flatnonzero(accepts.any(axis=0)):
            candidates, end = match_starts[accepts[:, rule_index]], 0
            while (next_index := candidates.searchsorted(end)) < len(candidates):
                start = int(candidates[next_index])
                end = self.wholes[rule_index].longest_match(text_bytes, start)
                secret_start = start + self.leads[rule_index].longest_match(
                    text_bytes[start:end], 0
                )
                char_start, char_end, char_secret_start = (
                    offset - int(continuation_offsets.searchsorted(offset))
                    for offset in (start, end, secret_start)
                )
                if char_end - char_secret_start >= self.rules[rule_index].min_chars:
                    spans.append((char_start, rule_index, char_end, char_secret_start))
        return [
            (self.rules[rule_index].kind, char_start, char_end, char_secret_start)
            for char_start, rule_index, char_end, char_secret_start in sorted(spans)
        ]
