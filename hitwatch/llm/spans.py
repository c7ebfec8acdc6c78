"""Text spans, represented as arrays of structs with a `kind`, a `start` and an exclusive `end` in code points."""

from __future__ import annotations

from collections.abc import Iterable


def replace_spans(text: str, spans: Iterable[tuple[int, int, str]]) -> str:
    """Apply each `start, end, replacement` to `text`. Overlapping spans are merged and use the first replacement."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(spans, key=lambda span: (span[0], -span[1])):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
