"""Character decoding for raw log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_ENCODING = "windows-1252"

# ISO-8859-1 maps each byte to the code point of the same value, so arbitrary bytes round-trip through a string.
BYTE_ENCODING = "ISO-8859-1"

ENCODINGS = (LOG_ENCODING, BYTE_ENCODING, "UTF-8")

# Spark has no windows-1252 decoder. The encoding differs from ISO-8859-1 only in bytes 0x80 to 0x9F.
_WINDOWS_1252_OVERRIDES = {
    chr(byte): bytes([byte]).decode(LOG_ENCODING, "ignore")
    for byte in range(0x80, 0xA0)
}
_DEFINED_BYTES = "".join(
    byte for byte, character in _WINDOWS_1252_OVERRIDES.items() if character
)
_UNDEFINED_BYTES = "".join(
    byte for byte, character in _WINDOWS_1252_OVERRIDES.items() if not character
)


def decode_line(line: Column, encoding: str) -> Column:
    """Decode a line that was read as one character per byte.

    `encoding` must be one of `ENCODINGS`. Invalid bytes never raise an error: the five undefined bytes of
    windows-1252 are dropped, and malformed UTF-8 is replaced with U+FFFD.
    """
    if encoding not in ENCODINGS:
        raise ValueError(f"encoding must be one of {ENCODINGS}, not {encoding!r}")
    if encoding == BYTE_ENCODING:
        return line
    if encoding == "UTF-8":
        return F.make_valid_utf8(F.encode(line, BYTE_ENCODING).cast("string"))
    # translate() deletes characters that have no replacement. It is slow, so skip it for ASCII lines.
    translated = F.translate(
        line,
        _DEFINED_BYTES + _UNDEFINED_BYTES,
        "".join(_WINDOWS_1252_OVERRIDES.values()),
    )
    return F.when(F.octet_length(line) == F.length(line), line).otherwise(translated)
