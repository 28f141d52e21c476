"""Words of texts as byte strings, a bounded piece of a text at a time."""

from __future__ import annotations

from collections.abc import Iterator

PIECE_BYTES = 4_000_000

# ASCII letters and digits and everything beyond ASCII belong to words; A-Z are lower-cased.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def alphanumeric_words(text: bytes, piece_bytes: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """Lower-cased runs of letters and digits, in order, as lists that each cover a piece of the text."""
    text, start = text.translate(_FOLD), 0
    while start < len(text):
        end = text.find(b" ", start + piece_bytes)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end
