"""Terms of whole texts: runs of ASCII letters and digits and of all characters beyond ASCII.

Texts are cut into pieces of bounded size, so that the terms of a very long one
are never held as Python objects all at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

PIECE_BYTES = 1 << 20
_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz"
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Lower-cases A-Z and turns every other ASCII character between terms into a space.
_FOLD = bytes(b if b > 127 or b in _KEPT else b + 32 if b in _UPPER else 32 for b in range(256))


def term_lists(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, only A-Z lower-cased, about a megabyte of them at a time."""
    start = 0
    while start < len(text):
        folded = text[start : start + PIECE_BYTES].translate(_FOLD)
        while start + len(folded) < len(text) and folded[-1] != 32:  # a term goes on behind the piece
            at = start + len(folded)
            rest = text[at : at + PIECE_BYTES].translate(_FOLD)
            end = rest.find(b" ")
            folded += rest if end < 0 else rest[: end + 1]
        yield folded.split()
        start += len(folded)


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """Every text of a string column as UTF-8; a null is empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""
