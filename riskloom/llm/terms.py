"""Terms of whole texts, counted in each task before anything is shuffled."""

from __future__ import annotations

from typing import Iterator

_SLICE_BYTES = 1 << 20


def letter_table(first_other_letter: int) -> bytes:
    """A byte translation that lower-cases A-Z, keeps a-z and every byte from
    ``first_other_letter`` on, and makes all others a space."""
    return bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= first_other_letter else 32 for b in range(256))


def runs(data: bytes, table: bytes) -> Iterator[list[bytes]]:
    """The runs of letters in ``data`` in order, some at a time, so that a very
    long text never becomes one long list."""
    clean, start = data.translate(table), 0
    while start < len(clean):
        end = clean.find(b" ", start + _SLICE_BYTES)
        end = len(clean) if end < 0 else end
        yield clean[start:end].split()
        start = end
