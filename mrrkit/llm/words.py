"""Words of a text: runs of digits, letters and non-ASCII characters, with A-Z lower-cased."""

from __future__ import annotations

import numpy as np

_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)


def blanked(text: bytes | None) -> bytes:
    """The text lower-cased, of the same length, with a blank for each byte that is in no word."""
    return (text or b"").translate(_WORD_BYTES)


def words_of(text: bytes | None) -> list[bytes]:
    return blanked(text).split()


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends in the original text, in bytes."""
    inside = np.frombuffer(b" " + blanked(text) + b" ", np.uint8) != 0x20
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]
