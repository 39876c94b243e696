"""Words of UTF-8 texts: runs of digits, letters and bytes beyond ASCII, with A-Z lower-cased."""

from __future__ import annotations

_SAME = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(128, 256))
_UPPER = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
#: Each byte's replacement: word bytes stay, capitals become small, all others become spaces.
WORD_BYTES = bytes(b if b in _SAME else b + 32 if b in _UPPER else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()
