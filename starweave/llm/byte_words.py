"""Words of UTF-8 texts, found by translating bytes and splitting at blanks."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

LOWER = ascii_lowercase.encode()


def word_table(kept: bytes) -> bytes:
    """A table for bytes.translate that lower-cases A to Z and blanks ASCII bytes not in `kept`.

    Bytes beyond ASCII stay, so characters of several bytes are never cut.
    """
    table = bytearray(chr(b) in ascii_uppercase and b + 32 or b for b in range(256))
    for b in range(128):
        if table[b] not in kept:
            table[b] = ord(" ")
    return bytes(table)


def split_words(text: str | None, table: bytes) -> list[bytes]:
    """The words of a text as UTF-8; a missing text has none."""
    return (text or "").encode("utf-8", "replace").translate(table).split()
