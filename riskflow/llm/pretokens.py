"""Splitting text into the pieces that byte-level BPE encodes one by one.

Byte-level BPE never merges across the borders drawn by its split pattern, so
the ids of a text are the ids of its pieces in order.  Pieces repeat heavily
in real text; encoding each distinct piece once and looking the rest up makes
whole-corpus encoding several times cheaper than running the merges on every
occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import regex

#: White space by Unicode property; Python's own ``\s`` also takes U+001C to U+001F.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: The split rule in full Unicode terms: letters, numbers and white space by property.
_FULL = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + _SPACE + r"\p{L}\p{N}]+"
    r"|[" + _SPACE + r"]+(?![^" + _SPACE + r"])|[" + _SPACE + r"]+"
)
#: Latin-1 without U+001C to U+001F and the superscripts and fractions, which are numbers but no digits.
_PLAIN_BYTES = bytes(b for b in range(256) if b not in {*range(0x1C, 0x20), 0xB2, 0xB3, 0xB9, 0xBC, 0xBD, 0xBE})


def _plain_rule() -> re.Pattern:
    """The same rule for texts of ``_PLAIN_BYTES`` alone, whose few characters are listed, which is faster than properties."""
    plain = _PLAIN_BYTES.decode("latin-1")

    def listed(kind) -> str:
        return "".join(f"\\x{ord(c):02x}" for c in plain if kind(c))

    letters, digits, spaces = listed(str.isalpha), listed(str.isdigit), listed(str.isspace)
    return re.compile(rf" ?[{letters}]+|'(?:[stmd]|re|ve|ll)| ?[{digits}]+| ?[^{letters}{digits}{spaces}]+|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


_PLAIN = _plain_rule()


def _letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


BYTE_LETTERS = _letters()
_LETTER_OF = dict(enumerate(BYTE_LETTERS))


def byte_letters(piece: str) -> str:
    """The UTF-8 bytes of ``piece``, each as its letter in byte-level vocabularies."""
    return piece.encode().decode("latin-1").translate(_LETTER_OF)


def _is_plain(text: str) -> bool:
    try:
        return not text.encode("latin-1").translate(None, _PLAIN_BYTES)
    except UnicodeEncodeError:
        return False


def split_pieces(text: str) -> list[str]:
    """The pieces of ``text`` in order; joined together they give ``text``."""
    return (_PLAIN if _is_plain(text) else _FULL).findall(text)


def missing_pieces(pieces: Iterable[str], *caches: dict[str, object], limit: int = 800_000) -> list[str]:
    """The distinct pieces that are not in the caches, which share their keys.

    Caches that would outgrow ``limit`` pieces are emptied first, so memory
    is bounded; what they hold never changes a result.
    """
    missing = set(pieces).difference(caches[0])
    if missing and len(caches[0]) + len(missing) > limit:
        for cache in caches:
            cache.clear()
        missing = set(pieces)
    return list(missing)
