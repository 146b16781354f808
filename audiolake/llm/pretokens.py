"""Splitting text as a byte-level BPE tokenizer does before it merges.

A byte-level tokenizer cuts its special strings out of the text, splits the
rest by one pattern and merges bytes inside the pieces only. The pieces repeat
a great deal, so whatever is computed per piece can be kept.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import regex

# The split pattern of byte-level vocabularies, and the same for texts of plain letters,
# where the standard library's character classes agree with it and match faster.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PLAIN_PATTERN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?[0-9]+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
NOT_PLAIN = re.compile("[^\x00-\x1b\x20-\x7fÀ-ÖØ-öø-ɏ]")


def pieces(text: str) -> list[str]:
    """The pre-tokens of a text without special strings, in order."""
    return (PATTERN if NOT_PLAIN.search(text) else PLAIN_PATTERN).findall(text)


def byte_symbols() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes follow
    in order from code point 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class SpecialStrings:
    """Cuts a tokenizer's special strings out of texts."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            self.ids = {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}
        longest = sorted(self.ids, key=len, reverse=True)
        self._split = re.compile("(" + "|".join(map(re.escape, longest)) + ")") if longest else None

    def parts(self, text: str) -> Iterator[str]:
        """The text in parts, each special string a part of its own."""
        if self._split and any(s in text for s in self.ids):
            return (p for p in self._split.split(text) if p)
        return iter((text,))


class WordCache:
    """A value per string, worked out in bulk for the ones not yet held.

    At ``limit`` strings all are let go.
    """

    def __init__(self, compute: Callable[[list[str]], list], limit: int = 600_000):
        self._compute, self._limit, self._held = compute, limit, {}

    def lookup(self, wanted: list[list[str]]) -> list[list]:
        """The value of every string in ``wanted``, none of which has the value None."""
        found = [list(map(self._held.get, words)) for words in wanted]
        new = list({w for words, values in zip(wanted, found) if None in values
                    for w, v in zip(words, values) if v is None})
        fresh = dict(zip(new, self._compute(new))) if new else {}
        for words, values in zip(wanted, found):
            if None in values:
                values[:] = [fresh[w] if v is None else v for w, v in zip(words, values)]
        if len(self._held) + len(fresh) > self._limit:
            self._held.clear()
        self._held.update(fresh)
        return found


# Blanks other than space and line feed; next to a space they would join its pre-token.
OTHER_BLANKS = [chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \n"]


def space_separated(text: str) -> list[str] | None:
    """The text cut before each space, or None where a pre-token could span a cut.

    The first part is marked by a leading NUL; the others leave out their space.
    """
    if any(s in text for s in ("  ", " \n", "\n ", "\0")) or any(c in text for c in OTHER_BLANKS):
        return None
    return ("\0" + text).split(" ")


class PartCache:
    """A value per space-separated part of texts.

    ``compute`` takes strings and gives a value for each; the values of a text's
    parts together are the text's.
    """

    def __init__(self, compute: Callable[[list[str]], list]):
        self._compute = compute
        self._parts = WordCache(lambda ws: compute([w[1:] if w.startswith("\0") else " " + w for w in ws]))

    def values(self, texts: list[str]) -> list[list]:
        """The values of each text's parts, in order."""
        cut = [space_separated(t) for t in texts]
        found = iter(self._parts.lookup([parts for parts in cut if parts]))
        return [next(found) if parts else self._compute([t]) for t, parts in zip(texts, cut)]
