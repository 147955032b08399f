"""Texts that are spelled almost like a name."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import regex

#: Runs of letters, digits and combining marks.
WORD = regex.compile(r"[\p{L}\p{N}\p{M}]+")


@lru_cache(maxsize=200_000)
def fold(word: str) -> str:
    """``word`` without accents and in lower case."""
    plain = "".join(c for c in unicodedata.normalize("NFD", word) if unicodedata.category(c)[0] != "M")
    return plain.lower()


def at_most_one_edit(a: str, b: str) -> bool:
    """Whether at most one inserted, deleted or replaced character turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def near_spellings(text: str, names: list[list[str]]) -> Iterator[tuple[int, str]]:
    """(index of the name, run as written) for each run of words in ``text``
    that is spelled like one of ``names``, lists of folded words, up to one edit."""
    found = [m.span() for m in WORD.finditer(text)]
    folded = [fold(text[a:b]) for a, b in found]
    for index, name in enumerate(names):
        whole, size = " ".join(name), len(name)
        for i in range(len(found) - size + 1 if size else 0):
            run = folded[i] if size == 1 else " ".join(folded[i:i + size])
            if abs(len(run) - len(whole)) <= 1 and at_most_one_edit(run, whole):
                yield index, text[found[i][0]:found[i + size - 1][1]]
