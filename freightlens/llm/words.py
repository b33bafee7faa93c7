"""Words of a text as tokenizers see them, and a bounded table of results per word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

#: Between a word and the single space or newline that starts the next one.
_BOUNDARY = re.compile(r"(?=[ \n]\S)(?<=\S)")


def cut_words(text: str) -> list[str]:
    """Cut before each single space or newline that stands between two words.

    The pieces join to the text again; each keeps its leading separator.
    Longer runs of white space stay inside a piece, because tokenizers may
    join their characters.
    """
    if "\0" not in text:
        pieces = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        words = text.split()
        # Equal counts: no separator is doubled, first or last. The lengths: no other white space.
        if len(words) == len(pieces) and sum(map(len, words)) + len(words) - 1 == len(text):
            return pieces
    return _BOUNDARY.split(text)


class WordTable:
    """Results of a function of one word, computed once for each distinct word.

    ``compute`` takes a list of distinct words and returns their results.
    The table is emptied when it holds ``limit`` words, so memory stays
    bounded; results don't depend on that.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = 800_000):
        self._compute, self._limit, self._table = compute, limit, {}

    def __call__(self, words: list[str]) -> list:
        table = self._table
        try:
            return [table[w] for w in words]
        except KeyError:
            missing = [w for w in set(words) if w not in table]
            if len(table) + len(missing) > self._limit:
                table.clear()
                missing = list(set(words))
            table.update(zip(missing, self._compute(missing), strict=True))
            return [table[w] for w in words]
