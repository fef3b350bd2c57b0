"""SQL expressions for sets of squares. Set size is bounded by the grid size, regardless of the landing count.

For typical grid sizes, a set is a bitset of a few 64-bit words. Spark aggregates these with codegen and
a fixed-size buffer, about twice as fast as ``collect_set``, which is the fallback for larger grids.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable

from meadowgrid.settings import Settings

_MAX_BITSET_SQUARES = 1024


class SquareSets(ABC):
    """Base class for square set encodings. Set operations take and return SQL expression strings."""

    sql_type: str

    @staticmethod
    def on(settings: Settings) -> "SquareSets":
        """Select the encoding based on the grid size."""
        return (
            _BitsetEncoding(settings)
            if settings.squares <= _MAX_BITSET_SQUARES
            else _SortedArrayEncoding(settings)
        )

    @abstractmethod
    def collect(self, square: str) -> str:
        """Aggregate squares into a set, skipping nulls."""

    @abstractmethod
    def unite(self, sets: str) -> str:
        """Aggregate sets into their union."""

    @abstractmethod
    def size(self, squares: str) -> str:
        """Return the size of a set as a bigint."""

    @abstractmethod
    def size_in_common(self, left: str, right: str) -> str:
        """Return the size of the intersection of two sets."""

    @abstractmethod
    def contains(self, squares: str, square: str) -> str:
        """Check whether a set contains a square."""

    @abstractmethod
    def to_array(self, squares: str) -> str:
        """Convert a set to an array of square ids in ascending order."""

    @abstractmethod
    def from_array(self, squares: str) -> str:
        """Convert an array of square ids to a set."""


class _BitsetEncoding(SquareSets):
    def __init__(self, settings: Settings):
        self._squares = settings.squares
        self._words = range(math.ceil(settings.squares / 64))
        self.sql_type = (
            f"struct<{', '.join(f'word_{word}: bigint' for word in self._words)}>"
        )

    def collect(self, square: str) -> str:
        return self._of(f"bit_or({self._bit(square, word)})" for word in self._words)

    def unite(self, sets: str) -> str:
        return self._of(f"bit_or({sets}.word_{word})" for word in self._words)

    def size(self, squares: str) -> str:
        return self._count(f"{squares}.word_{word}" for word in self._words)

    def size_in_common(self, left: str, right: str) -> str:
        return self._count(
            f"{left}.word_{word} & {right}.word_{word}" for word in self._words
        )

    def contains(self, squares: str, square: str) -> str:
        when_clauses = " ".join(
            f"WHEN {square} < {64 * (word + 1)} THEN {squares}.word_{word}"
            for word in self._words
        )
        return f"(bit_get(CASE {when_clauses} END, {square} % 64) = 1)"

    def to_array(self, squares: str) -> str:
        return f"filter(sequence(0, {self._squares - 1}), member -> {self.contains(squares, 'member')})"

    def from_array(self, squares: str) -> str:
        return self._of(
            f"aggregate({squares}, 0L, (bits, member) -> bits | {self._bit('member', word)})"
            for word in self._words
        )

    @staticmethod
    def _bit(square: str, word: int) -> str:
        return f"if(shiftright({square}, 6) = {word}, shiftleft(1L, {square} % 64), 0)"

    @staticmethod
    def _of(word_exprs: Iterable[str]) -> str:
        return f"struct({', '.join(f'{expr} AS word_{word}' for word, expr in enumerate(word_exprs))})"

    @staticmethod
    def _count(word_exprs: Iterable[str]) -> str:
        return f"bigint({' + '.join(f'bit_count({expr})' for expr in word_exprs)})"


class _SortedArrayEncoding(SquareSets):
    def __init__(self, settings: Settings):
        self.sql_type = f"array<{settings.square_type}>"

    def collect(self, square: str) -> str:
        return f"sort_array(collect_set({square}))"

    def unite(self, sets: str) -> str:
        return self.from_array(f"flatten(collect_set({sets}))")

    def size(self, squares: str) -> str:
        return f"bigint(array_size({squares}))"

    def size_in_common(self, left: str, right: str) -> str:
        return self.size(f"array_intersect({left}, {right})")

    def contains(self, squares: str, square: str) -> str:
        return f"array_contains({squares}, {square})"

    def to_array(self, squares: str) -> str:
        return squares

    def from_array(self, squares: str) -> str:
        return f"sort_array(array_distinct({squares}))"
