"""Pack assignments into a few 64-bit columns so that a set of variables can be represented as a bit mask.

Projecting a row onto a set then takes one ``&`` per column. Hundreds of different projections can share one
aggregation with short, fixed-width keys, and variable selection is driven by data rather than a new query plan.
Expressions are passed as SQL strings because they are also used inside lambda expressions.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

WORD_BITS = 63


@dataclass(frozen=True)
class BitField:
    """Bit layout of one variable: its code minus ``lowest`` is stored in the ``mask`` bits of column ``word``."""

    word: int
    shift: int
    mask: int
    lowest: int

    @property
    def code(self) -> str:
        return f"int(shiftright(w{self.word} & {self.mask}L, {self.shift}) + {self.lowest}L)"


def _long_array_sql(values: Iterable[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})"


@dataclass(frozen=True)
class Packing:
    fields: tuple[BitField, ...]

    @classmethod
    def for_ranges(cls, ranges: Iterable[range]) -> "Packing":
        """Allocate the minimum number of bits for each variable's range of codes."""
        fields, word, shift = [], 0, 0
        for code_range in ranges:
            num_bits = (len(code_range) - 1).bit_length()
            if shift + num_bits > WORD_BITS:
                word, shift = word + 1, 0
            fields.append(
                BitField(word, shift, ((1 << num_bits) - 1) << shift, code_range.start)
            )
            shift += num_bits
        return cls(tuple(fields))

    @property
    def words(self) -> list[str]:
        """The names of the packed columns."""
        return [f"w{word}" for word in range(self.fields[-1].word + 1)]

    def pack(self, columns: Sequence[str]) -> list[str]:
        """Return SQL expressions that build the packed columns from one column per variable."""
        terms_by_word = {name: [] for name in self.words}
        for column, field in zip(columns, self.fields, strict=True):
            terms_by_word[f"w{field.word}"].append(
                f"shiftleft({column} - ({field.lowest}L), {field.shift})"
            )
        return [
            f"{' | '.join(terms)} AS {name}" for name, terms in terms_by_word.items()
        ]

    def unpack(self, columns: Sequence[str]) -> list[str]:
        """Return SQL expressions that decode the packed columns into one column per variable."""
        return [
            f"{field.code} AS {column}"
            for column, field in zip(columns, self.fields, strict=True)
        ]

    def mask_of(self, variables: Iterable[int]) -> list[int]:
        """Return one bit mask per packed column for the given variables."""
        fields = [self.fields[variable] for variable in variables]
        return [
            sum(field.mask for field in fields if field.word == word)
            for word in range(len(self.words))
        ]

    def mask(self, variables: str) -> str:
        """Return the SQL equivalent of :meth:`mask_of` for an array column of variable indices."""
        masks = (
            _long_array_sql(
                field.mask if field.word == word else 0 for field in self.fields
            )
            for word in range(len(self.words))
        )
        return f"array({', '.join(f'aggregate({variables}, 0L, (m, v) -> m | {mask}[v])' for mask in masks)})"

    def project(self, mask: str, prefix: str = "") -> list[str]:
        """Return SQL expressions for the packed columns with every variable outside ``mask`` zeroed out."""
        return [
            f"{name} & {mask}[{word}] AS {prefix}{name}"
            for word, name in enumerate(self.words)
        ]

    def isolate(self, mask: str) -> str:
        """Return SQL for a number that uniquely identifies each value of the single variable in ``mask``."""
        return " | ".join(
            f"({name} & {mask}[{word}])" for word, name in enumerate(self.words)
        )

    def code(self, variable: str) -> str:
        """Return a SQL expression for the original code of the variable with the given index."""
        cases = " ".join(
            f"WHEN {idx} THEN {field.code}" for idx, field in enumerate(self.fields)
        )
        return f"CASE {variable} {cases} END"

    def codes(self, variables: str) -> str:
        """Return a SQL expression that maps an array of variable indices to their original codes."""
        return f"transform({variables}, v -> {self.code('v')})"
