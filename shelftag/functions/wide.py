"""Expressions that reshape per-label values between wide (nine columns), array and long (nine rows) formats."""

from collections.abc import Iterable, Sequence

from shelftag.labels import KEYS, N_LABELS


def alias_all(expressions: Iterable[str], names: Iterable[str]) -> list[str]:
    """Alias each expression with the corresponding column name."""
    return [
        f"{expression} AS {name}"
        for expression, name in zip(expressions, names, strict=True)
    ]


def array_of(expressions: Iterable[str]) -> str:
    """Combine the expressions into an array, preserving order."""
    return f"array({', '.join(expressions)})"


def elements(array: str, size: int = N_LABELS) -> list[str]:
    """Return one expression for each of the first ``size`` elements of an array."""
    return [f"{array}[{index}]" for index in range(size)]


def number_array(values: Iterable[float], element_type: str = "double") -> str:
    """Build a constant array, encoded as a single string literal so that it parses quickly at any length."""
    joined_values = ",".join(str(value) for value in values)
    string_array = f"split('{joined_values}', ',')" if joined_values else "array()"
    return f"CAST({string_array} AS array<{element_type}>)"


def stack_labels(**columns: Sequence[str]) -> str:
    """Unpivot to one row per label, with a ``label`` column and one column per keyword's nine expressions."""
    rows = zip((f"'{key}'" for key in KEYS), *columns.values(), strict=True)
    cells = ", ".join(cell for row in rows for cell in row)
    return f"stack({N_LABELS}, {cells}) AS ({', '.join(['label', *columns])})"
