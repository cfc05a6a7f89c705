"""Label sets encoded as bitmasks: bit *i* represents label *i*, so a set is shuffled as a single integer."""

from collections.abc import Iterable

from shelftag.labels import LABELS, N_LABELS, SHEET_FLAGS


def pack_flags(conditions: Iterable[str]) -> str:
    """Pack boolean conditions into a bitmask, treating null as false."""
    bits = (
        f"if({condition}, {1 << bit}, 0)" for bit, condition in enumerate(conditions)
    )
    return f"({' | '.join(bits)})"


def unpack_flags(mask: str) -> list[str]:
    """Unpack a bitmask into nine 0/1 flags."""
    return [f"(shiftright({mask}, {bit}) & 1)" for bit in range(N_LABELS)]


def label_mask(value: str) -> str:
    """Return the bitmask for one ``drink_label`` value, or 0 if it is blank, misspelt or unknown."""
    return pack_flags(f"{value} = '{label.value}'" for label in LABELS)


def sheet_mask() -> str:
    """Return the ground-truth label bitmask for a sheet row. A bit is set only if its flag is exactly 1."""
    return pack_flags(f"{flag} = 1" for flag in SHEET_FLAGS)


def parse_flag(text: str) -> str:
    """Parse the integer part of a plain decimal string. Return null for other text or on int overflow."""
    is_decimal = rf"{text} RLIKE r'\A *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+) *\z'"
    integer_part = f"trim(substring_index({text}, '.', 1))"
    return (
        f"CASE WHEN {text} = '0' THEN 0 WHEN {text} = '1' THEN 1 WHEN {is_decimal} "
        f"THEN if({integer_part} IN ('', '+', '-'), 0, try_cast({integer_part} AS int)) END"
    )
