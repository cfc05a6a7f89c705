"""Format-preserving pseudonymization of personal identifiers, dates and email addresses.

Each value is matched by regex, validated, and mapped through a keyed Feistel permutation over all valid values
of its kind. A pseudonym therefore passes the same validation, equal values get equal pseudonyms across documents
regardless of separators, and distinct values never collide. This needs no lookup table and no shuffle, and uses
only Spark SQL functions.

Every position where a pattern matches yields a candidate, so candidates may overlap. Each is validated before the
valid ones are selected from left to right, so an invalid number never masks a value that it overlaps. A pseudonym
preserves the validation results of neighbouring candidates, so the same candidates are selected when restoring.

| Kind  | Valid if                                          | Preserved                                       |
| ----- | ------------------------------------------------- | ----------------------------------------------- |
| email | it has a local part and a dotted domain           | the domain; each character's script and case    |
| iban  | the modulo-97 check passes                        | the country code and other letters              |
| card  | it has 13 to 19 digits and passes the Luhn check  | first two digits; Luhn sum per group of four    |
| ssn   | area, group and serial number can be issued       | nothing                                         |
| phone | it is North American, or + and 8 to 15 digits     | the start of the country code                   |
| ipv4  | each octet is at most 255, without leading zeros  | the number of digits in each octet              |
| date  | it is a calendar date in the years 1900 to 2099   | the format, and whether the day is above 12     |
"""

import hashlib
from collections.abc import Callable
from datetime import date
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftag.functions.wide import number_array
from shelftag.llm.feistel import let, permute

# Takes digits and their bases, and returns the permuted digits.
Permutation = Callable[[Column, Column], Column]

_NUMBERS_PER_LIST = 256
_FIRST_DAY = date(1900, 1, 1)
# The years 1900 to 2099 have 17 * 4297 days.
_DAY_BASES = (17, 4297)
# Each step lands on the wrong side of the 12th with probability at most 0.61, so this limit is not hit in practice.
_MAX_CYCLE_WALK_STEPS = 128
_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
# Supported date layouts: format string, regex, and the regex groups for year, month and day.
# The first match wins, so slash-separated dates are parsed month first where possible.
_DATE_LAYOUTS = (
    ("yyyy-MM-dd", r"(\d{4})-(\d\d)-(\d\d)", (1, 2, 3)),
    ("yyyy/MM/dd", r"(\d{4})/(\d\d)/(\d\d)", (1, 2, 3)),
    ("dd.MM.yyyy", r"(\d\d)\.(\d\d)\.(\d{4})", (3, 2, 1)),
    ("d.M.yyyy", r"(?<!\d\.)(\d\d?)\.(\d\d?)\.(\d{4})(?!\.\d)", (3, 2, 1)),
    ("dd-MM-yyyy", r"(\d\d)-(0\d|1[0-2])-(\d{4})", (3, 2, 1)),
    ("MM-dd-yyyy", r"(\d\d)-(1[3-9]|[23]\d)-(\d{4})", (3, 1, 2)),
    ("MM/dd/yyyy", r"(0\d|1[0-2])/(\d\d)/(\d{4})", (3, 1, 2)),
    ("dd/MM/yyyy", r"(1[3-9]|[23]\d)/(\d\d)/(\d{4})", (3, 2, 1)),
    ("M/d/yyyy", r"(0?\d|1[0-2])/(\d\d?)/(\d{4})", (3, 1, 2)),
    ("d/M/yyyy", r"(1[3-9]|[23]\d)/(\d)/(\d{4})", (3, 2, 1)),
    ("MMMM d, yyyy", rf"({'|'.join(_MONTHS)}) (\d\d?), (\d{{4}})", (3, 1, 2)),
    ("d MMMM yyyy", rf"(\d\d?) ({'|'.join(_MONTHS)}) (\d{{4}})", (3, 2, 1)),
    ("MMM d, yyyy", rf"({'|'.join(_SHORT_MONTHS)}) (\d\d?), (\d{{4}})", (3, 1, 2)),
    ("d MMM yyyy", rf"(\d\d?) ({'|'.join(_SHORT_MONTHS)}) (\d{{4}})", (3, 2, 1)),
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_SPACED_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: [A-Z\d]{{4}}){{{(length - 5) // 4}}} [A-Z\d]{{{(length - 1) % 4 + 1}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
# In a longer sequence of digit groups, a card number cannot start with a year or a prefix that no bank issues.
_SPACED_CARD = r"(?!(?:[01]\d|2[01])\d\d(?:[ -]\d{4}){4}(?!\d))\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{1,3}(?![-./]\d))?"
_SHORT_CARD_CHARACTERS = 19
# An international number ends with the digit group that completes it: the one containing the tenth digit for
# Denmark, Norway, Cuba and Singapore, and the eleventh elsewhere.
_NEXT_DIGIT = r"(?:[ ()-]{0,2}\d)"
_INTERNATIONAL_PHONE = rf"\+(?:(?:45|47|53|65){_NEXT_DIGIT}{{8}}\d{{0,5}}|[1-9]{_NEXT_DIGIT}{{10}}\d{{0,4}}|[1-9]{_NEXT_DIGIT}{{7,9}})"
# A local part cannot mix scripts written without spaces with other scripts, or it would match the preceding words.
_UNSPACED_SCRIPTS = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}\p{IsThai}]"
_SPACED_SCRIPT_CHAR = rf"[[\p{{L}}\p{{M}}\d._%+-]&&[^{_UNSPACED_SCRIPTS}]]"
_EMAIL_LOCAL_PART = rf"(?<!{_SPACED_SCRIPT_CHAR}){_SPACED_SCRIPT_CHAR}{{1,64}}+|(?=\P{{ASCII}})(?<!{_UNSPACED_SCRIPTS}){_UNSPACED_SCRIPTS}{{1,64}}+"
# Inclusive code point ranges. Each character of an email's local part is permuted within its own range.
_ALPHABETS = {
    "ASCII": [(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A)],
    "Latin": [(0xC0, 0xD6), (0xD8, 0xDE), (0xDF, 0xF6), (0xF8, 0xFF), (0x100, 0x24F)],
    "Greek": [(0x391, 0x3A1), (0x3A3, 0x3A9), (0x3AC, 0x3CE)],
    "Cyrillic": [(0x400, 0x42F), (0x430, 0x45F)],
    "Armenian": [(0x531, 0x556), (0x561, 0x586)],
    "Hebrew": [(0x5D0, 0x5EA)],
    "Arabic": [(0x621, 0x63A), (0x641, 0x64A)],
    "Devanagari": [(0x905, 0x939)],
    "Thai": [(0xE01, 0xE2E)],
    "Georgian": [(0x10D0, 0x10F0)],
    "Kana": [(0x3041, 0x3096), (0x30A1, 0x30FA)],
    "Han": [(0x4E00, 0x9FA5)],
    "Hangul": [(0xAC00, 0xD7A3)],
}
# Regex for each PII kind. If two match at the same position, the one listed first takes precedence.
PII_PATTERNS = {
    "email": rf"(?=[^\s@]{{1,64}}+@)(?:{_EMAIL_LOCAL_PART})@(?:[A-Za-z\d-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}",
    "iban": rf"(?=[A-Z]{{2}}\d\d)(?:[A-Z\d]{{15,34}}|{_SPACED_IBAN})",
    "card": rf"(?=\d)(?:\d{{13,19}}|{_SPACED_CARD}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}})",
    "ssn": r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|"
    + _INTERNATIONAL_PHONE,
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "date": "|".join(pattern for _, pattern, _ in _DATE_LAYOUTS),
}
# A match must not be part of a longer word or number, except that a time may follow a date.
_ANY_PII_PATTERN = rf"(?<!\p{{Alnum}})(?:{'|'.join(PII_PATTERNS.values())})(?:(?!\p{{Alnum}})|(?=T\d\d:))"


def pseudonymize(documents: DataFrame, key: str, *, restore: bool = False) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and list the replaced kinds, in order, in ``pii_kinds``.

    All rows and other columns are preserved, except that an existing ``pii_kinds`` is overwritten. Empty input gives
    empty output. Values that fail validation are left as they are, and unchanged values are not listed. Null text stays
    null and has no kinds. Very long texts are scanned in full, in linear time. Rows are processed independently, so ids
    are irrelevant.

    With ``restore`` and the same key, pseudonyms are mapped back to the original values. A date is restored to the same
    day, but its leading zeros may differ or its month may be spelled out. The query plan contains a digest that is
    equivalent to the key, so treat plans and event logs as secrets too.
    """
    if not key:
        raise ValueError("Pseudonyms need a key")
    secret = hashlib.sha256(key.encode()).hexdigest()
    text = F.col("text").cast("string")
    # Prepend a space so that the first segment never starts with a candidate.
    padded = F.concat(F.lit(" "), text)
    lookahead = f"(?=({_ANY_PII_PATTERN}))"
    matches = F.array_prepend(F.regexp_extract_all(padded, F.lit(lookahead), 1), "")
    candidates = F.zip_with(
        F.split(padded, lookahead),
        matches,
        lambda segment, match: _parse_candidate(segment, match, secret, restore),
    )
    # Cheap pre-check: every PII value contains a digit or an at sign, and most texts have neither.
    result = F.when(
        text.rlike(r"[\d@]"),
        let(let(candidates, _prioritize_cards), _apply_replacements),
    )
    result = result.otherwise(_result_struct(text, F.array()))
    result_df = documents.withColumn("text", result)
    return result_df.withColumns(
        {"text": F.col("text.text"), "pii_kinds": F.col("text.kinds")}
    )


def _result_struct(text: Column, kinds: Column) -> Column:
    return F.struct(text.alias("text"), kinds.cast("array<string>").alias("kinds"))


def _parse_candidate(
    segment: Column, match: Column, secret: str, restore: bool
) -> Column:
    """Return a struct of ``segment`` (the text from this match to the next) and its leading ``value``, null if invalid.

    A short group after a spaced 16-digit card number is included only if the number is invalid without it.
    """
    has_trailing_group = (F.length(match) > _SHORT_CARD_CHARACTERS) & _full_match(
        match, _SPACED_CARD
    )
    variants = F.array_compact(
        F.array(
            F.when(has_trailing_group, F.left(match, F.lit(_SHORT_CARD_CHARACTERS))),
            match,
        )
    )
    replacements = F.array_compact(
        F.transform(variants, lambda value: _build_replacement(value, secret, restore))
    )
    return F.struct(segment.alias("segment"), F.get(replacements, 0).alias("value"))


def _build_replacement(value: Column, secret: str, restore: bool) -> Column:
    """Return a struct of the value's ``kind``, ``old`` text and ``new`` text, or null if the value is invalid."""

    def replace_as(kind: str) -> Column:
        def permutation(digits: Column, bases: Column) -> Column:
            return permute(digits, bases, F.lit(f"{secret}|{kind}"), backwards=restore)

        def to_struct(new: Column) -> Column:
            return F.when(
                new.isNotNull(),
                F.struct(
                    F.lit(kind).alias("kind"), value.alias("old"), new.alias("new")
                ),
            )

        return let(_PSEUDONYMIZERS[kind](value, permutation), to_struct)

    return F.coalesce(
        *(
            F.when(_full_match(value, pattern), replace_as(kind))
            for kind, pattern in PII_PATTERNS.items()
        )
    )


def _prioritize_cards(candidates: Column) -> Column:
    """Discard phone matches made of two bare numbers and a card's first group, unless a card also starts after them."""

    def resolve_overlap(candidate: Column, index: Column) -> Column:
        card_within, card_after = (
            F.get(candidates, index + offset)["value"]["kind"].eqNullSafe("card")
            for offset in (1, 2)
        )
        is_discarded = (
            card_within
            & ~card_after
            & _full_match(candidate["segment"], r"\d{3} \d{3} ")
        )
        return candidate.withField("value", F.when(~is_discarded, candidate["value"]))

    return F.transform(candidates, resolve_overlap)


def _apply_replacements(candidates: Column) -> Column:
    """Rebuild the text with each valid value replaced, skipping values that start inside an earlier replacement."""

    def replaced_length(candidate: Column, covered: Column) -> Column:
        """Return how many characters the replaced text extends past the start of the segment."""
        return F.when(covered > 0, covered).otherwise(
            F.coalesce(F.length(candidate["value"]["old"]), F.lit(0))
        )

    def carry_over(candidate: Column, covered: Column) -> Column:
        return F.greatest(
            replaced_length(candidate, covered) - F.length(candidate["segment"]),
            F.lit(0),
        )

    def rewrite_segment(candidate: Column, covered: Column) -> Column:
        value = F.when(covered == 0, candidate["value"])
        rest = F.substr(candidate["segment"], replaced_length(candidate, covered) + 1)
        kind = F.when(value["new"] != value["old"], value["kind"])
        return F.struct(
            F.concat_ws("", value["new"], rest).alias("text"), kind.alias("kind")
        )

    def concat_segments(segments: Column) -> Column:
        return _result_struct(
            F.substr(F.array_join(segments["text"], ""), F.lit(2)),
            F.array_compact(segments["kind"]),
        )

    return let(
        F.zip_with(candidates, _prefix_scan(candidates, carry_over), rewrite_segment),
        concat_segments,
    )


def _prefix_scan(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Compute an exclusive prefix scan of ``values`` with ``step(value, number)``, starting from 0.

    Appending copies the array, so results are collected in small chunks that are flattened at the end.
    """

    def make_state(
        number: Column, current_chunk: Column, full_chunks: Column
    ) -> Column:
        fields = F.struct(number, current_chunk, full_chunks)
        return fields.cast(
            "struct<number: int, recent: array<int>, earlier: array<array<int>>>"
        )

    def advance(acc: Column, value: Column) -> Column:
        is_full = F.size(acc["recent"]) >= _NUMBERS_PER_LIST
        number = acc["number"]
        current_chunk = F.when(is_full, F.array(number)).otherwise(
            F.array_append(acc["recent"], number)
        )
        full_chunks = F.when(
            is_full, F.array_append(acc["earlier"], acc["recent"])
        ).otherwise(acc["earlier"])
        return make_state(step(value, number), current_chunk, full_chunks)

    initial_state = make_state(F.lit(0), F.array(), F.array())
    return F.aggregate(
        values,
        initial_state,
        advance,
        lambda acc: F.concat(F.flatten(acc["earlier"]), acc["recent"]),
    )


def _full_match(value: Column, pattern: str) -> Column:
    return value.rlike(rf"\A(?:{pattern})\z")


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<bigint>")


def _replace_matches(
    value: Column, replacements: Column, pattern: str = r"\d"
) -> Column:
    """Replace the matches of ``pattern`` in ``value`` with ``replacements``, in order."""
    parts = F.zip_with(
        F.split(value, pattern),
        replacements,
        lambda prefix, replacement: F.concat_ws("", prefix, replacement),
    )
    return F.array_join(parts, "")


def _permute_digits(
    digits: Column, prefix_length: Column | int, permutation: Permutation
) -> Column:
    """Permute decimal digits, leaving the first ``prefix_length`` unchanged."""
    n_permuted = F.size(digits) - prefix_length
    permuted = permutation(
        F.slice(digits, prefix_length + 1, n_permuted),
        F.array_repeat(F.lit(10), n_permuted),
    )
    return F.concat(F.slice(digits, 1, prefix_length), permuted)


def _luhn_double(digit: Column) -> Column:
    return F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)


def _append_luhn_digit(body: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return F.when(index % 2 == 1, digit).otherwise(_luhn_double(digit))

    total = F.aggregate(
        F.transform(F.reverse(body), weight_digit),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )
    return F.array_append(body, F.pmod(-total, 10))


def _pseudonymize_card(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize a card number, preserving the Luhn sum of each group of four digits.

    Each group's fourth digit compensates for changes to the other three, so any four groups validate as before.
    """

    def partial_luhn_sum(digits: Column, index: Column) -> Column:
        return (
            _luhn_double(digits[index - 3])
            + digits[index - 2]
            + _luhn_double(digits[index - 1])
        )

    def permute_body(old: Column) -> Column:
        def adjust_digit(new: Column, index: Column) -> Column:
            compensated = F.pmod(
                old[index]
                + partial_luhn_sum(old, index)
                - partial_luhn_sum(new, index),
                10,
            )
            return F.when(index % 4 == 3, compensated).otherwise(new[index])

        bases = F.transform(
            old,
            lambda _, index: F.when((index < 2) | (index % 4 == 3), 1).otherwise(10),
        )
        permuted = permutation(
            F.zip_with(old, bases, lambda digit, base: digit % base), bases
        )
        with_prefix = F.concat(F.slice(old, 1, 2), F.slice(permuted, 3, F.size(old)))
        return let(
            with_prefix,
            lambda new: F.transform(new, lambda _, index: adjust_digit(new, index)),
        )

    body = _extract_numbers(value, r"\d(?!$)")
    pseudonym = _replace_matches(
        value, let(let(body, permute_body), _append_luhn_digit)
    )
    return F.when(_append_luhn_digit(body) == _extract_numbers(value), pseudonym)


def _pseudonymize_iban(value: Column, permutation: Permutation) -> Column:
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    def build_iban(account_number: Column) -> Column:
        chars = F.regexp_extract_all(
            F.concat(account_number, country, F.lit("00")), F.lit(r"\S"), 0
        )
        return F.format_string(
            "%s%02d%s",
            country,
            98 - F.aggregate(chars, F.lit(0), update_remainder),
            account_number,
        )

    new_account = _replace_matches(
        account, _permute_digits(_extract_numbers(account), 0, permutation)
    )
    return F.when(build_iban(account) == value, let(new_account, build_iban))


def _pseudonymize_ssn(value: Column, permutation: Permutation) -> Column:
    # Areas range from 1 to 899 excluding 666, groups from 1 to 99 and serial numbers from 1 to 9999.
    area, group, serial = (_extract_numbers(value, r"\d+")[index] for index in range(3))
    ranks = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(new: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            new[0] + 1 + (new[0] >= 665).cast("int"),
            new[1] + 1,
            new[2] + 1,
        )

    return let(permutation(ranks, F.lit([898, 99, 9999])), format_ssn)


def _pseudonymize_phone(value: Column, permutation: Permutation) -> Column:
    country_digits = (
        F.when(value.rlike(r"^\+[17]"), 1).when(value.startswith("+"), 2).otherwise(0)
    )
    return _replace_matches(
        value, _permute_digits(_extract_numbers(value), country_digits, permutation)
    )


def _permute_within_ranges(
    numbers: Column, ranges: list[range], permutation: Permutation
) -> Column:
    """Permute ``numbers`` jointly, keeping each within its own range. ``ranges`` must be in ascending order."""

    def lookup_range_property(getter: Callable[[range], int]) -> Column:
        stops, properties = (
            F.expr(number_array(map(func, ranges), "int"))
            for func in (attrgetter("stop"), getter)
        )
        return F.transform(
            numbers,
            lambda number: properties[
                F.size(F.filter(stops, lambda stop: stop <= number))
            ],
        )

    lower_bounds = lookup_range_property(attrgetter("start"))
    ranks = permutation(
        F.zip_with(numbers, lower_bounds, lambda number, low: number - low),
        lookup_range_property(len),
    )
    return F.zip_with(ranks, lower_bounds, lambda rank, low: rank + low)


def _pseudonymize_ipv4(value: Column, permutation: Permutation) -> Column:
    octet_ranges = [range(10), range(10, 100), range(100, 256)]
    return _replace_matches(
        value,
        _permute_within_ranges(
            _extract_numbers(value, r"\d+"), octet_ranges, permutation
        ),
        r"\d+",
    )


def _pseudonymize_email(value: Column, permutation: Permutation) -> Column:
    alphabets = [
        range(first, last + 1)
        for script in _ALPHABETS.values()
        for first, last in script
    ]
    local_char_pattern = f"[{''.join(f'{chr(alphabet[0])}-{chr(alphabet[-1])}' for alphabet in alphabets)}](?=.*@)"
    code_points = F.transform(
        F.regexp_extract_all(value, F.lit(local_char_pattern), 0),
        lambda char: F.ascii(char),
    )
    new_code_points = let(
        code_points, lambda old: _permute_within_ranges(old, alphabets, permutation)
    )
    new_chars = F.transform(
        new_code_points,
        lambda code: F.decode(F.unhex(F.lpad(F.hex(code), 4, "0")), "UTF-16BE"),
    )
    return _replace_matches(value, new_chars, local_char_pattern)


def _pseudonymize_date(value: Column, permutation: Permutation) -> Column:
    """Cycle-walk the date until its day is on the same side of the 12th, so day and month parse in the same order."""

    def parse_date(pattern: str, groups: tuple[int, int, int]) -> Column:
        year, month, day = (F.regexp_extract(value, pattern, group) for group in groups)
        month_from_name = F.find_in_set(
            F.substring(month, 1, 3), F.lit(",".join(_SHORT_MONTHS))
        )
        month_number = F.coalesce(month.try_cast("bigint"), month_from_name)
        return F.when(
            _full_match(value, pattern),
            F.concat_ws("-", year, month_number, day).try_cast("date"),
        )

    def to_date(days: Column) -> Column:
        return F.date_add(F.lit(_FIRST_DAY), days)

    def permute_days(days: Column) -> Column:
        ranks = permutation(
            F.array(days % _DAY_BASES[0], F.floor(days / _DAY_BASES[0])),
            F.lit(list(_DAY_BASES)),
        )
        return let(ranks, lambda new: (new[0] + new[1] * _DAY_BASES[0]).cast("int"))

    def format_date(days: Column) -> Column:
        new_date = to_date(days)
        formatted = (
            F.when(_full_match(value, pattern), F.date_format(new_date, layout))
            for layout, pattern, _ in _DATE_LAYOUTS
        )
        return F.coalesce(*formatted)

    def cycle_walk(start: Column) -> Column:
        def step(days: Column, iteration: Column) -> Column:
            is_done = (iteration > 1) & (
                (F.day(to_date(days)) > 12) == (F.day(to_date(start)) > 12)
            )
            return F.when(is_done, days).otherwise(permute_days(days))

        pseudonym = F.aggregate(
            F.sequence(F.lit(1), F.lit(_MAX_CYCLE_WALK_STEPS)), start, step, format_date
        )
        return F.when(start.between(0, _DAY_BASES[0] * _DAY_BASES[1] - 1), pseudonym)

    parsed_date = F.coalesce(
        *(parse_date(pattern, groups) for _, pattern, groups in _DATE_LAYOUTS)
    )
    return let(F.datediff(parsed_date, F.lit(_FIRST_DAY)), cycle_walk)


# Each function returns the pseudonym for a value, or null if the value is invalid.
_PSEUDONYMIZERS = {
    "email": _pseudonymize_email,
    "iban": _pseudonymize_iban,
    "card": _pseudonymize_card,
    "ssn": _pseudonymize_ssn,
    "phone": _pseudonymize_phone,
    "ipv4": _pseudonymize_ipv4,
    "date": _pseudonymize_date,
}
