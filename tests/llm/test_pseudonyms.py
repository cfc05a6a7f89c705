"""Test that pseudonyms are format-preserving, valid, consistent and reversible with the key.

All PII values and keys here are synthetic or published test numbers.
"""

import ipaddress
import itertools
import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelftag.llm import jobs, settings
from shelftag.llm.feistel import permute
from shelftag.llm.pseudonyms import pseudonymize
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, table
from tests.warehouses import create_df

TEST_KEY = "made-up key"


def passes_luhn(number):
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def passes_modulo_97(iban):
    chars = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in chars[4:] + chars[:4])) % 97 == 1


def make_date_validator(date_format):
    return lambda text: 1900 <= datetime.strptime(text, date_format).year < 2100


def shape(text):
    for char_range in "0-9", "A-Z", "a-z", "À-Ö", "ß-ö", "ø-ÿ", "а-џ", "一-龥":
        text = re.sub(f"[{char_range}]", char_range[0], text)
    return text


# Maps each PII value to its kind and a validator for its pseudonym.
PII_CASES = {
    "4111111111111111": ("card", lambda value: passes_luhn(value) and value[0] == "4"),
    "4111-1111-1111-1111": ("card", passes_luhn),
    "3782 822463 10005": ("card", passes_luhn),
    "6205 5000 0000 0000 004": ("card", passes_luhn),
    "6205500000000000004": ("card", passes_luhn),
    "BE68 5390 0754 7034": ("iban", passes_modulo_97),
    "иван@example.com": ("email", lambda value: value.endswith("@example.com")),
    "张三@example.com": ("email", lambda value: value.endswith("@example.com")),
    "+44 20 7946 0958": ("phone", lambda value: value.startswith("+44 ")),
    "+45 32 12 34 56": ("phone", lambda value: value.startswith("+45 ")),
    "GB82 WEST 1234 5698 7654 32": ("iban", passes_modulo_97),
    "DE89370400440532013000": ("iban", passes_modulo_97),
    "667-01-0001": ("ssn", re.compile(r"(?!000|666|9)\d+-(?!00)\d+-(?!0000)").match),
    "+1 (555) 555-0199": ("phone", lambda value: value.startswith("+1 (")),
    "555.555.0199": ("phone", bool),
    "+49 30 1234567": ("phone", lambda value: value.startswith("+49 ")),
    "192.0.2.55": ("ipv4", ipaddress.ip_address),
    "Jo.doe+42@mail.example.com": (
        "email",
        lambda value: value.endswith("@mail.example.com"),
    ),
    "2000-02-29": ("date", make_date_validator("%Y-%m-%d")),
    "29.02.2000": ("date", make_date_validator("%d.%m.%Y")),
    "02/29/2000": ("date", make_date_validator("%m/%d/%Y")),
    "29/02/2000": ("date", make_date_validator("%d/%m/%Y")),
    "29-02-2000": ("date", make_date_validator("%d-%m-%Y")),
    "02-29-2000": ("date", make_date_validator("%m-%d-%Y")),
    "February 29, 2000": ("date", make_date_validator("%B %d, %Y")),
    "31 December 2099": ("date", make_date_validator("%d %B %Y")),
    "1900/01/01": ("date", make_date_validator("%Y/%m/%d")),
}
NON_PII_TEXTS = [
    "4111111111111112",
    "x4111111111111111",
    "DE88370400440532013000",
    "666-12-3456",
    "256.1.1.1 and 1.2.3.4.5",
    "1900-02-29 2021-13-01 1899-12-31 2100-01-01",
    "version 3.11, 42 items @ 7.50",
    "builds 10.2.3.2004 and 1.2.2004.7, Feb 30, 2000, 0/5/1990",
    "9" * 50_000,
]


@pytest.fixture(scope="module")
def rewritten(spark):
    texts = (
        [f"é ({value})." for value in PII_CASES]
        + NON_PII_TEXTS
        + EDGE_CASE_TEXTS
        + [" or ".join(PII_CASES)] * 2
    )
    texts += ["pad " * 100_000 + "192.0.2.55", "at 2000-02-29T10:00"]
    docs_df = documents(spark, [(None, text) for text in texts]).withColumn(
        "before", F.col("text")
    )
    result_df = pseudonymize(docs_df, TEST_KEY)
    assert result_df.columns == [*docs_df.columns, "pii_kinds"]
    return result_df.collect()


def pseudonym(rewritten, value):
    return next(row.text[3:-2] for row in rewritten if row.before == f"é ({value}).")


def test_feistel_network_is_invertible_key_dependent_permutation(spark):
    domain = [
        list(digits) for digits in itertools.product(range(3), range(10), range(7))
    ]
    bases, digits = F.lit([3, 10, 7]), F.col("digits")
    encrypted_a, encrypted_b = (permute(digits, bases, F.lit(key)) for key in "ab")
    decrypted = permute(encrypted_a, bases, F.lit("a"), backwards=True)
    rows = (
        create_df(spark, "digits array<int>", [(x,) for x in domain])
        .select(encrypted_a, encrypted_b, decrypted)
        .collect()
    )
    assert sorted(row[0] for row in rows) == [row[2] for row in rows] == domain
    assert sum(row[0] in (row[1], row[2]) for row in rows) < 10


@pytest.mark.parametrize("value", PII_CASES)
def test_pseudonym_is_different_valid_value_in_same_format(rewritten, value):
    (kind, is_valid), replacement = PII_CASES[value], pseudonym(rewritten, value)
    assert (
        replacement != value
        and is_valid(replacement)
        and (kind == "date" or shape(replacement) == shape(value))
    )
    assert [row.pii_kinds for row in rewritten if row.before == f"é ({value})."] == [
        [kind]
    ]


def test_pseudonyms_are_consistent_across_documents_and_formats(rewritten):
    pseudonyms = {value: pseudonym(rewritten, value) for value in PII_CASES}
    assert (
        pseudonyms["4111-1111-1111-1111"].replace("-", "")
        == pseudonyms["4111111111111111"]
    )
    assert (
        pseudonyms["6205 5000 0000 0000 004"].replace(" ", "")
        == pseudonyms["6205500000000000004"]
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (555) 555-0199"]) == "1" + pseudonyms[
        "555.555.0199"
    ].replace(".", "")
    assert pseudonyms["29.02.2000"].split(".")[::-1] == pseudonyms["2000-02-29"].split(
        "-"
    )
    combined, duplicate, padded, with_time = (row.text for row in rewritten[-4:])
    assert combined == duplicate == " or ".join(pseudonyms.values())
    assert (
        padded == "pad " * 100_000 + pseudonyms["192.0.2.55"]
        and with_time == f"at {pseudonyms['2000-02-29']}T10:00"
    )


def test_texts_without_pii_are_unchanged(rewritten):
    results_by_input = {row.before: (row.text, row.pii_kinds) for row in rewritten}
    assert all(
        results_by_input[text] == (text, []) for text in NON_PII_TEXTS + EDGE_CASE_TEXTS
    )


def test_restore_recovers_original_texts(spark, rewritten):
    df = documents(spark, [(1, row.text) for row in rewritten])
    assert [row.text for row in pseudonymize(df, TEST_KEY, restore=True).collect()] == [
        row.before for row in rewritten
    ]


def pseudonymize_texts(spark, texts, restore=False):
    df = create_df(spark, "text string", [(text,) for text in texts])
    return [row.text for row in pseudonymize(df, TEST_KEY, restore=restore).collect()]


def test_surrounding_tokens_do_not_affect_detection_or_pseudonym(spark):
    templates_by_value = {
        "4111 1111 1111 1111": [
            *(f"paid in {year} {{}} ok" for year in range(2020, 2030)),
            "100 200 {}",
            "{} 123",
        ],
        "BE68 5390 0754 7034": ["iban {} 100 EUR", "{} 1000 2000", "AB12 {} BANK"],
        "+44 20 7946 0958": ["{} now", "{} 24 hours"],
        "2020-01-15": ["1111 2222 3333 {}"],
        "jo@example.com": ["请联系{}。"],
    }
    cases = [
        (value, template)
        for value, templates in templates_by_value.items()
        for template in ["{}", *templates]
    ]
    texts = [template.format(value) for value, template in cases]
    pseudonymized = dict(zip(cases, pseudonymize_texts(spark, texts)))
    for value, template in cases:
        assert (
            pseudonymized[value, template]
            == template.format(pseudonymized[value, "{}"])
            != template.format(value)
        )
    assert pseudonymize_texts(spark, pseudonymized.values(), restore=True) == texts


def find_card_group_indices(groups):
    """Yield slices of digit groups that form card numbers, trying four and five groups at each start, left to right."""
    start = 0
    while start + 4 <= len(groups):
        sizes = [len(group) for group in groups[start : start + 5]]
        is_candidate = sizes[:4] == [4] * 4 and (
            groups[start] >= "22" or sizes != [4] * 5
        )
        ends = [start + 4] + [start + 5] * (sizes[-1] < 4) if is_candidate else []
        if end := next(
            (end for end in ends if passes_luhn("".join(groups[start:end]))), None
        ):
            yield slice(start, end)
        start = end or start + 1


def test_card_detection_in_digit_groups_matches_brute_force(spark):
    rng = random.Random(0)
    widths_per_row = [
        rng.choices([2, 4, 5], [1, 12, 1], k=n_groups)
        for n_groups in [9] * 400 + [3_000]
    ]
    rows = [
        ["".join(rng.choices("0123456789", k=width)) for width in widths]
        for widths in widths_per_row
    ]
    texts = [" ".join(row) for row in rows]
    cards = [
        " ".join(row[span]) for row in rows for span in find_card_group_indices(row)
    ]
    pseudonymized = dict(zip(texts + cards, pseudonymize_texts(spark, texts + cards)))
    for text, row in zip(texts, rows):
        for span in list(find_card_group_indices(row)):
            row[span] = pseudonymized[" ".join(row[span])].split()
        assert pseudonymized[text] == " ".join(row)
    assert len(cards) > 200 and all(pseudonymized[card] != card for card in cards)
    assert (
        pseudonymize_texts(spark, [pseudonymized[text] for text in texts], restore=True)
        == texts
    )


def test_email_without_replaceable_characters_is_not_reported(spark):
    assert pseudonymize(
        create_df(spark, "text string", [("_@example.com",)]), TEST_KEY
    ).collect() == [("_@example.com", [])]


def test_day_first_and_month_first_date_pseudonyms_do_not_collide(spark):
    dates = [date(1900, 1, 1) + timedelta(offset) for offset in range(0, 73_049, 53)]
    texts = sorted(
        {day.strftime(fmt) for day in dates for fmt in ("%d/%m/%Y", "%m/%d/%Y")}
    )
    pseudonyms = pseudonymize_texts(spark, texts)
    assert (
        len(set(pseudonyms)) == len(texts)
        and sum(old == new for old, new in zip(texts, pseudonyms)) < 3
    )
    assert pseudonymize_texts(spark, pseudonyms, restore=True) == texts


def test_short_date_formats_map_to_same_date_and_round_trip(spark):
    formats = {"1990-03-05": "%Y-%m-%d", "3/5/1990": "%m/%d/%Y", "5.3.1990": "%d.%m.%Y"}
    formats |= {"Mar 5, 1990": "%b %d, %Y", "05 Mar 1990": "%d %b %Y"}

    def parse_dates(texts):
        abbreviated = [text.replace("March", "Mar") for text in texts]
        return {
            datetime.strptime(text, fmt)
            for text, fmt in zip(abbreviated, formats.values(), strict=True)
        }

    pseudonyms = pseudonymize_texts(spark, formats)
    assert len(parse_dates(pseudonyms)) == 1 and parse_dates(pseudonyms) != parse_dates(
        formats
    )
    assert parse_dates(pseudonymize_texts(spark, pseudonyms, restore=True)) == {
        datetime(1990, 3, 5)
    }


def test_accepts_empty_input_and_rejects_empty_key(spark):
    assert pseudonymize(documents(spark, []), TEST_KEY).collect() == []
    with pytest.raises(ValueError, match="key"):
        pseudonymize(documents(spark, []), "")


def test_cli_requires_opt_in_for_trial_key(spark, configure):
    for setting in settings.CLI_DEFAULTS.items():
        configure(*setting)
    with pytest.raises(RuntimeError, match=settings.KEY_SETTING):
        settings.pseudonym_key(spark)
    configure(settings.TRIAL_SETTING, "true")
    assert settings.pseudonym_key(spark) == settings.TRIAL_KEY


def test_job_replaces_all_contact_details_without_python_udfs(spark, small, configure):
    configure(settings.KEY_SETTING, TEST_KEY)
    assert settings.pseudonym_key(spark) == TEST_KEY
    result_df = jobs.pseudonymize_documents(spark, small)
    texts = {row.doc_id: row.text for row in result_df.collect()}
    rows = table(small, "documents", "doc_id", "text")
    contact_pattern = r"[\w.]+@[\w.]+|\+1 \(\d+\) [\d-]+|\d+\.\d+\.\d+\.\d+"
    contacts = [
        (doc_id, value)
        for doc_id, text in rows
        for value in re.findall(contact_pattern, text)
    ]
    assert contacts and not any(value in texts[doc_id] for doc_id, value in contacts)
    assert_same_rows(
        [(doc_id, shape(text)) for doc_id, text in texts.items()],
        [(doc_id, shape(text)) for doc_id, text in rows],
    )
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
