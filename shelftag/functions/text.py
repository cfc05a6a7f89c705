"""Character classes and cleaning rules for store names."""

# Regex character class contents. HAN covers U+4E00 to U+9FA5 except 丨, which is used as a vertical bar.
HAN = r"\x{4E00}-\x{4E27}\x{4E29}-\x{9FA5}"
ALPHANUMERIC = "A-Za-z0-9"

# Map providers whose stores are eligible for tagging, as they appear in ``appcode``.
MAP_PROVIDERS = ("高德", "腾讯", "百度")


def all_non_empty(*columns: str) -> str:
    """Check that no column is null or empty. Whitespace-only strings count as non-empty."""
    return " AND ".join(f"{column} <> ''" for column in columns)


def is_multi_source(appcode: str = "appcode") -> str:
    """Check whether a comma-separated source list has multiple entries and includes a map provider."""
    has_provider = " OR ".join(
        f"contains({appcode}, '{name}')" for name in MAP_PROVIDERS
    )
    return f"(contains({appcode}, ',') AND ({has_provider}))"


def trim_white_space(text: str) -> str:
    """Strip leading and trailing Unicode whitespace, including tabs and ideographic spaces."""
    return (
        rf"regexp_replace({text}, r'\A\p{{IsWhite_Space}}+|\p{{IsWhite_Space}}+\z', '')"
    )


def replace_noise_with_spaces(text: str) -> str:
    """Replace each branch suffix in ASCII parentheses, and each remaining symbol, with a single space."""
    return rf"regexp_replace({text}, r'\([^)\n]*\)|[^{ALPHANUMERIC}{HAN}]', ' ')"


def replace_brand_separators(text: str) -> str:
    """Replace the x that joins two brands, as in 茶x咖啡 or AxB, with a space."""
    return rf"regexp_replace({text}, r'(?<=[{HAN}])[xX](?=[{HAN}])|(?<=[A-Z])x(?=[A-Z])', ' ')"


def clean_name(text: str) -> str:
    """Replace noise and brand separators in a name with spaces, which are neither collapsed nor trimmed."""
    return replace_brand_separators(replace_noise_with_spaces(text))


def has_words(text: str) -> str:
    """Check whether segmenting the text would yield at least one word."""
    return f"{text} RLIKE r'[{ALPHANUMERIC}{HAN}]'"


def char_ngrams(text: str, length: int, char_class: str) -> str:
    """Extract all overlapping n-grams of ``length`` characters from ``char_class``, in linear time."""
    return f"regexp_extract_all({text}, r'(?=([{char_class}]{{{length}}}))', 1)"


def digest(*values: str) -> str:
    """Hash long values into a compact join key. Null and '' produce different keys."""
    fields = ", ".join(f"'{index}', {value}" for index, value in enumerate(values))
    return f"sha1(to_json(named_struct({fields})))"
