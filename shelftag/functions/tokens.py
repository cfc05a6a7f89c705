"""Tokenization for the classifier's encoders. Each non-space code point is one token."""

WINDOW_SIZE = 14
# Token budget for the two texts after reserving one [CLS] and two [SEP] tokens.
MAX_TEXT_TOKENS = WINDOW_SIZE - 3
PAD, CLS, SEP, UNK = SPECIAL_TOKENS = ("[PAD]", "[CLS]", "[SEP]", "[UNK]")


def token_count(*texts: str) -> str:
    """Return the total number of tokens in the texts."""
    return " + ".join(f"length({remove_spaces(text)})" for text in texts)


def token_window(name: str, storetype: str) -> str:
    """Build the 14-token sequence ``[CLS] name [SEP] storetype [SEP] [PAD]...``.

    Truncation is longest-first: tokens are dropped from the end of the longer text, or from
    ``storetype`` on a tie.
    """
    max_name_tokens = f"greatest({MAX_TEXT_TOKENS - MAX_TEXT_TOKENS // 2}, {MAX_TEXT_TOKENS} - {token_count(storetype)})"
    max_type_tokens = (
        f"greatest({MAX_TEXT_TOKENS // 2}, {MAX_TEXT_TOKENS} - {token_count(name)})"
    )
    return f"""slice(
        concat(
            array('{CLS}'), {_first_tokens(name, max_name_tokens)},
            array('{SEP}'), {_first_tokens(storetype, max_type_tokens)},
            array('{SEP}'), array_repeat('{PAD}', {MAX_TEXT_TOKENS})),
        1, {WINDOW_SIZE})"""


def attention_mask(window: str) -> str:
    """Return the attention mask for a token window: 0 for padding and 1 otherwise."""
    return f"transform({window}, token -> if(token = '{PAD}', 0, 1))"


def hashed_ngrams(name: str, storetype: str, num_buckets: int) -> str:
    """Hash character unigrams and bigrams into buckets, returning one array of bucket indices per text."""

    def hash_text(text: str, salt: int) -> str:
        ngrams = (
            f"concat(split({remove_spaces(text)}, ''), "
            f"regexp_extract_all({remove_spaces(text)}, '(?s)(?=(..)).', 1))"
        )
        return f"transform({ngrams}, ngram -> pmod(hash({salt}, ngram), {int(num_buckets)}))"

    return f"array({hash_text(name, 0)}, {hash_text(storetype, 1)})"


def remove_spaces(text: str) -> str:
    """Remove spaces, which do not count as tokens."""
    return f"replace({text}, ' ', '')"


def _first_tokens(text: str, count: str) -> str:
    return f"array_remove(split(left({remove_spaces(text)}, {count}), ''), '')"
