"""Tests for text cleaning, dictionary segmentation, statistical segmentation and word lists."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from shelftag.functions.text import HAN, clean_name
from shelftag.operators.lookups import with_contained_words
from shelftag.operators.segmentation import Segmenter, longest_match_pattern
from shelftag.operators.word_discovery import (
    MIN_COHESION,
    MIN_COUNT,
    MIN_BRANCHING_ENTROPY,
    UNSEEN_WORD_SHARE,
    StatisticalSegmenter,
    _extract_suffixes,
    viterbi_segment,
)
from shelftag.plans import names
from tests.comparison import assert_same_rows
from tests.warehouses import (
    copy_with_transforms,
    create_df,
    read_table_rows,
    write_warehouse,
)

CLEANING_CASES = {
    "好运超市(人民路店)": "好运超市 ",
    "好运超市（人民路店）": "好运超市 人民路店 ",
    "茶丨咖啡": "茶 咖啡",
    "a(b(c)d)e": "a d e",
    "a(b\nc)d": "a b c d",
    "café 7-11": "caf  7 11",
    "AxBxC茶x咖X啡": "A B C茶 咖 啡",
    "AXB axb": "AXB axb",
    "😀茶": " 茶",
    "": "",
    None: None,
}


def make_names_df(spark, values):
    return create_df(spark, "name string", [(value,) for value in values])


def terms(spark, keep=(), stop=()):
    rows = [(term, "keep") for term in keep] + [(term, "stop") for term in stop]
    return create_df(spark, "term string, kind string", rows)


def extract_alphanumeric(name):
    return "".join(re.findall("[A-Za-z0-9一-龥]", name)).replace("丨", "")


def test_clean_name_matches_expected_and_is_idempotent(spark):
    df = make_names_df(spark, CLEANING_CASES).selectExpr(
        "name", clean_name("name"), clean_name(clean_name("name"))
    )
    assert {name: (once, twice) for name, once, twice in df.collect()} == {
        name: (cleaned, cleaned) for name, cleaned in CLEANING_CASES.items()
    }


def test_segmenter_uses_forward_maximum_matching(spark):
    segmenter = Segmenter(
        terms(spark, keep=["北京", "便利", "便利店", "京便利店", "KFC店", "一二三四"])
    )
    df = segmenter.segment(
        make_names_df(
            spark, ["北京便利店", "KFC店(24h)", "一二三五", "便 利", "!", None]
        )
    )
    assert [row.words for row in df.collect()] == [
        ["北京", "便利店"],
        ["KFC", "店", "24h"],
        list("一二三五"),
        ["便", "利"],
        [],
        None,
    ]


def test_stop_words_are_removed_unless_result_would_be_empty(spark):
    segmenter = Segmenter(terms(spark, keep=["北京", "超市"], stop=["北京", "kfc"]))
    df = segmenter.cut(make_names_df(spark, ["北京超市超市", "北京(超市)", "kfc KFC"]))
    assert [row.words for row in df.collect()] == [["超市", "超市"], ["北京"], ["KFC"]]


def test_long_terms_and_texts_are_not_truncated(spark):
    term = "长" * 200
    (row,) = (
        Segmenter(terms(spark, keep=[term]))
        .segment(make_names_df(spark, ["短" * 5_000 + term + "长"]))
        .collect()
    )
    assert row.words == ["短"] * 5_000 + [term, "长"]


@given(
    st.sets(st.text("abcdefghijklm", min_size=1, max_size=4), min_size=1, max_size=200),
    st.data(),
)
def test_dictionary_pattern_matches_longest_term(words, data):
    text = data.draw(st.sampled_from(sorted(words)))[:3] + data.draw(
        st.text("abcdefghijklm", max_size=3)
    )
    match = re.match(longest_match_pattern(sorted(words)), text)
    assert (match and match[0]) == max(
        filter(text.startswith, words), key=len, default=None
    )


def test_statistical_segmentation_preserves_alphanumeric_text(spark, source):
    rows = names.segment_names_statistically(spark, source).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [row[:2] for row in read_table_rows(source, "candidate_stores")],
    )
    for row in rows:
        assert (
            row.words is None
            if row.name is None
            else "".join(row.words) == extract_alphanumeric(row.name)
        )


def test_segmenter_discovers_new_words_and_prefers_dictionary_terms(spark):
    rng = random.Random(0)
    words = [
        "".join(chr(0x5000 + 3 * i + offset) for offset in range(2 + i // 15))
        for i in range(30)
    ]
    sentences = [rng.sample(words, 3) for _ in range(600)]
    overlapping_term = sentences[0][0][-1] + sentences[0][1]
    names_df = make_names_df(
        spark, ["".join(sentence) for sentence in sentences] + ["稀有词" + words[0]]
    )
    dictionary = Segmenter(terms(spark, keep=["稀有词", overlapping_term]))
    segments = dict(
        StatisticalSegmenter(dictionary, names_df).segmented_corpus().collect()
    )
    assert segments["稀有词" + words[0]] == ["稀有词", words[0]]
    assert overlapping_term in segments["".join(sentences[0])]
    assert all(
        segments["".join(tokens)] == tokens
        for tokens in sentences
        if overlapping_term not in "".join(tokens)
    )


def test_synthetic_words_of_any_length_are_discovered_and_not_split(spark, tmp_path):
    characters = map(chr, range(0x5000, 0x6000))
    rng = random.Random(0)
    words = [
        "".join(next(characters) for _ in range(length))
        for length in [2, 3, 4, 5, 6, 7, 8] * 3 + [19]
    ]
    sentences = {
        "".join(tokens): tokens for tokens in (rng.sample(words, 3) for _ in range(120))
    }
    stores = [
        ("1", name, None, None, None, None) for name in [*sentences, "哈" * 3_000]
    ]
    source = write_warehouse(tmp_path, {"candidate_stores": stores})
    discovered = {
        row.word for row in names.words_missing_from_dictionary(spark, source).collect()
    }
    assert discovered == set(words)
    segments = {
        row.name: row.words
        for row in names.segment_names_statistically(spark, source).collect()
    }
    assert sentences.items() <= segments.items()
    assert (
        names.words_missing_from_dictionary(spark, source, min_count=100).collect()
        == []
    )


@given(
    st.text("abc", min_size=1, max_size=8),
    st.sets(st.text("abc", min_size=2, max_size=5)),
    st.randoms(),
)
def test_viterbi_finds_minimum_cost_segmentation(text, words, rng):
    costs = {
        token: [rng.uniform(0, 9) for _ in range(4)]
        for token in ["a", "b", "c", *sorted(words)]
    }

    def word_cost(word):
        unseen_cost = (
            costs[word[0]][1]
            + sum(costs[char][2] for char in word[1:-1])
            + costs[word[-1]][3]
        )
        return min(
            costs.get(word, [math.inf])[0],
            unseen_cost - math.log(UNSEEN_WORD_SHARE) if word[1:] else math.inf,
        )

    paths = (
        (0, *splits, len(text))
        for n in range(len(text))
        for splits in itertools.combinations(range(1, len(text)), n)
    )
    min_cost = min(
        sum(word_cost(text[start:end]) for start, end in itertools.pairwise(path))
        for path in paths
    )
    segments = viterbi_segment(text, costs)
    assert "".join(segments) == text and sum(map(word_cost, segments)) == pytest.approx(
        min_cost
    )


def test_each_suffix_of_long_text_is_extracted_once(spark):
    text = "_" + "".join(map(chr, range(0x5000, 0x5300))) + "_"
    suffixes_df = _extract_suffixes(
        create_df(spark, "n int, text string", [(1, text), (1, "_短_")]), 4
    )
    assert sorted(row.tail for row in suffixes_df.collect()) == [
        text[i : i + 10] for i in range(len(text) - 6)
    ]


@pytest.mark.parametrize("compiled_terms", [20_000, 0], ids=["compiled", "looked up"])
def test_texts_of_100_000_characters_are_fully_segmented(
    spark, monkeypatch, compiled_terms
):
    monkeypatch.setattr(
        "shelftag.operators.segmentation.MAX_COMPILED_TERMS", compiled_terms
    )
    rng = random.Random(0)
    words = [chr(0x5000 + 2 * i) + chr(0x5001 + 2 * i) for i in range(2_000)]
    sentences = [
        rng.choices(words, k=50_000),
        [rng.choice([word, "超市"]) for word in rng.choices(words, k=50_000)],
    ]
    segmenter = StatisticalSegmenter(
        Segmenter(terms(spark, keep=["超市"])),
        make_names_df(spark, map("".join, sentences)),
    )
    assert sorted(
        row.words for row in segmenter.segmented_corpus().collect()
    ) == sorted(sentences)


def random_han(rng, length):
    return "".join(chr(rng.randrange(0x5000, 0x6000)) for _ in range(length))


def brute_force_words(texts):
    neighbours = defaultdict(list)
    for text_id, text in enumerate(texts):
        padded = [text_id, *text, text_id]
        for start, end in itertools.combinations(range(len(text) + 1), 2):
            neighbours[text[start:end]].append((padded[start], padded[end + 1]))

    def entropy(symbols):
        return -sum(
            n / len(symbols) * math.log(n / len(symbols))
            for n in Counter(symbols).values()
        )

    def cohesion(word):
        max_count_product = max(
            len(neighbours[word[:i]]) * len(neighbours[word[i:]])
            for i in range(1, len(word))
        )
        return math.log(
            len(neighbours[word]) * sum(map(len, texts)) / max_count_product
        )

    frequent = {
        word: contexts
        for word, contexts in neighbours.items()
        if len(word) > 1 and len(contexts) >= MIN_COUNT
    }
    candidates = [
        word
        for word, contexts in frequent.items()
        if min(map(entropy, zip(*contexts))) >= MIN_BRANCHING_ENTROPY
    ]
    return {
        word: len(frequent[word])
        for word in candidates
        if cohesion(word) >= MIN_COHESION
    }


def test_word_discovery_matches_brute_force_for_short_and_long_words(spark):
    rng = random.Random(0)
    *words, non_word = (
        random_han(rng, length) for length in (2, 9, 31, 32, 33, 64, 65, 80)
    )
    # non_word has low cohesion: its overlapping halves are frequent enough to co-occur by chance.
    fragments = [
        *[non_word] * 5,
        *[non_word[:45], non_word[35:]] * 150,
        *(words[-1][:50] + words[1] for _ in range(6)),
    ]
    texts = {
        random_han(rng, 1) + fragment + random_han(rng, 1) for fragment in fragments
    }
    texts |= {"".join(rng.sample(words, 2)) for _ in range(40)}
    discovered = dict(
        StatisticalSegmenter(Segmenter(terms(spark)), make_names_df(spark, texts))
        .new_words()
        .collect()
    )
    assert (
        discovered == brute_force_words(texts)
        and discovered.keys() > set(words)
        and non_word not in discovered
    )


def test_repeated_passage_of_20_000_characters_is_one_word(spark):
    passage = random_han(random.Random(0), 20_000)
    tokens = [token for separator in "一丁七万丈" for token in (passage, separator)]
    segmenter = StatisticalSegmenter(
        Segmenter(terms(spark)), make_names_df(spark, ["".join(tokens)])
    )
    assert segmenter.segmented_corpus().first().words == tokens


@pytest.mark.parametrize("shipped_words", [0, 100], ids=["joined", "shipped"])
def test_long_words_are_matched_at_any_offset(spark, monkeypatch, shipped_words):
    monkeypatch.setattr("shelftag.operators.lookups.MAX_SHIPPED_WORDS", shipped_words)
    long_word = random_han(random.Random(0), 90)
    words = [
        long_word[:2],
        long_word[:32],
        long_word[:33],
        long_word,
        long_word[40:],
        long_word[:60] + "茶",
        "哈" * 40,
    ]
    samples = [
        None,
        "",
        long_word,
        long_word[:89],
        long_word[1:] + "a" + long_word[:32],
        "哈" * 39,
        "哈" * 500,
    ]
    lookup_df = create_df(
        spark, "word string, value int", [(word, len(word)) for word in words]
    )
    result_df = with_contained_words(
        make_names_df(spark, samples), "name", lookup_df, HAN, list(map(len, words))
    )
    assert {row.name: row.known for row in result_df.collect()} == {
        text: {word: len(word) for word in words if word in (text or "")}
        for text in samples
    }


def test_segmenter_scales_to_dictionary_of_300_000_terms(spark):
    def char_expr(offset_expr):
        return f"decode(unhex(hex({offset_expr} + 20480)), 'UTF-16BE')"

    terms_df = spark.range(300_000).selectExpr(
        f"concat({char_expr('id DIV 1000')}, {char_expr('id % 1000')})", "'keep'"
    )
    segmenter = Segmenter(terms(spark, keep=["便利", "便利店"]).union(terms_df))
    names_df = make_names_df(spark, ["好运" + chr(0x5001) + chr(0x5002) + "便利店24h"])
    assert segmenter.segment(names_df).first().words == [
        "好",
        "运",
        chr(0x5001) + chr(0x5002),
        "便利店",
        "24h",
    ]
    assert segmenter.split_at_terms(names_df).first().words == [
        "好运",
        chr(0x5001) + chr(0x5002),
        "便利店",
        "24h",
    ]


def test_overriding_one_word_list_preserves_the_other(spark, tmp_path):
    tables = {
        "candidate_stores": [("1", "北京好运超市", None, None, None, None)],
        "terms": [("超市", "keep", None), ("北", "stop", None)],
    }
    source = write_warehouse(tmp_path, tables)
    (tmp_path / "list.txt").write_text("好运\n京", "utf-8")
    for kind, expected in {"keep": "京 好运 超 市", "stop": "北 好 运 超市"}.items():
        assert (
            names.cut_store_names(spark, source, **{kind: [f"{tmp_path}/list.txt"]})
            .first()
            .cut_name
            == expected
        )


def test_held_out_dictionary_terms_are_recovered(spark, medium, tmp_path):
    reduced = copy_with_transforms(
        medium, tmp_path, terms=lambda rows: rows[::3] + rows[1::3]
    )

    def collect_tokens(job, source):
        return {
            (row.name, word)
            for row in job(spark, source).collect()
            for word in row.words or []
        }

    missing = collect_tokens(names.segment_store_names, medium) - collect_tokens(
        names.segment_store_names, reduced
    )
    assert (
        len(missing & collect_tokens(names.segment_names_statistically, reduced))
        / len(missing)
        > 0.7
    )


def test_suggested_words_are_in_corpus_but_not_in_dictionary(spark, source):
    dictionary = {
        (term or "").strip()
        for term, kind, _ in read_table_rows(source, "terms")
        if kind == "keep"
    }
    corpus = " ".join(
        row[1] or "" for row in read_table_rows(source, "candidate_stores")
    )
    for word, frequency in names.words_missing_from_dictionary(spark, source).collect():
        assert word not in dictionary and 0 < frequency <= len(
            re.findall(f"(?={word})", corpus)
        )


def test_word_lists_load_from_several_files(spark, odd, tmp_path):
    contents = {
        "a": "北京\r\n 超市\t\n\n",
        "b": "\N{IDEOGRAPHIC SPACE}北京\na b",
        "stop": "北京\n \n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    keep = [str(tmp_path / "a"), str(tmp_path / "b")]
    stop = [str(tmp_path / "stop")]
    assert sorted(names.load_word_lists(spark, keep, stop).collect()) == [
        ("keep", "a b", 1),
        ("keep", "北京", 2),
        ("keep", "超市", 1),
        ("stop", "北京", 1),
    ]
    segmented = {
        row.name: row.cut_name
        for row in names.cut_store_names(spark, odd, keep=keep, stop=stop).collect()
    }
    assert segmented["北京便利店好运超市" * 130] == " ".join(
        ["便 利 店 好 运 超市"] * 130
    )


def test_missing_word_list_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        names.load_word_lists(spark, [str(tmp_path)], [str(tmp_path / "absent.txt")])
