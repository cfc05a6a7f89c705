"""Test vectorised alignment against a reference Smith-Waterman, and detection of injected leaks. Items are synthetic."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftag.llm import jobs
from shelftag.llm.alignment import Stretches, align
from shelftag.llm.arrays import sizes_to_offsets
from shelftag.llm.decontamination import (
    find_leaks,
    flag_contamination,
    remove_contaminated,
)
from shelftag.llm.tables import stage
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words, table

ITEMS_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def smith_waterman(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, item_token in enumerate(item):
        for column, passage_token in enumerate(passage):
            diagonal = scores[row, column] + (2 if item_token == passage_token else -1)
            scores[row + 1, column + 1] = max(
                0, diagonal, scores[row, column + 1] - 1, scores[row + 1, column] - 1
            )
    return scores.max(), scores[:, 1:].max(axis=0).argmax() + 1


def stretches(sequences):
    sizes = np.array(list(map(len, sequences)))
    return Stretches(np.concatenate(sequences), sizes_to_offsets(sizes)[:-1], sizes)


@settings(deadline=None)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=6))
def test_batched_alignment_matches_pairwise_smith_waterman(pairs):
    assert list(zip(*align(*map(stretches, zip(*pairs))))) == [
        smith_waterman(*pair) for pair in pairs
    ]


@pytest.mark.parametrize(
    "part_bytes", [1 << 20, 600], ids=["one part", "several parts"]
)
def test_detects_verbatim_edited_and_partial_copies(spark, part_bytes):
    rng = random.Random(0)
    item = random_words(rng, 40)
    short_item = random_words(rng, 12)
    variants = {
        1: item,
        2: [word.upper() + "," for word in item],
        3: ["changed" if i % 5 == 2 else word for i, word in enumerate(item)],
        4: item[:12] + ["two", "more"] + item[12:25] + item[27:],
        5: item[20:35],
        6: short_item[:5] + short_item[6:],
        7: item[10:18],
        8: rng.sample(item, 40),
        9: random_words(rng, 60_000) + item,
    }
    rows = [
        (doc_id, " ".join(random_words(rng, 30) + variant + random_words(rng, 30)))
        for doc_id, variant in variants.items()
    ]
    items = [
        (10, " ".join(item)),
        (11, " ".join(short_item)),
        *((12, " ".join(random_words(rng, 30))) for _ in range(5)),
    ]
    leaks = find_leaks(
        documents(spark, rows),
        documents(spark, items, ITEMS_SCHEMA),
        part_bytes=part_bytes,
    )
    assert sorted(
        leaks.select("doc_id", "item_id", "score", "start_word", "end_word").collect()
    ) == [
        (1, 10, 80, 30, 70),
        (2, 10, 80, 30, 70),
        (3, 10, 56, 30, 70),
        (4, 10, 72, 30, 70),
        (5, 10, 30, 30, 45),
        (6, 11, 21, 30, 41),
        (9, 10, 80, 60_030, 60_070),
    ]


def test_detects_items_without_ascii_spaces(spark):
    # The questions and their surrounding text are synthetic.
    items = [
        "哪一条河流比另外一条更长并且流经三个省份",
        "どちらの川がもう一方より長いですか",
        "แม่น้ำสายใดยาวกว่ากัน",
        "où—est\xa0la«rivière»",
    ]
    rows = [(i, f"前言{item}结束") for i, item in enumerate(items)]
    rows += [
        (4, "问：哪一条河流，比另外一条更短，并且流经三个省份？"),
        (5, "这里有一条河流和许多别的东西"),
    ]
    leaks = find_leaks(
        documents(spark, rows), documents(spark, list(enumerate(items)), ITEMS_SCHEMA)
    )
    actual = sorted(leaks.select("doc_id", "item_id", "similarity").collect())
    assert actual == [
        (0, 0, 1.0),
        (1, 1, 1.0),
        (2, 2, 1.0),
        (3, 3, 1.0),
        (4, 0, 37 / 40),
    ]


def test_detects_short_items_and_warns_with_their_count(spark, caplog):
    items = [
        (1, "one"),
        (2, "two words"),
        (3, "河流"),
        (4, "three words here"),
        (5, "一条河"),
        (6, "?"),
    ]
    rows = [
        (1, "just ONE."),
        (2, "two, words here"),
        (3, "一条河流"),
        (4, "two more words: none?"),
        (5, items[3][1]),
    ]
    leaks = find_leaks(documents(spark, rows), documents(spark, items, ITEMS_SCHEMA))
    assert sorted(leaks.select("doc_id", "item_id").collect()) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (3, 5),
        (5, 4),
    ]
    assert [
        record.args[0] for record in caplog.records if "one or two words" in record.msg
    ] == [3]


def skewed_words(rng, n_words):
    return [f"w{int(5_000 ** rng.random())}" for _ in range(n_words)]


def apply_edits(rng, item, edit_type, period):
    """Return a copy with every ``period``-th word edited, or with the same average rate for random edits."""
    result, offset = [], rng.randrange(period)
    for i, word in enumerate(item):
        edits = {
            "changed": skewed_words(rng, 1),
            "added": [word, *skewed_words(rng, 1)],
            "dropped": [],
        }
        is_edited = (
            rng.randrange(period) == 0
            if edit_type == "random"
            else i % period == offset
        )
        result += (
            edits.get(edit_type, rng.choice(list(edits.values())))
            if is_edited
            else [word]
        )
    return result


@pytest.mark.parametrize("seed_share, least_recall", [(0.5, 0.9), (1, 1)])
def test_recall_against_brute_force_alignment(spark, seed_share, least_recall):
    rng = random.Random(3)
    items = [skewed_words(rng, rng.randint(12, 80)) for _ in range(25)]
    patterns = list(
        itertools.product(["changed", "added", "dropped", "random"], [2, 3, 4, 6])
    ) + [("added", 1)]
    variants = [
        apply_edits(rng, item, *pattern) for pattern in patterns for item in items
    ]
    texts = [
        skewed_words(rng, 10) + variant + skewed_words(rng, 10) for variant in variants
    ]
    expected, encoded_texts = set(), stretches(
        [[int(word[1:]) for word in text] for text in texts]
    )
    for item_id, item in enumerate(items):
        scores, _ = align(
            stretches([[int(word[1:]) for word in item]] * len(texts)), encoded_texts
        )
        expected |= {
            (int(doc_id), item_id)
            for doc_id in np.flatnonzero(scores >= min(len(item), 26))
        }

    rows, benchmark = (
        list(enumerate(map(" ".join, corpus))) for corpus in (texts, items)
    )
    leaks = find_leaks(
        documents(spark, rows),
        documents(spark, benchmark, ITEMS_SCHEMA),
        seed_share=seed_share,
    )
    actual = set(leaks.select("doc_id", "item_id").collect())
    assert actual <= expected
    for i, pattern in enumerate(patterns):
        expected_for_pattern = {leak for leak in expected if leak[0] // len(items) == i}
        assert (
            len(actual & expected_for_pattern)
            >= least_recall * len(expected_for_pattern)
            > 0
        ), pattern


def test_detects_all_verbatim_spans_at_leak_threshold_regardless_of_word_frequency(
    spark,
):
    rng = random.Random(4)
    items = [
        sorted(set(skewed_words(rng, n_words)), key=lambda word: int(word[1:]))
        for n_words in range(9, 70, 2)
    ]
    items = [
        [f"{word}x{item_id}" for word in item] for item_id, item in enumerate(items)
    ]
    spans = [
        (item_id, " ".join(item[start : start + length]))
        for item_id, item in enumerate(items)
        for length in [min(max(-(-len(item) // 2), 6), 13)]
        for start in range(len(item) - length + 1)
    ]
    frequent_word_rows = [(-1, " and also ".join(item[:18] * 20)) for item in items]
    benchmark = documents(spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA)
    leaks = (
        find_leaks(documents(spark, spans + frequent_word_rows), benchmark)
        .select("doc_id", "item_id")
        .collect()
    )
    assert sorted(leaks) == [(item_id, item_id) for item_id, _ in spans]


@pytest.mark.parametrize(
    "part_bytes", [1 << 20, 2_500], ids=["one part", "several parts"]
)
def test_shared_instruction_boilerplate_is_not_a_leak(spark, part_bytes):
    rng = random.Random(5)
    instruction = random_words(rng, 18)
    questions = [random_words(rng, 16, "klmnopqrstuvw") for _ in range(12)]
    items = [
        instruction + question[:8] + instruction[:9] + question[8:]
        for question in questions
    ]
    items.append([*instruction, "seven"])
    texts = [
        instruction,
        items[1],
        questions[2],
        [*instruction, *questions[3][:4]],
        ["seven"],
        items[-1],
    ]
    rows, benchmark = (
        list(enumerate(map(" ".join, corpus))) for corpus in (texts, items)
    )
    leaks = find_leaks(
        documents(spark, rows),
        documents(spark, benchmark, ITEMS_SCHEMA),
        part_bytes=part_bytes,
    )
    assert sorted(leaks.select("doc_id", "item_id", "similarity").collect()) == [
        (1, 1, 1),
        (2, 2, 23 / 32),
        (5, 12, 1),
    ]


def test_item_duplicated_across_ids_is_not_treated_as_boilerplate(spark):
    item = "which made-up river is longer than the other one"
    items = [(i, item + "!" * i) for i in range(12)]
    assert (
        find_leaks(
            documents(spark, [(1, item)]), documents(spark, items, ITEMS_SCHEMA)
        ).count()
        == 12
    )


def test_handles_edge_case_rows_and_item_leaked_in_most_documents(spark):
    item = "which made-up river is longer than the other one"
    contaminated = [(i, f"{i} {item}") for i in range(50)] + [
        (None, item),
        (100, item),
        (100, item),
    ]
    clean = [(doc_id, text) for text in EDGE_CASE_TEXTS for doc_id in (None, 100)] + [
        (7, item[:25]),
        (8, item[25:]),
    ]
    df = documents(spark, contaminated + clean)
    leaks = find_leaks(
        df,
        documents(
            spark,
            [(2, item), (1, item), (1, item), (3, None), (None, "absent")],
            ITEMS_SCHEMA,
        ),
    )
    result = flag_contamination(df, leaks).select(
        "doc_id", "contaminated", "n_leaks", "item_id", "similarity"
    )
    expected = [(row[0], True, 2, 1, 1.0) for row in contaminated] + [
        (row[0], False, 0, None, 0.0) for row in clean
    ]
    assert_same_rows(result.collect(), expected)
    assert_same_rows(
        remove_contaminated(df, leaks).collect(), documents(spark, clean).collect()
    )


def test_heavily_duplicated_row_triggers_skew_join(spark, configure):
    item = "which made-up river is longer than the other one"
    clean = [(i, f"text {i}") for i in range(100)] + [(7, "once more")] * 50_000
    df = stage(documents(spark, [*clean, (-1, item)]).repartition(8), "documents")
    leaks = find_leaks(df, documents(spark, [(1, item)], ITEMS_SCHEMA))
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1_000)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1_000)
    for result, n_rows in (flag_contamination(df, leaks), 50_101), (
        remove_contaminated(df, leaks),
        50_100,
    ):
        assert result.toArrow().num_rows == n_rows
        assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()


def test_handles_seeds_frequent_in_both_tables(spark):
    rng = random.Random(1)
    prefix = "which one of the following"
    items = [
        (i, " ".join([prefix, *random_words(rng, 5, "klmnopqrstuvw")]))
        for i in range(1_500)
    ]
    items.append((-1, "ha " * 200))
    rows = [
        (1, f"{prefix} x " * 400),
        (2, "ha " * 50_000),
        (3, f"{prefix} x " * 400 + items[1_400][1]),
    ]
    leaks = find_leaks(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA), min_similarity=1
    )
    assert sorted(leaks.select("doc_id", "item_id", "similarity").collect()) == [
        (2, -1, 1.0),
        (3, 1_400, 1.0),
    ]


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a b c d")]), ([(1, "a b c d")], [])]
)
def test_empty_input_returns_no_leaks(spark, rows, items):
    assert (
        find_leaks(
            documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_job_flags_all_verbatim_copies_and_few_other_documents(spark, medium):
    items = [text for (text,) in table(medium, "benchmark", "text")]
    rows = table(medium, "documents", "doc_id", "text")
    verbatim_ids = {
        doc_id for doc_id, text in rows if any(item in text for item in items)
    }
    result = jobs.flag_benchmark_leaks(spark, medium).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    assert (
        len(result) == len(rows)
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 1.5 * len(verbatim_ids)
    )
