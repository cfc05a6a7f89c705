"""Tests that run jobs on small synthetic tables and compare the output with hand-computed results."""

import math

import pytest

from shelftag.cli import discover_jobs
from shelftag.labels import LABELS
from tests.comparison import assert_same_rows
from tests.warehouses import write_warehouse

PLANT, JUICE = LABELS[0].value, LABELS[1].value
NAN = math.nan


def scores(store_id, model, name, storetype, plant, juice):
    return store_id, model, name, storetype, plant, juice, *[None] * 7


def make_reviewed_row(row_id, store_id, name, storetype, plant, juice):
    return row_id, store_id, name, storetype, plant, juice, *[0] * 7


def document(index):
    """Build one of 40 store rows. Tea names contain T (half also t), water names W (half also w), half of each e."""
    word_flags = {
        "all": 1,
        "T": index < 20,
        "W": index >= 20,
        "t": index < 10,
        "w": index >= 30,
        "e": index % 2,
    }
    name = " ".join(
        word for word, is_used in {**word_flags, "rare": index < 9}.items() if is_used
    )
    return str(index), name, None, None, "tea" if index < 20 else "water", None, None


def tensor(name, rows):
    return [
        (name, row_no, [float(value) for value in row])
        for row_no, row in enumerate(rows)
    ]


def make_saved_model():
    """Build model tables that embed a name as [1 + the value of its first token, 0, ..., 0]."""
    token_values = {"[PAD]": 0, "[CLS]": 0, "[SEP]": 0, "[UNK]": 7, "茶": 1, "水": 4}
    projection = [[column == 16 for column in range(224)]] + [[0] * 224] * 127
    weights = tensor("projection", projection) + tensor(
        "projection_bias", [[1] + [0] * 127]
    )
    weights += tensor("prototypes", [[0] * 128] * 9) + tensor("head", [[0] * 9] * 9)
    for name in ("norm_mean", "norm_var", "norm_scale", "norm_shift", "head_bias"):
        weights += tensor(name, [[1] * 9])
    vocabulary = [
        (token, i, [float(value)] + [0.0] * 15)
        for i, (token, value) in enumerate(token_values.items())
    ]
    return {"token_vocab": vocabulary, "model_weights": weights}


TABLES = {
    "model_scores": [
        scores("a", "proto", "茶", "x", 0.75, 0.25),
        scores("a", "proto", "茶", "y", 0.25, 0.75),
        scores("b", "proto", "", "x", 1.0, 0.0),
        scores("c", "proto", "水果😀", None, 0.0, NAN),
        scores("a", "sim", "茶", "x", 0.5, 0.5),
        scores("b", "sim", "茶", "x", 0.75, None),
        scores("d", "sim", "茶", "x", 1.0, 1.0),
        scores("a", "textcnn", "茶", "x", 0.0, 0.5),
        scores("b", "textcnn", "茶", "x", 0.0, 0.5),
    ],
    "reviewed_stores": [
        make_reviewed_row(1, "a", "茶", "x", 1, 1),
        make_reviewed_row(2, "b", "水", "x", 11, None),
        make_reviewed_row(4, "c", '茶 "b",\n', " ", 1, 0),
        make_reviewed_row(7, "", "", "x", 1, 1),
    ],
    "sku_labels": [
        (None, None, "name", "p", PLANT),
        (None, None, "", "j", JUICE),
        (None, None, None, "unnamed", PLANT),
        (None, None, "name", "blank", ""),
        (None, None, "name", "beer", "啤酒"),
    ],
    "store_skus": [
        *[
            ("a", "p"),
            ("a", "p"),
            ("b", "p"),
            ("b", "j"),
            ("c", "blank"),
            ("c", "unnamed"),
            ("d", "p"),
        ],
        *[("", "beer"), ("a", "new"), ("a", "new"), ("b", "new"), ("a", "")],
    ],
    "candidate_stores": [
        ("1", name, None, "x", None, None) for name in ("茶", "茶", " 水茶", "?", "")
    ],
    "stores": [document(i) for i in [*range(40), 0]],
    **make_saved_model(),
}
# Gain ratio of t: information gain of 1 - 0.75 * H(1/3) bits over split information of H(1/4) bits.
HALF_TYPE_RATIO = 0.3112781244591328 / 0.8112781244591328

# Each case is (job name, row filter, selected columns, expected rows).
EXAMPLES = [
    # An empty id is a valid join key: it matches the beer SKU, so its row is included.
    (
        "review_changes_by_label",
        "label IN ('plant', 'juice')",
        "*",
        [("plant", 1, 1, 2, 0), ("juice", 0, 1, 2, 1)],
    ),
    (
        "products_awaiting_labels",
        "true",
        "*",
        [
            ("unnamed", "unnamed", 1, 1),
            ("blank", "unlabelled", 1, 1),
            ("beer", "unknown_label", 1, 0),
            ("new", "absent", 3, 2),
        ],
    ),
    (
        "load_training_files",
        "true",
        "*",
        [
            (1, "a", "茶", "x", [1, 1] + [0] * 7),
            (2, "b", "水", "x", [0] * 9),
            (4, "c", '茶 "b",\n', " ", [1] + [0] * 8),
        ],
    ),
    (
        "prune_vocabulary",
        "true",
        "*",
        [(word, 20, 0.5) for word in "TWe"] + [(word, 10, 0.25) for word in "tw"],
    ),
    (
        "select_category_features",
        "category = 'tea'",
        "position word n_docs gain_ratio",
        [(1, "T", 20, 1.0), (2, "t", 10, HALF_TYPE_RATIO)],
    ),
    (
        "embed_store_text",
        "true",
        "name embedding",
        [
            (name, [first] + [0.0] * 127)
            for name, first in {"茶": 2.0, " 水茶": 5.0, "?": 8.0}.items()
        ],
    ),
    (
        "normalize_distances",
        "label = 'tea'",
        "row_id distance mean_distance var_distance normalized",
        [
            (row_id, dist, 3.0, 2.0, (dist - 3) / 2.00001**0.5)
            for row_id, dist in [(1, 2.0), (2, 5.0), (4, 2.0)]
        ],
    ),
    (
        "init_prototypes",
        "label IN ('plant', 'juice', 'tea')",
        "label n_positive prototype[0]",
        [("plant", 2, 2.0), ("juice", 1, 2.0), ("tea", 0, None)],
    ),
    (
        "threshold_scores",
        "model = 'sim' OR id = 'c'",
        "id pred_plant pred_juice n_labels",
        [("a", 0, 0, 0), ("b", 1, 0, 1), ("c", 0, 0, 0), ("d", 1, 1, 2)],
    ),
    (
        "binary_metrics_by_label",
        "model = 'proto' AND label IN ('plant', 'tea')",
        "*",
        [
            ("proto", "plant", 1, 1, 1, 0, 1 / 3, 0.5, 0.5, 0.5),
            ("proto", "tea", 0, 0, 0, 3, 1.0, None, None, None),
        ],
    ),
    (
        "multilabel_metrics",
        "model <> 'textcnn'",
        "*",
        [
            ("proto", 3, 25 / 27, 2 / 3, 2 / 3, 2 / 3),
            ("sim", 2, 15 / 18, 0.0, 0.0, 0.0),
        ],
    ),
    # The per-cell losses for sim are ln 2 and ln 4 with weight 2/3, and ln 2 with weight 1/3.
    (
        "weighted_log_loss",
        "model = 'sim'",
        "*",
        [("sim", 3, 4 / 3 * math.log(2), 7 / 9 * math.log(2))],
    ),
    (
        "profile_score_columns",
        "model = 'proto' AND label IN ('juice', 'tea')",
        "*",
        [
            (
                "proto",
                "juice",
                4,
                1,
                3,
                1,
                0.0,
                0.75,
                1 / 3,
                (7 / 48) ** 0.5,
                0.125,
                0.25,
                0.5,
            ),
            ("proto", "tea", 4, 4, 0, 0, *[None] * 7),
        ],
    ),
    (
        "profile_score_histograms",
        "model = 'sim' AND label = 'juice' AND (n_rows > 0 OR bin = 24)",
        "bin n_rows share",
        [(24, 0, 0.0), (25, 1, 0.5), (49, 1, 0.5)],
    ),
    (
        "profile_score_correlations",
        "label_a = 'plant' AND label_b = 'juice'",
        "model n_rows correlation",
        [("proto", 3, -1.0), ("sim", 2, 1.0), ("textcnn", 2, None)],
    ),
    (
        "profile_text_columns",
        "model = 'proto' AND column_name = 'name'",
        "*",
        [("proto", "name", 4, 1, 2, 1, 1, 3, 5 / 3, "水果😀", "茶")],
    ),
    (
        "sum_aligned_scores",
        "true",
        "id n_models sum_plant sum_juice",
        [
            ("a", 2, 1.25, 1.25),
            ("b", 2, 1.75, None),
            ("c", 1, None, None),
            ("d", 1, None, None),
        ],
    ),
    (
        "compare_vote_with_models",
        "label = 'plant'",
        "predictor n_rows n_correct f1 is_best",
        [
            ("proto", 2, 1, 2 / 3, True),
            ("sim", 2, 0, 0.0, False),
            ("textcnn", 2, 1, 0.0, True),
            ("vote2", 2, 1, 2 / 3, True),
            ("vote3", 2, 0, 0.0, False),
        ],
    ),
    (
        "model_disagreement_by_storetype",
        "true",
        "*",
        [("x", "plant", 1, 1, 0, 0, 0.5), ("x", "juice", 0, 1, 0, 0, 1.0)],
    ),
    (
        "vote_recall_on_known_labels",
        "label IN ('plant', 'juice', 'tea')",
        "*",
        [("plant", 3, 2, 0, 2 / 3), ("juice", 1, 0, 1, 0.0), ("tea", 0, 0, 0, None)],
    ),
]


@pytest.fixture(scope="module")
def worked(tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize(
    "job, rows, columns, expected", EXAMPLES, ids=[example[0] for example in EXAMPLES]
)
def test_worked_example(spark, worked, job, rows, columns, expected):
    assert_same_rows(
        discover_jobs()[job](spark, worked)
        .filter(rows)
        .selectExpr(*columns.split())
        .collect(),
        expected,
    )
