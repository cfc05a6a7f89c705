"""Tests for classifier training, model persistence and label leakage from evaluation data."""

import itertools
import logging
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelftag.functions.draws import rehash
from shelftag.labels import SCORES
from shelftag.models.encoders import NgramBag
from shelftag.models.store import load_classifier
from shelftag.models.tally import EvaluationMetrics
from shelftag.models.training import (
    _encode_and_assign_steps,
    _with_epoch_step,
    _TrainingPass,
    train_epochs,
)
from shelftag.operators.candidates import filter_complete_text
from shelftag.operators.metrics import compute_multilabel_metrics, scored_outcomes
from shelftag.operators.sampling import split_three_ways
from shelftag.operators.sheet import with_truth_mask
from shelftag.plans import datasets, training
from shelftag.plans.extracts_sql import STORE_LABEL_MATRIX
from shelftag.schemas import TAGS
from shelftag.sources.csv_files import read_csv
from shelftag.sources.warehouse import read_table
from tests.comparison import query_duckdb, assert_same_rows
from tests.warehouses import (
    copy_with_transforms,
    read_reviewed_labels,
    read_table_rows,
    write_warehouse,
)


def get_score_vector(row):
    return np.array([row[name] for name in SCORES])


def accuracy(rows, labels):
    return np.mean(
        [(get_score_vector(row) > 0.5) == labels[row.row_id] for row in rows]
    )


def majority_accuracy(train_rows, eval_rows, labels, group_key=lambda row: None):
    labels_by_group = defaultdict(list)
    for row in train_rows:
        labels_by_group[group_key(row)].append(labels[row.row_id])
    majority_labels = {
        key: np.mean(group_labels, axis=0) > 0.5
        for key, group_labels in labels_by_group.items()
    }
    return np.mean(
        [
            majority_labels.get(group_key(row), False) == labels[row.row_id]
            for row in eval_rows
        ]
    )


def filter_rows(rows, **filters):
    return [
        row
        for row in rows
        if all(row[name] == value for name, value in filters.items())
    ]


def with_flags_flipped(source, output_dir, row_ids):
    def flip_labels(rows):
        return [
            (
                (*row[:4], *[int(flag != 1) for flag in row[4:]])
                if row[0] in row_ids
                else row
            )
            for row in rows
        ]

    return copy_with_transforms(source, output_dir, reviewed_stores=flip_labels)


@pytest.mark.parametrize(
    "job",
    [
        training.train_prototype_model,
        training.cross_validate_classifier,
        training.few_shot_classifier,
        training.train_on_augmented_names,
        training.finetune_text_encoder,
    ],
)
@pytest.mark.parametrize("warehouse", ["odd", "empty"])
def test_all_valid_rows_are_scored_and_identical_texts_get_same_scores(
    spark, request, job, warehouse
):
    source = request.getfixturevalue(warehouse)
    rows = job(spark, source, epochs=2).collect()
    assert sorted(row.row_id for row in rows) == sorted(read_reviewed_labels(source))
    assert all(0 <= row[name] <= 1 for row in rows for name in SCORES)
    texts = {row[0]: row[2:4] for row in read_table_rows(source, "reviewed_stores")}
    # Each fold is scored by a separate classifier.
    inputs = [(texts[row.row_id], row.asDict().get("fold")) for row in rows]
    assert len(
        {(key, *get_score_vector(row)) for key, row in zip(inputs, rows)}
    ) == len(set(inputs))


def test_model_beats_store_type_baseline(spark, large, tmp_path):
    rows = training.train_prototype_model(spark, large, str(tmp_path)).collect()
    labels = read_reviewed_labels(large)
    train = filter_rows(rows, split="train")
    test = filter_rows(rows, split="test")
    assert (
        accuracy(test, labels)
        > majority_accuracy(train, test, labels, lambda row: row.storetype) + 0.02
    )
    predictions = [
        (row.id, row.name, row.storetype, *map(int, get_score_vector(row) > 0.5))
        for row in test
    ]
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/test_predictions", TAGS).collect(), predictions
    )


def test_best_epoch_in_history_matches_saved_model(spark, medium, tmp_path):
    history = training.prototype_training_history(
        spark, medium, str(tmp_path)
    ).collect()
    train = filter_rows(history, split="train")
    valid = filter_rows(history, split="valid")
    assert (
        [row.epoch for row in train] == [row.epoch for row in valid] == list(range(20))
    )
    assert train[-1].loss < train[0].loss
    best = max(valid, key=lambda row: (row.cell_accuracy, -row.epoch))
    assert [row.epoch for row in history if row.is_best] == [best.epoch] * 2

    reviewed_df = with_truth_mask(
        filter_complete_text(
            split_three_ways(read_table(spark, medium, "reviewed_stores"), "row_id")
        )
    )
    reloaded = load_classifier(spark, f"{tmp_path}/model")
    metrics_df = compute_multilabel_metrics(
        scored_outcomes(reloaded.with_scores(reviewed_df)), ["split"]
    )
    expected = [
        tuple(row[name] for name in metrics_df.columns)
        for row in history
        if row.is_best
    ]
    assert_same_rows(metrics_df.filter("split <> 'test'").collect(), expected)

    distances = [
        row.distances
        for row in reloaded.with_distances(
            reviewed_df.filter("split = 'train'")
        ).collect()
    ]
    assert reloaded.tensors["norm_mean"][0] == pytest.approx(np.mean(distances, axis=0))
    assert reloaded.tensors["norm_var"][0] == pytest.approx(np.var(distances, axis=0))


def test_no_best_epoch_without_validation_rows(spark, small, tmp_path):
    source = copy_with_transforms(
        small, tmp_path, reviewed_stores=lambda rows: rows[:2]
    )
    history = training.prototype_training_history(spark, source, epochs=3).collect()
    assert not any(row.is_best for row in history)
    assert {row[2:-1] for row in filter_rows(history, split="valid")} == {
        EvaluationMetrics(0)
    }


def test_best_epoch_breaks_ties_by_earliest_epoch():
    history = [
        (EvaluationMetrics(1), EvaluationMetrics(1, cell_accuracy=value))
        for value in (0.0, 0.7, 0.6, 0.7)
    ]
    assert training.best_epoch(history) == 1
    assert training.best_epoch(history[:1]) is None


def test_out_of_fold_scores_beat_majority_baseline(spark, medium, caplog):
    caplog.set_level(logging.INFO, "shelftag")
    rows = training.cross_validate_classifier(spark, medium).collect()
    labels = read_reviewed_labels(medium)
    folds = {
        row.row_id: row.fold for row in datasets.assign_folds(spark, medium).collect()
    }
    assert all(row.fold == folds[row.row_id] for row in rows)
    assert accuracy(rows, labels) > majority_accuracy(rows, rows, labels) + 0.05
    assert (
        "Fold 5: accuracy per epoch" in caplog.text
        and "Best mean accuracy" in caplog.text
    )


def test_fold_without_training_rows_has_null_scores(spark, small, tmp_path):
    source = copy_with_transforms(
        small, tmp_path, reviewed_stores=lambda rows: [(1, "1", "茶", "店", *[1] * 9)]
    )
    assert training.cross_validate_classifier(spark, source, epochs=1).collect() == [
        (1, 1, *[None] * 9)
    ]


def test_few_shot_classifier_beats_majority_baseline(spark, medium):
    rows = training.few_shot_classifier(spark, medium, shots=200).collect()
    labels = read_reviewed_labels(medium)
    support = filter_rows(rows, role="support")
    query = filter_rows(rows, role="query")
    pruned_df = datasets.minimal_support_set(spark, medium, shots=[200]).filter(
        "role = 'support'"
    )
    assert {row.row_id for row in support} == {
        row.row_id for row in pruned_df.collect()
    }
    assert accuracy(query, labels) > majority_accuracy(support, query, labels) + 0.05


def test_only_training_rows_are_augmented(spark, medium):
    rows = training.train_on_augmented_names(spark, medium, epochs=5).collect()
    labels = read_reviewed_labels(medium)
    train = filter_rows(rows, split="train")
    test = filter_rows(rows, split="test")
    assert {(row.split, row.n_examples) for row in rows} == {
        ("train", 7),
        ("train", 1),
        ("valid", 0),
        ("test", 0),
    }
    assert accuracy(test, labels) > majority_accuracy(train, test, labels) + 0.05


@pytest.mark.parametrize(
    "job, judged",
    [
        (training.train_prototype_model, {"split": "test"}),
        (training.train_on_augmented_names, {"split": "test"}),
        (training.cross_validate_classifier, {"fold": 3}),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(spark, small, tmp_path, job, judged):
    expected = filter_rows(job(spark, small, epochs=2).collect(), **judged)
    flipped_source = with_flags_flipped(
        small, tmp_path, {row.row_id for row in expected}
    )
    assert sorted(
        filter_rows(job(spark, flipped_source, epochs=2).collect(), **judged)
    ) == sorted(expected)


def test_partitioning_and_arrow_batch_size_only_affect_rounding(
    spark, large, monkeypatch, configure
):
    monkeypatch.setattr("shelftag.models.training.ROWS_PER_TASK", 1)
    reviewed_df = with_truth_mask(
        filter_complete_text(read_table(spark, large, "reviewed_stores"))
    )
    examples_df = reviewed_df.selectExpr("*", "row_id AS key", "0 AS part")

    def train_weights(df, n_tasks, batch_size):
        monkeypatch.setattr("shelftag.models.training.task_count", lambda _: n_tasks)
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        *_, (last_epoch,) = train_epochs(df, NgramBag(), [1], epochs=2)
        assert last_epoch.train.n_rows == len(read_reviewed_labels(large))
        return np.concatenate(
            [tensor.ravel() for tensor in last_epoch.classifier.tensors.values()]
        )

    expected = train_weights(examples_df, 8, 10_000)
    assert (train_weights(examples_df.repartition(5), 8, 10_000) == expected).all()
    for n_tasks, batch_size in ((1, 777), (64, 100)):
        assert np.allclose(
            train_weights(examples_df, n_tasks, batch_size), expected, rtol=0, atol=1e-8
        )


@pytest.mark.parametrize("steps", [1, 6])
def test_rows_are_sent_to_python_at_most_twice_per_epoch(
    spark, small, monkeypatch, steps
):
    n_sent = spark.sparkContext.accumulator(0)
    visit = _TrainingPass._visit

    def visit_spy(training_pass, batches):
        batches = list(batches)
        n_sent.add(sum(map(len, batches)))
        yield from visit(training_pass, batches)

    monkeypatch.setattr(_TrainingPass, "_visit", visit_spy)
    reviewed_df = with_truth_mask(
        filter_complete_text(read_table(spark, small, "reviewed_stores"))
    )
    n_rows = len(read_reviewed_labels(small))
    examples_df = reviewed_df.selectExpr("*", "row_id AS key", "0 AS part")
    first, second = (
        n_sent.value
        for _ in train_epochs(examples_df, NgramBag(), [1], epochs=2, steps=steps)
    )
    assert n_rows <= second - first < 2 * n_rows


def bytes_sent_per_row(spark, monkeypatch, train_fn):
    """Run ``train_fn`` and return the mean bytes per row that its training passes send to Python."""
    n_rows = spark.sparkContext.accumulator(0)
    n_bytes = spark.sparkContext.accumulator(0)
    visit = _TrainingPass._visit

    def visit_spy(training_pass, batches):
        batches = list(batches)
        n_rows.add(sum(map(len, batches)))
        n_bytes.add(sum(batch.nbytes for batch in batches))
        yield from visit(training_pass, batches)

    monkeypatch.setattr(_TrainingPass, "_visit", visit_spy)
    train_fn()
    return n_bytes.value / n_rows.value


def test_training_pass_reads_two_bytes_per_ngram_and_one_per_label(spark, monkeypatch):
    text_exprs = "repeat('茶', 10) AS name", "'店' AS storetype"
    examples_df = spark.range(500).selectExpr(
        "id AS key", "0 AS part", "5 AS truth", *text_exprs
    )
    size = bytes_sent_per_row(
        spark,
        monkeypatch,
        lambda: list(train_epochs(examples_df, NgramBag(), [1], epochs=1)),
    )
    assert size < 2 * 20 + 9 + 20


@pytest.mark.parametrize("buckets, kind", [(7, "u1"), (8_192, "u2"), (2**31 - 1, "u4")])
def test_feature_hashing_is_consistent_between_training_and_scoring(
    spark, buckets, kind
):
    texts = [
        "".join(chars)
        for size in range(4)
        for chars in itertools.product(" a\n\0é茶😀", repeat=size)
    ]
    df = spark.createDataFrame(
        zip(texts, reversed(texts)), "name string, storetype string"
    )
    encoder = NgramBag(buckets)
    for features, packed in df.select(
        encoder.features(df), encoder.compact_features(df)
    ).collect():
        assert [np.frombuffer(buffer, kind).tolist() for buffer in packed] == features


def test_bundled_and_unbundled_rows_train_same_model(spark, monkeypatch):
    text_exprs = "concat('茶', id * id) AS name", "concat('店', id % 3) AS storetype"
    examples_df = spark.range(300).selectExpr(
        "id AS key", "int(id % 4) AS part", "int(id) AS truth", *text_exprs
    )
    monkeypatch.setattr("shelftag.models.training.BUNDLE_BYTES", 1_000)
    *_, (bundled,) = train_epochs(examples_df, NgramBag(), [1], epochs=2)
    monkeypatch.setattr("shelftag.models.training.BUNDLED_UP_TO_STEPS", 0)
    *_, (unbundled,) = train_epochs(examples_df, NgramBag(), [1], epochs=2)
    assert [*bundled.train, *bundled.valid] == pytest.approx(
        [*unbundled.train, *unbundled.valid]
    )
    for name, tensor in unbundled.classifier.tensors.items():
        assert np.allclose(bundled.classifier.tensors[name], tensor, rtol=0, atol=1e-9)


def test_high_shuffle_partition_count_does_not_create_small_tasks(
    spark, monkeypatch, configure
):
    cores = spark.sparkContext.defaultParallelism
    n_tasks = spark.sparkContext.accumulator(0)
    visit = _TrainingPass._visit
    configure("spark.sql.shuffle.partitions", 4 * cores)
    monkeypatch.setattr("shelftag.models.training.ROWS_PER_TASK", 10)
    monkeypatch.setattr(
        _TrainingPass,
        "_visit",
        lambda training_pass, batches: n_tasks.add(1) or visit(training_pass, batches),
    )
    text_exprs = "'a' AS name", "'b' AS storetype"
    examples_df = spark.range(100 * cores).selectExpr(
        "id AS key", "0 AS part", "5 AS truth", *text_exprs
    )
    ((epoch,),) = train_epochs(examples_df, NgramBag(), [1], epochs=1, steps=1)
    assert epoch.train.n_rows == 100 * cores and n_tasks.value == 3 * cores


def test_minibatches_partition_rows_and_prune_cache_scans(spark, configure):
    configure("spark.sql.inMemoryColumnarStorage.batchSize", 10)
    configure("spark.sql.adaptive.enabled", False)
    examples_df = spark.range(8_000).selectExpr(
        "id AS key", "0 AS part", "0 AS truth", "'a' AS name", "'b' AS storetype"
    )
    assigned_df = _encode_and_assign_steps(
        examples_df, NgramBag(), seed=1, epochs=2, steps=8, tasks=2
    )
    sizes = []
    with _with_epoch_step(assigned_df, epoch=1, steps=8) as cached_df:
        for step in range(8):
            batch_df = _TrainingPass([], step, measures=False).rows_of(cached_df)
            sizes.append(len(batch_df.collect()))
            scan = batch_df._jdf.queryExecution().executedPlan().collectLeaves().head()
            assert scan.metrics().apply("numOutputRows").value() < 1.1 * sizes[-1]
    assert (
        sum(sizes) == 8_000
        and max(sizes) < 1_100
        and assigned_df.filter("step_0 = step_1").count() < 1_100
    )


def test_rehash_matches_multiply_shift_hash(spark):
    factor = int(np.random.default_rng([1, 2]).integers(1 << 63, dtype=np.uint64)) | 1
    df = spark.range(500).selectExpr(
        "explode(array(xxhash64(id), shiftleft(-1L, 63), -1L)) AS lot"
    )
    assert all(
        hashed == x * factor % 2**64 >> 32
        for x, hashed in df.selectExpr("lot", rehash("lot", 1, 2)).collect()
    )


def test_full_support_set_meets_size_and_accuracy_thresholds(spark, large):
    rows = training.few_shot_classifier(spark, large).collect()
    labels = read_reviewed_labels(large)
    support = filter_rows(rows, role="support")
    query = filter_rows(rows, role="query")
    assert len(support) >= 2_000 and len(query) >= 10_000
    assert all(
        accuracy(subset, labels) > majority_accuracy(support, subset, labels)
        for subset in (support, query)
    )


def test_query_labels_do_not_leak_after_support_set_sampling(spark, small, monkeypatch):
    expected = training.few_shot_classifier(spark, small, shots=10, epochs=2).collect()
    sample = training.with_support_set

    def sample_and_flip_labels(*args):
        return sample(*args).withColumn(
            "truth", F.expr("if(NOT spare, truth, truth ^ 511)")
        )

    monkeypatch.setattr(training, "with_support_set", sample_and_flip_labels)
    assert sorted(
        training.few_shot_classifier(spark, small, shots=10, epochs=2).collect()
    ) == sorted(expected)


def test_model_trains_on_and_persists_label_list_of_any_length(spark, tmp_path):
    labels = ["啤酒", "it's tea", *(f"unsold {i}" for i in range(68))]
    categories = [("酒馆", "啤酒"), ("茶室", "it's tea")]
    tables = {
        "stores": [
            (str(i), f"{i}{categories[i % 2][0]}", None, None, "店", None, None)
            for i in range(200)
        ]
        + [
            ("0", "", None, None, "店", None, None),
            ("1", "茶", None, None, None, None, None),
        ],
        "store_skus": [(str(i), str(i % 2)) for i in range(200)],
        "sku_labels": [
            (None, None, "name", str(i), label)
            for i, (_, label) in enumerate(categories)
        ],
    }
    source = write_warehouse(tmp_path / "source", tables)
    output = str(tmp_path / "output")
    result_df = training.train_on_product_labels(
        spark, source, output, labels=labels, epochs=3, ngram_buckets=999
    )
    rows = result_df.collect()
    assert Counter(row.split for row in rows) == {"train": 160, "valid": 20, "test": 20}
    for row in rows:
        assert (
            row.truth
            == [1 - int(row.id) % 2, int(row.id) % 2, *[0] * 68]
            == [score > 0.5 for score in row.scores]
        )
    reloaded = load_classifier(spark, f"{output}/model")
    assert (reloaded.labels, reloaded.encoder.buckets) == (tuple(labels), 999)
    assert_same_rows(reloaded.with_score_list(result_df.drop("scores")).collect(), rows)


@pytest.mark.parametrize("warehouse", ["odd", "empty"])
def test_product_labels_match_label_matrix(spark, request, warehouse):
    source = request.getfixturevalue(warehouse)
    matrix = query_duckdb(
        source,
        f"SELECT id, name, appcode, storetype, drink_label FROM ({STORE_LABEL_MATRIX})",
    )[1]
    expected = [
        (*row[:4], [int(label in row[4]) for label in training.PRODUCT_LABELS])
        for row in matrix
        if row[1]
    ]
    result_df = training.train_on_product_labels(spark, source, epochs=1)
    assert_same_rows(result_df.drop("split", "scores").collect(), expected)
