"""Test that splits, samples, batches and support sets have exact sizes and are reproducible."""

from collections import Counter

import numpy as np
import pytest

from shelftag.labels import KEYS, N_LABELS
from shelftag.operators import sampling
from shelftag.operators.support_sets import with_support_set
from shelftag.plans import datasets
from shelftag.schemas import REVIEW_SHEET
from shelftag.sources.csv_files import read_csv
from tests.comparison import assert_same_rows
from tests.warehouses import create_df, read_reviewed_labels, read_table_rows


def counts(df, column):
    return Counter(row[column] for row in df.collect())


@pytest.mark.parametrize(
    "n_rows, sizes",
    [
        (100, (80, 10, 10)),
        (25, (20, 2, 3)),
        (15, (12, 2, 1)),
        (3, (2, 0, 1)),
        (1, (1, 0, 0)),
    ],
)
def test_three_way_split_sizes(spark, n_rows, sizes):
    split_counts = counts(sampling.split_three_ways(spark.range(n_rows), "id"), "split")
    assert tuple(split_counts[split] for split in sampling.SPLITS) == sizes


@pytest.mark.parametrize("n_rows, held_out", [(11, 3), (15, 3), (1, 1)])
def test_holdout_size_rounds_up(spark, n_rows, held_out):
    assert (
        counts(sampling.split_holdout(spark.range(n_rows), "id", 23), "split")[
            "holdout"
        ]
        == held_out
    )


@pytest.mark.parametrize(
    "n_rows, fraction, size", [(5, 0.5, 2), (7, 0.5, 4), (9, 0.0, 0), (9, 1.0, 9)]
)
def test_sample_size_rounds_half_to_even(spark, n_rows, fraction, size):
    assert (
        counts(
            sampling.with_sample_flag(spark.range(n_rows), "id", fraction), "sampled"
        )[True]
        == size
    )


@pytest.mark.parametrize("n_rows, sizes", [(12, [3, 3, 2, 2, 2]), (3, [1, 1, 1, 0, 0])])
def test_remainder_rows_are_assigned_to_first_folds(spark, n_rows, sizes):
    fold_counts = counts(sampling.with_fold(spark.range(n_rows), "id"), "fold")
    assert [fold_counts[fold] for fold in range(1, 6)] == sizes


def test_samples_have_no_position_bias_and_are_independent_across_seeds(spark):
    first_ids, second_ids = (
        {
            row.id
            for row in sampling.with_sample_flag(spark.range(10_000), "id", 0.2, seed)
            .filter("sampled")
            .collect()
        }
        for seed in (1, 2)
    )
    assert np.mean(list(first_ids)) == pytest.approx(5_000, abs=250)
    assert len(first_ids & second_ids) == pytest.approx(400, abs=70)


def test_split_files_contain_each_reviewed_row_once(spark, source, tmp_path):
    output = str(tmp_path / "splits")
    datasets.split_train_valid_test(spark, source, output, seed=1)
    splits = {
        row.row_id: row.split
        for row in datasets.split_train_valid_test(spark, source, output).collect()
    }
    reviewed_rows = read_table_rows(source, "reviewed_stores")
    for split in sampling.SPLITS:
        actual = read_csv(spark, f"{output}/split={split}", REVIEW_SHEET).collect()
        assert_same_rows(
            actual, [row for row in reviewed_rows if splits[row[0]] == split]
        )


def test_exact_fraction_samples_distinct_ids(spark, source):
    rows = datasets.sample_exact_fraction(spark, source).collect()
    id_counts = Counter(row[0] for row in read_table_rows(source, "candidate_stores"))
    assert sorted((row.id, row.n_rows) for row in rows) == sorted(id_counts.items())
    assert sum(row.sampled for row in rows) == round(len(id_counts) / 5)


def test_batches_are_full_and_reshuffled_each_epoch(spark, source):
    row_ids = sorted(read_reviewed_labels(source))
    rows = (
        datasets.assign_training_batches(spark, source)
        .orderBy("epoch", "position")
        .collect()
    )
    epochs = rows[: len(row_ids)], rows[len(row_ids) :]
    for epoch, epoch_rows in enumerate(epochs):
        assert sorted(row.row_id for row in epoch_rows) == row_ids
        expected = [
            (epoch, i, i // 16 if i < len(row_ids) // 16 * 16 else None)
            for i in range(len(row_ids))
        ]
        assert [(row.epoch, row.position, row.batch) for row in epoch_rows] == expected
    assert sum(first.row_id == second.row_id for first, second in zip(*epochs)) < 8


def test_support_sets_follow_sampling_and_pruning_rules(spark, source):
    true_labels = read_reviewed_labels(source)
    shots = [1, 10, 60, 2000]
    rows = datasets.minimal_support_set(spark, source, shots=shots).collect()
    for k in shots:
        assert sorted(row.row_id for row in rows if row.k == k) == sorted(true_labels)
        sampled = sorted(
            (row for row in rows if row.k == k and row.draw_no),
            key=lambda row: row.draw_no,
        )
        assert [row.draw_no for row in sampled] == list(range(1, len(sampled) + 1))

        label_counts = np.zeros(N_LABELS, int)
        sampled_iter = iter(sampled)
        for label, key in enumerate(KEYS):
            while label_counts[label] < min(
                k, sum(flags[label] for flags in true_labels.values())
            ):
                row = next(sampled_iter)
                assert row.drawn_for == key and true_labels[row.row_id][label]
                label_counts += true_labels[row.row_id]
        assert next(sampled_iter, None) is None

        for row in sampled:
            can_prune = all(label_counts[true_labels[row.row_id]] - 1 >= k)
            assert row.role == ("pruned" if can_prune else "support")
            label_counts -= true_labels[row.row_id] * can_prune

    assert all(
        (row.role == "query") == (row.draw_no is None) == (row.drawn_for is None)
        for row in rows
    )
    unpruned = [
        (row.k, row.row_id, row.role.replace("pruned", "support"), row.drawn_for)
        for row in rows
    ]
    assert_same_rows(
        datasets.sample_support_set(spark, source, shots=shots).collect(), unpruned
    )


def test_support_set_rejects_out_of_range_k(spark):
    with pytest.raises(ValueError, match="k must lie"):
        with_support_set(create_df(spark, "row_id bigint, truth int", []), 10**9)


@pytest.mark.parametrize(
    "job",
    [
        datasets.split_train_valid_test,
        datasets.sample_exact_fraction,
        datasets.assign_training_batches,
        datasets.minimal_support_set,
        datasets.assign_folds,
    ],
)
def test_output_is_independent_of_row_order_and_partitioning(
    spark, small, small_reordered, configure, job
):
    expected = job(spark, small).collect()
    configure("spark.sql.shuffle.partitions", 37)
    assert_same_rows(job(spark, small_reordered).collect(), expected)
