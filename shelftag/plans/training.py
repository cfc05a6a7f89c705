"""Jobs that train the prototype classifier on the reviewed stores.

Jobs that persist a model save it under ``output/model`` and reload it from there for scoring.
``steps`` is the number of global mini-batches per epoch. ``ngram_buckets`` and ``ngram_width`` set the size
of the hashed n-gram embedding table. No other training setting depends on the data volume.
"""

import functools
import logging
import statistics
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftag.functions.draws import SEED
from shelftag.functions.text import digest, has_words
from shelftag.functions.wide import elements
from shelftag.labels import KEYS, LABELS, SCORES
from shelftag.models.classifier import with_scores_by_part
from shelftag.models.encoders import (
    NGRAM_BUCKETS,
    NGRAM_WIDTH,
    NgramBag,
    TrainableEncoder,
)
from shelftag.models.pretrained import text_vectors, with_stored_vectors
from shelftag.models.small_batches import (
    BATCH_SIZE,
    ROWS_PER_WORKER,
    LEARNING_RATE,
    TrainingSchedule,
    MiniBatchTrainer,
)
from shelftag.models.store import (
    load_classifier,
    load_pretrained_encoder,
    save_classifier,
)
from shelftag.models.tally import EvaluationMetrics
from shelftag.models.training import EPOCHS, STEPS_PER_EPOCH, Epoch, train_epochs
from shelftag.operators import augmentation, label_matrix, products, sampling
from shelftag.operators.candidates import filter_complete_text
from shelftag.operators.grouping import aggregate
from shelftag.operators.sheet import with_truth_mask
from shelftag.operators.support_sets import with_support_set
from shelftag.operators.voting import with_tags
from shelftag.plans.augmentation import with_words_and_synonyms
from shelftag.plans.datasets import split_train_valid_test
from shelftag.plans.reporting import (
    log_array_metrics,
    log_metrics,
    materialise_complete_text,
)
from shelftag.schemas import IDENTITY_COLUMNS, REVIEW_SHEET, TAGS
from shelftag.scratch import checkpoint, new_scratch_path
from shelftag.sizing import repartition_if_small
from shelftag.sources.csv_files import read_csv, write_csv
from shelftag.sources.files import export_parquet
from shelftag.sources.warehouse import read_table, read_tables

log = logging.getLogger(__name__)

FOLD_EPOCHS = 5
SUPPORT_SHOTS = 2000
# The nine drink categories as spelled in the label table, followed by beer and powdered drinks.
PRODUCT_LABELS = (*(label.value for label in LABELS), "啤酒", "固体饮料")

# One (training metrics, validation metrics) pair per epoch.
History = list[tuple[EvaluationMetrics, EvaluationMetrics]]


def train_prototype_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    splits: str | None = None,
    epochs: int = EPOCHS,
    steps: int = STEPS_PER_EPOCH,
    ngram_buckets: int = NGRAM_BUCKETS,
    ngram_width: int = NGRAM_WIDTH,
    seed: int = SEED,
) -> DataFrame:
    """Train the classifier that predicts the nine labels from name and store type, and save its best epoch.

    ``splits`` is an output path of :func:`split_train_valid_test`. If omitted, the reviewed stores are split first.
    Binary predictions for the test split are written to ``output/test_predictions``. Returns scores for every row.
    """
    output = output or new_scratch_path(spark, "classifier")
    if splits is None:
        splits = f"{output}/splits"
        split_train_valid_test(spark, source, splits, seed=seed)
    df = _read_split_files(spark, splits)
    fit_best_epoch(
        df, NgramBag(ngram_buckets, ngram_width), f"{output}/model", epochs, seed, steps
    )
    scored_df = checkpoint(
        load_classifier(spark, f"{output}/model").with_scores(repartition_if_small(df))
    )
    test_df = scored_df.filter("split = 'test'")
    log_metrics(test_df, "Test rows")
    write_csv(with_tags(test_df).select(TAGS.names), f"{output}/test_predictions")
    return scored_df.select("row_id", *IDENTITY_COLUMNS, "split", *SCORES)


def prototype_training_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    epochs: int = EPOCHS,
    steps: int = STEPS_PER_EPOCH,
    ngram_buckets: int = NGRAM_BUCKETS,
    ngram_width: int = NGRAM_WIDTH,
    seed: int = SEED,
) -> DataFrame:
    """Train the classifier and return its loss and metrics per epoch, flagging the best epoch."""
    output = output or new_scratch_path(spark, "classifier")
    df = _split_reviewed_stores(spark, source, seed)
    history = fit_best_epoch(
        df, NgramBag(ngram_buckets, ngram_width), f"{output}/model", epochs, seed, steps
    )
    best_epoch_no = best_epoch(history)
    records = [
        {
            "epoch": epoch_no,
            "split": split,
            **metrics._asdict(),
            "is_best": epoch_no == best_epoch_no,
        }
        for epoch_no, epoch_metrics in enumerate(history)
        for split, metrics in zip(sampling.SPLITS, epoch_metrics)
    ]
    metrics_ddl = ", ".join(f"{name} double" for name in EvaluationMetrics._fields[1:])
    schema = f"epoch int, split string, n_rows bigint, {metrics_ddl}, is_best boolean"
    return spark.createDataFrame(pa.Table.from_pylist(records), schema)


def cross_validate_classifier(
    spark: SparkSession,
    source: str,
    *,
    folds: int = sampling.NUM_FOLDS,
    epochs: int = FOLD_EPOCHS,
    steps: int = STEPS_PER_EPOCH,
    ngram_buckets: int = NGRAM_BUCKETS,
    ngram_width: int = NGRAM_WIDTH,
    seed: int = SEED,
) -> DataFrame:
    """Return out-of-fold scores, which a stacker can train on without label leakage.

    Each fold is scored by a classifier trained on the other folds. All classifiers are trained together,
    in one pass per epoch.
    """
    reviewed_df = sampling.with_fold(
        read_table(spark, source, "reviewed_stores"), "row_id", folds
    )
    df = with_truth_mask(filter_complete_text(reviewed_df))
    fold_ids = range(1, folds + 1)
    examples_df = df.withColumnsRenamed({"row_id": "key", "fold": "part"})
    accuracies_by_fold: dict[int, list[float]] = {}
    for fold_results in train_epochs(
        examples_df, NgramBag(ngram_buckets, ngram_width), fold_ids, epochs, seed, steps
    ):
        for fold, epoch in zip(fold_ids, fold_results):
            if epoch.valid.n_rows:
                accuracies_by_fold.setdefault(fold, []).append(
                    epoch.valid.cell_accuracy
                )
    for fold, accuracies in accuracies_by_fold.items():
        log.info(
            "Fold %d: accuracy per epoch %s, mean %.4f",
            fold,
            accuracies,
            statistics.mean(accuracies),
        )
    log.info(
        "Best mean accuracy: %s",
        max(map(statistics.mean, accuracies_by_fold.values()), default=None),
    )

    classifiers = {
        fold: epoch.classifier for fold, epoch in zip(fold_ids, fold_results)
    }
    was_trained = F.col("fold").isin(
        [fold for fold, epoch in zip(fold_ids, fold_results) if epoch.train.n_rows]
    )
    scored_df = with_scores_by_part(repartition_if_small(df), "fold", classifiers)
    return scored_df.select(
        "row_id",
        "fold",
        *[F.when(was_trained, F.col(name)).alias(name) for name in SCORES],
    )


def few_shot_classifier(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    shots: int = SUPPORT_SHOTS,
    epochs: int = EPOCHS,
    steps: int = STEPS_PER_EPOCH,
    ngram_buckets: int = NGRAM_BUCKETS,
    ngram_width: int = NGRAM_WIDTH,
    seed: int = SEED,
) -> DataFrame:
    """Train the classifier on a pruned k-shot support set only, then score both support and query rows."""
    model_path = f"{output or new_scratch_path(spark, 'classifier')}/model"
    reviewed_df = with_truth_mask(
        filter_complete_text(read_table(spark, source, "reviewed_stores"))
    )
    role = F.expr("if(NOT spare, 'support', 'query')")
    df = checkpoint(
        with_support_set(repartition_if_small(reviewed_df), shots, seed).withColumn(
            "role", role
        )
    )
    support_df = df.filter("role = 'support'").withColumn("split", F.lit("train"))
    fit_best_epoch(
        support_df,
        NgramBag(ngram_buckets, ngram_width),
        model_path,
        epochs,
        seed,
        steps,
    )
    scored_df = load_classifier(spark, model_path).with_scores(df)
    log_metrics(scored_df.filter("role = 'query'"), "Query rows")
    return scored_df.select("row_id", "role", *SCORES)


def train_on_augmented_names(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    num_aug: float = augmentation.NUM_AUG,
    epochs: int = EPOCHS,
    steps: int = STEPS_PER_EPOCH,
    ngram_buckets: int = NGRAM_BUCKETS,
    ngram_width: int = NGRAM_WIDTH,
    seed: int = SEED,
) -> DataFrame:
    """Train the classifier on augmented training names and evaluate it on unaugmented test names."""
    model_path = f"{output or new_scratch_path(spark, 'classifier')}/model"
    df = _split_reviewed_stores(spark, source, seed)
    augment_filter = f"split = 'train' AND {has_words('name')}"
    tokenized_df = with_words_and_synonyms(
        repartition_if_small(df.filter(augment_filter)), source
    )
    variants_df = augmentation.generate_variants(
        tokenized_df, num_aug, seed=seed
    ).withColumns(
        {
            "name": F.expr("array_join(augmented, ' ')"),
            "copy": F.expr("concat(technique, variant)"),
        }
    )
    unaugmented_df = df.filter(f"NOT ({augment_filter})").withColumn("copy", F.lit(""))
    examples_df = checkpoint(
        unaugmented_df.union(variants_df.select(unaugmented_df.columns))
    )
    fit_best_epoch(
        examples_df,
        NgramBag(ngram_buckets, ngram_width),
        model_path,
        epochs,
        seed,
        steps,
        key=["row_id", "copy"],
    )

    scored_df = load_classifier(spark, model_path).with_scores(repartition_if_small(df))
    log_metrics(scored_df.filter("split = 'test'"), "Test rows")
    example_counts_df = examples_df.groupBy("row_id").agg(
        F.expr("CAST(count_if(split = 'train') AS int) AS n_examples")
    )
    return scored_df.join(example_counts_df, "row_id").select(
        "row_id", "split", "n_examples", *SCORES
    )


def finetune_text_encoder(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    encoder: str | None = None,
    vectors: str | None = None,
    splits: str | None = None,
    epochs: int = EPOCHS,
    steps: int = STEPS_PER_EPOCH,
    seed: int = SEED,
) -> DataFrame:
    """Train the classifier jointly with the last layer of a pretrained encoder, keeping the other layers frozen.

    ``encoder`` is an ONNX encoder directory or a saved classifier, and defaults to the warehouse's. The frozen
    layers run once per distinct text, or are skipped if ``vectors`` points to their precomputed output.
    ``splits`` is an output path of :func:`split_train_valid_test`. If omitted, the reviewed stores are split here.
    """
    model_path = f"{output or new_scratch_path(spark, 'classifier')}/model"
    pretrained_encoder = load_pretrained_encoder(spark, encoder or source)
    df = (
        _read_split_files(spark, splits)
        if splits
        else _split_reviewed_stores(spark, source, seed)
    )
    if vectors:
        vectors_df = spark.read.parquet(vectors)
    else:
        vectors_df = text_vectors(df, pretrained_encoder, compact=True).drop(
            "embedding"
        )
        vectors_df = export_parquet(vectors_df, new_scratch_path(spark, "text-vectors"))
    df = checkpoint(with_stored_vectors(repartition_if_small(df), vectors_df))
    fit_best_epoch(df, pretrained_encoder, model_path, epochs, seed, steps)
    scored_df = load_classifier(spark, model_path, pretrained_encoder).with_scores(df)
    log_metrics(scored_df.filter("split = 'test'"), "Test rows")
    return scored_df.select("row_id", *IDENTITY_COLUMNS, "split", *SCORES)


def continue_training_saved_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
    splits: str | None = None,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    learning_rate: float = LEARNING_RATE,
    lane_rows: int = ROWS_PER_WORKER,
    seed: int = SEED,
) -> DataFrame:
    """Fine-tune a saved classifier on the reviewed stores, with one Adam update per mini-batch.

    Training starts from the weights of ``model``, by default the warehouse's, and keeps its embeddings frozen.
    Workers run in parallel, each processing the batches of up to ``lane_rows`` rows sequentially. The scoring
    jobs accept ``output/model`` as a drop-in replacement for the initial model. Returns scores for every row.
    """
    model_path = f"{output or new_scratch_path(spark, 'classifier')}/model"
    schedule = TrainingSchedule(epochs, batch_size, learning_rate, lane_rows, seed)
    initial_classifier = load_classifier(spark, model or source)
    df = (
        _read_split_files(spark, splits)
        if splits
        else _split_reviewed_stores(spark, source, seed)
    )
    trainer = MiniBatchTrainer(_examples(df, ["row_id"]), initial_classifier, schedule)
    _save_best_epoch(spark, trainer.epochs(), epochs, model_path)
    scored_df = load_classifier(spark, model_path).with_scores(repartition_if_small(df))
    log_metrics(scored_df.filter("split = 'test'"), "Test rows")
    n_updates = F.lit(trainer.n_updates).cast("bigint").alias("n_updates")
    return scored_df.select("row_id", *IDENTITY_COLUMNS, "split", n_updates, *SCORES)


def train_on_product_labels(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    labels: Sequence[str] = PRODUCT_LABELS,
    epochs: int = EPOCHS,
    steps: int = STEPS_PER_EPOCH,
    ngram_buckets: int = NGRAM_BUCKETS,
    ngram_width: int = NGRAM_WIDTH,
    seed: int = SEED,
) -> DataFrame:
    """Train a classifier for an arbitrary list of labels, deriving the ground truth from each store's products.

    A store is positive for a label if any of its products has exactly that ``drink_label``. The labels are saved
    with the model, and the ``truth`` and ``scores`` arrays follow their order.
    """
    model_path = f"{output or new_scratch_path(spark, 'classifier')}/model"
    entry_columns = label_matrix.ENTRY_COLUMNS
    stores_df, store_skus_df, sku_labels_df = read_tables(
        spark, source, "stores", "store_skus", "sku_labels"
    )
    labeled_df = label_matrix.entries_with_truth(
        stores_df, products.store_label_values(store_skus_df, sku_labels_df), labels
    )
    df = sampling.split_three_ways(
        checkpoint(filter_complete_text(labeled_df)), digest(*entry_columns), seed
    )
    positive_counts = aggregate(
        df, [], *(f"count_if({flag} = 1)" for flag in elements("truth", len(labels)))
    ).first()
    log.info("Positives per label: %s", dict(zip(labels, positive_counts)))
    fit_best_epoch(
        df,
        NgramBag(ngram_buckets, ngram_width),
        model_path,
        epochs,
        seed,
        steps,
        entry_columns,
        labels,
    )
    scored_df = load_classifier(spark, model_path).with_score_list(
        repartition_if_small(df)
    )
    log_array_metrics(scored_df.filter("split = 'test'"), "Test rows")
    return scored_df.select(*entry_columns, "split", "truth", "scores")


def fit_best_epoch(
    df: DataFrame,
    encoder: TrainableEncoder,
    model: str,
    epochs: int = EPOCHS,
    seed: int = SEED,
    steps: int = STEPS_PER_EPOCH,
    key: Sequence[str] = ("row_id",),
    labels: Sequence[str] = KEYS,
) -> History:
    """Train on the 'train' split and save the classifier to ``model`` whenever accuracy on 'valid' improves.

    If no epoch qualifies, e.g. when there are no validation rows, the last epoch is saved. Test rows are not read.
    """
    epoch_results = train_epochs(
        _examples(df, key), encoder, [1], epochs, seed, steps, labels
    )
    return _save_best_epoch(
        df.sparkSession, (epoch for (epoch,) in epoch_results), epochs, model
    )


def best_epoch(history: History) -> int | None:
    """Return the earliest epoch with the highest validation accuracy, or None if no accuracy is above 0."""
    accuracies = [valid_metrics.cell_accuracy or 0 for _, valid_metrics in history]
    return accuracies.index(max(accuracies)) if any(accuracies) else None


def _examples(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the training and validation rows with a ``key`` struct and a ``part`` of 0 and 1 respectively."""
    columns = {"key": F.struct(*key), "part": F.expr("CAST(split = 'valid' AS int)")}
    return df.filter("split IN ('train', 'valid')").withColumns(columns)


def _save_best_epoch(
    spark: SparkSession, trained: Iterable[Epoch], epochs: int, model: str
) -> History:
    history: History = []
    for epoch in trained:
        history.append((epoch.train, epoch.valid))
        best_epoch_no = best_epoch(history)
        if epoch.number == (epochs - 1 if best_epoch_no is None else best_epoch_no):
            save_classifier(spark, epoch.classifier, model)
            log.info("Saved epoch %d to %s", epoch.number, model)
    return history


def _split_reviewed_stores(spark: SparkSession, source: str, seed: int) -> DataFrame:
    reviewed_df = sampling.split_three_ways(
        read_table(spark, source, "reviewed_stores"), "row_id", seed
    )
    return with_truth_mask(filter_complete_text(reviewed_df))


def _read_split_files(spark: SparkSession, splits: str) -> DataFrame:
    split_dfs = [
        read_csv(spark, f"{splits}/split={split}", REVIEW_SHEET).withColumn(
            "split", F.lit(split)
        )
        for split in sampling.SPLITS
    ]
    return with_truth_mask(
        materialise_complete_text(
            functools.reduce(DataFrame.union, split_dfs), "Split files"
        )
    )
