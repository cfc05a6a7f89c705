"""Jobs that run inference with a saved classifier, either end to end or one stage at a time.

``model`` is a model directory or a warehouse containing the model's tables. It defaults to ``source``. A model
fine-tuned on a pretrained encoder also requires ``encoder``, the path to that encoder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftag.functions.tokens import (
    MAX_TEXT_TOKENS,
    WINDOW_SIZE,
    attention_mask,
    token_count,
)
from shelftag.functions.wide import array_of, elements, alias_all
from shelftag.labels import KEYS, label_columns
from shelftag.models.attention_encoder import save_attention_encoder
from shelftag.models.classifier import compute_prototypes, normalise_distances
from shelftag.models.encoders import TokenWindow
from shelftag.models.pretrained import (
    embed_stores,
    with_scores_by_distinct_text,
    with_stored_vectors,
)
from shelftag.models.store import load_classifier, load_pretrained_encoder
from shelftag.models.transformer import Transformer, with_token_states
from shelftag.operators.candidates import (
    distinct_texts,
    multi_source_stores,
    filter_complete_text,
)
from shelftag.operators.metrics import compute_multilabel_metrics, scored_outcomes
from shelftag.operators.sheet import with_truth_mask
from shelftag.operators.voting import with_tags
from shelftag.plans.reporting import drop_blank_text
from shelftag.schemas import SCORE_FILE, SCORING_INPUT, REVIEW_SHEET, TAGS
from shelftag.scratch import checkpoint, new_scratch_path
from shelftag.sizing import repartition_if_small
from shelftag.sources.csv_files import export_csv, read_csv, write_csv
from shelftag.sources.files import export_parquet
from shelftag.sources.warehouse import read_table


def encode_name_type_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Encode each distinct name and store type pair as the 14 token ids the saved classifier expects."""
    token_window = TokenWindow.from_vocabulary(read_table(spark, source, "token_vocab"))
    texts = _read_candidate_texts(spark, source)
    return texts.withColumn("tokens", token_window.features(texts)).select(
        "name",
        "storetype",
        token_window.input_ids(F.col("tokens")).alias("input_ids"),
        F.expr(f"{attention_mask('tokens')} AS attention_mask"),
        F.expr(f"{token_count('name', 'storetype')} > {MAX_TEXT_TOKENS} AS truncated"),
    )


def embed_store_text(
    spark: SparkSession, source: str, *, model: str | None = None
) -> DataFrame:
    """Compute the classifier's 128-dimensional embedding for each distinct name and store type pair."""
    return load_classifier(spark, model or source).with_embedding(
        _read_candidate_texts(spark, source)
    )


def prototype_distances(
    spark: SparkSession, source: str, *, model: str | None = None
) -> DataFrame:
    """Compute each distinct text's distances to the nine label prototypes and its nearest label."""
    distances = load_classifier(spark, model or source).with_distances(
        _read_candidate_texts(spark, source)
    )
    label_keys_expr = array_of(f"'{key}'" for key in KEYS)
    return distances.selectExpr(
        "name",
        "storetype",
        *alias_all(elements("distances"), label_columns("dist")),
        f"{label_keys_expr}[array_position(distances, array_min(distances)) - 1] AS nearest_label",
    )


def normalize_distances(
    spark: SparkSession, source: str, *, model: str | None = None
) -> DataFrame:
    """Refit the per-label distance normalisation on the reviewed training data and apply it."""
    distances = load_classifier(spark, model or source).with_distances(
        _read_reviewed_examples(spark, source)
    )
    return normalise_distances(distances, "row_id")


def init_prototypes(
    spark: SparkSession, source: str, *, model: str | None = None
) -> DataFrame:
    """Initialise each label's prototype as the mean embedding of its positive examples."""
    return compute_prototypes(
        _read_reviewed_examples(spark, source), load_classifier(spark, model or source)
    )


def score_candidate_stores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
    encoder: str | None = None,
    vectors: str | None = None,
    stores_file: str | None = None,
) -> DataFrame:
    """Score every multi-source store with the classifier and write its nine label probabilities.

    ``vectors`` points to embeddings from :func:`embed_with_pretrained_encoder`, to avoid rerunning the encoder.
    ``stores_file`` is a CSV of stores to score instead, such as the output of :func:`prepare_scoring_input`.
    """
    classifier = load_classifier(spark, model or source, encoder)
    if stores_file:
        stores = read_csv(spark, stores_file, SCORING_INPUT)
    else:
        stores = multi_source_stores(read_table(spark, source, "candidate_stores"))
    stores = repartition_if_small(drop_blank_text(stores, "Stores to score").distinct())
    if vectors:
        stores = with_stored_vectors(stores, spark.read.parquet(vectors))
    scored = with_scores_by_distinct_text(classifier, stores).select(SCORE_FILE.names)
    return export_csv(scored, output or new_scratch_path(spark, "scores"))


def evaluate_saved_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
    encoder: str | None = None,
    sheet_file: str | None = None,
) -> DataFrame:
    """Evaluate the classifier on the review sheet and write its binary predictions as CSV.

    ``sheet_file`` is a CSV with the sheet's text and label columns to evaluate on instead, such as the test split.
    """
    classifier = load_classifier(spark, model or source, encoder)
    scored = checkpoint(
        with_scores_by_distinct_text(
            classifier, _read_reviewed_examples(spark, source, sheet_file)
        )
    )
    write_csv(
        with_tags(scored).select(TAGS.names),
        output or new_scratch_path(spark, "predictions"),
    )
    return compute_multilabel_metrics(scored_outcomes(scored))


def embed_with_pretrained_encoder(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    encoder: str | None = None,
    table: str = "candidate_stores",
) -> DataFrame:
    """Embed every store's name and type with a pretrained encoder and write the vectors as Parquet.

    ``encoder`` is an ONNX encoder directory or a saved classifier, and defaults to the one in the warehouse.
    Each distinct text in ``table`` is encoded once and stored keyed by text, for reuse in fine-tuning and
    scoring. Returns each distinct store that has a name and a store type, with its ``embedding``.
    """
    output = output or new_scratch_path(spark, "text-vectors")
    stores = read_table(spark, source, table).withColumnRenamed(
        "category1_new", "storetype"
    )
    stores = filter_complete_text(stores.select("id", "name", "storetype"))
    return embed_stores(
        stores, load_pretrained_encoder(spark, encoder or source), output
    )


def encode_tokens_in_context(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    encoder: str | None = None,
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Compute a pretrained transformer's per-token hidden states for each distinct name and store type pair.

    ``encoder`` is a directory with ``model.onnx`` and ``tokenizer.json``. If omitted, a small attention layer is built
    from the warehouse's classifier and saved in that format. Each pair is truncated or padded to ``window`` tokens,
    and the hidden states of padding tokens are dropped. If ``output`` is set, the result is also written as Parquet.
    """
    if encoder is None:
        encoder = new_scratch_path(spark, "attention-encoder")
        save_attention_encoder(spark, load_classifier(spark, source), encoder)
    hidden_states = with_token_states(
        _read_candidate_texts(spark, source),
        Transformer.from_folder(spark, encoder, window),
    )
    return export_parquet(hidden_states, output) if output else hidden_states


def _read_candidate_texts(spark: SparkSession, source: str) -> DataFrame:
    return repartition_if_small(
        distinct_texts(read_table(spark, source, "candidate_stores"))
    )


def _read_reviewed_examples(
    spark: SparkSession, source: str, file: str | None = None
) -> DataFrame:
    reviewed_stores = (
        read_csv(spark, file, REVIEW_SHEET[1:])
        if file
        else read_table(spark, source, "reviewed_stores")
    )
    return repartition_if_small(with_truth_mask(filter_complete_text(reviewed_stores)))
