"""Jobs that run the corpus operators on full tables from ``source`` with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftag.llm.decontamination import find_leaks, flag_contamination
from shelftag.llm.fill_in_middle import fill_in_middle, restored_text
from shelftag.llm.jaccard_join import find_near_duplicates
from shelftag.llm.language_id import identify_languages, train_language_classifier
from shelftag.llm.lm_scoring import score_texts, train_language_model
from shelftag.llm.merkle import compare_versions, merkle_tree
from shelftag.llm.packing import pack_documents
from shelftag.llm.periodic_runs import find_periodic_runs, most_repeated_run
from shelftag.llm.pseudonyms import pseudonymize
from shelftag.llm.quality import classify_quality
from shelftag.llm.settings import default_tokenizer, pseudonym_key
from shelftag.llm.suffix_dedup import remove_repeated_bytes
from shelftag.llm.tables import (
    fold,
    select_id_and_text,
    read_corpus_table,
    repartition_small_table,
)
from shelftag.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from shelftag.llm.window_dedup import remove_repeated_windows

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def filter_urls(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page URL by rule, falling back to the likelihood ratio of two character models."""
    classified = classify_urls(read_corpus_table(spark, source, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "allow_chance"
    )


def group_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with the smallest id in its cluster, linking at 75% Jaccard similarity of 5-word shingles."""
    return find_near_duplicates(read_corpus_table(spark, source, "documents")).members


def predict_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, with a third of the documents held out from training."""
    documents = read_corpus_table(spark, source, "documents")
    is_held_out = fold(3).eqNullSafe(1)
    classifier = train_language_classifier(documents.filter(~is_held_out))
    predictions = identify_languages(
        classifier, repartition_small_table(select_id_and_text(documents))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def pseudonymize_documents(spark: SparkSession, source: str) -> DataFrame:
    """Replace PII in each document with pseudonyms, and report the number and types of replaced values."""
    documents = repartition_small_table(
        select_id_and_text(read_corpus_table(spark, source, "documents"))
    )
    pseudonymized = pseudonymize(documents, pseudonym_key(spark))
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("pii_kinds").cast("bigint").alias("n_pseudonyms"),
        "pii_kinds",
    )


def fingerprint_documents(spark: SparkSession, source: str) -> DataFrame:
    """Build each document's Merkle tree and return its root as a ``fingerprint`` shared by identical texts."""
    documents = repartition_small_table(
        select_id_and_text(read_corpus_table(spark, source, "documents"))
    )
    trees = documents.select("doc_id", merkle_tree("text").alias("tree"))
    return trees.select("doc_id", F.col("tree.root").alias("fingerprint"), "tree")


def compare_fingerprints(df: DataFrame) -> DataFrame:
    """Fingerprint ``text`` and ``edited``, and compute the similarity of ``text`` to ``edited`` and ``next_text``."""
    edited_version, next_version = (F.col("versions.others")[i] for i in range(2))
    return df.withColumn(
        "versions", compare_versions("text", "edited", "next_text")
    ).select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.col("versions.root").alias("fingerprint"),
        edited_version["root"].alias("edited_fingerprint"),
        edited_version["comparison"]["likeness"].alias("near_edited"),
        next_version["comparison"]["likeness"].alias("near_next"),
        F.get(edited_version["comparison"]["removed"], 0)["start"].alias("first_edit"),
    )


def dedup_word_windows(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicate 13-word windows, returning each document's removed word count and a hash of the rest."""
    deduplicated = remove_repeated_windows(
        read_corpus_table(spark, source, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def score_documents(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a context tree model and a unigram baseline, holding out a tenth from training."""
    documents = read_corpus_table(spark, source, "documents")
    is_held_out = fold(10).eqNullSafe(0)
    model = train_language_model(documents.filter(~is_held_out))
    return score_texts(model, documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def flag_benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a verbatim or edited copy of a benchmark item, and report which item matched."""
    documents = read_corpus_table(spark, source, "documents")
    return flag_contamination(
        documents, find_leaks(documents, read_corpus_table(spark, source, "benchmark"))
    )


def dedup_byte_strings(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicate 50-byte substrings, returning each document's removed byte count and a hash of the rest."""
    return remove_repeated_bytes(read_corpus_table(spark, source, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def pack_sequences(
    spark: SparkSession, source: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk's position and a checksum of its token ids."""
    chunks = pack_documents(
        read_corpus_table(spark, source, "documents"), tokenizer or default_tokenizer()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "relevance",
    )


def rearrange_for_infilling(spark: SparkSession, source: str) -> DataFrame:
    """Apply line-level fill-in-the-middle, returning the split points and hashes of the output and restored text."""
    return fill_in_middle(
        repartition_small_table(
            select_id_and_text(read_corpus_table(spark, source, "documents"))
        )
    ).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("fim_text", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("fim_text"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def report_periodic_runs(spark: SparkSession, source: str) -> DataFrame:
    """Report the number and location of periodic runs in each document, and a hash of its text without the repeats."""
    return summarise_runs(
        repartition_small_table(read_corpus_table(spark, source, "documents"))
    )


def summarise_runs(documents: DataFrame) -> DataFrame:
    """Return each row's run count, its most repeated run, and hashes of all runs and of the collapsed text."""
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    with_runs = find_periodic_runs(select_id_and_text(documents)).withColumn(
        "best", most_repeated_run(F.col("runs"))
    )
    return with_runs.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length DIV best.period AS exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def predict_quality(
    spark: SparkSession, source: str, *, keep_share: float | None = None
) -> DataFrame:
    """Score document quality with a classifier trained on the ``labels`` table, holding out a third of the labels."""
    documents = read_corpus_table(spark, source, "documents")
    is_held_out = fold(3).eqNullSafe(1)
    train_labels = read_corpus_table(spark, source, "labels").filter(~is_held_out)
    predictions = classify_quality(documents, train_labels, keep_share=keep_share)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "strength"
    )
