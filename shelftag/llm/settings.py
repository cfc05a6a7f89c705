"""Configuration for the corpus jobs: the pseudonymization key, the languages and the tokenizer."""

import logging
import os

from pyspark.sql import SparkSession

TOKENIZER_NAME = "byte_bpe_50k.json"
# Spark redacts the values of settings with "secret" in their name.
KEY_SETTING = "spark.shelftag.pseudonym.secret"
TRIAL_KEY = "public key for trials"
TRIAL_SETTING = "spark.shelftag.pseudonym.allowTrialKey"
# The comma-separated languages that the pipeline keeps, and the training table for language identification.
LANGUAGES_SETTING = "spark.shelftag.corpus.languages"
LANGUAGE_TABLE_SETTING = "spark.shelftag.corpus.languageTable"
# Maximum number of blocks or shards for direct message routing. Above it, messages are relayed, with the same result.
MAX_DIRECT_PARTITIONS_SETTING = "spark.shelftag.corpus.directPlaces"
# Settings that the CLI entry points apply unless overridden.
CLI_DEFAULTS = {TRIAL_SETTING: "false"}

log = logging.getLogger(__name__)


def pseudonym_key(spark: SparkSession) -> str:
    """Return the key from :data:`KEY_SETTING`, falling back to the public trial key if :data:`TRIAL_SETTING` allows."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key and spark.conf.get(TRIAL_SETTING, "true") != "true":
        raise RuntimeError(
            f"Set {KEY_SETTING}, or set {TRIAL_SETTING} to true for a public key that protects nothing"
        )
    if not key:
        log.warning("%s is not set, so anyone can undo these pseudonyms", KEY_SETTING)
    return key or TRIAL_KEY


def default_tokenizer() -> str:
    """Return the path to :data:`TOKENIZER_NAME` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
