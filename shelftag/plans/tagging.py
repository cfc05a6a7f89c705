"""End-to-end tagging pipeline: train, select, score, vote and publish.

Each stage reads the previous stage's output from the run directory and overwrites its own output there.
Any stage can therefore be run on its own, and an interrupted run can safely be restarted.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftag.labels import PREDS, SCORES
from shelftag.models.pretrained import with_scores_by_distinct_text
from shelftag.models.store import load_classifier
from shelftag.models.training import EPOCHS
from shelftag.operators.candidates import (
    multi_source_stores,
    deduplicate_stores,
    filter_complete_text,
)
from shelftag.operators.voting import VOTING_MODELS, conform_scores, vote_tags
from shelftag.plans.datasets import split_train_valid_test
from shelftag.plans.extracts import prepare_scoring_input
from shelftag.plans.scoring import evaluate_saved_model
from shelftag.plans.training import finetune_text_encoder, train_prototype_model
from shelftag.schemas import IDENTITY_COLUMNS, SCORE_FILE, SCORING_INPUT, TAGS
from shelftag.scratch import new_scratch_path
from shelftag.sizing import repartition_if_small
from shelftag.sources.csv_files import read_csv, read_export, write_csv
from shelftag.sources.lake import LakeTable
from shelftag.sources.serving import TAG_TABLE, ServingDatabase
from shelftag.sources.tag_files import export_tags
from shelftag.sources.warehouse import read_table

log = logging.getLogger(__name__)

STAGES = ("train", "select", "score", "vote", "publish")
TUNING_STAGES = ("split", "train", "test", "prepare", "score", "vote", "publish")
OWN_VOTER, SECOND_VOTER = VOTING_MODELS


def tag_stores_with_saved_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
    encoder: str | None = None,
    second_voter: str = SECOND_VOTER,
    table: str | None = None,
    database: str | None = None,
    stages: Sequence[str] = STAGES[1:],
) -> DataFrame:
    """Retag without training: score the candidates, vote with a second model and publish.

    Returns the output of the last stage run, normally the published table. A model fine-tuned from a
    pretrained encoder requires the same ``encoder``.
    """
    if "train" in stages:
        raise ValueError(
            "This job uses a saved model; tag_stores_end_to_end trains a new one"
        )
    output = output or new_scratch_path(spark, "tagging")
    return TaggingRun(
        spark, source, output, model or source, second_voter, table, database, encoder
    ).run(stages)


def tag_stores_end_to_end(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    encoder: str | None = None,
    epochs: int = EPOCHS,
    second_voter: str = SECOND_VOTER,
    table: str | None = None,
    database: str | None = None,
    stages: Sequence[str] = STAGES,
) -> DataFrame:
    """Train the classifier, score the candidates, vote with a second model and publish the tags.

    Returns each published store with the new classifier's scores, or the last stage's output if
    ``stages`` ends before publishing. If a pretrained ``encoder`` is given, it is fine-tuned.
    """
    output = output or new_scratch_path(spark, "tagging")
    run = TaggingRun(
        spark,
        source,
        output,
        f"{output}/model",
        second_voter,
        table,
        database,
        encoder,
        epochs,
    )
    return run.run_and_show_scores(stages)


def tag_stores_with_tuned_encoder(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    encoder: str | None = None,
    epochs: int = EPOCHS,
    second_voter: str = SECOND_VOTER,
    table: str | None = None,
    database: str | None = None,
    stages: Sequence[str] = TUNING_STAGES,
) -> DataFrame:
    """Split the data, fine-tune and test a pretrained encoder, prepare and score the candidates, vote and publish.

    Stages exchange data through files. ``encoder`` defaults to the classifier saved in the warehouse. The
    return value is the same as for :func:`tag_stores_end_to_end`.
    """
    output = output or new_scratch_path(spark, "tagging")
    run = TuningRun(
        spark,
        source,
        output,
        f"{output}/model",
        second_voter,
        table,
        database,
        encoder or source,
        epochs,
    )
    return run.run_and_show_scores(stages)


@dataclass(frozen=True)
class TaggingRun:
    """A single pipeline run, with one method per stage and ``output`` as its working directory.

    Tags are published to ``table`` in the JDBC ``database`` if a database is set. Otherwise they go to the
    catalog table named ``table`` or, if neither is set, to a lake table at ``output/tags``.
    """

    spark: SparkSession
    source: str
    output: str
    model: str
    second_voter: str = SECOND_VOTER
    table: str | None = None
    database: str | None = None
    encoder: str | None = None
    epochs: int = EPOCHS
    all_stages: ClassVar = STAGES

    def run(self, stages: Sequence[str]) -> DataFrame:
        """Run the given stages in pipeline order and return the last stage's output."""
        if not stages or not set(stages) <= set(self.all_stages):
            raise ValueError(
                f"Choose stages from {self.all_stages}, not {list(stages)}"
            )
        for stage in sorted(set(stages), key=self.all_stages.index):
            log.info("Stage %s", stage)
            result_df = getattr(self, stage)()
        return result_df

    def run_and_show_scores(self, stages: Sequence[str]) -> DataFrame:
        """Call :meth:`run` and, if tags were published, join them with the scores from this run's classifier."""
        result_df = self.run(stages)
        if "publish" not in stages:
            return result_df
        scores_df = self.scores().selectExpr("id", "true AS scored", *SCORES)
        return result_df.join(scores_df, "id", "left").selectExpr(
            *IDENTITY_COLUMNS, "scored IS NOT NULL AS scored", *SCORES, *PREDS
        )

    def train(self) -> DataFrame:
        """Train a new classifier and save its best epoch to ``output/model``."""
        if self.encoder:
            return finetune_text_encoder(
                self.spark,
                self.source,
                self.output,
                encoder=self.encoder,
                epochs=self.epochs,
            )
        return train_prototype_model(
            self.spark, self.source, self.output, epochs=self.epochs
        )

    def select(self) -> DataFrame:
        """Write one name and store type per multi-source store to ``output/scoring_input``."""
        stores_df = filter_complete_text(
            multi_source_stores(read_table(self.spark, self.source, "candidate_stores"))
        )
        write_csv(deduplicate_stores(stores_df), f"{self.output}/scoring_input")
        return self.scoring_input()

    def score(self) -> DataFrame:
        """Score the input with the saved classifier and write the scores to ``output/scores``."""
        classifier = load_classifier(self.spark, self.model, self.encoder)
        write_csv(
            with_scores_by_distinct_text(
                classifier, repartition_if_small(self.scoring_input())
            ),
            f"{self.output}/scores",
        )
        return self.scores()

    def vote(self) -> DataFrame:
        """Combine this run's scores with the second model's by voting and write the tags to ``output/vote``."""
        model_scores_df = read_table(self.spark, self.source, "model_scores")
        second_voter_df = model_scores_df.filter(F.col("model") == self.second_voter)
        combined_df = conform_scores(self.scores(), OWN_VOTER).union(
            conform_scores(second_voter_df, SECOND_VOTER)
        )
        return export_tags(vote_tags(combined_df, VOTING_MODELS), f"{self.output}/vote")

    def publish(self) -> DataFrame:
        """Overwrite the tag table with the output of :meth:`vote`."""
        tags_df = self.votes()
        if self.database:
            serving_db = ServingDatabase(
                self.spark, self.database, self.table or TAG_TABLE
            )
            serving_db.replace(tags_df, tags_df.count())
            return serving_db.read()
        lake_table = (
            LakeTable(self.table) if self.table else LakeTable.at(f"{self.output}/tags")
        )
        lake_table.replace(tags_df)
        return lake_table.read(self.spark)

    def scoring_input(self) -> DataFrame:
        """Read the output of :meth:`select`."""
        return read_export(self.spark, f"{self.output}/scoring_input", SCORING_INPUT)

    def scores(self) -> DataFrame:
        """Read the output of :meth:`score`."""
        return read_export(self.spark, f"{self.output}/scores", SCORE_FILE)

    def votes(self) -> DataFrame:
        """Read the output of :meth:`vote`."""
        return read_export(self.spark, f"{self.output}/vote", TAGS)


class TuningRun(TaggingRun):
    """A run that fine-tunes a pretrained encoder on split files, tests it, and scores the prepared input."""

    all_stages = TUNING_STAGES

    def split(self) -> DataFrame:
        """Write the training, validation and test files to ``output/splits``."""
        return split_train_valid_test(self.spark, self.source, f"{self.output}/splits")

    def train(self) -> DataFrame:
        """Fine-tune the encoder and save the best epoch, including the tuned layer, to ``output/model``."""
        kwargs = {
            "encoder": self.encoder,
            "splits": f"{self.output}/splits",
            "epochs": self.epochs,
        }
        return finetune_text_encoder(self.spark, self.source, self.output, **kwargs)

    def test(self) -> DataFrame:
        """Measure the reloaded model on the test file, and write its predictions to ``output/test_predictions``."""
        kwargs = {
            "model": self.model,
            "encoder": self.encoder,
            "sheet_file": f"{self.output}/splits/split=test",
        }
        metrics_df = evaluate_saved_model(
            self.spark, self.source, f"{self.output}/test_predictions", **kwargs
        )
        log.info("Test file: %s", metrics_df.first().asDict())
        return metrics_df

    def prepare(self) -> DataFrame:
        """Write the scoring input shared by all base models to ``output/prepared``."""
        return prepare_scoring_input(self.spark, self.source, f"{self.output}/prepared")

    def scoring_input(self) -> DataFrame:
        """Read the output of :meth:`prepare`, drop rows missing a name or store type, and deduplicate by store."""
        prepared_df = read_csv(
            self.spark, f"{self.output}/prepared/scoring_input", SCORING_INPUT
        )
        return deduplicate_stores(filter_complete_text(prepared_df))
