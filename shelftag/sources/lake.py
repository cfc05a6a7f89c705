"""Catalog tables in the data lake."""

import hashlib
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelftag.sources import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LakeTable:
    """A catalog table that is created on the first write.

    With ``location`` the table is external; otherwise the catalog manages its files. ``file_format`` is
    passed through to Spark, so it may name a table format on the classpath, such as ``hudi``. ``options``, such
    as that format's record key, are applied at table creation and on every write.
    """

    name: str
    location: str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] | None = None

    @classmethod
    def at(
        cls,
        location: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> "LakeTable":
        """Return the tag table at ``location``, with a deterministic name derived from the path."""
        suffix = hashlib.sha256(location.encode()).hexdigest()[:16]
        return cls(f"store_tags_{suffix}", location, file_format, options)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table. Existing rows are kept, even those with the same id."""
        self._write(df, "append")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``. This operation is idempotent."""
        if self.location and not df.sparkSession.catalog.tableExists(self.name):
            files.claim_output(df.sparkSession, self.location)
        self._write(df, "overwrite")

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the table's current contents."""
        return spark.table(self.name)

    def _write(self, df: DataFrame, mode: str) -> None:
        spark = df.sparkSession
        options = self.options or {}
        if not spark.catalog.tableExists(self.name):
            # Use the fully qualified URI, since the catalog would resolve a relative path against its own directory.
            location = self.location and files.ensure_dir(spark, self.location)
            # Creating the table first picks up any files that an earlier session wrote to its location.
            spark.catalog.createTable(
                self.name, location, self.file_format, df.schema.toNullable(), **options
            )
        observation = Observation()
        aligned_df = df.select(self.read(spark).columns)
        aligned_df.observe(observation, F.expr("count(*) AS n_rows")).write.options(
            **options
        ).mode(mode).insertInto(self.name)
        log.info(
            "Wrote %d rows to table %s (%s)", observation.get["n_rows"], self.name, mode
        )
