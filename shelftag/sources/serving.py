"""JDBC access to the serving database."""

import contextlib
import functools
import itertools
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from shelftag.labels import PREDS
from shelftag.schemas import IDENTITY_COLUMNS, TAGS

log = logging.getLogger(__name__)

# Session configs with this prefix become connection properties, which keeps secrets out of URLs.
JDBC_CONF_PREFIX = "spark.shelftag.jdbc."
TAG_TABLE = "store_tags"
ROWS_PER_INSERT = 100_000
# SQLSTATE that Derby reports after successfully dropping a database.
_SQLSTATE_DATABASE_DROPPED = "08006"


@dataclass(frozen=True)
class ServingDatabase:
    """JDBC client for the tag table. All database errors propagate to the caller.

    ``connections`` limits how many tasks connect to the database concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table: str = TAG_TABLE
    connections: int = 8

    @functools.cached_property
    def properties(self) -> dict[str, str]:
        """JDBC connection properties, such as ``user`` and ``password``, from the session config."""
        return {
            key.removeprefix(JDBC_CONF_PREFIX): value
            for key, value in self.spark.conf.getAll.items()
            if key.startswith(JDBC_CONF_PREFIX)
        }

    def create_table(self) -> None:
        """Create the table with its twelve non-nullable columns if it does not exist."""
        self._writer(self._no_tags(), "ignore").save()

    def clear_table(self) -> None:
        """Truncate the table, preserving its definition, engine and grants."""
        self._execute(f"TRUNCATE TABLE {self.table}")

    def drop_table(self) -> None:
        """Drop the table if it exists."""
        # DROP TABLE IF EXISTS is not portable, but Spark's create-if-not-exists works on every database.
        self.create_table()
        self._execute(f"DROP TABLE {self.table}")

    def insert(self, tags: DataFrame, batch_size: int = ROWS_PER_INSERT) -> None:
        """Insert from the executors, in batches of at most ``batch_size`` rows."""
        writer = self._writer(tags.select(TAGS.names), "append")
        writer.options(batchsize=batch_size, numPartitions=self.connections).save()

    def replace(
        self, tags: DataFrame, n_rows: int, batch_size: int = ROWS_PER_INSERT
    ) -> None:
        """Create, truncate and reload the table with ``n_rows`` tags that are already in durable storage.

        A task that is lost after committing inserts duplicates when it is retried. A row count check
        detects this, and the load is retried once.
        """
        self.create_table()
        for _ in range(2):
            self.clear_table()
            self.insert(tags, batch_size)
            n_loaded = self.query(
                f"SELECT COUNT(*) AS n_rows FROM {self.table}"
            ).first()[0]
            log.info("Table %s holds %d of %d rows", self.table, n_loaded, n_rows)
            if n_loaded == n_rows:
                return
        raise RuntimeError(
            f"Table {self.table} holds {n_loaded} rows instead of {n_rows}"
        )

    def read(self, predicates: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, with one JDBC partition per predicate.

        Each row must match exactly one of the SQL ``predicates``. They default to all combinations
        of the first four flags, which avoids relying on a database hash function.
        """
        if predicates is None:
            flags = [self.quote(flag) for flag in PREDS[:4]]
            flag_conditions = [
                (f"{flag} = 1", f"COALESCE({flag}, 0) <> 1") for flag in flags
            ]
            predicates = [
                " AND ".join(conditions)
                for conditions in itertools.product(*flag_conditions)
            ]
        df = self.spark.read.jdbc(
            self.url,
            self.table,
            predicates=list(predicates),
            properties=self.properties,
        )
        return df.coalesce(self.connections)

    def query(self, sql: str) -> DataFrame:
        """Push a SELECT statement down to the database and return the result."""
        reader = self.spark.read.format("jdbc")
        return reader.options(**self.properties, url=self.url, query=sql).load()

    def quote(self, column: str) -> str:
        """Quote a column name for the database's SQL dialect."""
        dialects = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        return dialects.get(self.url).quoteIdentifier(column)

    def _no_tags(self) -> DataFrame:
        identity_exprs = [F.lit("").alias(name) for name in IDENTITY_COLUMNS]
        return self.spark.range(0).select(
            *identity_exprs, *[F.lit(0).alias(name) for name in PREDS]
        )

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        writer = df.write.format("jdbc").mode(mode)
        return writer.options(**self.properties, url=self.url, dbtable=self.table)

    def _execute(self, statement: str) -> None:
        with contextlib.closing(
            _connect(self.spark, self.url, self.properties)
        ) as connection:
            connection.createStatement().executeUpdate(statement)


@contextlib.contextmanager
def in_process_database(spark: SparkSession) -> Iterator[str]:
    """Yield the URL of a new in-memory Derby database and drop the database on exit.

    It opens no port and is visible only to this JVM, so it is meant for testing in local mode. A cluster
    needs the URL of a database that its executors can reach.
    """
    system = spark._jvm.java.lang.System
    if system.getProperty("derby.stream.error.file") is None:
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
    url = f"jdbc:derby:memory:shelftag_{uuid.uuid4().hex}"
    _connect(spark, f"{url};create=true", {}).close()
    try:
        yield url
    finally:
        try:
            _connect(spark, f"{url};drop=true", {})
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _SQLSTATE_DATABASE_DROPPED:
                raise


def _connect(
    spark: SparkSession, url: str, properties: Mapping[str, str]
) -> JavaObject:
    """Connect through Spark's connection factory so that driver jars passed to spark-submit are found."""
    jvm_sql = spark._jvm.org.apache.spark.sql
    parameters = spark._jvm.PythonUtils.toScalaMap(
        {**properties, "url": url, "dbtable": "unused"}
    )
    options = jvm_sql.execution.datasources.jdbc.JDBCOptions(parameters)
    return jvm_sql.jdbc.JdbcDialects.get(url).createConnectionFactory(options).apply(-1)
