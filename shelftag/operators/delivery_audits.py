"""Data quality checks that run on delivered tag records before they are published."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftag.functions.wide import array_of
from shelftag.labels import PREDS
from shelftag.operators.grouping import aggregate
from shelftag.operators.joins import skewed_join
from shelftag.schemas import TAGS

# Maps each check name to its failure condition. A record's findings are listed in this order.
AUDIT_CHECKS = {
    "field_count": f"n_fields <> {len(TAGS)}",
    "no_id": "id = ''",
    "bad_flag": f"({' AND '.join(f'{flag} IN (0, 1)' for flag in PREDS)}) IS NOT TRUE",
    "conflict": "_is_disputed",
}


def with_audit_findings(records: DataFrame) -> DataFrame:
    """Add ``findings``, the failed :data:`AUDIT_CHECKS`, to parsed records that have ``n_fields``.

    A non-empty id is in conflict if its records have different flags (null-safe comparison). Detecting this shuffles
    only the minimum and maximum flags per id, regardless of the number of duplicates. The input is read more than once.
    """
    flags = f"CAST({array_of(PREDS)} AS string)"
    conflicts = aggregate(
        records.filter("id <> ''"),
        ["id"],
        f"min({flags}) <> max({flags}) AS _is_disputed",
    )
    findings = array_of(
        f"if({condition}, '{name}', NULL)" for name, condition in AUDIT_CHECKS.items()
    )
    joined = skewed_join(records, conflicts.filter("_is_disputed"), "id", "left")
    return joined.withColumn("findings", F.array_compact(F.expr(findings))).drop(
        "_is_disputed"
    )
