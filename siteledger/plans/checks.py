"""Data quality checks to run before loading. Each writes invalid keys or rows for correction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.operators import audit
from siteledger.sources.scratch import new_scratch_path, materialize
from siteledger.sources.tables import read_inputs, write_table

CLEAN, QUARANTINED = "clean", "quarantined"


def check_primary_keys(
    spark: SparkSession, input_dir: str, findings_dir: str | None = None
) -> DataFrame:
    """Count null, duplicate and conflicting keys per table, and write all duplicate keys."""
    findings = materialize(audit.audit_duplicate_keys(read_inputs(spark, input_dir)))
    duplicates = findings.filter("repeated_key IS NOT NULL").select(
        *audit.KEY_CHECK_COLUMNS, "repeated_key", "row_count"
    )
    write_table(duplicates, findings_dir or new_scratch_path(spark, "repeated-keys"))
    return audit.summarize_findings(findings, audit.KEY_CHECK_COLUMNS)


def check_foreign_keys(
    spark: SparkSession, input_dir: str, findings_dir: str | None = None
) -> DataFrame:
    """Count orphaned foreign keys per relationship, and write all orphaned keys."""
    findings = materialize(audit.audit_foreign_keys(read_inputs(spark, input_dir)))
    orphans = findings.filter("orphan_key IS NOT NULL").select(
        *audit.FOREIGN_KEY_CHECK_COLUMNS, "orphan_key", "orphan_rows"
    )
    write_table(orphans, findings_dir or new_scratch_path(spark, "orphan-keys"))
    return audit.summarize_findings(findings, audit.FOREIGN_KEY_CHECK_COLUMNS)


def check_order_rules(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine orders that would distort the KPIs, and return one row per rule violation.

    A single pass writes two partitions: ``verdict=quarantined`` has one row per invalid order, with
    the rules it violates, and ``verdict=clean`` has the remaining orders.
    """
    inputs = read_inputs(spark, input_dir)
    checked = audit.flag_order_rule_violations(
        inputs.raw_orders, inputs.vendor_master, inputs.material_categories
    )
    verdict = F.when(F.size("broken_rules") > 0, QUARANTINED).otherwise(CLEAN)
    stored = write_table(
        checked.withColumn("verdict", verdict),
        output_dir or new_scratch_path(spark, "checked-orders"),
        partition_by=["verdict"],
    )
    quarantined = stored.filter(F.col("verdict") == QUARANTINED)
    return quarantined.select("po_id", F.explode("broken_rules").alias("rule"))
