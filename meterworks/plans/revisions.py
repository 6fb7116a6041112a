"""Query plans for reading revisions issued by the provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterworks.jobs import revisions as jobs
from meterworks.jobs.landing import staging
from meterworks.jobs.rollups import refresh_rollups
from meterworks.operators import revisions
from meterworks.operators.landing import conform_to_schema
from meterworks.operators.readings import nullify_non_finite_kwh
from meterworks.plans.workspace import Workspace
from meterworks.schemas import KWH, METER_ID, STAGING_SCHEMA, TIME
from meterworks.sources.tables import load_table


def apply_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the revisions into a materialised copy of the staging table and return the result."""
    workspace = Workspace(spark)
    staging(workspace.table("staging")).replace(
        conform_to_schema(
            nullify_non_finite_kwh(load_table(spark, data_dir, "readings")),
            STAGING_SCHEMA,
        )
    )
    jobs.apply_revisions(
        load_table(spark, data_dir, "reading_revisions"), workspace.table("staging")
    )
    return workspace.read("staging").select(METER_ID, TIME, KWH, "revision_id")


def update_rollups_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rollups of the original readings, apply revisions incrementally, and return the affected days."""
    workspace = Workspace(spark)
    table_names = (
        workspace.attach(data_dir, "readings"),
        workspace.table("daily_avg_kwh"),
        workspace.table("daily_sum_kwh"),
    )
    refresh_rollups(spark, *table_names)
    return jobs.update_rollups(
        load_table(spark, data_dir, "reading_revisions"), *table_names
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision of each hourly reading with its validity period (SCD Type 2)."""
    return revisions.revision_history(load_table(spark, data_dir, "reading_revisions"))
