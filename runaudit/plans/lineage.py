"""Queries on data lineage across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runaudit.operators import lineage
from runaudit.operators.runs import unsuccessful_runs
from runaudit.sources.lake import LakeSource, open_lake


def downstream_impact(spark: SparkSession, data: LakeSource) -> DataFrame:
    """For each job whose latest report failed, find all downstream jobs that may have consumed its bad data."""
    lake = open_lake(spark, data)
    return lineage.find_impacted_jobs(
        lake.job_catalog, lake.run_reports, lake.watched_jobs
    )


def upstream_root_causes(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Trace each failed run through upstream failures to its likely root cause."""
    lake = open_lake(spark, data)
    return lineage.find_root_causes(unsuccessful_runs(lake.job_runs), lake.job_catalog)


def unwatched_upstream_jobs(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Find unaudited jobs that are upstream of audited jobs."""
    lake = open_lake(spark, data)
    return lineage.find_unwatched_upstream_jobs(lake.job_catalog, lake.watched_jobs)
