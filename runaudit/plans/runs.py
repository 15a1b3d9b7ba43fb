"""Queries for run history, durations and failures."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from runaudit.operators import (
    causes,
    critical_path,
    durations,
    runs,
    sketches,
    timeline,
)
from runaudit.operators.cursors import filter_to_active_jobs
from runaudit.operators.durations import DEFAULT_RULE, BaselineRule
from runaudit.operators.runs import finished_runs, successful_runs
from runaudit.plans.common import AS_OF
from runaudit.sources.lake import LakeSource, open_lake
from runaudit.sources.tables import FAILURE_NOTES


def normalize_runs(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Return one normalized row per finished run, with defaults for missing values."""
    finished_df = finished_runs(open_lake(spark, data).job_runs)
    return finished_df.select(
        "run_id", "job_id", "end_time", "duration_ms", "result_state", "scenario"
    )


def recent_runs(spark: SparkSession, data: LakeSource, count: int = 25) -> DataFrame:
    """Return each job's most recent finished runs in the watcher's processing order (oldest first)."""
    recent_df = runs.get_recent_runs(
        finished_runs(open_lake(spark, data).job_runs), count
    )
    return recent_df.select("job_id", "seq", "run_id", "end_time", "result_state")


def rollup_run_timeline(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Aggregate the hourly timeline slices into one row per run."""
    return timeline.rollup_runs(open_lake(spark, data).run_timeline)


def rollup_task_timeline(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Return the start offset, attempts and active time for each task of each run."""
    return timeline.rollup_tasks(open_lake(spark, data).run_timeline)


def merge_run_sources(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Merge the live feed with the delayed history, filling missing data in each from the other."""
    lake = open_lake(spark, data)
    return timeline.merge_with_history(finished_runs(lake.job_runs), lake.run_timeline)


def duration_baselines(
    spark: SparkSession, data: LakeSource, rule: BaselineRule = DEFAULT_RULE
) -> DataFrame:
    """Return each run's setup, queue, execution and total time with baselines from the job's earlier runs."""
    return durations.phase_baselines(
        finished_runs(open_lake(spark, data).job_runs), rule
    )


def duration_anomalies(
    spark: SparkSession, data: LakeSource, rule: BaselineRule = DEFAULT_RULE
) -> DataFrame:
    """Find run phases that were abnormally slow or fast relative to the job's baseline."""
    return durations.detect_anomalies(
        duration_baselines(spark, data, rule), "value_ms", rule
    ).drop("history_runs")


def approx_duration_percentiles(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Estimate typical and tail duration percentiles per job and phase from successful runs."""
    return sketches.estimate_duration_percentiles(
        successful_runs(open_lake(spark, data).job_runs)
    )


def most_delayed_task(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Find the task in each run that exceeded its baseline duration the most."""
    return durations.find_most_delayed_task(
        timeline.task_runs(open_lake(spark, data).run_timeline)
    )


def task_critical_path(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Compute the duration of each run's critical path, its longest chain of dependent tasks."""
    lake = open_lake(spark, data)
    return critical_path.critical_paths(lake.run_timeline, lake.job_catalog)


def failure_incidents(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Group each job's consecutive failures into incidents, with the time to recovery."""
    return runs.find_failure_incidents(finished_runs(open_lake(spark, data).job_runs))


def silent_jobs(
    spark: SparkSession, data: LakeSource, now: datetime = AS_OF
) -> DataFrame:
    """Find watched jobs that appear to have stopped running, which per-run audits cannot detect."""
    lake = open_lake(spark, data)
    return runs.find_inactive_jobs(
        finished_runs(filter_to_active_jobs(lake.job_runs, lake.watched_jobs)), now
    )


def label_failure_causes(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Label each failure message and failing review finding with its recurring cause."""
    lake = open_lake(spark, data)
    notes_df = (
        lake.failure_notes
        if FAILURE_NOTES in lake.delivered()
        else FAILURE_NOTES.empty(spark)
    )
    return causes.with_cause(
        causes.extract_failure_messages(finished_runs(lake.job_runs), lake.model_calls),
        notes_df,
    )


def suggest_note_headings(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Suggest each failure note's heading from the labeled notes, to classify the rest and detect mislabeling."""
    notes_df = open_lake(spark, data).failure_notes
    suggestions_df = causes.with_heading(notes_df, notes_df).withColumnRenamed(
        "heading", "suggested_heading"
    )
    return suggestions_df.select(
        "note_id", "source_run_id", "filed_under", "suggested_heading"
    )


def group_failure_causes(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Summarize the recurring causes of failed runs and reviews across message variants and languages."""
    return causes.summarize_causes(label_failure_causes(spark, data))
