"""Query the registry of watched jobs against the catalog of jobs visible to the service."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions.clock import descending_time_key
from runaudit.functions.columns import (
    first_matching_case,
    is_true,
    named,
    compact_array,
)
from runaudit.functions.settings import DEFAULT_VERSION
from runaudit.functions.text import null_if_empty, trimmed
from runaudit.operators.ordered import with_row_number
from runaudit.operators.relational import (
    clamp_limit,
    lookup_join,
    top_per_key,
    with_membership_flag,
)
from runaudit.operators.reports import latest_policy_version
from runaudit.operators.runs import source_tasks
from runaudit.operators.snapshots import explode_distinct_paths, is_readable

# The workloads of the service's own jobs, which it must not audit.
INTERNAL_WORKLOADS = ("watcher", "analyzer")

NO_ACCESS_MESSAGE = "The audit service can't see this job. Grant it CAN_VIEW, or pause the job if it is gone."


def job_display_name() -> Column:
    """Return a catalog job's name, falling back to a label built from its id."""
    return F.coalesce(
        null_if_empty("job_name"),
        F.concat(F.lit("Job "), F.col("job_id").cast("string")),
    )


def with_access(watched_jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Flag whether the service can still access each job, and refresh the names of accessible jobs."""
    is_accessible = F.isnotnull("current_name")
    joined = watched_jobs.join(
        catalog.select("job_id", job_display_name().alias("current_name")),
        "job_id",
        "left",
    )
    return joined.withColumns(
        {
            "job_name": F.coalesce("current_name", "job_name"),
            "permission_ready": is_accessible,
            "permission_message": F.when(~is_accessible, NO_ACCESS_MESSAGE),
        }
    ).drop("current_name")


def status(
    watched_jobs: DataFrame, watcher_state: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return watched jobs with their watcher state and access, ranked enabled first, then by latest update."""
    ranked = with_row_number(
        watched_jobs, [~F.col("enabled"), descending_time_key("updated_at"), "job_id"]
    )
    progress = watcher_state.select(
        "job_id",
        "last_run_id",
        "last_checked_at",
        F.col("status").alias("watcher_status"),
    )
    return (
        with_access(ranked, catalog)
        .join(progress, "job_id", "left")
        .select(
            "job_id",
            "position",
            "job_name",
            "enabled",
            "status",
            "policy_version",
            "last_run_id",
            "last_checked_at",
            "watcher_status",
            "permission_ready",
            "permission_message",
        )
    )


def compute_kpis(watched_jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return a single row with the total, enabled, paused and inaccessible counts of watched jobs."""
    return with_access(watched_jobs, catalog).agg(
        *named(
            watched=F.count("*"),
            enabled_jobs=F.count_if("enabled"),
            paused_jobs=F.count_if(~F.col("enabled")),
            inaccessible_jobs=F.count_if(~F.col("permission_ready")),
        )
    )


def search(catalog: DataFrame, terms: Sequence[str], limit: int = 40) -> DataFrame:
    """For each term, return the first jobs by id whose name, id or owner contains it (case-insensitive)."""
    normalized_terms = F.array_distinct(
        F.array(*(F.lower(trimmed(F.lit(term))) for term in terms))
    )
    jobs = catalog.withColumn("job_name", job_display_name()).withColumn(
        "fields",
        F.array(F.lower("job_name"), F.col("job_id").cast("string"), F.lower("owner")),
    )
    matched_terms = F.filter(
        normalized_terms,
        lambda term: F.exists("fields", lambda field: field.contains(term)),
    )
    hits = jobs.select(F.explode(matched_terms).alias("term"), "job_id", "job_name")
    return top_per_key(hits, ["term"], [F.asc("job_id")], clamp_limit(limit))


def with_registration(
    hits: DataFrame, watched_jobs: DataFrame, reports: DataFrame
) -> DataFrame:
    """Add a ``registered`` flag and the proposed policy version to each job."""
    current_version = reports.agg(
        F.coalesce(null_if_empty(latest_policy_version()), F.lit(DEFAULT_VERSION))
    ).scalar()
    return with_membership_flag(hits, watched_jobs, "job_id", "registered").withColumn(
        "proposed_version", current_version
    )


def preflight(
    watched_jobs: DataFrame, console: DataFrame, catalog: DataFrame, files: DataFrame
) -> DataFrame:
    """Check whether each watched or requested job can be audited, and report any missing permission."""
    registration_requests = console.filter(
        (F.col("kind") == "register") & (F.col("job_id") > 0)
    )
    candidates = (
        watched_jobs.select("job_id")
        .union(registration_requests.select("job_id"))
        .distinct()
    )
    paths = catalog.withColumn("sources", source_tasks("tasks")).select(
        "job_id", explode_distinct_paths()
    )
    unreadable = lookup_join(
        paths,
        files.filter(is_readable()).select("source_path"),
        "source_path",
        "left_anti",
    )
    catalog_jobs = catalog.select(
        "job_id", is_true(F.col("workload").isin(*INTERNAL_WORKLOADS)).alias("is_own")
    )
    jobs = candidates.join(catalog_jobs, "job_id", "left").join(
        unreadable.groupBy("job_id").count(), "job_id", "left"
    )

    is_internal = F.col("is_own")
    missing_permission = first_matching_case(
        CAN_VIEW=is_internal.isNull(), CAN_READ=~is_internal & (F.col("count") > 0)
    )
    return jobs.select(
        "job_id",
        *named(
            status=first_matching_case(
                RESERVED=is_internal, NEEDS_PERMISSION=missing_permission.isNotNull()
            ).otherwise("ELIGIBLE"),
            missing_right=missing_permission,
            unreadable_sources=F.zeroifnull("count"),
        ),
    )


def get_output_tables(watched_jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the tables to audit for each watched job, using its overrides if set and its lineage otherwise."""

    def normalize_names(names: Column | str) -> Column:
        return F.array_distinct(
            F.array_remove(
                F.transform(compact_array(names), lambda name: F.lower(trimmed(name))),
                "",
            )
        )

    jobs = watched_jobs.join(
        catalog.select("job_id", "output_tables"), "job_id", "left"
    ).select(
        "job_id",
        *named(
            override=normalize_names(F.split("output_table_overrides", ",")),
            lineage=normalize_names("output_tables"),
        ),
    )
    has_override = F.size("override") > 0
    return jobs.select(
        "job_id",
        F.explode_outer(
            F.when(has_override, F.col("override")).otherwise(F.col("lineage"))
        ).alias("table_name"),
        first_matching_case(override=has_override, lineage=F.size("lineage") > 0)
        .otherwise("none")
        .alias("origin"),
    )
