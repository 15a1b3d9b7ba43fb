"""Manage the analysis request queue. Requests move from PENDING to RUNNING to COMPLETED or FAILED.

Status transitions return only the changed rows, ready to be upserted.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions.clock import timestamp_literal, millis_between
from runaudit.functions.columns import first_matching_case, is_true, named
from runaudit.functions.messages import DEFAULT_LOCALE, LOCALES
from runaudit.functions.text import truncate, null_if_empty
from runaudit.operators.ordered import as_of_join, exact_percentiles, last_non_null
from runaudit.operators.relational import lookup_join
from runaudit.operators.runs import SUCCESS, is_finished

PENDING, RUNNING, COMPLETED, FAILED = STATUSES = (
    "PENDING",
    "RUNNING",
    "COMPLETED",
    "FAILED",
)

# Default error for an analyzer that fails without a message, and the maximum length of the error field.
NO_REPORT_ERROR = "Analyzer terminated without a report"
MAX_ERROR_CHARS = 1_000


def has_status(*statuses: str) -> Column:
    """Return whether a request has one of the given statuses."""
    return F.col("status").isin(*statuses)


def transition_status(
    requests: DataFrame, status: str, now: datetime, **extra_columns: Column
) -> DataFrame:
    """Set the status of each request and record the time of the change in ``updated_at``."""
    return requests.withColumns(
        {"status": F.lit(status), "updated_at": timestamp_literal(now), **extra_columns}
    )


def create_requests(
    runs: DataFrame, requested_at: Column, **extra_columns: Column
) -> DataFrame:
    """Create a PENDING request for each run. Pass ``report_locale`` here, or add it with ``with_locale``."""
    return runs.select(
        "end_date",
        *named(
            source_run_id="run_id",
            source_job_id="job_id",
            scenario="scenario",
            status=F.lit(PENDING),
            analyzer_run_id=F.lit(None).cast("bigint"),
            requested_at=requested_at,
            updated_at=requested_at,
            error=F.lit(None).cast("string"),
            **extra_columns,
        ),
    )


def launch(requests: DataFrame, analyzer_run_id: int, now: datetime) -> DataFrame:
    """Assign PENDING requests to an analyzer run and mark them RUNNING."""
    analyzer_id_col = F.lit(analyzer_run_id).cast("bigint")
    return transition_status(
        requests.filter(has_status(PENDING)),
        RUNNING,
        now,
        analyzer_run_id=analyzer_id_col,
    )


def fail_abandoned(
    requests: DataFrame, failed_runs: DataFrame, now: datetime
) -> DataFrame:
    """Mark RUNNING requests FAILED if their analyzer is in ``failed_runs``, propagating its error message."""
    error_message = F.coalesce(
        null_if_empty(truncate("state_message", MAX_ERROR_CHARS)),
        F.lit(NO_REPORT_ERROR),
    )
    failed_analyzers = failed_runs.select(
        *named(analyzer_run_id="run_id", last_words=error_message)
    )
    in_flight = requests.filter(has_status(RUNNING) & F.isnotnull("analyzer_run_id"))
    abandoned = lookup_join(in_flight, failed_analyzers, "analyzer_run_id", "inner")
    return transition_status(abandoned, FAILED, now, error=F.col("last_words")).drop(
        "last_words"
    )


def _written(reports: DataFrame) -> DataFrame:
    return reports.select("source_run_id", "created_at")


def _is_reported_after_request() -> Column:
    return F.col("created_at") >= F.col("requested_at")


def complete_reported(
    requests: DataFrame, reports: DataFrame, now: datetime
) -> DataFrame:
    """Mark requests COMPLETED, from any other status, if their run was reported at or after the request time."""
    unfinished = requests.filter(~has_status(COMPLETED)).join(
        _written(reports), "source_run_id"
    )
    return transition_status(
        unfinished.filter(_is_reported_after_request()).drop("created_at"),
        COMPLETED,
        now,
    )


def find_stalled(
    requests: DataFrame, job_runs: DataFrame, now: datetime, min_age: timedelta
) -> DataFrame:
    """Return open requests, unchanged for at least ``min_age``, that the service will not advance.

    The analyzer only processes requests whose run has finished, and the watcher only fails those whose analyzer
    failed. The ``reason`` column indicates whether the run is unknown to the platform or has never finished.
    """
    is_failed = is_true(is_finished() & ~F.col("result_state").eqNullSafe(SUCCESS))
    runs = job_runs.groupBy("run_id").agg(
        *named(finished=F.bool_or(is_true(is_finished())), failed=F.bool_or(is_failed))
    )
    failed_analyzers = runs.filter("failed").select(
        F.col("run_id").alias("analyzer_run_id")
    )
    stale = requests.filter(
        has_status(PENDING, RUNNING)
        & (F.col("updated_at") <= timestamp_literal(now - min_age))
    )
    candidates = lookup_join(
        stale, failed_analyzers, "analyzer_run_id", "left_anti", has_status(RUNNING)
    )
    joined = candidates.join(
        runs.withColumnRenamed("run_id", "source_run_id"), "source_run_id", "left"
    )
    reason = first_matching_case(
        unknown_run=F.isnull("finished"), unfinished_run=~F.col("finished")
    ).alias("reason")
    return joined.select("source_run_id", "source_job_id", "updated_at", reason).filter(
        F.isnotnull("reason")
    )


def summarize_backlog(requests: DataFrame) -> DataFrame:
    """Return request counts by status, the oldest open request time and the median turnaround per job."""
    counts = requests.groupBy("source_job_id").agg(
        F.count("*").alias("requests"),
        *(F.count_if(has_status(status)).alias(status.lower()) for status in STATUSES),
        F.min(F.when(has_status(PENDING, RUNNING), F.col("requested_at"))).alias(
            "oldest_open_at"
        ),
    )
    turnaround = millis_between("requested_at", "updated_at")
    completed = requests.filter(has_status(COMPLETED))
    medians = exact_percentiles(
        completed, ["source_job_id"], turnaround, median_turnaround_ms=0.5
    )
    return counts.join(medians, "source_job_id", "left")


def _get_locale_changes(console: DataFrame) -> DataFrame:
    is_valid = (F.col("kind") == "locale") & F.col("locale").isin(*LOCALES)
    return console.filter(is_valid).select("received_at", "request_id", "locale")


def locale_at(
    console: DataFrame, as_of: datetime, initial_locale: str = DEFAULT_LOCALE
) -> Column:
    """Return the locale for new reports at ``as_of``, as a scalar subquery."""
    changes = _get_locale_changes(console).filter(
        F.col("received_at") <= timestamp_literal(as_of)
    )
    latest_locale = changes.agg(
        F.max_by("locale", F.struct("received_at", "request_id"))
    )
    return F.coalesce(latest_locale.scalar(), F.lit(initial_locale))


def with_locale(
    requests: DataFrame, console: DataFrame, initial_locale: str = DEFAULT_LOCALE
) -> DataFrame:
    """Add ``report_locale``, the locale in effect for new reports at the time of each request."""
    changes = _get_locale_changes(console).distinct()
    request_order = ("requested_at", "source_run_id")
    change_order = ("received_at", "request_id")
    joined = as_of_join(
        requests,
        changes,
        [],
        request_order,
        change_order,
        report_locale=last_non_null("locale"),
    )
    return joined.fillna({"report_locale": initial_locale})
