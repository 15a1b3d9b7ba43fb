"""Table definitions for the audit service. All schemas are declared explicitly, never inferred."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table's name, DDL schema and merge key.

    Tables that grow over time are partitioned by the ``partition`` column, hashed into ``shards`` buckets if set.
    That column must be functionally dependent on the key. It need not be in the schema, as it can be supplied with
    writes and lookups. Rows matching the SQL predicate ``is_open`` go to a separate partition. If a key exists in
    both the lake and the store, the store takes precedence unless the lake has a later timestamp in ``newer``.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    partition: str | None = None
    shards: int = 0
    is_open: str | None = None
    newer: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer can prune from joins and unions."""
        return spark.sql(
            f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{self.ddl}>) AS row) LIMIT 0"
        )


BY_RUN = ("source_run_id",)
BY_JOB = ("job_id",)
BY_REQUEST = ("request_id",)
# Partition columns for history tables: the UTC end date for runs, and the UTC date for other events.
END_DATE, DAY = "end_date", "day"
NUM_SHARDS = 16

# Source tables from the job platform, the model gateway and the console.

JOB_RUNS = Table(
    "job_runs",
    """run_id bigint, job_id bigint, start_ms bigint, end_ms bigint, life_cycle_state string,
    result_state string, state_message string, parameters array<struct<name: string, value: string>>,
    tasks array<struct<task_key: string, source_path: string>>, setup_ms bigint, queue_ms bigint,
    execution_ms bigint, listed_at timestamp""",
    ("run_id",),
    END_DATE,
    newer="listed_at",
)
JOB_CATALOG = Table(
    "job_catalog",
    """job_id bigint, job_name string, owner string, workload string, tags array<string>,
    tasks array<struct<task_key: string, source_path: string, depends_on: array<string>>>,
    input_tables array<string>, output_tables array<string>""",
    BY_JOB,
)
RUN_TIMELINE = Table(
    "run_timeline",
    """run_id bigint, job_id bigint, task_key string, period_start timestamp, period_end timestamp,
    result_state string""",
)
WORKSPACE_FILES = Table(
    "workspace_files",
    "source_path string, content_base64 string, error string, modified_at timestamp",
    ("source_path",),
    newer="modified_at",
)
MODEL_CALLS = Table(
    "model_calls",
    """call_id bigint, source_run_id bigint, request_id bigint, endpoint string, reply string,
    error string, latency_ms bigint, input_tokens bigint, output_tokens bigint, invoked_at timestamp""",
    ("call_id",),
)
CONSOLE_REQUESTS = Table(
    "console_requests",
    """request_id bigint, kind string, job_id bigint, enabled boolean, policy_version string,
    source_run_id bigint, locale string, message string,
    history array<struct<role: string, content: string>>, email string, user_name string,
    received_at timestamp""",
    BY_REQUEST,
)
FAILURE_NOTES = Table(
    "failure_notes",
    "note_id bigint, source_run_id bigint, call_id bigint, noted_at timestamp, message string, filed_under string",
    ("note_id",),
)

# The business data under audit.

CUSTOMER_EVENTS = Table(
    "customer_events",
    "customer_id bigint, event_date date, event_type string, amount double, source_run_id bigint",
)
CUSTOMER_LTV = Table(
    "customer_ltv",
    "customer_id bigint, ltv double, as_of_date date, scenario string, source_run_id bigint",
    BY_RUN,
    "source_run_id",
    NUM_SHARDS,
)

# Tables managed by the service.

WATCHED_JOBS = Table(
    "watched_jobs",
    """job_id bigint, job_name string, enabled boolean, status string, policy_version string,
    output_table_overrides string, added_by string, added_at timestamp, updated_at timestamp""",
    BY_JOB,
)
WATCHER_STATE = Table(
    "watcher_state",
    "job_id bigint, last_end_time timestamp, last_run_id bigint, last_checked_at timestamp, status string",
    BY_JOB,
)
ANALYSIS_REQUESTS = Table(
    "analysis_requests",
    """source_run_id bigint, source_job_id bigint, scenario string, report_locale string, status string,
    analyzer_run_id bigint, requested_at timestamp, updated_at timestamp, error string""",
    BY_RUN,
    END_DATE,
    is_open="status IN ('PENDING', 'RUNNING')",
)
RUN_REPORTS = Table(
    "run_reports",
    """report_id string, source_run_id bigint, source_job_id bigint, scenario string,
    report_locale string, verdict string, severity string, score double, summary string,
    evidence_json string, suggested_diff string, policy_version string, policy_hash string,
    policy_snapshot string, model_endpoint string, created_at timestamp""",
    BY_RUN,
    END_DATE,
)
QUALITY_METRICS = Table(
    "quality_metrics",
    """source_run_id bigint, metric_key string, metric_value double, threshold_value double,
    passed boolean, measured_at timestamp""",
    BY_RUN,
    END_DATE,
)
SOURCE_SNAPSHOTS = Table(
    "source_snapshots",
    """source_run_id bigint, position int, task_key string, source_path string, captured boolean,
    source_text string, captured_at timestamp""",
    BY_RUN,
    END_DATE,
)
INVOCATION_LOG = Table(
    "llm_invocations",
    """call_id bigint, source_run_id bigint, endpoint string, status string, semantic_failed boolean,
    latency_ms bigint, input_tokens bigint, output_tokens bigint, error string, invoked_at timestamp""",
    ("source_run_id", "call_id"),
    END_DATE,
)
POLICY_VERSIONS = Table(
    "analysis_policy_versions",
    "policy_version string, policy_hash string, policy_snapshot string, active boolean, created_at timestamp",
    ("policy_hash",),
)
APP_SETTINGS = Table(
    "app_settings",
    "setting_key string, setting_value string, updated_at timestamp",
    ("setting_key",),
)
AUDIT_LOG = Table(
    "watch_audit_log",
    """event_id string, request_id bigint, job_id bigint, action string, actor string,
    details_json string, event_time timestamp""",
    BY_REQUEST,
    DAY,
)

CUSTOMER_TABLES = (CUSTOMER_EVENTS, CUSTOMER_LTV)
SERVICE_TABLES = (
    WATCHED_JOBS,
    WATCHER_STATE,
    ANALYSIS_REQUESTS,
    RUN_REPORTS,
    QUALITY_METRICS,
    SOURCE_SNAPSHOTS,
    INVOCATION_LOG,
    POLICY_VERSIONS,
    APP_SETTINGS,
    AUDIT_LOG,
)
PLATFORM_TABLES = (JOB_RUNS, JOB_CATALOG, RUN_TIMELINE, WORKSPACE_FILES)
INPUT_TABLES = (
    *PLATFORM_TABLES,
    MODEL_CALLS,
    CONSOLE_REQUESTS,
    FAILURE_NOTES,
    *CUSTOMER_TABLES,
)
# The lake may also contain state from an earlier installation: its registry, cursors, queue and reports.
LAKE_TABLES = (
    *INPUT_TABLES,
    WATCHED_JOBS,
    WATCHER_STATE,
    ANALYSIS_REQUESTS,
    RUN_REPORTS,
)
