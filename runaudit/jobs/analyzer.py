"""Analyzer job: generate a scored report for every open request."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runaudit.functions.clock import timestamp_literal
from runaudit.functions.columns import named
from runaudit.functions.scoring import DEFAULT_THRESHOLDS, Thresholds
from runaudit.jobs.asking import REVIEW_REPLIES, get_or_request_reviews
from runaudit.operators import (
    patches,
    policies,
    quality,
    queue,
    reports,
    reviews,
    snapshots,
)
from runaudit.operators.models import Model
from runaudit.operators.policies import Policy
from runaudit.operators.relational import lookup_join
from runaudit.operators.runs import finished_records, deduplicate_runs, with_sources
from runaudit.operators.targets import LIFETIME_VALUES, Target
from runaudit.session import Stage, run_concurrently, staging
from runaudit.sources import tables
from runaudit.sources.store import Store
from runaudit.sources.tables import BY_RUN, END_DATE, Table

RUN_COLUMNS = (
    "run_id",
    "end_date",
    "duration_ms",
    "result_state",
    "succeeded",
    "sources",
    "has_sources",
)
REPORT_POLICIES = Table(
    "report_policies",
    "source_run_id bigint, report_id string, policy_name string",
    BY_RUN,
    END_DATE,
)


def _select_run_keys(runs: DataFrame) -> DataFrame:
    return runs.select(F.col("run_id").alias("source_run_id"), END_DATE)


def load_target_tables(
    store: Store, target: Target
) -> tuple[DataFrame | None, DataFrame]:
    """Load a target's optional input table and its output table. Customer tables include rows written to the store."""
    customer_tables = {table.name: table for table in tables.CUSTOMER_TABLES}

    def read_table(name: str) -> DataFrame:
        return (
            store.read(customer_tables[name])
            if name in customer_tables
            else store.lake.named(name)
        )

    return read_table(target.input_table) if target.input_table else None, read_table(
        target.table
    )


def store_snapshots(
    store: Store,
    runs: DataFrame,
    files_df: DataFrame,
    now: datetime,
    max_chars: int | None = None,
) -> DataFrame:
    """Replace the snapshots for ``runs``, including runs that no longer have a source, and return the new rows."""
    snapshots_df = snapshots.capture(runs, files_df, max_chars).withColumn(
        "captured_at", timestamp_literal(now)
    )
    return store.replace_by_key(
        tables.SOURCE_SNAPSHOTS, snapshots_df, _select_run_keys(runs)
    )


def store_metrics(
    store: Store,
    assessed_df: DataFrame,
    now: datetime,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Replace the quality metrics for measured and reviewed runs, and return the new rows."""
    metrics_df = quality.build_metric_rows(assessed_df, now, thresholds)
    return store.replace_by_key(
        tables.QUALITY_METRICS, metrics_df, _select_run_keys(assessed_df)
    )


@dataclass(frozen=True)
class Analyzer:
    """Checks each run's ``target`` output against thresholds and has a model review its full code against a policy.

    If ``policy`` is None, each run uses the rules and thresholds of the policy routed to its job, and the policy
    files are reloaded on every pass.
    """

    policy: Policy | None
    model: Model
    thresholds: Thresholds = DEFAULT_THRESHOLDS
    target: Target = LIFETIME_VALUES

    def analyze(
        self, store: Store, now: datetime, records_df: DataFrame | None = None
    ) -> list[Table]:
        """Generate a report for each PENDING or RUNNING request whose run has finished, and mark it completed.

        ``records_df`` overrides the store's records of finished runs. Returns the tables written;
        their count does not grow with the number of runs.
        """
        return list(self.analyze_in_steps(store, now, records_df))

    def analyze_in_steps(
        self, store: Store, now: datetime, records_df: DataFrame | None = None
    ) -> Iterator[Table]:
        """Like ``analyze``, but yield each table as soon as it is written.

        Requests are marked completed last and all earlier writes are idempotent, so a pass is safe to interrupt.
        A request whose report is already stored is marked completed without being analyzed again.
        """
        if records_df is None:
            records_df = finished_records(store.read(tables.JOB_RUNS))
        with staging(store.spark) as stage:
            requests_df = stage(_load_open_requests(store, records_df, stage))
            with_policy_df, analyzer = self._with_policy(store, requests_df, stage)
            report_ids_df = store.matching(
                tables.RUN_REPORTS, _select_run_keys(requests_df)
            ).select(*named(answer_id="report_id"))
            join_condition = reports.report_id("run_id", analyzer.policy) == F.col(
                "answer_id"
            )
            unreported_df = stage(
                with_policy_df.join(report_ids_df, join_condition, "left_anti").drop(
                    "source_run_id"
                )
            )
            if not unreported_df.isEmpty():
                yield from analyzer._report(store, unreported_df, now, stage)
            store.upsert(
                tables.ANALYSIS_REQUESTS,
                queue.transition_status(requests_df, queue.COMPLETED, now),
            )
            yield tables.ANALYSIS_REQUESTS

    def _with_policy(
        self, store: Store, requests_df: DataFrame, stage: Stage
    ) -> tuple[DataFrame, Analyzer]:
        """Return the requests and an analyzer with the resolved policy and only the applicable thresholds."""
        policy, thresholds = self.policy, self.thresholds
        if policy is None:
            policies_df = stage(policies.parse(store.read(tables.WORKSPACE_FILES)))
            catalog_df = store.read(tables.JOB_CATALOG)
            watched_df = store.read(tables.WATCHED_JOBS)
            requests_df, policy = policies.with_routed_policy(
                requests_df, catalog_df, watched_df, policies_df
            )
            thresholds = policy.thresholds
        return requests_df, replace(
            self, policy=policy, thresholds=self.target.applicable(thresholds)
        )

    def _measured(self, store: Store, runs: DataFrame) -> DataFrame:
        input_df, output_df = (
            (
                None
                if df is None
                else quality.filter_to_successful_runs(df, runs, self.target.run)
            )
            for df in load_target_tables(store, self.target)
        )
        return quality.with_measurements(runs, input_df, output_df, self.target)

    def _report(
        self, store: Store, runs: DataFrame, now: datetime, stage: Stage
    ) -> Iterator[Table]:
        # Read the files once and reuse them for snapshots, prompts and patch verification.
        files_df = store.read(tables.WORKSPACE_FILES)
        measured_df, _ = run_concurrently(
            store.spark,
            lambda: stage(self._measured(store, runs)),
            lambda: store_snapshots(store, runs, files_df, now),
        )
        yield tables.SOURCE_SNAPSHOTS

        prompt = reviews.build_review_prompt(
            self.policy, F.col("report_locale"), self.thresholds
        )
        replies_df = get_or_request_reviews(
            store,
            runs,
            snapshots.with_task_sources(measured_df, files_df),
            prompt,
            self.model,
        )
        yield REVIEW_REPLIES

        verified_df = stage(
            patches.verify_patches(
                reviews.with_sections(replies_df),
                runs,
                snapshots.decode_files(files_df),
            )
        )
        review_cols = named(
            run_id="source_run_id", semantic_failed=reviews.is_breach("verdict")
        )
        reviewed_df = verified_df.select(
            *review_cols, "finding", "call_error", "suggested_diff", "endpoint"
        )
        assessed_df = measured_df.join(reviewed_df, "run_id")
        invocations_df = verified_df.filter(F.isnotnull("invoked_at"))
        run_concurrently(
            store.spark,
            lambda: store.upsert(
                tables.INVOCATION_LOG, patches.build_invocation_log(invocations_df)
            ),
            lambda: store_metrics(store, assessed_df, now, self.thresholds),
        )
        yield from (tables.INVOCATION_LOG, tables.QUALITY_METRICS)

        if "policy_name" in runs.columns:
            report_cols = named(
                source_run_id="run_id",
                report_id=reports.report_id("run_id", self.policy),
            )
            store.upsert(
                REPORT_POLICIES, runs.select(*report_cols, "policy_name", END_DATE)
            )
            yield REPORT_POLICIES
        store.upsert(
            tables.RUN_REPORTS,
            reports.assemble(assessed_df, self.policy, now, self.thresholds),
        )
        yield tables.RUN_REPORTS


def _load_open_requests(store: Store, records_df: DataFrame, stage: Stage) -> DataFrame:
    """Load open requests joined to their runs. Requests are staged first so that the run records only need a scan."""
    open_df = stage(store.open_rows(tables.ANALYSIS_REQUESTS))
    requests_df = open_df.withColumn("run_id", F.col("source_run_id"))
    runs = deduplicate_runs(
        lookup_join(records_df.drop("scenario"), requests_df, "run_id", "left_semi")
    )
    joined_df = with_sources(
        requests_df.join(runs, "run_id"), store.read(tables.JOB_CATALOG)
    )
    return joined_df.select(*open_df.columns, *RUN_COLUMNS)
