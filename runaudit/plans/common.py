"""Shared helpers for the built-in queries: a fixed timestamp, scratch stores and run loaders."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from runaudit.jobs.analyzer import Analyzer
from runaudit.operators import policies
from runaudit.operators.models import RecordedModel
from runaudit.operators.quality import with_measurements
from runaudit.operators.reviews import with_latest_review
from runaudit.operators.runs import finished_runs, with_sources
from runaudit.session import new_scratch_path
from runaudit.sources.lake import Lake
from runaudit.sources.store import Store
from runaudit.sources.tables import MODEL_CALLS, WORKSPACE_FILES, Table

# Default timestamp for output rows, fixed so that query results are reproducible.
AS_OF = datetime(2025, 4, 1, tzinfo=timezone.utc)


def scratch_store(lake: Lake, without: Collection[Table] = ()) -> Store:
    """Create a store over the source tables in the shared scratch directory. Tables in ``without`` start empty."""
    return Store(
        lake.spark,
        new_scratch_path(lake.spark, "store"),
        lake,
        lake.delivered().difference(without),
    )


def load_runs_with_sources(lake: Lake) -> DataFrame:
    """Load all finished runs with their sources."""
    return with_sources(finished_runs(lake.job_runs), lake.job_catalog)


def load_assessed_runs(lake: Lake) -> DataFrame:
    """Load all finished runs with their output quality metrics and latest recorded review."""
    runs_with_metrics = with_measurements(
        load_runs_with_sources(lake), lake.customer_events, lake.customer_ltv
    )
    return with_latest_review(runs_with_metrics, lake.model_calls)


def build_replay_analyzer(store: Store) -> Analyzer:
    """Build an analyzer that uses the current policy and replays recorded model calls."""
    return Analyzer(
        policies.load(store.read(WORKSPACE_FILES)),
        RecordedModel(store.read(MODEL_CALLS)),
    )
