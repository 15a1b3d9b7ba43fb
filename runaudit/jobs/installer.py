"""Install the service: create its tables, register the starter jobs and store its settings."""

from __future__ import annotations

import re
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions.clock import timestamp_literal
from runaudit.functions.columns import named
from runaudit.functions.messages import DEFAULT_LOCALE, LOCALES
from runaudit.operators import policies
from runaudit.operators.registry import job_display_name
from runaudit.operators.relational import top_per_key
from runaudit.session import run_concurrently
from runaudit.sources import tables
from runaudit.sources.lake import Lake
from runaudit.sources.store import Store
from runaudit.sources.tables import APP_SETTINGS, POLICY_VERSIONS

# The catalog tag that identifies starter jobs, and the initial values of their registry entries.
STARTER_TAG = "starter"
STARTER_VERSION = "1.0.0"
INSTALLER = "installer"

DEFAULT_SCHEMA = "run_audit"
LOCALE_SETTING = "default_report_locale"


def open_schema(lake: Lake, warehouse: str, schema: str = DEFAULT_SCHEMA) -> Store:
    """Return the store for one installation: a warehouse folder layered over the lake's source tables."""
    if not re.fullmatch(r"[A-Za-z0-9_]+", schema):
        raise ValueError(
            f"A schema name takes only ASCII letters, digits and underscores: {schema!r}"
        )
    return Store(lake.spark, f"{warehouse}/{schema}", lake, lake.delivered())


def select_starter_jobs(catalog: DataFrame) -> DataFrame:
    """Return the catalog jobs tagged to be watched by default."""
    return catalog.filter(F.array_contains("tags", STARTER_TAG))


def _build_registry_entries(starter_jobs: DataFrame, now: datetime) -> DataFrame:
    return starter_jobs.select(
        *named(
            job_id="job_id",
            job_name=job_display_name(),
            enabled=F.lit(True),
            status=F.lit("ACTIVE"),
            policy_version=F.lit(STARTER_VERSION),
            output_table_overrides=F.lit(None),
            added_by=F.lit(INSTALLER),
            added_at=timestamp_literal(now),
            updated_at=timestamp_literal(now),
        )
    )


def _build_settings(catalog: DataFrame, locale: str, now: datetime) -> DataFrame:
    def get_job_id(workload: str) -> Column:
        return F.min(F.when(F.col("workload") == workload, F.col("job_id"))).cast(
            "string"
        )

    service_job_ids = catalog.agg(
        *named(
            watcher_job_id=get_job_id("watcher"), analysis_job_id=get_job_id("analyzer")
        )
    )
    settings = service_job_ids.withColumn(LOCALE_SETTING, F.lit(locale)).unpivot(
        [], None, "setting_key", "setting_value"
    )
    return settings.withColumn("updated_at", timestamp_literal(now))


def install(
    store: Store, starter_jobs: DataFrame, now: datetime, locale: str = DEFAULT_LOCALE
) -> None:
    """Create missing tables, activate the starter jobs and store the settings.

    Existing tables keep their rows, and a starter job that is already watched keeps its policy, its
    overrides and the record of who added it.
    """
    if locale not in LOCALES:
        raise ValueError(f"The locale must be one of {', '.join(LOCALES)}: {locale!r}")
    required_tables = (*tables.SERVICE_TABLES, *tables.CUSTOMER_TABLES)
    run_concurrently(
        store.spark, *(partial(store.create, table) for table in required_tables)
    )
    update_columns = ["job_name", "enabled", "status", "updated_at"]
    store.upsert_columns(
        tables.WATCHED_JOBS, _build_registry_entries(starter_jobs, now), update_columns
    )
    store.upsert(
        APP_SETTINGS, _build_settings(store.read(tables.JOB_CATALOG), locale, now)
    )


def get_installed_locale(store: Store) -> str:
    """Return the report locale chosen at installation, or the default if none is stored."""
    if not store.exists(APP_SETTINGS):
        return DEFAULT_LOCALE
    setting = (
        store.read(APP_SETTINGS).filter(F.col("setting_key") == LOCALE_SETTING).first()
    )
    return setting.setting_value if setting else DEFAULT_LOCALE


def store_policies(store: Store, parsed_policies: DataFrame, now: datetime) -> None:
    """Upsert the valid policies, deduplicated by hash, and mark the current one as ``active``."""
    valid_policies = parsed_policies.filter(F.isnull("problem")).select(
        "policy_version",
        "policy_hash",
        "policy_snapshot",
        *named(
            active=F.col("policy_name") == policies.CURRENT,
            created_at=timestamp_literal(now),
        ),
    )
    deactivated_policies = (
        store.read(POLICY_VERSIONS).filter("active").withColumn("active", F.lit(False))
    )
    policy_updates = top_per_key(
        valid_policies.unionByName(deactivated_policies),
        ["policy_hash"],
        [F.desc("active")],
    )
    store.upsert_columns(POLICY_VERSIONS, policy_updates, ["active"])
