"""Publish audited output to downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runaudit.functions.scoring import DEFAULT_THRESHOLDS, Thresholds
from runaudit.operators.outputs import (
    find_duplicate_customers,
    get_latest_valid_values,
    with_rule_flags,
)
from runaudit.operators.quality import with_measurements
from runaudit.operators.runs import successful_runs
from runaudit.session import run_concurrently, staging
from runaudit.sources.store import Store
from runaudit.sources.tables import CUSTOMER_EVENTS, CUSTOMER_LTV, JOB_RUNS, Table

CLEAN_LTV = Table("clean_ltv", CUSTOMER_LTV.ddl)
QUARANTINED_LTV = Table(
    "quarantined_ltv",
    f"{CUSTOMER_LTV.ddl}, null_id boolean, duplicate_id boolean, negative_ltv boolean",
)
TRUSTED_LTV = Table(
    "trusted_ltv",
    "job_id bigint, customer_id bigint, source_run_id bigint, ltv double, as_of_date date",
)


def quarantine(store: Store) -> DataFrame:
    """Split the output into clean and quarantine tables by the quality rules. Return the quarantined rows."""
    outputs = store.read(CUSTOMER_LTV)
    with staging(store.spark) as stage:
        flagged_outputs = with_rule_flags(
            outputs, stage(find_duplicate_customers(outputs))
        )
        run_concurrently(
            store.spark,
            lambda: store.overwrite(
                CLEAN_LTV, flagged_outputs.filter(~F.col("quarantined"))
            ),
            lambda: store.overwrite(
                QUARANTINED_LTV, flagged_outputs.filter("quarantined")
            ),
        )
    return store.read(QUARANTINED_LTV)


def publish_trusted(
    store: Store, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Publish and return each job's latest customer values, using only runs that passed every check."""
    outputs = store.read(CUSTOMER_LTV)
    measured_runs = with_measurements(
        successful_runs(store.read(JOB_RUNS)),
        store.read(CUSTOMER_EVENTS),
        outputs,
        rescan=True,
    )
    return store.overwrite(
        TRUSTED_LTV, get_latest_valid_values(measured_runs, outputs, thresholds)
    )
