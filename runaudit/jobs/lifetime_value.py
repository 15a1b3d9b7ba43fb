"""The audited business job, which computes and stores each customer's lifetime value (LTV) per run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runaudit.functions.columns import named
from runaudit.functions.messages import SCENARIOS
from runaudit.operators.relational import lookup_join
from runaudit.operators.revenue import RUN_CUSTOMER_KEY, compute_lifetime_value
from runaudit.operators.runs import unsuccessful_runs
from runaudit.session import staging
from runaudit.sources.store import Store
from runaudit.sources.tables import CUSTOMER_EVENTS, CUSTOMER_LTV, JOB_RUNS, Table

# A snapshot of the job's latest input. Audits never use it: they read the source transactions from the lake.
LTV_TRANSACTIONS = Table("ltv_transactions", CUSTOMER_EVENTS.ddl)


def build(
    store: Store, events: DataFrame, run_id: int, scenario: str = "normal"
) -> None:
    """Snapshot the transactions and replace this run's rows with per-customer totals. Other runs are unchanged."""
    if scenario not in SCENARIOS:
        raise ValueError(
            f"The scenario must be one of {', '.join(SCENARIOS)}: {scenario!r}"
        )
    source_run_id = F.lit(run_id).cast("bigint").alias("source_run_id")
    customer_ltv = compute_lifetime_value(store.overwrite(LTV_TRANSACTIONS, events))
    run_output = customer_ltv.select(
        "*", F.lit(scenario).alias("scenario"), source_run_id
    )
    store.replace_by_key(
        CUSTOMER_LTV,
        run_output,
        store.spark.range(1, numPartitions=1).select(source_run_id),
    )


def rerun_unsuccessful(store: Store) -> None:
    """Recompute each unsuccessful run's output from its input. If a run has no input, its rows are deleted."""
    with staging(store.spark) as stage:
        failed_runs = stage(
            unsuccessful_runs(store.read(JOB_RUNS)).select(
                *named(source_run_id="run_id"), "scenario"
            )
        )
        events = lookup_join(
            store.read(CUSTOMER_EVENTS), failed_runs, "source_run_id", "inner"
        )
        store.replace_by_key(
            CUSTOMER_LTV,
            compute_lifetime_value(events, [*RUN_CUSTOMER_KEY, "scenario"]),
            failed_runs,
        )
