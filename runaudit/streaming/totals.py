"""Streaming aggregations over transactions, output rows and model calls, which may arrive out of order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runaudit.functions.clock import utc_date
from runaudit.functions.columns import named
from runaudit.operators.relational import union_all
from runaudit.operators.revenue import RUN_CUSTOMER_KEY, lifetime_value_columns
from runaudit.sources.store import Store
from runaudit.sources.tables import BY_RUN, DAY, NUM_SHARDS, Table
from runaudit.streaming.runner import upsert_aggregates

CUSTOMER_VALUES = Table(
    "customer_values",
    "customer_id bigint, transactions bigint, ltv double, as_of_date date",
    ("customer_id",),
    "customer_id",
    NUM_SHARDS,
)
MODEL_HEALTH = Table(
    "model_health",
    """endpoint string, period_start timestamp, calls bigint, failed_calls bigint, throttled_calls bigint,
    mean_latency_ms double""",
    ("endpoint", "period_start"),
    DAY,
)
OUTPUT_PROFILES = Table(
    "output_profiles",
    """source_run_id bigint, row_count bigint, null_ids bigint, duplicate_ids bigint, negative_rows bigint,
    newest_date date""",
    BY_RUN,
    "source_run_id",
    NUM_SHARDS,
)

# The HTTP status code that prefixes the error message of a throttled call.
THROTTLED_STATUS_CODE = "429"


def start_customer_values(
    events: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain each customer's lifetime value, upserting only the customers in each micro-batch."""
    customer_values = events.groupBy("customer_id").agg(
        F.count("*").alias("transactions"), *lifetime_value_columns()
    )
    return upsert_aggregates(customer_values, store, CUSTOMER_VALUES, every)


def start_model_health(
    calls: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Track errors, throttling and latency per endpoint over a 1-hour window that slides every 15 minutes."""
    metrics_df = calls.groupBy(
        "endpoint", F.window("invoked_at", "1 hour", "15 minutes")
    ).agg(
        *named(
            calls=F.count("*"),
            failed_calls=F.count("error"),
            throttled_calls=F.count_if(
                F.col("error").startswith(THROTTLED_STATUS_CODE)
            ),
            mean_latency_ms=F.avg(F.when(F.isnull("error"), F.col("latency_ms"))),
        )
    )
    output_df = metrics_df.withColumns(
        {"period_start": F.col("window.start"), DAY: utc_date("window.start")}
    )
    return upsert_aggregates(output_df, store, MODEL_HEALTH, every)


def start_output_profiles(
    outputs: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Update each run's data quality metrics as its output rows arrive.

    Within a run, every row except each customer's first counts as a duplicate, even across micro-batches. Spark's
    state store tracks the keys already seen, so each batch looks up only its own customers.
    """
    distinct_keys = outputs.select(*RUN_CUSTOMER_KEY).dropna().dropDuplicates()
    is_output_row = F.col("is_row")
    row_count = F.count_if("is_row")
    flagged_df = union_all(
        [
            outputs.withColumn("is_row", F.lit(True)),
            distinct_keys.withColumn("is_row", F.lit(False)),
        ]
    )
    aggregations = named(
        row_count=row_count,
        null_ids=F.count_if(is_output_row & F.isnull("customer_id")),
        duplicate_ids=row_count - F.count_if(~is_output_row),
        negative_rows=F.count_if(F.col("ltv") < 0),
        newest_date=F.max("as_of_date"),
    )
    return upsert_aggregates(
        flagged_df.groupBy("source_run_id").agg(*aggregations),
        store,
        OUTPUT_PROFILES,
        every,
    )
