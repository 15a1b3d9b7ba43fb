"""Compute customer lifetime value (LTV) from transactions and reconcile each run's output with its input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions.columns import first_matching_case, is_true, named
from runaudit.functions.numbers import finite_or_null, is_finite, money_sum
from runaudit.functions.text import trimmed
from runaudit.operators.relational import lookup_join, union_all

RUN_CUSTOMER_KEY = ["source_run_id", "customer_id"]
AMOUNT_TOLERANCE = 0.005

# Transaction types that refund the customer, so their amounts must not be positive.
RETURN_TYPES = ("refund", "cancellation")


def lifetime_value_columns() -> list[Column]:
    """Return the LTV aggregates: the signed sum of amounts and the latest transaction date."""
    return named(ltv=money_sum("amount"), as_of_date=F.max("event_date"))


def compute_lifetime_value(
    events: DataFrame, keys: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Compute net revenue per key. Refunds keep their sign, and null ids form one group."""
    return events.groupBy(*keys).agg(*lifetime_value_columns())


def compute_gross_volume(events: DataFrame) -> DataFrame:
    """Compute each customer's gross volume (sum of absolute amounts), net value and their difference."""
    amount = finite_or_null("amount")
    gross = money_sum(F.abs(amount))
    net = money_sum(amount)
    return events.groupBy("customer_id").agg(
        *named(
            gross_volume=gross,
            net_value=net,
            overstatement=F.round(gross - net, 2),
            as_of_date=F.max("event_date"),
        )
    )


def check_transactions(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Check each run's input for rows dated after the run ended and refunds with a positive amount."""
    run_end_dates = runs.select(F.col("run_id").alias("source_run_id"), "end_date")
    days_ahead = F.datediff("event_date", "end_date")
    # Nearly all rows are purchases, so short-circuit on an exact match to skip trimming and lowercasing.
    is_return = (F.col("event_type") != "purchase") & F.lower(
        trimmed("event_type")
    ).isin(*RETURN_TYPES)
    aggregates = named(
        transactions=F.count("*"),
        future_rows=F.count_if(days_ahead > 0),
        max_days_ahead=F.max(F.when(days_ahead > 0, days_ahead)),
        undated_rows=F.count_if(F.isnull("event_date")),
        positive_refunds=F.count_if((finite_or_null("amount") > 0) & is_return),
    )
    run_stats = (
        lookup_join(events, run_end_dates, "source_run_id", "inner")
        .groupBy("source_run_id")
        .agg(*aggregates)
    )
    return run_stats.withColumn(
        "passed", (F.col("future_rows") == 0) & (F.col("positive_refunds") == 0)
    )


def _aggregate_inputs_and_outputs(events: DataFrame, outputs: DataFrame) -> DataFrame:
    """Aggregate inputs and outputs into one row per run and customer.

    A union needs only one shuffle of partial aggregates, whereas an outer join would also need a sort.
    """
    combined = union_all(
        [
            events.select(*RUN_CUSTOMER_KEY, "amount", F.lit(True).alias("is_input")),
            outputs.select(*RUN_CUSTOMER_KEY, "ltv", F.lit(False).alias("is_input")),
        ]
    )
    return combined.groupBy(*RUN_CUSTOMER_KEY).agg(
        *named(
            was_read=F.bool_or("is_input"),
            expected_ltv=money_sum("amount"),
            output_rows=F.count_if(~F.col("is_input")),
            ltv=F.max("ltv"),
        )
    )


def check_customer_consistency(events: DataFrame, outputs: DataFrame) -> DataFrame:
    """Count the customers in each run's input and output, and those present in only one of the two."""
    in_input = F.col("was_read")
    in_output = F.col("output_rows") > 0

    def count_customers(condition: Column) -> Column:
        return F.count_if(condition & F.isnotnull("customer_id"))

    aggregates = named(
        input_customers=count_customers(in_input),
        output_customers=count_customers(in_output),
        missing_customers=count_customers(~in_output),
        extra_customers=count_customers(~in_input),
        counts_agree=count_customers(in_input) == count_customers(in_output),
    )
    return (
        _aggregate_inputs_and_outputs(events, outputs)
        .groupBy("source_run_id")
        .agg(*aggregates)
    )


def reconcile(events: DataFrame, outputs: DataFrame, runs: DataFrame) -> DataFrame:
    """For each of ``runs``, return the customers whose stored LTV does not match the net revenue in its input."""
    expected = F.col("expected_ltv")
    reported = F.col("ltv")
    row_count = F.col("output_rows")
    is_match = (expected.isNull() & reported.isNull()) | is_true(
        F.abs(reported - expected) <= AMOUNT_TOLERANCE
    )
    mismatch_type = first_matching_case(
        missing=row_count == 0,
        unexpected=~F.col("was_read"),
        repeated=row_count > 1,
        wrong=~is_match,
    )
    compared = _aggregate_inputs_and_outputs(events, outputs).select(
        *RUN_CUSTOMER_KEY,
        mismatch_type.alias("problem"),
        "expected_ltv",
        F.when(row_count == 1, finite_or_null(reported)).alias("reported_ltv"),
        "output_rows",
    )
    mismatches = compared.filter(F.isnotnull("customer_id") & F.isnotnull("problem"))
    return lookup_join(
        mismatches,
        runs.select(F.col("run_id").alias("source_run_id")),
        "source_run_id",
        "left_semi",
    )


def detect_sign_loss(events: DataFrame, outputs: DataFrame) -> DataFrame:
    """Classify each run's LTV formula as ``net`` (signed sum), ``gross`` (sum of absolute amounts) or ``other``.

    Only customers with refunds are compared, since both formulas give the same result for the rest.
    """
    valid_events = events.filter(F.isnotnull("customer_id") & is_finite("amount"))
    totals = valid_events.groupBy(*RUN_CUSTOMER_KEY).agg(
        *named(net=F.sum("amount"), gross=F.sum(F.abs("amount")))
    )
    refunded = totals.filter(F.col("gross") - F.col("net") > 2 * AMOUNT_TOLERANCE)
    refunded_outputs = lookup_join(
        outputs.filter(F.isnotnull("customer_id") & is_finite("ltv")),
        refunded,
        RUN_CUSTOMER_KEY,
        "inner",
    )

    def count_matches(formula: str) -> Column:
        return F.count_if(F.abs(F.col("ltv") - F.col(formula)) <= AMOUNT_TOLERANCE)

    total_rows = F.count("*")
    net_rows = count_matches("net")
    gross_rows = count_matches("gross")
    formula = first_matching_case(
        net=net_rows == total_rows, gross=gross_rows == total_rows
    ).otherwise("other")
    aggregates = named(
        telling_rows=total_rows,
        net_rows=net_rows,
        gross_rows=gross_rows,
        formula=formula,
    )
    return refunded_outputs.groupBy("source_run_id").agg(*aggregates)
