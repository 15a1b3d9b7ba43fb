"""Operators on run outputs: sampling, quarantine flags, run-to-run comparison and publishing valid values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions.columns import is_true, named, named_struct
from runaudit.functions.numbers import finite_or_null, is_finite, money_sum
from runaudit.functions.scoring import DEFAULT_THRESHOLDS, Thresholds
from runaudit.operators import quality
from runaudit.operators.ordered import last_non_null, with_preceding
from runaudit.operators.relational import lookup_join, top_per_key, with_membership_flag
from runaudit.operators.revenue import RUN_CUSTOMER_KEY
from runaudit.operators.runs import RUN_ORDER
from runaudit.session import materialize

ROW_COLUMNS = ["source_run_id", "customer_id", "ltv", "as_of_date"]
RULE_FLAGS = ["null_id", "duplicate_id", "negative_ltv"]


def _smallest_random_keys(num_copies: Column, seed: Column, count: int) -> Column:
    """Return the ``count`` smallest of ``num_copies`` random keys without generating all of them.

    The spacings between exponential order statistics are themselves exponential, with a rate equal to
    the number of remaining variables (Rényi, 1953).
    """

    def draw_spacing(index: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, index), 12) + 0.5) / float(
            1 << 52
        )
        return -F.log(uniform) / (num_copies - index)

    def compute_order_statistic(index: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), index),
            F.lit(0.0),
            lambda acc, step: acc + draw_spacing(step),
        )

    return F.transform(
        F.sequence(F.lit(0), F.least(num_copies, F.lit(count)).cast("int") - 1),
        compute_order_statistic,
    )


def sample(outputs: DataFrame, rows_per_run: int = 20) -> DataFrame:
    """Sample each run's rows uniformly without replacement. The result is deterministic for any row order.

    Each duplicate gets its own random key, so duplicates are neither oversampled nor selected as a group.
    """
    distinct_rows = outputs.groupBy(*ROW_COLUMNS).agg(F.count("*").alias("copies"))
    random_keys = _smallest_random_keys(
        F.col("copies"), F.xxhash64(*ROW_COLUMNS), rows_per_run
    )
    candidates = distinct_rows.select(*ROW_COLUMNS, F.explode(random_keys).alias("lot"))
    order = [F.asc(name) for name in ("lot", *ROW_COLUMNS[1:])]
    sampled = top_per_key(
        candidates, ["source_run_id"], order, rows_per_run, rank="sample_no"
    )
    row_counts = outputs.groupBy("source_run_id").agg(F.count("*").alias("run_rows"))
    return sampled.join(row_counts, "source_run_id").select(
        "source_run_id", "sample_no", "run_rows", *ROW_COLUMNS[1:]
    )


def compute_run_totals(outputs: DataFrame) -> DataFrame:
    """Compute the row count, sum of finite LTV values and latest date for each run."""
    totals = named(
        row_count=F.count("*"),
        total_ltv=money_sum(finite_or_null("ltv")),
        newest_date=F.max("as_of_date"),
    )
    return outputs.groupBy("source_run_id").agg(*totals)


def find_duplicate_customers(outputs: DataFrame) -> DataFrame:
    """Return the customers that appear more than once in a run's output."""
    customer_counts = (
        outputs.filter(F.isnotnull("customer_id")).groupBy(*RUN_CUSTOMER_KEY).count()
    )
    return customer_counts.filter(F.col("count") > 1).select(*RUN_CUSTOMER_KEY)


def with_rule_flags(outputs: DataFrame, duplicate_customers: DataFrame) -> DataFrame:
    """Add a violation flag per rule, plus ``quarantined`` if any is set. Every row of a duplicate customer is flagged."""
    flagged = with_membership_flag(
        outputs, duplicate_customers, RUN_CUSTOMER_KEY, "duplicate_id"
    ).withColumns(
        {"null_id": F.isnull("customer_id"), "negative_ltv": is_true(F.col("ltv") < 0)}
    )
    return flagged.withColumn("quarantined", F.greatest(*RULE_FLAGS))


def compute_customer_drift(runs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Count the customers each run gained and lost relative to the previous run of the same job."""
    job_runs = runs.select("job_id", *RUN_ORDER)
    with_previous = with_preceding(
        job_runs, ["job_id"], RUN_ORDER, previous_run_id=last_non_null("run_id")
    )
    run_pairs = materialize(
        with_previous.filter(F.isnotnull("previous_run_id")).select(
            "run_id", "job_id", "previous_run_id"
        )
    )

    # A run's rows are used in two comparisons: once as the current run and once as the previous run.
    comparison_sides = F.array(
        named_struct(source_run_id="run_id", is_current=F.lit(True)),
        named_struct(source_run_id="previous_run_id", is_current=F.lit(False)),
    )
    rows_with_id = outputs.filter(F.isnotnull("customer_id"))
    comparison_rows = lookup_join(
        rows_with_id,
        run_pairs.select("run_id", F.inline(comparison_sides)),
        "source_run_id",
        "inner",
    )
    customer_presence = comparison_rows.groupBy("run_id", "customer_id").agg(
        *named(now=F.bool_or("is_current"), before=F.bool_or(~F.col("is_current")))
    )
    counts = {
        "customers": F.count_if("now"),
        "previous_customers": F.count_if("before"),
        "gained": F.count_if(~F.col("before")),
        "lost": F.count_if(~F.col("now")),
    }
    return run_pairs.join(
        customer_presence.groupBy("run_id").agg(*named(**counts)), "run_id", "left"
    ).fillna(0, list(counts))


def get_latest_valid_values(
    measured_runs: DataFrame,
    outputs: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the latest finite LTV for each job and customer, from runs that passed every check."""
    passing_runs = measured_runs.filter(quality.count_failed_checks(thresholds) == 0)
    passing_runs = passing_runs.select(
        F.col("run_id").alias("source_run_id"), "job_id", "end_time"
    )
    valid_rows = lookup_join(
        outputs.filter(is_finite("ltv")), passing_runs, "source_run_id", "inner"
    )
    latest = F.max(F.struct("end_time", "source_run_id", "ltv", "as_of_date")).alias(
        "last"
    )
    return (
        valid_rows.groupBy("job_id", "customer_id")
        .agg(latest)
        .select("job_id", "customer_id", "last.*")
        .drop("end_time")
    )
