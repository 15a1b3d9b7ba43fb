"""Scalability tests for query plans: no cross joins, no single-partition or hot-key bottlenecks, and pruned scans."""

import re
from collections.abc import Callable, Iterator
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runaudit.jobs.table_audit import TABLE_METRICS, audit_tables
from runaudit.operators import ordered, quality, timeline
from runaudit.operators.relational import lookup_join, split_hot_keys
from runaudit.operators.targets import Target
from runaudit.plans import customers, reports, reviews, runs
from runaudit.plans.catalog import queries
from runaudit.plans.common import AS_OF
from runaudit.session import materialize, get_checkpoint_dir, staging
from runaudit.sources.store import Store
from tests import builders as b

CROSS_JOIN_OR_UDF_PATTERN = r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython"
UNPARTITIONED_WINDOW_PATTERN = r"Window .*\n(?:.*Sort .*\n)?.*Exchange SinglePartition"
MIN_ROW_COUNTS = {"registry_kpis": 1, "report_kpis": 2, "audit_named_tables": 3}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def inspected_plans(spark, monkeypatch) -> None:
    """Validate the physical plan of every DataFrame written, checkpointed or collected during a test."""

    def with_plan_check(action):
        def wrapper(df):
            plan = get_executed_plan(df)
            assert not re.search(
                f"{CROSS_JOIN_OR_UDF_PATTERN}|{UNPARTITIONED_WINDOW_PATTERN}", plan
            ), plan
            return action(df)

        return wrapper

    df_class = type(spark.range(0))
    monkeypatch.setattr(df_class, "collect", with_plan_check(df_class.collect))
    monkeypatch.setattr(df_class, "checkpoint", with_plan_check(df_class.checkpoint))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_check(df_class.write.fget))
    )


@pytest.mark.parametrize("name", queries())
def test_query_has_scalable_plans_and_handles_empty_tables(
    spark, lake_of, inspected_plans, side_by_side, name
):
    empty_lake = lake_of()

    def check_query(name: str) -> None:
        assert len(
            queries()[name](spark, empty_lake.folder).collect()
        ) == MIN_ROW_COUNTS.get(name, 0)

    side_by_side(check_query)


def test_plan_check_rejects_cross_joins_and_unpartitioned_windows(
    spark, inspected_plans
):
    df = spark.range(9, numPartitions=3)
    for unscalable_df in (
        df.join(df.toDF("other")),
        df.select(F.row_number().over(Window.orderBy("id"))),
    ):
        with pytest.raises(AssertionError):
            unscalable_df.collect()


@pytest.fixture
def skewed(spark, settings) -> DataFrame:
    """Return a DataFrame where half the rows share one key and time, and configure Spark to treat it as large."""
    settings(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1_000)
    return spark.range(100_000, numPartitions=16).withColumns(
        {"key": key, "time": key, "noise": F.xxhash64("id")}
    )


def compute_max_partition_share(df: DataFrame) -> float:
    return (
        df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .task.value_counts(normalize=True)
        .max()
    )


def test_ordered_operators_distribute_hot_key_across_partitions(skewed):
    running_max_df = ordered.with_preceding(
        skewed, ["key"], ["time", "id"], top=ordered.running_max("noise")
    )
    recent_df = ordered.with_preceding_values(
        skewed, ["key"], ["time", "id"], F.col("noise"), 3, "recent"
    )
    assert (
        compute_max_partition_share(running_max_df) < 0.15
        and compute_max_partition_share(recent_df) < 0.15
    )


def test_lookup_join_on_aggregate_avoids_skew_unlike_plain_join(skewed):
    counts_df = skewed.groupBy("key").count()
    assert compute_max_partition_share(lookup_join(skewed, counts_df, "key")) < 0.15
    assert compute_max_partition_share(skewed.join(counts_df, "key", "left")) >= 0.5


def test_counting_customers_of_large_run_avoids_skew(spark, skewed):
    audited_df = spark.range(1_000).select(
        F.col("id").alias("run_id"), F.lit("SUCCESS").alias("result_state")
    )
    filtered_df = quality.filter_to_successful_runs(
        skewed.withColumnRenamed("key", "source_run_id"), audited_df
    )
    assert compute_max_partition_share(filtered_df) < 0.15
    assert (
        compute_max_partition_share(filtered_df.groupBy("source_run_id", "id").count())
        < 0.15
    )


def iter_shuffle_stats(node) -> Iterator[SimpleNamespace]:
    """Yield the column types and row count of each shuffle in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from iter_shuffle_stats(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from iter_shuffle_stats(node.plan())
    elif node.nodeName() == "Exchange":
        columns = {
            field.name(): field.dataType().simpleString()
            for field in node.schema().fields()
        }
        yield SimpleNamespace(
            columns=columns, rows=node.metrics().apply("shuffleRecordsWritten").value()
        )
    for index in range(node.children().size()):
        yield from iter_shuffle_stats(node.children().apply(index))


@pytest.fixture
def shuffles_of(spark, monkeypatch) -> Callable[[DataFrame], list[SimpleNamespace]]:
    """Return a function that materializes a DataFrame and lists its shuffles, plus those of earlier checkpoints."""
    df_class, shuffle_stats = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_record(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        shuffle_stats.extend(
            iter_shuffle_stats(df._jdf.queryExecution().executedPlan())
        )
        return checkpointed_df

    def collect_shuffle_stats(df: DataFrame) -> list[SimpleNamespace]:
        materialize(df)
        return shuffle_stats

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_record)
    return collect_shuffle_stats


def make_skewed_timeline(
    skewed: DataFrame, task_expr: str, start_expr: str
) -> DataFrame:
    """Build a timeline where one run has half of the slices and the remaining runs have a few each."""
    return skewed.selectExpr(
        "IF(key = 0, -1, id DIV 10) AS run_id",
        "1L AS job_id",
        f"string({task_expr}) AS task_key",
        f"timestamp_seconds({start_expr}) AS period_start",
        f"timestamp_seconds({start_expr} + 3) AS period_end",
        "'FAILED' AS result_state",
    )


def test_task_rollup_shuffles_each_slice_once(skewed, shuffles_of):
    shuffles = shuffles_of(
        timeline.rollup_tasks(make_skewed_timeline(skewed, "id % 3", "id"))
    )
    assert 1 <= sum(shuffle.rows for shuffle in shuffles) / skewed.count() < 1.05


@pytest.mark.parametrize("task, second", [("id", "id"), ("0", "id"), ("0", "0")])
def test_task_rollup_avoids_skew_on_hot_run_task_or_slice(
    skewed, monkeypatch, task, second
):
    partition_shares = []

    def with_preceding_spy(*args, **kwargs) -> DataFrame:
        result_df = ordered.with_preceding(*args, **kwargs)
        partition_shares.append(compute_max_partition_share(result_df.select("run_id")))
        return result_df

    monkeypatch.setattr(timeline, "with_preceding", with_preceding_spy)
    assert (
        compute_max_partition_share(
            timeline.rollup_tasks(make_skewed_timeline(skewed, task, second)).select(
                "offset_ms"
            )
        )
        < 0.15
    )
    assert max(partition_shares) < 0.15


@pytest.mark.parametrize("key", ["key", "nullif(key, 0)"])
def test_split_hot_keys_leaves_no_skew_in_remaining_rows(skewed, key):
    hot_df, remaining_df = split_hot_keys(skewed.selectExpr(f"{key} AS key"), "key")
    assert (
        hot_df.count() + remaining_df.count() == skewed.count()
        and hot_df.intersect(remaining_df).isEmpty()
    )
    assert compute_max_partition_share(remaining_df.repartition("key")) < 0.15


def test_profile_aggregates_hot_customer_before_shuffle(skewed, shuffles_of):
    outputs_df = skewed.selectExpr(
        "key AS source_run_id", "key AS customer_id", "1D AS ltv", "NULL AS as_of_date"
    )
    shuffles = shuffles_of(quality.profile(outputs_df, rescan=True))
    assert max(shuffle.rows for shuffle in shuffles) < 0.5 * skewed.count()


@pytest.mark.parametrize(
    "query", [customers.publish_trusted_ltv, reviews.build_review_prompts]
)
def test_small_run_counts_shuffle_one_row_per_run(
    spark, lake_of, skewed, shuffles_of, monkeypatch, query
):
    run_ids = range(2_000)
    outputs = [
        b.output(run_id, customer_id) for run_id in run_ids for customer_id in range(10)
    ]
    lake = lake_of(job_runs=[b.run(run_id) for run_id in run_ids], customer_ltv=outputs)
    monkeypatch.setattr(Store, "overwrite", lambda store, table, df: df)
    shuffles = shuffles_of(query(spark, lake))
    assert max(
        shuffle.rows for shuffle in shuffles if "customer_id" not in shuffle.columns
    ) == len(run_ids)


@pytest.fixture
def prompt_shuffles(spark, lake_of, skewed, shuffles_of) -> list[SimpleNamespace]:
    """Return shuffle stats from building review prompts for 100 runs of one job, with auto-broadcast disabled."""
    tasks = [b.task("/a.sql")]
    lake = lake_of(
        job_runs=[b.run(run_id, tasks=tasks) for run_id in range(100)],
        job_catalog=[b.job(1, tasks=tasks)],
        workspace_files=[b.make_source_file("/a.sql", b.GOOD_CODE)],
    )
    return shuffles_of(reviews.build_review_prompts(spark, lake))


def test_review_prompts_resolve_sources_once_per_run(prompt_shuffles):
    assert [
        shuffle.rows for shuffle in prompt_shuffles if "own_sources" in shuffle.columns
    ] == [100]


def test_review_prompts_shuffle_binary_list_ids_without_source_lists(prompt_shuffles):
    list_id_schemas = [
        shuffle.columns for shuffle in prompt_shuffles if "list_id" in shuffle.columns
    ]
    assert list_id_schemas and all(
        schema["list_id"] == "binary" and "sources" not in schema
        for schema in list_id_schemas
    )


def test_table_metrics_are_written_in_parallel_and_replaced_on_rerun(
    spark, store_of, settings, tmp_path
):
    settings(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    spark.range(2_000).selectExpr("id", "id AS run", "1.0D AS amount").write.parquet(
        f"{tmp_path}/sales"
    )
    store = store_of()
    target = Target(f"{tmp_path}/sales", ("id",), "amount", run="run")
    for _ in range(2):
        audit_tables(store, [target], AS_OF)
        rows_per_file = [
            count
            for _, count in store.read(TABLE_METRICS)
            .groupBy(F.input_file_name())
            .count()
            .collect()
        ]
        assert sum(rows_per_file) == 3 * 2_000 and max(rows_per_file) < 0.15 * sum(
            rows_per_file
        )


def test_scans_prune_columns_and_push_down_filters(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": 2_000})
    reports_plan = get_executed_plan(reports.latest_reports(spark, sample_dir))
    assert (
        "TakeOrderedAndProject" in reports_plan and "evidence_json" not in reports_plan
    )
    runs_plan = get_executed_plan(runs.recent_runs(spark, sample_dir))
    assert (
        "PushedFilters: [In(life_cycle_state" in runs_plan and "tasks" not in runs_plan
    )
    assert re.search(r"WindowGroupLimit .* Partial", runs_plan)


@pytest.mark.parametrize(
    "query",
    [reviews.build_review_prompts, reviews.verify_diffs, reviews.apply_suggested_diffs],
)
def test_decoded_file_contents_are_never_broadcast(spark, sample_dir, query):
    join_strategies = re.findall(
        r"(\w+Join) \[coalesce\(source_path",
        get_executed_plan(query(spark, sample_dir)),
    )
    assert set(join_strategies) == {"SortMergeJoin"}


def test_successful_run_filter_uses_dynamic_partition_pruning(spark, tmp_path):
    source_df = spark.range(40).withColumn("source_run_id", F.col("id") % 4)
    source_df.write.partitionBy("source_run_id").parquet(f"{tmp_path}/t")
    outputs_df = spark.read.schema("id bigint, source_run_id bigint").parquet(
        f"{tmp_path}/t"
    )
    with staging(spark) as stage:
        audited_df = stage(
            spark.createDataFrame(
                [(1, "SUCCESS"), (2, "FAILED")], "run_id bigint, result_state string"
            )
        )
        filtered_df = quality.filter_to_successful_runs(outputs_df, audited_df)
        assert (
            "dynamicpruning" in get_executed_plan(filtered_df)
            and filtered_df.count() == 10
        )


def test_staging_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with staging(spark) as stage:
        (file_uri,) = stage(spark.range(3, numPartitions=1)).inputFiles()
        path = Path(urlparse(file_uri).path)
        assert path.exists() and path.is_relative_to(
            urlparse(get_checkpoint_dir(spark)).path
        )
    assert not path.parents[1].exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
