"""Test query plan scalability: shuffle counts, size-checked broadcasts and skew handling."""

import pytest
from pyspark.sql import functions as F

from starcask.layers import queries
from starcask.layers import staged as staged_module
from starcask.layers.staged import Staged
from starcask.operators import ordering, skew
from starcask.operators.joins import broadcast_if_small, lookup, salted_join
from starcask.plans import facts, trial_loads, views
from starcask.plans.warehouse import SALES_LOOKUPS, Loader
from starcask.reports.periods import sales_calendar_rollup
from starcask.sources.store import Store
from tests.comparison import STATEMENTS, assert_same_table, collect_sorted_rows, run_sql
from tests.tables import ts, make_skewed_keys, write_tables


@pytest.fixture(autouse=True)
def as_if_large(settings, many_partitions):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_max_partition_share(df) -> float:
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    return spark.range(0, 90_000, 1, 16).selectExpr(
        "id", "IF(id % 3 = 0, 7, id) AS key"
    )


def test_discount_query_shuffles_each_billing_table_once(spark, sample_dir):
    plan = get_final_plan(queries.discount_billing_lines(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning(billing_id") == 3
    assert plan.count("SortMergeJoin") == 1
    assert plan.count("BroadcastHashJoin") == 3


def test_view_plan_matches_query_plan(spark, sample_dir, tmp_path):
    source = Staged.open(spark, sample_dir)
    staging = Store(spark, str(tmp_path))
    for name in views.VIEWED_TABLES:
        staging.replace(name, source[name])
    views.declare_staging_tables(staging, "planned")
    views.refresh_staging_tables(staging, "planned", views.LAYER_VIEWS)
    plan = get_final_plan(spark.sql("SELECT * FROM discount_billing_lines"))
    assert plan.count("Exchange hashpartitioning(billing_id") == 3
    assert (plan.count("SortMergeJoin"), plan.count("BroadcastHashJoin")) == (1, 3)
    assert plan.count("planned.billing_detail[") == 1


def test_regular_invoices_keep_default_plan_with_many_skewed_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "HEAVY_ROWS", 3)
    headers = [(billing_id, "N", 1, None, 1, 1) for billing_id in range(3_000)]
    details = [
        (billing_id, 1, 1)
        for billing_id in range(3_000)
        for _ in range(1 + 3 * (billing_id % 2))
    ]
    legacy = [(1, -1, None, 1, 1, 1, 1, "N")]
    data_dir = write_tables(
        tmp_path, billing=headers, billing_detail=details, billing_legacy=legacy
    )
    staged = Staged.open(spark, data_dir)
    regular_df, skewed_df = staged.discounted_routes()
    assert (regular_df.count(), skewed_df.count()) == (1_501, 6_000)
    assert staged.billing.sample.heavy["details"].count() == 1_500
    plan = get_final_plan(regular_df)
    assert (plan.count("REPARTITION_BY_NUM"), plan.count("SortMergeJoin")) == (3, 1)


def test_skewed_product_and_day_are_distributed_in_master_data_shuffle_joins(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "HEAVY_ROWS", 50)
    monkeypatch.setattr(staged_module, "is_small", lambda *_: False)
    day = ts("2020-01-01")
    data_dir = write_tables(
        tmp_path,
        billing_legacy=[
            (n, n, day.replace(microsecond=n), 1, 1, 7, 1, "N") for n in range(4_000)
        ],
        prices=[(7, day, 2.0)],
        products=[("07", "Cola", "2 liter")],
        discounts=[(1, day, None, 1.0, 50)],
    )
    staged = Staged.open(spark, data_dir)
    layers = staged.priced_lines(), staged.measured_lines(), staged.discounted_lines()
    for lines_df, measure_expr in zip(
        layers, ["gross_amount / 2", "liters / 2", "net_amount"]
    ):
        partition_sums = (
            lines_df.groupBy(F.spark_partition_id())
            .agg(F.expr(f"sum({measure_expr})"))
            .collect()
        )
        assert (
            sum(row[1] for row in partition_sums) == 4_000
            and max(row[1] for row in partition_sums) < 800
        )


def test_lines_are_counted_without_joining_headers_and_details(
    spark, odd_dir, monkeypatch
):
    lines = run_sql(odd_dir, STATEMENTS["unify_billing_lines"]).to_pylist()
    monkeypatch.setattr("starcask.layers.billing.assemble_lines", None)
    line_stats = facts.count_lines(Staged.open(spark, odd_dir))
    assert line_stats[:2] == (len(lines), sum(line["quantity"] or 0 for line in lines))
    assert (min(line_stats.years), max(line_stats.years)) == (1989, 2021)


def test_trace_invoice_pushes_filter_down_to_scans(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = (
        queries.trace_invoice(spark, sample_dir, 5)
        ._jdf.queryExecution()
        .sparkPlan()
        .toString()
    )
    scans = [
        line for line in plan.splitlines() if "FileScan" in line and "/billing" in line
    ]
    assert scans and all("EqualTo(billing_id,5)" in scan for scan in scans)


def test_broadcasts_only_tables_within_size_limit(spark):
    df, lookup_df = spark.range(100), spark.range(10)
    assert "Broadcast" in get_final_plan(
        df.join(broadcast_if_small(lookup_df, 10), "id")
    )
    assert "Broadcast" not in get_final_plan(
        df.join(broadcast_if_small(lookup_df, 9), "id")
    )


def test_sampling_detects_skewed_keys_and_estimates_row_count(skewed, monkeypatch):
    monkeypatch.setattr(skew, "HEAVY_ROWS", 10_000)
    keys_df = skewed.selectExpr("id", "key", "nullif(key, 7) AS gappy")
    sample = skew.sample_keys({name: keys_df.select(name) for name in keys_df.columns})
    expected_salt_count = pytest.approx(30, rel=0.3)
    skewed_keys = {name: dict(df.collect()) for name, df in sample.heavy.items()}
    assert skewed_keys == {
        "key": {7: expected_salt_count},
        "gappy": {None: expected_salt_count},
    }
    assert sample.rows == pytest.approx(3 * 90_000, rel=0.2)


def test_billing_partition_count_scales_with_data_size(
    spark, sample_dir, settings, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": "5000"})
    cores = spark.sparkContext.defaultParallelism
    assert Staged.open(spark, sample_dir).billing.partitions == cores
    assert skew.choose_num_partitions(spark, 5 * 10**9) == 5_000
    assert skew.choose_num_partitions(spark, 10**11) == 50_000
    monkeypatch.setattr(skew, "HEAVY_ROWS", 1_000)
    monkeypatch.setattr(skew, "MAX_PARTITION_ROWS", 100)
    assert Staged.open(spark, sample_dir).billing.partitions > 50


def test_sales_fact_key_generation_adds_no_shuffle_or_materialization(
    spark, sample_dir, tmp_path
):
    staged = Staged.open(spark, sample_dir)
    loader = Loader(staged, Store(spark, str(tmp_path)))
    plan = get_final_plan(
        facts.build_sales_fact(staged, *loader.load(*SALES_LOOKUPS), loader.line_count)
    )
    assert plan.count("Exchange hashpartitioning(billing_id") == 3
    assert "Exchange hashpartitioning(invoice_id" not in plan


def test_salting_distributes_skewed_key_across_partitions(spark, skewed):
    lookup_df = spark.range(1000).selectExpr("id AS key", "id AS label")
    assert get_max_partition_share(lookup(skewed, lookup_df, "key")) > 0.33
    skewed_keys = make_skewed_keys(spark, {7: 1_024})
    assert (
        get_max_partition_share(
            lookup(skewed, lookup_df, "key", skewed_keys, spread_by=["id"])
        )
        < 0.16
    )


def test_salting_distributes_duplicate_rows_on_either_join_side(spark, skewed):
    duplicates_df = skewed.select("key")
    unique_df = spark.range(90_000).toDF("key")
    skewed_keys = make_skewed_keys(spark, {7: 1_024})
    assert (
        get_max_partition_share(
            salted_join(duplicates_df, unique_df, "key", heavy_left=skewed_keys)
        )
        < 0.25
    )
    assert (
        get_max_partition_share(
            salted_join(unique_df, duplicates_df, "key", heavy_right=skewed_keys)
        )
        < 0.25
    )


def test_aqe_skew_join_applies_to_lookup_against_aggregate(skewed, settings):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    assert "skew=true" in get_final_plan(
        lookup(skewed, skewed.groupBy("key").count(), "key")
    )


def test_row_numbering_distributes_duplicates_across_partitions(skewed):
    sizes = (
        ordering._sliced(skewed.select("key"), ["key"])
        .groupBy("_slice")
        .count()
        .collect()
    )
    assert max(size for _, size in sizes) < 0.2 * 90_000


@pytest.fixture(params=[8, 1], ids=["some heavy", "all heavy"])
def heavy_keys_and_large_masters(request, monkeypatch):
    monkeypatch.setattr(skew, "HEAVY_ROWS", request.param)
    monkeypatch.setattr(staged_module, "is_small", lambda *_: False)
    monkeypatch.setattr("starcask.operators.joins.is_small", lambda *_: False)


@pytest.mark.usefixtures("heavy_keys_and_large_masters")
@pytest.mark.parametrize(
    "query",
    [queries.discount_billing_lines, queries.age_billing_lines, sales_calendar_rollup],
)
def test_large_data_code_paths_match_reference_sql(spark, odd_dir, query):
    assert_same_table(
        query(spark, odd_dir), run_sql(odd_dir, STATEMENTS[query.__name__])
    )


@pytest.mark.usefixtures("heavy_keys_and_large_masters")
def test_large_data_code_paths_build_same_fact_with_contiguous_keys(spark, odd_dir):
    fact_df = trial_loads.load_fact_sales(spark, odd_dir)
    expected = run_sql(odd_dir, STATEMENTS["sales_fact_rows"])
    assert_same_table(fact_df.select(*expected.column_names), expected)
    assert collect_sorted_rows(fact_df.select("sale_sk")) == list(
        zip(range(1, expected.num_rows + 1))
    )


def test_sale_keys_stay_contiguous_when_prices_are_shuffled_and_partitions_coalesce(
    spark, sample_dir, settings, monkeypatch
):
    config_prefix = "spark.sql.adaptive.coalescePartitions"
    settings(
        {
            f"{config_prefix}.enabled": "true",
            f"{config_prefix}.minPartitionSize": "100k",
        }
    )
    monkeypatch.setattr(facts, "broadcast_if_small", lambda df: df)
    keys = collect_sorted_rows(
        trial_loads.load_fact_sales(spark, sample_dir).select("sale_sk")
    )
    assert keys == list(zip(range(1, len(keys) + 1)))
