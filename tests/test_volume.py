"""Tests that large tables are shuffled as little as possible and partition sizes stay bounded."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from starcask.layers import customers, queries
from starcask.layers import staged as staged_module
from starcask.layers.billing import merge_legacy_rows
from starcask.layers.staged import Staged
from starcask.models.recommend import recommend
from starcask.operators import joins, ordering, packed, skew
from starcask.operators.constraints import KeyConstraint, count_key_violations
from starcask.operators.dimensions import mark_primary
from starcask.plans import merges, trial_loads
from starcask.plans.warehouse import refresh, find_duplicate_party_ids
from starcask.quality import entries, lineage
from starcask.reports.star import summarize_sales
from starcask.session import MAX_CONCURRENT_WRITERS_KEY
from starcask.sources.schemas import SOURCE_SCHEMAS
from starcask.sources.store import Store
from tests.comparison import STATEMENTS, assert_same_table, collect_sorted_rows, run_sql
from tests.tables import make_df

EDGE_KEYS = [None, -(2**63), -65, -64, -1, 0, 1, 31, 32, 62, 63, 64, 2**40, 2**63 - 1]


@pytest.fixture(autouse=True)
def no_automatic_broadcast(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def many_customers(monkeypatch):
    """Treat every customer or sales table as too large for a regular broadcast join."""

    def is_small(df, *_):
        return not {"customer_id", "customer_sk", "billing_id", "billed_at"} & set(
            df.columns
        )

    monkeypatch.setattr(joins, "is_small", is_small)
    monkeypatch.setattr(staged_module, "is_small", is_small)


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of the latest write to each stored table."""
    plans, original_write = {}, Store._write

    def spy_write(store, name, df, partition_by):
        plans[name] = get_physical_plan(df)
        return original_write(store, name, df, partition_by)

    monkeypatch.setattr(Store, "_write", spy_write)
    return plans


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_packed_lookup_matches_left_join(spark):
    lookup_rows = [
        (key, key, n, None if n % 3 else "ñ" * n) for n, key in enumerate(EDGE_KEYS)
    ]
    lookup_df = make_df(
        spark, "key bigint, wide bigint, narrow bigint, label string", lookup_rows
    )
    left_df = make_df(
        spark, "key bigint", list(zip([*EDGE_KEYS, *EDGE_KEYS, 2, 65, 999]))
    )
    for right_df in (lookup_df, lookup_df.limit(0)):
        actual_df = packed.build_packed_lookup(right_df, "key")(left_df)
        expected_df = left_df.join(right_df, "key", "left")
        assert actual_df.dtypes == expected_df.dtypes and collect_sorted_rows(
            actual_df
        ) == collect_sorted_rows(expected_df)


def test_sparse_duplicate_or_string_keys_are_not_packed(spark, monkeypatch):
    monkeypatch.setattr(packed, "PACKED_BYTES", 10_000)
    for key_expr, packable in {
        "id": True,
        "id * 64": False,
        "id % 999": False,
        "string(id)": False,
    }.items():
        lookup_df = spark.range(1_000).selectExpr(f"{key_expr} AS key", "id")
        assert (packed.build_packed_lookup(lookup_df, "key") is not None) == packable


@pytest.mark.usefixtures("many_customers")
def test_stored_sales_join_customers_and_geography_without_shuffle(spark, odd_dir):
    assert "SortMergeJoin" not in get_physical_plan(
        trial_loads.load_fact_sales_corrected(spark, odd_dir)
    )


@pytest.mark.parametrize("room", [packed.PACKED_BYTES, 0])
@pytest.mark.parametrize("listed", [EDGE_KEYS[::2], EDGE_KEYS[1::2], []])
def test_key_filter_keeps_or_drops_exact_matches(spark, monkeypatch, listed, room):
    monkeypatch.setattr(packed, "PACKED_BYTES", room)
    df, keys_df = (
        make_df(spark, "key bigint", list(zip(keys * 2)))
        for keys in (EDGE_KEYS, listed)
    )
    for keep_matches in (True, False):
        expected = [
            row for row in collect_sorted_rows(df) if (row[0] in listed) == keep_matches
        ]
        assert (
            collect_sorted_rows(joins.build_key_filter(keys_df, keep_matches)(df))
            == expected
        )


def test_large_upsert_does_not_shuffle_stored_rows(spark, tmp_path, written):
    store = Store(spark, str(tmp_path))
    store.replace("t", spark.range(180_000).selectExpr("id", "false AS new"))
    store.upsert(
        "t", spark.range(0, 180_000, 3).selectExpr("id", "true AS new"), ["id"]
    )
    assert "SortMergeJoin" not in written["t"]
    assert collect_sorted_rows(store.read("t").groupBy("new").count()) == [
        (False, 120_000),
        (True, 60_000),
    ]


def test_raising_shuffle_partitions_does_not_reshuffle_lines(spark, odd_dir, settings):
    settings({"spark.sql.shuffle.partitions": "5000"})
    plan = get_physical_plan(Staged.open(spark, odd_dir).discounted_lines())
    assert plan.count("Exchange hashpartitioning(billing_id") == 3


def test_partitioned_write_sets_concurrent_writers_unless_configured(
    spark, tmp_path, settings, monkeypatch
):
    writer_limits = []
    original_parquet = DataFrameWriter.parquet
    store = Store(spark, str(tmp_path))

    def spy_parquet(*args, **kwargs):
        writer_limits.append(spark.conf.get(MAX_CONCURRENT_WRITERS_KEY))
        original_parquet(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    df = spark.range(9).selectExpr("id", "id % 3 AS part")
    settings({MAX_CONCURRENT_WRITERS_KEY: "2"})
    store.replace("t", df, "part")
    spark.conf.unset(MAX_CONCURRENT_WRITERS_KEY)
    store.replace("t", df, "part")
    assert (
        writer_limits == ["2", "16"]
        and spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None
    )


@pytest.mark.usefixtures("many_customers")
@pytest.mark.parametrize(("room", "shuffled_joins"), [(packed.PACKED_BYTES, 1), (0, 3)])
def test_sales_are_shuffled_by_customer_only_if_lookup_cannot_be_packed(
    spark, odd_dir, monkeypatch, written, room, shuffled_joins
):
    monkeypatch.setattr(packed, "PACKED_BYTES", room)
    fact_df = trial_loads.load_fact_sales(spark, odd_dir)
    expected = run_sql(odd_dir, STATEMENTS["sales_fact_rows"])
    assert_same_table(fact_df.select(*expected.column_names), expected)
    assert written["fact_sales"].count("SortMergeJoin") == shuffled_joins


def test_surrogate_keys_and_invoice_ids_are_stored_compactly(spark, tmp_path):
    df = spark.range(0, 100_000, 1, 1).selectExpr(
        "id AS sale_sk", "id DIV 4 AS invoice_id"
    )
    store = Store(spark, str(tmp_path))
    store.replace("t", df)
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 50_000
    assert_same_table(store.read("t"), df.toArrow())


@pytest.mark.parametrize("heavy_rows", [skew.HEAVY_ROWS, 3])
def test_legacy_rows_are_merged_within_invoice_partitions(
    spark, odd_dir, monkeypatch, heavy_rows
):
    monkeypatch.setattr(skew, "HEAVY_ROWS", heavy_rows)
    billing = Staged.open(spark, odd_dir).billing
    assert "REPARTITION_BY_NUM" in get_physical_plan(billing.legacy_lines())
    assert collect_sorted_rows(billing.legacy_lines()) == collect_sorted_rows(
        merge_legacy_rows(billing.legacy)
    )


@pytest.mark.usefixtures("many_customers")
def test_price_merge_does_not_shuffle_stored_lines(spark, odd_dir, tmp_path, written):
    staged = Staged.open(spark, odd_dir)
    store = Store(spark, str(tmp_path))
    merges.store_priced_lines(
        store, staged.unified_lines(), staged["prices"].filter("price < 2.5")
    )
    merges.merge_prices(store, staged["prices"])
    assert "Exchange hashpartitioning" not in written[merges.PRICED_LINES]
    expected = run_sql(odd_dir, STATEMENTS["price_billing_lines"])
    assert_same_table(store.read(merges.PRICED_LINES), expected)


def test_source_reconciliation_sizes_partitions_by_row_count(spark, odd_dir):
    plan = get_physical_plan(lineage.reconcile_source_rows(spark, odd_dir))
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert shuffles and all("REPARTITION_BY_NUM" in line for line in shuffles)


def test_recommendation_ranking_sizes_partitions_by_candidate_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_PARTITION_ROWS", 10)
    purchases_df = spark.range(120).selectExpr(
        "id DIV 3 AS customer_id", "id % 11 AS product_id"
    )
    recommendations_df = recommend(purchases_df, 2)
    assert (recommendations_df.rdd.getNumPartitions(), recommendations_df.count()) == (
        20,
        80,
    )


@pytest.mark.usefixtures("many_customers")
def test_large_customer_files_do_not_shuffle_lines(spark, odd_dir, tmp_path, written):
    staged = Staged.open(spark, odd_dir)
    store = Store(spark, str(tmp_path))
    merges.store_customer_lines(store, staged, staged["customers_retail"], "Retail")
    assert written[merges.CUSTOMER_LINES].count("SortMergeJoin") == 1
    merges.rekey_customers(store, staged["customers_wholesale"], "Wholesale")
    assert "SortMergeJoin" not in written[merges.CUSTOMER_LINES]
    assert store.read(merges.CUSTOMER_LINES).count() == staged.unified_lines().count()


@pytest.mark.parametrize(
    "query", [entries.conform_sales_regions, queries.age_billing_lines]
)
def test_line_unification_sizes_partitions_by_row_count(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    shuffles = [
        line for line in plan.splitlines() if "hashpartitioning(billing_id" in line
    ]
    assert len(shuffles) == 3 and all("REPARTITION_BY_NUM" in line for line in shuffles)


def test_only_violated_constraints_are_aggregated_by_key(spark):
    constraints = [
        KeyConstraint("parent", "id"),
        KeyConstraint("child", "id", "parent"),
    ]
    passing_df = count_key_violations(
        {"parent": spark.range(200), "child": spark.range(0, 200, 3)}, constraints
    )
    assert "Aggregate" not in get_physical_plan(passing_df)
    assert [row[3] for row in collect_sorted_rows(passing_df)] == [0, 0]
    failing_df = count_key_violations(
        {"parent": spark.range(200), "child": spark.range(-1, 202)}, constraints
    )
    assert [row[3] for row in collect_sorted_rows(failing_df)] == [3, 0]


@pytest.mark.usefixtures("many_customers")
def test_geography_summary_does_not_broadcast_strings_per_customer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(packed, "PACKED_BYTES", 10_000)
    store = Store(spark, str(tmp_path))
    ids_df = spark.range(1_000)
    store.replace("fact_sales", ids_df.selectExpr("id AS sale_sk", "id AS customer_sk"))
    store.replace(
        "dim_customer", ids_df.selectExpr("id AS customer_sk", "id % 2 AS geography_sk")
    )
    store.replace(
        "dim_geography",
        make_df(spark, "geography_sk bigint, region string", [(1, "N")]),
    )
    summary_df = summarize_sales(store, {"home": "dim_geography.region"}, measures=[])
    assert "SortMergeJoin" not in get_physical_plan(summary_df)
    assert collect_sorted_rows(summary_df) == [(None, 500), ("N", 500)]


@pytest.mark.usefixtures("many_customers")
def test_refresh_shuffles_sales_once_and_compresses_with_zstd(
    spark, odd_dir, tmp_path, written
):
    staged = Staged.open(spark, odd_dir)
    sources = {name: staged[name] for name in SOURCE_SCHEMAS}
    refresh(spark, sources, f"{tmp_path}/staging", f"{tmp_path}/star")
    assert written["fact_sales"].count("SortMergeJoin") == 1
    assert {file.suffixes[-2] for file in tmp_path.rglob("*.parquet")} == {".zstd"}


@pytest.mark.parametrize("heavy_rows", [skew.HEAVY_ROWS, 20])
def test_forward_fill_spans_periods_without_slicing_all_rows(
    spark, monkeypatch, heavy_rows
):
    monkeypatch.setattr(skew, "HEAVY_ROWS", heavy_rows)
    row_counts, original_sliced = [], ordering._sliced

    def spy_sliced(df, order):
        row_counts.append(df.count())
        return original_sliced(df, order)

    monkeypatch.setattr(ordering, "_sliced", spy_sliced)
    input_df = spark.range(1_000).selectExpr(
        "nullif(id, 1) AS time",
        "nullif(least(id % 5, 2), 0) AS key",
        "IF(id % 97 = 9, id, NULL) v",
    )
    filled_df = ordering.forward_fill(
        input_df, ["key"], F.expr("time DIV 50"), ["time"], "v", "known"
    )
    last_non_null = F.last("v", ignorenulls=True).over(
        Window.partitionBy("key").orderBy("time")
    )
    assert collect_sorted_rows(filled_df) == collect_sorted_rows(
        input_df.withColumn("known", last_non_null)
    )
    assert max(row_counts) < 700


@pytest.mark.parametrize("few_repeats", [True, False])
def test_mark_primary_shuffles_only_with_many_duplicate_ids(
    spark, monkeypatch, few_repeats
):
    monkeypatch.setattr(
        joins, "is_small", lambda df, _: few_repeats and df.count() <= 2
    )
    ids = [7, 7, None, 8, None, 7, 9]
    marked_df = mark_primary(
        make_df(spark, "sk bigint, id bigint", list(enumerate(ids))), "id", "sk"
    )
    assert ("SortMergeJoin" not in get_physical_plan(marked_df)) == few_repeats
    assert collect_sorted_rows(marked_df) == [
        (sk, key, sk in (0, 3, 6)) for sk, key in enumerate(ids)
    ]


def test_full_row_comparison_is_limited_to_duplicate_customer_ids(
    spark, empty_dir, monkeypatch
):
    row_counts = []
    original_unite = customers.unite_customers

    def spy_unite(retail, wholesale):
        row_counts.append(retail.count() + wholesale.count())
        return original_unite(retail, wholesale)

    monkeypatch.setattr(customers, "unite_customers", spy_unite)
    schema = "customer_id bigint, full_name string"
    duplicate_id_rows = [
        (1, "a"),
        (1, "a "),
        (2, "a"),
        (2, "b"),
        (3, "a"),
        (None, "a"),
        (None, "b"),
    ]
    staged = Staged.open(spark, empty_dir).replacing(
        customers_retail=make_df(
            spark, schema, duplicate_id_rows + [(n, "a") for n in range(4, 100)]
        ),
        customers_wholesale=make_df(spark, schema, [(3, "a"), (100, "a")]),
    )
    assert set(collect_sorted_rows(find_duplicate_party_ids(staged))) == {
        ("customer", n, 2) for n in (2, 3, None)
    }
    assert row_counts == [8]


def test_number_rows_writes_compact_intermediate_files(spark):
    numbered_df = ordering.number_rows(spark.range(0, 100_000, 1, 2), "number")
    files = [Path(unquote(urlparse(file).path)) for file in numbered_df.inputFiles()]
    assert 0 < sum(file.stat().st_size for file in files) < 50_000
    assert numbered_df.filter("number = id + 1").count() == 100_000
