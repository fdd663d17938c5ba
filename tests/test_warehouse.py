"""Tests for building the star schema."""

from dataclasses import fields
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starcask.errors import WarehouseValidationError, DataQualityError
from starcask.layers.policy import Policy
from starcask.layers.staged import Staged
from starcask.plans import dimensions, trial_loads, views
from starcask.plans.changes import apply_changes, capture_changes, build_change_log
from starcask.plans.facts import count_lines, require_all_lines
from starcask.plans.star import TABLE_COLUMNS
from starcask.plans.warehouse import (
    DIMENSIONS,
    get_build_inputs,
    build_star_schema,
    build_warehouse,
    refresh,
    summarize_tables,
)
from starcask.quality.profiles import check_load_limits, profile_source_columns
from starcask.sources.schemas import SOURCE_SCHEMAS
from starcask.sources.store import Store
from tests.comparison import (
    STATEMENTS,
    assert_same_rows,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
)
from tests.tables import ts, make_edge_case_tables, write_rows, write_tables

JULY = ts("2002-07-01")
EXAMPLE_TABLES = {
    "products": [("01", "Cola", "1 liter"), ("03", "Beer", "500 ml")],
    "prices": [
        (1, ts("2002-01-01"), 2.0),
        (1, ts("2003-01-01"), 2.5),
        (3, ts("2002-01-01"), 1.0),
    ],
    "discounts": [
        (1, ts("2002-01-01"), ts("2002-12-31"), 100.0, 10),
        (2, ts("2002-01-01"), None, 200.0, 5),
    ],
    "customers_retail": [
        (1, "A, B", "06/15/1980", "", "", 1),
        (2, "C, D", "never", "", "", 1),
    ],
    "billing": [
        (1, "N", 1, JULY, 1, 1),
        (3, "N", 1, ts("2003-01-01"), 1, 1),
        (4, "N", 1, None, 1, 1),
        (5, "N", 1, ts("2001-12-31"), 99, 1),
        (6, "N", 1, ts("2002-12-31 10:00"), 1, 1),
        (7, "N", 1, JULY, 1, 1),
    ],
    "billing_detail": [
        *[(1, 1, 40), (1, 3, 20), (3, 1, 40), (4, 1, 100)],
        *[(5, 1, 10), (6, 1, 50), (7, 1, None)],
    ],
    "billing_legacy": [(1, 2, JULY, 2, 1, 1, 50, "N"), (2, 2, JULY, 2, 1, 1, 50, "N ")],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **EXAMPLE_TABLES)


@pytest.fixture(scope="module")
def odd_warehouse(spark, odd_dir, tmp_path_factory):
    return build_warehouse(
        spark, odd_dir, str(tmp_path_factory.mktemp("star")), database="odd"
    )


def test_sales_fact_matches_hand_calculated_values(spark, example_dir, tmp_path):
    sales_df = build_warehouse(spark, example_dir, str(tmp_path), strict=True).read(
        "fact_sales"
    )
    columns = [
        "invoice_id",
        "customer_sk",
        "product_sk",
        "customer_age",
        "age_band_sk",
        "liters",
    ]
    assert_same_rows(
        collect_sorted_rows(
            sales_df.select(*columns, "gross_amount", "discount_rate", "net_amount")
        ),
        [
            (
                1,
                10,
                10,
                22,
                3,
                40,
                80.0,
                0.1,
                72.0,
            ),  # invoice total equals the discount threshold
            (1, 10, 12, 22, 3, 10, 20.0, 0.1, 18.0),
            (
                2,
                11,
                10,
                102,
                6,
                100,
                200.0,
                0.05,
                190.0,
            ),  # merged rows; higher threshold applies
            (
                3,
                10,
                11,
                22,
                3,
                40,
                100.0,
                0.0,
                100.0,
            ),  # sold exactly when the new price starts
            (4, 10, None, 0, None, 100, 250.0, 0.0, 250.0),  # null billing date
            (
                5,
                -1,
                None,
                0,
                None,
                0,
                None,
                0.0,
                None,
            ),  # unknown customer, before the first price
            (
                6,
                10,
                10,
                22,
                3,
                50,
                100.0,
                0.0,
                100.0,
            ),  # hours after the promotion ended
            (7, 10, 10, 22, 3, None, None, 0.0, None),  # null quantity
        ],
    )
    assert sales_df.filter("invoice_id = 4").first().date_sk == date(1900, 1, 1)


def test_policy_flags_override_default_rules(spark, tmp_path):
    sources = {
        **EXAMPLE_TABLES,
        "regions": [("North", "Upper", "Lima", "00001")],
        "billing_legacy": [
            (1, 1, JULY, 2, 1, 1, 5, "N"),
            (2, 1, JULY, 2, 1, 1, 5, " n"),
        ],
    }
    policy = Policy(**{field.name: True for field in fields(Policy)})
    staging_dir = write_tables(tmp_path, **sources)
    warehouse = build_warehouse(spark, staging_dir, f"{tmp_path}/star", policy=policy)
    sales_df = warehouse.read("fact_sales").filter("invoice_id IN (1, 4, 7)")
    assert collect_sorted_rows(
        sales_df.select("invoice_id", "product_sk", "customer_age", "discount_rate")
    ) == [
        (
            1,
            10,
            None,
            0.0,
        ),  # legacy rows merged into a separate invoice; customer age unknown
        (1, 10, 22, 0.1),
        (1, 12, 22, 0.1),
        (
            4,
            11,
            None,
            0.0,
        ),  # null billing date, but linked to the latest product version
    ]
    assert collect_sorted_rows(
        warehouse.read("dim_customer").select("geography_sk")
    ) == [(None,), (10,), (10,)]


def test_corrected_sales_fact_matches_hand_calculated_values(spark, tmp_path):
    staging_dir = write_tables(
        tmp_path,
        **{name: EXAMPLE_TABLES[name] for name in ("products", "prices", "discounts")},
        regions=[("East", "Upper", "Lima", "04032")],
        customers_retail=[
            (1, "A, B", "never", "", "", 99999),
            (1, "A, B", "06/15/1899", "", "", 4032),
            (2, "C, D", None, "", "", 77),
        ],
        billing=[(1, "N", 1, JULY, 1, 1)],
        billing_detail=[(1, 1, 50)],
        billing_legacy=[(1, 1, JULY, 2, 1, 1, 10, "S")],
    )
    columns = (
        "customer_id",
        "net_amount",
        "customer_age",
        "age_band_sk",
        "employee_tenure",
    )
    standard_df = trial_loads.load_fact_sales(spark, staging_dir).select(*columns)
    assert collect_sorted_rows(standard_df) == [
        (1, 90.0, 102, 6, 0),
        (2, 18.0, 102, 6, 0),
    ]
    corrected_df = trial_loads.load_fact_sales_corrected(spark, staging_dir)
    assert collect_sorted_rows(
        corrected_df.select(*columns, "zipcode", "home_region", "region")
    ) == [
        (
            1,
            90.0,
            103,
            6,
            None,
            "04032",
            "East",
            "N",
        ),  # the unparseable birth date ranks last
        (
            2,
            20.0,
            None,
            None,
            None,
            None,
            None,
            "S",
        ),  # below the discount threshold on its own
    ]


def test_applying_captured_changes_reproduces_current_snapshot(
    spark, odd_dir, tmp_path
):
    tables = make_edge_case_tables()
    previous_tables = {name: rows[3:] + rows[-2:] for name, rows in tables.items()}
    previous_tables["products"] = [
        ("x ", "Beer", "500"),
        *tables["products"][:3],
        *tables["products"][4:],
    ]
    previous_tables["stock"] = tables["stock"][::-1]
    previous_dir = write_tables(tmp_path / "previous", **previous_tables)
    changes = capture_changes(spark, previous_dir, odd_dir, f"{tmp_path}/changes")
    change_log_df = build_change_log(changes).filter(
        "table_name IN ('products', 'stock')"
    )
    assert collect_sorted_rows(change_log_df) == [
        ("products", "02", 1, 2),
        ("products", "x ", 1, 0),
    ]
    previous = Staged.open(spark, previous_dir)
    current = Staged.open(spark, odd_dir)
    for name in SOURCE_SCHEMAS:
        assert collect_sorted_rows(
            apply_changes(previous[name], changes.read(name))
        ) == collect_sorted_rows(current[name])


@pytest.mark.parametrize(
    ("load", "statement"),
    [
        (trial_loads.load_fact_sales, "sales_fact_rows"),
        (trial_loads.load_fact_stock, "stock_fact_rows"),
        (trial_loads.load_fact_stock_all_versions, "stock_fact_rows_all_versions"),
    ],
)
def test_facts_match_reference_sql_and_have_consecutive_keys(
    spark, any_dir, load, statement
):
    fact_df = load(spark, any_dir)
    expected = run_sql(any_dir, STATEMENTS[statement])
    assert_same_table(fact_df.select(*expected.column_names), expected)
    assert collect_sorted_rows(fact_df.select(fact_df.columns[0])) == list(
        zip(range(1, expected.num_rows + 1))
    )


def test_rebuild_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, STATEMENTS["build_warehouse"])
    assert_same_table(
        trial_loads.verify_idempotent_rebuild(spark, sample_dir), expected
    )


def test_tables_are_registered_in_catalog(spark, odd_dir, odd_warehouse):
    assert_same_table(
        summarize_tables(odd_warehouse), run_sql(odd_dir, STATEMENTS["build_warehouse"])
    )
    for name in TABLE_COLUMNS:
        assert collect_sorted_rows(spark.table(f"odd.{name}")) == collect_sorted_rows(
            odd_warehouse.read(name)
        )


def test_rows_that_fail_conversion_are_quarantined_with_reason(odd_warehouse):
    rejected_df = odd_warehouse.read("fact_stock_rejected")
    assert rejected_df.count() + odd_warehouse.read("fact_stock").count() == len(
        make_edge_case_tables()["stock"]
    )
    assert all(
        "quantity" in row.reason
        for row in rejected_df.filter("quantity = '1.5'").collect()
    )
    invalid_date_df = odd_warehouse.read("dim_employee_rejected").filter(
        "birth_date = '02/30/1970'"
    )
    assert "birth_date" in invalid_date_df.first().reason
    master_names_df = odd_warehouse.read("repeated_ids").select("master").distinct()
    assert collect_sorted_rows(master_names_df) == [("customer",), ("employee",)]


def test_strict_mode_rejects_invalid_source_data(spark, odd_dir, example_dir, tmp_path):
    with pytest.raises(DataQualityError, match="billing.region"):
        build_warehouse(spark, odd_dir, str(tmp_path), strict=True)
    assert not any(tmp_path.iterdir())
    duplicates_dir = write_tables(
        tmp_path,
        **EXAMPLE_TABLES,
        customers_wholesale=EXAMPLE_TABLES["customers_retail"],
    )
    with pytest.raises(DataQualityError, match="repeated_ids"):
        build_warehouse(spark, duplicates_dir, str(tmp_path), strict=True)
    assert not any(name in Store(spark, str(tmp_path)) for name in TABLE_COLUMNS)
    with pytest.raises(DataQualityError, match="stock.quantity"):
        check_load_limits(spark, odd_dir, strict=True)
    assert check_load_limits(spark, example_dir, strict=True).count() == 33


def test_resumed_build_reuses_completed_dimensions(
    spark, odd_dir, odd_warehouse, tmp_path
):
    staged = Staged.open(spark, odd_dir)
    warehouse_dir = str(tmp_path)
    failing_expr = F.expr("IF(quantity = 100, raise_error('stop'), product_id)")
    details_df = staged["billing_detail"].withColumn("product_id", failing_expr)
    failing_staged = staged.replacing(billing_detail=details_df)
    with pytest.raises(PySparkException):
        build_star_schema(
            failing_staged, Store(spark, warehouse_dir).draft(get_build_inputs(staged))
        )
    assert not any(name in Store(spark, warehouse_dir) for name in TABLE_COLUMNS)
    draft = Store(spark, warehouse_dir).draft(get_build_inputs(staged), resume=True)
    assert "fact_sales" not in draft

    resumed = build_warehouse(spark, odd_dir, warehouse_dir, resume=True)
    assert all(resumed.locations(name) == draft.locations(name) for name in DIMENSIONS)
    for name in TABLE_COLUMNS:
        actual_df, expected_df = (
            store.read(name).drop("sale_sk", "stock_sk")
            for store in (resumed, odd_warehouse)
        )
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_changed_input_files_invalidate_draft(spark, tmp_path):
    staging_dir = write_tables(tmp_path / "in", **EXAMPLE_TABLES)
    warehouse_dir = f"{tmp_path}/star"

    def resume_draft():
        inputs = get_build_inputs(Staged.open(spark, staging_dir))
        return Store(spark, warehouse_dir).draft(inputs, resume=True)

    resume_draft().replace("dim_product", spark.range(1))
    assert "dim_product" in resume_draft()
    write_rows(
        tmp_path / "in" / "prices.parquet", "prices", [(1, ts("2002-01-01"), 9.0)]
    )
    assert "dim_product" not in resume_draft()


@pytest.mark.parametrize(
    ("dirt", "finding"),
    [
        ({"stock": [("01", "07/01/2002", "many")]}, "stock.quantity"),
        ({"customers_wholesale": EXAMPLE_TABLES["customers_retail"]}, "repeated_ids"),
    ],
)
def test_failed_strict_refresh_leaves_staging_unchanged(spark, tmp_path, dirt, finding):
    staged = Staged.open(spark, write_tables(tmp_path / "in", **EXAMPLE_TABLES, **dirt))
    sources = {name: staged[name] for name in SOURCE_SCHEMAS}
    with pytest.raises(DataQualityError, match=finding):
        refresh(spark, sources, f"{tmp_path}/staging", f"{tmp_path}/star", strict=True)
    assert Store(spark, f"{tmp_path}/staging").version == 0


def test_build_with_foreign_key_violations_is_not_published(
    spark, example_dir, tmp_path, monkeypatch
):
    age_bands_df = dimensions.age_band_dimension(spark).filter("age_band_sk != 3")
    monkeypatch.setattr(dimensions, "age_band_dimension", lambda _: age_bands_df)
    with pytest.raises(WarehouseValidationError, match="age_band_sk"):
        build_warehouse(spark, example_dir, str(tmp_path))
    assert "fact_sales" not in Store(spark, str(tmp_path))
    inputs = get_build_inputs(Staged.open(spark, example_dir))
    assert "dim_age_band" not in Store(spark, str(tmp_path)).draft(inputs)


def test_missing_fact_row_fails_validation(spark, odd_dir, odd_warehouse):
    incomplete_df = odd_warehouse.read("fact_sales").filter("sale_sk > 1")
    with pytest.raises(WarehouseValidationError):
        require_all_lines(incomplete_df, count_lines(Staged.open(spark, odd_dir)))


def test_views_reflect_each_staging_load(spark, example_dir, odd_dir, tmp_path):
    staging = Store(spark, str(tmp_path))
    views.declare_staging_tables(staging, "viewed")
    views.define_views(spark, "viewed")
    assert spark.sql("SELECT * FROM discount_billing_lines").isEmpty()
    for data_dir in (example_dir, odd_dir):
        for name in views.VIEWED_TABLES:
            staging.replace(name, Staged.open(spark, data_dir)[name])
        # No views are recreated here, so the existing ones must pick up the new data.
        views.refresh_staging_tables(staging, "viewed", views={})
        for view in views.LAYER_VIEWS:
            view_df = spark.sql(f"SELECT * FROM {view}")
            assert_same_table(view_df, run_sql(data_dir, STATEMENTS[view]))
        final_sales_df = spark.sql("SELECT * FROM final_sales")
        assert_same_table(
            final_sales_df, run_sql(data_dir, STATEMENTS["full_sale_lines"])
        )


def test_every_source_column_is_profiled(spark, odd_dir):
    profile = {
        row[:2]: row[2:] for row in profile_source_columns(spark, odd_dir).collect()
    }
    staged = Staged.open(spark, odd_dir)
    for table, rows in make_edge_case_tables().items():
        for (column, dtype), values in zip(staged[table].dtypes, zip(*rows)):
            row_count, null_count, blank_count, min_value, max_value, max_length = (
                profile.pop((table, column))
            )
            non_null_values = [value for value in values if value is not None]
            assert (row_count, null_count) == (
                len(values),
                len(values) - len(non_null_values),
            )
            if dtype in ("string", "bigint"):
                assert (min_value, max_value) == (
                    str(min(non_null_values)),
                    str(max(non_null_values)),
                )
            string_values = non_null_values if dtype == "string" else []
            assert blank_count == sum(not text.strip(" ") for text in string_values)
            assert max_length == max(map(len, string_values), default=None)
    assert not profile
