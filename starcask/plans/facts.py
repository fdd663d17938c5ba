"""Builders for the sales and stock fact tables, with foreign keys to the stored dimensions."""

from collections import Counter
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcask.errors import WarehouseValidationError
from starcask.functions.dates import UNKNOWN_DATE, date_literal
from starcask.functions.measures import sum_columns
from starcask.layers.billing import IS_COMPLETE, Routes, filter_complete_lines
from starcask.layers.policy import Policy
from starcask.layers.products import price_ranges
from starcask.layers.sales import with_customer_age, with_employee_age
from starcask.layers.staged import Staged
from starcask.operators.dimensions import UNKNOWN_KEY
from starcask.operators.joins import broadcast_if_small
from starcask.operators.ordering import hash_partition, number_counted_rows, number_rows
from starcask.operators.rows import union_all
from starcask.operators.skew import choose_num_partitions
from starcask.operators.temporal import as_of_join
from starcask.sources.folders import materialize

YEAR_COLUMNS = ("customer_age", "employee_age", "employee_tenure")


class SalesControlTotals(NamedTuple):
    """Control totals for the sales fact table, computed from the billing rows.

    Attributes:
        lines: The total line count.
        quantity: The total quantity across all lines.
        per_partition: The line count of each partition, excluding skewed invoices.
        years: A subset of the years with dated sales, including the earliest and the latest.
    """

    lines: int
    quantity: int
    per_partition: list[int]
    years: set[int]


def count_lines(staged: Staged) -> SalesControlTotals:
    """Compute control totals once, for both surrogate key assignment and reconciliation.

    An invoice's line count is its header count times its detail count, so the two are aggregated
    rather than joined. This keeps the totals independent of the join that they validate.
    """
    billing = staged.billing
    line_filter = IS_COMPLETE if staged.policy.drop_incomplete_lines else "true"
    measures = (
        f"int({line_filter}) AS lines",
        f"IF({line_filter}, quantity, 0) AS quantity",
    )
    year_sql = f"year(nullif(date(billed_at), DATE '{UNKNOWN_DATE}'))"
    year_bounds = f"{year_sql} AS first", f"{year_sql} AS last"
    aggregates = (
        *sum_columns("lines", "quantity"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    headers = billing.headers.selectExpr("billing_id", "1 AS headers", *year_bounds)
    current = (
        union_all([headers, billing.details.selectExpr("billing_id", *measures)])
        .filter("billing_id IS NOT NULL")
        .groupBy("billing_id")
        .agg(*aggregates, *sum_columns("headers"))
        .dropna(subset=["headers", "lines"])
        .withColumns(
            {name: F.col(name) * F.col("headers") for name in ("lines", "quantity")}
        )
    )
    legacy = billing.legacy_lines().selectExpr("billing_id", *measures, *year_bounds)
    partition = F.when(
        ~F.col("is_heavy"), hash_partition("billing_id", billing.partitions)
    )
    invoices = billing.mark_heavy(union_all([current, legacy]))
    partition_totals = (
        invoices.groupBy(partition.alias("number")).agg(*aggregates).collect()
    )
    partition_sizes = Counter({row.number: row.lines for row in partition_totals})
    return SalesControlTotals(
        lines=partition_sizes.total(),
        quantity=sum(row.quantity or 0 for row in partition_totals),
        per_partition=[
            partition_sizes[partition_id] for partition_id in range(billing.partitions)
        ],
        years={year for row in partition_totals for year in (row.first, row.last)}
        - {None},
    )


def require_all_lines(
    sales: DataFrame, counted: SalesControlTotals, first_key: int = 1
) -> None:
    """Raise unless the stored sales match the control totals and all their keys are in range."""
    last_key = first_key + counted.lines - 1
    actual = sales.selectExpr(
        "count(*) AS lines",
        "coalesce(sum(quantity), 0) AS quantity",
        f"count_if(sale_sk NOT BETWEEN {first_key} AND {last_key}) AS stray_keys",
    ).first()
    if tuple(actual) != (counted.lines, counted.quantity, 0):
        raise WarehouseValidationError(
            f"expected {counted.lines} lines of {counted.quantity} units, found {actual.asDict()}"
        )


def resolve_sales_keys(
    staged: Staged, customers: DataFrame, employees: DataFrame, versions: DataFrame
) -> Routes:
    """Resolve the dimension keys of every sales line, returning fact rows without ``sale_sk``.

    ``customers`` and ``employees`` have one row per ID and ``versions`` holds price ranges, all
    with surrogate keys. A single lookup returns a customer's or employee's key and dates, and
    another returns a line's price and product key.
    """
    customer_lookup = customers.select("customer_id", "customer_sk", "birth_date")
    employee_lookup = employees.select(
        "employee_id", "employee_sk", "birth_date", "hire_date"
    )
    early_customer_step, late_customer_step = staged.party_steps(
        customer_lookup, "customer_id", with_customer_age
    )
    early_employee_step, late_employee_step = staged.party_steps(
        employee_lookup, "employee_id", with_employee_age
    )
    lines = staged.discounted_routes(
        lambda df: early_employee_step(early_customer_step(df)), versions
    )
    lines = lines.each(late_customer_step).each(late_employee_step)
    return lines.each(partial(_select_fact_columns, policy=staged.policy))


def _select_fact_columns(lines: DataFrame, policy: Policy) -> DataFrame:
    if policy.drop_incomplete_lines:
        lines = filter_complete_lines(lines)
    if not policy.key_undated_sales:
        lines = lines.withColumn(
            "product_sk", F.expr("IF(billed_at IS NULL, NULL, product_sk)")
        )
    if not policy.keep_unknown_ages:
        lines = lines.fillna(0, YEAR_COLUMNS)
    return lines.fillna(UNKNOWN_KEY, ["customer_sk", "employee_sk"]).select(
        F.col("billing_id").alias("invoice_id"),
        "customer_sk",
        "employee_sk",
        "product_sk",
        F.col("age_band").alias("age_band_sk"),
        F.coalesce(F.col("billed_at").cast("date"), date_literal(UNKNOWN_DATE)).alias(
            "date_sk"
        ),
        *YEAR_COLUMNS,
        "region",
        "source_system",
        "quantity",
        "liters",
        "unit_price",
        "gross_amount",
        "discount_rate",
        "net_amount",
    )


def build_sales_fact(
    staged: Staged,
    dim_customer: DataFrame,
    dim_employee: DataFrame,
    dim_product: DataFrame,
    counted: SalesControlTotals,
    first_key: int = 1,
) -> DataFrame:
    """Build the sales fact table with one row per sales line.

    Unmatched customers or employees and missing dates map to the unknown members. Since ``counted``
    provides partition sizes up front, lines of non-skewed invoices get their surrogate keys during
    the write. Only skewed invoices have to be materialized first.
    """
    non_skewed, skewed = resolve_sales_keys(
        staged,
        dim_customer.filter("is_primary"),
        dim_employee.filter("is_primary"),
        price_ranges(_select_product_versions(dim_product)),
    )
    partition_sizes = counted.per_partition
    non_skewed = number_counted_rows(
        non_skewed, "sale_sk", "invoice_id", partition_sizes, first_key
    )
    if skewed is not None:
        skewed = number_rows(skewed, "sale_sk", first_key + sum(partition_sizes))
    return (
        Routes(non_skewed, skewed).united().withColumn("sale_year", F.year("date_sk"))
    )


def with_product_version(readings: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Join each stock reading to the product version in effect at the start of its day."""
    return as_of_join(
        readings,
        price_ranges(_select_product_versions(dim_product)),
        ["product_id"],
        "date_sk",
    )


def stock_fact(
    readings: DataFrame, dim_product: DataFrame, first_key: int = 1
) -> DataFrame:
    """Build one stock fact row per reading, resolving product keys via `with_product_version`."""
    versioned = with_product_version(readings, dim_product)
    keyed_df = number_rows(
        versioned.select("product_sk", "date_sk", "quantity"), "stock_sk", first_key
    )
    return keyed_df.withColumn("stock_year", F.year("date_sk"))


def stock_fact_all_versions(readings: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Build one stock fact row per reading and product version, ignoring validity dates.

    Readings are repartitioned before the join fans out, so the expanded rows are written only once.
    """
    materialized = materialize(
        readings.withColumn("reading", F.monotonically_increasing_id())
    )
    num_partitions = choose_num_partitions(
        materialized.sparkSession, materialized.count()
    )
    versions = _select_product_versions(dim_product)
    joined = materialized.join(versions, "product_id", "left")
    partition_sizes = dict(
        joined.groupBy(hash_partition("reading", num_partitions)).count().collect()
    )
    keyed_df = number_counted_rows(
        materialized.repartition(num_partitions, "reading").join(
            versions, "product_id", "left"
        ),
        "stock_sk",
        "reading",
        [
            partition_sizes.get(partition_id, 0)
            for partition_id in range(num_partitions)
        ],
    )
    return keyed_df.selectExpr(
        "stock_sk", "product_sk", "date_sk", "quantity", "year(date_sk) AS stock_year"
    )


def _select_product_versions(dim_product: DataFrame) -> DataFrame:
    return broadcast_if_small(
        dim_product.select("product_id", "valid_from", "price", "product_sk")
    )
