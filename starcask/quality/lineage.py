"""Source-to-fact lineage audits for dropped rows, merged rows and unresolved dimension keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcask.functions.dates import UNKNOWN_DATE, date_literal
from starcask.functions.measures import zero_if_null
from starcask.layers.billing import LINE_COLUMNS, Billing
from starcask.layers.customers import get_primary_birth_dates, zero_pad_zipcode
from starcask.layers.employees import validate_employees
from starcask.layers.staged import Staged
from starcask.operators.dimensions import FIRST_KEY, UNKNOWN_KEY
from starcask.operators.joins import broadcast_if_small, lookup
from starcask.operators.profiling import reconcile_keys
from starcask.operators.rows import union_all, union_with_tag
from starcask.plans.facts import resolve_sales_keys


def reconcile_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the billing rows that unification drops, merges or duplicates.

    Line counts come from the billing layer's actual output, so they reconcile only if it is correct.
    """
    staged = Staged.open(spark, data_dir)
    billing = staged.billing

    def union_headers_and_details(source: Billing) -> DataFrame:
        return union_with_tag(
            {True: source.headers, False: source.details}, "is_header"
        )

    def count_headers_and_details(df: DataFrame) -> DataFrame:
        count_exprs = (
            "count_if(is_header) AS headers",
            "count_if(NOT is_header) AS details",
        )
        return df.groupBy("billing_id").agg(*map(F.expr, count_exprs))

    per_invoice = billing.routes_of(union_headers_and_details).per_invoice(
        count_headers_and_details
    )
    count_dfs = [
        per_invoice.selectExpr(
            "details AS detail_rows",
            "IF(billing_id IS NULL OR headers = 0, details, 0) AS orphan_details",
            "IF(billing_id IS NULL OR details = 0, headers, 0) AS empty_headers",
            "IF(billing_id IS NULL OR headers = 0, 0, details * (headers - 1)) AS extra_lines",
        ),
        staged["billing_legacy"].selectExpr(
            "1 AS legacy_rows", "int(product_id IS NULL) AS legacy_without_product"
        ),
        billing.legacy_lines().selectExpr("source_rows - 1 AS legacy_merged_away"),
        staged.unified_lines().selectExpr("1 AS unified_lines"),
    ]
    counts = union_all(count_dfs)
    return counts.agg(
        *[zero_if_null(F.sum(name)).alias(name) for name in counts.columns]
    )


def reconcile_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row comparison of the customer ids in sales and in the customer master."""
    staged = Staged.open(spark, data_dir)
    counts = reconcile_keys(staged.billing.sales(), staged.customer_ids, "customer_id")
    return counts.toDF("in_sales", "in_master", "only_in_sales", "only_in_master")


def audit_lines_against_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sale lines to the raw customer master to expose unmatched lines and duplicate ids."""
    staged = Staged.open(spark, data_dir)
    master = staged.raw_customers.select("customer_id", "customer_type")
    joined = staged.with_party(staged.unified_lines(), master, "customer_id")
    return joined.selectExpr(
        *LINE_COLUMNS, "customer_type", "customer_type IS NOT NULL AS matched"
    )


def audit_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the line count and quantity after each enrichment stage. Neither should change.

    The 'all_versions' stage shows the fan-out of a price join with no date condition. It weights
    each line by its product's number of price versions to avoid generating the duplicate rows.
    """
    staged = Staged.open(spark, data_dir)
    layers = {
        "unified": staged.unified_lines(),
        "priced": staged.priced_lines(),
        "aged": staged.aged_lines(),
        "discounted": staged.discounted_lines(),
    }
    stages = {
        name: lines.selectExpr("quantity", "1L AS copies")
        for name, lines in layers.items()
    }
    version_counts = broadcast_if_small(staged["prices"].groupBy("product_id").count())
    stages["all_versions"] = lookup(
        layers["unified"], version_counts, "product_id"
    ).selectExpr("quantity", "coalesce(count, 1) AS copies")
    totals = union_with_tag(
        {
            name: df.selectExpr(
                "sum(copies) AS lines", "sum(quantity * copies) AS quantity"
            )
            for name, df in stages.items()
        },
        "stage",
    )
    return (
        totals.selectExpr(
            "collect_list(struct(stage, coalesce(lines, 0) AS line_count, quantity)) AS stages",
            "max(lines) FILTER (WHERE stage = 'unified') AS unified",
        )
        .selectExpr("inline(stages)", "unified")
        .selectExpr(
            "stage", "line_count", "quantity", "line_count / unified AS inflation"
        )
    )


def audit_unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fact rows and revenue with an unknown or null key, by source system and dimension."""
    staged = Staged.open(spark, data_dir)
    # Only lookup success matters here, so surrogate keys need not be generated or persisted.
    placeholder_key = F.lit(FIRST_KEY)
    sales = resolve_sales_keys(
        staged,
        get_primary_birth_dates(staged.customers).withColumn(
            "customer_sk", placeholder_key
        ),
        staged.sellers.withColumn("employee_sk", placeholder_key),
        staged.price_ranges.withColumn("product_sk", placeholder_key),
    ).united()
    unknown_key_checks = {
        "customer": F.col("customer_sk") == UNKNOWN_KEY,
        "employee": F.col("employee_sk") == UNKNOWN_KEY,
        "product": F.isnull("product_sk"),
        "date": F.col("date_sk") == date_literal(UNKNOWN_DATE),
        "age_band": F.isnull("age_band_sk"),
    }
    metrics = [
        F.struct(
            F.lit(dimension).alias("gap"),
            F.count_if(condition).alias("line_count"),
            (F.count_if(condition) / F.count("*")).alias("line_share"),
            F.sum(F.when(condition, F.col("net_amount"))).alias("net_amount"),
        )
        for dimension, condition in unknown_key_checks.items()
    ]
    per_system = sales.groupBy("source_system").agg(F.array(*metrics).alias("gaps"))
    return per_system.select("source_system", F.inline("gaps"))


def audit_lost_zipcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer zip codes missing leading zeros and check them against the region file."""
    staged = Staged.open(spark, data_dir)
    padded_zipcodes = (
        staged.raw_customers.withColumn("zipcode", zero_pad_zipcode())
        .filter("zipcode IS NOT NULL")
        .groupBy("zipcode")
        .agg(F.count_distinct("customer_id").alias("customers"))
    )
    regions = staged["regions"].groupBy(F.rtrim("zipcode").alias("zipcode"))
    regions = regions.agg(
        F.lit(True).alias("recoverable"), F.min(F.rtrim("region")).alias("region")
    )
    return lookup(padded_zipcodes, regions, "zipcode").fillna({"recoverable": False})


def audit_sales_before_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers with sales before their hire date, which yield negative tenure in the fact table.

    The fact table uses a seller's latest hire date, so a rehire can explain sales made since the
    first hire. ``unexplained_lines`` predate every hire and indicate an incorrect date or id.
    """
    staged = Staged.open(spark, data_dir)
    hires = (
        validate_employees(staged["employees"])
        .accepted.groupBy("employee_id")
        .agg(
            F.min("hire_date").alias("first_hire_date"),
            F.max("hire_date").alias("hire_date"),
        )
    )

    def filter_sales_before_hire(sales: DataFrame) -> DataFrame:
        return staged.with_party(sales, hires, "employee_id").filter(
            "date(billed_at) < hire_date"
        )

    return (
        staged.billing.enrich(filter_sales_before_hire)
        .lines()
        .groupBy(*hires.columns)
        .agg(
            F.min("billed_at").alias("first_sold_at"),
            F.count("*").alias("early_lines"),
            F.expr("count_if(date(billed_at) < first_hire_date) AS unexplained_lines"),
        )
    )
