"""Trial loads: write warehouse tables to a scratch directory and return the results.

They run the same code as the nightly build without modifying the published warehouse, so they can
be used to preview a table before new sources or rules go live.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcask.errors import WarehouseValidationError
from starcask.layers.policy import CORRECTED_POLICY
from starcask.layers.staged import Staged
from starcask.operators.joins import MAX_NARROW_BROADCAST_ROWS, balanced_lookup
from starcask.plans.facts import require_all_lines
from starcask.plans.warehouse import (
    SALES_LOOKUPS,
    Loader,
    build_warehouse,
    summarize_tables,
)
from starcask.session import run_concurrently
from starcask.sources.folders import new_scratch_folder
from starcask.sources.store import Store

TRIAL_DATABASE = "starcask_trial"


def _create_scratch_loader(staged: Staged, all_stock_versions: bool = False) -> Loader:
    return Loader(
        staged,
        Store(staged.spark, new_scratch_folder(staged.spark)),
        all_stock_versions,
    )


def load_dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the geography dimension: every row of the region file, with a surrogate key."""
    return _create_scratch_loader(Staged.open(spark, data_dir)).load("dim_geography")[0]


def load_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension and join its location attributes on the geography key."""
    loader = _create_scratch_loader(Staged.open(spark, data_dir))
    geography, customers = loader.load("dim_geography", "dim_customer")
    enriched = balanced_lookup(
        customers, {"geography_sk": geography}, spread_by=["customer_sk"]
    )
    return enriched.select(*enriched.drop("is_primary").columns, "is_primary")


def load_dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the employee dimension. Rows with unparseable dates are quarantined with a reason."""
    return _create_scratch_loader(Staged.open(spark, data_dir)).load(
        "dim_employee", "dim_employee_rejected"
    )[0]


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension: one version per price, with category, diet flag and capacity."""
    return _create_scratch_loader(Staged.open(spark, data_dir)).load("dim_product")[0]


def load_dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the calendar dimension: the full years spanned by both facts, with holidays flagged."""
    return _create_scratch_loader(Staged.open(spark, data_dir)).load("dim_calendar")[0]


def load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales fact and resolve its surrogate keys to natural ids."""
    return _load_and_validate_sales(
        _create_scratch_loader(Staged.open(spark, data_dir))
    )


def load_fact_sales_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales fact with per-system totals, unknown ages as null and zero-padded zip codes.

    The customer's ``zipcode`` and ``home_region`` are also joined from the dimensions.
    """
    loader = _create_scratch_loader(Staged.open(spark, data_dir, CORRECTED_POLICY))
    sales = _load_and_validate_sales(loader, "geography_sk")
    (geography,) = loader.load("dim_geography")
    locations = geography.selectExpr("geography_sk", "zipcode", "region AS home_region")
    return balanced_lookup(sales, {"geography_sk": locations}, ["sale_sk"]).drop(
        "geography_sk"
    )


def _load_and_validate_sales(loader: Loader, *customer_columns: str) -> DataFrame:
    customers, employees, products = loader.prepare_sales(*SALES_LOOKUPS)
    (sales,) = loader.load("fact_sales")
    resolve_ids = partial(
        with_natural_ids, sales, customers, employees, products, *customer_columns
    )
    validate = partial(require_all_lines, sales, loader.line_count)
    return run_concurrently(sales.sparkSession, [resolve_ids, validate])[0]


def with_natural_ids(
    sales: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    products: DataFrame,
    *of_customer: str,
) -> DataFrame:
    """Join the sales fact to the customer, employee and product dimensions to add natural ids.

    ``of_customer`` lists additional customer columns to include in the same lookup.
    """
    natural_ids = {
        "customer_sk": customers.select("customer_sk", "customer_id", *of_customer),
        "employee_sk": employees.select("employee_sk", "employee_id"),
        "product_sk": _select_product_versions(products).drop("price"),
    }
    return balanced_lookup(
        sales.drop("sale_year"), natural_ids, ["sale_sk"], MAX_NARROW_BROADCAST_ROWS
    )


def load_fact_stock(
    spark: SparkSession, data_dir: str, all_versions: bool = False
) -> DataFrame:
    """Load the stock fact and join the product version on its surrogate key."""
    loader = _create_scratch_loader(Staged.open(spark, data_dir), all_versions)
    products, _ = loader.load("dim_product", "fact_stock_rejected")
    (stock,) = loader.load("fact_stock")
    versions = {"product_sk": _select_product_versions(products)}
    return balanced_lookup(
        stock.drop("stock_year"), versions, ["stock_sk"], MAX_NARROW_BROADCAST_ROWS
    )


def load_fact_stock_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stock fact with each reading joined to every version of its product."""
    return load_fact_stock(spark, data_dir, all_versions=True)


def _select_product_versions(dim_product: DataFrame) -> DataFrame:
    return dim_product.selectExpr(
        "product_sk", "product_id", "valid_from AS product_valid_from", "price"
    )


def verify_idempotent_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse twice in place and return its table summary, raising if it changed."""
    warehouse_dir = new_scratch_folder(spark)
    first = summarize_tables(
        build_warehouse(spark, data_dir, warehouse_dir, database=TRIAL_DATABASE)
    )
    second = summarize_tables(
        build_warehouse(spark, data_dir, warehouse_dir, database=TRIAL_DATABASE)
    )
    if set(first.collect()) != set(second.collect()):
        raise WarehouseValidationError(
            "a rebuild from the same staging gave other tables"
        )
    return second
