"""Build the warehouse from staging and run the nightly source-to-warehouse pipeline."""

import logging
import threading
from collections.abc import Mapping
from dataclasses import asdict
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcask.errors import DataQualityError
from starcask.layers.employees import validate_employees
from starcask.layers.policy import STANDARD_POLICY, Policy
from starcask.layers.staged import PARTY_SOURCES, Staged
from starcask.layers.stock import validate_stock
from starcask.operators.constraints import find_duplicate_keys
from starcask.operators.dimensions import UNKNOWN_KEY
from starcask.operators.joins import build_key_filter
from starcask.operators.rows import union_with_tag
from starcask.plans import dimensions, facts
from starcask.plans.staging import Location, stage_sources
from starcask.plans.star import (
    PARTITION_COLUMNS,
    PRIMARY_KEYS,
    TABLE_COLUMNS,
    as_declared,
)
from starcask.quality.keys import audit_keys, require_sound_keys
from starcask.quality.profiles import (
    count_limit_violations,
    find_duplicate_master_ids,
    require_no_violations,
)
from starcask.session import run_concurrently
from starcask.sources.catalog import register_tables
from starcask.sources.folders import new_scratch_folder
from starcask.sources.inline import create_inline_table
from starcask.sources.schemas import INT, struct
from starcask.sources.store import REJECTED_SUFFIX, Store

log = logging.getLogger(__name__)

DUPLICATE_IDS = "repeated_ids"
KEY_AUDIT = "key_audit"
QUALITY_ISSUE_TABLES = (
    DUPLICATE_IDS,
    "dim_employee" + REJECTED_SUFFIX,
    "fact_stock" + REJECTED_SUFFIX,
)
DIMENSIONS = tuple(name for name in TABLE_COLUMNS if name.startswith("dim_"))
FACTS = tuple(name for name in TABLE_COLUMNS if name.startswith("fact_"))
SALES_LOOKUPS = ("dim_customer", "dim_employee", "dim_product")


class Loader:
    """Writes the warehouse tables missing from a store, in dependency order.

    With ``all_stock_versions``, the stock fact joins each reading to every version of its product.
    """

    def __init__(self, staged: Staged, store: Store, all_stock_versions: bool = False):
        self._staged = staged
        self._store = store
        self._stock_fact = (
            facts.stock_fact_all_versions if all_stock_versions else facts.stock_fact
        )
        self._locks = {
            name: threading.Lock() for name in (*TABLE_COLUMNS, *QUALITY_ISSUE_TABLES)
        }
        self._count_lines = cache(facts.count_lines)
        self._counting = threading.Lock()

    @property
    def line_count(self) -> facts.SalesControlTotals:
        """Control totals that the sales fact must match."""
        with self._counting:
            return self._count_lines(self._staged)

    def load(self, *names: str) -> list[DataFrame]:
        """Write the named tables concurrently if they are missing, and read them back."""
        return run_concurrently(
            self._store.spark, [partial(self._stored, name) for name in names]
        )

    def prepare_sales(self, *names: str) -> list[DataFrame]:
        """Load dimensions concurrently with the sales fact steps that do not depend on them."""
        prep_tasks = (
            self._staged.prepare_sales,
            self._staged.prepare_parties,
            lambda: self.line_count,
        )
        return run_concurrently(
            self._store.spark, [partial(self.load, *names), *prep_tasks]
        )[0]

    def _stored(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._store:
                df = self._rows(name)
                if name in TABLE_COLUMNS:
                    df = as_declared(df, name)
                self._store.replace(name, df, PARTITION_COLUMNS.get(name))
                log.info("stored %s", name)
        return self._store.read(name)

    def _rows(self, name: str) -> DataFrame:
        staged = self._staged
        match name:
            case "repeated_ids":
                return find_duplicate_party_ids(staged)
            case "dim_employee_rejected":
                return validate_employees(staged["employees"]).rejected
            case "fact_stock_rejected":
                return validate_stock(staged["stock"]).rejected
            case "dim_geography":
                return dimensions.build_geography_dimension(staged["regions"])
            case "dim_customer":
                tasks = [
                    partial(dimensions.number_customers, staged.customers),
                    partial(self._stored, "dim_geography"),
                ]
                return dimensions.build_customer_dimension(
                    *run_concurrently(staged.spark, tasks)
                )
            case "dim_employee":
                return dimensions.build_employee_dimension(
                    validate_employees(staged["employees"]).accepted
                )
            case "dim_product":
                return dimensions.build_product_dimension(
                    staged["prices"], staged.catalog
                )
            case "dim_age_band":
                return dimensions.age_band_dimension(staged.spark)
            case "dim_calendar":
                dates = _get_fact_date_bounds(staged, self.line_count)
                return dimensions.build_calendar_dimension(dates, staged["holidays"])
            case "fact_sales":
                return facts.build_sales_fact(
                    staged, *self.load(*SALES_LOOKUPS), self.line_count
                )
            case "fact_stock":
                readings = validate_stock(staged["stock"]).accepted
                return self._stock_fact(readings, self._stored("dim_product"))
        raise ValueError(f"the warehouse has no table {name}")


def find_duplicate_party_ids(staged: Staged) -> DataFrame:
    """Return the customer and employee ids that match multiple rows in a dimension lookup.

    Full customer rows are compared only for ids that occur more than once.
    """
    duplicate_ids = find_duplicate_keys(staged.customer_ids, ["customer_id"]).drop(
        "row_count"
    )
    key_filter = build_key_filter(duplicate_ids, keep=True)
    filtered_sources = {
        name: key_filter(staged[name]) for name in PARTY_SOURCES["customer_id"]
    }
    return find_duplicate_master_ids(staged.replacing(**filtered_sources)).filter(
        "master IN ('customer', 'employee')"
    )


def _get_fact_date_bounds(
    staged: Staged, control_totals: facts.SalesControlTotals
) -> DataFrame:
    """Return dates spanning the facts' first and last years, without building the fact tables."""
    years = create_inline_table(
        staged.spark, zip(control_totals.years), struct(year=INT)
    )
    readings = validate_stock(staged["stock"]).accepted
    return readings.select("date_sk").union(years.selectExpr("make_date(year, 12, 31)"))


def build_star_schema(staged: Staged, draft: Store, strict: bool = False) -> None:
    """Write the tables missing from a draft, dimensions first, and validate all eight.

    Duplicate ids and rows that fail type conversion are written to `QUALITY_ISSUE_TABLES`. With
    ``strict``, they fail the build before any dimension is written.
    """
    loader = Loader(staged, draft)
    if strict:
        _require_no_quality_issues(loader)
    loader.prepare_sales(*DIMENSIONS, *QUALITY_ISSUE_TABLES)
    if issue_tables := _describe_quality_issues(loader):
        log.warning("the sources need attention: see %s", issue_tables)
    loader.load(*FACTS)
    facts.require_all_lines(draft.read("fact_sales"), loader.line_count)
    draft.replace(KEY_AUDIT, audit_keys(draft))
    require_sound_keys(draft.read(KEY_AUDIT))


def _describe_quality_issues(loader: Loader) -> str:
    tables = zip(QUALITY_ISSUE_TABLES, loader.load(*QUALITY_ISSUE_TABLES))
    return ", ".join(name for name, df in tables if not df.isEmpty())


def _require_no_quality_issues(loader: Loader) -> None:
    if issue_tables := _describe_quality_issues(loader):
        raise DataQualityError(f"the sources give rows in {issue_tables}")


def build_warehouse(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str,
    *,
    policy: Policy = STANDARD_POLICY,
    strict: bool = False,
    resume: bool = False,
    database: str | None = None,
) -> Store:
    """Rebuild the star schema, publish it atomically and register it in ``database`` if given.

    Readers see the previous version until all checks have passed, so they never mix facts and
    dimensions from different builds. With ``resume``, tables completed by an interrupted build
    are reused, unless staging, any of its files or the policy has changed since. With ``strict``,
    a value that is too long or cannot be cast fails the build before any dimension is written.
    """
    staged = Staged.open(spark, staging_dir, policy)
    warehouse = Store(spark, warehouse_dir)
    if strict:
        require_no_violations(count_limit_violations(staged))
    draft = warehouse.draft(get_build_inputs(staged), resume)
    build_star_schema(staged, draft, strict)
    warehouse.publish(draft)
    if database:
        register_tables(warehouse, database, TABLE_COLUMNS)
    return warehouse


def get_build_inputs(staged: Staged) -> dict:
    """Return metadata identifying a build's inputs. A build can resume only if they match."""
    return {**staged.origin(), "policy": asdict(staged.policy)}


def refresh(
    spark: SparkSession,
    sources: Mapping[str, Location],
    staging_dir: str,
    warehouse_dir: str,
    *,
    policy: Policy = STANDARD_POLICY,
    strict: bool = False,
    database: str | None = None,
) -> Store:
    """Run the nightly pipeline: stage the sources, then rebuild the warehouse from staging.

    With ``strict``, any issue that would fail a strict build fails the run before staging is
    replaced.
    """

    def validate_staging(staging: Store) -> None:
        staged = Staged.of(staging, policy)
        require_no_violations(count_limit_violations(staged))
        _require_no_quality_issues(
            Loader(staged, Store(spark, new_scratch_folder(spark)))
        )

    stage_sources(
        spark, sources, staging_dir, strict, validate_staging if strict else None
    )
    return build_warehouse(
        spark, staging_dir, warehouse_dir, policy=policy, database=database
    )


def summarize_tables(warehouse: Store) -> DataFrame:
    """Return each table's row count, min and max numeric key, and foreign key violation count."""

    def compute_table_stats(name: str) -> DataFrame:
        key = "NULL" if name == "dim_calendar" else PRIMARY_KEYS[name]
        keys = warehouse.read(name).selectExpr(f"bigint({key}) AS k")
        return keys.selectExpr(
            "count(*) AS row_count", "min(k) AS min_key", "max(k) AS max_key"
        )

    fk_violations = F.expr(
        "sum(IF(kind = 'foreign', violations, 0)) AS broken_references"
    )
    audit = warehouse.read(KEY_AUDIT).groupBy("table_name").agg(fk_violations)
    stats = union_with_tag(
        {name: compute_table_stats(name) for name in TABLE_COLUMNS}, "table_name"
    )
    return stats.join(audit, "table_name")


def summarize_sales_fact(warehouse: Store) -> DataFrame:
    """Aggregate the sales fact by source system and year for review after a run."""
    return (
        warehouse.read("fact_sales")
        .groupBy("source_system", "sale_year")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("customer_sk") == UNKNOWN_KEY).alias(
                "unknown_customer_lines"
            ),
            F.count_if(F.col("employee_sk") == UNKNOWN_KEY).alias(
                "unknown_employee_lines"
            ),
            F.sum("liters").alias("liters"),
            F.sum("net_amount").alias("net_amount"),
        )
    )
