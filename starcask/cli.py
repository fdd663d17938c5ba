"""Command-line interface. Each command is a function whose docstring is its help text."""

import importlib
import inspect
import json
import logging
import os
import pkgutil
import re
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

import starcask
from starcask.errors import LoadError
from starcask.layers.policy import Policy
from starcask.layers.staged import BILLING_TABLES, Staged
from starcask.plans import staging, views, warehouse
from starcask.plans.changes import capture_changes, build_change_log
from starcask.plans.export import export_warehouse
from starcask.plans.merges import merge_sales
from starcask.plans.star import TABLE_COLUMNS
from starcask.plans.updates import update_warehouse
from starcask.quality.keys import audit_keys, require_sound_keys
from starcask.session import build_session
from starcask.sources.catalog import register_tables
from starcask.sources.database import Database, Extract
from starcask.sources.files import CheckedXml
from starcask.sources.folders import materialize
from starcask.sources.store import Delivery, Store
from starcask.streaming.feeds import FEEDS, start_inbox_stream

MAX_DISPLAY_ROWS = 50
QUERY_PACKAGES = ("layers", "models", "plans", "quality", "reports")


def discover_queries() -> dict[str, Callable]:
    """Return the public functions that take a session and a staging directory, keyed by name."""
    packages = [importlib.import_module(f"starcask.{name}") for name in QUERY_PACKAGES]
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in packages
        for module in pkgutil.iter_modules(package.__path__)
    ]
    queries = {}
    for module in modules:
        for name, member in vars(module).items():
            if inspect.isfunction(member) and not name.startswith("_"):
                if list(inspect.signature(member).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = member
    return dict(sorted(queries.items()))


def read_source_config(path: str) -> dict[str, staging.Location]:
    """Read a JSON config that maps each source to a path, or a database ``table`` or ``query``.

    An XML source can also specify a ``path`` and a ``schema_file`` to validate against.
    """

    def parse_location(entry: str | dict) -> staging.Location:
        if isinstance(entry, str):
            return entry
        if "schema_file" in entry:
            return CheckedXml(entry["path"], entry["schema_file"])
        if "query" in entry:
            return Extract.of_query(
                _parse_database_config(entry), entry["query"], entry.get("split_by")
            )
        return Extract(
            _parse_database_config(entry), entry["table"], entry.get("split_by")
        )

    return {name: parse_location(entry) for name, entry in _read_json(path).items()}


def _parse_database_config(config: dict) -> Database:
    """Parse a database config, expanding ``$NAME`` environment variables in its properties.

    This keeps passwords out of the config file.
    """
    properties = {
        key: Template(value).substitute(os.environ)
        for key, value in config.get("properties", {}).items()
    }
    return Database(
        config["url"], properties, config.get("connections", Database.connections)
    )


def _read_json(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _parameter(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    return name, json.loads(value)


def _get_build_options(options: Namespace) -> dict:
    policy = Policy(**dict.fromkeys(options.policy, True))
    return {"policy": policy, "strict": options.strict, "database": options.database}


def stage(spark: SparkSession, options: Namespace) -> DataFrame:
    """Overwrite staging tables from their sources and show control totals."""
    sources = read_source_config(options.sources)
    staged = staging.stage_sources(spark, sources, options.staging, options.strict)
    return staging.control_totals(staged, sources)


def build(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the warehouse from staging."""
    tables = warehouse.build_warehouse(
        spark,
        options.staging,
        options.warehouse,
        resume=options.resume,
        **_get_build_options(options),
    )
    return warehouse.summarize_tables(tables)


def refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Stage all sources, then rebuild the warehouse."""
    locations = read_source_config(options.sources), options.staging, options.warehouse
    return warehouse.summarize_sales_fact(
        warehouse.refresh(spark, *locations, **_get_build_options(options))
    )


def deliver(spark: SparkSession, options: Namespace) -> None:
    """Append new and late-arriving rows to staging. Idempotent per delivery number."""
    delivery = Delivery(options.feed, options.number)
    sources = read_source_config(options.sources)
    staging.stage_delivery(spark, delivery, sources, options.staging, options.strict)


def update(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update the warehouse from staged deliveries."""
    update_warehouse(spark, options.warehouse)


def precompute(spark: SparkSession, options: Namespace) -> None:
    """Materialize sale lines in staging for all reports to reuse until the next load."""
    staging.store_sale_lines(spark, options.staging)


def changes(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store and count the staging rows that changed since a previous load."""
    captured = capture_changes(spark, options.previous, options.staging, options.store)
    return build_change_log(captured).groupBy("table_name").count()


def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge a delivery of billing rows into a dedicated store of discounted sale lines."""
    master_data = Staged.open(spark, options.staging)
    sources = read_source_config(options.sources)
    if unsupported := set(sources) - set(BILLING_TABLES):
        raise LoadError(
            f"{', '.join(sorted(unsupported))} cannot be merged into sale lines"
        )
    batch = {
        name: staging.read_source(
            spark, name, sources.get(name, master_data[name].limit(0))
        )
        for name in BILLING_TABLES
    }
    merge_sales(
        Store(spark, options.store),
        Delivery(options.feed, options.number),
        batch,
        master_data,
    )


def register(spark: SparkSession, options: Namespace) -> None:
    """Compact the warehouse tables where needed and register them in the catalog."""
    register_tables(Store(spark, options.warehouse), options.database, TABLE_COLUMNS)


def audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Validate all keys in the stored warehouse and fail on any violation."""
    report = materialize(audit_keys(Store(spark, options.warehouse)))
    require_sound_keys(report)
    return report


def export(spark: SparkSession, options: Namespace) -> DataFrame:
    """Drop, recreate and load the warehouse tables in a relational database."""
    target = _parse_database_config(_read_json(options.target))
    return export_warehouse(Store(spark, options.warehouse), target)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Update a table from a stream of incoming files."""
    store = Store(spark, options.store)
    streaming_query = start_inbox_stream(
        options.table, options.inbox, store, options.staging, options.every
    )
    streaming_query.awaitTermination()


def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a report, profile, audit or model over staging."""
    return discover_queries()[options.name](spark, options.staging, **dict(options.set))


def sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run SQL over staging and its layers, the warehouse or a stream's store."""
    if options.staging:
        tokens = re.findall(r"\w+", options.statement.lower())
        views.register_layer_views(spark, options.staging, only=tokens)
    for folder in filter(None, [options.warehouse, options.store]):
        views.register_table_views(Store(spark, folder))
    return spark.sql(options.statement)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact each table fragmented by many small writes into a single folder."""
    store = Store(spark, options.folder)
    for name in list(store):
        store.compact(name)


def unused(spark: SparkSession, options: Namespace) -> None:
    """List a store's obsolete folders for a retention job. Nothing is deleted."""
    for folder in Store(spark, options.folder).unused_folders():
        print(folder)


ARGUMENTS = {
    "folder": {
        "help": "folder of the staging tables, the warehouse or a stream's tables"
    },
    "name": {"help": "one of the names that 'list' prints"},
    "statement": {"help": "a query in Spark SQL"},
    "table": {"choices": list(FEEDS), "help": "the table that the stream keeps"},
    "--sources": {"help": "JSON file of source locations"},
    "--staging": {"help": "folder of the staging tables"},
    "--previous": {"help": "folder of an earlier load of staging"},
    "--warehouse": {"help": "folder of the warehouse"},
    "--store": {"help": "folder of the tables that the command keeps"},
    "--inbox": {
        "help": "folder in which each source has a folder of arriving Parquet files"
    },
    "--every": {
        "help": "time between batches, such as '1 minute'; else catch up and stop"
    },
    "--feed": {"default": "deliveries", "help": "whose numbering the delivery follows"},
    "--number": {"type": int, "help": "the delivery's number, unique within its feed"},
    "--target": {"help": "JSON file with the url and properties of a database"},
    "--database": {"help": "catalog database in which to name the tables"},
    "--output": {"help": "a new folder for the result as Parquet; else it is shown"},
    "--strict": {"action": "store_true", "help": "fail instead of rejecting rows"},
    "--resume": {"action": "store_true", "help": "go on with a build that stopped"},
    "--set": {
        "nargs": "*",
        "default": [],
        "type": _parameter,
        "help": "such as invoice=17",
    },
    "--policy": {
        "nargs": "*",
        "default": [],
        "choices": [field.name for field in fields(Policy)],
        "help": "departures from the standard business rules",
    },
}

# Maps each command to its (required, optional) arguments.
COMMANDS = {
    stage: (["--sources", "--staging"], ["--strict"]),
    build: (
        ["--staging", "--warehouse"],
        ["--database", "--policy", "--strict", "--resume"],
    ),
    refresh: (
        ["--sources", "--staging", "--warehouse"],
        ["--database", "--policy", "--strict"],
    ),
    deliver: (["--sources", "--staging", "--number"], ["--feed", "--strict"]),
    update: (["--warehouse"], []),
    precompute: (["--staging"], []),
    changes: (["--previous", "--staging", "--store"], []),
    merge: (["--sources", "--staging", "--store", "--number"], ["--feed"]),
    register: (["--warehouse", "--database"], []),
    audit: (["--warehouse"], []),
    export: (["--warehouse", "--target"], []),
    stream: (["table", "--inbox", "--store"], ["--staging", "--every"]),
    query: (["name", "--staging"], ["--set", "--output"]),
    sql: (["statement"], ["--staging", "--warehouse", "--store", "--output"]),
    compact: (["folder"], []),
    unused: (["folder"], []),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starcask", description=starcask.__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one Spark is set up with"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")
    for handler, (required, optional) in COMMANDS.items():
        subparser = subparsers.add_parser(handler.__name__, help=handler.__doc__)
        subparser.set_defaults(run=handler, output=None)
        for name in (*required, *optional):
            subparser.add_argument(name, **ARGUMENTS[name]).required = name in required
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query_fn in discover_queries().items():
            print(f"{name:31} {inspect.getdoc(query_fn).splitlines()[0]}")
        return
    if options.command == "query" and options.name not in discover_queries():
        parser.error(f"there is no query {options.name}")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("starcask").setLevel(logging.INFO)
    try:
        result = options.run(build_session(options.master), options)
    except LoadError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
