"""A Parquet table store with atomic commits.

Each write goes to a new folder and is committed by adding a small versioned manifest under
``_log`` that lists the folders of every table. A job that fails before committing therefore changes
nothing. The store never deletes data: `Store.unused_folders` lists what a retention job can remove.
"""

import copy
import json
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcask.errors import LoadError, WriteConflictError
from starcask.operators.joins import build_key_filter
from starcask.operators.rows import conform_to_schema
from starcask.session import MAX_CONCURRENT_WRITERS_KEY, sql_default
from starcask.sources.folders import COMPACT_PARQUET, Folder
from starcask.sources.inline import create_inline_table

LOG_DIR = "_log"
REJECTED_SUFFIX = "_rejected"


class Delivery(NamedTuple):
    """Idempotency key for a batch of changes. A feed's batch numbers may arrive in any order."""

    feed: str
    number: int = 0


class Store:
    """A snapshot of the tables under ``root`` taken when opened, plus this instance's own writes.

    A table can be partitioned by one column, which is hidden from readers if its name starts with
    an underscore. Only one application may write to a store at a time; its threads may write
    different tables.
    """

    def __init__(self, spark: SparkSession, root: str, log_dir: str = LOG_DIR):
        self.spark = spark
        self.root = root
        self._log = Folder(spark, f"{root}/{log_dir}")
        self._lock = threading.Lock()
        self._in_transaction = False
        self.version = max(
            (int(name) for name in self._log.names() if name.isdigit()), default=0
        )
        self._manifest = {"tables": {}, "feeds": {}, "notes": {}}
        if self.version:
            self._manifest = json.loads(self._log.read_text(str(self.version)))

    @property
    def _tables(self) -> dict:
        return self._manifest["tables"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    @property
    def notes(self) -> Mapping[str, object]:
        """Metadata recorded by writers, such as the inputs the tables were built from."""
        return self._manifest["notes"]

    def note(self, **values: object) -> None:
        """Set metadata entries in `notes`. The values must be JSON-serializable."""
        self._record({}, values)

    def has_applied(self, delivery: Delivery) -> bool:
        """Return whether a transaction has already committed this delivery."""
        applied_ranges = self._manifest["feeds"].get(delivery.feed, [])
        return any(first <= delivery.number <= last for first, last in applied_ranges)

    def locations(self, name: str) -> list[str]:
        """Return the leaf folders that contain a table's Parquet files."""
        return [f"{self.root}/{folder}" for folder in self._tables[name]["folders"]]

    def partition_column(self, name: str) -> str | None:
        """Return a table's partition column, or None if it is unpartitioned."""
        return self._tables[name]["partition_by"]

    def read(self, name: str, partitions: Sequence | None = None) -> DataFrame:
        """Read a snapshot of a table or of the given ``partitions``, unaffected by later writes."""
        if name not in self:
            raise LoadError(f"{self.root} holds no table {name}")
        df = self._scan(name, self._tables[name]["folders"])
        column = self.partition_column(name)
        if partitions is not None:
            df = df.filter(F.col(column).isin(list(partitions)))
        return df.drop(column) if column and column.startswith("_") else df

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Create or overwrite a table with ``df``."""
        self._record(
            {
                name: _make_table_entry(
                    df.schema, self._write(name, df, partition_by), partition_by
                )
            }
        )

    def replace_screened(
        self,
        name: str,
        df: DataFrame,
        is_rejected: Column,
        diagnostic_columns: Sequence[str] = (),
    ) -> None:
        """Overwrite a table in one pass, routing rejected rows to ``<name>_rejected``.

        Only the rejected rows keep the ``diagnostic_columns``.
        """
        folders = self._write(name, df.withColumn("rejected", is_rejected), "rejected")
        outputs = {
            name: ("=false", df.drop(*diagnostic_columns)),
            name + REJECTED_SUFFIX: ("=true", df),
        }
        self._record(
            {
                table: _make_table_entry(
                    table_df.schema,
                    [folder for folder in folders if folder.endswith(suffix)],
                )
                for table, (suffix, table_df) in outputs.items()
            }
        )

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows, matching columns by name and filling missing columns with nulls.

        If the table does not exist, it is created and partitioned by ``partition_by``.
        """
        self.upsert(name, df, [], partition_by)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_by: str | None = None,
    ) -> None:
        """`append` rows, replacing existing rows that match on ``keys`` (null-safe).

        Only partitions that receive new rows are read and rewritten. A key must therefore have a
        new row in every partition in which it has an existing one.
        """

        def keep_unmatched(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return build_key_filter(new_df.select(*keys), keep=False)(existing_df)

        self.restate(name, df, keep_unmatched if keys else None, partition_by)

    def restate(
        self,
        name: str,
        df: DataFrame,
        filter_existing: Callable[[DataFrame, DataFrame], DataFrame] | None,
        partition_by: str | None = None,
    ) -> None:
        """`upsert` with a custom rule for which existing rows to retain.

        ``filter_existing`` receives the existing rows of the affected partitions and the new rows,
        and returns the existing rows to retain. If it is None, all are retained.
        """
        if name not in self:
            self.replace(name, df, partition_by)
            return
        table = self._tables[name]
        column, folders = table["partition_by"], table["folders"]
        new_folders = self._write(
            name, conform_to_schema(df, StructType.fromJson(table["schema"])), column
        )
        # An unpartitioned table is treated as a single partition.
        partition_by_folder = {
            folder: column and folder.rpartition("/")[2]
            for folder in (*folders, *new_folders)
        }
        affected_partitions = {
            partition_by_folder[folder] for folder in new_folders if filter_existing
        }
        if affected_folders := [
            folder
            for folder in folders
            if partition_by_folder[folder] in affected_partitions
        ]:
            new_df = self._scan(name, new_folders)
            if not column and new_df.isEmpty():
                return
            retained_df = filter_existing(self._scan(name, affected_folders), new_df)
            folders = [
                folder
                for folder in folders
                if partition_by_folder[folder] not in affected_partitions
            ]
            folders += self._write(name, retained_df, column)
        self._record({name: {**table, "folders": [*folders, *new_folders]}})

    def compact(self, name: str) -> str:
        """Rewrite a table into a single Parquet folder if needed, and return that folder's path."""
        column = self.partition_column(name)

        def get_write_paths() -> set[str]:
            return {
                _get_write_path(folder) if column else folder
                for folder in self._tables[name]["folders"]
            }

        if len(get_write_paths()) != 1:
            self.replace(name, self._scan(name, self._tables[name]["folders"]), column)
        return f"{self.root}/{min(get_write_paths(), default=_new_write_path(name))}"

    @contextmanager
    def transaction(self, delivery: Delivery | None = None) -> Iterator[None]:
        """Commit all writes in the block atomically, and record the delivery as applied."""
        previous_manifest = copy.deepcopy(self._manifest)
        self._in_transaction = True
        try:
            yield
            if delivery:
                feeds = self._manifest["feeds"]
                feeds[delivery.feed] = _add_to_ranges(
                    feeds.get(delivery.feed, []), delivery.number
                )
            self._commit()
        except BaseException:
            self._manifest = previous_manifest
            raise
        finally:
            self._in_transaction = False

    def draft(self, inputs: Mapping[str, object], resume: bool = False) -> "Store":
        """Open a draft store whose tables are hidden from readers until `publish`.

        Its progress is durable: with ``resume``, it retains the tables completed by an unpublished
        draft with the same ``inputs``. The inputs are recorded as its `notes`.
        """
        draft = self._beside(f"draft-{self.version + 1}")
        if not resume or draft.notes != inputs:
            draft._manifest.update(tables={}, notes=dict(inputs))
            draft._commit()
        return draft

    def publish(self, draft: "Store") -> None:
        """Atomically commit a draft's tables and notes to this store."""
        self._record(draft._tables, draft.notes)

    def lend(self, name: str, consumer: str) -> str:
        """`compact` a table and pin its folder for an external consumer, such as a catalog table.

        The folder counts as in use until another is pinned for the same consumer.
        """
        location = self.compact(name)
        self._beside("loans").note(**{consumer: location.removeprefix(f"{self.root}/")})
        return location

    def unused_folders(self) -> list[str]:
        """List folders not referenced by any table, external consumer or resumable draft.

        They can be deleted between jobs.
        """
        tables = (
            *self._tables.values(),
            *self._beside(f"draft-{self.version + 1}")._tables.values(),
        )
        referenced_paths = {
            _get_write_path(folder) for table in tables for folder in table["folders"]
        }
        referenced_paths.update(
            map(_get_write_path, self._beside("loans").notes.values())
        )
        return [
            f"{self.root}/{name}/{folder}"
            for name in self._tables
            for folder in Folder(self.spark, f"{self.root}/{name}").names()
            if f"{name}/{folder}" not in referenced_paths
        ]

    def _beside(self, log_name: str) -> "Store":
        return type(self)(self.spark, self.root, f"{LOG_DIR}/{log_name}")

    def _scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        if not folders:
            return create_inline_table(self.spark, [], schema)
        locations = [f"{self.root}/{folder}" for folder in folders]
        reader = self.spark.read.schema(schema)
        if not self.partition_column(name):
            return reader.parquet(*locations)
        return reader.option("basePath", f"{self.root}/{name}").parquet(*locations)[
            schema.names
        ]

    def _write(self, name: str, df: DataFrame, partition_by: str | None) -> list[str]:
        folder = _new_write_path(name)
        writer = df.write.options(**COMPACT_PARQUET)
        with sql_default(df.sparkSession, MAX_CONCURRENT_WRITERS_KEY):
            writer.parquet(f"{self.root}/{folder}", partitionBy=partition_by)
        if not partition_by:
            return [folder]
        entries = Folder(self.spark, f"{self.root}/{folder}").names()
        return [
            f"{folder}/{entry}"
            for entry in entries
            if entry.startswith(f"{partition_by}=")
        ]

    def _record(self, tables: dict, notes: Mapping[str, object] | None = None) -> None:
        with self._lock:
            self._tables.update(tables)
            self._manifest["notes"].update(notes or {})
            if not self._in_transaction:
                self._commit()

    def _commit(self) -> None:
        if not self._log.add_text(str(self.version + 1), json.dumps(self._manifest)):
            raise WriteConflictError(f"{self.root} has changed since it was opened")
        self.version += 1


def _make_table_entry(
    schema: StructType, folders: list[str], partition_by: str | None = None
) -> dict:
    schema_json = schema.toNullable().jsonValue()
    return {"schema": schema_json, "folders": folders, "partition_by": partition_by}


def _new_write_path(name: str) -> str:
    """Return a unique partition-style path, so Spark can read several writes in one scan."""
    return f"{name}/write=w{uuid.uuid4().hex}"


def _get_write_path(folder: str) -> str:
    return "/".join(folder.split("/")[:2])


def _add_to_ranges(ranges: list[list[int]], number: int) -> list[list[int]]:
    """Add a number and merge adjacent ranges, so a stream's batch numbers form a single range."""
    merged = []
    for first, last in sorted([*ranges, [number, number]]):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return merged
