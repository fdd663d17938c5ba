"""Change data capture by diffing two full snapshots, since no source tracks its own changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcask.layers.staged import Staged
from starcask.operators.joins import join_groups
from starcask.operators.rows import diff_row_counts, union_all
from starcask.session import run_concurrently
from starcask.sources.schemas import SOURCE_SCHEMAS
from starcask.sources.store import Store

_MAX_COPIES_PER_CHUNK = 10_000


def capture_changes(
    spark: SparkSession, previous_dir: str, current_dir: str, changes_dir: str
) -> Store:
    """Diff two staging snapshots and atomically replace the stored changes of all sources.

    A source's changes are its distinct rows whose ``copies_before`` and ``copies_after`` differ, so
    an update appears as a delete and an insert. All columns are compared exactly, using null-safe
    equality.
    """
    previous = Staged.open(spark, previous_dir)
    current = Staged.open(spark, current_dir)
    diffs = {
        name: diff_row_counts(previous[name], current[name]) for name in SOURCE_SCHEMAS
    }
    change_store = Store(spark, changes_dir)
    with change_store.transaction():
        run_concurrently(
            spark, [partial(change_store.replace, *table) for table in diffs.items()]
        )
    return change_store


def apply_changes(previous: DataFrame, changes: DataFrame) -> DataFrame:
    """Rebuild a source's current snapshot from its previous snapshot and stored changes."""
    unchanged = join_groups(previous, changes, previous.columns, "left_anti")
    # Replicate rows in chunks to avoid building one huge array for a heavily duplicated row.
    chunks = F.expr(f"explode(sequence(copies_after, 1, -{_MAX_COPIES_PER_CHUNK}))")
    copies = F.expr(f"explode(sequence(1, least(wanted, {_MAX_COPIES_PER_CHUNK})))")
    inserts = (
        changes.filter("copies_after > 0")
        .withColumn("wanted", chunks)
        .withColumn("copy", copies)
    )
    return unchanged.unionByName(inserts.select(*previous.columns))


def build_change_log(change_store: Store) -> DataFrame:
    """Union the stored changes of all sources, using each one's first column as ``source_id``."""
    return union_all(
        change_store.read(name).selectExpr(
            f"'{name}' AS table_name",
            f"string({schema.names[0]}) AS source_id",
            "copies_before",
            "copies_after",
        )
        for name, schema in SOURCE_SCHEMAS.items()
    )
