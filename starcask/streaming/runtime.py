"""Streaming file ingestion with exactly-once micro-batch writes to a store."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starcask.sources.schemas import SOURCE_SCHEMAS
from starcask.sources.store import Delivery, Store

# Late rows must never be dropped, so there is no watermark and state has to be stored on disk.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_source_stream(
    spark: SparkSession, source: str, input_dir: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream a source's Parquet files from a directory using its declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[source])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)


def start_feed(
    rows: DataFrame,
    store: Store,
    feed_name: str,
    process_batch: Callable[[DataFrame], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that writes each micro-batch with ``process_batch`` in a single transaction.

    The transaction records the batch ID, so batches replayed after a restart are idempotent. The
    checkpoint is kept in the store, alongside the tables it must stay consistent with. ``every`` is
    the trigger interval, e.g. '1 minute'; if omitted, the query processes available data and stops.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery = Delivery(feed_name, batch_id)
        if store.has_applied(delivery):
            # Streaming state only advances if the batch is evaluated, so run a no-op write.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction(delivery), held(batch_df):
            process_batch(batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _state_store_defaults(store.spark):
        return (
            rows.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{store.root}/_checkpoints/{feed_name}")
            .trigger(**trigger)
            .foreachBatch(write_batch)
            .start()
        )


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply unset `STATE_DEFAULTS` while a query starts and copies the config."""
    unset_keys = [key for key in STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
