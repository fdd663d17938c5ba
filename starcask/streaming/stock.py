"""Streaming queries for stock readings. ``every`` is the trigger interval for `start_feed`."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starcask.layers.staged import Staged
from starcask.layers.stock import get_latest_readings, validate_stock, timed_readings
from starcask.operators.temporal import as_of_join
from starcask.sources.store import REJECTED_SUFFIX, Store
from starcask.streaming.runtime import start_feed

READINGS = "stock_readings"
CURRENT_STOCK = "current_stock"


def ingest_stock(
    stock: DataFrame, masters: Staged, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append valid readings with the effective price's start date, and quarantine invalid ones."""
    price_ranges_df = masters.price_ranges.drop("price")

    def append_batch(batch_df: DataFrame) -> None:
        valid_df, rejected_df = validate_stock(batch_df)
        versioned_df = as_of_join(valid_df, price_ranges_df, ["product_id"], "date_sk")
        store.append(
            READINGS, versioned_df.withColumnRenamed("valid_from", "product_valid_from")
        )
        store.append(READINGS + REJECTED_SUFFIX, rejected_df)

    return start_feed(stock, store, READINGS, append_batch, every=every)


def track_current_stock(
    stock: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert each product's latest reading by event time, regardless of arrival order."""

    def upsert_batch(updates_df: DataFrame) -> None:
        store.upsert(CURRENT_STOCK, updates_df, ["product_id"])

    latest_df = get_latest_readings(timed_readings(stock))
    return start_feed(latest_df, store, CURRENT_STOCK, upsert_batch, "update", every)
