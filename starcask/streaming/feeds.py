"""Registry of streams, keyed by target table, that read from the subfolders of an inbox."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from starcask.errors import LoadError
from starcask.layers.staged import Staged
from starcask.sources.store import Store
from starcask.streaming import billing, stock
from starcask.streaming.runtime import read_source_stream


class Feed(NamedTuple):
    """A stream's start function, its sources and whether it needs master data from staging."""

    start: Callable[..., StreamingQuery]
    sources: tuple[str, ...]
    needs_masters: bool = False


FEEDS = {
    stock.READINGS: Feed(stock.ingest_stock, ("stock",), needs_masters=True),
    stock.CURRENT_STOCK: Feed(stock.track_current_stock, ("stock",)),
    billing.LEGACY_LINES: Feed(billing.merge_legacy_stream, ("billing_legacy",)),
    billing.CURRENT_LINES: Feed(
        billing.assemble_invoices, ("billing", "billing_detail")
    ),
    billing.DAILY_GROSS: Feed(
        billing.track_daily_gross, ("billing_detail",), needs_masters=True
    ),
    billing.ORPHAN_COUNTS: Feed(
        billing.monitor_orphans, ("billing",), needs_masters=True
    ),
}


def start_inbox_stream(
    name: str,
    inbox: str,
    store: Store,
    staging_dir: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start one of the `FEEDS` on the Parquet files that arrive in ``<inbox>/<source>``."""
    feed = FEEDS[name]
    kwargs = {"store": store, "every": every}
    if feed.needs_masters:
        if staging_dir is None:
            raise LoadError(f"{name} needs a staging folder for its master data")
        kwargs["masters"] = Staged.open(store.spark, staging_dir)
    streams = [
        read_source_stream(store.spark, source, f"{inbox}/{source}")
        for source in feed.sources
    ]
    return feed.start(*streams, **kwargs)
