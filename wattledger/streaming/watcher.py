"""Long-running service that updates the store and the lake from a directory tree of CSV files.

Spark's file source reads each path only once, but sites overwrite their files in place, so this service
polls instead. Each poll lists the tree, reads the changed files once and writes to both sinks. All state
is persisted in the store and the lake, so the service can be stopped safely at any point.
"""

from __future__ import annotations

import time
from threading import Event

from wattledger.ingestion import service
from wattledger.ingestion.lake import Lake
from wattledger.schemas import SITE_CONFIG
from wattledger.sources.store import Store

POLL_SECONDS = 300


def watch(
    raw_root: str,
    store: Store,
    lake: Lake,
    interval: float = POLL_SECONDS,
    stop_event: Event | None = None,
) -> None:
    """Poll immediately and then every ``interval`` seconds until ``stop_event`` is set."""
    stop_event = stop_event or Event()
    while True:
        start_time = time.monotonic()
        poll(raw_root, store, lake)
        if stop_event.wait(max(0.0, start_time + interval - time.monotonic())):
            return


def poll(raw_root: str, store: Store, lake: Lake) -> None:
    """Run one ingestion cycle and log it, even if there are no files. Unreadable files are retried on the next poll."""
    site_config = store.read(SITE_CONFIG)
    cycle_time = service.cycle_time(store)
    raw_zone = service.read_new_files(
        raw_root, store, cycle_time, also_seen=lake.seen_files()
    )
    service.ingest(raw_zone, store, site_config, always_log=cycle_time)
    # The log row has committed the cycle, so the lake never sees two versions of a file with the same timestamp.
    lake.refresh(raw_zone, site_config)
    lake.remember(raw_zone)
