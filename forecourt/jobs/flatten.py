"""Incrementally update the offer, header and state tables from the raw snapshots.

Snapshot ids increase monotonically, so a single high-water mark tracks each table's progress.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators import documents, history, quality
from forecourt.schemas import DEFAULT_SOURCE
from forecourt.session import materialize, run_concurrently, sortable_splits
from forecourt.sources.tables import BatchedTable
from forecourt.sources.warehouse import Warehouse

FlattenFn = Callable[[DataFrame], DataFrame]

# Sentinel used in place of a snapshot id when no snapshot has been processed.
_NO_SNAPSHOT_ID = "none"


def get_high_water_mark(table: BatchedTable) -> int | None:
    """Return the highest snapshot id that a table has processed, or None."""
    marks = table.marks("after-*").values()
    return max((int(mark) for mark in marks if mark != _NO_SNAPSHOT_ID), default=None)


def _max_snapshot_id(raw_df: DataFrame) -> str:
    max_id = raw_df.agg(F.max("snapshot_id")).first()[0]
    return _NO_SNAPSHOT_ID if max_id is None else str(max_id)


def _get_unprocessed_snapshots(raw_df: DataFrame, *tables: BatchedTable) -> DataFrame:
    """Return the snapshots that at least one of the tables has not processed."""
    high_water_marks = [get_high_water_mark(table) for table in tables]
    return (
        raw_df
        if None in high_water_marks
        else raw_df.filter(F.col("snapshot_id") > min(high_water_marks))
    )


def _append_incremental(
    table: BatchedTable,
    raw_df: DataFrame,
    flatten_fn: FlattenFn,
    max_id: str | None = None,
) -> bool:
    """Flatten and append the snapshots above the high-water mark; return whether there were any.

    The batch is named after the previous high-water mark, and its commit marker holds the new one.
    If a run fails before committing, the next run therefore overwrites its batch, even if more
    snapshots have arrived since. `max_id` is computed from `raw_df` unless provided.
    """
    high_water_mark = get_high_water_mark(table)
    pending_df = _get_unprocessed_snapshots(raw_df, table)
    max_id = max_id or _max_snapshot_id(pending_df)
    has_new_snapshots = max_id != _NO_SNAPSHOT_ID and (
        high_water_mark is None or high_water_mark < int(max_id)
    )
    if has_new_snapshots:
        table.put(
            flatten_fn(pending_df),
            f"after-{_NO_SNAPSHOT_ID if high_water_mark is None else high_water_mark}",
            mark=max_id,
        )
    return has_new_snapshots


def append_new_offers(
    warehouse: Warehouse,
    raw_df: DataFrame,
    source: str = DEFAULT_SOURCE,
    max_id: str | None = None,
) -> bool:
    """Append offers from unprocessed snapshots; return False if there are no such snapshots."""
    flatten_fn = partial(documents.explode_offers, source=source)
    return _append_incremental(warehouse.offers, raw_df, flatten_fn, max_id)


def append_new_headers(
    warehouse: Warehouse, raw_df: DataFrame, max_id: str | None = None
) -> bool:
    """Append headers from unprocessed snapshots; return False if there are no such snapshots."""
    return _append_incremental(
        warehouse.headers, raw_df, documents.listing_stats, max_id
    )


def extend_tables(warehouse: Warehouse, source: str = DEFAULT_SOURCE) -> None:
    """Incrementally update the offer and header tables from the warehouse's raw table.

    The ids of snapshots that fail to parse are logged under `logs/unparsed`.
    """
    raw_df = _get_unprocessed_snapshots(
        warehouse.raw.read(), warehouse.offers, warehouse.headers, warehouse.unparsed
    )
    max_id = _max_snapshot_id(raw_df)
    if max_id == _NO_SNAPSHOT_ID:
        return

    def append_headers_and_unparsed() -> None:
        pending_df = _get_unprocessed_snapshots(
            raw_df, warehouse.headers, warehouse.unparsed
        )
        summaries_df = materialize(documents.summarize_documents(pending_df))
        append_new_headers(warehouse, summaries_df, max_id)
        _append_incremental(
            warehouse.unparsed, summaries_df, documents.unparsed, max_id
        )

    run_concurrently(
        warehouse.spark,
        lambda: append_new_offers(warehouse, raw_df, source, max_id),
        append_headers_and_unparsed,
    )


def rebuild_tables(warehouse: Warehouse, source: str = DEFAULT_SOURCE) -> None:
    """Fully rebuild the tables written by `extend_tables` from the current raw table."""
    raw_df = warehouse.raw.read()
    rebuild_offers(warehouse, raw_df, source)
    rebuild_headers(warehouse, raw_df)
    warehouse.unparsed.replace(
        documents.unparsed(raw_df),
        f"after-{_NO_SNAPSHOT_ID}",
        mark=_max_snapshot_id(raw_df),
    )


def rebuild_offers(
    warehouse: Warehouse, raw_df: DataFrame, source: str = DEFAULT_SOURCE
) -> None:
    """Overwrite the entire offer table with the offers in `raw_df`."""
    offers = documents.explode_offers(raw_df, source)
    warehouse.offers.replace(
        offers, f"after-{_NO_SNAPSHOT_ID}", mark=_max_snapshot_id(raw_df)
    )


def rebuild_headers(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Overwrite the entire header table with the headers in `raw_df`."""
    warehouse.headers.replace(
        documents.listing_stats(raw_df),
        f"after-{_NO_SNAPSHOT_ID}",
        mark=_max_snapshot_id(raw_df),
    )


def bootstrap_table(table: BatchedTable, history_df: DataFrame) -> None:
    """Seed a table with already flattened historical rows; subsequent calls are no-ops."""
    if not table.marks("history"):
        table.put(history_df, "history")


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute daily totals of the current offer table for post-load reconciliation."""
    # The per-day distinct offer count buffers nearly every row that a task reads.
    with sortable_splits(warehouse.spark):
        return materialize(quality.daily_totals(warehouse.offers.read()))


def upsert_offer_state(
    warehouse: Warehouse, offers: DataFrame, batch_name: str
) -> None:
    """Upsert a named batch into the offer state table (one row per offer), unless already merged."""
    state_table = warehouse.offer_state
    merged_batches = state_table.note().get("batches", [])
    if batch_name not in merged_batches:
        state_table.commit(
            history.merge_offer_state(state_table.read(), offers),
            batches=[*merged_batches, batch_name],
        )


def update_offer_state(warehouse: Warehouse) -> None:
    """Upsert each committed batch of the offer table into the offer state table exactly once.

    If the offer table was rebuilt since the last merge, the state is rebuilt as well.
    """
    state_table = warehouse.offer_state
    offer_table = warehouse.offers
    committed_batches = {
        f"{batch}:{mark}": batch for batch, mark in offer_table.marks("*").items()
    }
    merged_batches = set(state_table.note().get("batches", []))
    if merged_batches == committed_batches.keys():
        return
    state_df = state_table.read()
    if not merged_batches <= committed_batches.keys():
        state_df, merged_batches = state_df.limit(0), set()
    is_pending = F.col("batch").isin(
        [committed_batches[key] for key in committed_batches.keys() - merged_batches]
    )
    updated_df = history.merge_offer_state(
        state_df, offer_table.read().filter(is_pending)
    )
    state_table.commit(updated_df, batches=sorted(committed_batches))
