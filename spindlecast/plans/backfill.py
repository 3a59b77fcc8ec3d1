"""Backfill failed extraction requests without reloading the full history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spindlecast.functions.times import Period
from spindlecast.operators.extraction import (
    REQUEST_KEY,
    cell_claims,
    ledger_rejects,
    parse_replies,
    plan_requests,
    recovered_replies,
    storable_items,
    unclaimed_items,
)
from spindlecast.operators.wide import find_changed_cells, merge_signals, pivot_signals
from spindlecast.plans.extract import CLAIMS, REJECTS, WIDE
from spindlecast.runtime import (
    run_in_parallel,
    materialize_as_parquet,
    temporary_folder,
)
from spindlecast.sources.catalogues import Tag
from spindlecast.sources.store import TableStore
from spindlecast.sources.telemetry import ReplySource


def backfill_signals(
    machines_df: DataFrame,
    tags: Sequence[Tag],
    source: ReplySource,
    period: Period,
    store: TableStore,
) -> DataFrame:
    """Retry the failed requests in the rejects table, upsert into the wide table, and return the changed cells.

    The result is the same as if the original extraction had received these responses. Only monthly partitions with a
    recovered reading are rewritten. The same commit removes recovered requests from the rejects table and adds their
    invalid items to it, so a rerun creates no duplicates.
    """
    snapshot = store.snapshot()
    failed_df = (
        snapshot.read(REJECTS)
        .filter("item_no IS NULL")
        .select(*REQUEST_KEY, "attempts")
    )
    requests_df = plan_requests(machines_df, tags, period).join(failed_df, REQUEST_KEY)
    with temporary_folder(store.spark, "backfill") as temp_dir, store.update() as txn:
        responses_df = recovered_replies(
            requests_df.select(*REQUEST_KEY, "attempts"), source(requests_df)
        )
        parsed_df = materialize_as_parquet(
            parse_replies(responses_df), f"{temp_dir}/ledger"
        )
        partitions = WIDE.partitions_of(storable_items(parsed_df, period))
        items_df = unclaimed_items(
            storable_items(parsed_df, period), snapshot.read(CLAIMS, partitions), tags
        )
        updates_df = pivot_signals(
            items_df, machines_df, tags, "item_no", precedence=tuple
        )
        merged_df = merge_signals(snapshot.read(WIDE, partitions), updates_df).drop(
            "change_kind"
        )
        remaining_rejects_df = snapshot.read(REJECTS).join(
            parsed_df.select(REQUEST_KEY).distinct(), REQUEST_KEY, "anti"
        )
        run_in_parallel(
            store.spark,
            lambda: txn.replace_partitions(WIDE, merged_df),
            lambda: txn.append(CLAIMS, cell_claims(items_df, tags)),
            lambda: txn.replace(
                REJECTS,
                remaining_rejects_df.unionByName(ledger_rejects(parsed_df, "attempts")),
            ),
        )
    return find_changed_cells(
        snapshot.read(WIDE, partitions), txn.read(WIDE, partitions), tags
    )
