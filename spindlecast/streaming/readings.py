"""Incrementally update latest values, daily OEE and rolling statistics from the readings stream."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.functions.times import Period, start_of
from spindlecast.operators.joins import fits_broadcast, replace_groups
from spindlecast.operators.oee import find_changed_days, update_daily_oee
from spindlecast.operators.readings import (
    CELL_KEY,
    to_cell_versions,
    summarise_cell_versions,
    build_cell_versions,
    validate_readings,
    find_superseding_versions,
    find_unknown_machines,
    find_new_versions,
    select_latest_versions,
)
from spindlecast.operators.series import compute_latest_rolling_stats
from spindlecast.runtime import (
    run_in_parallel,
    materialize_as_parquet,
    temporary_folder,
)
from spindlecast.sources.store import Draft, Snapshot, Table, TableStore

_WEEK = start_of("week", "event_time")
ACCEPTED = Table("accepted_readings", partition_by=_WEEK)
QUARANTINE = Table("quarantined_readings")
LATEST = Table("latest_readings", partition_by=_WEEK)
WINNING_READINGS = Table("winning_readings", partition_by=_WEEK)
DAILY = Table("daily_oee", partition_by=start_of("week", "day"))
ROLLING = Table("rolling_oee")


def read_latest_values(snapshot: Snapshot) -> DataFrame:
    """Return the latest version and `n_versions` of each cell processed by `ReadingFeed.update_latest`.

    Each batch writes one row per cell, so only weeks written by multiple batches need deduplication.
    """
    weeks = snapshot.partitions(LATEST)
    revised_weeks = [week for week in weeks if len(snapshot.paths(LATEST, [week])) > 1]
    deduped_df = select_latest_versions(
        snapshot.read(LATEST, revised_weeks), F.expr("max(n_versions) AS n_versions")
    )
    return deduped_df.union(
        snapshot.read(LATEST, sorted(set(weeks) - set(revised_weeks))).select(
            deduped_df.columns
        )
    )


def _prefilter_stored_rows(
    stored_df: DataFrame, incoming_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Prefilter stored rows to the incoming cells if the batch is broadcastable, to shuffle less. May keep extras."""
    if not fits_broadcast(batch_df):
        return stored_df
    key_hash = F.xxhash64(*CELL_KEY).alias("cell")
    return (
        stored_df.select("*", key_hash)
        .join(F.broadcast(incoming_df.select(key_hash)), "cell", "semi")
        .drop("cell")
    )


@dataclass(frozen=True)
class ReadingFeed:
    """Micro-batch handlers for the readings stream, using a fixed machine catalogue, tag catalogue and period."""

    machines: DataFrame
    tags: DataFrame
    period: Period

    def update_latest(self, draft: Draft, batch_df: DataFrame) -> None:
        """Record the latest version and version count of each cell with new versions, and quarantine invalid readings.

        Writes are append-only: a batch adds its new versions and one row per affected cell, and `read_latest_values`
        selects each cell's latest row. A redelivered reading is therefore a no-op.
        """
        spark = batch_df.sparkSession
        batch_no = F.lit(draft.version).alias("batch_no")
        with temporary_folder(spark, "screening") as folder:
            unknown_df = materialize_as_parquet(
                find_unknown_machines(batch_df, self.machines),
                f"{folder}/unknown_machines",
            )
            validated_df = validate_readings(
                batch_df, unknown_df, self.tags, self.period
            )
            rejected_df = validated_df.filter("reject_reason IS NOT NULL").select(
                *batch_df.columns, "reject_reason"
            )
            incoming_df = to_cell_versions(validated_df.filter("reject_reason IS NULL"))
            stored_df = (
                draft.read(ACCEPTED, ACCEPTED.partitions_of(incoming_df))
                if draft.has(ACCEPTED)
                else incoming_df.limit(0)
            )
            new_versions_df = find_new_versions(
                incoming_df, _prefilter_stored_rows(stored_df, incoming_df, batch_df)
            )
            weeks, _ = run_in_parallel(
                spark,
                lambda: draft.append(
                    ACCEPTED, new_versions_df.select("*", batch_no), rebalance=False
                ),
                lambda: draft.append(QUARANTINE, rejected_df),
            )
        cells_df = summarise_cell_versions(
            draft.read(ACCEPTED, weeks).filter(f"batch_no = {draft.version}")
        )
        draft.append(LATEST, cells_df.select("*", batch_no), rebalance=False)

    def update_daily(self, draft: Draft, batch_df: DataFrame) -> list[str]:
        """Append superseding readings, apply their deltas to daily OEE, and return the changed weeks.

        A few late readings affect every recent week, so `WINNING_READINGS` is an append-only log that is never
        rewritten. A cell's latest entry in the log is its current version.
        """
        incoming_df = build_cell_versions(batch_df, self.tags, self.period)
        is_first_batch = not draft.has(WINNING_READINGS)
        stored_df = None
        if not is_first_batch:
            stored_df = _prefilter_stored_rows(
                draft.read(
                    WINNING_READINGS, WINNING_READINGS.partitions_of(incoming_df)
                ),
                incoming_df,
                batch_df,
            )
        batch_no = F.lit(draft.version).alias("batch_no")
        superseding_df = find_superseding_versions(
            incoming_df, self.machines, stored_df
        ).select("*", batch_no)
        weeks = draft.append(WINNING_READINGS, superseding_df, rebalance=False)
        appended_df = draft.read(WINNING_READINGS, weeks).filter(
            f"batch_no = {draft.version}"
        )
        previous_daily_df = None if is_first_batch else draft.read(DAILY, weeks)
        return draft.replace_partitions(
            DAILY, update_daily_oee(appended_df, previous_daily_df)
        )

    def update_rolling(self, draft: Draft, batch_df: DataFrame) -> None:
        """Update daily OEE, then recompute the latest rolling statistics for plants in the changed weeks."""
        weeks = self.update_daily(draft, batch_df)
        plants_df = draft.read(DAILY, weeks).select("plant_id").distinct()
        stats_df = compute_latest_rolling_stats(
            draft.read(DAILY).join(plants_df, "plant_id", "semi")
        )
        if draft.has(ROLLING):
            stats_df = replace_groups(
                draft.read(ROLLING),
                stats_df,
                "plant_id",
                ["last_day"],
                touched=plants_df,
            )
        draft.replace(ROLLING, stats_df)

    def apply_increment(self, readings_df: DataFrame, store: TableStore) -> DataFrame:
        """Apply a non-streaming batch of readings and return the inserted or updated daily OEE rows.

        This operation is idempotent. The store's `applied_through` note holds the high-water mark of `received_at`.
        """
        previous = store.snapshot()
        with store.update() as draft:
            weeks, (max_received_at,) = run_in_parallel(
                store.spark,
                lambda: self.update_daily(draft, readings_df),
                readings_df.selectExpr("coalesce(string(max(received_at)), '')").first,
            )
            draft.notes["applied_through"] = max(
                max_received_at, draft.notes.get("applied_through", "")
            )
        daily_df = draft.read(DAILY, weeks)
        return find_changed_days(
            previous.read(DAILY, weeks) if previous.has(DAILY) else daily_df.limit(0),
            daily_df,
        )
