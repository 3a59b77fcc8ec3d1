"""Incrementally update the served forecast as forecast history arrives."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from spindlecast.operators.history import last_written, newest_complete, newest_runs
from spindlecast.sources.store import Draft, Table

ARRIVED_HISTORY = Table("arrived_history", partition_by="run_id")
SERVED_FORECAST = Table("served_forecast")


@dataclass(frozen=True)
class HistoryFeed:
    """Micro-batch handler for the forecast history stream, using a fixed run log."""

    runs: DataFrame

    def update_current(self, draft: Draft, batch_df: DataFrame) -> None:
        """Update each plant's served forecast to its latest complete forecast.

        Only the batch's runs are reread. Runs missing from the run log are deferred until a batch finds them logged.
        """
        logged_runs = set(ARRIVED_HISTORY.partitions_of(self.runs))
        pending_runs = {
            *draft.notes.get("unlogged_runs", []),
            *draft.append(ARRIVED_HISTORY, batch_df),
        }
        draft.notes["unlogged_runs"] = sorted(pending_runs - logged_runs)
        latest_df = newest_complete(
            draft.read(ARRIVED_HISTORY, sorted(pending_runs & logged_runs))
        )
        if draft.has(SERVED_FORECAST):
            # Within the same run, the reread row takes precedence over the currently served row.
            union_df = (
                draft.read(SERVED_FORECAST)
                .selectExpr("*", "0 AS row_id")
                .union(latest_df.selectExpr("*", "1"))
            )
            latest_df = newest_runs(last_written(union_df)).select(latest_df.columns)
        draft.replace(SERVED_FORECAST, latest_df)
