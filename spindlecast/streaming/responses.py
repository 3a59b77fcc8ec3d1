"""Incrementally update daily hours per machine and signal as server replies arrive.

Tables are partitioned by the batch that wrote each row. A machine's replies arrive close together in time, so a batch
adds its own partition and rewrites only the few recent partitions that contain the same machines.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.functions.times import Period
from spindlecast.operators.extraction import (
    daily_item_hours,
    first_replies,
    ledger_rejects,
    parse_replies,
    storable_items,
    with_outcome,
)
from spindlecast.operators.joins import lookup_join, replace_groups
from spindlecast.runtime import run_in_parallel, materialize_as_parquet
from spindlecast.sources.store import Draft, Table

ANSWERS = Table("answers", partition_by="batch_no")
DAILY_HOURS = Table("daily_hours", partition_by="batch_no")
REJECTS = Table("rejects", partition_by="batch_no")


@dataclass(frozen=True)
class ResponseFeed:
    """Micro-batch handler for one nightly reply log, using a fixed machine catalogue, tag catalogue and period."""

    machines: DataFrame
    tags: DataFrame
    period: Period

    def update_daily_hours(self, draft: Draft, batch_df: DataFrame) -> None:
        """Recompute daily hours and rejects for every machine with a reply in the batch.

        Each machine is fully recomputed from its stored replies: a late-arriving earlier attempt retracts another
        reply's items, which can restore items from a different tag that they had overwritten.
        """
        batch_no = F.lit(draft.version).alias("batch_no")
        appended_df = draft.read(
            ANSWERS,
            draft.append(ANSWERS, first_replies(batch_df).select("*", batch_no)),
        )
        affected_machines_df = (
            appended_df.select("machine_id")
            .distinct()
            .join(self.machines, "machine_id", "semi")
        )

        def filter_to_affected_machines(df: DataFrame) -> DataFrame:
            return lookup_join(
                df, affected_machines_df, ["machine_id"], ["tag_id"], "semi"
            )

        partitions = ANSWERS.partitions_of(
            filter_to_affected_machines(draft.read(ANSWERS))
        )
        replies_df = first_replies(
            filter_to_affected_machines(draft.read(ANSWERS, partitions))
        )
        tagged_df = lookup_join(
            replies_df, self.tags, ["tag_id"], spread=["machine_id"]
        )
        parsed_df = materialize_as_parquet(parse_replies(with_outcome(tagged_df)))

        def replace_machine_rows(table: Table, df: DataFrame) -> None:
            df = df.select("*", batch_no)
            if draft.has(table):
                df = replace_groups(
                    draft.read(table, partitions),
                    df,
                    "machine_id",
                    df.columns,
                    affected_machines_df,
                )
            draft.drop_partitions(table, partitions)
            draft.append(table, df)

        run_in_parallel(
            batch_df.sparkSession,
            lambda: replace_machine_rows(
                DAILY_HOURS, daily_item_hours(storable_items(parsed_df, self.period))
            ),
            lambda: replace_machine_rows(REJECTS, ledger_rejects(parsed_df)),
        )
