"""Export the current forecast as spreadsheet-compatible CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from spindlecast.errors import SpindlecastError
from spindlecast.runtime import estimate_cpu_bound_partitions
from spindlecast.sources.files import Files, new_owned_folder_name

log = logging.getLogger(__name__)

_CSV_OPTIONS = {"header": True, "dateFormat": "yyyy-MM-dd"}
_CURRENT = "forecast_csv"
_ASIDE = "_exports"
_ORIGIN = "_origin"


def export_forecast(df: DataFrame, target: str) -> str:
    """Write 'date,oee' CSV files partitioned into `plant_id=<id>` folders, and return the export folder.

    The export folder is a fixed subfolder of `target`. Output is staged and swapped in once complete. The previous
    export is deleted if this process wrote it; otherwise it is left under `_exports` for a retention policy to remove.
    """
    fs = Files(df.sparkSession, target)
    name = new_owned_folder_name("export")
    folder = f"{target}/{_CURRENT}"
    if fs.exists(folder) and not fs.exists(f"{folder}/{_ORIGIN}"):
        raise SpindlecastError(f"{folder} exists and is not an export")
    # Range partitioning keeps a plant's files in date order while letting a large plant span several tasks.
    sort_cols = ["plant_id", "forecast_date", "row_id"]
    staging_path = f"{target}/{_ASIDE}/{name}"
    sorted_df = df.repartitionByRange(
        estimate_cpu_bound_partitions(df), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    export_df = sorted_df.selectExpr("plant_id", "forecast_date AS date", "oee")
    export_df.write.partitionBy("plant_id").options(**_CSV_OPTIONS).csv(staging_path)
    fs.create_text(staging_path, _ORIGIN, name)

    archive_path = (
        fs.exists(folder)
        and f"{target}/{_ASIDE}/{fs.read_text(f'{folder}/{_ORIGIN}').rpartition('/')[2]}"
    )
    if archive_path:
        fs.rename(folder, archive_path)
    fs.rename(staging_path, folder)
    if archive_path and not fs.remove_if_own(archive_path):
        log.info("the earlier export is now in %s", archive_path)
    return folder


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an exported forecast, taking `plant_id` from the partition folder names."""
    df = spark.read.options(**_CSV_OPTIONS, mode="FAILFAST").csv(
        folder, "date date, oee double, plant_id bigint"
    )
    return df.select("plant_id", "date", "oee")
