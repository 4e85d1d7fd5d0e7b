"""Export the per-market mart as CSV files for a dashboard, partitioned by closing month."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    left,
    length,
    lit,
    zeroifnull,
)

from truecurve.models.marts import DETAILS_SCHEMA, read_details
from truecurve.session import new_scratch_path
from truecurve.sources.csv_files import (
    truncate_csv_partition,
    list_partition_values,
    read_partitioned_csv,
    overwrite_csv_partitions,
)

_MONTH_PATTERN = re.compile(r"\d{4}-\d\d|unknown", re.ASCII)


def _close_month() -> Column:
    return coalesce(left(col("close_date").cast("string"), lit(7)), lit("unknown"))


def _truncate_stale_months(
    details: DataFrame, export_dir: str, months: Sequence[str]
) -> None:
    """Truncate exported ``months`` that have no rows in ``details``, leaving only a header."""
    current_months = {
        row[0] for row in details.select(_close_month()).distinct().collect()
    }
    for month in list_partition_values(details.sparkSession, export_dir, "month"):
        if (
            _MONTH_PATTERN.fullmatch(month)
            and month in months
            and month not in current_months
        ):
            truncate_csv_partition(details, export_dir, "month", month)


def export_details(
    details: DataFrame, export_dir: str, months: Sequence[str] = ()
) -> None:
    """Overwrite only the partitions present in ``details``, such as ``month=2025-03``.

    Markets without a closing time go to ``month=unknown``. If ``months`` is given, exactly those
    partitions are overwritten, including any that no longer have markets.
    """
    selected_df = details.filter(_close_month().isin(*months)) if months else details
    overwrite_csv_partitions(
        selected_df.withColumn("month", _close_month()), export_dir, "month"
    )
    if months:
        _truncate_stale_months(selected_df, export_dir, months)


def export_whole_mart(details: DataFrame, export_dir: str) -> None:
    """Overwrite every month partition so that the export contains exactly ``details``."""
    export_details(details, export_dir)
    _truncate_stale_months(
        details,
        export_dir,
        list_partition_values(details.sparkSession, export_dir, "month"),
    )


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the exported CSV files using the mart's schema."""
    return read_partitioned_csv(spark, export_dir, DETAILS_SCHEMA)


def export_manifest(exported_df: DataFrame) -> DataFrame:
    """Compute control totals per closing month so consumers can verify the export's integrity."""
    return exported_df.groupBy("close_year", "close_month").agg(
        count("*").alias("markets"),
        count_if(col("actual_outcome") == 1).alias("yes_markets"),
        F.sum("volume").alias("total_volume"),
        count_if(isnull("title")).alias("null_titles"),
        zeroifnull(F.sum(length("title"))).alias("title_chars"),
    )


def export_details_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the per-market mart and return a manifest computed from the written files."""
    export_dir = new_scratch_path(spark, "export")
    export_details(read_details(spark, data_dir), export_dir)
    return export_manifest(read_export(spark, export_dir))
