"""The scheduled daily run: ingest new data, then update the models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from truecurve.ingest.files import load_files
from truecurve.models import marts
from truecurve.plans.build import update_models
from truecurve.plans.ingest import extract_pages, ingest_pages
from truecurve.schemas import SNAPSHOT_CLOCK
from truecurve.session import run_concurrently
from truecurve.sources.inputs import read_input
from truecurve.sources.warehouse import Warehouse


def run_day(
    warehouse: Warehouse,
    pages: DataFrame,
    landing_lines: DataFrame,
    clock: datetime,
    incremental: bool = False,
) -> None:
    """Load the pending files, ingest the saved pages and update all models.

    A failing step raises, so the models never run on a partial ingest. Rerunning with the same
    ``clock`` resumes the run without loading duplicates. ``incremental`` produces the same marts
    from only the new loads, and is recommended once the history is large.
    """
    run_concurrently(
        warehouse.spark,
        lambda: load_files(warehouse, landing_lines),
        lambda: extract_pages(warehouse, pages, clock),
    )
    ingest_pages(warehouse, pages, clock)
    update_models(warehouse, incremental)


def daily_run(
    spark: SparkSession, data_dir: str, clock: datetime = SNAPSHOT_CLOCK
) -> DataFrame:
    """Run the daily job against ``data_dir`` and return the stored calibration curve."""
    warehouse = Warehouse.scratch(spark, data_dir)
    pages = read_input(spark, data_dir, "api_pages")
    run_day(warehouse, pages, read_input(spark, data_dir, "landing_lines"), clock)
    return marts.read_mart(warehouse, marts.BUCKETS)
