"""Reports on the published catalog: control totals for the marts and a data dictionary."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from truecurve.ingest.files import load_files
from truecurve.models import marts
from truecurve.models.descriptions import RELATIONS
from truecurve.models.incremental import refresh_models
from truecurve.models.publishing import published_name
from truecurve.operators.frames import explode_records, union_all
from truecurve.plans.build import rebuild_models
from truecurve.quality.column_tests import COLUMN_TESTS
from truecurve.session import new_scratch_path, get_checkpoint_dir
from truecurve.sources.inputs import read_input
from truecurve.sources.warehouse import DEFAULT_SCHEMA, Warehouse

# Per mart: the expression for a row's market count, and the Brier score column.
_CONTROL_TOTAL_EXPRS = {
    marts.DETAILS: ("1", "brier_score"),
    marts.CALIBRATION: ("total_markets", "avg_brier_score"),
    marts.BUCKETS: ("num_markets", "avg_brier_score"),
}


def published_totals(warehouse: Warehouse) -> DataFrame:
    """Snapshot control totals per mart and category, reading the marts by name in a new session."""
    reader_session = warehouse.spark.newSession()
    path = new_scratch_path(warehouse.spark, "published")
    totals_df = union_all(
        reader_session.table(published_name(warehouse, name))
        .groupBy(lit(name).alias("model"), "category")
        .agg(
            count("*").alias("row_count"),
            F.sum(expr(market_count_expr)).alias("markets"),
            F.sum(score_col).alias("brier_sum"),
        )
        for name, (market_count_expr, score_col) in _CONTROL_TOTAL_EXPRS.items()
    )
    totals_df.write.parquet(path)
    return warehouse.spark.read.schema(totals_df.schema).parquet(path)


def _describe_relation(warehouse: Warehouse, relation: str) -> DataFrame:
    table_name = published_name(warehouse, relation)
    df = warehouse.spark.table(table_name)
    description = warehouse.spark.catalog.getTable(table_name).description
    tests = [test for test in COLUMN_TESTS if test.feed.staging_view == relation]
    records = (
        {
            "relation_name": relation,
            "layer": RELATIONS[relation].layer,
            "column_name": field.name,
            "column_no": position,
            "data_type": field.dataType.simpleString(),
            "relation_description": description,
            "column_description": field.metadata["comment"],
            "tests": ",".join(
                sorted(test.name for test in tests if test.column == field.name)
            ),
            "row_count": col("row_count"),
            "null_rows": col("row_count") - col(field.name),
        }
        for position, field in enumerate(df.schema, 1)
    )
    non_null_counts = (count(column).alias(column) for column in df.columns)
    return df.agg(count("*").alias("row_count"), *non_null_counts).select(
        explode_records(records)
    )


def describe_published(warehouse: Warehouse) -> DataFrame:
    """List every published column with its type, comments, declared tests and null count."""
    return union_all(_describe_relation(warehouse, relation) for relation in RELATIONS)


def publish_marts(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Publish the marts, refresh them from the pending files, and return control totals per phase.

    Relations of the same name in ``schema`` are replaced, and the backing warehouse remains in the
    shared checkpoint directory.
    """
    root = f"{get_checkpoint_dir(spark)}/warehouse-{uuid.uuid4().hex}"
    warehouse = Warehouse(spark, root, data_dir, schema)
    # The first refresh is a full build that also stores the latest records for the next refresh.
    refresh_models(warehouse)
    phase_totals = {"built": published_totals(warehouse)}
    load_files(warehouse, read_input(spark, data_dir, "landing_lines"))
    refresh_models(warehouse)
    phase_totals["refreshed"] = published_totals(warehouse)
    return union_all(
        df.select(lit(phase).alias("phase"), "*") for phase, df in phase_totals.items()
    )


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every source and model column with its description, tests and null count."""
    schema = f"dictionary_{uuid.uuid4().hex}"
    warehouse = replace(Warehouse.scratch(spark, data_dir), schema=schema)
    try:
        rebuild_models(warehouse)
        return describe_published(warehouse)
    finally:
        spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")
