"""Publish sources and models, with their descriptions, as persistent views in the Spark catalog.

Each view is plain SQL over the files of one completed build or refresh, so consumers need only the
catalog. Views are repointed only after all marts are written, and no files are deleted, so they
keep serving the previous data if a run fails.
"""

from functools import partial

from truecurve.functions.documents import allow_duplicate_keys
from truecurve.models import marts
from truecurve.models.descriptions import RELATIONS
from truecurve.models.staging import staging_sql
from truecurve.schemas import FEEDS
from truecurve.session import run_concurrently
from truecurve.sources.warehouse import Warehouse


def _quoted_schema(warehouse: Warehouse) -> str:
    return "`" + warehouse.schema.replace("`", "``") + "`"


def published_name(warehouse: Warehouse, relation: str) -> str:
    """Return the schema-qualified catalog name of a source or model."""
    return f"{_quoted_schema(warehouse)}.{relation}"


def _comment_clause(comment: str) -> str:
    return "COMMENT '" + comment.replace("'", "\\'") + "'"


def _view_definitions(warehouse: Warehouse, sources: bool) -> dict[str, str]:
    queries = {}
    for feed in FEEDS if sources else ():
        queries[feed.raw_table] = warehouse.raw_sql(feed)
        queries[feed.staging_view] = staging_sql(f"({queries[feed.raw_table]})", feed)
    queries[marts.DETAILS] = marts.details_table(warehouse).sql()
    return queries | {
        name: warehouse.table(name).sql() for name in marts.SUMMARY_SCHEMAS
    }


def publish_views(warehouse: Warehouse, sources: bool = True) -> None:
    """Create or replace views over the warehouse's current data, if it has a catalog schema.

    If ``sources`` is false, the raw table and staging views are left unchanged.
    """
    if warehouse.schema is None:
        return
    spark = warehouse.spark

    def create_view(name: str, query: str) -> None:
        relation = RELATIONS[name]
        columns = ", ".join(
            f"{c} {_comment_clause(comment)}" for c, comment in relation.columns.items()
        )
        spark.sql(f"""
            CREATE OR REPLACE VIEW {published_name(warehouse, name)} ({columns})
            {_comment_clause(relation.description)}
            AS SELECT {", ".join(relation.columns)} FROM ({query})""")

    # A view captures the SQL configuration in effect when it is created.
    allow_duplicate_keys(spark)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quoted_schema(warehouse)}")
    views = _view_definitions(warehouse, sources)
    run_concurrently(spark, *(partial(create_view, *view) for view in views.items()))
