"""Pagination completeness checks and document extraction for saved API pages."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    isnotnull,
    lit,
    nullif,
    posexplode_outer,
    substr,
    to_json,
    try_element_at,
    when,
    zeroifnull,
)

from truecurve.functions.conversions import to_timestamp_ntz
from truecurve.functions.documents import (
    DOCUMENT,
    escape_numbers_for_variant,
    unescape_numbers,
    with_document,
)
from truecurve.operators.chains import SHORT_CHAIN_LINKS, find_reachable_nodes
from truecurve.operators.joins import lookup
from truecurve.operators.versions import latest_per_key
from truecurve.schemas import EVENTS, FEED_NAMES, MARKETS
from truecurve.session import materialize, materialize_table
from truecurve.sources.folders import Commit
from truecurve.sources.inputs import read_input
from truecurve.sources.landing import write_ordered_documents
from truecurve.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_FIRST_PAGE = ""


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's raw response with ``is_bad``, ``elements`` and ``next_cursor`` columns.

    A page is bad unless it has HTTP status 200 and its body is a JSON object. Numbers in the
    elements may still be escaped.
    """
    escaped_body = when(
        col("http_status") == 200, expr(escape_numbers_for_variant("body"))
    )
    body = col(DOCUMENT)
    cursor = expr(unescape_numbers(f"string(try_element_at({DOCUMENT}, 'cursor'))"))
    page_columns = {
        "is_bad": body.isNull(),
        "elements": try_element_at(body, col("feed")).try_cast("array<variant>"),
        "next_cursor": nullif(cursor, lit("")),
    }
    parsed = with_document(
        pages.withColumn("body", escaped_body), "body", "map<string, variant>"
    )
    return parsed.withColumns(page_columns).drop(DOCUMENT, "body", "http_status")


def _string_field(field: str) -> Column:
    return expr(unescape_numbers(f"try_variant_get(element, '$.{field}', 'string')"))


def _close_time() -> Column:
    return expr(to_timestamp_ntz("try_variant_get(element, '$.close_time', 'string')"))


def extract_page_documents(
    pages: DataFrame, predicate: Column | bool = True
) -> DataFrame:
    """Extract the events and markets that match ``predicate``, skipping fetches with a bad page."""
    ticker = when(col("feed") == MARKETS.name, _string_field(MARKETS.key_field))
    is_document = col("feed").isin(FEED_NAMES) & isnotnull("index")
    # Keep one row per bad page in the same result, so that every body is parsed only once.
    extracted = materialize(
        parse_pages(pages)
        .select("*", posexplode_outer("elements").alias("index", "element"))
        .filter(col("is_bad") | (is_document & predicate))
        .select(
            "fetch_id",
            "is_bad",
            "fetched_at",
            "page_id",
            (col("index") + 1).alias("doc_no"),
            "feed",
            ticker.otherwise(_string_field(EVENTS.key_field)).alias("ticker"),
            _close_time().alias("close_time"),
            to_json("element").alias("document"),
        )
        .withColumn("document", expr(unescape_numbers("document")))
    )
    failed_fetches = materialize_table(
        extracted.filter("is_bad").select("fetch_id").distinct()
    )
    return lookup(extracted, failed_fetches, ["fetch_id"], "left_anti").drop(
        "fetch_id", "is_bad"
    )


def extract_closed_documents(pages: DataFrame, state: DataFrame) -> DataFrame:
    """Extract events and markets that closed at or after their feed's watermark in ``state``.

    A feed without a watermark is extracted in full. A fetch with a bad page yields no rows, because
    the watermark would otherwise advance past that page's documents.
    """
    # The state has one row per feed, so this broadcasts two rows at most.
    feed_state = state.filter(col("feed").isin(FEED_NAMES))
    watermarks = broadcast(
        feed_state.select("feed", col("last_processed_ts").alias("mark"))
    )
    is_new = col("mark").isNull() | (_close_time() >= col("mark"))
    is_newly_closed = (_string_field("status") == "closed") & is_new
    return extract_page_documents(
        lookup(pages, watermarks, ["feed"]), is_newly_closed
    ).drop("fetched_at")


def land_documents(
    warehouse: Warehouse, documents: DataFrame, label: str = ""
) -> Commit:
    """Write extracted documents as gzipped JSON Lines in fetch order, one directory per feed."""
    with warehouse.extracts.commit("extract", label) as commit:
        write_ordered_documents(documents, commit.path, ["page_id", "doc_no"])
    return commit


def _cursor_node(cursor_col: str) -> Column:
    """Convert a cursor to a chain node ID, prefixed so it cannot collide with the first page's."""
    return concat(lit(">"), cursor_col)


def walk_cursors(
    pages: DataFrame, short_fetch_pages: int = SHORT_CHAIN_LINKS
) -> DataFrame:
    """Traverse each fetch from its first page and return its outcome and resume cursor.

    The outcome is ``complete``, ``failed`` (bad page), ``broken`` (missing page) or ``loop``.
    Pages saved more than once are deduplicated, keeping the latest copy.
    """
    page_links = parse_pages(pages).select(
        col("fetch_id").alias("chain"),
        coalesce(_cursor_node("request_cursor"), lit(_FIRST_PAGE)).alias("node"),
        _cursor_node("next_cursor").alias("next"),
        "is_bad",
        zeroifnull(array_size("elements")).alias("documents"),
        "fetched_at",
        "page_id",
    )
    latest_links = materialize(
        latest_per_key(page_links, ["chain", "node"], ["fetched_at", "page_id"])
    )
    reachable = find_reachable_nodes(
        latest_links.select("chain", "node", "next"), _FIRST_PAGE, short_fetch_pages
    )
    nodes = latest_links.join(
        reachable.withColumn("met", lit(True)), ["chain", "node"], "full"
    )

    is_missing = col("page_id").isNull()
    is_visited = col("met").isNotNull() & ~is_missing
    is_failure = is_visited & col("is_bad")
    outcome = (
        when(bool_or(is_failure), "failed")
        .when(bool_or(is_missing), "broken")
        .when(bool_or(is_visited & col("next").isNull()), "complete")
        .otherwise("loop")
    )
    resume_node = F.max(when(is_failure | is_missing, col("node")))
    return nodes.groupBy(col("chain").alias("fetch_id")).agg(
        outcome.alias("outcome"),
        count_if(is_visited).alias("pages_visited"),
        count_if(col("met").isNull()).alias("pages_unreached"),
        F.sum(when(is_visited, col("documents")).otherwise(0)).alias("documents"),
        when(resume_node != _FIRST_PAGE, substr(resume_node, lit(2))).alias(
            "resume_cursor"
        ),
    )


def warn_of_incomplete_fetches(pages: DataFrame) -> None:
    """Log counts of incomplete fetches, since a watermark can advance past the data they missed."""
    incomplete = walk_cursors(pages).filter(col("outcome") != "complete")
    for outcome, fetch_count in sorted(incomplete.groupBy("outcome").count().collect()):
        logger.warning(
            "%d fetches ended as %s; fetch_cursor_walk lists them", fetch_count, outcome
        )


def extract_closed_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and return the documents in the saved pages that closed since their feed's watermark."""
    state = read_input(spark, data_dir, "ingestion_metadata")
    documents = extract_closed_documents(
        read_input(spark, data_dir, "api_pages"), state
    )
    land_documents(Warehouse.scratch(spark), documents)
    return documents


def fetch_cursor_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each saved fetch is complete, and where to resume a failed or broken one."""
    return walk_cursors(read_input(spark, data_dir, "api_pages"))
