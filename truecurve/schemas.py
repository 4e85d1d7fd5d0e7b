"""Schema definitions for the input tables and the two document feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime

# Default current time for jobs that read a data directory, fixed so that runs are reproducible.
SNAPSHOT_CLOCK = datetime(2026, 1, 1, 6)

RAW_SCHEMA = "ingested_at timestamp_ntz, batch_id string, raw_json string"

INPUT_SCHEMAS = {
    "raw_events": RAW_SCHEMA,
    "raw_markets": RAW_SCHEMA,
    "landing_lines": (
        "file_name string, line_no bigint, feed string, landed_at timestamp_ntz, line_text string"
    ),
    "api_pages": (
        "page_id bigint, fetch_id bigint, feed string, fetched_at timestamp_ntz, "
        "request_cursor string, http_status int, body string"
    ),
    "load_history": "file_name string, feed string, batch_id string, loaded_at timestamp_ntz",
    "ingestion_metadata": (
        "feed string, last_processed_ts timestamp_ntz, last_successful_run timestamp_ntz, "
        "records_processed bigint, status string"
    ),
    "metadata_updates": (
        "update_id bigint, feed string, called_at timestamp_ntz, last_processed_ts timestamp_ntz, "
        "records_processed bigint, status string"
    ),
}

TEXT = "string"
FLAG = "boolean"
TIME = "timestamp_ntz"
CENTS = "decimal(10,4)"
DOLLARS = "decimal(10,6)"
CONTRACTS = "decimal(20,0)"
MONEY = "decimal(20,4)"


@dataclass(frozen=True, eq=False)
class Feed:
    """A document feed and the typed columns that staging extracts from it.

    Each column maps to the top-level JSON field of the same name, except ``key``, which maps to
    ``key_field``.
    """

    name: str
    key: str
    key_field: str
    columns: Mapping[str, str]

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def staging_view(self) -> str:
        return f"stg_{self.name}"

    def field_of(self, column: str) -> str:
        return self.key_field if column == self.key else column


# The staged columns of each feed with their types, in table order.
EVENTS = Feed(
    name="events",
    key="event_ticker",
    key_field="event_ticker",
    columns={
        "event_ticker": TEXT,
        "series_ticker": TEXT,
        "category": TEXT,
        "title": TEXT,
        "sub_title": TEXT,
        "mutually_exclusive": FLAG,
        "available_on_brokers": FLAG,
        "strike_period": TEXT,
        "collateral_return_type": TEXT,
    },
)

MARKETS = Feed(
    name="markets",
    key="market_ticker",
    key_field="ticker",
    columns={
        "market_ticker": TEXT,
        "event_ticker": TEXT,
        "series_ticker": TEXT,
        "title": TEXT,
        "subtitle": TEXT,
        "category": TEXT,
        "market_type": TEXT,
        "status": TEXT,
        "open_time": TIME,
        "close_time": TIME,
        "created_time": TIME,
        "expiration_time": TIME,
        "expected_expiration_time": TIME,
        "yes_bid": CENTS,
        "yes_ask": CENTS,
        "last_price": CENTS,
        "previous_price": CENTS,
        "no_bid": CENTS,
        "no_ask": CENTS,
        "volume": CONTRACTS,
        "volume_24h": CONTRACTS,
        "open_interest": CONTRACTS,
        "liquidity": MONEY,
        "result": TEXT,
        "settlement_value": CENTS,
    },
)

# The markets feed extended with optional fields that the staging model omits. Nested fields are
# read as JSON strings.
FULL_MARKETS = replace(
    MARKETS,
    columns={
        **MARKETS.columns,
        "strike": TEXT,
        "legs": TEXT,
        "last_price_dollars": DOLLARS,
    },
)

FEEDS = (EVENTS, MARKETS)
FEED_NAMES = [feed.name for feed in FEEDS]

PRICE_COLUMNS = (
    "yes_bid",
    "yes_ask",
    "last_price",
    "previous_price",
    "no_bid",
    "no_ask",
)

# Enum values defined by the exchange.
MARKET_STATUSES = ("open", "closed", "settled", "determined", "finalized")
SETTLED_STATUSES = ("determined", "settled", "finalized")
RESULTS = ("yes", "no")
EVENT_CATEGORIES = (
    "Politics",
    "Sports",
    "Culture",
    "Crypto",
    "Climate",
    "Economics",
    "Mentions",
    "Companies",
    "Financials",
    "Tech & Science",
    "Other",
)
