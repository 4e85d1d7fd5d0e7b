"""Table and column descriptions for each source and model, published as catalog comments."""

from dataclasses import dataclass

from truecurve.models import marts
from truecurve.schemas import EVENTS, MARKETS


@dataclass(frozen=True)
class Relation:
    """Documentation for a source or model, with its columns in schema order."""

    layer: str
    description: str
    columns: dict[str, str]


_LOAD_COLUMN_DOCS = {
    "ingested_at": "When the load stored the document.",
    "batch_id": "The load that brought the document, named by its start time.",
}
_RAW_COLUMN_DOCS = {
    **_LOAD_COLUMN_DOCS,
    "raw_json": "The whole document as JSON text, as it arrived.",
}
_CATEGORY_COLUMN_DOCS = {
    "category": "The event's category, or else the one that the event ticker suggests."
}
_BUCKET_COLUMN_DOCS = {
    "probability_bucket": "The decile of the implied probability, such as 30-40%."
}
_MEAN_COLUMN_DOCS = {
    "avg_predicted_prob": "The mean implied probability, to four places.",
    "avg_actual_outcome": "The share of markets that ended yes, to four places.",
    "avg_brier_score": "The mean Brier score, to four places. Lower is better.",
}

RELATIONS = {
    EVENTS.raw_table: Relation(
        "raw", "Every event document of every load.", _RAW_COLUMN_DOCS
    ),
    MARKETS.raw_table: Relation(
        "raw", "Every market document of every load.", _RAW_COLUMN_DOCS
    ),
    EVENTS.staging_view: Relation(
        "staging",
        "The last version of each event, typed. Values that do not convert are null.",
        {
            "event_ticker": "The exchange's key of the event.",
            "series_ticker": "The series of recurring events that it belongs to.",
            "category": "The subject area that the exchange declares for it.",
            "title": "The question that its markets are about.",
            "sub_title": "A short addition to the title, such as the date.",
            "mutually_exclusive": "Whether only one of its markets should end yes.",
            "available_on_brokers": "Whether it can be traded through brokers.",
            "strike_period": "The stretch of time over which it is decided.",
            "collateral_return_type": "How stakes across its markets offset each other.",
            **_LOAD_COLUMN_DOCS,
        },
    ),
    MARKETS.staging_view: Relation(
        "staging",
        "The last version of each yes/no market, typed. Values that do not convert are null.",
        {
            "market_ticker": "The exchange's key of the market.",
            "event_ticker": "The event that it belongs to, which may not have been loaded.",
            "series_ticker": "The series of its event.",
            "title": "The question that it settles.",
            "subtitle": "The answer or threshold that yes stands for.",
            "category": "Its own subject area. Mostly empty, and not used by the marts.",
            "market_type": "The kind of contract, usually binary.",
            "status": "Where it stands: open, closed, determined, settled or finalized.",
            "open_time": "When trading began.",
            "close_time": "When trading ends.",
            "created_time": "When the exchange listed it.",
            "expiration_time": "When it expires at the latest.",
            "expected_expiration_time": "When the exchange expects it to expire.",
            "yes_bid": "The best offer to buy yes, in cents.",
            "yes_ask": "The best offer to sell yes, in cents.",
            "last_price": "The last traded price of yes, in cents. Null or 0 if it never traded.",
            "previous_price": "An earlier traded price of yes, in cents.",
            "no_bid": "The best offer to buy no, in cents.",
            "no_ask": "The best offer to sell no, in cents.",
            "volume": "The contracts traded in all.",
            "volume_24h": "The contracts traded in the last 24 hours.",
            "open_interest": "The contracts still held.",
            "liquidity": "The value of the open offers, in cents.",
            "result": "Yes or no once it is decided; null or empty before.",
            "settlement_value": "What a yes contract paid, in cents.",
            **_LOAD_COLUMN_DOCS,
        },
    ),
    marts.DETAILS: Relation(
        "marts",
        "One scored row per settled market that ended yes or no and has a last price.",
        {
            "market_ticker": "The exchange's key of the market.",
            "event_ticker": "The event that it belongs to.",
            "title": "The question that it settled.",
            **_CATEGORY_COLUMN_DOCS,
            **_BUCKET_COLUMN_DOCS,
            "predicted_prob": "The probability that its last price implies.",
            "actual_outcome": "1 if it ended yes and 0 if it ended no.",
            "brier_score": "The squared distance between probability and outcome.",
            "close_time": "When trading ended.",
            "volume": "The contracts traded in all.",
            "close_date": "The date on which trading ended.",
            "close_year": "The year in which trading ended.",
            "close_month": "The month in which trading ended, from 1 to 12.",
            "close_day": "The day of the month on which trading ended.",
        },
    ),
    marts.CALIBRATION: Relation(
        "marts",
        "How accurate the last prices of each category were.",
        {
            **_CATEGORY_COLUMN_DOCS,
            "total_markets": "The number of its scored markets.",
            **_MEAN_COLUMN_DOCS,
            "stddev_brier_score": "The sample deviation of the Brier scores; null for one market.",
            "earliest_market": "The first closing time among its markets.",
            "latest_market": "The last closing time among its markets.",
            "total_volume": "The contracts traded in all its markets.",
        },
    ),
    marts.BUCKETS: Relation(
        "marts",
        "The calibration curve: prices against outcomes, per category and decile.",
        {
            **_CATEGORY_COLUMN_DOCS,
            **_BUCKET_COLUMN_DOCS,
            "num_markets": "The number of scored markets in the decile.",
            **_MEAN_COLUMN_DOCS,
            "calibration_error": "Mean outcome minus mean probability. Positive: yes was cheap.",
        },
    ),
}
