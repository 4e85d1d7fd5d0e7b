"""Model training on warehouse data, and batch inference on new data without retraining."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from truecurve.learning import event_category, outcome_forecast
from truecurve.models.marts import MART_INPUTS, unresolved_markets
from truecurve.models.staging import current_staging
from truecurve.plans.reports import read_stored_details
from truecurve.schemas import EVENTS, MARKETS
from truecurve.session import materialize
from truecurve.sources.warehouse import Warehouse

PREDICTED_CATEGORIES = "predicted_categories"
PREDICTED_OUTCOMES = "predicted_outcomes"


def _read_events(warehouse: Warehouse) -> DataFrame:
    events = current_staging(
        warehouse, EVENTS, ["category", *event_category.CATEGORY_INPUTS]
    )
    return events.filter(isnotnull(EVENTS.key))


def train_models(warehouse: Warehouse, training_end: date) -> DataFrame:
    """Train and store the category and outcome models, and return the latter's holdout scores.

    The category model is trained on all labelled events, and the outcome model on the markets that
    closed before ``training_end``.
    """
    details = read_stored_details(warehouse, outcome_forecast.FORECAST_INPUTS)
    outcome_forecast.backtest_forecast(warehouse, details, training_end)
    category_model = event_category.train_categories(_read_events(warehouse))
    warehouse.table(event_category.CATEGORY_MODEL).replace(category_model)
    return warehouse.table(outcome_forecast.FORECAST_SCORES).read()


def store_predictions(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Store predictions for events without an accepted category and for unresolved markets."""
    category_model = warehouse.table(event_category.CATEGORY_MODEL).read()
    outcome_model = warehouse.table(outcome_forecast.FORECAST_MODEL).read()
    events = materialize(_read_events(warehouse))
    markets = current_staging(
        warehouse, MARKETS, [*MART_INPUTS, *outcome_forecast.FORECAST_INPUTS]
    )

    unlabelled = events.filter(~event_category.is_labelled())
    predicted_categories = event_category.predict_categories(
        unlabelled, category_model, ["category"]
    )
    forecast = outcome_forecast.apply_forecast(
        unresolved_markets(markets, events), outcome_model
    )
    predicted_outcomes = forecast.select(
        MARKETS.key, "category", "predicted_prob", "model_prob"
    )
    tables = {
        PREDICTED_CATEGORIES: predicted_categories,
        PREDICTED_OUTCOMES: predicted_outcomes,
    }
    return {name: warehouse.table(name).replace(df) for name, df in tables.items()}
