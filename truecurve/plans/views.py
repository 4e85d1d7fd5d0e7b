"""Everything that a warehouse has to show, readable by name in SQL."""

from truecurve.ingest.files import MALFORMED_LINES
from truecurve.plans.build import QUARANTINED_ROWS, register_views
from truecurve.plans.predictions import PREDICTED_CATEGORIES, PREDICTED_OUTCOMES
from truecurve.plans.reports import REPORTS
from truecurve.quality.column_tests import TEST_FAILURES
from truecurve.sources.warehouse import QUARANTINE, Warehouse
from truecurve.streaming.monitors import MONITORS

_INPUT_TABLES = ("raw_events", "raw_markets", "load_history", "ingestion_metadata")
_QUALITY_TABLES = (MALFORMED_LINES, QUARANTINED_ROWS, TEST_FAILURES)


def register_all_views(warehouse: Warehouse) -> None:
    """Define a view for each input and model, and for each further table that has been stored."""
    register_views(warehouse)
    warehouse.loaded(QUARANTINE).createOrReplaceTempView(QUARANTINE)
    warehouse.withdrawn_rows().createOrReplaceTempView("withdrawn_rows")
    for name in _INPUT_TABLES:
        warehouse.current(name).createOrReplaceTempView(name)
    for name in (*_QUALITY_TABLES, *REPORTS, PREDICTED_CATEGORIES, PREDICTED_OUTCOMES):
        if warehouse.folders(name).commits():
            warehouse.table(name).read().createOrReplaceTempView(name)
    for monitor in MONITORS:
        if warehouse.folders(monitor.name).commits():
            monitor.table(warehouse).read().createOrReplaceTempView(monitor.name)
