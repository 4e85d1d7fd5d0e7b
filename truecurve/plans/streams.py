"""Registry of streaming jobs that consume the input tables in a warehouse's data directory."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from truecurve.schemas import EVENTS, MARKETS
from truecurve.sources.inputs import stream_input
from truecurve.sources.warehouse import Warehouse
from truecurve.streaming.live_marts import start_live_marts
from truecurve.streaming.monitors import MONITORS
from truecurve.streaming.raw_load import start_raw_load


class Stream(NamedTuple):
    """A streaming job's start function and source tables."""

    start: Callable[..., StreamingQuery]
    tables: list[str]


STREAMS = {
    "raw_load": Stream(start_raw_load, ["landing_lines"]),
    "live_marts": Stream(start_live_marts, [EVENTS.raw_table, MARKETS.raw_table]),
    **{m.name: Stream(m.start, [feed.raw_table for feed in m.feeds]) for m in MONITORS},
}


def start_stream(
    warehouse: Warehouse,
    name: str,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the named stream, or resume it from its last run in ``warehouse``."""
    data_dir = warehouse.history_dir
    if not data_dir:
        raise ValueError(
            f"{warehouse.root} was created without a data folder to follow"
        )
    start_query, tables = STREAMS[name]
    inputs = (
        stream_input(warehouse.spark, data_dir, table, files_per_batch)
        for table in tables
    )
    return start_query(warehouse, *inputs, every=trigger_interval)
