"""End-to-end CLI tests, from landing files to export. All documents are synthetic."""

import gzip
import json

import pytest

from tests.support import (
    day,
    event_document,
    market,
    market_document,
    values,
    write_tables,
)
from truecurve.catalog import JOBS
from truecurve.cli import main


@pytest.fixture
def command(spark, tmp_path, capsys):
    def run(name, *args):
        exit_code = main(
            [name, "--warehouse", str(tmp_path / "warehouse"), *map(str, args)]
        )
        return exit_code, capsys.readouterr().out

    return run


def write_landing_file(landing_dir, feed, name, *documents):
    (landing_dir / feed).mkdir(parents=True, exist_ok=True)
    (landing_dir / feed / name).write_bytes(
        gzip.compress("\n".join(map(json.dumps, documents)).encode())
    )


def test_new_warehouse_from_landing_files_to_export(command, tmp_path):
    landing_dir = tmp_path / "landing"
    write_landing_file(landing_dir, "events", "e1.json.gz", event_document("EV"))
    write_landing_file(
        landing_dir,
        "markets",
        "m1.json.gz",
        market_document("A", 30),
        market_document("B", 80),
    )
    assert "loadable" in command("check", "--landing", landing_dir)[1]
    exit_code, stdout = command(
        "daily", "--landing", landing_dir, "--clock", "2025-01-02T06:00:00Z"
    )
    assert exit_code == 0 and "Politics" in stdout
    assert command("test")[0] == 0
    assert "0.265" in command("sql", "SELECT avg_brier_score FROM mart_calibration")[1]

    write_landing_file(
        landing_dir, "markets", "m2.json.gz", market_document("C", close_time=None)
    )
    assert "markets: 1 rows loaded" in command("load", "--landing", landing_dir)[1]
    assert command("test", "--store-failures")[0] == 1
    assert "insert" in command("refresh")[1]
    command("export", "--output", tmp_path / "csv", "--months", "2024-12")
    assert [partition.name for partition in (tmp_path / "csv").glob("month=*")] == [
        "month=2024-12"
    ]
    assert command("export", "--output", tmp_path / "csv")[0] == 0
    assert (tmp_path / "csv" / "month=unknown").is_dir()
    assert "stg_markets" in command("build", "--strict")[1]
    assert "Politics" in command("report", "--only", "brier_decomposition")[1]
    assert (
        "0.26" in command("sql", "SELECT round(brier, 2) FROM brier_decomposition")[1]
    )
    assert "mart_calibration/00000001-full-1/rows" in command("superseded")[1]


def test_stored_models_are_applied_to_later_loads(command, tmp_path):
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir, "events", "e1.json.gz", event_document("EV", "Climate")
    )
    write_landing_file(
        landing_dir,
        "markets",
        "m1.json.gz",
        *(market_document(f"M{n}", 50) for n in range(40)),
    )
    command("daily", "--landing", landing_dir)
    assert "model_brier_score" in command("train", "--until", "2025-07-01")[1]

    write_landing_file(landing_dir, "events", "e2.json.gz", event_document("NEW", None))
    write_landing_file(
        landing_dir,
        "markets",
        "m2.json.gz",
        market_document("open", 50, None, status="open"),
    )
    command("load", "--landing", landing_dir)
    assert command("predict")[0] == 0
    assert (
        "Climate"
        in command("sql", "SELECT predicted_category FROM predicted_categories")[1]
    )
    assert (
        "open"
        in command("sql", "SELECT * FROM predicted_outcomes WHERE model_prob > 0.6")[1]
    )


def test_queued_updates_are_applied_to_watermarks(command, messy_dir):
    assert "Markets" not in command("marks", "--data", messy_dir)[1]
    updates_path = f"{messy_dir}/metadata_updates.parquet"
    assert "Markets" in command("marks", "--updates", updates_path)[1]


def test_stream_output_is_queryable_with_sql(command, messy_dir):
    assert command("stream", "event_arrivals", "--data", messy_dir)[0] == 0
    query = "SELECT arrival FROM event_arrivals WHERE event_ticker = 'XNEVERLOADED-1'"
    assert "missing" in command("sql", query)[1]


def test_lists_jobs_and_runs_job_by_name(spark, messy_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    assert (
        main(
            [
                "run",
                "load_gaps",
                "--data",
                messy_dir,
                "--output",
                str(tmp_path / "gaps"),
            ]
        )
        == 0
    )
    assert set(values(spark.read.parquet(str(tmp_path / "gaps")), "feed")) == {
        "events",
        "markets",
    }


def test_withdraws_batch_and_describes_models(command, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", raw_markets=[market("A"), market("B", at=day(1))]
    )
    assert command("backfill", "--data", data_dir, "--schema", "shown")[0] == 0
    assert "delete" in command("withdraw", "--markets", day(1).isoformat())[1]
    assert (
        " A|" in command("sql", "SELECT max(market_ticker) FROM shown.stg_markets")[1]
    )
    assert "When the load stored" in command("describe")[1]
