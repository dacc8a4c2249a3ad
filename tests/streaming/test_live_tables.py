"""Each live table ingests two batches with a restart in between, and must replay the second batch."""

import shutil
from datetime import datetime

import pytest

from footfall.cli import main
from footfall.cli.live_tables import LIVE_TABLES
from footfall.plans.decoding.events import dedupe_events
from footfall.schemas import MESSAGES
from tests.support import START, make_row, make_message, rows_of, write_rows

START_SECONDS = int((START - datetime(1970, 1, 1)).total_seconds())
MONTH_SECONDS = 30 * 86_400


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_start_from_latest_skips_only_initial_backlog_across_restarts(
    spark, tmp_path, empty, name
):
    live_table = LIVE_TABLES[name]

    def write_message(source_name, offset, collection):
        event = {
            "device_id": "d",
            "product_id": "p",
            "time_stamp": 100 + offset,
            "current_url": "https://shop.fr/",
        }
        rows = [make_message(offset, id=f"e{offset}", collection=collection, **event)]
        write_rows(tmp_path / source_name / f"{offset}.parquet", MESSAGES, rows)

    def run_stream(start_from):
        source_dir = tmp_path / start_from
        path_args = [
            f"--source={source_dir}",
            f"--target={source_dir}-target",
            f"--checkpoint={source_dir}-checkpoint",
        ]
        lookup_args = [f"--{option}={empty}" for option in live_table.options]
        assert (
            main(
                [
                    "stream",
                    name,
                    *path_args,
                    *lookup_args,
                    f"--start-from={start_from}",
                    "--drain",
                ]
            )
            == 0
        )
        return live_table.job(
            spark, f"{source_dir}-target", **dict.fromkeys(live_table.options)
        )

    for offset, collection in enumerate(["product_view", "product_view", "cart_add"]):
        write_message("latest", offset, collection)
        job_from_latest = run_stream("latest")
        if offset:
            write_message("earliest", offset, collection)
    assert (
        rows_of(job_from_latest.read()) == rows_of(run_stream("earliest").read()) != []
    )
