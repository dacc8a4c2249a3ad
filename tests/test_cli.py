import pyarrow.parquet as pq
import pytest

from footfall.cli import build_parser, main
from footfall.jobs import JOBS
from footfall.schemas import MESSAGES
from tests.support import make_row, make_message, rows_of, write_rows, write_tables


def test_every_job_has_subcommand_with_help(capsys):
    parser = build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(["run", name, "--help"])
        assert "--output" in capsys.readouterr().out


def test_stream_requires_target_and_checkpoint_from_options_or_environment(monkeypatch):
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(["stream", "star"])
    monkeypatch.setenv("FOOTFALL_TARGET", "warehouse")
    args = build_parser().parse_args(["stream", "star", "--checkpoint", "progress"])
    assert (args.target, args.checkpoint, args.every) == (
        "warehouse",
        "progress",
        "30 seconds",
    )


def test_end_to_end_from_raw_messages_to_report(spark, tmp_path, capsys):
    source, warehouse, checkpoint, output = (
        str(tmp_path / name) for name in ("feed", "star", "checkpoint", "output")
    )
    event = {
        "ip": "1.1",
        "store_id": "7",
        "current_url": "https://www.shop.fr/",
        "user_agent": "curl/8",
    }
    write_rows(
        tmp_path / "feed" / "1.parquet",
        MESSAGES,
        [make_message(1, id="a", **event), make_message(2, id="b", **event)],
    )

    assert (
        main(
            [
                "stream",
                "star",
                "--source",
                source,
                "--target",
                warehouse,
                "--checkpoint",
                checkpoint,
                "--drain",
            ]
        )
        == 0
    )
    assert main(["load", "--messages", source, "--target", warehouse]) == 0
    assert main(["folders", f"{warehouse}/fact_product_view"]) == 0
    loaded_folders = capsys.readouterr().out.splitlines()
    assert main(["compact", warehouse]) == 0
    assert main(["folders", f"{warehouse}/fact_product_view", "--unused"]) == 0
    unused_folders = [
        path
        for path in capsys.readouterr().out.splitlines()
        if not path.endswith(".json")
    ]
    assert unused_folders == loaded_folders != []

    assert (
        main(
            [
                "run",
                "report_stores_by_country",
                warehouse,
                "--country",
                "FR",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert rows_of(pq.read_table(output)) == [("7", 2)]
    assert (
        main(
            [
                "sql",
                warehouse,
                "SELECT browser FROM dim_device WHERE os = :os",
                "--value",
                "os",
                "Other",
            ]
        )
        == 0
    )
    assert "curl" in capsys.readouterr().out


def test_streams_and_exports_live_table(spark, tmp_path):
    source, target, checkpoint, output = (
        str(tmp_path / name) for name in ("feed", "visits", "checkpoint", "output")
    )
    write_rows(
        tmp_path / "feed" / "1.parquet",
        MESSAGES,
        [make_message(1, id="a", device_id="d", time_stamp=100)],
    )

    assert (
        main(
            [
                "stream",
                "visits",
                "--source",
                source,
                "--target",
                target,
                "--checkpoint",
                checkpoint,
                "--drain",
            ]
        )
        == 0
    )
    assert main(["show", "visits", target, "--output", output]) == 0
    assert rows_of(pq.read_table(output)) == [("d", 100, 100, 1, False)]


def test_relabels_anonymizes_and_publishes_warehouse(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        view_events=[make_row(1, id="a", ip="1.1", user_agent="curl/8")],
    )
    events_arg = f"--events={data_dir}/view_events.parquet"
    warehouse = str(tmp_path / "star")

    assert (
        main(
            [
                "load",
                events_arg,
                "--target",
                warehouse,
                "--rules",
                f"{data_dir}/agent_rules.parquet",
            ]
        )
        == 0
    )
    assert main(["relabel", warehouse, events_arg]) == 0
    assert main(["anonymize", warehouse, "--loaded-before", "2999-01-01"]) == 0
    assert main(["publish", warehouse, str(tmp_path / "plain")]) == 0
    assert rows_of(pq.read_table(tmp_path / "plain" / "report_browser_os")) == [
        ("curl", "Other", 1)
    ]
    assert pq.read_table(tmp_path / "plain" / "fact_product_view")[
        "ip_address"
    ].to_pylist() == [None]


def test_validate_returns_exit_code_one_on_constraint_violation(spark, awkward):
    assert main(["validate", awkward]) == 1


def test_compact_fails_on_missing_warehouse_without_creating_it(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["compact", str(tmp_path / "typo")])
    assert not (tmp_path / "typo").exists()
