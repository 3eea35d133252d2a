"""Tests for the command-line interface."""

import json

import pytest

from changeloom.cli import main
from tests.builders import add_rows, make_record
from tests.items import upsert
from tests.naive.world import NOW


@pytest.fixture
def run(spark, data, tmp_path, capsys):
    def run_command(*args):
        common_args = [
            "--data",
            str(data),
            "--state",
            str(tmp_path / "state"),
            "--now",
            NOW.isoformat(),
        ]
        exit_code = main([*args, *common_args], spark.newSession())
        return exit_code, [
            json.loads(line)["status"] for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_daily_load_stream_and_plan_commands_end_to_end(spark, data, tmp_path, run):
    add_rows(data, "table_groups", [{"group_name": "shop", "table_name": "item"}])
    add_rows(data, "landing_item", [upsert(1, 1, 5)])
    assert run("daily") == (0, ["CHANGED", "SUCCESS"])
    assert run("load", "--groups", "shop") == (0, ["IDLE"])
    add_rows(data, "landing_item", [upsert(2, 1, 6)])
    assert run("stream", "--once") == (0, ["SUCCESS"])
    assert run("plan", "daily_run_summary", "--output", str(tmp_path / "report")) == (
        0,
        [],
    )
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert report_df.select("runs", "idle_runs", "inserts", "updates").collect() == [
        (3, 1, 1, 1)
    ]


def test_exits_nonzero_when_any_table_fails(data, run):
    add_rows(data, "landing_item", [upsert(1, 1, 5)])
    add_rows(
        data, "landing_twins", [make_record(1, "c", {"id": 1}, {"code": 1, "Code": 2})]
    )
    assert run("sync", "--tables", "twins,item") == (1, ["FAILED", "CHANGED"])


def test_lists_plans_with_descriptions(capsys):
    assert main(["plans"]) == 0
    assert "offset_gaps: Lost messages" in capsys.readouterr().out
