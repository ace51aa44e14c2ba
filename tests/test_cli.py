"""The command line drives a warehouse end to end."""

from __future__ import annotations

import pytest

from scorebook.__main__ import main
from scorebook.session import new_scratch_dir
from scorebook.sources.warehouse import Warehouse


def test_attach_load_compact_report(spark, sf001):
    wh_dir = new_scratch_dir(spark, "cli")
    out = new_scratch_dir(spark, "cli-report")
    assert main(["attach", "--warehouse", wh_dir, "--tables", sf001]) == 0
    assert main(["load", "--warehouse", wh_dir, "--tables", sf001, "--skip-bad",
                 "--commit-every", "2"]) == 0
    assert main(["compact", "--warehouse", wh_dir]) == 0
    assert main(["report", "--warehouse", wh_dir, "--name", "team_win_records", "--out", out]) == 0
    assert main(["report", "--warehouse", wh_dir, "--name", "check_table_keys"]) == 0
    assert main(["report", "--warehouse", wh_dir, "--name", "longest_winning_streaks"]) == 0
    wh = Warehouse(spark, wh_dir)
    year = wh.read("match_outcome").selectExpr("min(year(match_date))").first()[0]
    chosen = new_scratch_dir(spark, "cli-year")
    assert main(["report", "--warehouse", wh_dir, "--name", "top_strike_rate_batters", "--out", chosen,
                 "--year", str(year), "--fraction", "1"]) == 0
    assert {r.match_year for r in spark.read.parquet(chosen).collect()} == {year}
    with pytest.raises(SystemExit):
        main(["report", "--warehouse", wh_dir, "--name", "team_win_records", "--year", str(year)])
    assert spark.read.parquet(out).count() > 0
    assert wh.read("match_outcome").select("file_number").distinct().count() == \
        wh.read("match_outcome").count()
    assert main(["details", "--warehouse", wh_dir, "--tables", sf001]) == 0
    assert not wh.read("innings").where("extras_type is not null").isEmpty()
    # A stopping load of the same archive meets a member it cannot take.
    assert main(["load", "--warehouse", wh_dir, "--tables", sf001]) == 1
    with pytest.raises(SystemExit):
        main(["undo", "--warehouse", wh_dir])
    assert main(["undo", "--warehouse", wh_dir, "--since", "1990-01-01"]) == 0
    assert wh.read("match_outcome").isEmpty() and wh.read("players").isEmpty()


def test_stream_command_loads_landed_members(spark, sf001):
    wh_dir = new_scratch_dir(spark, "cli-stream")
    landing = new_scratch_dir(spark, "cli-landing")
    spark.read.parquet(f"{sf001}/archive_members.parquet").write.parquet(landing)
    assert main(["attach", "--warehouse", wh_dir, "--tables", sf001]) == 0
    args = ["stream", "--warehouse", wh_dir, "--landing", landing,
            "--checkpoint", new_scratch_dir(spark, "cli-ckpt"), "--once"]
    assert main(args) == 0
    wh = Warehouse(spark, wh_dir)
    loaded = [c for c in wh.commits() if c.get("kind") == "archive"]
    assert loaded and wh.read("file_processed").count() > spark.read.parquet(
        f"{sf001}/file_processed.parquet").count()
