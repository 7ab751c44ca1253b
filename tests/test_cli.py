from datetime import datetime
from pathlib import Path

import pytest

from tests.rows import bet, make_prediction
from tests.support import index_by_key
from trapline import cli
from trapline.config import Band
from trapline.plans.tables import sql
from trapline.streaming.runner import Pace


def test_options_map_to_job_parameters():
    job, job_args, _ = cli.parse_job_args(
        [
            "process_races_scheduled",
            "in",
            "--output-dir",
            "out",
            "--target-minutes",
            "3",
            "--countries",
            "GB",
            "IE",
        ]
    )
    assert job.__name__ == "process_races_scheduled"
    assert [
        job_args[name]
        for name in ("data_dir", "output_dir", "target_minutes", "countries")
    ] == ["in", "out", 3, ["GB", "IE"]]
    assert cli.parse_job_args(["due_results", "in", "--now", "2025-11-27T20:00"])[1][
        "now"
    ] == datetime(2025, 11, 27, 20)
    assert (
        cli.parse_job_args(["race_grades", "in", "--no-match-event-months"])[1][
            "match_event_months"
        ]
        is False
    )


def test_config_objects_have_one_option_per_field():
    rule = cli.parse_job_args(
        ["betting_opportunities", "in", "--rule-midrange-stake", "2"]
    )[1]["rule"]
    assert rule.midrange == Band(5, 10, 0.35, 2)
    assert cli.parse_job_args(
        ["stream_price_bars", "in", "--pace-every-seconds", "60"]
    )[1]["pace"] == Pace(every_seconds=60)


def test_accepts_custom_job_registry():
    assert (
        cli.parse_job_args(["ask", "in", "--query", "SELECT 1"], {"ask": sql})[0] is sql
    )
    with pytest.raises(SystemExit):
        cli.parse_job_args(["venue_ranking", "in"], {"ask": sql})


def test_main_prints_and_saves_job_result(spark, tables, out, capsys):
    cli.main(
        [
            "venue_ranking",
            tables(bets=[bet("a", venue="Testford", won=True)]),
            "--save",
            out,
        ]
    )
    assert "Testford" in capsys.readouterr().out
    assert index_by_key(spark.read.parquet(out), "venue", "roi_pct") == {
        "Testford": 650
    }


def test_validation_error_exits_with_message_instead_of_traceback():
    with pytest.raises(SystemExit, match="below the scan interval"):
        cli.main(["run_continuous_stream", "in", "--interval-minutes", "1"])


def test_tables_and_analysis_views_can_be_queried_by_name(spark, tables):
    data_dir = tables(
        predictions=[make_prediction(1, won=True)], bets=[bet("a", won=True)]
    )
    query = """SELECT venue, profit, (SELECT count(*) FROM races WHERE is_weekend) AS races,
                      (SELECT sum(wins) FROM betting_performance) AS wins
               FROM grid_search_data JOIN predictions_with_results USING (market_id)"""
    assert index_by_key(
        sql(spark, data_dir, query=query), "venue", "profit", "races", "wins"
    ) == {"Testford": (65, 0, 1)}


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.get_jobs() if f"`{name}`" not in readme] == []
