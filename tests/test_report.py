from pathlib import Path

from pytest import approx

from tests.rows import at, bet, exact, make_prediction, race
from tests.support import add_parquet_file, records, run_sql
from trapline.plans import search_sql
from trapline.plans.report import strategy_report


def make_venue_bets(
    venue: str, grade: str, wins: int, losses: int, placed: float, probability: float
) -> list[dict]:
    common_fields = dict(
        venue=venue,
        race_grade=grade,
        strategy="MIDRANGE",
        win_probability=exact(probability),
    )
    return [
        bet(
            f"{venue} {placed} {n}",
            won=n < wins,
            odds=6,
            placed=placed,
            **common_fields,
        )
        for n in range(wins + losses)
    ]


def section(findings: list[dict], name: str) -> dict[str, dict]:
    return {row["subject"]: row for row in findings if row["section"] == name}


def test_second_report_distinguishes_persistent_edges_from_noise(spark, tables, out):
    overconfident_predictions = [
        make_prediction(n, str(n), probability=0.6, won=n < 5) for n in range(50)
    ]
    initial_bets = make_venue_bets("Lucky", "D5", 4, 0, 0, 0.6) + make_venue_bets(
        "Steady", "A6", 8, 17, 0, 0.3
    )
    data_dir = tables(
        bets=initial_bets, races=[race()], predictions=overconfident_predictions
    )
    first_report = records(strategy_report(spark, data_dir, out))
    assert (
        section(first_report, "exceptional")["Lucky, D5"]["remark"]
        == "too few bets to rely on"
    )
    assert {"sample", "model"} <= section(first_report, "recommendations").keys()

    add_parquet_file(
        data_dir,
        "bets",
        make_venue_bets("Lucky", "D5", 0, 60, 100, 0.6)
        + make_venue_bets("Steady", "A6", 6, 19, 100, 0.3),
    )
    second_report = records(strategy_report(spark, data_dir, out))
    overall = section(second_report, "overview")["all bets"]
    assert (overall["bets"], overall["previous_bets"], overall["as_of"]) == (
        114,
        29,
        at(100),
    )
    former_leaders = section(second_report, "former_leaders")
    assert (former_leaders["Lucky"]["remark"], former_leaders["Steady"]["remark"]) == (
        "faded",
        "held up",
    )
    assert former_leaders["Steady"]["roi_since_pct"] == approx(44)
    recommendations = section(second_report, "recommendations")
    assert (
        recommendations["Steady"]["remark"].startswith("Favour")
        and "Lucky" not in recommendations
        and "sample" not in recommendations
    )
    assert recommendations["all bets"]["remark"].startswith("Re-evaluate")
    assert "no higher than 20%" in recommendations["thresholds"]["remark"]
    assert (
        "| Steady | 50 | 14 | +340.00 | +68.0 |"
        in (Path(out) / "reports/2/bet_analysis.md").read_text()
    )
    assert (
        "## Recommendations"
        in (Path(out) / "reports/2/strategy_optimisation.md").read_text()
    )


def test_report_totals_match_search_queries(spark, odd_dir):
    findings = records(strategy_report(spark, odd_dir), "place")
    viable_count = run_sql(odd_dir, search_sql.STRATEGY_SEARCH_FROM_BETS).num_rows
    assert section(findings, "search")["all strategies"]["remark"].startswith(
        f"{viable_count} viable"
    )
    expected_curve = [
        (row["bets"], row["profit"])
        for row in records(
            run_sql(odd_dir, search_sql.THRESHOLD_CURVE), "threshold_pct"
        )
    ]
    assert [
        (row["bets"], row["profit"])
        for row in findings
        if row["section"] == "thresholds"
    ] == expected_curve


def test_report_without_bets_only_recommends_larger_sample(spark, empty_dir):
    assert section(
        records(strategy_report(spark, empty_dir)), "recommendations"
    ).keys() == {"sample"}
