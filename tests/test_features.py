import pytest
from pytest import approx

from tests.rows import record
from tests.support import data_folder, records
from trapline.operators.features import (
    MODEL_FEATURES,
    OPTIMIZER_FEATURES,
    get_scorable_runners,
)
from trapline.operators.fields import Field
from trapline.operators.markets import explode_runners, parse_race_records
from trapline.sources.schemas import FULL_PREDICTIONS, RACE_RECORDS
from trapline.sources.store import read_table

ODDS_BY_RACE = {
    "six": (3.5, 5.0, 8.0, 12.0, 15.0, 20.0),
    "three": (2.5, 7.5, 15.0),
    "alone": (4.0,),
    "joint": (2.0, 2.0, 5.0),
    "level": (3.3,) * 7,
    "gap": (2.0, None, 5.0),
    "one price": (1.5, None),
    "no price": (None, None),
    "nobody": (),
}


@pytest.fixture(scope="module")
def fields(spark, tmp_path_factory) -> dict[str, list[dict]]:
    race_records = [
        record(record_id, name, prices)
        for record_id, (name, prices) in enumerate(ODDS_BY_RACE.items())
    ]
    data_dir = data_folder(
        tmp_path_factory.mktemp("fields"), race_records=race_records * 2
    )
    runners_df = explode_runners(
        parse_race_records(read_table(spark, data_dir, RACE_RECORDS))
    )
    feature_rows = records(
        get_scorable_runners(runners_df, Field(("record_id",))), "runner_no"
    )
    return {
        name: [row for row in feature_rows if row["market_id"] == name]
        for name in ODDS_BY_RACE
    }


def column(runners: list[dict], name: str) -> list:
    return [runner[name] for runner in runners]


@pytest.mark.parametrize(
    "name, expected",
    {
        "six": (10.583333, 6.296163, 3.5, 5, 1.680918, 0.330709, 16.5, 0.594913, 1),
        "three": (8.333333, 6.291529, 2.5, 7.5, 1.324532, 0.3, 12.5, 0.754983, 1),
        "alone": (4, None, 4, 4, None, 1, 0, None, 1),
        "joint": (3, 1.732051, 2, 2, 1.732051, 0.666667, 3, 0.57735, 2),
        "level": (3.3, 0, 3.3, 3.3, None, 1, 0, 0, 7),
        "one price": (1.5, None, 1.5, None, None, 1, 0, None, 1),
    }.items(),
)
def test_market_structure(fields, name, expected):
    feature_names = (
        "mean_bsp",
        "bsp_std",
        "favorite_bsp",
        "second_favorite_bsp",
        "market_compression",
        "favorite_dominance",
        "odds_range",
        "odds_cv",
        "num_competitive",
    )
    assert column(fields[name], "field_size") == [len(ODDS_BY_RACE[name])] * len(
        ODDS_BY_RACE[name]
    )
    for runner in fields[name]:
        assert [runner[feature] for feature in feature_names] == approx(
            expected, abs=1e-6
        )


def test_odds_rank_is_equal_for_ties_and_null_without_price(fields):
    assert column(fields["joint"], "runner_odds_rank") == [1, 1, 3]
    assert column(fields["gap"], "runner_odds_rank") == [1, None, 2]


def test_unpriced_runner_has_null_odds_features_and_false_flags(fields):
    runner = fields["gap"][1]
    assert {
        runner[name]
        for name in ("runner_log_odds", "runner_implied_prob", "odds_vs_mean_ratio")
    } == {None}
    assert {
        runner[name] for name in ("longshot", "weak_favorite", "dominant_favorite")
    } == {False}


def test_favorite_flags(fields):
    assert [fields[name][0]["weak_favorite"] for name in ("six", "three", "alone")] == [
        True,
        False,
        True,
    ]
    assert column(fields["one price"], "dominant_favorite") == [True, False]


def test_box_and_race_context_features(fields):
    assert column(fields["level"], "box_position_score") == [
        1.0,
        0.95,
        0.9,
        0.85,
        0.8,
        0.75,
        0.7,
    ]
    assert column(fields["six"], "box_middle") == [
        False,
        False,
        True,
        True,
        False,
        False,
    ]
    assert [
        fields["six"][0][name] for name in ("venue_abbr", "race_hour", "is_weekend")
    ] == ["TEST", 19, False]


def test_race_without_prices_is_not_scored(fields):
    assert fields["no price"] == fields["nobody"] == []


def test_predictions_schema_includes_all_features():
    assert {*MODEL_FEATURES, *OPTIMIZER_FEATURES} <= set(FULL_PREDICTIONS.columns)
