"""Build one nested document per race, containing its runners, betting rule, bets and result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, to_json

from trapline.config import STANDARD_RULE, BettingRule
from trapline.functions.expressions import with_columns, named
from trapline.functions.names import UNKNOWN
from trapline.sources.plain_files import FORMAT_OPTIONS
from trapline.sources.schemas import BETS, RACE_RECORDS, RACES, Table

RACE_INFO_COLUMNS = (
    "market_id",
    "market_name",
    "venue",
    "country_code",
    "race_time",
    "distance",
    "race_grade",
    "num_runners",
    "fetch_time",
)
OPPORTUNITY_COLUMNS = (
    "selection_id",
    "runner_name",
    "trap",
    "runner_odds",
    "win_probability",
    "strategy",
    "stake",
)
BET_COLUMNS = (
    "placed_time",
    "bet_id",
    *OPPORTUNITY_COLUMNS,
    "status",
    "won",
    "payout",
    "profit",
)
RESULT_COLUMNS = (
    "winner_selection_id",
    "winner_name",
    "winner_odds",
    "result_checked_time",
)


def _struct_type(table: Table, names: tuple[str, ...]) -> str:
    return f"struct<{','.join(f'{name}:{table.columns[name]}' for name in names)}>"


SECTION_TYPES = dict(
    race_info=_struct_type(RACES, RACE_INFO_COLUMNS),
    all_runners=RACE_RECORDS.columns["runners"],
    betting_logic="""struct<midrange_odds:array<double>,midrange_threshold:double,longshot_odds:array<double>,
        longshot_threshold:double,opportunities_identified:int,betting_decision:string>""",
    opportunities=f"array<{_struct_type(BETS, OPPORTUNITY_COLUMNS)}>",
    bets_placed=f"array<{_struct_type(BETS, BET_COLUMNS)}>",
    race_result=_struct_type(RACES, RESULT_COLUMNS),
)

# One file per race would create billions of small files, so a session's documents share JSON Lines files.
RACE_DOCUMENTS = Table(
    "race_documents",
    ("session_id", "market_id"),
    dict(file_name="string", session_id="string", market_id="string", **SECTION_TYPES),
    ranged_by="market_id",
    exports=("json",),
)


def build_documents(
    records: DataFrame,
    bets: DataFrame,
    rule: BettingRule = STANDARD_RULE,
    by: Sequence[str] = RACE_DOCUMENTS.key,
) -> DataFrame:
    """Build one document per record, joining its bets on ``by``. Records must include the race result columns."""
    # A document holds all its bets in one row, so collect only the bets that have a matching record.
    matched_bets = bets.join(records, list(by), "left_semi")
    grouped_bets = matched_bets.groupBy(*by).agg(
        *named(
            bets_placed=f"sort_array(collect_list(struct({', '.join(BET_COLUMNS)})))"
        )
    )
    joined = with_columns(
        records.join(grouped_bets, list(by), "left"),
        race_result=f"IF(winner_selection_id IS NULL, NULL, struct({', '.join(RESULT_COLUMNS)}))",
        betting_decision="IF(bets_placed IS NULL, 'NO_BET', 'BET_PLACED')",
        bets_placed="coalesce(bets_placed, array())",
        num_runners="size(runners)",
    )
    band_fields = ", ".join(
        f"array({band.min_odds}D, {band.max_odds}D) AS {name.lower()}_odds, "
        f"{band.min_probability}D AS {name.lower()}_threshold"
        for name, band in rule.bands.items()
    )
    return with_columns(
        joined,
        file_name=f"""concat_ws('_', 'race',
            translate(coalesce(venue, '{UNKNOWN}'), ' /', '__'),
            lpad(CAST(hour(race_time) * 100 + minute(race_time) AS STRING), 4, '0'),
            market_id,
            IF(size(bets_placed) > 0, 'BET', NULL),
            IF(race_result IS NULL, NULL, 'RESULT')) || '.json'""",
        race_info=f"struct({', '.join(RACE_INFO_COLUMNS)})",
        all_runners="runners",
        betting_logic=f"struct({band_fields}, size(bets_placed) AS opportunities_identified, betting_decision)",
        opportunities=f"transform(bets_placed, bet -> struct({', '.join(f'bet.{n} AS {n}' for n in OPPORTUNITY_COLUMNS)}))",
    )


def document_to_json() -> Column:
    """Return a column that serializes each row of :func:`build_documents` to JSON."""
    return to_json(struct("session_id", *SECTION_TYPES), FORMAT_OPTIONS["json"])
