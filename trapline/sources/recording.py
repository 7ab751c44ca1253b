"""Shared logic for persisting processed races from the batch jobs and the service.

Data stored by other runs is preserved: only the status of an existing race is updated, and existing runners and
bets are never overwritten. A bet is never stored without its race, and each race has exactly one document, under
the session that first recorded it.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, size, when

from trapline.config import BettingRule
from trapline.functions.expressions import with_columns
from trapline.models.scoring import Scorer
from trapline.operators.documents import RACE_DOCUMENTS, RESULT_COLUMNS, build_documents
from trapline.operators.processing import build_new_predictions, score_races
from trapline.operators.validation import (
    BET_RULES,
    PREDICTION_RULES,
    RACE_RULES,
    validate_races_for_storage,
    refused,
    filter_storable_bets,
    with_violations,
)
from trapline.session import materialize
from trapline.sources.schemas import (
    BETS,
    FULL_BETS,
    FULL_PREDICTIONS,
    PREDICTIONS,
    RACES,
    Table,
)
from trapline.sources.scopes import Scope, within
from trapline.sources.store import Change, Store, append, upsert

RACE_ROW = f"struct({', '.join(f'try_cast({name} AS {dtype}) AS {name}' for name, dtype in RACES.columns.items())})"


class StoredRows(NamedTuple):
    """Rows persisted by previous runs."""

    races: DataFrame
    refused_races: DataFrame
    predictions: DataFrame
    bets: DataFrame

    @classmethod
    def read(cls, store: Store, scope: Scope) -> StoredRows:
        return cls(
            *(
                store.read(table, scope)
                for table in (RACES, RACES.quarantine(), FULL_PREDICTIONS, BETS)
            )
        )


def reconcile_with_stored(races: DataFrame, stored: StoredRows) -> DataFrame:
    """Reconcile assembled races with the stored tables. Stored results take precedence over incoming ones.

    Adds ``is_new``, ``has_race`` (the race is or will be stored), ``has_bet``, ``home_session`` (the session that owns
    its document) and ``race_row`` (the row to upsert into the races table, or null).
    """
    null_result_columns = {
        name: f"CAST(NULL AS {RACES.columns[name]})"
        for name in RESULT_COLUMNS
        if name not in races.columns
    }
    joined = (
        with_columns(
            races, names="struct(market_name, event_name)", **null_result_columns
        )
        .join(
            stored.races.selectExpr("market_id", f"{RACE_ROW} AS known"),
            "market_id",
            "left",
        )
        .join(
            stored.refused_races.selectExpr(
                "market_id", "struct(session_id) AS refused"
            ),
            "market_id",
            "left",
        )
        .join(
            stored.bets.selectExpr("market_id", "true AS has_bet").distinct(),
            "market_id",
            "left",
        )
    )
    is_valid = size("violations") == 0
    status_update = when(
        expr("NOT known.status <=> status"),
        col("known").withField("status", col("status")),
    )
    return with_columns(
        validate_races_for_storage(joined),
        race_row=when(
            is_valid, when(isnull("known"), expr(RACE_ROW)).otherwise(status_update)
        ),
        is_new="known IS NULL AND refused IS NULL",
        was_refused="refused IS NOT NULL",
        has_race=is_valid | col("known").isNotNull(),
        has_bet="has_bet IS NOT NULL",
        home_session="coalesce(known.session_id, refused.session_id, IF(known IS NULL, session_id, NULL))",
        market_name="names.market_name",
        event_name="names.event_name",
        **{
            name: f"IF(known.winner_selection_id IS NULL, {name}, known.{name})"
            for name in RESULT_COLUMNS
        },
    ).drop("names", "known", "refused", "violations")


class Revision(NamedTuple):
    """A run's previous rows for the markets it is reprocessing, and the keys of rows it may have quarantined."""

    own: StoredRows
    runners: DataFrame
    bets: DataFrame


def unless_stored(bets: DataFrame, stored: StoredRows) -> DataFrame:
    """Set ``is_taken`` only on bets whose ID is already stored, for jobs that share a market with other jobs."""
    stored_bet_ids = stored.bets.selectExpr("bet_id", "true AS is_taken")
    return bets.join(stored_bet_ids, "bet_id", "left").fillna({"is_taken": False})


def flag_taken_markets(bets: DataFrame) -> DataFrame:
    """Set ``is_taken`` on bets whose market already has a bet."""
    return with_columns(bets, is_taken="has_bet")


def build_record_changes(
    races: DataFrame,
    scored_runners: DataFrame,
    predictions: DataFrame,
    bets: DataFrame,
    stored: StoredRows,
    rule: BettingRule,
    revision: Revision | None = None,
) -> list[Change]:
    """Build the table changes for reconciled races, their scored runners, new predictions and flagged bets.

    ``races`` comes from :func:`reconcile_with_stored`. ``predictions`` should be clustered by range, as returned by
    :func:`build_new_predictions`. If a ``revision`` is given, ``stored`` must exclude the run's own previous rows.
    """

    def upsert_or_append(
        table: Table, df: DataFrame, previous_df: DataFrame | None
    ) -> Change:
        return upsert(table, df, previous_df) if revision else append(table, df)

    previous, previous_runners, previous_bets = revision or (
        StoredRows(None, None, None, None),
        None,
        None,
    )
    bets = bets.filter("NOT is_taken")
    all_bets = stored.bets.unionByName(BETS.conform(bets))
    documents = build_documents(
        with_columns(races, session_id="home_session"), all_bets, rule, by=["market_id"]
    )
    rejected_races = refused(
        with_violations(races.filter("NOT was_refused"), RACE_RULES)
    )
    return [
        upsert(
            RACE_DOCUMENTS,
            documents,
            revision
            and previous.races.unionByName(previous.refused_races.drop("violations")),
        ),
        upsert_or_append(
            FULL_PREDICTIONS, predictions, previous.predictions
        ).gathered(),
        upsert(
            RACES,
            races.filter("race_row IS NOT NULL").select("race_row.*"),
            previous.races,
        ),
        upsert_or_append(FULL_BETS, filter_storable_bets(bets), previous.bets),
        upsert(RACES.quarantine(), rejected_races, previous.refused_races),
        upsert(
            PREDICTIONS.quarantine(),
            refused(with_violations(scored_runners, PREDICTION_RULES)),
            previous_runners,
        ),
        upsert(
            FULL_BETS.quarantine(),
            refused(with_violations(bets, BET_RULES)),
            previous_bets,
        ),
    ]


@dataclass(frozen=True)
class Recording:
    """Reconciled races and their scored runners, for jobs that never revise their decisions."""

    store: Store
    stored: StoredRows
    races: DataFrame
    scored: DataFrame

    @classmethod
    def of(
        cls,
        store: Store,
        assembled_races: DataFrame,
        scorer: Scorer,
        markets: DataFrame | None = None,
    ) -> Recording:
        """Reconcile and score the races that have runners. ``markets`` is an optional cheaper source of their IDs."""
        assembled_races = assembled_races if markets else materialize(assembled_races)
        stored = StoredRows.read(store, within(markets or assembled_races, "market_id"))
        races = materialize(
            reconcile_with_stored(assembled_races.filter("num_runners > 0"), stored)
        )
        return cls(store, stored, races, materialize(score_races(races, scorer)))

    @property
    def headers(self) -> DataFrame:
        return self.races.drop("runners", "race_row")

    def with_standing(self, runners: DataFrame) -> DataFrame:
        """Add the ``has_race`` and ``has_bet`` flags of each runner's market."""
        return runners.join(
            self.races.select("market_id", "has_race", "has_bet"), "market_id"
        )

    def unless_stored(self, bets: DataFrame) -> DataFrame:
        return materialize(unless_stored(bets, self.stored))

    def changes(self, bets: DataFrame, rule: BettingRule) -> list[Change]:
        """Build the changes that persist the races, runners, documents and any bets not flagged ``is_taken``."""
        last_id = lit(self.store.last_id(PREDICTIONS))
        predictions = build_new_predictions(
            self.scored, self.stored.predictions, rule, last_id
        )
        return build_record_changes(
            self.races, self.scored, predictions, bets, self.stored, rule
        )
