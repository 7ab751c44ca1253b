"""Track geometry lookup and trap bias analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trapline.functions.expressions import with_columns, named
from trapline.functions.names import normalize_track_name
from trapline.operators.joins import lookup_join
from trapline.operators.rows import earliest_per_key

TIGHT_BEND_THRESHOLD = 0.6
SHORT_RUNUP_THRESHOLD = 0.5


def with_tracks(df: DataFrame, tracks: DataFrame, how: str = "left") -> DataFrame:
    """Join track attributes on the normalized ``venue``. Tracks are deduplicated by name, keeping the lowest ID."""
    keyed_tracks = with_columns(
        tracks.withColumnRenamed("country", "track_country"),
        _track=normalize_track_name("track_name"),
    )
    lookup_df = earliest_per_key(keyed_tracks, ["_track"], ["track_id"])
    return lookup_join(
        with_columns(df, _track=normalize_track_name("venue")), lookup_df, "_track", how
    ).drop("_track")


def trap_bias(predictions: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compare actual wins with odds-implied wins by first-bend category, run-up category and trap."""
    venue_stats = (
        predictions.filter("won IS NOT NULL AND trap IS NOT NULL AND runner_odds > 0")
        .groupBy("venue", "trap")
        .agg(
            *named(
                runners="count(*)",
                wins="count_if(won)",
                implied="sum(1 / CAST(runner_odds AS DOUBLE))",
            )
        )
    )
    categorized_df = with_columns(
        with_tracks(venue_stats, tracks, "inner"),
        bend=f"""CASE first_bend_tightness_index >= {TIGHT_BEND_THRESHOLD}
                 WHEN true THEN 'tight' WHEN false THEN 'open' ELSE 'unknown' END""",
        runup=f"""CASE runup_index < {SHORT_RUNUP_THRESHOLD}
                  WHEN true THEN 'short' WHEN false THEN 'long' ELSE 'unknown' END""",
    )
    return categorized_df.groupBy("bend", "runup", "trap").agg(
        *named(
            runners="sum(runners)",
            wins="sum(wins)",
            win_rate="sum(wins) / sum(runners)",
            expected_wins="sum(implied)",
            win_ratio="sum(wins) / sum(implied)",
        )
    )
