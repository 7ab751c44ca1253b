"""Analyze races and results by track geometry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trapline.operators.tracks import trap_bias, with_tracks
from trapline.sources.schemas import PREDICTIONS, RACES, TRACKS
from trapline.sources.store import read_table


def _read_tracks(
    spark: SparkSession, data_dir: str, tracks_csv: str | None
) -> DataFrame:
    if tracks_csv is None:
        return read_table(spark, data_dir, TRACKS)
    # The CSV is maintained by hand, so fail fast on a changed header or a malformed number.
    return spark.read.csv(
        tracks_csv, TRACKS.ddl, header=True, enforceSchema=False, mode="FAILFAST"
    )


def races_with_tracks(
    spark: SparkSession, data_dir: str, *, tracks_csv: str | None = None
) -> DataFrame:
    """Enrich every race with run-up and first-bend metrics from the tracks table or a CSV file."""
    races = read_table(spark, data_dir, RACES).select("market_id", "venue")
    return with_tracks(races, _read_tracks(spark, data_dir, tracks_csv)).drop(
        "track_name"
    )


def trap_bias_by_track(
    spark: SparkSession, data_dir: str, *, tracks_csv: str | None = None
) -> DataFrame:
    """Measure whether traps win more often than their prices imply on tight bends or short run-ups."""
    return trap_bias(
        read_table(spark, data_dir, PREDICTIONS),
        _read_tracks(spark, data_dir, tracks_csv),
    )
