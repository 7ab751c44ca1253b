"""Parse feed files from the landing zone, with one listing or snapshot per JSON line."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import first, from_json, struct

from trapline.functions.expressions import with_columns, named
from trapline.operators.joins import sifted
from trapline.operators.rows import repartition_by_row_count, union_by_name
from trapline.session import materialize
from trapline.sources.files import by_range
from trapline.sources.schemas import MARKET_BOOKS, MARKET_CATALOGUE, Table

# Fields that must be non-null for a line of each feed to be valid.
REQUIRED_FIELDS = {
    MARKET_CATALOGUE.name: ("listing_id", "session_id", "scan_ts", "market_id"),
    MARKET_BOOKS.name: ("snapshot_id", "market_id", "snapshot_ts"),
}


class ParsedFeed(NamedTuple):
    """A feed's deduplicated rows, with their occurrence count in ``copies``, and its invalid lines."""

    rows: DataFrame
    bad_lines: DataFrame


def bad_lines_table(feed: Table) -> Table:
    return Table(
        f"quarantined_{feed.name}_lines",
        ("line",),
        dict(line="string", reason="string"),
    )


def parse_lines(
    lines: DataFrame,
    feed: Table,
    slim: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> ParsedFeed:
    """Parse text lines (column ``value``) once with the feed's declared schema, and deduplicate. Blank lines are skipped.

    A line is invalid if it is not a JSON object of that schema or lacks a required field. Duplicates are detected from
    the ids alone, so unique records are rarely shuffled or written twice. ``slim`` may add columns and prune fields
    before the records are first materialized.
    """
    parsed = from_json(
        "value",
        f"{feed.ddl}, _damaged string",
        {"columnNameOfCorruptRecord": "_damaged"},
    )
    is_missing_field = " OR ".join(
        f"record.{name} IS NULL" for name in REQUIRED_FIELDS[feed.name]
    )
    validated = with_columns(
        with_columns(lines.filter("trim(value) <> ''"), record=parsed),
        reason=f"CASE WHEN record._damaged IS NOT NULL THEN 'NOT_PARSED' WHEN {is_missing_field} THEN 'NO_KEY' END",
    )
    payload_columns = named(
        line="IF(reason IS NULL, NULL, value)",
        record="IF(reason IS NULL, record, NULL)",
    )
    flattened = (
        validated.select("reason", *payload_columns)
        .select("reason", "line", "record.*")
        .drop("_damaged")
    )
    validated = materialize(slim(flattened))
    (key,) = feed.key
    records = validated.filter("reason IS NULL").drop("reason", "line")
    ids = repartition_by_row_count(records.select(key), validated.count(), key)
    possible_duplicates, unique_records = sifted(
        records, materialize(ids.groupBy(key).count().filter("count > 1")), key
    )
    dedup_aggs = named(record=first(struct(*records.columns)), copies="count(*)")
    deduplicated = (
        possible_duplicates.repartition(key)
        .groupBy(key)
        .agg(*dedup_aggs)
        .select("record.*", "copies")
    )
    return ParsedFeed(
        rows=union_by_name(
            with_columns(unique_records, copies="1L"),
            materialize(by_range(deduplicated, "market_id")),
        ),
        bad_lines=validated.filter("reason IS NOT NULL")
        .select("line", "reason")
        .distinct(),
    )
