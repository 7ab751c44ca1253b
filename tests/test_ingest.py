import json

from tests.rows import at, listing, snapshot
from tests.support import assert_same_rows, index_by_key, records
from trapline.plans.ingest import PRICE_TICKS, ingest_books, ingest_catalogue
from trapline.plans.markets import assemble_runners
from trapline.sources.landing import bad_lines_table
from trapline.sources.schemas import MARKET_BOOKS, MARKET_CATALOGUE
from trapline.sources.store import read_table

# Intentionally malformed lines, mapped to their expected rejection reasons.
MALFORMED_LINES = {
    '{"market_id": "1.1", "runners": [{': "NOT_PARSED",
    "not json": "NOT_PARSED",
    '{"runners": 7}': "NOT_PARSED",
    "{}": "NO_KEY",
}


def write_landing_files(landing_dir, rows) -> str:
    landing_dir.mkdir()
    lines = [json.dumps(row, default=lambda ts: ts.isoformat()) for row in rows]
    (landing_dir / "feed.jsonl").write_text(
        "\n".join([*lines, "", *MALFORMED_LINES, *MALFORMED_LINES])
    )
    return str(landing_dir)


def test_ingests_raw_feeds_into_tables_for_downstream_jobs(spark, tmp_path, out):
    valid_listing = listing(1, scanned=-10.000001, market_name=' Line\nbreak "é" ')
    listings = [
        valid_listing,
        valid_listing,
        listing(2, "a", event_info=None),
        listing(3, "b", venue=None),
        listing(4, "c", market_start_time="TBC", runners=None),
        listing(5, "d", dogs=()),
    ]
    books = [
        snapshot(1),
        snapshot(1),
        snapshot(2, taken=5, prices=(None, 8.0)),
        snapshot(3, "unlisted"),
    ]
    catalogue_dir = write_landing_files(tmp_path / "catalogue", listings)
    books_dir = write_landing_files(tmp_path / "books", books)
    for _ in range(2):
        outcomes_df = ingest_catalogue(spark, catalogue_dir, out)
        price_ranges_df = ingest_books(spark, books_dir, out)

    assert index_by_key(outcomes_df, "listing_id", "outcome", "copies") == {
        1: ("ACCEPTED", 2),
        2: ("NO_EVENT", 1),
        3: ("NO_VENUE", 1),
        4: ("BAD_TIME", 1),
        5: ("NO_RUNNERS", 1),
    }
    assert_same_rows(
        read_table(spark, out, MARKET_CATALOGUE),
        MARKET_CATALOGUE.of(spark, [valid_listing]),
    )
    quarantined = index_by_key(
        read_table(spark, out, MARKET_CATALOGUE.quarantine()),
        "listing_id",
        "violations",
    )
    assert quarantined.keys() == {2, 3, 4, 5} and quarantined[4] == [
        "BAD_TIME",
        "NO_RUNNERS",
    ]
    for table in (MARKET_CATALOGUE, MARKET_BOOKS):
        assert (
            index_by_key(
                read_table(spark, out, bad_lines_table(table)), "line", "reason"
            )
            == MALFORMED_LINES
        )

    assert index_by_key(
        price_ranges_df, "selection_id", "ticks", "priced_ticks", "last_ts", "max_price"
    ) == {
        1: (2, 1, at(5), 2.5),
        2: (2, 2, at(5), 8.0),
        3: (1, 1, at(-2), 15.0),
    }
    assert {
        (tick["status"], tick["runner_status"])
        for tick in records(read_table(spark, out, PRICE_TICKS))
    } == {("OPEN", "ACTIVE")}
    assert index_by_key(assemble_runners(spark, out), "trap", "ltp") == {
        1: 2.5,
        2: 7.5,
        3: 15.0,
    }
