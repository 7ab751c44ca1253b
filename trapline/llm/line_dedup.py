"""Boilerplate removal: drop lines that occur on many distinct sites."""

from __future__ import annotations

import math
from hashlib import md5
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_set,
    hll_sketch_agg,
    hll_sketch_estimate,
    xxhash64,
)

from trapline.functions.expressions import with_columns, named
from trapline.llm.corpus import ROW_KEY_EXPR, TEXT, map_texts
from trapline.operators.joins import (
    fits_broadcast,
    lookup_join,
    salted_join,
    apply_bloom_filter,
    sparse_join,
)
from trapline.operators.rows import union_by_name
from trapline.session import materialize

MIN_SITES = 10

# Log2 of the number of HyperLogLog registers. A sketch stays in sparse mode while a line occurs on few sites.
HLL_PRECISION_BITS = 10

# Lines whose estimated site count is within this many standard errors of the threshold are counted exactly.
MARGIN_STD_ERRORS = 6

# Number of hashes that fit in a sorted array in the memory taken by one row of a broadcast table.
HASHES_PER_ROW = 8

SPLIT_LINES_EXPR = r"split(text, '\n', -1)"


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank line: ``row_key``, ``site``, ``place`` (the line index) and ``line_hash``."""
    lines = documents.selectExpr(ROW_KEY_EXPR, "*").selectExpr(
        "row_key", "site", f"posexplode({SPLIT_LINES_EXPR}) AS (place, line)"
    )
    trimmed = with_columns(lines, line=r"btrim(line, ' \t\r')").filter("line != ''")
    return trimmed.selectExpr(
        "row_key", "site", "place", "unhex(md5(line)) AS line_hash"
    )


def _assign_duplicates_to_first_site(occurrences: DataFrame) -> DataFrame:
    """Move all the copies of a text to the first of their sites. A mirrored article is not boilerplate."""
    keyed = with_columns(occurrences, text_hash="row_key.text_hash")
    site_bounds = keyed.groupBy("text_hash").agg(
        *named(home="min(struct(site))", last="max(struct(site))")
    )
    joined = lookup_join(
        keyed,
        materialize(site_bounds.filter("home != last").drop("last")),
        "text_hash",
        "left",
    )
    return joined.selectExpr("line_hash", "IF(home IS NULL, site, home.site) AS site")


def find_boilerplate_lines(
    occurrences: DataFrame,
    min_sites: int = MIN_SITES,
    sketch_bits: int = HLL_PRECISION_BITS,
) -> DataFrame:
    """Return the ``line_hash`` values that occur with at least ``min_sites`` distinct values of ``site``.

    HyperLogLog sketches are partially aggregated in each task, so even a line on a billion pages shuffles only one
    small sketch per task. An exact distinct count is computed only for lines whose estimate is near the threshold.
    """
    error_margin = MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    lower_bound = math.floor(min_sites * (1 - error_margin))
    upper_bound = math.ceil(min_sites * (1 + error_margin))
    # Hash first so that null and the empty string each count as one site; the sketch would otherwise skip both.
    estimate = hll_sketch_estimate(hll_sketch_agg(xxhash64("site"), sketch_bits))
    candidates = materialize(
        occurrences.groupBy("line_hash")
        .agg(estimate.alias("sites"))
        .filter(f"sites >= {lower_bound}")
    )
    borderline = lookup_join(
        occurrences,
        candidates.filter(f"sites <= {upper_bound}"),
        "line_hash",
        "left_semi",
    )
    exact_counts = (
        borderline.select("line_hash", "site")
        .distinct()
        .groupBy("line_hash")
        .agg(*named(sites="count(*)"))
    )
    return (
        candidates.filter(f"sites > {upper_bound}")
        .unionByName(exact_counts.filter(f"sites >= {min_sites}"))
        .select("line_hash")
    )


def _remove_lines_by_broadcast(texts: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Broadcast the boilerplate hashes and remove matching lines within each partition."""
    hashes = np.sort(boilerplate.toArrow()["line_hash"].to_numpy().astype("S16"))
    broadcast_hashes = texts.sparkSession.sparkContext.broadcast(hashes)

    def remove_lines(batch: pa.Array) -> list[dict]:
        sorted_hashes = broadcast_hashes.value
        split_texts = [
            text.split(b"\n") for text in batch.cast(pa.large_binary()).to_pylist()
        ]
        line_hashes = np.array(
            [
                md5(line.strip(b" \t\r")).digest()
                for lines in split_texts
                for line in lines
            ],
            "S16",
        )
        keep_mask = iter(
            (
                np.searchsorted(sorted_hashes, line_hashes)
                == np.searchsorted(sorted_hashes, line_hashes, side="right")
            ).tolist()
        )
        filtered = (
            (len(lines), list(compress(lines, keep_mask))) for lines in split_texts
        )
        return [
            dict(text=b"\n".join(lines), n_lines=count, n_removed=count - len(lines))
            for count, lines in filtered
        ]

    return map_texts(
        texts, remove_lines, "cut struct<text:string,n_lines:long,n_removed:long>"
    ).select("doc_id", "cut.*")


def _remove_lines_by_join(texts: DataFrame, matched_lines: DataFrame) -> DataFrame:
    """Join each affected text to the indices of its boilerplate lines and remove those lines."""
    removals = materialize(
        matched_lines.groupBy("row_key").agg(collect_set("place").alias("cuts"))
    )
    keyed = texts.selectExpr(ROW_KEY_EXPR, "text")
    unmatched = sparse_join(keyed, removals.select("row_key"), "row_key", "left_anti")
    annotated = union_by_name(
        unmatched,
        salted_join(
            apply_bloom_filter(keyed, removals, "row_key"), removals, "row_key"
        ),
    )
    remaining_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), cuts), place -> lines[place])"
    return with_columns(annotated, lines=SPLIT_LINES_EXPR).selectExpr(
        "row_key.doc_id",
        rf"IF(cuts IS NULL, text, array_join({remaining_lines_expr}, '\n')) AS text",
        "CAST(size(lines) AS BIGINT) AS n_lines",
        "CAST(coalesce(array_size(cuts), 0) AS BIGINT) AS n_removed",
    )


def remove_boilerplate_lines(
    documents: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = HLL_PRECISION_BITS,
) -> DataFrame:
    """Remove every line that occurs on at least ``min_sites`` sites from the documents (``doc_id``, ``text``).

    ``site`` is a column name or SQL expression. Lines are split on line feeds and compared after trimming spaces, tabs
    and carriage returns. Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines`` and
    ``n_removed``. Only hashes are shuffled, unless there are millions of distinct boilerplate lines, in which case the
    affected texts are shuffled too. Identical texts together count as a single site.

    Blank lines are always kept, as are lines on fewer than ``min_sites`` sites, however often they repeat. The
    threshold is inclusive. A null text is treated as one blank line, and a text containing only boilerplate becomes
    empty. A null site counts as one site. Duplicate rows add no sites and get identical results, null ids are
    preserved, texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    if min_sites < 2:
        raise ValueError("a line must be on at least two sites to be boilerplate")
    texts = documents.selectExpr("doc_id", TEXT, f"CAST({site} AS STRING) AS site")
    occurrences = materialize(_explode_lines(texts))
    boilerplate = materialize(
        find_boilerplate_lines(
            _assign_duplicates_to_first_site(occurrences), min_sites, sketch_bits
        )
    )
    if fits_broadcast(math.ceil(boilerplate.count() / HASHES_PER_ROW)):
        return _remove_lines_by_broadcast(texts.drop("site"), boilerplate)
    return _remove_lines_by_join(
        texts, lookup_join(occurrences, boilerplate, "line_hash", "left_semi")
    )
