"""Generate the bet analysis and strategy optimisation reports."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from trapline.config import (
    MIN_BETS_TO_ASSESS,
    MIN_BETS_TO_REEVALUATE,
    MIN_BETS_TO_REPORT,
)
from trapline.operators.findings import (
    FINDINGS,
    build_calibration_findings,
    compare_segments,
    build_segment_findings,
)
from trapline.operators.search import build_placed_wagers, with_field_size
from trapline.session import materialize
from trapline.sources.schemas import BETS, PREDICTIONS, RACES
from trapline.sources.store import Store, replace

Findings = Mapping[str, list[dict]]

# Maps each report's (file name, title) to its {section: heading} mapping.
REPORTS = {
    ("bet_analysis.md", "Bet analysis"): {
        "overview": "Overall result",
        "venues": "Best venues",
        "thresholds": "Return by probability threshold",
        "calibration": "Calibration warnings",
    },
    ("strategy_optimisation.md", "Strategy optimisation"): {
        "search": "Strategies found",
        "exceptional": "Exceptional segments",
        "leaders": "Best strategies with enough bets",
        "former_leaders": "The best strategies of the previous analysis",
        "confirmed": "Profitable both before and since the previous analysis",
        "recommendations": "Recommendations",
    },
}

HEADERS = {
    "subject": "Subject",
    "threshold_pct": "From %",
    "bets": "Bets",
    "wins": "Wins",
    "profit": "Profit",
    "roi_pct": "Return %",
    "previous_bets": "Bets before",
    "previous_roi_pct": "Return before %",
    "roi_since_pct": "Return since %",
    "remark": "Remark",
}


def generate_recommendations(findings: Findings) -> Iterator[tuple[str, str]]:
    """Yield (subject, recommendation) pairs based on the findings."""
    if not findings["overview"] or findings["overview"][0]["bets"] < MIN_BETS_TO_ASSESS:
        yield "sample", f"Collect at least {MIN_BETS_TO_ASSESS} settled bets before judging anything."
    for row in findings["overview"]:
        if row["bets"] >= MIN_BETS_TO_REEVALUATE and row["profit"] < 0:
            yield row[
                "subject"
            ], f"Re-evaluate: {row['bets']} bets have lost {-row['profit']}."
    roi_curve = [
        row
        for row in findings["thresholds"]
        if row["bets"] >= MIN_BETS_TO_REPORT and row["roi_pct"] is not None
    ]
    if roi_curve and roi_curve[-1]["roi_pct"] < roi_curve[0]["roi_pct"]:
        best_threshold = max(roi_curve, key=lambda row: row["roi_pct"])["threshold_pct"]
        yield "thresholds", f"Go no higher than {best_threshold}%: the bets that the model was surest of returned less."
    if any(
        row["remark"].startswith("overconfident") for row in findings["calibration"]
    ):
        yield "model", "Recalibrate: runners win less often than the model says."
    former_leader_remarks = [row["remark"] for row in findings["former_leaders"]]
    if former_leader_remarks.count("faded") > former_leader_remarks.count("held up"):
        yield "leaders", "Do not chase the highest returns: most of last time's leaders have lost since."
    for row in findings["confirmed"]:
        yield row[
            "subject"
        ], f"Favour from {row['threshold_pct']}%: it has also paid since it was found."


def _format_cell(value: object) -> str:
    if isinstance(value, float | Decimal):
        return f"{value:+.2f}" if isinstance(value, Decimal) else f"{value:+.1f}"
    return "" if value is None else " ".join(str(value).replace("|", "\\|").split())


def render_report(
    title: str, sections: Mapping[str, str], findings: Findings, period: str
) -> str:
    """Render a report as Markdown."""
    lines = [f"# {title}", "", period]
    for section, heading in sections.items():
        rows = findings[section]
        columns = [name for name in HEADERS if any(row.get(name) for row in rows)]
        table = [[HEADERS[name] for name in columns], ["---"] * len(columns)]
        table += [[_format_cell(row.get(name)) for name in columns] for row in rows]
        lines += [
            "",
            f"## {heading}",
            "",
            *([f"| {' | '.join(cells)} |" for cells in table] if rows else ["None."]),
        ]
    return "\n".join(lines) + "\n"


def strategy_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    previous_as_of: datetime | None = None,
    days_between: int = 14,
    top_n: int = 10,
) -> DataFrame:
    """Write the bet analysis and strategy optimisation reports, and return their findings.

    Findings are compared with the previous analysis, which covers bets placed up to ``previous_as_of``. This defaults
    to the as-of time of the last report in the output directory, or else ``days_between`` days before the latest bet.
    Reports are written to ``reports/<version>/`` as Markdown, and findings to the ``strategy_findings`` table.
    """
    store = Store(spark, output_dir, data_dir)
    wagers = build_placed_wagers(store.require(BETS))
    as_of = wagers.selectExpr(
        "coalesce(max(placed_time), TIMESTAMP_NTZ '1970-01-01')"
    ).first()[0]
    previous_as_of = (
        previous_as_of
        or store.read(FINDINGS)
        .filter(f"as_of < TIMESTAMP_NTZ '{as_of}'")
        .selectExpr("max(as_of)")
        .first()[0]
        or as_of - timedelta(days=days_between)
    )
    segments = materialize(
        compare_segments(with_field_size(wagers, store.require(RACES)), previous_as_of)
    )
    findings_df = build_segment_findings(segments, top_n).unionByName(
        build_calibration_findings(store.require(PREDICTIONS), top_n)
    )

    findings = {section: [] for sections in REPORTS.values() for section in sections}
    for row in sorted(findings_df.collect(), key=lambda row: row.place):
        findings[row.section].append(row.asDict())
    findings["recommendations"] = [
        dict(
            section="recommendations",
            place=position,
            subject=subject,
            remark=recommendation,
        )
        for position, (subject, recommendation) in enumerate(
            generate_recommendations(findings), start=1
        )
    ]

    rows = [{**row, "as_of": as_of} for section in findings.values() for row in section]
    store.commit(replace(FINDINGS, FINDINGS.of(spark, rows)))
    period = f"Settled bets placed up to {as_of:%Y-%m-%d %H:%M}, against those up to {previous_as_of:%Y-%m-%d %H:%M}."
    for (file_name, title), sections in REPORTS.items():
        store.folder.create_text(
            f"reports/{store.version}/{file_name}",
            render_report(title, sections, findings, period),
        )
    return store.read(FINDINGS)
