"""Parse race distance, race grade and runner trap, which the exchange provides only as free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, regexp_extract

from trapline.functions.expressions import ColumnExpr, column

UNKNOWN = "Unknown"
DEFAULT_DISTANCE = 450

# Exclusive upper bound of each distance class, in metres. Longer races are classed as 'stay'.
DISTANCE_CLASSES = {"sprint": 300, "standard": 500, "middle": 650}

# (regex, grade) pairs in order of precedence; # is a placeholder for the capture group.
# The first four match anywhere in the text; the rest match only whole words.
UNANCHORED_GRADE_PATTERNS = (
    (r"Gr(\d+/\d+)", "Gr#"),
    (r"Gr\s*(\d+)", "Grade#"),
    (r"Grade\s*(\d+/\d+)", "Gr#"),
    (r"Grade\s*(\d+)", "Grade#"),
)
GRADE_WORD_PATTERNS = (
    (r"Mdn|Maiden", "Mdn"),
    (r"Nvc|Novice|Nov", "Novice"),
    (r"Heat|HT", "Heat"),
    (r"Juvenile|Juv", "Juvenile"),
    (r"A(\d\d?)", "A#"),
    (r"D(\d)", "D#"),
    (r"C(\d)", "C#"),
    (r"G([567])", "G#"),
    (r"M(\d)", "M#"),
    (r"P(\d)", "P#"),
    (r"(OR\d*)", "#"),
    (r"HC", "HC"),
    (r"Rest|Restricted|RST", "Rest"),
)

WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"
NOVEMBER_DATE_PATTERN = r"(?i)\b\d\d?(?:st|nd|rd|th)?\s+Nov\b"
NAME_PREFIX_PATTERN = r"\A\d+\.\s*(?=\S)"


def extract_distance_metres(market_name: ColumnExpr) -> Column:
    """Extract the first number directly followed by 'm' in a market name, falling back to ``DEFAULT_DISTANCE``."""
    parsed_distance = regexp_extract(
        column(market_name), r"(?<!\d)(\d++)m", 1
    ).try_cast("int")
    return coalesce(parsed_distance, lit(DEFAULT_DISTANCE))


def distance_class(distance: str) -> Column:
    branches = " ".join(
        f"WHEN {distance} < {upper_bound} THEN '{name}'"
        for name, upper_bound in DISTANCE_CLASSES.items()
    )
    return expr(f"CASE {branches} WHEN {distance} IS NOT NULL THEN 'stay' END")


def _whole_word_pattern(pattern: str) -> str:
    return f"(?<!{WORD_CHAR_PATTERN})(?:{pattern})(?!{WORD_CHAR_PATTERN})"


def has_grade(text: str) -> str:
    """Return a SQL predicate that is true if any grade pattern matches ``text``; false for null input."""
    unanchored_regex, word_regex = (
        "|".join(pattern for pattern, _ in patterns)
        for patterns in (UNANCHORED_GRADE_PATTERNS, GRADE_WORD_PATTERNS)
    )
    return f"coalesce({text} RLIKE r'(?i){unanchored_regex}|{_whole_word_pattern(word_regex)}', false)"


def extract_grade(text: str) -> str:
    """Return a SQL expression that extracts the grade from ``text`` using the first case-insensitive pattern match."""
    branches = []
    for pattern, grade in (
        *UNANCHORED_GRADE_PATTERNS,
        *((_whole_word_pattern(word), grade) for word, grade in GRADE_WORD_PATTERNS),
    ):
        regex = f"r'(?i){pattern}'"
        suffix_expr = (
            f" || regexp_extract({text}, {regex}, 1)" if grade.endswith("#") else ""
        )
        branches.append(
            f"WHEN {text} RLIKE {regex} THEN '{grade.removesuffix('#')}'{suffix_expr}"
        )
    return f"CASE {' '.join(branches)} ELSE '{UNKNOWN}' END"


def strip_november_dates(text: str) -> str:
    """Return a SQL expression that removes dates such as '27th Nov', which would otherwise match the Novice grade."""
    return f"regexp_replace({text}, r'{NOVEMBER_DATE_PATTERN}', '')"


def parse_listed_runners(runners: str) -> str:
    """Return a SQL expression that parses a listing's runners into an array of structs.

    Each struct has the fields ``selection_id, pos, runner_name, trap, trap_source``.
    Any non-empty trap value in the metadata takes precedence, even if it is invalid. Otherwise the
    trap is parsed from the numeric prefix of a name such as '3. Fast Dog', and the prefix is stripped.
    """
    runner_structs = f"""transform({runners}, runner -> struct(
        runner.selection_id AS selection_id,
        runner.runner_name AS name,
        CASE WHEN runner.metadata['CLOTH_NUMBER'] <> '' THEN runner.metadata['CLOTH_NUMBER']
             WHEN runner.metadata['STALL_DRAW'] <> '' THEN runner.metadata['STALL_DRAW'] END AS stated,
        runner.runner_name RLIKE r'{NAME_PREFIX_PATTERN}' AS numbered))"""
    return rf"""transform({runner_structs}, (clue, pos) -> struct(
        clue.selection_id AS selection_id,
        pos AS pos,
        IF(clue.stated IS NULL AND clue.numbered, regexp_replace(clue.name, r'{NAME_PREFIX_PATTERN}', ''), clue.name)
            AS runner_name,
        CASE WHEN clue.stated IS NOT NULL THEN try_cast(regexp_substr(clue.stated, r'\A\d+\z') AS INT)
             WHEN clue.numbered THEN nullifzero(try_cast(substring_index(clue.name, '.', 1) AS INT)) END AS trap,
        CASE WHEN clue.stated IS NOT NULL THEN 'metadata' WHEN clue.numbered THEN 'name' ELSE 'none' END
            AS trap_source))"""


def normalize_track_name(name: str) -> str:
    """Return a SQL expression that normalizes a venue or track name for use as a join key."""
    return f"replace(lower({name}), ' ', '')"
