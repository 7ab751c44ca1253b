"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were substituted."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, regexp_extract_all

from trapline.functions.expressions import with_columns, named
from trapline.llm.corpus import ROW_KEY_EXPR, without
from trapline.operators.joins import (
    fits_broadcast,
    choose_join_by_count,
    lookup_join,
    salted_join,
    apply_bloom_filter,
)
from trapline.session import materialize

# Scripts written without spaces: Thai, Lao, Myanmar, Khmer, kana and Han.
UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"

# Letters of all other scripts. WORD_PATTERN tries Latin-1 letters first because that character class is a table lookup.
LETTER_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}]]"
WORD_PATTERN = f"[{''.join(filter(str.isalpha, map(chr, range(256))))}]++{LETTER_PATTERN}*+|{LETTER_PATTERN}++"

# A token is a word, a number, a single unit symbol or unspaced-script character, or an operator between numbers.
TOKEN_PATTERN = rf"{WORD_PATTERN}|[0-9]++(?:[.,][0-9]++)*+|[%$€£¥°{UNSPACED_SCRIPT_RANGES}]|[-+*/=^<>×÷−](?<=[0-9)] ?.)(?= ?[0-9(])"

# Punctuation that ends a multi-word name or number. Excludes the full stop after a title or an initial.
CLAUSE_BOUNDARY_PATTERN = (
    r"[,;:!?\n]|\.(?:(?<=[a-z]{4}\.)|(?<!\b(?:\p{Lu}|Mr|Mrs|Ms|Dr|St|Prof)\.))"
)

# English words and symbols that map to the NUMBER and UNIT placeholders.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()
UNITS = """
    % $ € £ ¥ ° percent degree degrees cent cents dollar dollars euro euros pound pounds yen
    mm cm m km millimeter millimeters centimeter centimeters meter meters kilometer kilometers
    millimetre millimetres centimetre centimetres metre metres kilometre kilometres
    inch inches ft foot feet yard yards mile miles mph
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs ton tons
    ml liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
""".split()

# English pronouns, which change along with a name. They are not checked as slots: "her" may map to both "him" and "his".
PRONOUNS = (
    "he him his himself she her hers herself they them their theirs themselves".split()
)

# Token type codes that replace token hashes in a template.
STOP, NUMBER, NAME, UNIT, PRONOUN = range(5)


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for contamination matching.

    Matching uses n-grams of ``window`` tokens. A shorter item is a single n-gram, and an item with fewer than
    ``min_template_tokens`` only matches literally. A document must cover at least ``min_tokens`` or ``min_share`` of
    an item. A match counts if at least ``min_consistency`` of its slots agree with a single substitution mapping.
    """

    window: int = 8
    min_template_tokens: int = 5
    min_tokens: int = 13
    min_share: float = 0.6
    min_consistency: float = 0.8

    def __post_init__(self) -> None:
        if min(self.window, self.min_template_tokens) < 1:
            raise ValueError("windows and templates need at least one token")


def _is_placeholder(token: str) -> str:
    return f"{token} BETWEEN {NUMBER} AND {UNIT}"


def _hash_list_sql(words: list[str]) -> str:
    return ", ".join(f"xxhash64('{word.upper()}')" for word in words)


def _canonicalize(texts: DataFrame, key: str) -> DataFrame:
    """Tokenize each text into ``literal`` (case-folded token hashes), a ``template`` and its slot values (``fillings``).

    Any capitalised word is treated as a name regardless of position, so a passage's template does not depend on its
    context. Consecutive names or numbers collapse into one slot, and ``ends`` holds the position of the last literal
    token of each template element.
    """
    # Clause boundaries are extracted as empty tokens.
    tokens = texts.select(
        key,
        regexp_extract_all(
            "text", lit(f" ?+(?:({TOKEN_PATTERN})|{CLAUSE_BOUNDARY_PATTERN})"), 1
        ).alias("tokens"),
    )
    hashed = with_columns(
        tokens, hashes="transform(tokens, token -> xxhash64(upper(token)))"
    )
    is_capitalised = "IF(token < '~', token >= 'A' AND token < '[', ascii(token) != ascii(lower(token)))"
    placeholder = f"""CASE
        WHEN token < ':' AND (token = '' OR token >= '0') THEN IF(token = '', {STOP}, {NUMBER})
        WHEN word NOT IN ({_hash_list_sql(NUMBER_WORDS + UNITS + PRONOUNS)}) THEN IF({is_capitalised}, {NAME}, word)
        WHEN word IN ({_hash_list_sql(NUMBER_WORDS)}) THEN {NUMBER}
        WHEN word IN ({_hash_list_sql(UNITS)}) THEN {UNIT}
        ELSE IF({is_capitalised}, {NAME}, {PRONOUN}) END"""
    classified = with_columns(
        hashed, kinds=f"zip_with(tokens, hashes, (token, word) -> {placeholder})"
    )
    slot_continues = f"kind BETWEEN {NUMBER} AND {NAME} AND kind <=> get(kinds, i + 1)"
    # A name is identified by its last word, and a number by its last two.
    slot_value = f"IF(kind = {NUMBER} AND get(kinds, i - 1) = {NUMBER}, xxhash64(hashes[i - 1], hashes[i]), hashes[i])"
    filled_template = f"transform(kinds, (kind, i) -> IF({_is_placeholder('kind')}, IF({slot_continues}, {STOP}, {slot_value}), kind))"
    end_flags = f"array_compact(transform(kinds, (kind, i) -> IF(kind = {STOP}, NULL, NOT ({slot_continues}))))"
    return classified.selectExpr(
        key,
        "array_remove(hashes, xxhash64('')) AS literal",
        f"filter(kinds, (kind, i) -> IF({slot_continues}, false, kind != {STOP})) AS template",
        f"array_remove({filled_template}, {STOP}L) AS fillings",
        f"array_compact(transform({end_flags}, (ends_here, i) -> IF(ends_here, i + 1, NULL))) AS ends",
    )


def _build_ngram_windows(canonical: DataFrame, widths: str) -> DataFrame:
    """Explode the literal and template forms into n-grams of the given widths, with ``start``, ``pattern`` and ``fillers``.

    ``pattern`` is the n-gram's hash and ``fillers`` holds its literal values. Outer generators stop Spark from
    inferring a filter that would tokenize each text a second time.
    """
    forms_expr = "array(struct(false AS a, literal AS b, literal AS c), struct(true AS a, template AS b, fillings AS c))"
    forms = canonical.selectExpr(
        "*", f"inline_outer({forms_expr}) AS (is_template, form, filled)"
    )
    with_width = with_columns(forms, width=f"explode_outer({widths})")
    with_start = with_columns(
        with_width,
        start="explode_outer(IF(size(form) >= width, sequence(1, size(form) - width + 1), NULL))",
    )
    pattern = "xxhash64(is_template, slice(form, start, width))"
    return with_columns(
        with_start, pattern=pattern, fillers="slice(filled, start, width)"
    )


def _build_benchmark_windows(
    benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Build the benchmark's n-gram windows, each with the ``span`` of item tokens it covers.

    Template windows that are very short or mostly slots would match any numeric table, so only their literal form is kept.
    """
    items = _canonicalize(
        benchmark.selectExpr(
            "struct(item_id, xxhash64(text) AS text_hash) AS item", "text"
        ),
        "item",
    )
    windows = _build_ngram_windows(
        materialize(items).filter("size(literal) > 0"),
        f"array(least({settings.window}, size(form)))",
    )
    span_start = "IF(is_template, coalesce(get(ends, start - 2), 0) + 1, start)"
    windows = windows.selectExpr(
        "pattern",
        "item",
        "is_template",
        "size(literal) AS item_tokens",
        "start AS item_start",
        f"struct({span_start} AS first, IF(is_template, ends[start + width - 2], start + width - 1) AS last) AS span",
        "fillers AS item_fillers",
        "slice(form, start, width) AS item_form",
    )
    slot_count = f"size(filter(item_form, token -> {_is_placeholder('token')}))"
    is_selective = f"NOT is_template OR size(item_form) >= greatest({settings.min_template_tokens}, 2 * {slot_count})"
    return materialize(windows.distinct()).filter(is_selective)


def _find_matching_windows(
    documents: DataFrame, item_windows: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return the document windows that match a benchmark window.

    If the patterns are too large to broadcast, a Bloom filter drops most non-matching windows before the shuffle.
    """
    widths = [
        row[0]
        for row in item_windows.selectExpr("size(item_fillers)").distinct().collect()
    ]
    canonical = _canonicalize(documents.selectExpr(ROW_KEY_EXPR, "text"), "row_key")
    windows = _build_ngram_windows(
        canonical, f"array({', '.join(map(str, sorted(widths) or [settings.window]))})"
    )
    windows = windows.select("row_key", "start", "pattern", "fillers")
    patterns = item_windows.select("pattern")
    if fits_broadcast(patterns.count()):
        return windows.join(broadcast(patterns), "pattern", "left_semi")
    return salted_join(
        materialize(apply_bloom_filter(windows, patterns, "pattern")),
        patterns.distinct(),
        "pattern",
        "left_semi",
    )


def _compute_match_signatures(hits: DataFrame) -> DataFrame:
    """Compute a match signature (``excerpt``) per ``row_key`` by hashing its hits and their relative offsets.

    The signature fully determines a document's result. Each collected set holds the hits of a single document, so it
    grows no faster than that document's token arrays.
    """
    sorted_hits = (
        "array_sort(collect_set(struct(start, xxhash64(pattern, fillers) AS content)))"
    )
    relative_hashes = (
        "transform(marks, mark -> xxhash64(mark.start - marks[0].start, mark.content))"
    )
    hits_per_document = hits.groupBy("row_key").agg(*named(marks=sorted_hits))
    return hits_per_document.selectExpr(
        "row_key", f"unhex(md5(array_join({relative_hashes}, ' '))) AS excerpt"
    )


def _align_matches(matches: DataFrame) -> DataFrame:
    """Merge windows that align an item with an ``excerpt`` at the same offset, and score their slot consistency.

    Returns the ``spans`` covered in the item, ``consistency`` and ``is_refilled``. Two slots conflict if they have the
    same value in the item but different values in the document. All collected sets are bounded by the item's length.
    """
    exploded = with_columns(matches, shift="start - item_start").selectExpr(
        "*", "posexplode(fillers) AS (i, filler)"
    )
    tokens = with_columns(
        exploded,
        place="item_start + i",
        original="item_fillers[i]",
        is_slot=_is_placeholder("item_form[i]"),
    )

    def count_distinct_in_slots(expr: str) -> str:
        return f"size(collect_set(IF(is_slot, {expr}, NULL)))"

    conflict_count = f"({count_distinct_in_slots('xxhash64(original, filler)')} - {count_distinct_in_slots('original')})"
    aggregations = named(
        spans="collect_set(span)",
        consistency=f"1 - {conflict_count} / greatest(1, {count_distinct_in_slots('place')})",
        is_refilled="any(is_slot AND original != filler)",
    )
    return tokens.groupBy("excerpt", "item", "item_tokens", "is_template", "shift").agg(
        *aggregations
    )


def _find_leaked_items(matches: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return one row per ``excerpt`` and leaked ``item``, with ``matched_tokens`` and ``is_refilled``."""
    consistent = _align_matches(matches).filter(
        col("consistency") >= settings.min_consistency
    )
    spans = consistent.selectExpr(
        "excerpt", "item", "item_tokens", "is_refilled", "inline(spans)"
    )
    positions = with_columns(spans, place="explode(sequence(first, last))").groupBy(
        "excerpt", "item", "item_tokens"
    )
    coverage = positions.agg(
        *named(
            matched_tokens="size(collect_set(place))", is_refilled="any(is_refilled)"
        )
    )
    return coverage.filter(
        f"matched_tokens >= least({settings.min_tokens}, {settings.min_share} * item_tokens)"
    )


def _find_contaminated_rows(
    documents: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return each contaminated ``row_key`` with its ``items``, highest matched token count (``best``) and ``is_refilled``.

    Only one representative document per match signature is joined to the items. A phrase shared by many documents
    and items is therefore aligned once per item rather than once per document-item pair.
    """
    item_windows = _build_benchmark_windows(benchmark, settings)
    hits = materialize(_find_matching_windows(documents, item_windows, settings))
    signatures = materialize(_compute_match_signatures(hits))
    representatives = materialize(
        signatures.groupBy("excerpt").agg(*named(row_key="min(row_key)"))
    )
    windows = lookup_join(hits, representatives, "row_key").drop("row_key").distinct()
    # An item window holds two arrays, so count it as several narrow rows when choosing the join strategy.
    join = choose_join_by_count(item_windows.count() * max(1, settings.window // 4))
    leaks = _find_leaked_items(
        join(windows, item_windows, "pattern"), settings
    ).groupBy("excerpt")
    leaks = leaks.agg(
        *named(
            items="collect_set(item)",
            best="max(matched_tokens)",
            is_refilled="any(is_refilled)",
        )
    )
    return salted_join(signatures, leaks, "excerpt").drop("excerpt")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Find benchmark items (``item_id``, ``text``) in documents (``doc_id``, ``text``).

    Numbers, names and units are replaced by typed placeholders. N-grams of the resulting templates are hash-joined,
    along with literal n-grams, which are insensitive to case, punctuation and spacing. A slot may span several words,
    operators between numbers are tokens, unspaced scripts are tokenized by character, and pronouns may change along
    with a name. Substitutions must be consistent: each name or number in the item maps to a single value in the
    document. Items of any length can match in full. Returns one row per input row: ``doc_id``, ``contaminated``, the
    matched ``item_ids``, ``matched_tokens`` for the best match, and ``reparameterised`` (whether any slot value
    changed). Uses only built-in Spark functions and shuffles only matches.

    Null and empty documents are clean, and null and empty items match nothing. Texts are never truncated. Duplicate
    rows get identical results, duplicate items count once, and tied items are all listed. Null ids on either side
    are preserved. Other columns are ignored. An empty benchmark marks every document clean, and empty input gives
    empty output.
    """
    row_keys = materialize(documents.selectExpr(ROW_KEY_EXPR))
    return salted_join(
        row_keys,
        _find_contaminated_rows(documents, benchmark, settings),
        "row_key",
        "left",
    ).selectExpr(
        "row_key.doc_id",
        "items IS NOT NULL AS contaminated",
        "coalesce(array_sort(array_distinct(items.item_id)), array()) AS item_ids",
        "CAST(coalesce(best, 0) AS BIGINT) AS matched_tokens",
        "coalesce(is_refilled, false) AS reparameterised",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    return without(documents, _find_contaminated_rows(documents, benchmark, settings))
