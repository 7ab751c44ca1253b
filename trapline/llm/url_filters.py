"""Allowing and blocking pages by their address: by explicit rules first, and else by their host's reputation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    substring_index,
    translate,
    when,
)

from trapline.functions.expressions import with_columns, named
from trapline.llm.page_matching import (
    PAGE_KEY_EXPR,
    TEXT_KEY_EXPR,
    match_pages_to_documents,
)
from trapline.operators.joins import lookup_join
from trapline.session import materialize

# From the widest group of hosts to the narrowest; each is the prior of the next.
LEVELS = ("suffix", "domain", "host")

# Without a list of public suffixes: the labels that countries commonly put before their own, and large shared hosts.
USUAL_SUFFIX = r"""(?x)(?:^|\.)(?: (?:ac|co|com|edu|go|gov|ne|net|or|org)\.[a-z]{2}
    | blogspot\.com | github\.io | gitlab\.io | herokuapp\.com | netlify\.app | pages\.dev | vercel\.app )$"""

# The least and the most pages that a prior may be worth, and what it is worth where the data cannot tell.
WEAKEST_PRIOR = 2.0
STRONGEST_PRIOR = 1000.0
DEFAULT_PRIOR = 10.0


class UrlRule(NamedTuple):
    """A verdict for a host and all its subdomains, on the paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class ReputationConfig:
    """A host is blocked if, with the given ``confidence``, more than ``max_bad_share`` of its pages are bad.

    ``public_suffixes`` takes the lines of the Public Suffix List, with its comments, wildcards and exceptions.
    """

    max_bad_share: float = 0.5
    confidence: float = 0.95
    public_suffixes: Sequence[str] = ()


def _count_suffix_labels(lines: Sequence[str]) -> Column:
    """How many labels of a host's ``name`` are its public suffix. An exception goes first, then the longest rule."""
    if not lines:
        return when(col("name").rlike(USUAL_SUFFIX), 2).otherwise(1)
    endings = defaultdict(list)
    for rule in (
        line.split()[0].lower()
        for line in lines
        if line.strip() and not line.startswith("//")
    ):
        ending = rule.removeprefix("!").removeprefix("*.")
        is_exception = rule.startswith("!")
        endings[
            is_exception, rule.count(".") + 1 - is_exception, ending.count(".") + 1
        ].append(ending)
    fits = (
        when(substring_index("name", ".", -compared).isin(names), labels)
        for (_, labels, compared), names in sorted(endings.items(), reverse=True)
    )
    return coalesce(*fits, lit(1))


def _with_url_parts(pages: DataFrame, settings: ReputationConfig) -> DataFrame:
    """Add the ``host`` and ``path`` of the ``url``, and a key of fixed size for each of the levels."""
    address = "://([^/?#]*)([^?#]*)"
    url = coalesce("url", lit(""))
    host = translate(regexp_extract(url, address, 1), ascii_uppercase, ascii_lowercase)
    pages = with_columns(pages, host=host, path=regexp_extract(url, address, 2))
    # A user name, a port or a final dot must not buy a host a new reputation.
    pages = with_columns(
        pages,
        name=r"regexp_replace(substring_index(host, '@', -1), '\\.?(:[0-9]*)?$', '')",
    )
    is_numeric = col("name").rlike(r"^[0-9.]+$")
    pages = with_columns(
        pages,
        labels=when(is_numeric, 4).otherwise(
            _count_suffix_labels(settings.public_suffixes)
        ),
    )
    return with_columns(
        pages,
        suffix_key="unhex(md5(substring_index(name, '.', -labels)))",
        domain_key="unhex(md5(substring_index(name, '.', -labels - 1)))",
        host_key="unhex(md5(name))",
    ).drop("name", "labels")


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """The ``name`` and ``verdict`` of the longest fitting rule; among equals the longer host, then a block."""
    found = [lit(None).cast("struct<name: string, verdict: string>")]
    for rule in sorted(
        rules,
        key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
        reverse=True,
    ):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {rule.verdict!r}")
        on_host = concat(lit("."), "host").endswith(f".{rule.host.lower()}")
        verdict = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        found.append(when(on_host & col("path").startswith(rule.path), verdict))
    return coalesce(*found)


def _build_rule_table(rules: DataFrame) -> DataFrame:
    """Each rule as keys of fixed size, the ``labels`` of its host, its ``path_chars`` and its ``rank`` among others."""
    rules = rules.select("verdict", "host", "path").filter(
        "verdict IS NOT NULL AND host IS NOT NULL"
    )
    refusal = "raise_error(concat('a rule must allow or block, not ', verdict))"
    rules = with_columns(
        rules,
        verdict=f"IF(verdict IN ('allow', 'block'), verdict, {refusal})",
        host="lower(host)",
        path="coalesce(path, '/')",
    )
    return rules.selectExpr(
        "unhex(md5(host)) AS rule_host_key",
        "unhex(md5(concat(host, '#', path))) AS rule_key",
        "size(split(host, '[.]')) AS labels",
        "length(path) AS path_chars",
        "struct(length(host) + length(path) AS chars, length(host) AS host_chars, verdict) AS rank",
    )


def _join_longest_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``rule`` that :func:`_longest_rule` would choose, from a table of rules of any size.

    A page looks up the endings of its host, and then the beginnings of its path at the lengths that these hosts'
    rules have. A host with a million rules thus costs a page one lookup per length, not one per rule.
    """
    listed = materialize(_build_rule_table(rules).distinct())
    lengths = materialize(listed.select("rule_host_key", "path_chars").distinct())
    most_labels = listed.selectExpr("coalesce(max(labels), 1)").first()[0]
    pages = with_columns(pages, address_key="unhex(md5(concat(host, '#', path)))")

    endings = with_columns(
        pages,
        labels=f"explode(sequence(1, least({most_labels}, size(split(host, '[.]')))))",
    )
    endings = endings.selectExpr(
        "address_key", "path", "substring_index(host, '.', -labels) AS ending"
    )
    tries = lookup_join(
        with_columns(endings, rule_host_key="unhex(md5(ending))"),
        lengths,
        "rule_host_key",
    )
    tries = tries.selectExpr(
        "address_key",
        "unhex(md5(concat(ending, '#', left(path, path_chars)))) AS rule_key",
    )
    fitting = lookup_join(tries, listed.select("rule_key", "rank"), "rule_key")
    best = materialize(fitting.groupBy("address_key").agg(*named(rank="max(rank)")))

    name = (
        "concat(right(host, rank.host_chars), left(path, rank.chars - rank.host_chars))"
    )
    rule = f"IF(rank IS NULL, NULL, struct({name} AS name, rank.verdict AS verdict))"
    return with_columns(
        lookup_join(pages, best, "address_key", "left"), rule=rule
    ).drop("address_key", "rank")


def prior_strength(groups: DataFrame) -> float:
    """How many pages a parent's rate is worth to a child, by the beta-binomial method of moments.

    ``groups`` has each child's ``parent`` and its counts of ``pages`` and ``bad`` ones. Pearson's statistic exceeds
    its degrees of freedom in proportion to the correlation within a child, which is 1 / (strength + 1).
    """
    families = groups.groupBy("parent").agg(
        *named(
            freedom="count(*) - 1",
            total="sum(pages)",
            rate="sum(bad) / sum(pages)",
            squares="sum(pow(bad, 2) / pages)",
            size_squares="sum(pow(pages, 2))",
        )
    )
    informative = families.filter("freedom > 0 AND rate > 0 AND rate < 1")
    excess, scale = informative.selectExpr(
        "sum((squares - total * rate * rate) / (rate * (1 - rate)) - freedom)",
        "sum(total - size_squares / total - freedom)",
    ).first()
    if not scale or scale < 1:
        return DEFAULT_PRIOR
    strength = scale / excess - 1 if excess > 0 else STRONGEST_PRIOR
    return round(min(STRONGEST_PRIOR, max(WEAKEST_PRIOR, strength)), 3)


def _with_posterior(
    rows: DataFrame, outcomes: DataFrame, settings: ReputationConfig
) -> DataFrame:
    """Add the mean ``bad_share`` of the posterior for each row's host, and its ``weight`` in pages.

    A level's counts are added to a prior centred on the level above. A group without labels keeps that prior.
    """
    keys = [f"{level}_key" for level in LEVELS]
    labelled = _with_url_parts(
        outcomes.select("url", "bad").filter("bad IS NOT NULL"), settings
    )
    hosts = materialize(
        labelled.groupBy(*keys).agg(*named(pages="count(*)", bad="count_if(bad)"))
    )
    overall = hosts.selectExpr(
        "coalesce((sum(bad) + 0.5D) / (sum(pages) + 1), 0D)"
    ).first()[0]
    rows = with_columns(rows, bad_share=lit(overall))
    for parent, key in zip(["true", *keys], keys):
        groups = hosts.groupBy(key, *named(parent=parent)).agg(
            *named(pages="sum(pages)", bad="sum(bad)")
        )
        groups = materialize(groups)
        strength = prior_strength(groups)
        rows = lookup_join(rows, groups.drop("parent"), key, "left")
        rows = with_columns(rows, weight=f"{strength}D + coalesce(pages, 0)")
        rows = with_columns(
            rows, bad_share=f"({strength}D * bad_share + coalesce(bad, 0)) / weight"
        ).drop("pages", "bad")
    return rows


def _wilson_lower_bound_expr(confidence: float) -> str:
    """The formula for the share that the posterior exceeds with that confidence, in Wilson's approximation."""
    z = f"{NormalDist().inv_cdf(confidence)}D"
    spread = f"{z} * sqrt(weight * bad_share * (1 - bad_share) + {z} * {z} / 4)"
    return f"greatest(0D, (weight * bad_share + {z} * {z} / 2 - {spread}) / (weight + {z} * {z}))"


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    settings: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Allow or block each of the pages (``page_id``, ``url``), having learned from outcomes (``url``, ``bad``).

    The host follows the first ``://`` up to a ``/``, ``?`` or ``#``, with A-Z lower-cased, and the path runs on to
    a ``?`` or ``#``. The longest fitting rule decides. Without one, the host's share of bad pages is shrunk towards
    that of its registered domain, which is shrunk towards that of its suffix, and the page is blocked if even the
    posterior's lower bound is too high. Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``,
    ``verdict``, ``bad_share`` and ``bad_share_bound``. Only built-in functions run.

    A few ``rules`` are best given as a list, which needs no join. Give a whole blocklist as a table (``verdict``,
    ``host``, ``path``); there a null path is ``/``, and a row without a verdict or a host is ignored.

    A null url or one without ``://`` has an empty host and path; the empty host has a reputation like any other.
    Urls of any length are read whole. Of equally long rules the longer host wins, then the block. Null outcomes
    are ignored, repeated ones each count, and with none at all only rules block. Repeated pages get equal results,
    null ids are carried through, other columns are ignored, and no rows give no rows.
    """
    pages = _with_url_parts(pages.select("page_id", "url"), settings)
    is_table = isinstance(rules, DataFrame)
    ruled = (
        _join_longest_rule(pages, rules)
        if is_table
        else with_columns(pages, rule=_match_longest_rule(rules))
    )
    judged = with_columns(
        _with_posterior(ruled, outcomes, settings),
        bad_share_bound=_wilson_lower_bound_expr(settings.confidence),
    )
    return judged.selectExpr(
        "page_id",
        "host",
        "path",
        "rule.name AS rule",
        f"coalesce(rule.verdict, IF(bad_share_bound > {settings.max_bad_share}D, 'block', 'allow')) AS verdict",
        "bad_share",
        "bad_share_bound",
    )


def outcomes_from_documents(
    pages: DataFrame, documents: DataFrame, labels: DataFrame
) -> DataFrame:
    """Outcomes (``url``, ``bad``) for the pages that show a labelled document, where only documents have labels.

    :func:`shown_documents` says which that is, also for awkward rows. Labels (``doc_id``, ``good``) that disagree on an
    id count as bad, equal texts with different labels are no evidence, and null ids and labels are ignored.
    """
    judged = materialize(labels.groupBy("doc_id").agg(*named(bad="NOT every(good)")))
    by_text = lookup_join(
        materialize(documents.selectExpr("doc_id", TEXT_KEY_EXPR)), judged, "doc_id"
    ).groupBy("text_key")
    known = materialize(
        by_text.agg(*named(bad="IF(any(bad) = every(bad), any(bad), NULL)"))
    ).dropna()
    outcomes = lookup_join(
        match_pages_to_documents(pages, documents), known, "text_key"
    )
    return materialize(
        pages.selectExpr(PAGE_KEY_EXPR, "url")
        .distinct()
        .join(outcomes, "page_key")
        .select("url", "bad")
    )
