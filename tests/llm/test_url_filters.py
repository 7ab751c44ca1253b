import random
import re
from collections import Counter, defaultdict
from html import unescape

import numpy as np
import pytest
from pyspark.sql.functions import col
from pytest import approx

from tests.llm.samples import count_row_values, documents, generate_text, table
from tests.support import index_by_key, load, records
from trapline.functions.expressions import create_literal_df
from trapline.llm import url_filters
from trapline.llm.page_matching import decoded
from trapline.llm.queries import URL_RULES, url_verdicts
from trapline.llm.url_filters import (
    UrlRule,
    _count_suffix_labels,
    classify_urls,
    outcomes_from_documents,
    prior_strength,
)
from trapline.operators import joins

# All URLs and reputations in this module are synthetic.


def pages(spark, urls):
    return table(
        spark,
        dict(page_id="long", url="string"),
        [(n or None, url) for n, url in enumerate(urls)],
    )


def make_outcomes_df(spark, host_counts: dict[str, tuple[int, int]], *extra_rows):
    """Build an outcomes DataFrame from per-host (good, bad) page counts, plus any extra rows."""
    rows = [
        (f"http://{host}/", n >= good)
        for host, (good, bad) in host_counts.items()
        for n in range(good + bad)
    ]
    return table(spark, dict(url="string", bad="boolean"), [*rows, *extra_rows])


def make_rules_df(spark, rules):
    return table(spark, dict.fromkeys(UrlRule._fields, "string"), rules)


@pytest.mark.parametrize("as_table", [False, True])
def test_longest_matching_rule_takes_precedence(spark, as_table):
    cases = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "https://A.Example.COM/en/X?y=/z#w": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?to=http://b.net/es/": ("example.com", "", None, "allow"),
        "ftp://É.net/es/a\nb#c": ("É.net", "/es/a\nb", "net/es/", "block"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "http://net/fr/"
        + "x" * 100_000: ("net", "/fr/" + "x" * 100_000, "net/fr/", "block"),
        "http://a.tie/": ("a.tie", "/", "tie/", "block"),
    }
    rules = [*URL_RULES, UrlRule("allow", "tie"), UrlRule("block", "tie")]
    if as_table:
        rules = make_rules_df(
            spark,
            [
                *rules,
                *rules,
                (None, "net", "/"),
                ("block", None, "/"),
                ("allow", "TIE", None),
            ],
        )
    result_df = classify_urls(
        pages(spark, [*cases, None]), make_outcomes_df(spark, {}), rules
    )
    assert sorted(
        count_row_values(result_df, "host", "path", "rule", "verdict").elements(),
        key=repr,
    ) == sorted([*cases.values(), cases[None]], key=repr)


def test_blocklist_too_large_to_broadcast_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    rng = random.Random(0)

    def generate_url_parts() -> tuple[str, str]:
        labels = rng.choices("abcde", k=rng.randint(1, 4))
        path_chars = rng.choices("xyz/", k=rng.randint(1, 4))
        return ".".join(labels), "/" + "".join(path_chars)

    def find_longest_match(host: str, path: str) -> tuple[str | None, str]:
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
            default=None,
        )
        return (best.host + best.path, best.verdict) if best else (None, "allow")

    rules = [
        UrlRule(rng.choice(["allow", "block"]), *generate_url_parts())
        for _ in range(600)
    ]
    url_parts = [generate_url_parts() for _ in range(300)]
    pages_df = pages(spark, [f"http://{host}{path}" for host, path in url_parts])
    result_df = classify_urls(
        pages_df, make_outcomes_df(spark, {}), make_rules_df(spark, rules)
    )
    assert count_row_values(result_df, "host", "path", "rule", "verdict") == Counter(
        (*parts, *find_longest_match(*parts)) for parts in url_parts
    )


def test_empty_blocklist_allows_all_urls(spark):
    result_df = classify_urls(
        pages(spark, ["http://a.com/", None]),
        make_outcomes_df(spark, {}),
        make_rules_df(spark, []),
    )
    assert count_row_values(result_df, "rule", "verdict") == {(None, "allow"): 2}


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_bad_outcomes_block_host_and_propagate_to_domain(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    host_counts = {
        f"{sub}.site{n}.co.uk": (19, 1) for n in range(8) for sub in "ab"
    } | {
        "a.spam.co.uk": (1, 29),
        "b.spam.co.uk": (0, 30),
        "hacked.site1.co.uk": (2, 58),
        "unlucky.site2.co.uk": (0, 1),
        "other.org": (20, 2),
    }
    expected = {
        "a.site1.co.uk": "allow",
        "hacked.site1.co.uk": "block",
        "me@hacked.site1.co.uk.:8080": "block",
        "unlucky.site2.co.uk": "allow",
        "a.spam.co.uk": "block",
        "b.spam.co.uk": "allow",
        "unseen.co.uk": "allow",
        "unseen.example": "allow",
    }
    pages_df = pages(
        spark, [f"https://{host}/" for host in (*expected, "unseen.spam.co.uk")]
    )
    outcomes_df = make_outcomes_df(
        spark, host_counts, (None, True), ("http://a.site1.co.uk/", None)
    )
    actual = index_by_key(
        classify_urls(pages_df, outcomes_df, [UrlRule("allow", "b.spam.co.uk")]), "host"
    )
    assert {host: actual[host]["verdict"] for host in expected} == expected
    assert (
        actual["unseen.spam.co.uk"]["bad_share"]
        > 0.9
        > 0.4
        > actual["unseen.co.uk"]["bad_share"]
    )
    assert all(
        0 <= row["bad_share_bound"] < row["bad_share"] for row in actual.values()
    )


def test_posterior_uses_hierarchical_shrinkage(spark, monkeypatch):
    monkeypatch.setattr(url_filters, "prior_strength", lambda groups_df: 10.0)
    outcomes_df = make_outcomes_df(
        spark,
        {"a.x.com": (10, 30), "b.x.com": (20, 0), "y.com": (40, 0), "z.org": (99, 0)},
    )
    [row] = records(classify_urls(pages(spark, ["http://a.x.com/"]), outcomes_df))
    bad_share = 30.5 / 200
    for count in (100, 60, 40):
        bad_share = (10 * bad_share + 30) / (10 + count)
    samples = np.random.default_rng(0).beta(
        50 * bad_share, 50 * (1 - bad_share), 100_000
    )
    assert (row["bad_share"], row["bad_share_bound"]) == (
        approx(bad_share),
        approx(np.quantile(samples, 0.05), abs=0.01),
    )


def test_prior_strength_is_estimated_from_counts(spark):
    rng = np.random.default_rng(1)
    page_counts = rng.integers(1, 60, 4_000)
    means = np.resize([0.1, 0.4], len(page_counts))
    bad_counts = rng.binomial(page_counts, rng.beta(8 * means, 8 * (1 - means)))
    groups_df = create_literal_df(
        spark,
        list(zip(means, page_counts, bad_counts)),
        dict(parent="double", pages="long", bad="long"),
    )
    assert prior_strength(groups_df) == approx(8, rel=0.15)


def test_page_inherits_label_of_matching_document(spark):
    doc_rows = [
        (1, f"shared\n{generate_text(1)}"),
        (2, "shared\né & <b>"),
        (3, generate_text(3)),
        (4, generate_text(3)),
        (5, "short"),
        (6, None),
    ]
    labels_df = table(
        spark,
        dict(doc_id="long", good="boolean"),
        [(n, n % 2 == 1) for n in range(1, 7)],
    )
    page_texts = [
        generate_text(1),
        "&eacute; &amp; &#60;b&#x3E;",
        generate_text(3),
        "short",
        generate_text(9),
        "shared",
    ]
    page_rows = [
        (n, f"http://{n}", f"<p>{text}</p>") for n, text in enumerate(page_texts)
    ]
    pages_df = table(
        spark,
        dict(page_id="long", url="string", html="string"),
        [*page_rows, (None, None, None)],
    )
    outcomes_df = outcomes_from_documents(
        pages_df, documents(spark, doc_rows), labels_df
    )
    assert count_row_values(outcomes_df) == {
        ("http://0", False): 1,
        ("http://1", True): 1,
        ("http://3", False): 1,
    }


def test_html_entity_decoding_matches_stdlib_unescape(spark):
    texts = [
        "",
        "a & &zz;&",
        "&amp;lt;",
        "&NotEqualTilde;&nbsp;x",
        "&#x1F415;&#233;&#150;",
        "&#0;&#xD800;&#9999999;",
    ]
    result_df = table(spark, dict(text="string"), zip(texts)).select(
        "text", decoded(col("text")).alias("decoded")
    )
    assert index_by_key(result_df, "text", "decoded") == {
        text: unescape(text) for text in texts
    }


def test_public_suffix_matching_handles_wildcards_and_exceptions(spark):
    # Synthetic rules in Public Suffix List format.
    suffix_list = [
        "// a comment",
        "",
        "co.uk",
        "*.ck",
        "!www.ck",
        "s3.dualstack.example.com and a remark",
    ]
    expected = {
        "a.co.uk": (2, 2),
        "a.b.ck": (2, 1),
        "a.www.ck": (1, 1),
        "a.s3.dualstack.example.com": (4, 1),
    }
    expected |= {"a.co.il": (1, 2), "a.github.io": (1, 2), "disco.uk": (1, 1)}
    hosts_df = table(spark, dict(name="string"), zip(expected))
    result_df = hosts_df.select(
        "name",
        _count_suffix_labels(suffix_list).alias("listed"),
        _count_suffix_labels([]).alias("usual"),
    )
    assert index_by_key(result_df, "name", "listed", "usual") == expected


def test_url_verdicts_reputations_match_reference_implementation(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr(url_filters, "prior_strength", lambda groups_df: 10)
    page_rows, doc_rows, label_rows = (
        load(medium_dir, name).to_pylist() for name in ("pages", "documents", "labels")
    )
    is_bad = {
        row["doc_id"]: row["quality"] == 0 or row["toxic"] == 1 for row in label_rows
    }
    texts_by_line = defaultdict(set)
    labels_by_text = defaultdict(set)
    total_bytes = Counter()
    outcomes_by_group = defaultdict(list)
    for row in doc_rows:
        labels_by_text[row["text"]] |= {is_bad.get(row["doc_id"])} - {None}
        for line in row["text"].replace(" ", "").split("\n"):
            texts_by_line[line].add(row["text"])
    text_by_unique_line = {
        line: text
        for line, (text, *others) in texts_by_line.items()
        if line and not others
    }
    for line, text in text_by_unique_line.items():
        total_bytes[text] += len(line.encode())

    def get_group_keys(url: str) -> list[tuple]:
        return [
            (depth, *url.split("/")[2].lower().split(".")[-depth:])
            for depth in (1, 2, 99)
        ]

    for page in page_rows:
        matched_bytes = Counter()
        for line in {
            unescape(text_node).replace(" ", "")
            for text_node in re.split("<[^<>]*>", page["html"])
        } & text_by_unique_line.keys():
            matched_bytes[text_by_unique_line[line]] += len(line.encode())
        best_match = max(
            (
                text
                for text in matched_bytes
                if 2 * matched_bytes[text] >= total_bytes[text]
            ),
            key=matched_bytes.get,
            default=None,
        )
        for group in (
            ["all", *get_group_keys(page["url"])]
            if len(labels_by_text[best_match]) == 1
            else ()
        ):
            outcomes_by_group[group] += labels_by_text[best_match]
    actual = index_by_key(url_verdicts(spark, medium_dir), "page_id", "bad_share")
    assert len(outcomes_by_group["all"]) > 50
    for page in page_rows:
        bad_share = (sum(outcomes_by_group["all"]) + 0.5) / (
            len(outcomes_by_group["all"]) + 1
        )
        for group in get_group_keys(page["url"]):
            bad_share = (10 * bad_share + sum(outcomes_by_group[group])) / (
                10 + len(outcomes_by_group[group])
            )
        assert actual[page["page_id"]] == approx(bad_share)


def test_classifies_every_page_and_empty_input_returns_no_rows(spark, small_dir):
    verdicts = index_by_key(url_verdicts(spark, small_dir), "page_id", "verdict")
    assert verdicts.keys() == set(load(small_dir, "pages")["page_id"].to_pylist())
    assert set(verdicts.values()) == {"allow", "block"}
    assert records(classify_urls(pages(spark, []), make_outcomes_df(spark, {}))) == []
