"""Extract a page's main text as the maximum-scoring contiguous span of its words and tags.

See Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation" (2009).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from trapline.functions.expressions import with_columns, named
from trapline.llm.corpus import limit_arrow_batch_bytes, map_texts
from trapline.llm.html_tokens import (
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    Token,
    tokenize_page,
)
from trapline.llm.page_matching import (
    PAGE_KEY_EXPR,
    TEXT_KEY_EXPR,
    match_pages_to_documents,
)
from trapline.operators.joins import lookup_join
from trapline.session import materialize

# Maps each token kind and feature to its contribution to the log-odds that the token is content.
Weights = Mapping[str, float]

# Prior means of the weights. Training on labelled pages starts from these.
PRIOR_WEIGHTS = {
    **{"word": 3, "text tag": 3, "box tag": -4, "link tag": -4},
    **{"main": 8, "outside": -8, "before headline": -8, "loose": -8, "links": -14},
    **{f"tag:{name}": -16 for name in (*BOILERPLATE_TAGS, "article")},
    **{f"name:{word}": -16 for word in BOILERPLATE_WORDS},
    **{f"part:{word}": -2.5 for word in BOILERPLATE_WORDS},
}

# Strength of the L2 regularization toward the prior weights: the inverse of the prior variance.
PRIOR_PRECISION = 1.0

# Content probabilities are clipped to [epsilon, 1 - epsilon].
PROBABILITY_EPSILON = 0.001

TRAINING_PAGES = 5_000

HTML_AS_TEXT_EXPR = "make_valid_utf8(coalesce(html, '')) AS text"


def fit_weights_from_counts(
    counts: Mapping[tuple[tuple[str, ...], bool], int],
) -> Weights:
    """Fit MAP logistic regression weights from token counts keyed by features and content label."""
    names = sorted(PRIOR_WEIGHTS)
    design = np.array(
        [[name in features for name in names] for features, _ in counts], float
    ).reshape(-1, len(names))
    labels = np.array([label for _, label in counts], float)
    sizes = np.array(list(counts.values()), float)
    weights = prior = np.array([PRIOR_WEIGHTS[name] for name in names], float)
    for _ in range(100):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = (sizes * (labels - probs)) @ design - PRIOR_PRECISION * (
            weights - prior
        )
        hessian = (
            design.T * sizes * probs * (1 - probs)
        ) @ design + PRIOR_PRECISION * np.eye(len(names))
        step = np.linalg.solve(hessian, gradient)
        weights = weights + step / max(1, 2 * np.abs(step).max())
    return dict(zip(names, weights.round(6).tolist()))


def content_probability(token: Token, weights: Weights) -> float:
    log_odds = math.fsum(
        [weights[token.kind], *map(weights.__getitem__, token.features)]
    )
    return min(
        1 - PROBABILITY_EPSILON,
        max(PROBABILITY_EPSILON, (1 + math.tanh(log_odds / 2)) / 2),
    )


def score(token: Token, probability: float) -> float:
    """Score each word by its content probability and each tag by its log probability, which acts as a penalty.

    The rarer a tag is within articles, the more words are needed to extend a span across it.
    """
    return token.count * (
        probability if token.kind == "word" else math.log(probability)
    )


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum span (Kadane's algorithm), or an empty slice if no score is positive."""
    best = slice(0, 0)
    best_sum = 0.0
    start = 0
    total = 0.0
    for i, score in enumerate(scores):
        if total <= 0:
            start, total = i, 0.0
        total += score
        if total > best_sum:
            best, best_sum = slice(start, i + 1), total
    return best


def _join_text_by_block(tokens: Iterable[Token]) -> dict[int, str]:
    groups = groupby((token for token in tokens if token.text), attrgetter("block"))
    return {
        block: " ".join("".join(part.text for part in parts).split())
        for block, parts in groups
    }


def extract_page_text(html: str, weights: Weights) -> str:
    """Return the text blocks of the best-scoring span, excluding words unlikely to be content, such as ads."""
    token_probs = [
        (token, content_probability(token, weights)) for token in tokenize_page(html)
    ]
    best_span = token_probs[find_max_subarray(score(*pair) for pair in token_probs)]
    return "\n".join(
        filter(
            None,
            _join_text_by_block(
                token for token, prob in best_span if prob >= 0.5
            ).values(),
        )
    )


def _count_labelled_tokens(
    tokens: list[Token], content: str
) -> Counter[tuple[tuple[str, ...], bool]]:
    """Count a page's tokens by features and label, using the span that best matches the known content as labels."""
    lines = [" ".join(line.split()) for line in content.split("\n")]
    known_lines = set(lines)
    full_text = "\n".join(lines)
    matching = {
        block
        for block, text in _join_text_by_block(tokens).items()
        if text in known_lines or text in full_text
    }
    span = find_max_subarray(
        token.count * (1 if token.block in matching else -1) if token.text else 0
        for token in tokens
    )
    # Tags adjacent to the span's boundaries have ambiguous labels, so they are excluded from training.
    prev_text_idx = max(
        (i for i, token in enumerate(tokens[: span.start]) if token.text), default=-1
    )
    next_text_idx = next(
        (i for i, token in enumerate(tokens) if token.text and i >= span.stop),
        len(tokens),
    )
    return Counter(
        (
            (token.kind, *sorted(token.features)),
            prev_text_idx < i < next_text_idx
            and (not token.text or token.block in matching),
        )
        for i, token in enumerate(tokens)
        if span.start <= i < span.stop or not prev_text_idx < i < next_text_idx
    )


def fit_weights(labelled_pages: DataFrame) -> Weights:
    """Fit the weights on pages (``html``) labelled with their main text (``content``, one block per line).

    Each page is used twice, with and without its semantic markup, so that the weights generalize to pages with none.
    """

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for html, content in zip(
                batch["text"].to_pylist(), batch["content"].to_pylist()
            ):
                for use_semantic_markup in (True, False):
                    counts.update(
                        _count_labelled_tokens(
                            tokenize_page(html, use_semantic_markup), content
                        )
                    )
        if counts:
            features, labels = zip(*counts)
            yield pa.record_batch(
                {"features": features, "is_content": labels, "n": list(counts.values())}
            )

    pages = labelled_pages.filter("content != ''").selectExpr(
        HTML_AS_TEXT_EXPR, "make_valid_utf8(content) AS content"
    )
    counts = limit_arrow_batch_bytes(pages).mapInArrow(
        count_tokens, "features array<string>, is_content boolean, n long"
    )
    totals = sorted(
        counts.groupBy("features", "is_content").agg(*named(n="sum(n)")).collect()
    )
    return fit_weights_from_counts(
        {(tuple(features), is_content): n for features, is_content, n in totals}
    )


def build_labelled_pages(
    pages: DataFrame, documents: DataFrame, training_pages: int = TRAINING_PAGES
) -> DataFrame:
    """Pair pages (``html``) with their matching documents (``content``) to get labels independent of the extractor.

    Uses a sample of about ``training_pages`` pages, selected by a hash of the page id.
    """
    is_sampled = pmod(xxhash64("page_id"), lit(max(1, pages.count()))) < training_pages
    sample = materialize(pages.filter(is_sampled).select("page_id", "url", "html"))
    matches = match_pages_to_documents(sample, documents)
    texts = lookup_join(
        documents.selectExpr(TEXT_KEY_EXPR, "text AS content"),
        matches,
        "text_key",
        "left_semi",
    )
    labelled = sample.selectExpr(PAGE_KEY_EXPR, "html").join(matches, "page_key")
    return labelled.join(texts.dropDuplicates(["text_key"]), "text_key").select(
        "html", "content"
    )


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Extract the article text from each page (``page_id``, ``url``, ``html``) in one pass without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines;
    ``<br>`` ends a block. Returns one row per input row: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Null, empty or boilerplate-only pages produce an empty string. There is no limit on page length or nesting depth,
    and malformed markup is parsed on a best-effort basis. Ties go to the first span. Duplicate rows get identical
    results, null ids and urls are passed through, other columns are ignored, and empty input produces empty output.
    """

    def extract_batch(htmls: pa.Array) -> list[str]:
        return [extract_page_text(html, weights) for html in htmls.to_pylist()]

    texts = map_texts(
        pages.selectExpr("page_id", "url", HTML_AS_TEXT_EXPR),
        extract_batch,
        "text string",
    )
    return with_columns(texts, n_chars="CAST(length(text) AS BIGINT)")
