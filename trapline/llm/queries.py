"""Queries that run each operator with its standard configuration on the full tables of a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trapline.llm.chat import format_chats
from trapline.llm.corpus import read_corpus_table
from trapline.llm.decontamination import find_contamination
from trapline.llm.exact_dedup import exact_duplicate_groups
from trapline.llm.html_extraction import (
    extract_main_text,
    fit_weights,
    build_labelled_pages,
)
from trapline.llm.language_model import score_documents
from trapline.llm.line_dedup import remove_boilerplate_lines
from trapline.llm.packing import pack_documents
from trapline.llm.periodic_runs import find_periodic_runs
from trapline.llm.prefix_trie import build_prefix_trie, with_last_turns
from trapline.llm.quality import ResamplingConfig, resample_by_importance
from trapline.llm.simhash import find_near_duplicate_groups
from trapline.llm.token_counts import count_tokens, read_vocabulary
from trapline.llm.url_filters import UrlRule, classify_urls, outcomes_from_documents

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

QUALITY = ResamplingConfig(taint="toxic")

# Hold out 20% of the documents by ID hash, so they are scored by a model that was not trained on them.
HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 1 AS held_out"


def read_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the nullable ``good`` (high quality and not known to be toxic) and ``toxic`` labels per ``doc_id``."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return labels.selectExpr(
        "doc_id",
        "quality = 1 AND toxic IS DISTINCT FROM 1 AS good",
        "toxic = 1 AS toxic",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_corpus_table(spark, sf_dir, "documents"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into the fewest 1,024-token sequences and return the position of each document chunk."""
    return pack_documents(read_corpus_table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages that have a matching document."""
    pages, documents = (
        read_corpus_table(spark, sf_dir, name) for name in ("pages", "documents")
    )
    return extract_main_text(pages, fit_weights(build_labelled_pages(pages, documents)))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. A host's reputation comes from the labelled documents on its pages."""
    pages, documents = (
        read_corpus_table(spark, sf_dir, name) for name in ("pages", "documents")
    )
    return classify_urls(
        pages,
        outcomes_from_documents(pages, documents, read_labels(spark, sf_dir)),
        URL_RULES,
    )


def chat_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format conversations as training windows with loss masks."""
    return format_chats(read_corpus_table(spark, sf_dir, "conversations"))


def quality_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is sampled as high-quality, non-toxic text."""
    return resample_by_importance(
        read_corpus_table(spark, sf_dir, "documents"),
        read_labels(spark, sf_dir),
        QUALITY,
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find benchmark items in each document, either verbatim or with altered numbers, names and units."""
    return find_contamination(
        *(read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document to keep from that group."""
    return exact_duplicate_groups(read_corpus_table(spark, sf_dir, "documents"))


def texts_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the lines that appear in ten or more sources."""
    return remove_boilerplate_lines(read_corpus_table(spark, sf_dir, "documents"))


def word_piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words and greedily matched WordPiece tokens."""
    return count_tokens(
        read_corpus_table(spark, sf_dir, "documents"), read_vocabulary()
    )


def shared_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one trie node per distinct conversation prefix, with its last turn and the tokens saved by sharing it."""
    conversations = read_corpus_table(spark, sf_dir, "conversations")
    return with_last_turns(build_prefix_trie(conversations).nodes, conversations)


def perplexities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's probability and perplexity under a Pitman-Yor model trained on 80% of the documents."""
    return score_documents(
        read_corpus_table(spark, sf_dir, "documents").selectExpr(
            "doc_id", "text", HELD_OUT
        )
    )


def texts_without_loops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's runs of a repeated phrase, and its text with each run collapsed to one occurrence."""
    return find_periodic_runs(read_corpus_table(spark, sf_dir, "documents"))
