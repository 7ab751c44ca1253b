"""Turn raw documents into packed training sequences: quality filtering, deduplication, decontamination and packing.

Each stage reads the full output of the previous stage. The filtering stages preserve all input columns and treat
null text as an empty string; see the operators' docstrings for edge-case behaviour.

Usage: ``python corpus_pipeline.py run DATA_DIR --output-dir FOLDER [--resume]``.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from trapline import cli
from trapline.llm.corpus import read_corpus_table
from trapline.llm.decontamination import drop_contaminated
from trapline.llm.exact_dedup import drop_exact_duplicates
from trapline.llm.packing import pack_documents
from trapline.llm.quality import drop_low_quality
from trapline.llm.queries import QUALITY, read_labels
from trapline.llm.simhash import drop_near_duplicates
from trapline.session import new_shared_dir, working_tables
from trapline.sources.files import HadoopFolder


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as high quality and non-toxic. Duplicate rows are all kept or all dropped."""
    return drop_low_quality(docs, read_labels(spark, sf_dir), QUALITY)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row per group: the one with the highest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash fingerprint and keep one row per cluster: the one with the lowest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Duplicate rows are all kept or all dropped."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every document into sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", select_quality),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack),
]


def _resolve_stage_dir(output_root: HadoopFolder, name: str) -> str:
    """Return the stage's first output directory that is complete or unused, skipping partially written ones."""
    candidates = (name if attempt == 1 else f"{name}-{attempt}" for attempt in count(1))
    return next(
        stage_dir
        for stage_dir in candidates
        if output_root.has(f"{stage_dir}/_SUCCESS") or not output_root.has(stage_dir)
    )


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage's output is written as Parquet under ``output_dir`` (by default a new subdirectory of the shared
    directory) and read back as the next stage's input. A stage's intermediate tables are removed as soon as its
    output is written.

    Raises ``ValueError`` if ``output_dir`` contains a previous run, unless ``resume`` is set. Resuming assumes the
    input is unchanged and continues after the last completed stage. Existing output is never overwritten or deleted.
    """
    output_root = HadoopFolder(spark, output_dir or new_shared_dir(spark))
    if not resume and any(output_root.has(name) for name, _ in STAGES):
        raise ValueError(
            f"{output_root.path} holds an earlier run; resume it or choose another folder"
        )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = _resolve_stage_dir(output_root, name)
        if not output_root.has(stage_dir):
            with working_tables(spark):
                stage(spark, docs, sf_dir).write.parquet(
                    f"{output_root.path}/{stage_dir}"
                )
        docs = spark.read.parquet(f"{output_root.path}/{stage_dir}")
    return docs


if __name__ == "__main__":
    cli.main(offered={"run": run})
