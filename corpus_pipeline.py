"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its result is
materialized as Parquet and read back, so no stage recomputes another, even after executor loss.

All stages except the last preserve the input columns, including extra columns with arbitrary names. Texts are
never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitwatch.llm.decontamination import drop_contaminated
from hitwatch.llm.line_dedup import remove_boilerplate
from hitwatch.llm.quality import filter_by_quality
from hitwatch.llm.queries import fit_quality_model, load, pack_with_default_tokenizer
from hitwatch.llm.simhash import drop_near_duplicates
from hitwatch.llm.text import NON_SPACE_PATTERN
from hitwatch.session import build_session
from hitwatch.sources import folders
from hitwatch.sources.tables import materialize, overwrite_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or scored too low by the quality model.

    Null and empty texts count as too short. The threshold is inclusive, and duplicate rows are kept or dropped together.
    """
    return filter_by_quality(
        docs, fit_quality_model(docs, load(spark, sf_dir, "labels"))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources, drop documents left blank, and recompute `n_chars`.

    The first copy of an article syndicated across many sources is kept. Null sources are not counted, null and
    empty texts are dropped, and duplicate rows are treated identically.
    """
    cleaned = remove_boilerplate(docs, keep_originals=True).filter(
        F.col("text").rlike(NON_SPACE_PATTERN)
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null and empty texts form one cluster. Duplicate rows are reduced to one, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage. Null and empty texts are kept; duplicates are treated identically."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split tokenized documents into training sequence segments, each with its token ids and their checksum.

    Every row is packed, including duplicates. A null or empty text produces only the end-of-document token.
    """
    segments = pack_with_default_tokenizer(docs)
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table and return the packed sequence segments."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line, then clean up its intermediate tables."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables",
        help="the folder of the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("out", help="where the pieces of the sequences go")
    args = parser.parse_args()
    spark = build_session()
    folders.validate_no_path_overlap(spark, [args.tables], [args.out])
    folders.check_replaceable(spark, args.out)
    with folders.scratch_scope(spark):
        overwrite_table(run(spark, args.tables), args.out)


if __name__ == "__main__":
    main()
