"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the source directory containing ``documents.parquet`` and ``benchmark.parquet``. Every
stage except the last returns exactly its input columns, regardless of their names, and all stages
accept empty input. Long texts are never truncated, and IDs may be numbers or strings.

``spark-submit corpus_pipeline.py SOURCE TARGET`` runs the stages and writes the sequences as shards.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.llm.decontamination import drop_contaminated
from campusmeter.llm.jaccard_join import drop_near_duplicates
from campusmeter.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from campusmeter.llm.quality import drop_low_quality
from campusmeter.llm.queries import SHARDS, default_tokenizer_file, read_corpus
from campusmeter.llm.sharding import assign_shards, write_shards
from campusmeter.llm.substring_dedup import QuotationLimits, drop_repeats
from campusmeter.session import build_session
from campusmeter.sinks.scratch import materialise


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or have fewer than 20 words, including null and empty texts.

    Rows are evaluated independently, so there is no tie-breaking or deduplication. Rows exactly at a threshold pass.
    """
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each cluster of near-duplicates or duplicate rows.

    Texts with no words never count as duplicates. Ties on ID are broken deterministically by row hash.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 400 bytes or over 50 words, and drop documents left with no words.

    Passages consist of duplicate substrings of at least 101 bytes, the minimum size of 51 words. Duplicate
    rows count as separate occurrences. ``n_chars`` is recomputed for modified texts. Null, empty and short
    texts pass through unchanged. Every occurrence is removed, including the first.
    """
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return drop_repeats(
        docs,
        min_bytes=101,
        spare=QuotationLimits(words=50, size=399),
        length=length_column,
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row, including duplicates, that contains at least half of any benchmark item.

    Null and empty texts are kept. Ties between equally covered items do not affect the result.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ``ids`` of each document piece with its position in a 2048-token sequence.

    Null text is treated as empty. Equal-length pieces are packed in ID order, and best-fit ties go to
    the earlier sequence.
    """
    packed_df = pack_pieces(
        split_into_pieces(docs, default_tokenizer_file())
    ).withColumn("ids_crc32", F.crc32("ids"))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written under ``spark.checkpoint.dir`` and read back."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shards of packed training sequences."
    )
    parser.add_argument(
        "source", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="a new folder for the shards")
    parser.add_argument("--shards", type=int, default=SHARDS)
    args = parser.parse_args(argv)
    sequences_df = materialise(assemble_sequences(run(build_session(), args.source)))
    write_shards(
        assign_shards(sequences_df, args.shards, doc_id="sequence_id"), args.target
    )


if __name__ == "__main__":
    main()
