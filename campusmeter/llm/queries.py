"""Queries that run each operator with its production parameters on the full tables in a source directory.

The directory holds ``documents``, ``pages``, ``embeddings`` and ``benchmark`` as ``NAME.parquet``. Some reports
return digests instead of texts and token ids; the operators themselves return the full values.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.llm.decontamination import flag_contamination
from campusmeter.llm.html_extraction import extract_main_text
from campusmeter.llm.jaccard_join import near_duplicate_groups
from campusmeter.llm.lexical_search import rank_documents
from campusmeter.llm.licence_templates import PHRASES
from campusmeter.llm.licences import scan_licences
from campusmeter.llm.lm_scoring import score_documents, train_language_model
from campusmeter.llm.packing import split_into_pieces, pack_pieces
from campusmeter.llm.quality import evaluate_quality
from campusmeter.llm.sharding import assign_shards
from campusmeter.llm.substring_dedup import remove_repeated_spans
from campusmeter.llm.url_filter import evaluate_urls
from campusmeter.llm.vector_search import build_index, nearest_neighbours

SHARDS = 40

# The crawl's site policy, plus patterns that block non-prose pages on sites the policy does not cover.
URL_RULES = (
    ("site", "allow", "org/"),
    ("site", "block", "example.org/es/"),
    ("site", "block", "example.org/en/1"),
    ("site", "allow", "com/fr/"),
    ("site", "block", "com/de/"),
    ("pattern", "block", "/wp-admin/"),
    ("pattern", "block", "/wp-login.php"),
    ("pattern", "block", "/cgi-bin/"),
    ("pattern", "block", "/checkout^"),
    ("pattern", "block", "^adserver^"),
    ("pattern", "block", "/ads/*^click^"),
    ("pattern", "block", "^sessionid="),
)

# Licences whose short-name matches are reported separately, with their positions.
BASE_LICENCES = ("mit", "apache-2", "cc-by-nc")


def read_corpus(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts(spark: SparkSession, source: str) -> DataFrame:
    return read_corpus(spark, source, "documents").select("doc_id", "text")


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each page's allow/block verdict and the site ``rule`` or fallback ``pattern`` that determined it."""
    pages_df = read_corpus(spark, source, "pages").select("page_id", "url")
    rules_df = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), names=["kind", "action", "rule"])
    )
    verdicts_df = evaluate_urls(pages_df, rules_df)
    rule, pattern = (
        F.when(F.col("rule_kind") == kind, F.col("rule"))
        for kind in ("site", "pattern")
    )
    return verdicts_df.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain half of a benchmark item, and report the item with the highest coverage."""
    flagged_df = flag_contamination(
        _texts(spark, source), read_corpus(spark, source, "benchmark")
    )
    return flagged_df.selectExpr(
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "coalesce(coverage, 0D) AS coverage",
        "bigint(coalesce(array_size(tiles), 0)) AS n_tiles",
    )


def packed_pieces(
    spark: SparkSession, source: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces_df = split_into_pieces(
        _texts(spark, source), tokenizer_file or default_tokenizer_file()
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with models trained on a 6/7 split of the corpus. Null ids are never held out."""
    docs = _texts(spark, source)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = train_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return near_duplicate_groups(_texts(spark, source))


def repeated_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate substrings of at least 400 bytes and return each document's removal stats and remaining ``text``.

    The digest is computed on the remaining bytes. In ``text``, partially removed characters become U+FFFD.
    A repeated passage of over 50 words can be too short to remove. ``n_passage_words`` counts the words in
    all such passages, removed or not. ``has_repeats`` is true if a document has one or had any bytes removed.
    """
    return remove_repeated_spans(_texts(spark, source), passage_words=51).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(remainder, 256) AS kept_sha256",
        "n_removed > 0 OR n_passage_words > 0 AS has_repeats",
        "make_valid_utf8(string(remainder)) AS text",
        "n_passage_words",
    )


def main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text from each page's HTML."""
    extracted_df = extract_main_text(
        read_corpus(spark, source, "pages").select("page_id", "url", "html")
    )
    return extracted_df.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_blocks",
        "n_repeated",
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters."""
    return evaluate_quality(_texts(spark, source)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "repeated_chars",
        "longest_repeat",
    )


def shard_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's shard, slot, checksum and size, including a 16-byte record header."""
    records_df = _texts(spark, source).selectExpr(
        "doc_id",
        "bigint(octet_length(coalesce(text, ''))) + 16 AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(records_df.withColumn("law", F.lit("key")), SHARDS)


def licence_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return the licences each document names or quotes, and the positions of base licence short-name matches."""
    base_template_ids = [
        template_id
        for template_id, (label, _) in enumerate(PHRASES)
        if label in BASE_LICENCES
    ]
    base_findings = F.filter(
        "findings", lambda finding: finding["template"].isin(base_template_ids)
    )

    def format_labels(labels_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels_col)), ",")

    return (
        scan_licences(_texts(spark, source))
        .withColumn("base", base_findings)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.start").alias("first_word"),
            F.array_max("base.start").alias("last_word"),
            format_labels("base.label").alias("base_labels"),
            format_labels("labels").alias("labels"),
            "score",
        )
    )


def benchmark_rankings(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 10 matching documents for each benchmark item."""
    ranked_df = rank_documents(
        _texts(spark, source),
        read_corpus(spark, source, "benchmark"),
        query_id="item_id",
    )
    return ranked_df.withColumnRenamed("query_id", "item_id")


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Return the 20 nearest neighbours of each vector whose id is divisible by 20, excluding self-matches."""
    embeddings_df = read_corpus(spark, source, "embeddings")
    return nearest_neighbours(
        build_index(embeddings_df), embeddings_df.filter("vec_id % 20 = 0")
    )
