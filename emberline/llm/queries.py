"""Queries that run the corpus operators on a data directory with the standard settings.

The directory contains the Parquet tables `documents`, `labels`, `benchmark` and `pages`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    format_string,
    inline,
    length,
    lit,
    map_contains_key,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from emberline.llm.blocks import configure_arrow_batch_size
from emberline.llm.decontamination import measure_contamination
from emberline.llm.documents import add_struct_fields, run_staged_job
from emberline.llm.extraction.labeller import fit_labeller, extract_main_text
from emberline.llm.fingerprints import compare_versions
from emberline.llm.license_rules import RULES
from emberline.llm.licenses import scan_licenses
from emberline.llm.mixing import MixConfig, cyclic_weights, plan_mix
from emberline.llm.personal_data import KINDS, find_personal_data
from emberline.llm.repeats.dedup import remove_repeats, repeat_series
from emberline.llm.search import rank_documents
from emberline.llm.sharding import assign_shards, even_layout, shard_for_key
from emberline.llm.simhash import near_duplicate_groups
from emberline.llm.toxicity.scoring import DEFAULT_THRESHOLD, ToxicityModel, toxicity
from emberline.llm.toxicity.training import fit_toxicity
from emberline.llm.warc.reading import read_archives
from emberline.llm.warc.writing import write_archives
from emberline.storage.scratch import new_scratch_path

NUM_SHARDS = 24
MIX_CONFIG = MixConfig(cyclic_weights([5, 2, 1]), budget=1.5, max_copies=2)

# Bytes per record in a shard file, in addition to the text.
_RECORD_OVERHEAD = 8
# Base phrases for the three most common licence families.
_BASE_PHRASES = ("mit license", "apache license", "general public license")


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Configure the session's Arrow batch size for text and read a table from `data_dir`."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the `labels` table, excluding the held-out documents."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir), labels)


def version_similarity(versions: DataFrame) -> DataFrame:
    """Fingerprint each row's `text`, and compare it with its `edited` text and its `next_text`."""
    comparisons = versions.select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        compare_versions("text", "edited").alias("to_edited"),
        compare_versions("text", "next_text").alias("to_next"),
    )
    return comparisons.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        col("to_edited.old_fingerprint").alias("fingerprint"),
        col("to_edited.new_fingerprint").alias("edited_fingerprint"),
        col("to_edited.likeness").alias("near_edited"),
        col("to_next.likeness").alias("near_next"),
        size("to_edited.removed").alias("paragraphs_removed"),
        size("to_edited.added").alias("paragraphs_added"),
        "to_edited.cells",
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes; return removal counts and a digest per document."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def maximal_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all occurrences of each maximal repeated substring of at least 100 bytes."""
    return repeat_series(read_corpus_table(spark, data_dir))


def tree_sharding(
    spark: SparkSession, data_dir: str, num_shards: int = NUM_SHARDS
) -> DataFrame:
    """Return the shard manifest, including each document's assignment if one shard were added."""
    content = coalesce(col("text").cast("binary"), lit(b""))
    manifest = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (length(content).cast("long") + _RECORD_OVERHEAD).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assignments = assign_shards(
        manifest, even_layout(num_shards), tie_break=["text_crc32", "size"]
    )
    return assignments.withColumn(
        "grown_shard", shard_for_key("doc_id", even_layout(num_shards + 1))
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark n-gram overlap, matched items and contamination flag."""
    contamination = measure_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids = sort_array(array_distinct(array_compact("matches.item_id")))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A quarter are held out of training for evaluation."""
    prediction = toxicity("text", train_toxicity_model(spark, data_dir))
    return add_struct_fields(read_corpus_table(spark, data_dir), prediction).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        size("clauses").cast("long").alias("n_clauses"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", extract_main_text("html", fit_labeller(pages)).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the unobfuscated ones."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_plain_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span.kind == kind)).cast("long")

    all_spans = col("found")
    plain_spans = F.filter(all_spans, lambda span: ~span.disguised)
    docs = read_corpus_table(spark, data_dir)
    return docs.select("doc_id", find_personal_data("text").alias("found")).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
        (size(all_spans) - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a data mix 1.5 times the corpus size."""
    return plan_mix(read_corpus_table(spark, data_dir), MIX_CONFIG).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
        "copies",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each document's MIT, Apache and GPL mentions, and list all licences it declares."""
    base_ranks = [
        rank for rank, rule in enumerate(RULES) if rule.pattern in _BASE_PHRASES
    ]
    base_matches = F.filter("matches", lambda match: match["rank"].isin(base_ranks))

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    docs = read_corpus_table(spark, data_dir)
    return docs.select("doc_id", inline(array(scan_licenses("text")))).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).cast("long").alias("first_word"),
        array_max(base_matches["start"]).cast("long").alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(concat(base_matches["label"], "labels")).alias("labels"),
        "score",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read back each page's record and payload metadata."""

    def compute() -> DataFrame:
        pages = read_corpus_table(spark, data_dir, "pages")
        archives = write_archives(pages, new_scratch_path(spark, "archives"))
        return read_archives(spark, archives, payloads=False).select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "n_segments",
            map_contains_key("headers", "transfer-encoding").alias("chunked"),
            "fault",
        )

    return run_staged_job(spark, compute)


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matching documents for each benchmark item."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return rank_documents(read_corpus_table(spark, data_dir), items)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
