"""Queries that run each corpus operator on a full table in a folder, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.llm import pieces, url_filters
from quarterlens.llm.cross_entropy import cross_entropy_difference
from quarterlens.llm.decontamination import find_contamination
from quarterlens.llm.frames import bytes_or_empty
from quarterlens.llm.piece_model import load_model
from quarterlens.llm.quality import score_quality, train_quality_model
from quarterlens.llm.repeats import remove_repeats
from quarterlens.llm.secret_scan import (
    BASE_PATTERNS,
    CRF_KIND,
    find_secrets,
    train_tagger,
)
from quarterlens.llm.sharding import assign_shards, shard_for_key
from quarterlens.llm.simhash import find_near_duplicate_groups
from quarterlens.llm.tables import read_corpus_table
from quarterlens.llm.url_filters import ALLOW, BLOCK
from quarterlens.operators.joins import lookup_join
from quarterlens.session import ensure_parallelism

NUM_SHARDS = 8

# Site-specific rules, as (verdict, host, path).
SITE_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
# URL patterns for adult, gambling, spam and advertising pages, applied when no site rule matches.
BLOCKED_PATTERNS = (
    "adult",
    "porn",
    "xxx",
    "casino",
    "free-bets",
    "cheap-pills",
    "spam",
    "ads-track*",
    "/ads/*/banner",
)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages of at least 200 bytes and summarize the result per document."""
    n_bytes = F.length(bytes_or_empty("text")).cast("long")
    return remove_repeats(_read_documents(spark, folder), window=200).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each document with SentencePiece and report whether the ids decode to its text."""
    encoded = pieces.encode(_read_documents(spark, folder), load_model(), verify=True)
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "token_ids", "round_trip")


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document by cross-entropy difference.

    Compares a model of the documents labelled high quality with a model of the full corpus.
    """
    positive_labels = read_corpus_table(spark, folder, "labels").filter(
        F.col("quality") == 1
    )
    target_flags = positive_labels.select(
        "doc_id", F.lit(True).alias("in_target")
    ).distinct()
    flagged_docs = lookup_join(
        _read_documents(spark, folder), target_flags, "doc_id", "left"
    )
    scored = cross_entropy_difference(
        flagged_docs.fillna({"in_target": False}), F.col("in_target")
    )
    return scored.drop("text")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base pattern matches."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = _read_documents(spark, folder)
    base_spans = F.filter("secrets", lambda span: span["kind"] != CRF_KIND)
    return find_secrets(docs, train_tagger(docs)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_PATTERNS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, folder), shingle=3, distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow/block verdict, with the matching site rule or fallback pattern."""
    sites = url_filters.create_rules_df(spark, SITE_RULES, "verdict", "host", "path")
    patterns = [(BLOCK, pattern) for pattern in BLOCKED_PATTERNS]
    blocklist = url_filters.create_rules_df(spark, patterns, "verdict", "pattern")
    rules = url_filters.compile_site_rules(sites).union(
        url_filters.compile_pattern_rules(blocklist)
    )
    verdicts = url_filters.apply_url_rules(
        read_corpus_table(spark, folder, "pages"), rules
    )
    return verdicts.select(
        "page_id",
        "host",
        "path",
        F.when(F.col("rule_kind") == "site", F.col("rule")).alias("rule"),
        "verdict",
        F.when(F.col("rule_kind") == "pattern", F.col("rule")).alias("pattern"),
    )


def shard_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in eight balanced shards, plus its shard if scaled to nine."""
    doc_stats = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(bytes_or_empty("text")).cast("long") + 1).alias("size"),
        F.crc32(bytes_or_empty("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key(F.col("doc_id"), NUM_SHARDS + 1)
    return assign_shards(doc_stats, NUM_SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return find_contamination(
        _read_documents(spark, folder), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a third of the documents from training."""
    docs = _read_documents(spark, folder)
    model = train_quality_model(docs, training_labels(spark, folder))
    scored = score_quality(docs, model).withColumn("held_out", _is_held_out())
    return scored.select(
        "doc_id", "held_out", "score", "predicted", "n_passages", "key_passage"
    )


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels in the training split; the rest are held out for evaluation."""
    return read_corpus_table(spark, folder, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return F.crc32(bytes_or_empty("doc_id")) % 3 == 1


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )
