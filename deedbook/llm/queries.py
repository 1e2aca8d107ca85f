"""Queries that run each corpus operator with production parameters on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.llm import (
    bpe,
    decontamination,
    extraction,
    jaccard,
    language,
    licenses,
    pii,
    quality,
    secrets,
    sharding,
)
from deedbook.llm.quality.rules import BASE_RULES, build_rule_mask
from deedbook.llm.support.columns import format_spans
from deedbook.llm.tables import BENCHMARK, DOCUMENTS, PAGES
from deedbook.operators.sizing import repartition_if_small
from deedbook.sources.scratch import materialize


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains or paraphrases a benchmark item, and which one."""
    return decontamination.contamination_report(
        _read_documents(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = repartition_if_small(PAGES.read(spark, data_dir))
    extracted = extraction.extract_main_text(pages, extraction.induce_wrappers(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of rule-based PII detections, plus all spans to redact."""
    detections = pii.find_personal_data(
        _read_documents(spark, data_dir), pii.default_model(spark)
    )
    return _summarize_spans(detections, "pii_spans", pii.BASE_KINDS)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, linking at 90% Jaccard similarity on three-word shingles."""
    return jaccard.similarity_classes(
        _read_documents(spark, data_dir), jaccard.Similarity(width=3, percent=90)
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, most restrictive category, and matched spans with their coverage."""
    spans = F.col("license_spans")
    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.size(spans).cast("long").alias("n_matches"),
        F.array_join(F.sort_array(F.array_distinct(spans.kind)), ",").alias("licenses"),
        F.col("license_category").alias("category"),
        F.coalesce(F.array_max(spans.coverage), F.lit(0.0)).alias("best_coverage"),
        format_spans(spans).alias("spans"),
        F.array_join(spans.coverage.cast("array<string>"), ",").alias("coverages"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% flagged as ``held_out`` are excluded from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    docs = _read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of rule-based secret detections, plus all spans to redact."""
    detections = secrets.find_secrets(
        _read_documents(spark, data_dir), secrets.default_model()
    )
    return _summarize_spans(detections, "secret_spans", secrets.BASE_KINDS)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.read()
    encoded = bpe.encode_documents(_read_documents(spark, data_dir), vocabulary)
    return bpe.audit_round_trip(encoded, vocabulary).select("doc_id", "round_trip.*")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, failed rules and keep/drop decision under the current policy."""
    decisions = quality.apply_policy(
        quality.build_ledger(_read_documents(spark, data_dir))
    )
    return decisions.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (F.col("failure_bits").bitwiseAND(build_rule_mask(BASE_RULES)) != 0).alias(
            "base_failed"
        ),
        *("kept", "policy_version", "failure_bits", "failed_rules"),
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of equal row count, clustered by language, source and size."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    size = F.length(content).cast("long") + 1
    metadata = DOCUMENTS.read(spark, data_dir).select(
        "doc_id",
        "lang",
        "source",
        size.alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    sharded = sharding.assign_shards(
        materialize(metadata, "metadata"), ["lang", "source", "size"], shards=8
    )
    return sharded.select(
        *("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot"),
        *(F.lit(None).cast("int").alias("grown_shard"), "curve_index"),
    )


def _summarize_spans(
    detections: DataFrame, spans_col: str, base_kinds: tuple[str, ...]
) -> DataFrame:
    base_spans = F.filter(spans_col, lambda span: span.base)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    summary_cols = F.sha2(format_spans(base_spans), 256).alias(
        "base_sha256"
    ), format_spans(F.col(spans_col)).alias("spans")
    return detections.select("doc_id", *map(count_spans, base_kinds), *summary_cols)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(DOCUMENTS.read(spark, data_dir))
