"""Five-stage pipeline that converts raw documents to token IDs.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its output is materialized
as Parquet on shared storage, so losing an executor only recomputes part of one stage. All stages except the last
return exactly the ``documents`` columns. Every stage handles nulls in any column, duplicate rows, text of any
length and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.llm import bpe, decontamination, jaccard, language, pii
from deedbook.llm.tables import BENCHMARK, DOCUMENTS
from deedbook.operators.sizing import repartition_if_small
from deedbook.sources.scratch import materialize

COLUMNS = DOCUMENTS.schema.names


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no language in the labelled data, and fill null ``lang`` with the prediction.

    Documents whose text is null or has no letters are dropped. If there are no labels to train on, all are dropped.
    """
    docs = _prepare_documents(docs)
    predictions = language.identify_language(docs, language.fit_language_model(docs))
    return (
        predictions.filter("NOT rejected")
        .withColumn("lang", F.coalesce("lang", "lang_pred"))
        .select(*COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the lowest ID in each cluster.

    Clusters use an 80% Jaccard similarity threshold on five-word shingles. Documents with no words are always kept.
    """
    return jaccard.drop_near_duplicates(
        _prepare_documents(docs), jaccard.Similarity(width=5, percent=80)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain or paraphrase a benchmark item from ``sf_dir``; null and empty texts are kept."""
    return decontamination.drop_contaminated(
        _prepare_documents(docs), BENCHMARK.read(spark, sf_dir)
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``; both columns are null for null text."""
    redacted = pii.redact_personal_data(
        _prepare_documents(docs), pii.default_model(spark)
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(
        *COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and token count; null or empty text yields no tokens."""
    encoded = bpe.encode_documents(_prepare_documents(docs), bpe.Vocabulary.read())
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the tokenized output."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return repartition_if_small(docs.select(*COLUMNS))
