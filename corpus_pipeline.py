"""Pipeline that turns raw documents into a shuffled, tokenised training mix.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus
tables. All stages but the last return the ``documents`` schema. In every stage, extra columns are
dropped, all columns are nullable, duplicate rows are treated as separate rows, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from linekeeper.llm import bpe, mixing, pii, quality, simhash
from linekeeper.llm.queries import read_table, training_labels
from linekeeper.sources.scratch import materialise

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents the quality classifier rejects, including null and wordless texts."""
    model = quality.fit_quality(docs, training_labels(spark, sf_dir))
    scored_df = quality.score_quality(docs, model, keep=COLUMNS)
    return scored_df.filter(col("score") >= quality.ACCEPTANCE_THRESHOLD).select(
        COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ``doc_id`` in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs.select(COLUMNS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. No rows are dropped."""
    redacted_df = pii.redact(docs, pii.tagger_from_patterns(docs), keep=COLUMNS)
    return redacted_df.withColumn("n_chars", length("text").cast("bigint")).select(
        COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a shuffled mix of the same size, weighting sources by the square root of their size.

    A document may be sampled several times, or not at all.
    """
    return mixing.resample_documents(
        docs, mixing.compute_repetition_rates(docs), keep=COLUMNS
    ).select(COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row's text as ``token_ids`` and ``token_offsets``."""
    encoded_df = bpe.encode(docs, bpe.read_ranks(), keep=["doc_id", "lang", "source"])
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
