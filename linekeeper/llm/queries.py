"""Queries that run each corpus operator on a full table with production settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from linekeeper.llm import (
    bpe,
    hamming_search,
    mixing,
    pii,
    quality,
    secret_scan,
    simhash,
)
from linekeeper.llm.columns import format_spans
from linekeeper.llm.license_scan import find_licenses
from linekeeper.llm.license_templates import BASE_TEMPLATES
from linekeeper.llm.pii_patterns import PII_KINDS

QUERY_ID_MODULUS = 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the k nearest neighbours of each vector whose id is divisible by 20.

    All vectors are searched, using the Hamming distance between their sign bits.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    n_bits = vectors.agg(greatest(F.max(size("embedding")), lit(1))).first()[0]
    code = hamming_search.binary_quantise(col("embedding"), n_bits)
    items = vectors.select(col("vec_id").alias("id"), code.alias("code"))
    queries = items.filter(col("id") % QUERY_ID_MODULUS == 0)
    return hamming_search.find_nearest_neighbours(items, queries, k, n_bits)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base-rule match counts and digest, plus the spans from all rules."""
    secrets_df = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base_spans = F.filter("secrets", lambda span: span["kind"].isin(base_kinds))
    return secrets_df.select(
        "doc_id", *_span_summary(base_kinds, base_spans, col("secrets"))
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~quality.is_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, quality probability and predicted label."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.fit_quality(documents, training_labels(spark, data_dir))
    return quality.score_quality(documents, model).select(
        "doc_id",
        quality.is_held_out().alias("held_out"),
        "score",
        (col("score") >= quality.ACCEPTANCE_THRESHOLD).cast("int").alias("predicted"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    ranks = bpe.read_ranks()
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), ranks)
    ids_string = array_join(col("token_ids").cast("array<string>"), " ")
    digests = {
        "n_tokens": size("token_ids").cast("bigint"),
        "ids_sha256": sha2(ids_string, 256),
    }
    decoded = bpe.decode(encoded.withColumns(digests), ranks, keep=["doc_id", *digests])
    return decoded.select(
        "doc_id", *digests, sha2("decoded", 256).alias("decoded_sha256")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base-template match positions, license labels and maximum coverage."""
    licenses_df = find_licenses(read_table(spark, data_dir, "documents"))
    base_spans = F.filter(
        "licenses", lambda span: span["template"] < len(BASE_TEMPLATES)
    )

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    return licenses_df.select(
        "doc_id",
        "n_words",
        size(base_spans).cast("bigint").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        coalesce(array_max("licenses.coverage"), lit(0.0)).alias("score"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII pattern match counts and digest, plus pattern and tagger spans."""
    documents = read_table(spark, data_dir, "documents")
    pii_df = pii.find_pii(documents, pii.tagger_from_patterns(documents))
    return pii_df.select(
        "doc_id", *_span_summary(PII_KINDS, col("sure_spans"), col("spans"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample a shuffled corpus of equal size, weighting sources by the square root of their size."""
    documents = read_table(spark, data_dir, "documents")
    return mixing.resample_documents(
        documents, mixing.compute_repetition_rates(documents)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def _span_summary(
    kinds: Sequence[str], base_spans: Column, all_spans: Column
) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    ]
