"""Test data and helpers for the corpus operator tests."""

from collections.abc import Sequence
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Null, empty and blank texts, a null id, duplicate rows and ids, and multi-byte characters.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t\r"),
    (None, "A row without an id. It has two sentences."),
    (904, "This very row is in the table twice."),
    (904, "This very row is in the table twice."),
    (904, "And here is another text under its id!"),
    (905, "Ünïcödé 😀 İstanbul \x00 日本語。  end"),
]

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score secrets spans sure_spans fingerprint key row kept tree token_ids decoded copy copies "
    "shuffle_key draw lane poisson words offset hash template doc_key bytes start statistics label "
    "place segment column_0 component_id rate size"
).split()


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: pa.Schema) -> DataFrame:
    """Create a DataFrame from the rows, adding columns with conflicting and dotted names."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {
        name: lit("extra")
        for name in [*CONFLICTING_COLUMNS, "odd.name"]
        if name not in schema.names
    }
    return spark.createDataFrame(table).withColumns(extra_columns)


def make_documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    string_type, long_type = pa.string(), pa.int64()
    schema = {
        "doc_id": long_type,
        "text": string_type,
        "source": string_type,
        "lang": string_type,
        "n_chars": long_type,
    }
    return make_df(spark, rows, pa.schema(schema))


def read_sample_columns(sample_dir: Path, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    values = (
        pq.read_table(sample_dir / f"{table}.parquet", columns=list(columns))
        .to_pydict()
        .values()
    )
    return list(zip(*values))


def format_spans(spans: Sequence[tuple]) -> str:
    """Format spans as comma-separated ``kind:start:end`` entries, as in the reports."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(text: str) -> str:
    """Return the SHA-256 hex digest of the text."""
    return sha256(text.encode()).hexdigest()


def sorted_rows(rows: Sequence) -> list:
    """Convert rows to plain tuples and lists and sort them in a null-safe order."""

    def to_builtin(value: object) -> object:
        if isinstance(value, tuple | list):
            return (list if isinstance(value, list) else tuple)(map(to_builtin, value))
        return value

    return sorted(map(to_builtin, rows), key=repr)
