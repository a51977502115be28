"""End-to-end tests that check the effect of each corpus pipeline stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from linekeeper.llm import bpe
from tests.llm.corpus import EDGE_CASE_ROWS


@pytest.fixture
def inputs(monkeypatch):
    """Capture each stage's input DataFrame, keyed by stage name."""
    stage_inputs = {}

    def wrap_stage(name, stage):
        return name, lambda spark, docs, data_dir: stage(
            spark, stage_inputs.setdefault(name, docs), data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [wrap_stage(*s) for s in corpus_pipeline.STAGES]
    )
    return stage_inputs


def test_handles_injected_cases_and_keeps_clean_documents(
    spark, samples, tmp_path, inputs
):
    table = pq.read_table(samples / "sf0.01" / "documents.parquet")
    labels = pq.read_table(samples / "sf0.01" / "labels.parquet")
    high_quality_ids = {row["doc_id"] for row in labels.to_pylist() if row["quality"]}
    texts = {row["doc_id"]: row["text"] for row in table.to_pylist()}
    duplicate_text, base_text = sorted({texts[i] for i in high_quality_ids}, key=len)[
        -8:-6
    ]
    # The junk text and the email address are synthetic.
    injected_texts = {
        5000: " ".join(f"{word}$$$" for word in base_text.split()),
        5001: duplicate_text,
        5002: duplicate_text + " End.",
        5003: base_text[:2000] + " someone@example.org and so on.",
    }
    edge_cases = [(doc_id and doc_id + 5000, text) for doc_id, text in EDGE_CASE_ROWS]
    extra_rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text) if text else None}
        for doc_id, text in [*injected_texts.items(), *edge_cases]
    ]
    corpus = pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)])
    pq.write_table(corpus, tmp_path / "documents.parquet")
    pq.write_table(labels, tmp_path / "labels.parquet")

    tokens = corpus_pipeline.run(spark, str(tmp_path))
    _, accepted, deduplicated, redacted, mixed = (
        docs.collect() for docs in inputs.values()
    )

    assert all(docs.dtypes == inputs["quality"].dtypes for docs in inputs.values())
    accepted_ids, deduplicated_ids = (
        {row.doc_id for row in rows} for rows in (accepted, deduplicated)
    )
    assert len(high_quality_ids & accepted_ids) >= 0.98 * len(high_quality_ids)
    assert accepted_ids & {*injected_texts, 5901, 5902, 5903} == {5001, 5002, 5003}
    assert deduplicated_ids & injected_texts.keys() == {5003}
    assert len({row.text for row in deduplicated}) == len(deduplicated) == len(redacted)

    changed = set(deduplicated) - set(redacted)
    assert all(any(c.isdigit() or c == "@" for c in row.text) for row in changed)
    assert not any("@" in row.text for row in redacted)
    assert all(row.n_chars == len(row.text) for row in redacted)
    assert set(mixed) < set(redacted) and len(set(mixed)) < len(mixed)

    decoded = bpe.decode(tokens, bpe.read_ranks()).collect()
    assert sorted(row.decoded.decode() for row in decoded) == sorted(
        row.text for row in mixed
    )


def test_empty_corpus_produces_empty_output(spark, samples, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(samples / "sf0.001" / name).slice(0, 0), tmp_path / name
        )

    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
