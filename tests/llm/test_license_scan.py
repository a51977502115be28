"""Tests for license detection by diagonal voting: brute-force parity and edited notices."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from linekeeper.llm import license_scan
from linekeeper.llm.license_scan import WORD_PATTERN, find_licenses
from linekeeper.llm.license_templates import (
    BASE_TEMPLATES,
    DEFAULT_TEMPLATES,
    LicenseTemplate,
)
from linekeeper.llm.queries import license_report
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    read_sample_columns,
)

EXACT_MATCH_TEMPLATES = [
    template for template in DEFAULT_TEMPLATES if template.min_coverage == 1
]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def brute_force_scan(text: str | None, templates) -> list[tuple[int, str]]:
    words = tokenize_words(text)
    phrases = [
        (tokenize_words(template.text), template.label) for template in templates
    ]
    return [
        (start, label)
        for start in range(len(words))
        for phrase, label in phrases
        if words[start] == phrase[0] and words[start : start + len(phrase)] == phrase
    ]


def license_positions(rows) -> list:
    return sorted_rows(
        [
            (r.doc_id, r.n_words, [(s.first_word, s.label) for s in r.licenses])
            for r in rows
        ]
    )


@pytest.mark.parametrize("most_broadcast", [license_scan.MOST_BROADCAST_WORDS, 0])
def test_exact_phrases_match_brute_force_on_edge_cases(
    strained, monkeypatch, most_broadcast
):
    monkeypatch.setattr(license_scan, "MOST_BROADCAST_WORDS", most_broadcast)
    texts = [
        "CC-BY-NC cc_by_nc cc by cc by nc",
        "Under\nthe (MIT) License; under the MIT under the mit license",
        "under the mit x license, under the mit the mit license, écc by nc, cc by\xa0nc",
        "Apache License, Version 2.0 but not Apache License Version 20",
        "cc by",
        "word " * 200_000 + "cc by nc " * 500,
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, texts[0]),
        (0, texts[0]),
        (0, texts[1]),
    ]
    expected = [
        (i, len(tokenize_words(text)), brute_force_scan(text, EXACT_MATCH_TEMPLATES))
        for i, text in set(rows)
    ]

    assert license_positions(
        find_licenses(make_documents(strained, rows)).collect()
    ) == sorted_rows(expected)


def test_license_report_matches_brute_force_on_sample(spark, sample):
    expected = []
    for doc_id, text in read_sample_columns(sample, "documents", "doc_id", "text"):
        base_matches, all_matches = brute_force_scan(
            text, BASE_TEMPLATES
        ), brute_force_scan(text, EXACT_MATCH_TEMPLATES)
        start_bounds = (
            agg((start for start, _ in base_matches), default=None)
            for agg in (min, max)
        )
        labels = (
            ",".join(sorted({label for _, label in matches}))
            for matches in (base_matches, all_matches)
        )
        score = float(bool(all_matches))
        expected.append(
            (
                doc_id,
                len(tokenize_words(text)),
                len(base_matches),
                *start_bounds,
                *labels,
                score,
            )
        )

    assert sorted_rows(license_report(spark, str(sample)).collect()) == sorted_rows(
        expected
    )


def test_merges_adjacent_diagonals_of_edited_notice_into_one_span(spark):
    notice = [f"w{i}" for i in range(20)]
    edited = ["start", *notice[:7], "two", "more", *notice[7:13], *notice[14:]]
    texts = [edited, notice + notice, notice[:10] + ["gap"] * 50 + notice[10:]]
    docs = make_documents(
        spark, [(i, " ".join(words)) for i, words in enumerate(texts)]
    )
    actual = find_licenses(
        docs, [LicenseTemplate("own", " ".join(notice), 0.75)]
    ).collect()

    assert sorted_rows([(row.doc_id, row.licenses) for row in actual]) == [
        (0, [(1, 22, 0, "own", 0.95)]),
        (1, [(0, 20, 0, "own", 1.0), (20, 40, 0, "own", 1.0)]),
        (2, []),
    ]


def test_verification_rejects_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda first, *_: length(first))
    docs = make_documents(spark, [(1, "aa bb cc dd"), (2, "so cc by nc")])

    assert license_positions(find_licenses(docs).collect()) == [
        (1, 4, []),
        (2, 4, [(1, "cc-by-nc")]),
    ]


def test_handles_empty_input_and_rejects_short_template(spark):
    assert find_licenses(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 3 words"):
        find_licenses(
            make_documents(spark, []), [LicenseTemplate("mit", "MIT license")]
        )
