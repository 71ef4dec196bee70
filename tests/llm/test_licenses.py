"""Test license scanning against brute-force matching of every template with every window."""

from random import Random

import pytest

from signalstate.llm import jobs
from signalstate.llm.license_notices import COMMON_NOTICES
from signalstate.llm.licenses import LicenseScanner
from tests.llm.corpus import (
    documents,
    replace_random_words,
    prose,
    table,
    with_clashing_columns,
    words,
)


def shingles(text: str | None) -> list[tuple[str, ...]]:
    tokens = words(text)
    return list(zip(tokens, tokens[1:], tokens[2:]))


def brute_force_license_scores(texts: list[str]) -> dict[tuple[int, str], float]:
    best_scores = {}
    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        for name, notice in COMMON_NOTICES:
            notice_shingles = set(shingles(notice))
            stride = 1 << (len(shingles(notice)) - 1).bit_length()
            for start in range(
                0,
                0 if notice_shingles.isdisjoint(doc_shingles) else len(doc_shingles),
                stride,
            ):
                containment = len(
                    notice_shingles.intersection(
                        doc_shingles[start : start + 2 * stride]
                    )
                ) / len(notice_shingles)
                if containment >= 0.8:
                    best_scores[doc_id, name] = max(
                        containment, best_scores.get((doc_id, name), 0)
                    )
    return best_scores


def test_edited_notices_at_any_offset_match_brute_force(spark):
    rng = Random(1)
    texts = [
        f"{prose(rng, rng.randrange(151))} {replace_random_words(rng, notice, n_edits)} {prose(rng, 9)}"
        for _, notice in COMMON_NOTICES
        for n_edits in (0, 1, 3)
    ]
    texts.append(" ".join(notice for _, notice in COMMON_NOTICES))
    actual = LicenseScanner().scan(documents(spark, texts)).collect()
    expected = brute_force_license_scores(texts)
    assert {(row.doc_id, row.license): row.containment for row in actual} == expected
    assert min(expected.values()) < 0.85


def test_scan_handles_edge_case_rows_word_offsets_and_overlapping_licenses(spark):
    rows = [
        *[(1, None), (2, ""), (3, "rights reserved"), (None, "ALL\nrights, reserved")],
        *[(4, f"{prose(Random(2), 200_000)} Released under the MIT License.")] * 2,
        (5, dict(COMMON_NOTICES)["BSD-3-Clause"]),
    ]
    docs_df = with_clashing_columns(table(spark, "doc_id long, text string", rows))
    actual = LicenseScanner().scan(docs_df).orderBy("doc_id", "license").collect()
    assert [(row.doc_id, row.license, row.first_word, row.best) for row in actual] == [
        (None, "LicenseRef-all-rights-reserved", 0, True),
        (4, "MIT", 200_001, True),
        (5, "BSD-2-Clause", 0, False),
        (5, "BSD-3-Clause", 0, True),
    ]
    assert actual[1].end_word == 200_005


def test_scan_is_empty_without_documents_or_valid_templates(spark):
    assert LicenseScanner().scan(documents(spark, [])).collect() == []
    invalid_templates = [("short", "too short"), ("none", None)]
    templates_df = table(spark, "license string, text string", invalid_templates)
    assert (
        LicenseScanner().scan(documents(spark, ["too short"]), templates_df).collect()
        == []
    )


@pytest.mark.parametrize("jaccard", [0.05, 0.19, 0.5])
def test_lsh_band_count_bounds_miss_probability(jaccard):
    assert (1 - jaccard**2) ** LicenseScanner().bands(jaccard) <= 1e-6


def test_job_matches_brute_force_on_sample_corpus(spark, corpus_dir):
    docs = jobs.read_table(spark, corpus_dir, "documents").orderBy("doc_id").collect()
    actual = jobs.license_findings(spark, corpus_dir).collect()
    expected = brute_force_license_scores([doc.text for doc in docs])
    assert (
        expected
        and {(row.doc_id, row.license): row.containment for row in actual} == expected
    )
