"""Tests for license notice scanning. The misspelt notices are synthetic test data."""

import random
import re

import pandas as pd
import pytest

from tablewright.llm.licenses import COMMON_NOTICES, LicenseNotice, scan_licenses
from tablewright.llm.queries import license_notices
from tests.llm.corpus import (
    assert_input_preserved,
    make_documents,
    make_edge_case_documents,
)
from tests.support import values


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        previous, costs = costs, [row]
        for column, target_char in enumerate(target):
            costs.append(
                min(
                    previous[column] + (source_char != target_char),
                    previous[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def brute_force_matches(text, notice):
    words, matches, accepted = text.split(), [], []
    for start in range(len(words)):
        ends = range(start + 1, len(words) + 1)
        candidates = [
            (edit_distance(" ".join(words[start:end]), notice.phrase), start, end)
            for end in ends
        ]
        matches.append(min(candidates))
    for edits, start, end in sorted(matches):
        if edits == 0 or (
            edits <= notice.max_edits
            and all(end <= a or b <= start for a, _, b in accepted)
        ):
            accepted.append((start, edits, end))
    return [match[:2] for match in sorted(accepted)]


@pytest.mark.parametrize(
    "notice",
    [
        LicenseNotice("ab ab", "x", 0),
        LicenseNotice("ab ca", "x", 1),
        LicenseNotice("abc ab c", "x", 3),
    ],
)
def test_seed_based_search_matches_brute_force(spark, notice):
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices(["ab", "c", "ca", "abc", "b", "abca", "cab"], k=9))
        for _ in range(300)
    ]
    for text, matches in zip(
        texts, values(scan_licenses(make_documents(spark, texts), [notice]))
    ):
        assert [(match.word, match.edits) for match in matches] == brute_force_matches(
            text, notice
        ), text


def test_span_offsets_refer_to_original_text(spark):
    text = (
        "Ünïcode 😀 first. (The APACHE\n  Licence), CC-BY; submit license, mit licenseé"
    )
    (matches,) = values(scan_licenses(make_documents(spark, [text])))
    assert [
        (match.label, match.word, match.edits, text[match.start : match.end])
        for match in matches
    ] == [
        ("apache", 4, 1, "APACHE\n  Licence"),
        ("cc-by", 6, 0, "CC-BY"),
    ]


def test_three_letter_license_names_require_exact_match(spark):
    texts = [
        "a bad license plate",
        "does it license music",
        "the mitt license",
        "MIT licence",
        "BSD licenses",
    ]
    results = values(scan_licenses(make_documents(spark, texts)))
    assert [[match.label for match in matches] for matches in results] == [
        [],
        [],
        [],
        ["mit"],
        ["bsd"],
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    assert (
        values(
            scan_licenses(
                make_documents(spark, ["the mit", "license", "cc", "by"]).coalesce(1)
            )
        )
        == [[]] * 4
    )


def test_notice_must_be_longer_than_max_edits(spark):
    with pytest.raises(ValueError):
        scan_licenses(make_documents(spark, []), [LicenseNotice("ab", "x", 2)])


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = scan_licenses(make_edge_case_documents(spark)).collect()
    assert_input_preserved(rows)
    assert [row.n_words for row in rows] == [
        0,
        0,
        0,
        200_000,
        1,
        120,
        120,
        90,
        80,
        70,
        0,
    ]
    assert scan_licenses(make_edge_case_documents(spark).limit(0)).collect() == []


def test_report_matches_reference_on_sample_documents(spark, larger_data_dir):
    texts = (
        pd.read_parquet(f"{larger_data_dir}/documents.parquet").set_index("doc_id").text
    )
    for row in license_notices(spark, larger_data_dir).collect():
        words = re.findall(
            r"[a-z0-9\x80-\U0010FFFF]+", texts[row.doc_id].encode().lower().decode()
        )
        labels_by_offset = {
            start: notice.label
            for notice in COMMON_NOTICES
            for start in range(len(words))
            if words[start : start + len(notice.phrase.split())]
            == notice.phrase.split()
        }
        bounds = (
            min(labels_by_offset, default=None),
            max(labels_by_offset, default=None),
        )
        assert row[1:6] == (
            len(words),
            len(labels_by_offset),
            *bounds,
            ",".join(sorted(set(labels_by_offset.values()))),
        )
        assert set(labels_by_offset.values()) <= set(row.labels.split(",")) and (
            row.score > 0
        ) == bool(row.labels)
