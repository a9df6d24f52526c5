"""Tests for PII detection and masking. All addresses, card numbers, account numbers and keys are synthetic."""

import hashlib
import random
import re

import pandas as pd

from tablewright.llm.personal_data import find_personal_data, mask_personal_data
from tablewright.llm.queries import personal_data_spans
from tests.llm.corpus import (
    assert_input_preserved,
    make_documents,
    make_edge_case_documents,
)
from tests.support import get_physical_plan, values


def luhn(text):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", text))]
    return (
        12 <= len(digits) <= 19
        and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(re.findall("[0-9]", text)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(spark, *texts):
    return values(find_personal_data(make_documents(spark, texts)))


def test_spans_match_reference_regexes_on_random_texts(spark):
    fragments = [
        *"a@.+- ()1é😀\n",
        "25",
        "256",
        "0",
        "x@y.z",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+1 555 010",
        "0" * 12,
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3_000)]
    texts += [
        "a@b.c+d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "00000000000001.2.3.4",
        "99999999999999999999.1.1.1",
    ]
    for text, spans in zip(texts, detect_spans(spark, *texts)):
        assert [
            (s.kind, s.start, s.end) for s in spans if s.kind in REFERENCE_DETECTORS
        ] == reference_spans(text), text
        assert all(
            text.encode()[s.byte_start : s.byte_end].decode() == text[s.start : s.end]
            for s in spans
        )


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    results = detect_spans(
        spark,
        "pay GB82 WEST 1234 5698 7654 32 now",
        "pay GB82 WEST 1234 5698 7654 33 now",
        "my card 4111111111111111",
        "then 4111111111111111",
        "serial 4111111111111111",
        "SSN 219-09-9999",
        "part 219-09-9999",
        "SSN 000-09-9999",
    )
    assert [[(span.kind, span.score) for span in spans] for spans in results] == [
        [("iban", 0.7)],
        [],
        [("card", 0.9)],
        [("card", 0.6)],
        [("card", 0.4)],
        [("ssn", 0.6)],
        [],
        [],
    ]


def test_iban_span_uses_country_specific_length(spark):
    texts = [
        "IBAN BE68 5390 0754 7034 BIC GKCCBEBB",
        "ES91 2100 0418 4502 0005 1332 EUR",
        "NO9386011117947 2024",
    ]
    masked = values(mask_personal_data(make_documents(spark, texts)))
    assert masked == ["IBAN [IBAN] BIC GKCCBEBB", "[IBAN] EUR", "[IBAN] 2024"]


def test_random_string_is_a_secret_only_with_context_keyword(spark):
    key = "9f3a7c1e5b2d8046aa17c3e9"
    texts = [
        f'token = "{key}"',
        f"API_KEY={key}==",
        f"sample: Bearer {key}",
        f"commit {key}",
        "key reconfigurations2",
    ]
    masked = values(mask_personal_data(make_documents(spark, texts)))
    assert masked == [
        'token = "[SECRET]"',
        "API_KEY=[SECRET]",
        "sample: Bearer [SECRET]",
        *texts[3:],
    ]


def test_handles_long_character_runs_and_many_matches(spark):
    runs = ["7" * 400_001, "1 " * 200_000, "a" * 400_000 + "@", "a@b" + ".c" * 200_000]
    results = detect_spans(spark, *runs, "é 1.2.3.4," * 30_000)
    assert [len(spans) for spans in results] == [0, 0, 0, 1, 30_000]
    assert results[-1][-1].end == 299_999


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        "é a@b.co, 10.0.0.1 😀",
        "+4 222 222 222 222 end",
        "nothing",
        None,
        "x@1.2.3.4.org!",
    ]
    masked = values(mask_personal_data(make_documents(spark, texts)))
    assert masked == ["é [EMAIL], [IP] 😀", "[PHONE] end", "nothing", None, "[EMAIL]!"]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = find_personal_data(make_edge_case_documents(spark)).collect()
    assert_input_preserved(rows)
    assert all(row.spans == [] for row in rows)
    assert mask_personal_data(make_edge_case_documents(spark).limit(0)).count() == 0


def test_report_matches_reference_on_sample_documents_without_python_udfs(
    spark, larger_data_dir
):
    texts = (
        pd.read_parquet(f"{larger_data_dir}/documents.parquet").set_index("doc_id").text
    )
    report = personal_data_spans(spark, larger_data_dir)
    for row in report.collect():
        spans = reference_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        spans += [
            ("secret", *match.span(1))
            for match in re.finditer('(?i)token = "([0-9a-f]{40})"', texts[row.doc_id])
        ]
        serialized = ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )
        assert (row.spans, row.n_spans) == (serialized, len(spans))
    assert "Python" not in get_physical_plan(report)
