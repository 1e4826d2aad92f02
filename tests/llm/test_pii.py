"""Finding personal data. Every address, number and credential here is made up for the tests."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoptrail.llm import queries
from hoptrail.llm.boosting import BoostedTrees
from hoptrail.llm.pii import (
    find_best_threshold,
    bootstrap_detector,
    find_personal_data,
    redact_personal_data,
    redact_spans,
)
from hoptrail.llm.pii_examples import generate_synthetic_examples
from hoptrail.llm.pii_patterns import HIGH_CONFIDENCE_KINDS, Span, scan_for_pii
from tests.llm.support import (
    documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

CARD_NUMBER = "4111 1111 1111 1111"


def find_pii_spans_reference(text: str) -> list[tuple[str, int, int]]:
    """Return the high-confidence PII spans using unoptimized reference regexes."""

    def is_card(digits):
        luhn_sum = sum(
            int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d))))
            for i, d in enumerate(reversed(digits))
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: is_card(re.findall("[0-9]", value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(re.findall("[0-9]", value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return bootstrap_detector(documents(spark, [None, *map(prose, range(50))]))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.+- (\né😀٣",
                "b.c",
                "1",
                "0255",
                "256",
                "1.2",
                "5550123",
                CARD_NUMBER,
            ]
        ),
        max_size=25,
    )
)
def test_high_confidence_spans_match_reference_patterns(parts):
    text = "".join(parts)
    assert sorted(scan_for_pii(text)[0]) == sorted(find_pii_spans_reference(text))


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        (
            f"😀 ann@example.com, {CARD_NUMBER}, 10.0.0.1, +1 (555) 555-0100",
            "😀 [EMAIL], [CARD], [IP], [PHONE]",
        ),
        ("ask ann [at] example [dot] com now", "ask [SPELLED_EMAIL] now"),
        (
            "call (555) 555-0100 or Tel: 5555550100",
            "call [LOCAL_PHONE] or Tel: [LOCAL_PHONE]",
        ),
        ("my SSN is 000-12-3456.", "my SSN is [NATIONAL_ID]."),
        ("seen from 2001:db8::8a2e:370 today", "seen from [IPV6] today"),
        ("paid with 4111111111111112 today", "paid with [ACCOUNT] today"),
        ('token = "0123456789abcdef0123456789abcdef" too', 'token = "[SECRET]" too'),
        ("and password=hunter22", "and password=[SECRET]"),
        ("order 4111111111111112 left on 2024-03-15 at 12:30:45", None),
        ("commit 0123456789abcdef0123456789abcdef, ISBN 978-3-16-148410-0", None),
        ("Note: nothing happened at home. About 12 500 people came.", None),
    ],
)
def test_detects_pii_by_format_and_context(detector, text, wanted):
    assert redact_spans(text, detector.spans([text])[0]) == (wanted or text)


def test_detector_accuracy_on_held_out_examples(detector):
    examples = [
        example
        for example in generate_synthetic_examples([prose(99, 20)], 1500, seed=9)
        if not scan_for_pii(example[0])[0]
    ]
    predictions = detector.spans([text for text, _ in examples])
    assert (
        np.mean(
            [spans == expected for spans, (_, expected) in zip(predictions, examples)]
        )
        >= 0.97
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    model = BoostedTrees.fit(features[:2000], labels[:2000], trees=20, depth=3)
    assert np.mean((model.predict(features[2000:]) > 0.5) == labels[2000:]) >= 0.95


def test_higher_false_negative_cost_lowers_threshold():
    scores = np.array([0.32, 0.33, 0.34, 0.9])
    labels = np.array([True, False, False, True])
    assert (
        find_best_threshold(scores, labels, 1),
        find_best_threshold(scores, labels, 5),
    ) == (0.5, 0.3)


def test_overlapping_spans_merge_into_one_placeholder():
    assert (
        redact_spans(
            "0123456789", [Span("ip", 3, 8), Span("phone", 1, 5), Span("card", 8, 9)]
        )
        == "0[PHONE][CARD]9"
    )


def test_handles_edge_case_rows_and_very_long_texts(spark, detector):
    long_text = "a" * 300_000 + " " + "7" * 300_000 + " "
    rows = [
        (0, None),
        (1, ""),
        (None, "a@b.cc"),
        (2, long_text + "a@b.cc"),
        (3, "plain"),
        (3, "plain"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "spans")
    span_starts_df = find_personal_data(docs_df, detector).selectExpr(
        "doc_id", "spans.start"
    )
    assert collect_sorted_rows(span_starts_df) == [
        (None, [0]),
        (0, []),
        (1, []),
        (2, [len(long_text)]),
        (3, []),
        (3, []),
    ]
    redacted_texts = [
        text
        for _, text in collect_sorted_rows(
            redact_personal_data(docs_df, detector), "doc_id", "text"
        )
    ]
    assert redacted_texts == [
        "[EMAIL]",
        None,
        "",
        long_text + "[EMAIL]",
        "plain",
        "plain",
    ]


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        collect_sorted_rows(
            find_personal_data(docs_df, bootstrap_detector(docs_df, examples=200))
        )
        == []
    )


def test_sample_documents_match_reference_spans(spark, sample_tables):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_stored_rows(sample_tables, "documents")
    }
    rows = collect_sorted_rows(queries.personal_data(spark, sample_tables))
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        reference_spans = find_pii_spans_reference(texts[doc_id])
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span) for span in reference_spans
        )
        assert counts == [
            sum(span[0] == kind for span in reference_spans)
            for kind in HIGH_CONFIDENCE_KINDS
        ]
        assert digest == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and spans.startswith(serialized_spans)
        assert not spans or re.search("[0-9]", texts[doc_id])
