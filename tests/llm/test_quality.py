"""Tests for the quality filter cascade: metrics, rule ordering and short-circuit evaluation."""

from pyspark.sql.functions import aggregate, lit, md5, raise_error, sequence

from hoptrail.llm import queries
from hoptrail.llm.quality import (
    DEFAULT_RULES,
    TOO_SHORT,
    QualityRule,
    filter_quality,
    order_by_rejections_per_cost,
    plan_cascade,
    run_cascade,
)
from tests.llm.support import (
    assert_native_plan,
    documents,
    prose,
    run_query_sql,
    read_stored_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, collect_sorted_rows

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_metrics_match_hand_computed_values(spark, tmp_path):
    cases = {
        None: (0, 0, 0, 0, 0),
        " \n\t\n \n": (0, 0, 0, 0, 0),
        "a\u00a0b 😀\x0b<#>": (3, 7, 3, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "x a b c d y a b c d z A b c": (14, 14, 0, 0, 8),
        "p q\np q\r\np q\n\n\np q": (8, 8, 0, 2, 8),
    }
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[(n, text, None, None, None) for n, text in enumerate(cases)],
    )
    result_table = queries.quality_verdicts(spark, data_dir).toArrow()
    assert [
        row[1:] for row in collect_sorted_rows(result_table, "doc_id", *METRIC_COLUMNS)
    ] == list(cases.values())
    assert_rows_equal(result_table, run_query_sql(data_dir, "quality_verdicts"))


def test_each_rule_rejects_matching_low_quality_text(spark):
    words = prose(1, 200).split()
    texts_by_reason = {
        None: " ".join(words),
        "too_short": " ".join(words[:49]),
        "repeated_words": " ".join(words * 2),
        "symbols": " | ".join(words),
        "capitals": " ".join(words).upper(),
        "digits": " ".join(f"{word}{1000000 + n}" for n, word in enumerate(words)),
        "word_length": " ".join(word * 6 for word in words),
        "repeated_lines": "".join(
            f"{prose(n, 20)}\nyes\nno\n{n % 7}\n" for n in range(100)
        ),
    }
    result_df = run_cascade(documents(spark, texts_by_reason.values()), DEFAULT_RULES)
    assert [
        reason for _, reason in collect_sorted_rows(result_df, "doc_id", "rejected_by")
    ] == list(texts_by_reason)


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = QualityRule(
        "trap", lambda doc: raise_error(doc["text"]).cast("boolean")
    )
    assert collect_sorted_rows(
        run_cascade(documents(spark, ["short", None]), [TOO_SHORT, raising_rule]),
        "kept",
    ) == [(False,), (False,)]


def test_orders_rules_by_marginal_rejections_per_cost():
    outcome_counts = {
        (True, True, False, False): 50,
        (True, False, False, False): 5,
        (False, False, True, None): 20,
    }
    assert order_by_rejections_per_cost(outcome_counts, [2, 1, 4, 0.1]) == [1, 2, 0, 3]
    assert order_by_rejections_per_cost(outcome_counts, [1, 2, 1, 0.1]) == [0, 2, 3, 1]


def test_plan_prefers_faster_of_equally_selective_rules(spark):
    def is_too_short_slow(doc):
        digest = aggregate(
            sequence(lit(1), lit(20_000)), doc["text"], lambda acc, _: md5(acc)
        )
        return (digest != "") & TOO_SHORT.rejects(doc)

    rules = [
        QualityRule("slow", is_too_short_slow),
        QualityRule("idle", lambda doc: doc["n_words"] < 0),
        TOO_SHORT,
    ]
    assert (
        plan_cascade(documents(spark, [prose(n, n) for n in range(100)]), rules)[0]
        == TOO_SHORT
    )


def test_handles_edge_case_rows_and_very_long_text(spark):
    rows = [
        (None, prose(0)),
        (1, prose(1)),
        (1, prose(1)),
        (2, None),
        (3, "spam and eggs " * 70_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "kept", "n_words", "n_repeat_words"
    )
    result = collect_sorted_rows(
        filter_quality(docs_df, report=["n_repeat_words"]),
        "doc_id",
        "kept",
        "n_repeat_words",
        "n_words",
    )
    expected = [
        (None, True, 0),
        (1, True, 0),
        (1, True, 0),
        (2, False, 0),
        (3, False, 210_000),
    ]
    assert result == [(*row, "extra") for row in expected]
    assert filter_quality(documents(spark, [])).count() == 0


def test_sample_documents_match_reference_sql_and_labels(spark, sample_tables):
    result_df = queries.quality_verdicts(spark, sample_tables)
    assert_native_plan(result_df)
    result_table = result_df.toArrow()
    assert_rows_equal(result_table, run_query_sql(sample_tables, "quality_verdicts"))
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_stored_rows(sample_tables, "labels")
    }
    rows = collect_sorted_rows(result_table, "doc_id", "base_failed", "kept")
    label_matches = [
        kept == labels[doc_id]
        for doc_id, base_failed, kept in rows
        if doc_id in labels and not base_failed
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
