"""Quality rules built from native Spark expressions, run as a cascade that stops at a document's first failure."""

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from hoptrail.llm.frames import (
    WORD_PATTERN,
    bounded_sample,
    temp_column_name,
    text_or_empty,
    split_words,
)
from hoptrail.session import materialize

REPEAT_WINDOW = 3


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    This holds even inside a branch or a lambda, where Spark does no common subexpression elimination.
    """
    return transform(array(value), func)[0]


def _count_chars(char_class: str, text: Column) -> Column:
    """Count the characters of ``text`` that match a regex character class."""
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Sorting makes duplicate n-grams adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram.words == get(sorted_ngrams, index - 1).words) | (
                ngram.words == get(sorted_ngrams, index + 1).words
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def build_ngram(word: Column, start: Column) -> Column:
        next_words = [get(words, start + offset) for offset in range(1, REPEAT_WINDOW)]
        return struct(
            concat_ws(" ", word, *next_words).alias("words"), start.alias("start")
        )

    ngrams = transform(
        F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0))),
        build_ngram,
    )
    return _bind_once(
        _bind_once(sort_array(ngrams), find_duplicate_starts), count_covered_words
    )


# The metrics available to rules, each a function of a document's text and words.
METRICS: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(array_join(words, "")),
    "n_symbols": lambda text, words: _count_chars("#*$%&|<>", text),
    "n_capitals": lambda text, words: _count_chars(r"\p{Lu}", text),
    "n_digits": lambda text, words: _count_chars("0-9", text),
    "n_lines": lambda text, words: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: _bind_once(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    ),
    "n_repeat_words": lambda text, words: _bind_once(words, _count_repeated_words),
}


@dataclass(frozen=True)
class QualityRule:
    """A named rule for rejecting documents. ``rejects`` receives the metrics and ``text`` as columns keyed by name."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


TOO_SHORT = QualityRule("too_short", lambda doc: doc["n_words"] < 50)
REPEATED_WORDS = QualityRule(
    "repeated_words", lambda doc: 100 * doc["n_repeat_words"] > 50 * doc["n_words"]
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPEATED_WORDS,
    QualityRule("symbols", lambda doc: 100 * doc["n_symbols"] > 25 * doc["n_words"]),
    QualityRule(
        "capitals", lambda doc: 100 * doc["n_capitals"] > 30 * doc["word_chars"]
    ),
    QualityRule("digits", lambda doc: 100 * doc["n_digits"] > 50 * doc["word_chars"]),
    QualityRule(
        "word_length",
        lambda doc: ~doc["word_chars"].between(2 * doc["n_words"], 15 * doc["n_words"]),
    ),
    QualityRule(
        "repeated_lines", lambda doc: 100 * doc["n_dup_lines"] > 70 * doc["n_lines"]
    ),
)


def filter_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    *,
    report: Sequence[str] = (),
    sample_size: int = 1_000,
) -> DataFrame:
    """Order ``rules`` with ``plan_cascade`` and apply them with ``run_cascade``."""
    return run_cascade(
        docs,
        plan_cascade(docs, rules, report=report, sample_size=sample_size),
        report=report,
    )


def run_cascade(
    docs: DataFrame, rules: Sequence[QualityRule], *, report: Sequence[str] = ()
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the first failing rule, or null) and the metrics named in ``report``.

    A rule is evaluated only for documents that passed all earlier rules. Reported metrics are computed for
    every document, and the rules reuse them. Rule order affects ``rejected_by`` and the cost, but never ``kept``.

    A null text is treated as empty, and a rule that evaluates to null rejects nothing. Every row, including
    duplicates, is evaluated on its full text. Input columns are preserved unless a new column has the same name.
    """
    words_col = temp_column_name()
    metrics_df, metrics = _with_metrics(docs, words_col, report)
    failures = [when(rule.rejects(metrics), rule.name) for rule in rules]
    evaluated_df = metrics_df.withColumn(
        "rejected_by", coalesce(*failures, lit(None).cast("string"))
    )
    return evaluated_df.withColumn("kept", col("rejected_by").isNull()).drop(words_col)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    *,
    report: Sequence[str] = (),
    sample_size: int = 1_000,
) -> list[QualityRule]:
    """Order ``rules`` by their rejection counts and run times, measured on at most ``sample_size`` documents."""
    if len(rules) < 2:
        return list(rules)
    sample_df, metrics = _with_metrics(
        bounded_sample(docs, sample_size, "doc_id").select("text"),
        temp_column_name(),
        report,
    )
    sample_df = materialize(sample_df)
    predicates = [rule.rejects(metrics) for rule in rules]

    def time_predicate(predicate: Column) -> float:
        query = sample_df.select(predicate)
        start_time = time.perf_counter()
        query.write.format("noop").mode("append").save()
        return time.perf_counter() - start_time

    # This pass also warms up the JVM, so every rule's code is compiled before it is timed.
    outcome_counts = Counter(
        tuple(row) for row in sample_df.select(*predicates).collect()
    )
    durations = [time_predicate(predicate) for predicate in predicates]
    # The fastest run is mostly job overhead. Subtract only 90% of it so that noise can't make a rule look free.
    costs = [seconds - 0.9 * min(durations) for seconds in durations]
    return [
        rules[index] for index in order_by_rejections_per_cost(outcome_counts, costs)
    ]


def order_by_rejections_per_cost(
    outcome_counts: Mapping[tuple[bool | None, ...], int], costs: Sequence[float]
) -> list[int]:
    """Return rule indexes, greedily ordered by how many remaining documents each rejects per unit of cost.

    ``outcome_counts`` holds the document count for each combination of rule results, so a rule gets no credit
    for documents that an earlier rule already rejected. Ties go to the cheapest rule.
    """
    order: list[int] = []
    while remaining := [rule for rule in range(len(costs)) if rule not in order]:
        rejections = {
            rule: sum(count for failed, count in outcome_counts.items() if failed[rule])
            for rule in remaining
        }
        _, _, best = min(
            (-rejections[rule] / costs[rule], costs[rule], rule) for rule in remaining
        )
        order.append(best)
        outcome_counts = {
            failed: count
            for failed, count in outcome_counts.items()
            if not failed[best]
        }
    return order


def _with_metrics(
    docs: DataFrame, words: str, report: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``docs`` with the ``words`` column and reported metrics added, plus an expression for every metric."""
    text = text_or_empty()
    metrics = {
        name: metric_fn(text, col(words)).cast("long")
        for name, metric_fn in METRICS.items()
    }
    metrics_df = docs.withColumn(words, split_words(text)).withColumns(
        {name: metrics[name] for name in report}
    )
    return metrics_df, {**metrics, **{name: col(name) for name in report}, "text": text}
