"""Detect and redact PII using validated patterns, plus boosted trees that classify ambiguous candidates."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, pmod, substring

from hoptrail.llm.batches import with_fields
from hoptrail.llm.boosting import BoostedTrees
from hoptrail.llm.frames import bounded_sample, text_or_empty, valid_text
from hoptrail.llm.pii_examples import generate_synthetic_examples
from hoptrail.llm.pii_patterns import (
    CONTEXT_CHARACTERS,
    AMBIGUOUS_KINDS,
    KINDS,
    PREFILTER_PATTERN,
    Span,
    extract_features,
    scan_for_pii,
)

# One in this many examples is held out from training to calibrate the thresholds.
CALIBRATION_FOLD = 4
CANDIDATES_PER_CALL = 10_000

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)


@dataclass(frozen=True)
class Detector:
    """A PII detector made of boosted trees that score candidates and a decision threshold for each kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: Iterable[tuple[str, Sequence[Span]]], miss_cost: float = 2.0
    ) -> "Detector":
        """Train on a bounded number of texts with their ground-truth spans.

        Each threshold minimises the holdout error, where a false negative costs ``miss_cost`` false positives.
        """
        rows = [
            (
                extract_features(text, candidate),
                candidate in spans,
                candidate.kind,
                index % CALIBRATION_FOLD == 1,
            )
            for index, (text, spans) in enumerate(examples)
            for candidate in scan_for_pii(text)[1]
        ]
        if all(is_holdout for *_, is_holdout in rows):
            raise ValueError("The examples hold no candidate to learn from")
        features, labels, kinds, holdout_mask = map(np.array, zip(*rows))
        trees = BoostedTrees.fit(features[~holdout_mask], labels[~holdout_mask])
        scores = trees.predict(features)
        masks = {kind: holdout_mask & (kinds == kind) for kind in AMBIGUOUS_KINDS}
        return cls(
            trees,
            {
                kind: find_best_threshold(scores[mask], labels[mask], miss_cost)
                for kind, mask in masks.items()
            },
        )

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's PII spans, sorted by kind and start.

        High-confidence spans are always kept. Where candidates overlap, only the best is kept.
        """
        scan_results = [scan_for_pii(text) for text in texts]
        candidates = [
            (index, span)
            for index, (_, ambiguous) in enumerate(scan_results)
            for span in ambiguous
        ]
        accepted: list[list[tuple[float, Span]]] = [[] for _ in texts]
        for start in range(0, len(candidates), CANDIDATES_PER_CALL):
            batch = candidates[start : start + CANDIDATES_PER_CALL]
            scores = self.trees.predict(
                np.array(
                    [extract_features(texts[index], span) for index, span in batch]
                )
            )
            for (index, span), score in zip(batch, scores):
                if score >= self.thresholds[span.kind]:
                    accepted[index].append((score, span))
        detected = (
            confirmed + _select_non_overlapping_spans(scored)
            for (confirmed, _), scored in zip(scan_results, accepted)
        )
        return [
            sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))
            for spans in detected
        ]


def bootstrap_detector(
    docs: DataFrame, examples: int = 10_000, num_passages: int = 1_000
) -> Detector:
    """Train a detector without annotations, on ``examples`` synthetic values inserted into passages of ``docs``.

    Up to ``num_passages`` are sampled at pseudo-random offsets, to avoid training only on titles and first sentences.
    """
    text = text_or_empty()
    length = 4 * CONTEXT_CHARACTERS
    start = 1 + pmod(F.hash(text), greatest(F.length(text) - length + 1, lit(1)))
    passages_df = bounded_sample(docs, num_passages, "doc_id").select(
        substring(text, start, length)
    )
    clean_passages = sorted(
        passage
        for (passage,) in passages_df.collect()
        if scan_for_pii(passage) == ([], [])
    )
    return Detector.fit(generate_synthetic_examples(clean_passages, examples))


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and ``end`` of each PII match in ``text``, sorted by kind and start.

    Offsets are in code points, and the end is exclusive. A null or empty text has no spans. Every row is scanned
    in full, including duplicates. Input columns are preserved, except that an existing ``spans`` is replaced.
    """

    def detect_batch(texts: pa.Array) -> pa.StructArray:
        spans_by_row = _detect_spans_by_row(texts, detector)
        spans = pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(_SPAN_TYPE),
        )
        return pa.StructArray.from_arrays([spans], ["spans"])

    return with_fields(
        docs,
        detect_batch,
        "spans array<struct<kind: string, start: int, end: int>>",
        valid_text(),
    )


def redact_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    A null text stays null. No rows are dropped, and all other columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.StructArray:
        redacted = texts.to_pylist()
        for row, spans in _detect_spans_by_row(texts, detector).items():
            redacted[row] = redact_spans(redacted[row], spans)
        return pa.StructArray.from_arrays([pa.array(redacted, pa.string())], ["text"])

    return with_fields(docs, redact_batch, "text string", valid_text())


def redact_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder. Overlapping spans are merged and use the first span's placeholder."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def find_best_threshold(
    scores: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the threshold with the lowest misclassification cost, breaking ties by closeness to 0.5."""

    def compute_cost(threshold: float) -> tuple[float, float]:
        predicted = scores >= threshold
        return np.sum(predicted & ~labels) + miss_cost * np.sum(
            ~predicted & labels
        ), abs(threshold - 0.5)

    return min((step / 20 for step in range(1, 20)), key=compute_cost)


def _detect_spans_by_row(texts: pa.Array, detector: Detector) -> dict[int, list[Span]]:
    """Return the spans of the texts that pass the prefilter, keyed by row index."""
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    return dict(
        zip(
            row_indices.to_pylist(), detector.spans(texts.take(row_indices).to_pylist())
        )
    )


def _select_non_overlapping_spans(
    scored_spans: Sequence[tuple[float, Span]],
) -> list[Span]:
    """Greedily select non-overlapping spans, preferring the most expected PII characters (score times length)."""
    covered = bytearray(max((span.end for _, span in scored_spans), default=0))
    selected = []
    for _, span in sorted(
        scored_spans, key=lambda scored: scored[0] * (scored[1].start - scored[1].end)
    ):
        if not any(covered[span.start : span.end]):
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            selected.append(span)
    return selected
