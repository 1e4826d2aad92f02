"""Toxicity scoring of deobfuscated document text."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    desc,
    explode,
    greatest,
    log,
    rtrim,
    try_divide,
    when,
)

from hoptrail.llm.batches import Batches, map_batches, slice_by_bytes, with_fields
from hoptrail.llm.deobfuscation import CharacterModel
from hoptrail.llm.frames import bounded_sample, text_or_empty
from hoptrail.llm.shingles import hash_shingles, sorted_unique
from hoptrail.session import materialize

# A term is a prefix of a word plus its trailing space, so it is either a stem or a whole word.
TERM_LENGTHS = range(4, 11)
# A term's prominence is its count divided by the square root of the text length. Risk is estimated separately
# for each level between these bin edges, since a single occurrence of a stem in a long text may be incidental.
PROMINENCE_EDGES = (0.02, 0.04, 0.08)
LEVELS = len(PROMINENCE_EDGES) + 1
# Pseudo-count, in documents, that shrinks the per-level estimates towards the term's overall risk.
SHRINKAGE = 2.0
# Examples are near-duplicates if they share at least SKETCH_OVERLAP of their SKETCH_SIZE smallest shingle hashes.
SKETCH_SIZE, SKETCH_OVERLAP = 8, 3
COUNTED_BYTES_PER_SLICE = 2 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training the lexicon.

    Attributes:
        max_examples: Maximum number of labelled documents to train on.
        max_terms: Maximum number of terms in the lexicon.
        min_evidence: Minimum log-likelihood ratio against the base toxicity rate, for the documents that contain
            a term at or above some prominence level.
        min_risk: Minimum toxicity rate among those documents.
    """

    max_examples: int = 20_000
    max_terms: int = 20_000
    min_evidence: float = 9.0
    min_risk: float = 0.5


@dataclass(frozen=True)
class Lexicon:
    """A noisy-OR model that treats each term in a text as an independent cause of toxicity.

    Attributes:
        risks: Probability that a term makes a text toxic, by term and prominence level.
        floor: Score of a text with no matching terms.
    """

    risks: Mapping[str, Sequence[float]]
    floor: float = 0.01

    def score(self, text: str) -> float:
        """Return the probability that a deobfuscated text is toxic. Benign text around a term doesn't dilute it."""
        counts: Counter[str] = Counter()
        for end_index, (term, length) in (
            self._automaton.iter(text) if self.risks else ()
        ):
            starts_word = end_index < length or not text[end_index - length].isalpha()
            if starts_word and not (
                term.endswith(" ") and text[end_index + 1 : end_index + 2].isalpha()
            ):
                counts[term] += 1
        clean_prob = math.prod(
            1 - self.risks[term][_prominence_level(count, len(text))]
            for term, count in counts.items()
        )
        return 1 - (1 - self.floor) * clean_prob

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in self.risks:
            automaton.add_word(term.rstrip(), (term, len(term.rstrip())))
        automaton.make_automaton()
        return automaton


@dataclass(frozen=True)
class ToxicityModel:
    """A character language model for deobfuscating text and a lexicon for scoring it."""

    characters: CharacterModel
    lexicon: Lexicon


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the language model on all ``docs`` and train the lexicon on ``labels`` (``doc_id``, ``toxic``).

    Labels with a null are ignored, and conflicting labels resolve to toxic. Unless both classes are present,
    the lexicon is empty and nothing is classified as toxic.
    """
    char_model = CharacterModel.of(docs)
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.max("toxic").cast("int") > 0).alias("is_toxic"))
    )
    matched_labels = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = broadcast(
        bounded_sample(matched_labels, config.max_examples, "doc_id")
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    examples = texts.groupBy("doc_id", "is_toxic").agg(F.max("text").alias("text"))
    deduplicated = _deduplicate_examples(
        examples, docs.sparkSession.sparkContext.broadcast(char_model)
    )
    return ToxicityModel(char_model, _learn_lexicon(deduplicated, config))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, with_text: bool = False
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= 0.5``) and optionally the ``restored`` text.

    The score depends only on the full ``text``. Null text is treated as empty and gets the minimum score. Every
    row is scored, including duplicates. Input columns are preserved unless an output column has the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.StructArray:
        restored = broadcast_model.value.characters.restore(texts.to_pylist())
        fields = {
            "score": pa.array(
                map(broadcast_model.value.lexicon.score, restored), pa.float64()
            )
        }
        if with_text:
            fields["restored"] = pa.array(restored, pa.string())
        return pa.record_batch(fields).to_struct_array()

    scored = with_fields(
        docs,
        score_batch,
        "score double, restored string" if with_text else "score double",
        text_or_empty(),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _deduplicate_examples(examples: DataFrame, char_model: Broadcast) -> DataFrame:
    """Deobfuscate the examples and drop near-duplicates, whose rare words would otherwise look predictive."""

    def restore_and_sketch(texts: pa.Array) -> pa.StructArray:
        restored = pa.array(char_model.value.restore(texts.to_pylist()), pa.string())
        sketches = [
            sorted_unique(hashes)[:SKETCH_SIZE].view(np.int64)
            for hashes in hash_shingles(texts, 3)
        ]
        return pa.StructArray.from_arrays(
            [restored, pa.array(sketches, pa.list_(pa.int64()))], ["restored", "sketch"]
        )

    restored = materialize(
        with_fields(
            examples,
            restore_and_sketch,
            "restored string, sketch array<long>",
            col("text"),
        ).drop("text")
    )
    hashes = restored.select("doc_id", "is_toxic", explode("sketch").alias("hash"))
    with_owner = hashes.withColumn(
        "owner", F.min("doc_id").over(Window.partitionBy("is_toxic", "hash"))
    )
    duplicates = (
        with_owner.filter("owner < doc_id")
        .groupBy("doc_id")
        .count()
        .filter(col("count") >= SKETCH_OVERLAP)
    )
    return restored.join(
        broadcast(materialize(duplicates)), "doc_id", "left_anti"
    ).select("is_toxic", "restored")


def _learn_lexicon(examples: DataFrame, config: TrainingConfig) -> Lexicon:
    is_toxic = col("is_toxic").cast("int")
    length = F.length("restored")
    toxic_rates = avg(is_toxic), try_divide(F.sum(is_toxic * length), F.sum(length))
    # An uninformative term has the per-document toxicity rate, or the length-weighted rate if the term is rare.
    (base_rate,) = examples.select(greatest(*toxic_rates)).first()
    if base_rate in (None, 0, 1):
        return Lexicon({})

    def cumulative_doc_counts(label: str) -> Column:
        """Count the documents that contain the term at or above each level."""
        counts = [
            F.sum(when(col("level") >= level, col(label)).otherwise(0))
            for level in range(LEVELS)
        ]
        return array(*counts).alias(label)

    def compute_evidence(level: int) -> Column:
        toxic = col("toxic")[level]
        clean = col("clean")[level]
        risk = _smoothed_toxic_rate(toxic, clean, base_rate)
        log_likelihood_ratio = toxic * log(risk / base_rate) + clean * log(
            (1 - risk) / (1 - base_rate)
        )
        return when(risk > max(base_rate, config.min_risk), log_likelihood_ratio)

    term_counts = map_batches(
        examples, _count_terms, "term string, level long, toxic long, clean long"
    )
    terms = term_counts.groupBy("term").agg(
        cumulative_doc_counts("toxic"), cumulative_doc_counts("clean")
    )
    scored = terms.withColumn(
        "evidence", greatest(*map(compute_evidence, range(LEVELS)))
    )
    significant = scored.filter(col("evidence") >= config.min_evidence)
    top_terms = significant.orderBy(
        desc("evidence"), F.length(rtrim("term")).desc(), "term"
    ).limit(config.max_terms)
    return Lexicon(
        {
            row.term: _compute_risks_by_level(row, base_rate)
            for row in _drop_nested_terms(top_terms.collect())
        }
    )


def _prominence_level(
    count: int | np.ndarray, text_length: int | np.ndarray
) -> int | np.ndarray:
    return np.searchsorted(PROMINENCE_EDGES, count / np.sqrt(text_length))


def _smoothed_toxic_rate(
    toxic: Column | int, clean: Column | int, base_rate: float
) -> Column | float:
    return (toxic + base_rate / 2) / (toxic + clean + 1 / 2)


def _count_terms(batches: Batches) -> Batches:
    """Count the ``toxic`` and ``clean`` documents for each ``term`` and prominence ``level``."""
    for batch in batches:
        for chunk in slice_by_bytes(batch["restored"], COUNTED_BYTES_PER_SLICE):
            word_lists = pc.split_pattern_regex(batch["restored"][chunk], r"\PL+")
            words = word_lists.flatten().dictionary_encode()
            word_to_doc = pc.list_parent_indices(word_lists).to_numpy()
            num_docs = len(word_lists)
            is_toxic = batch["is_toxic"][chunk].cast(pa.int8()).to_numpy()
            text_lengths = pc.utf8_length(batch["restored"][chunk]).to_numpy()
            padded_words = pc.binary_join_element_wise(words.dictionary, "", " ")
            for length in TERM_LENGTHS:
                is_long_enough = pc.greater_equal(pc.utf8_length(padded_words), length)
                terms = pc.if_else(
                    is_long_enough,
                    pc.utf8_slice_codeunits(padded_words, 0, length),
                    None,
                ).dictionary_encode()
                word_to_term = (
                    terms.indices.fill_null(-1)
                    .take(words.indices)
                    .to_numpy()
                    .astype(np.int64)
                )
                pair_keys, counts = np.unique(
                    (word_to_term * num_docs + word_to_doc)[word_to_term >= 0],
                    return_counts=True,
                )
                term, doc = np.divmod(pair_keys, num_docs)
                doc_counts = np.zeros((len(terms.dictionary), LEVELS, 2), np.int64)
                np.add.at(
                    doc_counts,
                    (term, _prominence_level(counts, text_lengths[doc]), is_toxic[doc]),
                    1,
                )
                term, level = np.nonzero(doc_counts.any(axis=2))
                clean, toxic = doc_counts[term, level].T
                yield pa.record_batch(
                    {
                        "term": terms.dictionary.take(term),
                        "level": level,
                        "toxic": toxic,
                        "clean": clean,
                    }
                )


def _drop_nested_terms(terms: Sequence[Row]) -> list[Row]:
    """When one term is a prefix of another, keep whichever comes first, so that no word is counted twice."""
    selected: dict[str, Row] = {}
    seen_prefixes: set[str] = set()
    for row in terms:
        prefixes = {row.term[:length] for length in TERM_LENGTHS}
        if row.term not in seen_prefixes and selected.keys().isdisjoint(prefixes):
            selected[row.term] = row
            seen_prefixes |= prefixes
    return list(selected.values())


def _compute_risks_by_level(term: Row, base_rate: float) -> list[float]:
    """Compute the term's normalized excess toxicity over ``base_rate`` at each level. The result is non-decreasing."""
    toxic, clean = (-np.diff(counts, append=0) for counts in (term.toxic, term.clean))
    overall_rate = _smoothed_toxic_rate(term.toxic[0], term.clean[0], base_rate)
    toxic_rates = (toxic + SHRINKAGE * overall_rate) / (toxic + clean + SHRINKAGE)
    return np.maximum.accumulate(
        np.maximum(toxic_rates - base_rate, 0) / (1 - base_rate)
    ).tolist()
