"""Tests for tokenization and sequence packing: exact round trips, and bounds checked against the optimal packing."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoptrail.llm import queries
from hoptrail.llm.bins import best_fit_decreasing, bin_lower_bound
from hoptrail.llm.packing import (
    OptimalityCertificate,
    PackingConfig,
    assemble_sequences,
    check_optimality,
    pack_documents,
    pack_chunks,
)
from hoptrail.llm.tokens import Encoder, default_tokenizer_file
from tests.llm.support import (
    documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"as'7.é漢😀\n\t\x00\x1c\x85\u00a0\u2003\u3000",
    " ",
    " ",
    "ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(default_tokenizer_file())


def reference_token_ids(encoder, text) -> list[int]:
    return [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def count_sequences(packed_chunks, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, then return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_chunks, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def optimal_bin_count(
    lengths: list[int], capacity: int, bins: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(bins)
    first, *rest = lengths
    options = [
        (*bins[:n], load + first, *bins[n + 1 :])
        for n, load in enumerate(bins)
        if load + first <= capacity
    ]
    return min(
        optimal_bin_count(rest, capacity, option)
        for option in [*options, (*bins, first)]
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 2)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        reference_token_ids(encoder, text) for text in texts
    ]


def test_encoder_supports_non_default_tokenizer():
    word_bpe_encoder = Encoder(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    assert word_bpe_encoder.encode(pa.array(["Don't SHOUT,  please"]), 2)[
        0
    ].tolist() == reference_token_ids(word_bpe_encoder, "Don't SHOUT,  please")


@settings(max_examples=300, deadline=None, database=None)
@given(st.data(), st.integers(1, 30))
def test_packing_respects_capacity_and_lower_bound_is_valid(data, capacity):
    lengths = np.array(
        data.draw(st.lists(st.integers(1, capacity), max_size=7)), np.int64
    )
    bin_ids = best_fit_decreasing(lengths, capacity)
    assert np.bincount(bin_ids, lengths).max(initial=0) <= capacity
    assert (
        -(-lengths.sum() // capacity)
        <= bin_lower_bound(lengths, capacity)
        <= optimal_bin_count(lengths.tolist(), capacity)
    )


@pytest.mark.parametrize(
    ("lengths", "bins"), [([51] * 9, 9), ([34] * 10, 5), ([70] * 4 + [40] * 4, 6)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert (
        bin_lower_bound(np.array(lengths), 100)
        == len(set(best_fit_decreasing(np.array(lengths), 100)))
        == bins
    )


def test_best_fit_assigns_item_to_fullest_bin_that_fits():
    assert best_fit_decreasing(np.array([70, 45, 45, 10]), 100).tolist() == [0, 1, 1, 1]


def test_exchanges_between_uncertified_partitions_reduce_sequence_count(spark):
    rng = random.Random(2)
    chunks_df = spark.createDataFrame(
        [(rng.randint(20, 50),) for _ in range(1200)], "length long"
    ).coalesce(2)
    chunks_df = with_conflicting_columns(chunks_df, "offset", "item", "row")
    packed_dfs = [
        pack_chunks(
            chunks_df, PackingConfig(100, partition_items=30, exchanges=exchanges)
        )
        for exchanges in (0, 3)
    ]
    baseline_count, count_with_exchanges = (
        count_sequences(packed_df, 100) for packed_df in packed_dfs
    )
    assert count_with_exchanges < baseline_count
    assert collect_sorted_rows(packed_dfs[1], "length", "item") == collect_sorted_rows(
        chunks_df, "length", "item"
    )


@pytest.mark.parametrize(
    ("lengths", "sequences", "fewest"),
    [([], 0, 0), ([100, 51, 51, 51, 20], 4, 4), ([40, 40, 30, 30, 30, 30], 3, 2)],
)
def test_certificate_reports_optimality_gap(spark, lengths, sequences, fewest):
    packed_df = pack_chunks(
        spark.createDataFrame(list(zip(lengths)), "length long").coalesce(1),
        PackingConfig(100),
    )
    certificate = check_optimality(packed_df, PackingConfig(100))
    assert (
        certificate == OptimalityCertificate(sequences, fewest)
        and certificate.gap == sequences - fewest
    )


def test_documents_round_trip_through_packed_sequences(spark, encoder):
    rows = [
        (0, None),
        (1, ""),
        (None, "no id"),
        (2, "twice"),
        (2, "twice"),
        (3, " a" * 15),
        (4, " a" * 16),
    ]
    rows += [(5, prose(5, 20_000)), *((n, prose(n, n)) for n in range(6, 30))]
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows), "length", "ids"),
        PackingConfig(capacity=16),
    )
    count_sequences(packed_df, 16)
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )

    actual, expected = [], []
    for *chunk_key, length, sequence_id, offset in collect_sorted_rows(
        packed_df.drop("ids")
    ):
        actual.append(
            (
                *chunk_key,
                np.frombuffer(sequences[sequence_id], "<u4")[
                    offset : offset + length
                ].tolist(),
            )
        )
    for doc_id, text in rows:
        ids = reference_token_ids(encoder, text)
        boundaries = [0, *range((len(ids) - 1) % 16 + 1, len(ids) + 1, 16)]
        expected += [
            (doc_id, n, a, ids[a:b])
            for n, (a, b) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input(spark):
    assert collect_sorted_rows(pack_documents(documents(spark, []))) == []


def test_sample_documents_are_packed_tightly(spark, sample_tables, encoder):
    token_ids = {
        row["doc_id"]: reference_token_ids(encoder, row["text"])
        for row in read_stored_rows(sample_tables, "documents")
    }
    packed_table = queries.build_packed_chunks(spark, sample_tables).toArrow()
    for doc_id, start, length, checksum in collect_sorted_rows(
        packed_table, "doc_id", "start", "length", "ids_crc32"
    ):
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4")
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(packed_table["length"].to_pylist()) == total_tokens
    assert count_sequences(packed_table, 1024) <= 1.01 * total_tokens / 1024
