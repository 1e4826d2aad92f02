"""Round-trip tests for splitting token files on the document separator."""

import numpy as np
import pytest

from hoptrail.llm.token_files import TokenFormat, count_tokens, list_token_files
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows

# File name -> (document lengths, number of tokens after the last separator).
FILES = {
    "plain.bin": ([3, 0, 0, 7, 1, 40, 2, 3], 0),
    "cut off 100%.bin": ([0, 5], 11),
    "endless.bin": ([], 9),
    "empty.bin": ([], 0),
}


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 4), (">u4", 7), ("<u2", 1000)]
)
def test_counts_tokens_across_block_boundaries(spark, tmp_path, dtype, block_tokens):
    token_format = TokenFormat(0x0102, dtype, block_tokens)
    expected = []
    for name, (lengths, trailing_tokens) in FILES.items():
        token_ids = []
        for doc_index, length in enumerate(
            [*lengths, trailing_tokens] if trailing_tokens else lengths
        ):
            expected.append(
                (name, doc_index, len(token_ids), length, doc_index < len(lengths))
            )
            # Two consecutive 0x0201 tokens contain the separator's bytes at an unaligned offset.
            token_ids += [0x0201] * length + [token_format.separator] * (
                doc_index < len(lengths)
            )
        (tmp_path / name).write_bytes(
            np.array(token_ids, dtype).tobytes() + b"\x02" * bool(trailing_tokens)
        )

    counts_df = count_tokens(list_token_files(spark, str(tmp_path)), token_format)
    assert [
        (path.rpartition("/")[2], *rest)
        for path, *rest in collect_sorted_rows(counts_df)
    ] == sorted(expected)


def test_handles_duplicate_and_null_file_entries_and_long_document(spark, tmp_path):
    path = tmp_path / "long.bin"
    np.append(np.ones(5_000_000), 0).astype("<u2").tofile(path)
    rows = [(str(path), path.stat().st_size)] * 2 + [(None, 8), ("missing", None)]
    files_df = with_conflicting_columns(
        spark.createDataFrame(rows, "path string, length long"), "block", "tokens"
    )
    assert collect_sorted_rows(
        count_tokens(files_df, TokenFormat(0)), "n_tokens", "terminated"
    ) == [(5_000_000, True)]


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert (
        count_tokens(list_token_files(spark, str(tmp_path)), TokenFormat(0)).count()
        == 0
    )
