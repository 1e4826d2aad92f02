"""Batch text tokenization."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hoptrail.llm.batches import to_binary_array, get_byte_buffers, lengths_to_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TOKEN_ID = np.dtype("<u4")
# Maximum number of words in a worker's token id cache; each entry takes about 200 bytes.
MAX_CACHED_WORDS = 600_000
WORDS_PER_CALL = 2_000

_IS_LETTER = np.array([chr(byte).isalpha() and byte < 128 for byte in range(256)])
_IS_ASCII_NON_LETTER = ~_IS_LETTER & (np.arange(256) < 128)


def default_tokenizer_file() -> str:
    """Return the path of the byte-level vocabulary in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class Encoder:
    """Encodes text to token ids using a ``tokenizers`` file, without adding special tokens.

    A plain byte-level tokenizer never merges across word boundaries, so each distinct word is encoded once
    and cached. This is several times faster than encoding whole texts, which other tokenizers require.
    """

    def __init__(self, tokenizer_file: str, special_as_text: bool = False):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_as_text
        pre_tokenizer = self.tokenizer.pre_tokenizer
        self._by_word = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self.tokenizer.normalizer is None
        )
        self._added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``eos_id`` after each text, and the texts' offsets into them."""
        data, offsets = get_byte_buffers(texts)
        split_points = np.flatnonzero(self._cuts(texts, data, offsets))
        words = to_binary_array(data, split_points).dictionary_encode()
        encoded, word_offsets = get_byte_buffers(
            self._ids_of(words.dictionary).take(words.indices)
        )
        text_offsets = (
            word_offsets[np.searchsorted(split_points, offsets)] // TOKEN_ID.itemsize
        )
        return np.insert(
            encoded.view(TOKEN_ID), text_offsets[1:], eos_id
        ), text_offsets + np.arange(len(text_offsets))

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the byte positions, including the end, where splitting doesn't change the token ids."""
        can_split = (
            _find_word_ends(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        for token in self._added:
            contains_token = pc.match_substring_regex(texts, rf"\Q{token}\E").to_numpy(
                zero_copy_only=False
            )
            for index in np.flatnonzero(contains_token):
                can_split[offsets[index] : offsets[index + 1]] = False
        can_split[offsets] = True
        return can_split

    def _ids_of(self, distinct_words: pa.BinaryArray) -> pa.BinaryArray:
        cache = self._known
        # Evict the newest entries first, since the earliest words tend to be the most frequent.
        while len(cache) > MAX_CACHED_WORDS:
            cache.popitem()
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(cache.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            indices = cache_misses[start : start + WORDS_PER_CALL]
            for index, ids in zip(
                indices, self._encode_each([words[index].decode() for index in indices])
            ):
                encoded[index] = ids
                if len(ids) <= 16 * TOKEN_ID.itemsize:
                    cache[words[index]] = ids
        return pa.array(encoded, pa.binary())

    def _encode_each(self, texts: list[str]) -> np.ndarray:
        ids = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        flat_ids = np.fromiter(chain.from_iterable(ids), TOKEN_ID)
        return to_binary_array(
            flat_ids, lengths_to_offsets(list(map(len, ids)))
        ).to_numpy(zero_copy_only=False)


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_file: str, special_as_text: bool = False) -> Encoder:
    """Return the cached encoder shared by a Python worker's tasks. Every executor must be able to read the file."""
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer_file, special_as_text)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Mark the positions where an ASCII non-letter follows an ASCII letter, or a space follows non-whitespace."""
    is_word_end = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    is_word_end[1:-1] = (_IS_LETTER.take(before) & _IS_ASCII_NON_LETTER.take(after)) | (
        (after == 0x20) & (before > 0x20)
    )
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    is_word_end[2:-1] &= data[:-2] != 0xC2
    is_word_end[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_word_end
