"""Normalize leetspeak, spaced-out words and repeated characters with noisy-channel decoding.

Each input character can be kept, replaced with a lookalike letter, or dropped. These choices form a lattice, and
the Viterbi algorithm finds the path that minimizes the character language model cost plus the edit cost. Three
consecutive unambiguous characters collapse the lattice to a single state, so it splits into independent windows.
The windows of many texts are decoded together in one vectorized pass.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptrail.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    slice_by_bytes,
)
from hoptrail.llm.frames import text_or_empty

# Maps each leetspeak character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "li",
    "€": "e",
}

# The model uses 4-grams of 5-bit symbols. Symbols 1 to 26 are the letters a to z, ignoring accents.
ORDER, BITS = 4, 5
SPACE, OTHER_LETTER, DIGIT, MARK = 0, 27, 28, 29
GRAMS = 1 << BITS * ORDER
CONTEXTS = 1 << BITS * (ORDER - 1)

# Costs are negative log probabilities, in units of 0.1 nats.
LOOKALIKE_COST = 25
SPACED_OUT_COST = 5
REPEATED_CHAR_COST = 5
INNER_PUNCTUATION_COST = 30
# Cost of dropping one extra space or letter. Only considered where the surrounding 4-grams exceed IMPROBABLE_COST.
TYPO_COST = 110
IMPROBABLE_COST = 160
# Longer runs of ambiguous characters, such as encoded data, are decoded in windows of this many characters.
MAX_WINDOW = 256

# The choices for a character are: keep it, replace it with its first or second lookalike, or drop it.
_KEEP, _DROP = 0, 3
_NO_CHOICE = -1
_TEXT_SEPARATOR = "\n" * ORDER
_COST_BITS = 24


@dataclass(frozen=True)
class CharacterModel:
    """Character 4-gram language model with Witten-Bell smoothing, storing each symbol's cost given its context."""

    costs: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame) -> "CharacterModel":
        """Fit on the 4-grams in ``text``, skipping any that look obfuscated. Model size is bounded by the alphabet."""

        def count_ngrams(batches: Batches) -> Batches:
            counts = np.zeros(GRAMS, np.int64)
            for batch in batches:
                for row_slice in slice_by_bytes(batch["text"]):
                    np.add.at(
                        counts,
                        _CharacterBuffer(
                            batch["text"][row_slice].to_pylist()
                        ).plain_grams(),
                        1,
                    )
            observed_grams = np.flatnonzero(counts)
            yield pa.record_batch(
                {"gram": observed_grams, "count": counts[observed_grams]}
            )

        partial_counts = map_batches(
            docs.select(text_or_empty().alias("text")),
            count_ngrams,
            "gram long, count long",
        )
        totals = (
            partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
        )
        return cls.from_counts(
            np.bincount(totals["gram"].to_numpy(), totals["count"].to_numpy(), GRAMS)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "CharacterModel":
        """Build a model from 4-gram counts, interpolating with lower-order n-grams."""
        counts = counts.reshape([1 << BITS] * ORDER)
        probs = np.full(1 << BITS, 1 / (1 << BITS))
        for backoff_level in reversed(range(ORDER)):
            gram_counts = counts.sum(axis=tuple(range(backoff_level)))
            num_distinct = np.maximum(
                np.count_nonzero(gram_counts, axis=-1, keepdims=True), 1
            )
            probs = (gram_counts + num_distinct * probs) / (
                gram_counts.sum(axis=-1, keepdims=True) + num_distinct
            )
        return cls(np.round(-10 * np.log(probs)).astype(np.int16).ravel())

    def restore(self, texts: Sequence[str]) -> list[str]:
        """Return the most likely deobfuscated form of each text, in lowercase."""
        buffer = _CharacterBuffer(texts)
        positions, choice_costs = buffer.lattice(self.costs)
        choices = _viterbi(buffer, positions, choice_costs, self.costs)
        return buffer.read(positions, choices)


class _CharacterBuffer:
    """Texts concatenated into one code point array, with potentially obfuscated positions flagged."""

    def __init__(self, texts: Sequence[str]):
        lowered = [text.lower() for text in texts]
        self.starts = lengths_to_offsets(
            [len(text) + len(_TEXT_SEPARATOR) for text in lowered]
        ) + len(_TEXT_SEPARATOR)
        self.codes = np.frombuffer(
            _TEXT_SEPARATOR.join(["", *lowered, ""]).encode("utf-32-le"), "<i4"
        )
        symbols, is_glyph, _ = _build_alphabet_tables()
        self.symbols, self.is_glyph = symbols.take(
            self.codes, mode="clip"
        ), is_glyph.take(self.codes, mode="clip")
        self.is_letter = (self.symbols > SPACE) & (self.symbols <= OTHER_LETTER)
        bigrams = np.roll(self.symbols, 1).astype(np.int32) << BITS | self.symbols
        self.grams = np.roll(bigrams, 2) << 2 * BITS | bigrams

        is_isolated = self.is_glyph & _flanked_by(~self.is_glyph)
        gaps = np.flatnonzero(_flanked_by(is_isolated) & ~self.is_glyph)
        self.is_spacer = np.zeros(len(self.codes), bool)
        self.is_spacer[gaps] = is_isolated[gaps - 3] | is_isolated[gaps + 3]
        self.is_repeat = self.is_glyph & (self.codes == np.roll(self.codes, 1))
        self.is_stretch = self.is_repeat & ~_flanked_by(~self.is_repeat)

        # Only consider runs of digits, symbols and spacers adjacent to a letter, so that numbers are preserved.
        nonalpha = np.flatnonzero((self.is_glyph & ~self.is_letter) | self.is_spacer)
        is_first = np.diff(nonalpha, prepend=0) > 1
        is_last = np.diff(nonalpha, append=len(self.codes)) > 1
        run = np.cumsum(is_first) - 1
        is_prefix = self.is_letter[nonalpha[is_last] + 1][run]
        is_suffix = self.is_letter[nonalpha[is_first] - 1][run]
        self.in_word = nonalpha[is_prefix | is_suffix]
        self.before_letter = nonalpha[is_prefix]

    def plain_grams(self) -> np.ndarray:
        """Return the 4-grams that show no sign of obfuscation."""
        is_obfuscated = self.is_stretch & self.is_letter
        is_obfuscated[self.before_letter] = True
        is_obfuscated |= np.roll(is_obfuscated, 1)
        return self.grams[~(is_obfuscated | np.roll(is_obfuscated, 2))]

    def lattice(self, gram_costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ambiguous positions and the costs of the four choices at each."""
        is_word_break = ~self.is_glyph & _flanked_by(self.is_letter)
        typo_candidates = np.flatnonzero(
            is_word_break | (self.is_repeat & self.is_letter)
        )
        observed_costs = gram_costs.take(self.grams)
        context_costs = sum(
            observed_costs.take(typo_candidates + offset) for offset in range(ORDER)
        )

        drop_costs = np.full(len(self.codes), _NO_CHOICE, np.int8)
        drop_costs[typo_candidates[context_costs > IMPROBABLE_COST]] = TYPO_COST
        drop_costs[is_word_break & (self.symbols == MARK)] = INNER_PUNCTUATION_COST
        drop_costs[self.is_stretch & self.is_letter] = REPEATED_CHAR_COST
        drop_costs[self.before_letter[self.is_stretch[self.before_letter]]] = (
            REPEATED_CHAR_COST
        )
        drop_costs[self.in_word[self.is_spacer[self.in_word]]] = SPACED_OUT_COST

        has_choice = drop_costs != _NO_CHOICE
        has_choice[self.in_word] = True
        positions = np.flatnonzero(has_choice)
        costs = np.where(self.letters_at(positions) > 0, LOOKALIKE_COST, _NO_CHOICE)
        costs[:, _KEEP], costs[:, _DROP] = 0, drop_costs[positions]
        return positions, costs

    def letters_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the replacement letter's symbol for each position and choice, or 0 if there is none."""
        return _build_alphabet_tables()[2].take(
            self.codes[positions], axis=0, mode="clip"
        )

    def read(self, positions: np.ndarray, choices: np.ndarray) -> list[str]:
        """Apply ``choices`` at ``positions`` and return the decoded texts."""
        letters = self.letters_at(positions)[np.arange(len(positions)), choices]
        codes = self.codes.copy()
        codes[positions[letters > 0]] = letters[letters > 0] + (ord("a") - 1)
        dropped = positions[choices == _DROP]
        joined = np.delete(codes, dropped).tobytes().decode("utf-32-le")
        starts = (self.starts - dropped.searchsorted(self.starts)).tolist()
        return [
            joined[start : next_start - len(_TEXT_SEPARATOR)]
            for start, next_start in zip(starts, starts[1:])
        ]


def _viterbi(
    buffer: _CharacterBuffer,
    positions: np.ndarray,
    choice_costs: np.ndarray,
    gram_costs: np.ndarray,
) -> np.ndarray:
    """Return each position's choice on the minimum-cost path. A state is a window and its last three output symbols."""
    starts, stops = _find_windows(positions)
    # Append a sentinel row for characters that can only be kept.
    choice_costs = np.vstack([choice_costs, [0, _NO_CHOICE, _NO_CHOICE, _NO_CHOICE]])
    letters = np.vstack([buffer.letters_at(positions), np.zeros(4, np.uint8)])
    is_allowed = choice_costs != _NO_CHOICE
    row_by_pos = np.full(len(buffer.codes), len(positions), np.int32)
    row_by_pos[positions] = np.arange(len(positions))

    window = np.arange(len(starts))
    context = buffer.grams[starts - 1] % CONTEXTS
    cost = np.zeros_like(starts)
    active, backpointers = window, []
    while len(active):
        pos = starts[window[active]] + len(backpointers)
        state, choice = np.nonzero(is_allowed[row_by_pos[pos]])
        parent, pos = active[state], pos[state]
        row, is_dropped = row_by_pos[pos], choice == _DROP
        gram = context[parent] << BITS | np.where(
            choice == _KEEP, buffer.symbols[pos], letters[row, choice]
        )
        cost = (
            cost[parent]
            + choice_costs[row, choice]
            + np.where(is_dropped, 0, gram_costs[gram])
        )
        window = window[parent]
        is_last = pos + 1 == stops[window]
        # Merge all states at a window's last character, keeping only the minimum-cost path.
        context = np.where(
            is_last, 0, np.where(is_dropped, context[parent], gram % CONTEXTS)
        )

        key = window * CONTEXTS + context
        order = np.argsort(key << _COST_BITS | cost, kind="stable")
        best = order[np.diff(key[order], prepend=-1) != 0]
        window = window[best]
        context = context[best]
        cost = cost[best]
        is_last = is_last[best]
        backpointers.append(
            (parent[best], row[best], choice[best], np.flatnonzero(is_last))
        )
        active = np.flatnonzero(~is_last)

    choices = np.zeros(len(positions) + 1, np.int64)
    for parent, row, choice, final_states in reversed(backpointers):
        active = np.concatenate([active, final_states])
        choices[row[active]] = choice[active]
        active = parent[active]
    return choices[:-1]


def _find_windows(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of each window of interdependent choices."""
    is_first = np.diff(positions, prepend=-ORDER) >= ORDER
    chunk_ids = (
        positions - np.maximum.accumulate(np.where(is_first, positions, 0))
    ) // MAX_WINDOW
    is_first |= np.diff(chunk_ids, prepend=0) > 0
    starts = positions[is_first]
    stops = positions[np.roll(is_first, -1)] + ORDER
    stops[:-1] = np.minimum(stops[:-1], starts[1:])
    return starts, stops


def _flanked_by(mask: np.ndarray) -> np.ndarray:
    return np.roll(mask, 1) & np.roll(mask, -1)


@cache
def _build_alphabet_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables for code points up to U+FFFF: symbol, word-character flag and replacement per choice."""
    symbols = np.array(
        [_char_to_symbol(chr(code)) for code in range(0x10000)], np.uint8
    )
    letters = np.zeros((len(symbols), 4), np.uint8)
    for character, replacements in LOOKALIKES.items():
        letters[ord(character), 1 : 1 + len(replacements)] = list(
            map(_char_to_symbol, replacements)
        )
    return (
        symbols,
        ((symbols != SPACE) & (symbols != MARK)) | letters.any(axis=1),
        letters,
    )


def _char_to_symbol(character: str) -> int:
    if character.isalpha():
        base = unicodedata.normalize("NFKD", character)[0]
        return ord(base) - ord("a") + 1 if "a" <= base <= "z" else OTHER_LETTER
    return SPACE if character.isspace() else DIGIT if character.isdigit() else MARK
