"""Vectorized tokenization of text into single-script words with hashed character n-grams."""

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Inclusive code point ranges of each script's Unicode blocks. All other letters map to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": (
        (0x41, 0x36F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ),
    "Greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x400, 0x52F), (0xA640, 0xA69F)),
    "Armenian": ((0x530, 0x58F),),
    "Hebrew": ((0x590, 0x5FF), (0xFB1D, 0xFB4F)),
    "Arabic": (
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x8A0, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ),
    "Devanagari": ((0x900, 0x97F),),
    "Bengali": ((0x980, 0x9FF),),
    "Gurmukhi": ((0xA00, 0xA7F),),
    "Gujarati": ((0xA80, 0xAFF),),
    "Oriya": ((0xB00, 0xB7F),),
    "Tamil": ((0xB80, 0xBFF),),
    "Telugu": ((0xC00, 0xC7F),),
    "Kannada": ((0xC80, 0xCFF),),
    "Malayalam": ((0xD00, 0xD7F),),
    "Sinhala": ((0xD80, 0xDFF),),
    "Thai": ((0xE00, 0xE7F),),
    "Lao": ((0xE80, 0xEFF),),
    "Tibetan": ((0xF00, 0xFFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF), (0x1C90, 0x1CBF)),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x33FFF)),
}
NO_SCRIPT, OTHER_SCRIPT = 0, 1
NUM_SCRIPTS = len(SCRIPT_RANGES) + 2

NGRAM_HASH_BITS = 17
# One odd multiplier per n-gram length, starting with unigrams.
NGRAM_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)

# Lookup table size. There are no letters at or above the table's last code point.
_NUM_CODE_POINTS = 0x34000
# Chunks end on a word boundary and are sized to amortize NumPy call overhead while still fitting in the CPU cache.
_CHUNK_PATTERN = re.compile(r".{1,65536}\S*", re.DOTALL)


class TokenizedChunk(NamedTuple):
    """The words in a text chunk starting at `offset`. All other positions are relative to the chunk start.

    `grams` has one row per n-gram length, holding the hash bucket of the n-gram ending at each character, including
    word boundaries. It is 0 between words. A word's n-grams run from `start` up to `gram_end`.
    """

    offset: int
    start: np.ndarray
    end: np.ndarray
    gram_end: np.ndarray
    script: np.ndarray
    grams: np.ndarray


class Alphabet:
    """Lookup tables by code point: a letter flag, plus the script and lowercase form of letters and combining marks."""

    def __init__(self) -> None:
        characters = [chr(code_point) for code_point in range(_NUM_CODE_POINTS)]
        category = np.array(
            [unicodedata.category(character)[0] for character in characters]
        )
        self._is_letter = category == "L"
        is_word_char = self._is_letter | (category == "M")
        self._folded = (
            np.array([ord(character.lower()[0]) for character in characters], np.uint32)
            * is_word_char
        )
        self._script = np.full(_NUM_CODE_POINTS, OTHER_SCRIPT, np.uint8)
        for script, ranges in enumerate(SCRIPT_RANGES.values(), OTHER_SCRIPT + 1):
            for first, last in ranges:
                self._script[first : last + 1] = script
        self._script[~is_word_char] = NO_SCRIPT

    def words(self, text: str) -> Iterator[TokenizedChunk]:
        """Tokenize the text in chunks. A word is a run of same-script letters and marks with at least one letter."""
        for chunk in _CHUNK_PATTERN.finditer(text):
            code_points = np.frombuffer(f" {chunk[0]} ".encode("utf-32-le"), np.uint32)
            code_points = np.minimum(code_points, _NUM_CODE_POINTS - 1).astype(np.intp)
            script = self._script[code_points]
            boundaries = np.flatnonzero(script[1:] != script[:-1]) + 1
            is_word = np.logical_or.reduceat(self._is_letter[code_points], boundaries)[
                :-1
            ]
            start = boundaries[:-1][is_word]
            end = boundaries[1:][is_word]
            gram_end = end + (script[end] == NO_SCRIPT)
            yield TokenizedChunk(
                chunk.start() - 1,
                start,
                end,
                gram_end,
                script[start],
                _hash_ngrams(self._folded[code_points]),
            )


def _hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    ngram_buckets = np.empty((len(NGRAM_HASH_MULTIPLIERS), len(code_points)), np.intp)
    is_word_char = code_points[:-1] > 0
    prefix_hashes = np.zeros_like(code_points)
    for row, multiplier in zip(ngram_buckets, NGRAM_HASH_MULTIPLIERS, strict=True):
        hashes = (prefix_hashes + code_points) * np.uint32(multiplier)
        row[:] = hashes >> (32 - NGRAM_HASH_BITS)
        prefix_hashes[1:] = hashes[:-1] * is_word_char
    return ngram_buckets
