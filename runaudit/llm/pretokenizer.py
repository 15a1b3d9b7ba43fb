"""Pretokenize batches of text into the words that byte-level BPE encodes independently.

The output matches ``SPLIT_PATTERN``. Word boundaries are computed from the classes of adjacent characters with
vectorised operations, which is several times faster than running the regex.
"""

from __future__ import annotations

import sys
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import regex

# The split regex of the public 50,000-token byte-level vocabularies, and the contraction suffixes it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _WHITE, _BORDER = range(5)
_FIRST_CUT, _SECOND_CUT = 1, 2
# Texts are delimited by a byte that never occurs in valid UTF-8.
_SEPARATOR = b"\xff"


class Pretokenizer:
    """Splits texts into words by Unicode character class.

    Given a vocabulary's ``tokens``, it also splits words at byte boundaries that no token can span. No BPE merge
    crosses these boundaries, so this yields fewer, shorter distinct words without changing the token ids.
    """

    def __init__(self, tokens: Collection[bytes] | None = None) -> None:
        self._spanned = None if tokens is None else _build_spanned_cut_table(tokens)
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self._classes = np.full(len(all_chars), _OTHER, np.uint8)
        for char_class, pattern in (
            (_LETTER, r"\p{L}+"),
            (_NUMBER, r"\p{N}+"),
            (_WHITE, r"\s+"),
        ):
            for match in regex.finditer(pattern, all_chars):
                self._classes[match.start() : match.end()] = char_class

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat binary array of the words in all texts, and the word count of each text."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(_SEPARATOR.join([b"", *encoded, _SEPARATOR]), np.uint8)
        char_classes = self._kinds(data)
        is_start = _find_word_starts(data, char_classes)
        if self._spanned is not None:
            span_flags = self._spanned[data[:-2], data[1:-1], data[2:]]
            is_start[2:-1] |= (
                span_flags[:-1] & _SECOND_CUT | span_flags[1:] & _FIRST_CUT
            ) == 0
        offsets = np.flatnonzero(is_start)
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, data))],
        )
        is_word = char_classes[offsets[:-1]] != _BORDER
        text_offsets = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        return pieces.filter(is_word), np.diff(
            np.searchsorted(offsets[:-1][is_word], text_offsets)
        )

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Map each byte to the class of the character it belongs to."""
        char_classes = self._classes[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        char_classes[non_ascii] = _BORDER
        non_ascii = non_ascii[data[non_ascii] != ord(_SEPARATOR)]
        codepoints = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii] = np.repeat(
            self._classes[codepoints],
            2 + (codepoints >= 0x800) + (codepoints >= 0x10000),
        )
        return char_classes


def _build_spanned_cut_table(tokens: Collection[bytes]) -> np.ndarray:
    """Build a lookup table that flags which of each byte trigram's two inner boundaries a token may span."""
    span_flags = np.zeros(1 << 24, np.uint8)
    span_flags.reshape(-1, 256)[
        [int.from_bytes(token) for token in tokens if len(token) == 2]
    ] = _FIRST_CUT
    trigrams = {
        token[start : start + 3] for token in tokens for start in range(len(token) - 2)
    }
    span_flags[list(map(int.from_bytes, trigrams))] = _FIRST_CUT | _SECOND_CUT
    return span_flags.reshape(256, 256, 256)


def _find_word_starts(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Return a mask of word starts: character class changes, with special cases for whitespace and contractions."""
    is_start = np.append(True, char_classes[1:] != char_classes[:-1])

    # Split off the last whitespace character before a word, and attach it to the word if it is a space.
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _WHITE) & (char_classes[1:] < _WHITE)
    )
    is_start[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero(is_start & (data == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes[
            (data[apostrophes + 1] == suffix[0])
            & (data[apostrophes + len(suffix)] == suffix[-1])
        ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start
