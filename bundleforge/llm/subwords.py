"""Subword ids of whole texts, encoding each distinct piece of text once.

A text is cut before white space that follows a visible character, before
punctuation that follows a letter, and between a single line feed and a
letter.  No token of the supported tokenizers spans such a place, so the
tokens of the pieces, one after the other, are the tokens of the text.  A
corpus repeats its words: only distinct pieces go to the tokenizer, and a
worker remembers them.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from bundleforge.llm.batches import text_buffers

CUT_BEFORE = np.isin(np.arange(256), list(b".,;:!?)"))
LATIN_LETTERS = "".join(c for c in map(chr, range(0x41, 0x100)) if c.isalpha() and c not in "\xaa\xb5\xba")
PLAIN_WORD = re.compile(f" ?[{LATIN_LETTERS}]+")


def cut_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All pieces of ``texts`` in order, and the number of pieces before each text.

    A cut needs a space or line feed after a character that is surely not
    white space: visible ASCII, or one whose first UTF-8 byte starts no white
    space.  Elsewhere the piece goes on, which costs time but no tokens.
    """
    data, offsets = text_buffers(texts)
    space = (data == 0x20) | (data == 0x0A)
    visible = np.zeros(len(data) + 1, bool)  # whether the character before a byte is surely visible
    visible[1:] |= (data > 0x20) & (data < 0x7F)
    for width, low, high in ((2, 0xC3, 0xDF), (3, 0xE4, 0xED), (4, 0xF0, 0xF4)):
        if len(data) >= width:
            lead = data[:len(data) - width + 1]
            visible[width:] |= (lead >= low) & (lead <= high)
    is_start = space & visible[:-1]
    letter = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A)
    accented = np.zeros(len(data), bool)  # the second byte of an accented Latin letter
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    is_start[1:] |= CUT_BEFORE[data[1:]] & (letter | accented)[:-1]
    is_start[1:] |= letter[1:] & (data[:-1] == 0x0A) & visible[:-2]
    is_start[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(is_start)
    ends = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data)))
    return pieces, np.searchsorted(starts, offsets)


@lru_cache(maxsize=4)
def subword_encoder(spec: str) -> SubwordEncoder:
    """This worker's encoder for the tokenizer that the JSON text ``spec`` describes."""
    return SubwordEncoder(spec)


class SubwordEncoder:
    """Encodes texts by their distinct pieces; remembers at most ``remembered`` of them."""

    def __init__(self, spec: str, remembered: int = 400_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        self.spelling = self._spelling()

    def _spelling(self) -> dict[int, str] | None:
        """How the tokenizer's model sees each Latin letter and a leading space,
        or None if it doesn't see a word letter by letter.  With it, plain words
        go straight to the model, several times faster than through the tokenizer."""
        def seen(text: str) -> str | None:
            normalizer = self.tokenizer.normalizer
            words = self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)
            return words[0][0] if len(words) == 1 else None

        if self.tokenizer.pre_tokenizer is None:
            return None
        table = {ord(c): seen(c) for c in LATIN_LETTERS}
        if None in table.values():
            return None
        table[0x20] = (seen(" a") or "")[:-len(table[0x61])]
        sample = f" {LATIN_LETTERS}"
        return table if seen(sample) == sample.translate(table) else None

    def _ids_of(self, pieces: list[str]) -> list[bytes]:
        """The little-endian 32-bit ids of each piece."""
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > self.remembered:
            self.known = {}
            new = pieces
        if self.spelling:
            tokenize, plain = self.tokenizer.model.tokenize, PLAIN_WORD.fullmatch
            rest = []
            for piece in new:
                if plain(piece):
                    self.known[piece] = array("I", [t.id for t in tokenize(piece.translate(self.spelling))]).tobytes()
                else:
                    rest.append(piece)
            new = rest
        for i in range(0, len(new), 20_000):
            part = new[i:i + 20_000]
            for piece, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                self.known[piece] = array("I", found.ids).tobytes()
        return [self.known[p] for p in pieces]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        pieces, first = cut_pieces(texts)
        named = pieces.dictionary_encode()
        sizes = np.fromiter(map(len, self._ids_of(named.dictionary.to_numpy(zero_copy_only=False).tolist())), np.int64, len(named.dictionary)) // 4
        before = np.concatenate([[0], np.cumsum(sizes[named.indices.to_numpy()])])
        return np.diff(before[first])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts in order, and the number of ids before each text (one entry more than texts)."""
        pieces, first = cut_pieces(texts)
        named = pieces.dictionary_encode()
        codes = named.indices.to_numpy()
        found = self._ids_of(named.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat = np.frombuffer(b"".join(found), "<u4")
        begins = np.cumsum(sizes) - sizes
        length = sizes[codes]
        before = np.concatenate([[0], np.cumsum(length)])
        places = np.repeat(begins[codes] - before[:-1], length) + np.arange(before[-1])
        return flat[places], before[first]
