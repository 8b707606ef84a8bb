"""Token ids of whole texts, encoding each different word once per worker.

For vocabularies that drop white space and never join what it separates, a
text's ids are those of its words in turn. Words repeat, so a worker keeps the
ids of words it has seen and looks whole batches up in numpy.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from pricewell.llm.words import hash_spans, slices, text_buffers, word_spans

#: Words remembered by one worker; beyond it, the memory starts anew.
MAX_WORDS = 600_000
#: Parts of words (letters or punctuation) remembered as Python objects, which take far more memory.
MAX_PIECES = 200_000
_ID_BYTES = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Letters of one case and ASCII punctuation after them: two pieces for the tokenizer.
_PLAIN = re.compile(r"([a-zß-öø-ÿ]*)([!-/:-@\[-`{-~]*)")


def _packed(ids: list[int]) -> bytes:
    """The ids as 16-bit numbers, in a fifth of the memory of a list."""
    return array("H", ids).tobytes()


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Ids by a lower-casing byte-level BPE vocabulary with word ends, of at most 65,536 ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        specials = [t.content.lower().encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile(b"|".join(map(re.escape, specials)) or rb"(?!)")
        self._letters = byte_letters()
        self._forget()

    def _forget(self) -> None:
        self._keys = np.empty(0, np.uint64)
        self._at = np.empty(0, np.uint32)
        self._count = np.empty(0, np.uint32)
        self._pool = np.empty(0, np.uint16)
        self._pieces = {"": b""}

    def _piece(self, piece: str) -> bytes:
        found = self._pieces.get(piece)
        if found is None:
            spelled = piece if piece.isascii() else "".join(map(self._letters.__getitem__, piece.encode()))
            found = self._pieces[piece] = _packed([t.id for t in self._model.tokenize(spelled)])
        return found

    def _encode(self, word: bytes) -> bytes:
        text = word.decode()
        plain = _PLAIN.fullmatch(text.lower())
        if plain:
            return self._piece(plain[1]) + self._piece(plain[2])
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        """Encode the words that are not known yet."""
        place = np.searchsorted(self._keys, hashes)
        known = np.zeros(len(hashes), dtype=bool)
        inner = place < len(self._keys)
        known[inner] = self._keys[place[inner]] == hashes[inner]
        new = np.flatnonzero(~known)
        if not len(new):
            return
        if len(self._pieces) > MAX_PIECES:
            self._pieces = {"": b""}
        new = new[np.argsort(hashes[new])]
        new = new[np.append(True, np.diff(hashes[new]) != 0)]
        raw, base = data[starts[new].min() : ends[new].max()].tobytes(), int(starts[new].min())
        ids = [self._encode(raw[a:b]) for a, b in zip((starts[new] - base).tolist(), (ends[new] - base).tolist())]
        count = np.fromiter(map(len, ids), np.int64, len(ids)) // _ID_BYTES
        at = len(self._pool) + np.cumsum(count) - count
        self._pool = np.append(self._pool, np.frombuffer(b"".join(ids), np.uint16))
        place = np.searchsorted(self._keys, hashes[new])
        self._keys = np.insert(self._keys, place, hashes[new])
        self._at = np.insert(self._at, place, at)
        self._count = np.insert(self._count, place, count)

    def encode(self, column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, in order, and the n + 1 positions between texts."""
        ids, counts, words = self.encode_words(column)
        return ids, np.append(0, np.cumsum(counts))[words]

    def encode_words(self, column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, the number of ids of each word, and the n + 1 word positions between texts."""
        data, offsets = text_buffers(column)
        ids, counts, bounds, done = [np.empty(0, np.uint16)], [np.empty(0, np.int64)], [np.zeros(1, np.int64)], 0
        for a, b in slices(offsets):
            if len(self._keys) > MAX_WORDS:
                self._forget()
            low, high = int(offsets[a]), int(offsets[b])
            part = _LOWER[data[low:high]]
            starts, ends, first = word_spans(part, offsets[a : b + 1] - low)
            hashes = hash_spans(part, starts, ends)
            # Case matters in special tokens, so words with one are told apart by their own bytes.
            for found in self._special.finditer(part):
                word = np.searchsorted(starts, found.start(), side="right") - 1
                hashes[word] = hash_spans(data[low:high], starts[word : word + 1], ends[word : word + 1])[0]
            self._learn(data[low:high], starts, ends, hashes)
            place = np.searchsorted(self._keys, hashes)
            count = self._count[place].astype(np.int64)
            total = np.append(0, np.cumsum(count))
            ids.append(self._pool[np.repeat(self._at[place].astype(np.int64) - total[:-1], count) + np.arange(total[-1])])
            counts.append(count)
            bounds.append(first[1:] + done)
            done += len(starts)
        return np.concatenate(ids), np.concatenate(counts), np.concatenate(bounds)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """This worker's encoder for the vocabulary file at ``path``."""
    return WordEncoder(path)
