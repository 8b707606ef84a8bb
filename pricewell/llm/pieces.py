"""SentencePiece encoding and decoding by a streaming Viterbi search.

For a BPE vocabulary, a text's prefix has exactly one segmentation in which
every two adjacent pieces would also come out of encoding just those two. The
search keeps, for each character, the piece that ends there, and only looks
back as far as the longest piece. Ids are committed as soon as the paths of
all characters that a later piece can follow run through one boundary, so the
memory does not grow with the text. The ids equal those of the library that
the vocabulary comes from.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricewell.llm.columns import read_table
from pricewell.llm.transitions import Transitions
from pricewell.llm.words import small_batches

SPACE = "▁"
#: Steps of the search remembered by one worker; beyond it, the memory starts anew.
MAX_STEPS = 800_000


class PieceCoder:
    """Encodes and decodes by the SentencePiece BPE model file at ``path``."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in range(len(model))]
        names = [model.id_to_piece(i) for i in range(len(model))]
        self.ids = {name: i for i, name in enumerate(names) if not special[i]}
        self.longest = max(map(len, self.ids))
        self._scores = {name: model.get_score(i) for name, i in self.ids.items()}
        self._bytes = {int(name[1:-1], 16): i for i, name in enumerate(names) if model.is_byte(i)}
        self._spelled = [b"" if special[i] else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        for value, i in self._bytes.items():
            self._spelled[i] = bytes([value])
        # Texts that states consist of, each kept once.
        self._growing = {text: text for text in {name[:n] for name in self.ids for n in range(len(name))}}
        self._forget()

    def _forget(self) -> None:
        """Start the search's memory anew; not in the middle of a text."""
        self._fits: dict[tuple[str, str], bool] = {}
        # What the search knows of a prefix: the unfinished pieces at its end, longest first, as their
        # text and the piece before them. Each step from one of these states is worked out once.
        self._states = [(("", ""),)]
        self._numbers = {self._states[0]: 0}
        self._steps: dict[int, tuple[int, str]] = {}
        # The same steps for encoding side by side, which knows pieces by number: their lengths and ids.
        self._table = Transitions()
        self._piece_numbers: dict[str, int] = {}
        self._lengths, self._firsts, self._pool = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)

    def _merge(self, text: str) -> list[str]:
        """The pieces of a short text: the best-scored neighbours are joined until none are left."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self._scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, left: str, right: str) -> bool:
        key = (left, right)
        if key not in self._fits:
            self._fits[key] = self._merge(left + right) == [left, right]
        return self._fits[key]

    def _emit(self, piece: str) -> list[int]:
        found = self.ids.get(piece)
        return [found] if found is not None else [self._bytes[b] for b in piece.encode()]

    def _step(self, state: int, character: str) -> tuple[int, str]:
        """The state after one more character, and the piece that ends there.

        A character outside the vocabulary is a piece of its own, spelled in bytes.
        """
        known = self._states[state]
        fitting = (t + character for t, left in known if t + character in self.ids and (not left or self._follows(left, t + character)))
        piece = next(fitting, character)
        piece = self._growing.get(piece, piece)
        after = (*[(self._growing[t + character], left) for t, left in known if t + character in self._growing], ("", piece))
        number = self._numbers.setdefault(after, len(self._states))
        if number == len(self._states):
            self._states.append(after)
        return number, piece

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """Ids of a text given character by character, spaces as ``SPACE``.

        ``ends[i]`` is the piece that ends after character i of the window.
        """
        state, ends, steps, full = 0, [""], self._steps, 4 * self.longest
        for character in characters:
            key = state << 21 | ord(character)
            if key not in steps:
                steps[key] = self._step(state, character)
            state, piece = steps[key]
            ends.append(piece)
            if len(ends) > full:
                done, ids = self._converged(ends)
                yield from ids
                ends = ends[done:]
        yield from self._path(ends, len(ends) - 1, 0)

    def _path(self, ends: list[str], at: int, stop: int) -> list[int]:
        """Ids of the pieces between two boundaries of one path."""
        pieces = []
        while at > stop:
            pieces.append(ends[at])
            at -= len(ends[at])
        return [i for piece in reversed(pieces) for i in self._emit(piece)]

    def _converged(self, ends: list[str]) -> tuple[int, list[int]]:
        """The last boundary that all live paths share, and the ids before it."""
        live = set(range(max(0, len(ends) - self.longest), len(ends)))
        while len(live) > 1:
            last = max(live)
            live.remove(last)
            live.add(last - len(ends[last]))
        done = live.pop()
        return done, self._path(ends, done, 0)

    def _learn(self, keys: np.ndarray) -> None:
        """Work out the steps ``keys`` (state and character) and add them to the table."""
        steps = [self._step(key >> 21, chr(key & 0x1FFFFF)) for key in keys.tolist()]
        numbers = []
        for _, piece in steps:
            number = self._piece_numbers.setdefault(piece, len(self._lengths))
            if number == len(self._lengths):
                ids = self._emit(piece)
                self._lengths = np.append(self._lengths, len(piece))
                self._firsts = np.append(self._firsts, len(self._pool))
                self._pool = np.append(self._pool, np.array(ids, np.int32))
            numbers.append(number)
        self._table.add(keys, np.array([state for state, _ in steps], np.int32), np.array(numbers, np.int32))

    def _last_pieces(self, characters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of the piece that ends at each character; the search begins anew at all ``starts``."""
        pieces = np.empty(len(characters), np.int32)
        at, states = starts, np.zeros(len(starts), np.int64)
        while len(at):
            keys = states << 21 | characters[at]
            place, there = self._table.find(keys)
            if not there.all():
                self._learn(np.unique(keys[~there]))
                place, _ = self._table.find(keys)
            pieces[at] = self._table.values[place]
            at = at + 1
            left = at < ends
            at, ends, states = at[left], ends[left], self._table.states[place[left]].astype(np.int64)
        return pieces

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, in order, and the n + 1 positions between texts; a null text is empty.

        No piece goes on after a word's last character. All paths meet there,
        so the words, each with the white space before it, are searched side by side.
        """
        if self._table.size > MAX_STEPS:
            self._forget()
        # One space goes before each text that is not empty.
        texts = [" " + text if text else "" for text in column.to_pylist()]
        characters = np.frombuffer("".join(texts).replace(" ", SPACE).encode("utf-32-le"), np.uint32).astype(np.int64)
        bounds = np.append(0, np.cumsum([len(text) for text in texts], dtype=np.int64))
        if not len(characters):
            return np.empty(0, np.int32), bounds
        space = ((characters >= 9) & (characters <= 13)) | (characters == ord(SPACE))
        last = ~space & np.append(space[1:], True)
        last[bounds[1:][np.diff(bounds) > 0] - 1] = True
        ends = np.flatnonzero(last) + 1
        starts = np.append(0, ends[:-1])
        pieces = self._last_pieces(characters, starts, ends)
        # Back along each word's path, from its end.
        used, at = np.zeros(len(characters), bool), ends - 1
        while len(at):
            used[at] = True
            at = at - self._lengths[pieces[at]]
            left = at >= starts
            at, starts = at[left], starts[left]
        places = np.flatnonzero(used)
        chosen = pieces[places]
        first = self._firsts[chosen]
        size = np.append(self._firsts[1:], len(self._pool))[chosen] - first
        total = np.append(0, np.cumsum(size))
        ids = self._pool[np.repeat(first - total[:-1], size) + np.arange(total[-1])]
        return ids, total[np.searchsorted(places, bounds)]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``; the space that encoding puts before it goes.

        The character that stands for a space in the vocabulary comes back as one.
        """
        return b"".join(map(self._spelled.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def piece_coder(path: str) -> PieceCoder:
    """This worker's coder for the model file at ``path``."""
    return PieceCoder(path)


def encode_texts(docs: DataFrame, model: str, text_col: str = "text", name: str = "ids") -> DataFrame:
    """``docs`` with the ids of each text in ``name``; null and empty texts have none."""
    schema = docs.drop(name).schema.add(name, T.ArrayType(T.IntegerType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            ids, bounds = piece_coder(model).encode(batch.column(text_col))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=schema.names)

    return docs.drop(name).mapInArrow(encode, schema)


def decode_texts(docs: DataFrame, model: str, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """``docs`` with the text of ``ids_col`` in ``name``; no ids make an empty text."""
    schema = docs.drop(name).schema.add(name, "string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [piece_coder(model).decode(ids.tolist() if ids is not None else []) for ids in map(_values, batch.column(ids_col))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return docs.drop(name).mapInArrow(decode, schema)


def _values(ids: pa.ListScalar) -> np.ndarray | None:
    return ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else None


def encode_documents(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """The ids of every document, and the SHA-256 of the text that they decode to."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model)
        for batch in small_batches(batches, "text"):
            ids, bounds = coder.encode(batch.column("text"))
            texts = [coder.decode(ids[a:b].tolist()) for a, b in zip(bounds, bounds[1:])]
            digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
            columns = [batch.column("doc_id"), pa.array(np.diff(bounds)), lists, pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_ids", "ids", "decoded_sha256"])

    docs = read_table(spark, root, "documents").select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(code, f"doc_id {kind}, n_ids long, ids array<int>, decoded_sha256 string")
