"""Token counts of whole texts, by the tokenizer compiled to a finite-state transducer.

The vocabulary is compiled into a deterministic transducer that reads a text
character by character. A state knows which pieces may still grow, and each
transition says by how much the number of tokens changes. No ids and no pieces
are ever made. Transitions are compiled when a text first needs them.

Texts are cut into blocks of equal length that are read side by side. A block
maps the state before it to the state after it. That map is constant from the
first end of a word on, so all blocks are read from there at once. A scan over
the blocks then hands each one the state in which its first characters stand.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.columns import read_table
from pricewell.llm.tokens import byte_letters
from pricewell.llm.transitions import Transitions
from pricewell.llm.words import small_batches

MAX_TOKENS = 2048
BLOCK = 64
#: Transitions that one worker remembers; beyond it, compiling starts anew.
MAX_TRANSITIONS = 8_000_000
_SPACE, _LETTER, _NUMBER, _OTHER = 1, 2, 3, 4
#: Texts of other characters (combining ones, for instance) are normalised by the tokenizer's own rules.
_NOT_PLAIN = re.compile("[^\x00-˿Ѐ-҂Ҋ-ԯ‐-‧ぁ-ゖァ-ヺ一-鿿]")


class TokenCounter:
    """Counts tokens by a lower-casing byte-level BPE vocabulary file with word ends."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self._normalizer, self._splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        specials = tokenizer.get_added_tokens_decoder().values()
        self._special = re.compile("|".join(re.escape(t.content) for t in specials) or r"(?!)")
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self._end = model["end_of_word_suffix"]
        self._rank = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self._pieces = set(model["vocab"])
        self._growing = {piece[:n] for piece in self._pieces for n in range(len(piece))}
        self._letters = byte_letters()
        self._kinds = np.zeros(0x110000, np.uint8)
        self._forget()

    def _forget(self) -> None:
        # A state lists, longest first, the unfinished pieces at the end of what was read: the text since
        # their start, the piece before them, and how many tokens fewer there were at their start.
        self._states = [(("", "", 0),)]
        self._numbers = {self._states[0]: 0}
        self._table = Transitions()
        self._fits: dict[tuple[str, str], bool] = {}

    def _merge(self, parts: list[str]) -> list[str]:
        """The pieces that neighbours are joined to, the earliest rule first."""
        while len(parts) > 1:
            ranks = [self._rank.get(pair, len(self._rank)) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == len(self._rank):
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, left: str, right: str) -> bool:
        """Whether both pieces stay apart where they meet; then they do in every text."""
        key = (left, right)
        if key not in self._fits:
            letters = list(left + right.removesuffix(self._end))
            if right.endswith(self._end):
                letters[-1] += self._end
            self._fits[key] = self._merge(letters) == [left, right]
        return self._fits[key]

    def _read(self, state: tuple, letter: str, last: bool) -> tuple[tuple, int]:
        """The state after one more letter of a word, and the change in tokens."""
        for text, left, fewer in state:
            piece = text + letter + (self._end if last else "")
            if piece in self._pieces and (not left or self._follows(left, piece)):
                break
        change = 1 - fewer
        if last:
            return self._states[0], change
        grown = [(t + letter, p, f + change) for t, p, f in state if t + letter in self._growing]
        return (*grown, ("", piece, 0)), change

    def _compile(self, keys: np.ndarray) -> None:
        """Add the transitions ``keys`` to the table."""
        states, changes = [], []
        for key in keys.tolist():
            state, last, total = self._states[key >> 22], key & 1, 0
            spelled = [self._letters[b] for b in chr(key >> 1 & 0x1FFFFF).encode()]
            for i, letter in enumerate(spelled, 1):
                state, change = self._read(state, letter, bool(last) and i == len(spelled))
                total += change
            number = self._numbers.setdefault(state, len(self._states))
            if number == len(self._states):
                self._states.append(state)
            states.append(number)
            changes.append(total)
        self._table.add(keys, np.array(states, np.int32), np.array(changes, np.int32))

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = states.astype(np.int64) << 22 | symbols
        place, there = self._table.find(keys)
        if not there.all():
            self._compile(np.unique(keys[~there]))
            place, _ = self._table.find(keys)
        return self._table.states[place], self._table.values[place]

    def _kind(self, characters: np.ndarray) -> np.ndarray:
        """The kind of each character, as the tokenizer's own splitting rule shows it."""
        kinds = self._kinds[characters]
        if not kinds.all():
            for code in np.unique(characters[kinds == 0]).tolist():
                def count(text: str) -> int:
                    return len(self._splitter.pre_tokenize_str(text))

                c = chr(code)
                self._kinds[code] = (
                    _SPACE if not count(c) else _LETTER if count("a" + c) == 1 else _OTHER if count("!" + c) == 1 else _NUMBER
                )
            kinds = self._kinds[characters]
        return kinds

    def _word_ends(self, characters: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """Marks the last character of each word: of letters, of other signs, of one digit, or such as ``'ll``."""
        after = np.append(kinds[1:], _SPACE)
        last = (kinds != after) | (kinds == _NUMBER)
        quotes = np.flatnonzero((characters == ord("'")) & (np.append(_SPACE, kinds[:-1]) != _OTHER) & (after == _LETTER))
        padded = np.append(characters, [0, 0])
        one, two = padded[quotes + 1], padded[quotes + 2]
        short = quotes[np.isin(one, [ord(c) for c in "stmd"])]
        pairs = np.array([ord(a) << 21 | ord(b) for a, b in ("re", "ve", "ll")])
        long = quotes[np.isin(one.astype(np.int64) << 21 | two, pairs)]
        last[short], last[short + 1] = False, True
        last[long], last[long + 1], last[long + 2] = False, False, True
        return last

    def _changes(self, symbols: np.ndarray) -> np.ndarray:
        """The change in tokens at every symbol; the last one ends a word."""
        blocks = -(-len(symbols) // BLOCK)
        changes = np.zeros(len(symbols), np.int8)
        ends = np.flatnonzero(symbols & 1)
        start = np.arange(blocks) * BLOCK
        stop = np.minimum(start + BLOCK, len(symbols))
        # Where the state no longer depends on what came before the block.
        first = ends[np.searchsorted(ends, start)] + 1
        after = np.zeros(blocks, np.int32)

        def run(which: np.ndarray, at: np.ndarray, stop: np.ndarray) -> None:
            """Read on from ``at`` to ``stop`` in the blocks ``which``, and leave their states in ``after``."""
            states = after[which]
            while True:
                left = at < stop
                if not left.all():
                    after[which] = states
                    which, at, stop, states = which[left], at[left], stop[left], states[left]
                if not len(which):
                    return
                states, changes[at] = self._step(states, symbols[at])
                at = at + 1

        closed = first <= stop
        run(np.flatnonzero(closed), first[closed], stop[closed])
        # The scan: blocks whose state before them is known are read up to ``first``.
        # One without an end of a word passes its state on, so the next one can follow.
        which, known = np.flatnonzero(np.append(True, closed[:-1])), after.copy()
        while len(which):
            before = np.where(which > 0, known[which - 1], 0)
            after[which] = before
            run(which, start[which], np.minimum(first[which], stop[which]))
            passed = which[~closed[which]]
            known[passed] = after[passed]
            which = passed[passed + 1 < blocks] + 1
        return changes

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        plain, specials = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            # A special token separates what stands around it, as a line break does.
            text, specials[i] = self._special.subn("\n", text)
            plain.append(text.lower() if text.isascii() or not _NOT_PLAIN.search(text) else self._normalizer.normalize_str(text))
        characters = np.frombuffer("\n".join([*plain, ""]).encode("utf-32-le"), np.uint32)
        kinds = self._kind(characters)
        words = np.flatnonzero(kinds != _SPACE)
        if not len(words):
            return specials
        if self._table.size > MAX_TRANSITIONS:
            self._forget()
        symbols = characters[words].astype(np.int64) << 1 | self._word_ends(characters, kinds)[words]
        total = np.append(0, np.cumsum(self._changes(symbols), dtype=np.int64))
        bounds = np.append(0, np.cumsum([len(text) + 1 for text in plain]))
        return specials + np.diff(total[np.searchsorted(words, bounds)])


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """This worker's counter for the vocabulary file at ``path``."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, text_col: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text in ``name``, which replaces such a column.

    The count is that of the tokenizer's own encoding without added tokens.
    Special tokens spelled out in a text count as one each. A null text has none.
    """
    schema = docs.drop(name).schema.add(name, "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            texts = batch.column(text_col).fill_null("").to_pylist()
            counts = pa.array(token_counter(vocabulary).count(texts), pa.int64())
            columns = [batch.column(c) for c in schema.names[:-1]]
            yield pa.RecordBatch.from_arrays([*columns, counts], names=schema.names)

    return docs.mapInArrow(count, schema)


def count_document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than one training sequence."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    counted = count_tokens(docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")), vocabulary)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))
