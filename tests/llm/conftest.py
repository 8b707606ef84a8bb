"""Small tables of made-up documents, odd rows included, for the text operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, _key int, n_words string"


def _words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Documents that share lines and passages, near and exact copies, and texts with nothing in them."""
    rng = random.Random(4)
    shared = " ".join(_words(rng, 30))
    line = "A Shared Line of text"
    texts: list[str | None] = []
    for i in range(40):
        words = _words(rng, rng.randint(60, 120))
        text = "\n".join(" ".join(words[k : k + 12]) for k in range(0, len(words), 12))
        texts.append(f"{text}\n{shared} end{i}" if i % 3 == 0 else f"  {line.upper() if i % 2 else line}\t\n{text}")
    texts += [texts[0], texts[1], f"{texts[2]} one", texts[4].replace("\n", " ", 1)]
    texts += ["", None, " \t\n", "one", "two words", "one", "again and again " * 60, " ".join(_words(rng, 20_000))]
    table = [(i, t, "xx", f"host{i % 3}" if i % 7 else None, 1, i, "extra") for i, t in enumerate(texts)]
    return [*table, table[5], table[5], (None, texts[6], None, None, None, None, None), (3, "same id, other text " * 9, "xx", "host0", 1, 1, "")]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
