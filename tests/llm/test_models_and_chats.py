"""Chat layouts, nearest neighbours, signatures and components on small made-up inputs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pricewell.llm import chat, neighbours


def test_layouts_become_the_same_turns_and_read_back(spark):
    """All chats here are made up for the test, control strings included."""
    schema = (
        "prompt string, response string, instruction string, input string, output string,"
        " conversations array<struct<from:string,value:string>>, turns string"
    )
    awkward = r"<turn>\</turn> <text> \\ ok"
    table = [
        (awkward, "yes", None, None, None, None, "x"),
        (None, None, "do", "this", "done", None, "x"),
        (None, None, None, None, None, [("human", "hi"), ("gpt", None)], "x"),
        (None, None, None, None, None, None, None),
    ]
    done = chat.format_chats(chat.canonical_turns(spark.createDataFrame(table, schema)))
    rows = done.select("layout", "turns", chat.parse_chats(F.col("formatted")).alias("read")).collect()
    assert [r["layout"] for r in rows] == ["prompt_response", "instruction", "conversations", None]
    assert all(r["turns"] == r["read"] for r in rows)
    assert [tuple(t) for t in rows[0]["read"]] == [("user", awkward), ("assistant", "yes")]
    assert [tuple(t) for t in rows[2]["read"]] == [("user", "hi"), ("assistant", "")]


def test_neighbours_of_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16)) * 3
    vectors = centres[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 16))
    table = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0]), (None, [1.0] * 16), (5004, [None] * 16)]
    df = spark.createDataFrame([*table, *odd, table[7]], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("id") % 20 == 0).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 20):
        cosines = units @ units[query]
        cosines[query] = -2
        hits += len({r["vec_id"] for r in found if r["query_id"] == query} & set(np.argsort(-cosines)[:5].tolist()))
    assert len(found) == 750 and hits >= 0.9 * 750
    assert neighbours.nearest_neighbours(df.limit(0), F.col("id") >= 0).count() == 0
