"""The document operators against brute-force versions in plain Python."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

from pyspark.sql import functions as F

from pricewell.llm import line_dedup, packing, passages, pieces, quality, sharding

LEAST = -(1 << 63)
SPACE = " \t\n\x0b\f\r"


def order(rows):
    return sorted(rows, key=repr)


def ident(value):
    return LEAST if value is None else value


def test_shared_lines_stay_in_the_first_document(docs, rows, no_docs):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    holders: dict[str, set] = {}
    for row in rows:
        for line in (row[1] or "").split("\n"):
            holders.setdefault(line.strip(SPACE).translate(lower), set()).add(ident(row[0]))
    expected = []
    for row in rows:
        lines = (row[1] or "").split("\n")
        keys = [line.strip(SPACE).translate(lower) for line in lines]
        kept = [x for x, k in zip(lines, keys) if len(k) < 10 or min(holders[k]) == ident(row[0])]
        expected.append((row[0], "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = line_dedup.dedup_lines(docs)
    assert order(tuple(r) for r in found.select("doc_id", "text", "n_lines", "n_dropped").collect()) == order(expected)
    assert {"_key", "n_words"} <= set(found.columns)
    assert line_dedup.dedup_lines(no_docs).count() == 0


def test_text_statistics(docs, rows, no_docs):
    expected = []
    for row in rows:
        text = row[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        count = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(SPACE)]
        expected.append((row[0], len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)))
    found = quality.rate_documents(docs).select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words")
    assert order(tuple(r) for r in found.collect()) == order(expected)
    assert quality.drop_poor_documents(no_docs).count() == 0


def test_boilerplate_documents_are_rejected_but_the_first(spark):
    """Made-up pages: the same long menu in each, and next to nothing else."""
    menu = "\n".join(f"entry{k} leads{k} to{k} page{k} of{k} this{k} host{k}" for k in range(12))
    table = [(i, f"{menu}\npage {i}", "h") for i in range(40)] + [(100 + i, f"text {i} " + " ".join(f"w{i}x{k}" for k in range(80)), "h") for i in range(40)]
    kept = quality.drop_poor_documents(spark.createDataFrame(table, "doc_id long, text string, source string"))
    assert {r["doc_id"] for r in kept.collect()} == {0, *range(100, 140)}


def test_boilerplate_is_found_on_large_hosts(spark):
    """Made-up pages: few share a menu, among very many clean texts of the same host."""
    menu = "\n".join(f"entry{k} leads{k} to{k} page{k} of{k} this{k} host{k}" for k in range(12))
    pages = spark.range(30).select(F.col("id").alias("doc_id"), F.concat(F.lit(f"{menu}\npage "), "id").alias("text"))
    words = F.transform(F.sequence(F.lit(1), F.lit(60)), lambda k: F.concat_ws("x", "id", k))
    clean = spark.range(100, 20_100).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"))
    kept = quality.drop_poor_documents(pages.unionByName(clean).withColumn("source", F.lit("h")))
    assert {r["doc_id"] for r in kept.select("doc_id").collect()} == {0, *range(100, 20_100)}


def test_boilerplate_lines_leave_kept_texts_but_the_first(spark):
    """Made-up pages of enough own text, each with the same two lines around it; some of another host."""
    own = [" ".join(f"w{i}x{k}" for k in range(80)) for i in range(30)]
    table = [(i, f"Home | About\n{text}\n\n HOME | about \nsmall", "h" if i < 25 else "k") for i, text in enumerate(own)]
    expected = {i: text if i == 0 or i >= 25 else f"{own[i]}\n" for i, text, _ in table}
    found = quality.drop_poor_documents(spark.createDataFrame(table, "doc_id long, text string, source string").repartition(3))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == expected


def test_special_tokens_count_in_their_own_case_only():
    import pyarrow as pa
    from tokenizers import Tokenizer

    from pricewell.llm.tokens import WordEncoder

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["a <|endoftext|> b", "a <|ENDOFTEXT|> b", "X<|StartOfText|>y", "x<|startoftext|>Y <|endoftext|>"]
    for order in (texts, texts[::-1]):
        encoder = WordEncoder(path)
        ids, bounds = encoder.encode(pa.array(order))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [
            Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids for text in order
        ]


def test_encoding_needs_little_memory_for_many_different_words():
    import tracemalloc

    import pyarrow as pa

    from pricewell.llm.tokens import WordEncoder

    # Made-up words: numbers spelled in letters.
    letters = str.maketrans("0123456789", "etaoinshrd")
    words = [str(n).translate(letters) for n in range(10**6, 10**6 + 120_000)]
    texts = pa.array([" ".join(words[n : n + 100]) for n in range(0, len(words), 100)])
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tracemalloc.start()
    try:
        encoder.encode(texts)
        _, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert most < 40 * texts.nbytes


def test_repeated_passages_are_cut(docs, rows, no_docs):
    first, texts = {}, []
    for row in rows:
        words = (row[1] or "").encode().split()
        texts.append((row[0], words))
        for k in range(len(words) - 19):
            key = tuple(words[k : k + 20])
            first[key] = min(first.get(key, (math.inf, 0)), (ident(row[0]), k))
    expected = []
    for doc, words in texts:
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            if first[tuple(words[k : k + 20])] < (ident(doc), k):
                gone[k : k + 20] = [True] * 20
        expected.append((doc, [w.decode() for w, g in zip(words, gone) if not g], len(words), sum(gone)))
    found = passages.dedup_passages(docs).select("doc_id", "text", "n_words", "n_removed").collect()
    assert order((r[0], r[1].split(), r[2], r[3]) for r in found) == order(expected)
    assert sum(r[3] for r in found) > 100
    assert passages.dedup_passages(no_docs).count() == 0


def test_packing_fills_sequences_without_gaps(docs, rows, no_docs):
    found = packing.pack_texts(docs).collect()
    sequences: dict[int, list] = {}
    for r in found:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    assert len(sequences) <= math.ceil(sum(r["length"] for r in found) / packing.SEQUENCE_TOKENS) + 1
    assert sum(r["piece"] == 0 for r in found) == len(rows)
    assert packing.pack_texts(no_docs).count() == 0


def test_a_new_shard_only_takes_rows_into_itself(spark):
    keys = spark.range(5000).select(F.when(F.col("id") > 0, F.col("id")).alias("id"))
    weights = {0: 1.0, 1: 1.0, 2: 2.0}
    found = keys.select(
        sharding.rendezvous_shard(F.col("id"), weights).alias("old"),
        sharding.rendezvous_shard(F.col("id"), weights | {3: 1.0}).alias("new"),
    ).collect()
    assert all(r["new"] in (r["old"], 3) for r in found)
    count = Counter(r["old"] for r in found)
    assert abs(count[2] / 5000 - 0.5) < 0.04


def test_pieces_equal_the_library_and_decode_to_the_text(docs, rows, no_docs):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    found = pieces.decode_texts(pieces.encode_texts(docs, model), model).collect()
    for r in found:
        assert r["ids"] == library.encode(r["text"] or "")
        assert r["decoded"] == (r["text"] or "")
    assert pieces.encode_texts(no_docs, model).count() == 0
