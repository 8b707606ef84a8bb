"""The filter audit, token counts and spelling variants against brute-force versions on made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from pricewell.llm import filter_audit, spellings, token_counts

LEAST = -(1 << 63)
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
LABELS = "doc_id long, quality int, toxic int, _id long"


def _failed(row, first) -> str:
    text = row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search(r"[#$%&*|]", text),
        "E": first[text] < (LEAST if row[0] is None else row[0]),
    }
    return "".join(letter for letter, fails in checks.items() if fails)


def test_filters_in_every_order(spark, docs, rows, no_docs):
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, 50, 2)}
    table = [(i, int(good), int(toxic), 1) for i, (good, toxic) in labels.items()] + [(None, 1, 1, 1), (4, 0, 0, 1), (0, None, None, 1)]
    found = filter_audit.audit_filters(filter_audit.document_failures(docs, spark.createDataFrame(table, LABELS))).collect()
    first: dict[str, int] = {}
    for row in rows:
        first[row[1] or ""] = min(first.get(row[1] or "", 1 << 62), LEAST if row[0] is None else row[0])
    expected: dict[tuple, Counter] = defaultdict(Counter)
    for order in map("".join, permutations("ABCDE")):
        for row in rows:
            fails, part, gone = _failed(row, first), row[3] or "", False
            good, toxic = labels.get(row[0], (0, 0))
            for step, letter in enumerate(order, 1):
                cell = expected[part, order, step]
                if letter not in fails:
                    cell["kept"] += not gone
                    continue
                cell["redundant" if gone else "removed"] += 1
                cell["unique_fails"] += fails == letter
                if not gone:
                    cell["good_lost"] += good
                    cell["toxic_lost"] += toxic
                    expected[part, letter]["shapley"] += 1
                gone = True
    assert len(found) == 600 * len({row[3] or "" for row in rows})
    for r in found:
        cell = expected[r["part"], r["filter_order"], r["step"]]
        assert [r[c] for c in COUNTS] == [cell[c] for c in COUNTS]
        assert r["shapley"] == expected[r["part"], r["filter_order"][r["step"] - 1]]["shapley"]
    empty = filter_audit.document_failures(no_docs, spark.createDataFrame([], LABELS))
    assert filter_audit.audit_filters(empty).count() == 0


def _tokenizer_and_path():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Tokenizer.from_file(path), path


def test_token_counts_equal_the_library(docs, rows, no_docs):
    tokenizer, path = _tokenizer_and_path()
    found = token_counts.count_tokens(docs.withColumnRenamed("n_words", "n_tokens"), path)
    assert found.columns == [*[c for c in docs.columns if c != "n_words"], "n_tokens"]
    expected = Counter((row[0], len(tokenizer.encode(row[1] or "", add_special_tokens=False).ids)) for row in rows)
    assert Counter((r["doc_id"], r["n_tokens"]) for r in found.collect()) == expected
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_token_counts_of_awkward_texts():
    """Made-up texts: special tokens, short forms, other scripts, and words longer than a block."""
    tokenizer, path = _tokenizer_and_path()
    random_text = random.Random(3)
    texts = [
        "", " \n", "don't<|endoftext|>x<|ENDOFTEXT|>", "<|startoftext|><|endoftext|>", "x'll'd'res 'summer ''s !'s 12x ½²",
        "ΣΑΣ İǅſ é 각", "日本語のテスト", "ab" * 500, "é" * 300, "a\x85b\x1cc\x00d", "🎉🎉ok👍🏽", "'",
    ]
    texts += ["".join(random_text.choices("aeinstr' .<|>12éñß́\nAZ", k=random_text.randint(1, 150))) for _ in range(500)]
    expected = [len(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]
    counter = token_counts.TokenCounter(path)
    assert counter.count(texts).tolist() == expected
    assert [int(counter.count([text])[0]) for text in texts[:12]] == expected[:12]


def _one_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def test_spellings_equal_a_comparison_of_all_words(spark):
    random_word = random.Random(8)
    words = {"".join(random_word.choices("abéz", k=random_word.randint(5, 8))) for _ in range(300)} 
    often = {w: random_word.choice((3, 5, 6, 30, 160)) for w in sorted(words)} | {"aachain": 5, "abchain": 30, "abchein": 160}
    table = [(w, 1) for w, n in often.items() for _ in range(n)] + [(None, 1), ("", 1)]
    count = Counter(w for w, _ in table if w and len(w) >= 6)
    known = {w: n for w, n in count.items() if n >= 5}
    near = {w: [x for x in known if _one_apart(w, x)] for w in known}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-known[x], x), default=None)
        if best and known[best] >= 5 * known[w]:
            form[w] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    found = spellings.group_spellings(spark.createDataFrame(table, "word string, n int").repartition(3)).collect()
    expected = {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert any(form.get(f) for f in form.values())
    assert spellings.group_spellings(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs_of_texts(docs, rows):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    expected = Counter((row[0], w.translate(low)) for row in rows for w in re.findall("[A-Za-zÀ-ÿ]+", row[1] or ""))
    assert Counter((r["doc_id"], r["word"]) for r in spellings.letter_runs(docs).select("doc_id", "word").collect()) == expected
