"""Periodic runs against a search that tries every period at every word."""

import random
import re

import numpy as np
import pytest

from campusflow.llm.word_runs import collapse_runs, lyndon_groups


def runs_by_hand(words, copies, least):
    found = []
    for q in range(1, len(words) // copies + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            whole = not any(words[start : start + length - p] == words[start + p : start + length] for p in range(1, q))
            if i > start and length >= max(least, copies * q) and whole:
                found.append((start, length, q))
            i += 1
    return sorted(found)


def test_groups_are_the_longest_lyndon_words():
    rng = random.Random(1)
    for _ in range(300):
        text = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(1, 40))]
        length, group = lyndon_groups(np.unique(text, return_inverse=True)[1], np.array([0]))
        words = []
        for i in range(len(text)):
            end = i + 1
            while end < len(text) and text[i:] < text[end:]:
                end += 1
            words.append(tuple(text[i:end]))
        assert length.tolist() == [len(w) for w in words]
        assert len(set(zip(words, group.tolist(), strict=True))) == len(set(words)) == len(set(group.tolist()))


def test_runs_equal_those_by_hand(spark):
    rng = random.Random(2)
    texts = [None, "", " \t\n", "one", "a a a a a", "a a a a a a", "\na  b\ta b a b a b ", "é 漢 é 漢 é 漢 é 漢 é", "x" * 100_000]
    for _ in range(400):
        words = [rng.choice("abcdefgh"[: rng.randrange(1, 9)]) for _ in range(rng.randrange(60))]
        if words and rng.random() < 0.6:  # repeats a part to the end, or up to other words
            a, p = rng.randrange(len(words)), rng.randrange(1, 8)
            words = words[:a] + (words[a : a + p] * 20)[: rng.randrange(50)] + words[: rng.randrange(5)]
        texts.append(rng.choice([" ", "\n", " \r\n"]).join(words))
    texts += ["a b c " * 5] * 20
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, runs string, n_words int")
    rows = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        found = runs_by_hand(words, 4, 6)
        again = {j for start, length, q in found for j in range(start + q, start + length)}
        assert [tuple(r) for r in rows[i].runs] == found
        assert rows[i].n_words == len(words) and rows[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in again)
    assert collapse_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        collapse_runs(docs, copies=6, words=6)
