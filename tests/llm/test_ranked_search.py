"""Ranked search against scores of every document for every item, by the same whole-number formula."""

import math
import random
import re
from collections import Counter

from campusflow.llm import ranked_search as R

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def ranked_by_hand(docs, items, k):
    held = [(i, terms(t)) for i, t in docs if i is not None and terms(t)]
    n_docs, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for doc, c in held:
            m = 25 + 75 * sum(c.values()) * n_docs // n_terms
            score = sum(q * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, q in terms(text).items() if c[t])
            if score > 0:
                scores.append((-score, doc))
        out += [(item, place + 1, doc, -score) for place, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


def test_search_equals_scores_of_all_documents(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Ärger", "漢字", "X1"]
    often = [1 / (i + 1) for i in range(len(words))]
    texts = [None, "", " .,- ", "w1", "W1!w1", "é" * 50_000, " ".join(rng.choices(words, often, k=40_000))]
    texts += [" ".join(rng.choices(words, often, k=rng.randrange(1, 80))) for _ in range(900)]
    texts += [texts[10]] * 200  # equal scores, and one long shared path
    docs = [*enumerate(texts), (None, "w1 w2"), (7, texts[7])]
    items = [(1, "w3 w3 w50, W17"), (2, texts[10]), (2, texts[10]), (2, "w40"), (None, "x1 ärger"), (3, None), (4, "?"), (5, "nowhere")]
    items += [(10 + i, " ".join(rng.choices(words, k=8))) for i in range(20)]
    frames = [spark.createDataFrame([(*r, "x", 1) for r in rows], f"{name} long, text string, query string, score int") for rows, name in ((docs, "doc_id"), (items, "item_id"))]
    expected = ranked_by_hand(docs, [i for i in items if i[1] is not None], 10)
    assert sorted(map(tuple, R.ranked_search(*frames).collect()), key=str) == expected
    monkeypatch.setattr(R, "PASS_CHARS", 300)  # several passes over the documents
    assert sorted(map(tuple, R.ranked_search(*frames).collect()), key=str) == expected
    assert R.ranked_search(frames[0].limit(0), frames[1]).count() == 0
    assert R.ranked_search(frames[0], frames[1].limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
