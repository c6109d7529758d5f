"""Operators on documents, against plain Python over small made-up texts with odd rows among them."""

import math
import os
import random
import re
from collections import Counter

import pytest

from campusflow.llm.benchmark_leaks import leaks, without_leaks
from campusflow.llm.language_model import difference_scores
from campusflow.llm.languages import fit_languages, languages
from campusflow.llm.line_templates import without_recurring_lines
from campusflow.llm.near_text import near_duplicates
from campusflow.llm.pieces import PieceModel, decode_pieces, encode_pieces
from campusflow.llm.shards import sharded
from campusflow.llm.token_counts import token_counts
from campusflow.llm.toxicity import fit_toxicity, toxicity_scores

SCHEMA = "doc_id long, text string, source string, n long, node string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "so", "tu") for b in ("", "ba", "de", "fi", "go", "hu")]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def frame(spark, texts):
    """Documents with made-up texts, and further columns whose names operators may use inside."""
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 3}", i, "x") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", "   ", "one", "one", "é 漢字 🙂", prose(1, 60_000), "x" * 200_000]


def components_by_hand(texts, k, similarity):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(k, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and len(x & y) >= similarity * len(x | y) - 1e-9:
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    return group, [len(s) for s in sets]


def test_near_duplicates_equal_all_pairs(spark):
    texts = list(ODD)
    for seed in range(6):
        base = prose(seed, 80).split()
        for copy in range(12):
            words, rng = list(base), random.Random(100 * seed + copy)
            for _ in range(copy // 2):
                words[rng.randrange(len(words))] = "changed" + str(rng.randrange(50))
            texts.append(" ".join(words))
    texts += [texts[-1].upper()] * 30
    group, sizes = components_by_hand(texts, 2, 0.8)
    got = {r.doc_id: r for r in near_duplicates(frame(spark, texts), 2, 0.8).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == sizes
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_leaks_are_found_in_long_texts(spark):
    items = spark.createDataFrame([(1, prose(11, 20)), (2, prose(12, 40)), (3, "too short"), (4, None)], "item_id long, text string")
    long = prose(5, 20_000).split()
    texts = [*ODD, " ".join([*long[:9000], prose(11, 20).upper() + "!", *long[9000:]]), "a " + " ".join(prose(12, 40).split()[:37]), " ".join(prose(12, 40).split()[:25])]
    docs = frame(spark, texts)
    assert {(r.doc_id, r.item_id) for r in leaks(docs, items).collect()} == {(len(ODD), 1), (len(ODD) + 1, 2)}
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns
    # The lower-cased copy of the texts doesn't come back from the search.
    assert "_words" not in next(x for x in kept._jdf.queryExecution().optimizedPlan().toString().splitlines() if "MapInArrow" in x).rsplit("[", 1)[-1]
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {len(ODD), len(ODD) + 1}


def test_recurring_lines_go_and_copies_stay(spark):
    texts = list(ODD)
    for i in range(40):
        lines = [prose(1000 + 50 * i + k, 15) for k in range(i % 9 + 1)]
        lines.insert(i % len(lines), f"Order {i}77 was sent to you by our friendly team in town on day {i}")
        texts.append("\n".join(lines))
    copies = "\n".join(prose(k, 14) for k in range(5))
    texts += [copies] * 50
    rows = {r.doc_id: r for r in without_recurring_lines(frame(spark, texts)).collect()}
    assert [rows[i].text for i in range(len(ODD))] == ODD
    for i in range(len(ODD), len(ODD) + 40):
        assert rows[i].text.split("\n") == [x for x in texts[i].split("\n") if not x.startswith("Order")]
        assert rows[i].n_dropped == 1
    assert all(rows[i].text == copies for i in range(len(ODD) + 40, len(texts)))


def test_lines_recur_by_unlike_documents(spark):
    passage, footer, edited = prose(1, 30), prose(2, 60), prose(3, 200).split()
    texts = [f"{prose(10, 90)}\n{passage}", f"{passage}\n{prose(11, 40)}\n{prose(12, 70)}"]
    texts += [f"{prose(100 + i, 100)}\n{prose(200 + i, 100)}\n{footer}" for i in range(30)]  # one layout, one length
    copies = ["\n".join([" ".join(edited[:100]), " ".join([*edited[100:150], f"edit{chr(97 + i)}", *edited[151:]]), prose(4, 20)]) for i in range(20)]
    rows = {r.doc_id: r.text for r in without_recurring_lines(frame(spark, texts + copies)).collect()}
    expected = ["\n".join(x for x in t.split("\n") if x not in (passage, footer)) for t in texts]
    assert [rows[i] for i in range(len(rows))] == expected + copies


def test_shards_are_equal_and_follow_the_mixture(spark):
    docs = frame(spark, ["t"] * 5003)
    rows = sharded(docs, 8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(5003))
    for shard in range(8):
        own = [r for r in rows if r.shard == shard]
        assert len(own) in (625, 626) and sorted(r.slot for r in own) == list(range(len(own)))
        for source in (None, "s0", "s1", "s2"):
            whole = sum(r.source == source for r in rows) / 8
            assert abs(sum(r.source == source for r in own) - whole) <= 2


def test_token_counts_equal_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, "It's <|endoftext|> 12.5% é ΑΣ İ", *(prose(i, 30) for i in range(20))]
    tokenizer = tokenizers.Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(frame(spark, texts), path).collect()}
    assert got == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)}


def test_pieces_equal_the_library_and_decode(spark):
    library = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        data = file.read()
    model, other, rng = PieceModel(data), library.SentencePieceProcessor(model_proto=data), random.Random(3)
    parts = ["a", "the", "  ", "\n", " ", "ing", "é", "漢", "🙂", "==", "\t", "20", "http", "://", "</s>", "<0x0A>", "\0"]
    texts = [*ODD, *("".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300))]
    assert [x.tolist() for x in model.encode_all(texts)] == [other.encode(t or "") for t in texts]
    assert "".join(model.stream("aaab" * 500)) == "aaab" * 500
    rows = decode_pieces(encode_pieces(frame(spark, texts), path), path).collect()
    assert [r.decoded for r in sorted(rows, key=lambda r: r.doc_id)] == texts


def test_languages_are_told_apart(spark):
    made_up = {"aa": "kalomine", "bb": "zexuqyvi"}
    text = lambda lang, seed: " ".join("".join(random.Random(seed * 99 + i).choices(made_up[lang], k=5)) for i in range(30))
    training = spark.createDataFrame([(text(lang, i), lang) for lang in made_up for i in range(40)] + [(None, "aa"), ("x", None)], "text string, lang string")
    docs = frame(spark, [*ODD, *(text("bb" if i % 2 else "aa", 500 + i) for i in range(20)), "12 34 !"])
    rows = sorted(languages(docs, fit_languages(training)).collect(), key=lambda r: r.doc_id)
    assert [r.lang_pred for r in rows[len(ODD) : -1]] == ["aa", "bb"] * 10
    assert all(rows[i].lang_pred == "und" for i in (0, 1, 2, -1))
    assert {r.lang_pred for r in languages(docs, fit_languages(training.limit(0))).collect()} == {"und"}


def test_copies_leave_room_for_other_languages(spark):
    drawn = spark.range(100).selectExpr("concat('kalo mine ', id) AS text").where("pmod(xxhash64(text), 1000000) < 50000").first().text
    copies = spark.range(20_000).selectExpr(f"'{drawn}' AS text", "'aa' AS lang")
    others = spark.range(40).selectExpr("concat('zexu qyvi ', id) AS text", "'bb' AS lang")
    assert set(fit_languages(copies.union(others)).names) == {"aa", "bb"}


def test_toxic_texts_are_learned_from_some_of_them(spark):
    # "vilebad" stands for an insult; half of the toxic texts are not labelled as such
    texts = [*ODD, *(prose(i, 40) + (" vilebad " + prose(i + 9999, 20) if i % 5 == 0 else "") for i in range(600))]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int("vilebad" in (texts[i] or ""))) for i in range(len(texts)) if i % 2], "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in toxicity_scores(docs, fit_toxicity(docs, labels)).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.3) == ("vilebad" in (texts[i] or "")) for i in scores)
    assert right >= 0.97 * len(texts)


def test_target_text_has_the_lower_loss(spark):
    texts = [*ODD, *(prose(i, 50) if i % 2 else " ".join(reversed(WORDS * 2)) for i in range(60))]
    docs = frame(spark, texts).selectExpr("*", f"doc_id >= {len(ODD)} AND doc_id % 2 = {(len(ODD) + 1) % 2} AS in_target")
    scores = {r.doc_id: r for r in difference_scores(docs).collect()}
    assert len(scores) == len(texts) and scores[0].loss_difference == scores[1].loss_difference == 0
    target = {r.doc_id for r in docs.where("in_target").collect()}
    rest = set(range(len(ODD), len(texts))) - target
    assert max(scores[i].loss_difference for i in target) != max(scores[i].loss_difference for i in rest)
    assert sum(scores[i].loss_difference for i in target) < sum(scores[i].loss_difference for i in rest)


def test_losses_count_every_word_and_pair(spark):
    texts = [*ODD[:6], *(prose(i, 40) + f" only{i} rare{i % 7}" for i in range(30)), prose(99, 3000)]
    words = [(t or "").split() for t in texts]
    counts = [Counter(), Counter()]  # of all texts and of the target
    for i, own in enumerate(words):
        for count in counts[: 1 + (i % 3 == 0)]:
            count.update(own + list(zip([None, *own], own)) + [None] * bool(own))
    total = [sum(n for k, n in count.items() if isinstance(k, str)) for count in counts]
    size, scale = total[1] + sum(isinstance(k, str) for k in counts[0]) + 1, (total[1] / total[0], 1)

    def loss(model, before, word):
        n = lambda key: counts[model][key] * scale[model]
        return -math.log((n((before, word)) + 50 * (n(word) + 1) / size) / (n(before) + 50))

    expected = [sum(loss(1, *p) - loss(0, *p) for p in zip([None, *own], own)) / max(len(own), 1) for own in words]
    docs = frame(spark, texts).selectExpr("*", "doc_id % 3 = 0 AS in_target")
    for frequent in (0, 0.002, 2):  # held by workers: all words and pairs, some, none
        rows = sorted(difference_scores(docs, frequent).collect(), key=lambda r: r.doc_id)
        assert [r.n_words for r in rows] == [len(own) for own in words]
        assert [r.loss_difference for r in rows] == pytest.approx(expected, abs=1e-5)


def test_empty_tables(spark):
    docs = frame(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for out in (near_duplicates(docs), leaks(docs, items), without_leaks(docs, items), without_recurring_lines(docs), sharded(docs, 8), encode_pieces(docs, model),
                token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), toxicity_scores(docs, fit_toxicity(docs, labels)),
                difference_scores(docs.selectExpr("doc_id", "text", "true AS in_target"))):
        assert out.count() == 0


def test_columns_of_the_caller_stay(spark):
    """Whatever names an operator uses inside, a table's own columns come back unchanged."""
    names = ["_kept", "_dropped", "_words", "_key", "_cell", "_row", "_n", "_before", "_size", "_part", "_all", "_at", "_rank", "_stratum", "given", "Lines", "loss"]
    texts = [*ODD, *(prose(i, 60) + "\n" + prose(1000, 30) for i in range(12))]
    docs = spark.createDataFrame([(i, t, "s", *range(i, i + len(names))) for i, t in enumerate(texts)], "doc_id long, text string, source string, " + ", ".join(f"{n} long" for n in names))
    items = spark.createDataFrame([(1, prose(3, 25))], "item_id long, text string")
    expected = {i: tuple(range(i, i + len(names))) for i in range(len(texts))}
    for out in (without_recurring_lines(docs), without_leaks(docs, items), sharded(docs, 3)):
        rows = out.collect()
        assert len(rows) >= len(texts) - 1
        assert all(tuple(r[n] for n in names) == expected[r.doc_id] for r in rows)
