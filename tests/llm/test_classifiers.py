"""Held-out accuracy of the language and toxicity models, on text that the tests make up."""

import math
import random
import sys
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from deliveryscope.llm.languages import ALPHABET, BITS, DISCOUNT, UNKNOWN, _sequences, identify_languages, keep_known_languages, learn_languages
from deliveryscope.llm.toxicity import drop_toxic, fit_toxicity, fold, score_toxicity

SYLLABLES = {"aa": "ka lo mi tu re sa".split(), "bb": "sch ung ver ein ach tz".split(), "cc": "eau oi çe ré ent ou".split()}
DOCS = "doc_id long, text string, lang string, score string"
ODD = [(9001, None, "aa", "x"), (9002, "", "aa", "x"), (9003, "123 !? 7", "bb", "x"), (9004, "kalo " * 40_000, "aa", "x"), (None, "kalo mitu", None, "x")]


def sentence(chosen, lang):
    return " ".join("".join(chosen.choices(SYLLABLES[lang], k=3)) for _ in range(chosen.randint(4, 9))) + "."


def corpus(n, seed):
    chosen, rows = random.Random(seed), []
    for i in range(n):
        lang = chosen.choice(list(SYLLABLES))
        rows.append((i, " ".join(sentence(chosen, lang) for _ in range(chosen.randint(1, 6))), lang, "x"))
    return rows


def test_languages_of_held_out_documents(spark):
    docs = spark.createDataFrame(corpus(900, 1) + ODD, DOCS)
    model = learn_languages(docs.where(fold(F.col("doc_id"), 3) != 1))
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    held_out = [r for r in docs.where((fold(F.col("doc_id"), 3) == 1) & (F.col("doc_id") < 9000)).collect()]
    assert sum(found[r.doc_id].lang_pred == r.lang for r in held_out) >= 0.98 * len(held_out) > 200
    assert [found[i].lang_pred for i in (9001, 9002, 9003, 9004)] == [UNKNOWN] * 3 + ["aa"]
    assert all(0 <= r.score <= 1 for r in found.values()) and not found[9003].accepted
    strange = spark.createDataFrame([(1, "xq9zzk vvwpx 0xF33 qqjjzx wvxzq " * 20, "aa", "x"), *corpus(50, 2)], DOCS)
    kept = keep_known_languages(strange, model)
    assert kept.columns == strange.columns and kept.count() == 50


def kneser_ney(texts):
    """Nats that a word takes, by the plain formulas on strings."""
    counts = {4: Counter(w[i : i + 4] for t in texts for w in (f"   {word} " for word in t.split()) for i in range(len(w) - 3))}
    for n in (3, 2, 1):
        counts[n] = Counter(s[1:] for s in counts[n + 1])
    around = {n: defaultdict(list) for n in counts}
    for n, found in counts.items():
        for s, count in found.items():
            around[n][s[:-1]].append(count)

    def p(s):
        if not s:
            return 1 / ALPHABET
        known = around[len(s)].get(s[:-1])
        if not known:
            return p(s[1:])
        return (max(counts[len(s)][s] - DISCOUNT, 0) + DISCOUNT * len(known) * p(s[1:])) / sum(known)

    return lambda word: -sum(math.log(p(f"   {word} "[i : i + 4])) for i in range(len(word) + 1))


def test_no_sequence_takes_the_cost_of_another(spark):
    chosen = random.Random(6)
    letters = [chr(c) for c in range(0x4E00, 0x7000)]
    texts = {lang: [" ".join("".join(chosen.choices(letters, k=8)) for _ in range(100)) for _ in range(60)] for lang in ("aa", "bb")}
    model = learn_languages(spark.createDataFrame([(1, text, lang, "x") for lang, own in texts.items() for text in own], DOCS))
    asked = [word for own in texts.values() for word in own[0].split()] + ["".join(chosen.choices(letters, k=8)) for _ in range(300)]
    costs, lengths = model.word_costs(asked)
    assert model.languages == ["aa", "bb"] and set(lengths) == {9}
    for column, own in enumerate(texts.values()):
        assert costs[:, column].tolist() == pytest.approx(list(map(kneser_ney(own), asked)), rel=1e-5)


def test_no_two_letters_share_their_symbols():
    letters = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isalpha() and chr(c).lower() == chr(c)]
    sequences, lengths = _sequences(letters)
    ends = lengths.cumsum()
    symbols = {int(sequences[end - 1]) >> BITS for end in ends}
    assert len(symbols) == len(letters) > 100_000 and set(lengths) == {2, 3}
    assert sequences.min() >= 0 and int(sequences.max()) < 1 << 4 * BITS


def test_scripts_with_many_characters_are_told_apart(spark):
    chosen = random.Random(8)
    scripts = {"ko": range(0xAC00, 0xAE00), "zh": range(0x5500, 0x5700), "zz": range(0x20000, 0x20200), "en": range(ord("a"), ord("z") + 1)}
    rows = [(i, " ".join("".join(map(chr, chosen.choices(scripts[lang], k=6))) for _ in range(40)), lang, "x")
            for i, lang in enumerate(list(scripts) * 40)]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, learn_languages(docs.where("doc_id < 120"))).collect()}
    assert all(found[key] == lang for key, _, lang, _ in rows)


def test_no_languages_without_documents(spark):
    docs = spark.createDataFrame(ODD, DOCS)
    model = learn_languages(docs.where("false"))
    assert {r.lang_pred for r in identify_languages(docs, model).collect()} == {UNKNOWN}
    assert identify_languages(docs.where("false"), model).collect() == []


def test_toxicity_of_held_out_documents(spark):
    chosen, rows, labels = random.Random(3), corpus(1500, 3), []
    for i, (key, text, lang, extra) in enumerate(rows):
        toxic = int(chosen.random() < 0.2)
        if toxic:  # made-up insults, of which one is inflected
            parts = text.split(" ")
            parts.insert(chosen.randrange(len(parts)), chosen.choice(["zork", f"gnarb{sentence(chosen, lang)[:4]}"]))
            rows[i] = (key, " ".join(parts), lang, extra)
        labels.append((key, toxic))
    docs = spark.createDataFrame(rows + ODD, DOCS)
    known = spark.createDataFrame([*labels, (9001, None), (9002, 0), (77_777, 1)], "doc_id long, toxic int")
    model = fit_toxicity(docs, known.where(fold(F.col("doc_id"), 5) != 0))
    found = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    truth = dict(labels)
    held_out = [r.doc_id for r in docs.where((fold(F.col("doc_id"), 5) == 0) & (F.col("doc_id") < 9000)).collect()]
    assert sum(found[i].predicted == truth[i] for i in held_out) >= 0.97 * len(held_out) > 200
    blamed = [s for r in found.values() for s in r.offending]
    assert sum("zork" in s or "gnarb" in s for s in blamed) >= 0.97 * len(blamed) > 100
    assert all(0 <= r.score <= 1 for r in found.values()) and found[9001].predicted == found[9002].predicted == found[9004].predicted == 0
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if not r.predicted}


def test_long_texts_teach_and_the_sample_ends_at_its_size(spark):
    plain = "plain words follow here. "
    rows = [(i, plain * (n := 3000 if i % 10 < 2 else 5) + ("you zorgling. " if i % 2 else "") + plain * n) for i in range(200)]  # a made-up insult
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic")
    found = {r.doc_id: r.predicted for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert found == {i: i % 2 for i in range(200)}
    found = {r.doc_id: r.predicted for r in score_toxicity(docs, fit_toxicity(docs, labels, training_characters=25 * len(rows[0][1]))).collect()}
    assert found == {i: i % 2 for i in range(200)}


def test_rare_toxic_documents_are_learned_from_a_small_sample(spark):
    rows = corpus(6000, 7)
    rows = [(key, f"{text} gnarb zork.", *rest) if key % 100 == 0 else (key, text, *rest) for key, text, *rest in rows]  # made-up insults
    docs = spark.createDataFrame(rows, DOCS)
    model = fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id % 100 = 0) AS toxic"), training_rows=400)
    found = {r.doc_id for r in score_toxicity(docs, model).where("predicted = 1").collect()}
    assert found == set(range(0, 6000, 100))


def test_without_labels_all_texts_score_alike(spark):
    docs = spark.createDataFrame(ODD[:3], DOCS)
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert len({r.score for r in score_toxicity(docs.where("doc_id < 9003"), model).collect()}) == 1
    assert score_toxicity(docs.where("false"), model).collect() == []
