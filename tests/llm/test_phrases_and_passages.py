"""Collocations, repeated passages and the dataset manifest, against plain versions on small rows that the tests build."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from deliveryscope.llm import collocations as phrases
from deliveryscope.llm.manifest import dataset_manifest, folded_root, leaf_digest, proof_digest
from deliveryscope.llm.repeated_passages import COVER, PERIOD, remove_repeated_passages

DOCS = "doc_id long, text string, lang string, words int"


def plain_collocations(rows, least, top, share):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for i in range(len(words)):
                for end in range(i + 1, min(i + 5, len(words)) + 1):
                    counts["und" if lang is None else lang][tuple(words[i:end])] += 1
    found = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = set()
        for longer, a in frequent.items():
            for i in range(len(longer)):
                for end in range(i + 2, len(longer) + 1):
                    part = longer[i:end]
                    if len(part) < len(longer) and 100 * a >= share * f[part]:
                        hidden.add(part)
        scored = []
        for p, a in frequent.items():
            if p not in hidden:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


@pytest.mark.parametrize(("shard", "share"), [(1_500_000, 100), (700, 60)])
def test_collocations_equal_plain_counts(spark, monkeypatch, shard, share):
    monkeypatch.setattr(phrases, "SHARD", shard)
    chosen = random.Random(1)
    vocabulary = ["a", "B", "b", "é", "É", "日本", "x\x00", "\x01", "d'or", "new", "york", "#"]
    rows = []
    for i in range(500):
        words = chosen.choices(vocabulary, range(12, 0, -1), k=chosen.randint(0, 40))
        words += ["New", "York", "city", "hall"] * chosen.choice([0, 0, 1])
        text = "".join(w + chosen.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]) for w in words)
        rows.append((i, text, chosen.choices(["en", "fr", "und", None, ""], [60, 20, 5, 5, 10])[0], 7))
    rows += [(900, None, "en", 7), (901, "", "en", 7), (902, "again and again " * 3000, "fr", 7), (None, "a b", "de", 7), (3, rows[3][1], rows[3][2], 7)]
    docs = spark.createDataFrame(rows, DOCS)
    assert (len(phrases._limits(docs.select("lang", F.coalesce("text", F.lit("")).alias("text")))) > 0) == (shard < 1000)
    found = phrases.collocations(docs, least=12, top=25, share=share).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 12, 25, share)
    assert phrases.collocations(docs.where("false")).collect() == []


def test_association_is_exact_beyond_64_bits(spark):
    a, left, right, n = 123_456_789_012_345, 223_456_789_012_347, 323_456_789_012_349, 10**15 + 7
    row = spark.range(1).select(phrases.association(*[F.lit(x) for x in (a, left, right, n)]).alias("score")).first()
    assert row.score == 1000 * a * n // (left * right)


def test_every_distance_lies_in_the_cover():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def plain_removal(rows, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text, *_ in rows]
    first = {}
    for (key, *_), words in zip(rows, split):
        for i in range(len(words) - window + 1 if key is not None else 0):
            passage = tuple(words[i : i + window])
            first[passage] = min(first.get(passage, key), key)
    for (key, *_), words in zip(rows, split):
        gone = set()
        for i in range(len(words) - window + 1 if key is not None else 0):
            if first[tuple(words[i : i + window])] < key:
                gone |= set(range(i, i + window))
        yield key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("chunk", [1_000_000, 300])
def test_repeated_passages_equal_plain_removal(spark, monkeypatch, chunk):
    monkeypatch.setattr("deliveryscope.llm.repeated_passages.CHUNK", chunk)
    chosen = random.Random(2)
    passages = [[chosen.choice(["é", "b", "c\x1c", "dd", " "]) for _ in range(n)] for n in (49, 50, 51, 80, 200)]
    rows = []
    for i in range(160):
        words = []
        for _ in range(chosen.randint(0, 4)):
            passage = chosen.choice(passages)
            start = chosen.choice([0, 0, chosen.randrange(len(passage))])
            words += [str(chosen.random()) for _ in range(chosen.randint(0, 40))] + passage[start:]
        rows.append((chosen.randrange(10**6), chosen.choice([" ", "\n", "\t ", "\x0b"]).join(words), "en", 7))
    rows += [(rows[0][0], *rows[1][1:]), rows[5], rows[5], (None, *rows[2][1:]), (None, *rows[2][1:]), (7, None, "en", 7), (8, "", "en", 7),
             (9, " ".join(["same"] * 3000), "en", 7), (10, " ".join(["same"] * 2000), "en", 7), (-5, " ".join(passages[4]), "en", 7)]
    found = remove_repeated_passages(spark.createDataFrame(rows, DOCS).repartition(5)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(plain_removal(rows, 50), key=repr)
    assert remove_repeated_passages(spark.createDataFrame([], DOCS)).collect() == []


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves, fanout):
    """The root, and for each leaf the siblings before and after it on every level."""
    paths, nodes, above = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        parents, higher = [], []
        for start in range(0, len(nodes), fanout):
            run = nodes[start : start + fanout]
            for i in range(len(run)):
                for leaf in above[start + i]:
                    paths[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
            parents.append(digest(*run))
            higher.append(sum(above[start : start + fanout], []))
        nodes, above = parents, higher
    return nodes[0], paths


@pytest.mark.parametrize(("fanout", "block"), [(2, 1024), (2, 4), (3, 9)])
def test_manifest_equals_a_plain_tree(spark, fanout, block):
    rows = [(i * 7 % 101, "é" * (i % 4), lang, i if i % 5 else None) for lang, n in [("en", 70), ("é", 1), ("", 2), (None, 9), ("z", 5)] for i in range(n)]
    rows += [(None, None, "en", 1), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, DOCS)
    found = dataset_manifest(docs, ["doc_id", "text", "words"], keep=["lang", "doc_id", "words"], fanout=fanout, block=block)
    groups = defaultdict(list)
    for key, text, lang, n in rows:
        leaf = digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, text, n)])
        groups[lang].append((key is not None, key or 0, leaf, (lang, key, n)))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([leaf for _, _, leaf, _ in sorted(groups[lang], key=lambda g: g[:3])], fanout) for lang in order}
    root, tops = plain_tree([trees[lang][0] for lang in order], fanout)
    expected = []
    for top, lang in zip(tops, order):
        for (_, _, leaf, kept), path in zip(sorted(groups[lang], key=lambda g: g[:3]), trees[lang][1]):
            expected.append((*kept, leaf, trees[lang][0], root, path + top))
    got = [(*row[:-1], [tuple(step) for step in row.path]) for row in found.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)

    proofs = found.select("leaf", "root", "path", proof_digest(F.col("path")).alias("proof"), folded_root(F.col("leaf"), F.col("path")).alias("folded"),
                          folded_root(leaf_digest(F.lit("altered")), F.col("path")).alias("altered")).collect()
    assert all(p.folded == p.root != p.altered and p.proof == digest(*[s for step in p.path for s in step]) for p in proofs)
    assert dataset_manifest(docs.where("false"), ["doc_id"]).collect() == []
