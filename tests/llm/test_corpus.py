"""Mixing, sharding and near duplicates, against brute force on small rows that the tests build."""

import base64
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

import corpus_pipeline
from deliveryscope.llm.components import connected_components
from deliveryscope.llm.curriculum import SCHEDULES, mix_sources, training_order
from deliveryscope.llm.jobs import BYTE_BPE_RANKS
from deliveryscope.llm.near_duplicates import aligned_words, drop_near_duplicates, near_duplicates
from deliveryscope.llm.sharding import HELD, _move, balanced_shards
from deliveryscope.llm.storage import Stored

DOCS = "doc_id long, text string, source string, size string"


def components(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


def words(chosen, n):
    return ["".join(chosen.choices("abcdefgh", k=4)) for _ in range(n)]


def test_components_of_chains_stars_and_random_links(spark):
    chosen = random.Random(1)
    links = [(chosen.randrange(400), chosen.randrange(400)) for _ in range(220)]
    links += [(i, i + 1) for i in range(500, 560)] + [(700, 700 + i) for i in range(40)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {x: c for x, c in components(links).items() if x != c} == found
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def shared_out(sizes, weights):
    """Targets by the plain rule: share by weight, stop sources at three times their size, share the rest again."""
    target, left, amount = {}, set(sizes), float(sum(sizes.values()))
    while left:
        share = {s: amount * weights[s] / sum(weights[x] for x in left) for s in left}
        full = {s for s in left if share[s] > 3 * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = 3.0 * sizes[s]
            amount -= target[s]
        left -= full
    return target


def test_sources_are_mixed_by_weight(spark):
    chosen = random.Random(2)
    names = ["a", "B", "é", "tiny", "", None]
    rows = [(i, " ".join(words(chosen, chosen.randint(0, 40))), chosen.choices(names, [50, 20, 10, 1, 10, 9])[0], "x") for i in range(1500)]
    rows += [(2000, None, "a", "x"), (2001, "", None, "x"), (2002, "one\x0btwo three", "a", "x"), (5, rows[5][1], rows[5][2], "x")]
    mixed = mix_sources(spark.createDataFrame(rows, DOCS), keep=("doc_id", "source", "size")).collect()
    assert len(mixed) == len(rows)
    assert sorted(mixed, key=str) == sorted(mix_sources(spark.createDataFrame(rows, DOCS).repartition(3), keep=("doc_id", "source", "size")).collect(), key=str)
    sizes, taken = Counter(), Counter()
    for row in mixed:
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
        assert row.taken == row["size"] * len(row.positions) <= 3 * row["size"]
        assert all(0 <= p <= 1 for p in row.positions) and row.positions == sorted(row.positions)
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    targets = shared_out(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    for row in mixed:
        assert row.target == pytest.approx(targets[row.source]) and row.source_size == sizes[row.source]
    assert all(abs(taken[s] - targets[s]) <= 40 for s in sizes)


def test_documents_come_when_their_schedule_asks_for_them(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "only", "x") for i in range(4000)], DOCS)
    schedule = SCHEDULES[0]
    early = sum(p < 0.5 for r in mix_sources(docs, schedules=[schedule]).collect() for p in r.positions)
    (_, start), (_, end) = schedule
    assert early / 4000 == pytest.approx((start + (start + end) / 2) / 2 / (start + end), abs=0.01)


def test_training_order_keeps_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 5), "ab"[i % 2], "kept") for i in range(50)], DOCS)
    mixed = training_order(docs)
    assert mixed.columns == docs.columns and {r["size"] for r in mixed.collect()} == {"kept"}
    assert training_order(docs.where("false")).collect() == []


def test_encoded_mix_tells_the_training_order(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    (tmp_path / BYTE_BPE_RANKS).write_bytes(b"".join(base64.b64encode(bytes([i])) + b" %d\n" % i for i in range(256)))
    docs = spark.createDataFrame([(i, "w " * (1 + i % 97 * (i % 5)), "ab"[i % 2], "en") for i in range(600)], "doc_id long, text string, source string, lang string")
    mixed = training_order(docs)
    expected = [r.doc_id for r in mixed.collect()]
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 50)
    stored = Stored(mixed, "mix")
    spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert len(stored.df.inputFiles()) > 8
    encoded = corpus_pipeline.encode(spark, stored.df, "").select("training_row", "doc_id").collect()
    assert [tuple(r) for r in sorted(encoded)] == list(enumerate(expected))
    stored.drop()


@pytest.mark.parametrize("hot", [0, 700])
def test_shards_are_even_and_keep_equal_texts_together(spark, hot):
    chosen = random.Random(3)
    rows = [(i, " ".join(words(chosen, 5)), None, "x") for i in range(1300)]
    rows += [(5000 + i, f"copy {i // 4}", None, "x") for i in range(400)] + [(9000 + i, "hot", None, "x") for i in range(hot)]
    rows += [(20_000 + i, None, None, "x") for i in range(30)] + [(1, rows[1][1], None, "x")]
    placed = balanced_shards(spark.createDataFrame(rows, DOCS), shards=8).collect()
    assert sorted(r.doc_id for r in placed) == sorted(r[0] for r in rows)
    slots = defaultdict(list)
    for row in placed:
        slots[row.shard].append(row.slot)
    assert set(slots) == set(range(8)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    held = defaultdict(set)
    for row in placed:
        if 5000 <= row.doc_id < 5400:
            held[(row.doc_id - 5000) // 4].add(row.shard)
    assert sum(len(s) == 1 for s in held.values()) >= 0.9 * len(held)


@pytest.mark.parametrize(("hot", "size", "single"), [(0, 2, 0), (400, 2, 0), (401, 3, 200)])
def test_no_group_is_split_without_need(spark, hot, size, single):
    rows = [(i, f"copy {i // size}", None, "x") for i in range(300 * size)] + [(5000 + i, "hot", None, "x") for i in range(hot)]
    rows += [(9000 + i, f"single {i}", None, "x") for i in range(single)]
    rows += [(20_000 + i, f"last {i // 2}", None, "x") for i in range(-len(rows) % 16)]
    placed = {r.doc_id: r.shard for r in balanced_shards(spark.createDataFrame(rows, DOCS), shards=8).collect()}
    held = defaultdict(set)
    for key, text, *_ in rows:
        held[text].add(placed[key])
    assert len(held.pop("hot", ())) == -(-hot * 8 // len(rows))
    assert {len(s) for s in held.values()} == {1}


def fewest_pieces(sizes, quotas):
    """The fewest pieces that any split of the groups over the shards leaves, by trying all."""
    if not sizes:
        return 0
    splits = [split for split in product(*(range(min(sizes[0], q) + 1) for q in quotas)) if sum(split) == sizes[0]]
    return min(sum(n > 0 for n in split) + fewest_pieces(sizes[1:], [q - n for q, n in zip(quotas, split)]) for split in splits)


@pytest.mark.parametrize(("sizes", "quotas"), [([2, 2, 2, 2, 2], [4, 4, 4]), ([4, 3, 2], [5, 5, 4]), ([7, 2, 2], [5, 5, 5]), ([3, 3, 3, 2], [4, 4, 4])])
def test_members_of_scattered_groups_find_together(spark, sizes, quotas):
    dealt = [n % len(quotas) for n in range(sum(sizes))]
    rows = [(f"g{i}", size, list(Counter(dealt[sum(sizes[:i]) : sum(sizes[: i + 1])]).items())) for i, size in enumerate(sizes)]
    state, idle, kept = spark.createDataFrame(rows, f"same string, members long, held {HELD}"), 0, []
    while idle < 6:
        held = [r.held for r in state.collect()]
        kept.append(sum(h.n * (h.n - 1) // 2 for group in held for h in group))
        assert [sum(h.n for h in group) for group in held] == [r.members for r in state.collect()]
        assert all(sum(h.n for group in held for h in group if h.shard == s) <= quota for s, quota in enumerate(quotas))
        after = _move(state, quotas, len(kept), only_room=len(kept) % 2 == 0)
        state, idle = (after.df, 0) if after else (state, idle + 1)
    assert kept == sorted(kept) and sum(map(len, held)) == fewest_pieces(sizes, quotas)


def test_no_documents_need_no_shards(spark):
    assert balanced_shards(spark.createDataFrame([], DOCS)).collect() == []


def words_in_order(a, b):
    """The longest common subsequence, by the plain table."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = row
        row = [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(before[j + 1], row[-1]))
    return row[-1]


def test_banded_alignment_finds_the_longest_common_subsequence():
    chosen = random.Random(8)
    for n in [1, 2, 5, 40, 300, 700]:
        for _ in range(8):
            a = [chosen.randrange(1 + n // 3) for _ in range(n)]
            b = list(a)
            for _ in range(chosen.randint(0, n // 8)):
                at = chosen.randrange(len(b))
                b[at : at + chosen.randint(0, 1)] = [chosen.randrange(1 + n // 3)] * chosen.randint(0, 1)
                b = b or [0]
            least = 4 / 9 * (len(a) + len(b))
            found, plain = aligned_words(np.array(a, np.uint64), np.array(b, np.uint64), int(max(len(a), len(b)) - least)), words_in_order(a, b)
            assert found == plain if plain >= least else found <= plain


def test_changed_words_do_not_hide_short_copies(spark):
    chosen, rows = random.Random(9), []
    for i in range(300):
        text = words(chosen, chosen.randint(20, 50))
        copy = list(text)
        copy[chosen.randrange(len(copy))] = "changed"
        rows += [(2 * i, " ".join(text), None, "x"), (2 * i + 1, " ".join(copy), None, "x")]
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert sum(found[2 * i + 1] == 2 * i for i in range(300)) >= 0.95 * 300
    assert all(class_id // 2 == doc_id // 2 for doc_id, class_id in found.items())


def test_texts_that_share_an_id_are_compared_each(spark):
    chosen = random.Random(10)
    a, b = words(chosen, 60), words(chosen, 60)
    rows = [(5, " ".join(a), None, "x"), (5, " ".join(b), None, "x"), (7, " ".join([*a, "more"]), None, "x"), (8, " ".join([*b, "more"]), None, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    assert {(r.doc_id, r.class_id) for r in near_duplicates(docs).collect()} == {(5, 5), (7, 5), (8, 5)}
    assert sorted(r.text for r in drop_near_duplicates(docs).collect()) == sorted(r[1] for r in rows[:2])


def test_near_duplicates_equal_brute_force(spark):
    chosen = random.Random(4)
    passage = words(chosen, 50)
    texts = []
    for i in range(60):
        base = words(chosen, chosen.choice([3, 30, 120, 200]))
        texts.append(base)
        for _ in range(chosen.choice([0, 1, 5])):
            copy = list(base)
            for _ in range(chosen.randint(0, len(base) // 40)):
                copy[chosen.randrange(len(copy))] = "changed"
            texts.append(copy)
        texts.append(words(chosen, 60) + passage)
    rows = [(i * 3, " ".join(t), None, "x") for i, t in enumerate(texts)]
    rows += [(10_000, "", None, "x"), (10_001, "", None, "x"), (10_002, None, None, "x"), (10_003, None, None, "x"), (3, rows[1][1], None, "x"),
             (10_004, "word " * 30_000, None, "x"), (10_005, "word " * 30_001, None, "x")]
    links, sets = [(10_000, 10_001), (10_004, 10_005)], [(i, t.split()) for i, t, *_ in rows if t and len(t) < 10_000]
    for k, (i, a) in enumerate(sets):
        for j, b in sets[k + 1 :]:
            if 9 * (Counter(a) & Counter(b)).total() >= 4 * (len(a) + len(b)):
                matched = words_in_order(a, b)
                links += [(i, j)] * (matched >= 0.8 * (len(a) + len(b) - matched))
    expected = components(links)
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.class_id == expected.get(row.doc_id, row.doc_id) and row.kept == (row.doc_id == row.class_id)


def test_texts_in_another_order_are_no_copies(spark):
    chosen = random.Random(5)
    a, b = words(chosen, 100), words(chosen, 100)
    docs = spark.createDataFrame([(1, " ".join(a + b), None, "x"), (2, " ".join(b + a), None, "x"), (None, "t", None, "x"), (None, "t", None, "x")], DOCS)
    assert drop_near_duplicates(docs).count() == 4
    assert near_duplicates(docs.where("false")).collect() == []
