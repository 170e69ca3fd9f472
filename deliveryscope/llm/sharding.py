"""Balanced shards that keep linked documents together.

Documents with equal texts are linked.  Groups of them are first laid end to end
over even shards, and then their members move by label propagation.  In every
round, each group that lies in more shards than it needs asks to bring its
scattered members into the shard that holds most of it; a group too large for
one shard gathers in as few as can hold it.  Shards have quotas: they accept as
many members as they have room for, and as many more as leave them in the same
round.  Every other round, groups whose shard is full gather in one with room
instead.  No move separates more linked documents than it unites, so the number
of cut links never rises.  Documents without links go last and fill every shard
up to its exact quota.

A group is never gathered in one place: all rounds work on its number of
members in each shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .numbering import before_each_part
from .storage import Stored

SHARDS = 40
#: Parts in which documents are numbered, so that no task numbers a large group alone.
PARTS = 4096
#: Parts in which the requests to move from one shard to another are added up.
REQUEST_PARTS = 256
#: Members of a group by shard.
HELD = "array<struct<shard: int, n: bigint>>"
#: Runs of a group's members: the number of the first one, and its shard and slot.
SPANS = "array<struct<first: bigint, shard: int, slot: bigint>>"


def _by_shard(pieces: str) -> Column:
    """Sum up pieces of a group that lie in the same shard."""
    added = f"aggregate(filter({pieces}, p -> p.shard = s), 0L, (total, p) -> total + p.n)"
    return F.expr(f"filter(transform(array_distinct({pieces}.shard), s -> struct(s AS shard, {added} AS n)), p -> p.n > 0)").cast(HELD)


def _start(groups: DataFrame, linked: int, shards: int) -> DataFrame:
    """Lay all groups (``same``, ``members``) end to end, those larger than a shard first, and cut the line into even shards, ``held``."""
    ends = [0]
    for s in range(shards):
        ends.append(ends[-1] + linked // shards + (s < linked % shards))
    part = F.when(F.col("members") * shards > linked, -1).otherwise(F.pmod(F.xxhash64("same"), F.lit(PARTS)))
    groups = groups.withColumn("part", part)
    parts = before_each_part(groups.groupBy(F.lit(0).alias("line"), "part").agg(F.sum("members").alias("part_n")), "line", "part", "part_n", "ahead")
    in_part = F.sum("members").over(Window.partitionBy("part").orderBy(F.desc("members"), "same")) - F.col("members")
    lying = groups.withColumn("in_part", in_part).join(parts.select("part", "ahead"), "part").withColumn("begins", F.col("ahead") + F.col("in_part"))
    lying = lying.withColumn("shards", F.array(*(F.struct(F.lit(s).alias("shard"), F.lit(ends[s]).alias("a"), F.lit(ends[s + 1]).alias("b")) for s in range(shards))))
    held = F.expr("filter(transform(shards, s -> struct(s.shard AS shard, least(s.b, begins + members) - greatest(s.a, begins) AS n)), h -> h.n > 0)")
    return lying.select("same", "members", held.cast(HELD).alias("held"))


def _requests(groups: DataFrame, quota: int, free: list[int], seed: int, *, only_room: bool) -> DataFrame:
    """Members that want to move: ``same``, ``source``, ``target``, ``n``, and ``whole`` where they must move together or not at all."""
    groups = groups.withColumn("least", F.ceil(F.col("members") / quota).cast("int")).where("size(held) > least")
    first = "true"
    if only_room:
        first = "free[h.shard] > 0"
        groups = groups.withColumn("free", F.array(*map(F.lit, free))).where(f"least = 1 AND exists(held, h -> {first})")
    ranked = F.expr(f"sort_array(transform(held, h -> struct({first} AS first, h.n AS n, xxhash64(same, h.shard, {seed}) AS luck, h.shard AS shard)), false)")
    moves = F.expr("""flatten(transform(slice(ranked, least + 1, size(ranked)), m -> transform(slice(ranked, 1, least), (t, i) -> struct(
        m.shard AS source, t.shard AS target, m.n * (i + 1) div least - m.n * i div least AS n, m.n > t.n AS whole))))""")
    return groups.withColumn("ranked", ranked).select("same", F.explode(moves).alias("move")).select("same", "move.*").where("n > 0")


def _allowed(wanted: np.ndarray, free: np.ndarray, *, only_room: bool) -> np.ndarray:
    """How many members may move from each shard (row) to each other one (column) within its room."""
    moves = np.zeros_like(wanted) if only_room else np.minimum(wanted, wanted.T)
    while True:
        # room is shared out evenly among those who want it; members that leave make room for others
        rest = wanted - moves
        share = np.minimum(1, free / np.maximum(rest.sum(axis=0), 1))
        more = np.diff(np.minimum(np.ceil(rest * share).astype(np.int64).cumsum(axis=0), free), axis=0, prepend=0)
        moves = moves + more
        if only_room or not more.any():
            return moves
        free = free + more.sum(axis=1) - more.sum(axis=0)


def _held(groups: DataFrame, shards: int) -> list[int]:
    """How many linked documents each shard holds."""
    held = dict(groups.select(F.explode("held").alias("h")).groupBy("h.shard").agg(F.sum("h.n")).collect())
    return [held.get(s, 0) for s in range(shards)]


def _move(groups: DataFrame, quotas: list[int], seed: int, *, only_room: bool) -> Stored | None:
    """One round: the groups after their members' moves, or None if none can move."""
    shards = len(quotas)
    free = [q - h for q, h in zip(quotas, _held(groups, shards))]
    asking = _requests(groups, max(quotas), free, seed, only_room=only_room)
    asking = asking.withColumn("way", F.col("source") * shards + F.col("target")).withColumn("part", F.pmod(F.xxhash64("same"), F.lit(REQUEST_PARTS)))
    asking = Stored(asking, "requests")
    wanted = np.zeros(shards * shards, np.int64)
    for way, n in asking.df.groupBy("way").agg(F.sum("n")).collect():
        wanted[way] = n
    allowed = _allowed(wanted.reshape(shards, shards), np.array(free), only_room=only_room).ravel()
    after = None
    if allowed.any():
        ways = groups.sparkSession.createDataFrame([(way, int(allowed[way])) for way in np.flatnonzero(allowed).tolist()], "way int, allowed long")
        ahead = before_each_part(asking.df.groupBy("way", "part").agg(F.sum("n").alias("part_n")), "way", "part", "part_n", "ahead").drop("part_n")
        in_part = F.sum("n").over(Window.partitionBy("way", "part").orderBy("same")) - F.col("n")
        moves = asking.df.join(F.broadcast(ways), "way").withColumn("in_part", in_part).join(ahead, ["way", "part"])
        left = F.greatest(F.col("allowed") - F.col("ahead") - F.col("in_part"), F.lit(0))
        moves = moves.withColumn("moving", F.when(~F.col("whole") | (F.col("n") <= left), F.least("n", left)).otherwise(0)).where("moving > 0")
        pieces = F.expr("array(struct(source AS shard, -moving AS n), struct(target AS shard, moving AS n))")
        changes = Stored(moves.groupBy("same").agg(F.flatten(F.collect_list(pieces)).cast(HELD).alias("changes")), "moves")
        if not changes.df.isEmpty():
            moved = groups.join(changes.df, "same", "left").withColumn("pieces", F.concat("held", "changes"))
            held = F.when(F.col("changes").isNull(), F.col("held")).otherwise(_by_shard("pieces"))
            after = Stored(moved.select("same", "members", held.alias("held")), "groups")
        changes.drop()
    asking.drop()
    return after


def _propagate(groups: Stored, quotas: list[int]) -> Stored:
    """Move members until neither kind of round moves any."""
    number = idle = 0
    while idle < 2:
        after = _move(groups.df, quotas, number, only_room=number % 2 == 1)
        if after:
            groups.drop()
            groups = after
        idle = 0 if after else idle + 1
        number += 1
    return groups


def _spans(groups: DataFrame) -> DataFrame:
    """Give the members of every group their slots: ``same`` and ``spans``, runs of members with the number, shard and slot of the first."""
    held = groups.select("same", F.explode("held").alias("h")).select("same", "h.*").withColumn("part", F.pmod(F.xxhash64("same"), F.lit(PARTS)))
    parts = before_each_part(held.groupBy("shard", "part").agg(F.sum("n").alias("part_n")), "shard", "part", "part_n", "ahead").drop("part_n")
    in_part = F.sum("n").over(Window.partitionBy("shard", "part").orderBy("same")) - F.col("n")
    held = held.withColumn("in_part", in_part).join(parts, ["shard", "part"]).withColumn("slot", F.col("ahead") + F.col("in_part"))
    held = held.withColumn("first", F.sum("n").over(Window.partitionBy("same").orderBy("shard")) - F.col("n"))
    return held.groupBy("same").agg(F.sort_array(F.collect_list(F.struct("first", "shard", "slot"))).alias("spans"))


def balanced_shards(docs: DataFrame, *, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every document in one of ``shards`` shards whose numbers of documents differ by one at most.

    Returns the id column, ``text_crc32`` (unsigned, of the UTF-8 text), ``size``
    (UTF-8 bytes plus 16), ``shard`` and ``slot`` (0, 1, 2, ... in each shard).
    Documents with equal texts share a shard as far as quotas allow.  A null
    text counts as empty for its size and checksum, and is linked with nothing.
    Repeated rows are placed one by one.  An empty table gives an empty result.
    """
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    rows = docs.select(
        docs[id_column].alias("id"), F.crc32(text.cast("binary")).alias("crc"), (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.when(docs[text_column].isNull(), F.concat(F.lit("null "), docs[id_column].cast("string"))).otherwise(F.md5(text.cast("binary"))).alias("same"))
    rows = Stored(rows.withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(PARTS))), "documents").df
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]

    by_part = Stored(rows.groupBy("same", "part").agg(F.count("*").alias("n")), "documents-by-part").df
    groups = Stored(by_part.groupBy("same").agg(F.sum("n").alias("members")).where("members > 1"), "groups")
    linked = groups.df.agg(F.coalesce(F.sum("members"), F.lit(0))).first()[0]
    placed = by_part.where("false").select("same", F.lit(None).cast(SPANS).alias("spans"))
    held = [0] * shards
    if linked:
        moved = _propagate(Stored(_start(groups.df, linked, shards), "groups"), quotas)
        placed, held = Stored(_spans(moved.df), "spans").df, _held(moved.df, shards)
        moved.drop()
    groups.drop()
    # runs of free slots, for the documents without links
    free = [quota - n for quota, n in zip(quotas, held)]
    left = [(sum(free[:s]), s, held[s]) for s in range(shards) if free[s]]

    # number the documents of each group, and those without links, part by part
    name = F.when(F.col("spans").isNull(), "").otherwise(F.col("same"))
    parts = by_part.join(placed, "same", "left").groupBy(name.alias("name"), "part").agg(F.sum("n").alias("part_n"))
    parts = before_each_part(parts, "name", "part", "part_n", "before")
    in_part = F.row_number().over(Window.partitionBy("name", "part").orderBy("id", "crc", "size")) - 1
    named = rows.join(placed, "same", "left").withColumn("name", name).withColumn("in_part", in_part)
    named = named.join(parts, ["name", "part"]).withColumn("number", F.col("before") + F.col("in_part"))
    others = F.array(*(F.struct(*map(F.lit, span)) for span in left)).cast(SPANS)
    named = named.withColumn("span", F.element_at(F.filter(F.coalesce("spans", others), lambda s: s["first"] <= F.col("number")), -1))
    return named.select(F.col("id").alias(id_column), "size", F.col("crc").alias("text_crc32"), F.col("span.shard").alias("shard"),
                        (F.col("span.slot") + F.col("number") - F.col("span.first")).alias("slot"))
