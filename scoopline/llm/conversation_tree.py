"""The prefix tree of all conversations: which openings are shared, by how many, and what sharing them saves.

The tree is found from its deepest nodes upwards. The conversations that end at a
depth join the nodes that survive from below; what is left after its last turn is
stripped is grouped again one level higher. Each level's nodes add up what their
children hold, so one pass discovers and measures every node.

Conversations are sorted by their turns first, which puts all members of a node
next to each other. Each stretch of this order peels its own part of the tree,
however deep, and knows where its neighbours' conversations part from its own. So
every node counts in one stretch only, and the few nodes that reach over several
stretches are sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoopline.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# Turns that one task peels, on average.
STRETCH_TURNS = 200_000
# Range of conversation ids whose list is put together as one text before it is hashed.
IDS_PER_TEXT = 10_000

_TURN = "struct<a:long,b:long,words:long>"
_CLASS = f"path array<{_TURN}>, conv_id long, n_convs long, ends_sha256 string"
_NODE = ("depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, key binary, parent_key binary")


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation as the list of its turns' hashes and word counts."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    turn = F.struct(F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
                    F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    listed = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.struct(F.col("turn"), turn.alias("said")).alias("t"))
    if conversations is not None:
        listed = listed.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id"), allowMissingColumns=True)
    return listed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t"))["said"].alias("path"))


def _with_digest(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per class of equal conversations from its sorted rows of id lists, hashed as they pass."""
    schema = pa.schema([("path", pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64()), ("words", pa.int64())]))),
                        ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string())])
    key, digest, row = None, None, {}

    def done() -> dict:
        return row | {"ends_sha256": digest.hexdigest()}

    for batch in texts:
        out = []
        columns = [batch.column(name) for name in ("key", "ids", "n_convs", "conv_id", "path")]
        for i, (own, ids, n) in enumerate(zip(*(c.to_pylist() for c in columns[:3]), strict=True)):
            if own == key:
                digest.update(b"," + ids.encode())
                row["n_convs"] += n
                continue
            if key is not None:
                out.append(done())
            key, digest = own, hashlib.sha256(ids.encode())
            row = {"path": columns[4][i].as_py(), "conv_id": columns[3][i].as_py(), "n_convs": n}
        yield pa.RecordBatch.from_pylist(out, schema)
    if key is not None:
        yield pa.RecordBatch.from_pylist([done()], schema)


def _classes(paths: DataFrame) -> DataFrame:
    """Equal conversations as one row: turns, smallest id, number, and the hash of all ids in order.

    The ids of a class are put together by ranges, in many tasks; only these
    texts pass through one task in order, without being held there.
    """
    texts = paths.groupBy(F.md5(F.to_json(F.struct("path"))).alias("key"), F.floor(F.col("conv_id") / IDS_PER_TEXT).alias("range")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("all"), F.first("path").alias("path"))
    return (texts.select("key", "range", "path", F.array_join(F.col("all").cast("array<string>"), ",").alias("ids"),
                         F.size("all").cast("long").alias("n_convs"), F.col("all")[0].alias("conv_id"))
            .repartition("key").sortWithinPartitions("key", "range").mapInArrow(_with_digest, _CLASS))


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def _turns_of(paths: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of each path, and the (turn, 3) values of all turns."""
    lengths = pc.list_value_length(paths).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = paths.flatten()
    values = np.stack([flat.field(i).to_numpy(zero_copy_only=False) for i in range(3)], axis=1)
    return np.concatenate(([0], np.cumsum(lengths)[:-1])).astype(np.int64), lengths, values


def _common(a: list | None, b: list) -> int:
    """Number of first turns that two conversations share; -1 if there is no first one."""
    if a is None:
        return -1
    n = 0
    while n < min(len(a), len(b)) and (a[n]["a"], a[n]["b"]) == (b[n]["a"], b[n]["b"]):
        n += 1
    return n


def _prefix_keys(starts: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For every turn two hashes of the conversation up to it."""
    keys = np.zeros((len(values), 2), dtype=np.uint64)
    turns = values[:, :2].astype(np.int64).view(np.uint64)
    rows = np.flatnonzero(lengths > 0)
    before = np.zeros((len(rows), 2), dtype=np.uint64)
    for depth in range(1, int(lengths.max(initial=0)) + 1):
        going = lengths[rows] >= depth
        rows, before = rows[going], before[going]
        at = starts[rows] + depth - 1
        before = _mixed(before * np.uint64(0x9E3779B97F4A7C15) + turns[at] + np.uint64(depth))
        keys[at] = before
    return keys


def peel(classes: pa.Table, borders: pa.Table) -> pa.Table:
    """The nodes of one stretch of sorted, distinct conversations, deepest first.

    ``borders`` has the last conversation before the stretch and the first one
    after it. Nodes that these belong to as well get a ``key`` to be summed by,
    and their children a ``parent_key``.
    """
    classes = classes.sort_by("place").combine_chunks()
    paths = classes["path"].chunk(0) if classes["path"].num_chunks else classes["path"].combine_chunks()
    starts, lengths, values = _turns_of(paths)
    keys = _prefix_keys(starts, lengths, values)
    final = len(lengths) - 1
    shared_before = _common(borders["before"][0].as_py(), paths[0].as_py())
    shared_after = _common(borders["after"][0].as_py(), paths[final].as_py())
    ids, members = classes["conv_id"].to_numpy(), classes["n_convs"].to_numpy()
    digests = classes["ends_sha256"].combine_chunks()
    by_length = np.argsort(lengths, kind="stable")
    ends_at = np.searchsorted(lengths[by_length], np.arange(int(lengths.max()) + 2))

    found: list[dict[str, np.ndarray]] = []
    # The surviving nodes: first class, smallest id, conversations, new nodes, leaves and saved words below.
    below = np.zeros((0, 6), dtype=np.int64)
    for depth in range(int(lengths.max()), -1, -1):
        ended = by_length[ends_at[depth]:ends_at[depth + 1]]
        own = np.stack([ended, ids[ended], members[ended], *np.zeros((3, len(ended)), dtype=np.int64)], axis=1)
        rows = np.concatenate((own, below))
        order = np.argsort(rows[:, 0], kind="stable")
        rows = rows[order]
        key = keys[starts[rows[:, 0]] + depth - 1] if depth else np.zeros((len(rows), 2), dtype=np.uint64)
        first = np.concatenate(([True], (key[1:] != key[:-1]).any(axis=1)))
        at = np.flatnonzero(first)
        node, key = rows[at], key[at]
        node[:, 1] = np.minimum.reduceat(rows[:, 1], at)
        node[:, 2:] = np.add.reduceat(rows[:, 2:], at)
        # A conversation sorts before all that go on from it, so one that ends here is its node's first.
        ends = np.where(lengths[node[:, 0]] == depth, node[:, 0], -1)
        reaches_back = (node[:, 0] == 0) & (depth <= shared_before)
        reaches_on = np.zeros(len(node), dtype=bool)
        reaches_on[-1] = lengths[final] >= depth and depth <= shared_after
        alone = np.diff(np.append(at, len(rows))) == 1
        node[:, 4] += (ends >= 0) & alone & ~reaches_on
        words = values[starts[node[:, 0]] + depth - 1, 2] if depth else 0
        node[:, 5] += (node[:, 2] - ~reaches_back) * words
        wide = reaches_back | reaches_on
        if found:
            parent = np.empty(len(rows), dtype=np.int64)
            parent[order] = np.cumsum(first) - 1
            parent = parent[len(own):]
            found[-1] |= {"parent": node[parent, 1], "parent_wide": wide[parent], "parent_key": key[parent]}
        found.append({"depth": np.full(len(node), depth), "node": node, "ends": ends, "wide": wide, "key": key})
        below = node.copy()
        below[:, 3] = ~reaches_back
    found[-1] |= {"parent": np.zeros(1, dtype=np.int64), "parent_wide": np.ones(1, dtype=bool), "parent_key": found[-1]["key"]}

    def all_of(name: str) -> np.ndarray:
        return np.concatenate([level[name] for level in found])

    depth, node, ends = all_of("depth"), all_of("node"), all_of("ends")

    def named(levels: np.ndarray, pairs: np.ndarray, wanted: np.ndarray) -> pa.Array:
        full = np.concatenate((levels[:, None].astype(np.uint64), pairs), axis=1)
        return pa.array([k.tobytes() if w else None for k, w in zip(full, wanted, strict=True)], pa.binary())

    parent_wide = all_of("parent_wide")
    return pa.table({
        "depth": depth, "conv_id": node[:, 1], "parent_conv_id": pa.array(all_of("parent"), mask=parent_wide),
        "n_convs": node[:, 2], "n_children": node[:, 3], "n_leaves": node[:, 4], "saved_tokens": node[:, 5],
        "ends_sha256": digests.take(pa.array(ends, mask=ends < 0)), "key": named(depth, all_of("key"), all_of("wide")),
        "parent_key": named(depth - 1, all_of("parent_key"), parent_wide & (depth > 0))})


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node of depth d stands for the conversations, its members, that begin with
    the same d turns; the root, of depth 0, holds all. One row per node:

    * ``conv_id``, the smallest member, which with ``depth`` names the node, and ``parent_conv_id``, its parent's
    * ``n_convs`` members, ``n_children`` and, below or at the node, ``n_leaves`` without children
    * ``saved_tokens``, the words that needn't be processed again below and at the node if every node's last text
      is read once for all its members
    * ``ends_sha256``, the SHA-256 of the ids of the members that end at the node, ascending and comma-joined

    Turns are taken by ``turn``, nulls first and ties in a fixed order. Null roles
    and texts are empty, repeated rows are turns like any other, and turns without
    ``conv_id`` are left out. ``conversations`` may list ids (``conv_id``) that
    count even without turns. Without any conversation there is no node. Other
    columns aren't read. The hashes of one conversation's turns, 24 bytes each,
    have to fit in memory.
    """
    if conversations is not None:
        conversations = conversations.select("conv_id").distinct()
    classes = stored(_classes(_paths(turns, conversations)), "conversation-classes")
    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = classes.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    ordered = stored(
        classes.repartitionByRange(max(partitions, -(-size // STRETCH_TURNS)), "path").sortWithinPartitions("path")
        .withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()), "ordered-conversations")
    # One row per stretch, so this window stays small.
    in_order = Window.orderBy("part")
    borders = ordered.groupBy("part").agg(F.min_by("path", "place").alias("first"), F.max_by("path", "place").alias("last")).select(
        "part", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    nodes = stored(ordered.groupBy("part").cogroup(borders.groupBy("part")).applyInArrow(peel, _NODE), "conversation-nodes")
    wide = stored(nodes.where("key IS NOT NULL").groupBy("depth", "key").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"), F.first("parent_key").alias("parent_key")), "wide-nodes")
    every = nodes.where("key IS NULL").drop("key").unionByName(wide.drop("key"))
    parents = wide.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    below_wide = every.where("parent_key IS NOT NULL").join(parents, "parent_key").withColumn("parent_conv_id", F.col("_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")]
    return every.where("parent_key IS NULL").select(*columns).unionByName(below_wide.select(*columns))
