"""The trie of conversation beginnings: which turns many conversations share, and what sharing them would save.

Conversations are sorted by their turns and dealt into shards at splitters, which are conversations drawn from the
table. Sorted that way, the conversations below a node of the trie stand together, so a shard finishes nearly all of
its nodes alone, with one stack. Only the splitters' own beginnings can lie in several shards. Every task knows this
skeleton; for its nodes the shards give partial sums, which are added up and rolled up from the leaves to the root.
"""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import settle

DIGEST_BYTES = 16
# Turns in a shard, and rows drawn for each splitter between shards.
SHARD_TURNS = 4_000_000
DRAWN_PER_SHARD = 20
# Ids of conversations that end at a skeleton node travel in rows of so many.
IDS_PER_ROW = 50_000

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
# Rows of a shard: finished nodes, with the skeleton node above where there is one; sums for skeleton nodes; and
# ids of conversations that end at a skeleton node.
SHARD_ROW = f"{NODE}, above long, skeleton long, size long, shard long, part long, ids string"


def conversation_paths(turns: DataFrame) -> DataFrame:
    """Each conversation as ``conv_id`` and ``steps``: per turn, in order, a ``digest`` of role and text and its ``size``.

    A null turn number comes first; equal numbers are ordered by digest. A null role or text counts as empty. Rows
    without ``conv_id`` are left out; other columns are ignored. ``size`` is the text's length in characters.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, DIGEST_BYTES)
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct("turn", digest.alias("digest"), F.length(text).cast("long").alias("size")).alias("step"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return ordered.select("conv_id", F.transform("steps", lambda s: F.struct(s["digest"].alias("digest"), s["size"].alias("size")))
                          .alias("steps"))


def _least(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


class Skeleton:
    """The trie of the splitters' turns, with the root as node 0. Parents have smaller numbers than their children."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters = splitters
        self.children: dict[tuple[int, bytes], int] = {}
        self.parents = [-1]
        for path, _ in splitters:
            node = 0
            for at in range(0, len(path), DIGEST_BYTES):
                edge = node, path[at:at + DIGEST_BYTES]
                if edge not in self.children:
                    self.children[edge] = len(self.parents)
                    self.parents.append(node)
                node = self.children[edge]


class _Node:
    """An open node: sums over the conversations read so far, and finished children that still lack its ``conv_id``."""

    __slots__ = ("depth", "size", "skeleton", "conv_id", "convs", "children", "leaves", "saved", "ends", "ids", "waiting")

    def __init__(self, depth: int, size: int, skeleton: int | None):
        self.depth, self.size, self.skeleton, self.conv_id = depth, size, skeleton, None
        self.convs = self.children = self.leaves = self.saved = 0
        self.ends, self.ids, self.waiting = None, [], []

    def end_here(self, conv_id: int) -> None:
        self.convs += 1
        self.conv_id = _least(self.conv_id, conv_id)
        if self.skeleton is not None:
            self.ids.append(str(conv_id))
        elif self.ends is None:
            self.ends = hashlib.sha256(str(conv_id).encode())
        else:
            self.ends.update(f",{conv_id}".encode())

    def add(self, child: _Node) -> None:
        self.convs += child.convs
        self.conv_id = _least(self.conv_id, child.conv_id)
        self.children += 1
        self.leaves += child.leaves
        self.saved += child.saved


def _close(node: _Node, parent: _Node | None) -> Iterator[tuple]:
    """Finish a node: pass its sums up, and give out its children, whose parent is now known."""
    if node.skeleton is not None:
        yield (node.conv_id, node.depth, None, node.convs, node.children, node.leaves, node.saved, None,
               None, node.skeleton, node.size, None, None, None)
        return
    node.leaves = node.leaves or 1
    node.saved += (node.convs - 1) * node.size
    yield from ((conv_id, depth, node.conv_id, *rest) for conv_id, depth, _, *rest in node.waiting)
    ends = (node.ends or hashlib.sha256()).hexdigest()
    row = (node.conv_id, node.depth, None, node.convs, node.children, node.leaves, node.saved, ends,
           parent.skeleton, None, None, None, None, None)
    parent.add(node)
    if parent.skeleton is None:
        parent.waiting.append(row)
    else:
        yield row


def _ids(node: _Node, shard: int, part: int) -> tuple:
    ids, node.ids = ",".join(node.ids), []
    return (None,) * 9 + (node.skeleton, None, shard, part, ids)


def shard_nodes(conversations: Iterable[tuple[int, bytes, int, list[int]]], skeleton: Skeleton) -> Iterator[tuple]:
    """Rows of ``SHARD_ROW`` for sorted conversations (shard, path, id, sizes)."""
    stack: list[_Node] = []
    shard, before, part = None, b"", 0
    for own_shard, path, conv_id, sizes in conversations:
        if own_shard != shard:
            yield from _unwind(stack, 0, shard, part)
            stack, shard, before, part = [_Node(0, 0, 0)], own_shard, b"", 0
        shared = 0
        while shared < min(len(path), len(before)) and path[shared:shared + DIGEST_BYTES] == before[shared:shared + DIGEST_BYTES]:
            shared += DIGEST_BYTES
        shared //= DIGEST_BYTES
        yield from _unwind(stack, shared + 1, shard, part)
        for depth in range(shared, len(sizes)):
            above = stack[-1].skeleton
            edge = above, path[depth * DIGEST_BYTES:(depth + 1) * DIGEST_BYTES]
            stack.append(_Node(depth + 1, sizes[depth], None if above is None else skeleton.children.get(edge)))
        stack[-1].end_here(conv_id)
        if len(stack[-1].ids) >= IDS_PER_ROW:
            yield _ids(stack[-1], shard, part)
            part += 1
        before = path
    yield from _unwind(stack, 0, shard, part)


def _unwind(stack: list[_Node], depth: int, shard: int | None, part: int) -> Iterator[tuple]:
    """Close all nodes from ``depth`` on, the deepest first."""
    while len(stack) > depth:
        node = stack.pop()
        if node.ids:
            yield _ids(node, shard, part)
        yield from _close(node, stack[-1] if stack else None)


def draw_splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """Conversations that cut the sorted table into about equal shards, from a sample of bounded size."""
    share = DRAWN_PER_SHARD * shards / max(paths.count(), 1)
    drawn = paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(1_000_000_000)) < int(share * 1_000_000_000))
    rows = sorted((bytes(row["path"]), row["conv_id"]) for row in drawn.select("path", "conv_id").toLocalIterator())
    return sorted({rows[len(rows) * i // shards] for i in range(1, shards)}) if rows else []


def _sharded(paths: DataFrame, shared, shards: int) -> DataFrame:
    """Sort conversations into shards and work out each shard's nodes."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitters = shared.value.splitters
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([bisect.bisect_right(splitters, key) for key in keys],
                                                                       pa.int32())], names=[*batch.schema.names, "shard"])

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("shard", "path", "conv_id", "sizes"))))
        held = []
        for row in shard_nodes(rows, shared.value):
            held.append(row)
            if len(held) >= 20_000:
                yield _batch(held)
                held = []
        if held:
            yield _batch(held)

    dealt = paths.mapInArrow(deal, "conv_id long, path binary, sizes array<long>, shard int")
    return (dealt.repartitionById(shards, "shard").sortWithinPartitions("shard", "path", "conv_id")
            .mapInArrow(finish, SHARD_ROW))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in SHARD_ROW.split(", ")]
    types = [pa.string() if column.endswith("string") else pa.int64() for column in SHARD_ROW.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, type) for column, type in zip(zip(*rows), types)], names=names)


def _ends(shards: DataFrame) -> DataFrame:
    """Digest of the ids that end at each skeleton node, read in order as a stream, so that no group is ever held."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, node, running = [], None, None
        for batch in batches:
            for skeleton, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if skeleton != node:
                    if running:
                        found.append((node, running.hexdigest()))
                    node, running = skeleton, hashlib.sha256(ids.encode())
                else:
                    running.update(f",{ids}".encode())
        if running:
            found.append((node, running.hexdigest()))
        if found:
            nodes, digests = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(digests)], names=["skeleton", "ends_sha256"])

    ids = shards.where("ids is not null").select("skeleton", "shard", "part", "ids")
    return (ids.repartition("skeleton").sortWithinPartitions("skeleton", "shard", "part").select("skeleton", "ids")
            .mapInArrow(digest, "skeleton long, ends_sha256 string"))


def _rolled_up(sums: DataFrame, shared) -> DataFrame:
    """Finish the skeleton: add each node's sums to those of its parent, from the largest number down.

    One task does this. It reads one row per skeleton node, as many as the broadcast skeleton has.
    """

    def roll_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents, nodes = shared.value.parents, {}
        for batch in batches:
            for row in batch.to_pylist():
                nodes[row["skeleton"]] = row
        for number in sorted(nodes, reverse=True):
            node, parent = nodes[number], nodes.get(parents[number])
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
            if parent:
                parent["n_children"] += 1
                parent["conv_id"] = _least(parent["conv_id"], node["conv_id"])
                for name in ("n_convs", "n_leaves", "saved_tokens"):
                    parent[name] += node[name]
        for number, node in nodes.items():
            parent = nodes.get(parents[number])
            node["parent_conv_id"] = parent["conv_id"] if parent else None
        if nodes:
            yield pa.RecordBatch.from_pylist([{name: node[name] for name in schema.names} for node in nodes.values()], schema=schema)

    names = [column.split() for column in f"{NODE}, skeleton long".split(", ")]
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in names])
    return sums.coalesce(1).mapInArrow(roll_up, f"{NODE}, skeleton long")


def prefix_trie(paths: DataFrame) -> DataFrame:
    """Every node of the trie of ``paths`` (as ``conversation_paths`` gives them), the root of depth 0 included.

    A node is a distinct beginning of conversations, its members the conversations that start with it. Columns:
    ``conv_id``, the smallest member; ``depth`` in turns; ``parent_conv_id``, the parent's ``conv_id`` (root: null);
    ``n_convs`` members; ``n_children``; ``n_leaves``, childless nodes at or below it; ``saved_tokens``, the characters
    at or below it that needn't be stored or read again when each node's last turn is kept once; ``ends_sha256``, the
    digest of the ids of conversations that end right there, ascending and joined by commas.

    A conversation without turns belongs to the root only. Without conversations there are no nodes. ``conv_id`` must
    be unique and not null. One conversation's digests and sizes, 24 bytes a turn, have to fit into a row.
    """
    spark = paths.sparkSession
    paths = settle(paths.select(
        "conv_id", F.coalesce(F.unhex(F.array_join(F.transform("steps", lambda s: F.hex(s["digest"])), "")), F.lit(b"")).alias("path"),
        F.coalesce(F.transform("steps", lambda s: s["size"]), F.array().cast("array<long>")).alias("sizes")), "conversation-paths")
    turns = paths.agg(F.sum(F.size("sizes"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-turns // SHARD_TURNS))
    shared = spark.sparkContext.broadcast(Skeleton(draw_splitters(paths, shards)))
    rows = settle(_sharded(paths, shared, shards), "conversation-shards")
    sums = rows.where("skeleton is not null and ids is null").groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.max("size").alias("size"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    sums = sums.join(_ends(rows), "skeleton", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)))
    skeleton = settle(_rolled_up(sums, shared), "conversation-skeleton")
    names = [column.split()[0] for column in NODE.split(", ")]
    above = skeleton.select(F.col("skeleton").alias("above"), F.col("conv_id").alias("above_conv_id"))
    local = rows.where("skeleton is null").join(above, "above", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above_conv_id"))
    return local.select(*names).union(skeleton.select(*names))


def conversation_trie_job(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations of ``folder`` as they stand."""
    return prefix_trie(conversation_paths(spark.read.parquet(f"{folder.rstrip('/')}/conversations.parquet")))
