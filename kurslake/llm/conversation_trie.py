"""The prefix trie of conversations: which conversations begin with the same turns.

A turn's id is a hash of fixed width, and a conversation's key is its turns' ids end to
end. The distinct keys are sorted over the cluster. Every task reads its share in blocks
and builds an adaptive radix tree over the bytes of each block's keys: inner nodes change
their layout as they fill, and runs of bytes without a branch are compressed into one
edge. Trie nodes are the places in that tree where a turn ends, also within an edge.

A node that begins or ends at a block's border may go on in the next block. Such nodes
lie on the path of the first or the last key, so there are few of them; they carry an id
and their sums are added up afterwards. All other nodes are complete within their block.

Conversations without turns belong to the root only. Null roles and texts are empty ones.
Turns with the same number are ordered by role, then by id; repeated rows are turns of
their own. Rows without a ``conv_id`` are left out. Extra columns are ignored. An empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurslake.functions.joins import small_side
from kurslake.session import save_once

WIDTH = 16  # bytes of a turn's id
MEMBER_BITS = 12  # conversations whose ids differ in these bits only are gathered into one row
BLOCK_BYTES = 1 << 20  # keys of one tree
NO_MEMBERS = hashlib.sha256(b"").hexdigest()

NODE_SCHEMA = (
    "node binary, parent binary, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order: their ids as hexadecimal text, and their length in characters.

    Texts are hashed where they are read, so they are never shuffled.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    hashed = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role.alias("role"), hashed.alias("id"), F.length(text).alias("size"))
    ordered = F.sort_array(F.collect_list(turn))
    turns = F.transform(ordered, lambda t: F.struct(t["id"].alias("id"), t["size"].alias("size")))
    return conversations.where("conv_id is not null").groupBy("conv_id").agg(turns.alias("turns"))


class Few:
    """Children in the order they came, found by a search over up to ``room`` bytes."""

    def __init__(self, room: int = 4):
        self.room, self.bytes, self.nodes = room, bytearray(), []

    def find(self, byte: int) -> Node | None:
        at = self.bytes.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> Few | Slots:
        """Add or replace a child; returns the layout that holds it now."""
        at = self.bytes.find(byte)
        if at >= 0:
            self.nodes[at] = node
        elif len(self.nodes) < self.room:
            self.bytes.append(byte)
            self.nodes.append(node)
        else:
            larger = Few(16) if self.room == 4 else Slots()
            for known, child in zip(self.bytes, self.nodes):
                larger.put(known, child)
            return larger.put(byte, node)
        return self

    def ordered(self) -> list[Node]:
        return [self.nodes[self.bytes.find(byte)] for byte in sorted(self.bytes)]


class Slots:
    """Up to 48 children behind a table of all bytes."""

    def __init__(self):
        self.slot, self.nodes = bytearray(256), []

    def find(self, byte: int) -> Node | None:
        slot = self.slot[byte]
        return self.nodes[slot - 1] if slot else None

    def put(self, byte: int, node: Node) -> Slots | Direct:
        slot = self.slot[byte]
        if slot:
            self.nodes[slot - 1] = node
        elif len(self.nodes) < 48:
            self.nodes.append(node)
            self.slot[byte] = len(self.nodes)
        else:
            return Direct([self.find(b) for b in range(256)]).put(byte, node)
        return self

    def ordered(self) -> list[Node]:
        return [self.nodes[slot - 1] for slot in self.slot if slot]


class Direct:
    """One place for every byte."""

    def __init__(self, nodes: list[Node | None]):
        self.nodes = nodes

    def find(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> Direct:
        self.nodes[byte] = node
        return self

    def ordered(self) -> list[Node]:
        return [node for node in self.nodes if node is not None]


class Node:
    """An edge (the bytes up to ``end``) and what branches off behind it; ``entry`` is the key that ends there."""

    __slots__ = ("begin", "end", "key", "entry", "children", "n_convs", "low", "leaves", "saved", "n_children", "first", "last")

    def __init__(self, key: bytes, begin: int, end: int, entry: int = -1):
        self.key, self.begin, self.end, self.entry = key, begin, end, entry
        self.children: Few | Slots | Direct = Few()


class RadixTree:
    """An adaptive radix tree over byte strings, none of which is added twice."""

    def __init__(self):
        self.root = Node(b"", 0, 0)

    def add(self, key: bytes, entry: int) -> None:
        node, above = self.root, None
        while True:
            shared = _shared(node.key, key, node.begin, node.end)
            if shared < node.end:  # the key leaves this edge: cut it in two
                upper = Node(key, node.begin, shared)
                node.begin = shared
                upper.children = upper.children.put(node.key[shared], node)
                above.children = above.children.put(key[upper.begin], upper)
                node = upper
            if node.end == len(key):
                node.entry = entry
                return
            below = node.children.find(key[node.end])
            if below is None:
                node.children = node.children.put(key[node.end], Node(key, node.end, len(key), entry))
                return
            node, above = below, node

    def nodes(self) -> list[Node]:
        """All nodes, each before those below it."""
        found, waiting = [], [self.root]
        while waiting:
            node = waiting.pop()
            found.append(node)
            waiting.extend(node.children.ordered())
        return found


def _shared(one: bytes, other: bytes, at: int, end: int) -> int:
    """Up to where, at most ``end``, two strings that agree before ``at`` are equal."""
    end = min(end, len(other))
    if one[at:end] == other[at:end]:
        return end
    low, high = at, end  # equal up to low, different up to high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if one[low:middle] == other[low:middle] else (low, middle)
    return low


def shared_turns(one: bytes, other: bytes) -> int:
    """With how many equal turns two keys begin."""
    return _shared(one, other, 0, len(one)) // WIDTH


class Entry:
    """A distinct conversation: its key, the length of each turn and the conversations that are equal to it."""

    __slots__ = ("key", "sizes", "low", "n_convs", "ends")

    def __init__(self, key: bytes, sizes: list[int], low: int):
        self.key, self.sizes, self.low, self.n_convs, self.ends = key, sizes, low, 0, hashlib.sha256()


def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Entry]:
    """Distinct conversations from sorted rows of gathered members."""
    entry = None
    for batch in batches:
        for row in batch.to_pylist():
            if entry is None or row["key"] != entry.key:
                if entry is not None:
                    yield entry
                entry = Entry(row["key"], row["sizes"], row["low"])
            elif entry.n_convs:
                entry.ends.update(b",")
            entry.n_convs += row["n"]
            entry.ends.update(row["members"].encode())
    if entry is not None:
        yield entry


def block_nodes(block: list[Entry], before: int, behind: int) -> list[tuple]:
    """Trie nodes of one block of sorted entries, as rows of NODE_SCHEMA.

    ``before`` and ``behind`` tell how many turns the first and the last entry share with
    the neighbouring blocks, -1 where there is none.
    """
    tree = RadixTree()
    for number, entry in enumerate(block):
        tree.add(entry.key, number)
    nodes, final = tree.nodes(), len(block) - 1

    def turn_ends(node: Node) -> range:
        """Depths, deepest first, at which a turn ends on the node's edge."""
        top = -1 if node is tree.root else node.begin // WIDTH
        return range(node.end // WIDTH, top, -1)

    def is_new(node: Node, depth: int) -> bool:
        return node.first > 0 or depth > before

    for node in reversed(nodes):
        below = node.children.ordered()
        own = [block[node.entry]] if node.entry >= 0 else []
        node.n_convs = sum(e.n_convs for e in own) + sum(n.n_convs for n in below)
        node.low = min(chain((e.low for e in own), (n.low for n in below)))
        node.first = node.entry if own else below[0].first
        node.last = below[-1].last if below else node.entry
        # What lies below the edge's last turn end; children on an edge without one are passed up.
        node.saved = sum(n.saved for n in below)
        node.leaves = sum(n.leaves for n in below)
        if not below and not (node.entry == final and behind == len(own[0].key) // WIDTH):
            node.leaves = 1
        node.n_children = sum(is_new(n, turn_ends(n)[-1]) if turn_ends(n) else n.n_children for n in below)
        sizes = block[node.first].sizes
        for depth in turn_ends(node):
            if depth:
                node.saved += (node.n_convs - is_new(node, depth)) * sizes[depth - 1]

    def spine(entry: Entry, depth: int) -> list[bytes]:
        """Ids of the nodes on an entry's path down to ``depth``."""
        path, ids = hashlib.md5(), []
        for turn in range(depth + 1):
            ids.append(path.digest())
            path.update(entry.key[turn * WIDTH : (turn + 1) * WIDTH])
        return ids

    left, right = spine(block[0], before), spine(block[-1], behind)

    def open_id(node: Node, depth: int) -> bytes | None:
        """The id of a node that goes on in another block."""
        if node.first == 0 and depth <= before:
            return left[depth]
        return right[depth] if node.last == final and depth <= behind else None

    rows, above = [], {id(tree.root): (None, None)}
    for node in nodes:
        parent, parent_conv = above.pop(id(node))
        saved, n_children, made = node.saved, node.n_children, []
        sizes = block[node.first].sizes
        for depth in reversed(turn_ends(node)):
            deepest = depth == node.end // WIDTH
            ends = block[node.entry].ends.hexdigest() if deepest and node.entry >= 0 else NO_MEMBERS
            children = n_children if deepest else int(is_new(node, depth + 1))
            own = open_id(node, depth)
            rows.append((own, parent, node.low, depth, parent_conv, node.n_convs, children, node.leaves, saved, ends))
            if depth:
                saved -= (node.n_convs - is_new(node, depth)) * sizes[depth - 1]
            parent, parent_conv = own, None if own else node.low
        for child in node.children.ordered():
            above[id(child)] = parent, parent_conv
    return rows


def prefix_trie(sequences: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The trie of ``sequences`` (``conv_id``, ``turns`` as from ``conversation_turns``), one row per node.

    A node stands for the first ``depth`` turns of its ``n_convs`` conversations, the
    smallest of which is ``conv_id``. ``saved_tokens`` is the text, in characters, that
    need not be repeated in its subtree if every turn is kept once; ``ends_sha256`` is a
    digest of the conversations that end at the node.
    """
    spark = sequences.sparkSession
    key = F.unhex(F.array_join("turns.id", ""))
    gathered = sequences.select("conv_id", key.alias("key"), F.col("turns.size").alias("sizes"))
    gathered = gathered.groupBy("key", F.shiftright("conv_id", MEMBER_BITS).alias("part")).agg(
        F.min("conv_id").alias("low"), F.count("*").alias("n"), F.first("sizes").alias("sizes"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("members"),
    )
    # Equal keys meet in one task, in the order of their members.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = save_once(gathered.repartitionByRange(tasks, "key").sortWithinPartitions("key", "part"))

    # Two keys per task tell how its nodes go on in the neighbouring tasks.
    ranges = ordered.groupBy(F.spark_partition_id().alias("task")).agg(F.min("key").alias("first"), F.max("key").alias("last"))
    ranges = sorted((task, bytes(first), bytes(last)) for task, first, last in ranges.collect())
    borders = [shared_turns(one[2], other[1]) for one, other in zip(ranges, ranges[1:])]
    shared = {task: around for (task, _, _), around in zip(ranges, zip([-1, *borders], [*borders, -1]))}

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, behind = shared.get(TaskContext.get().partitionId(), (-1, -1))
        names = [field.split()[0] for field in NODE_SCHEMA.split(", ")]
        types = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string()]

        def rows(block: list[Entry], before: int, behind: int) -> pa.RecordBatch:
            columns = zip(*block_nodes(block, before, behind))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        block: list[Entry] = []
        size = 0
        for entry in entries(batches):
            if size > block_bytes:
                border = shared_turns(block[-1].key, entry.key)
                yield rows(block, before, border)
                block, size, before = [], 0, border
            block.append(entry)
            size += len(entry.key) + WIDTH
        if block:
            yield rows(block, before, behind)

    nodes = save_once(ordered.select("key", "low", "n", "sizes", "members").mapInArrow(built, NODE_SCHEMA))
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    ends = F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_MEMBERS, F.col("ends_sha256"))), F.lit(NO_MEMBERS))
    crossing = nodes.where("node is not null").groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), *sums, ends.alias("ends_sha256"),
    )
    crossing = save_once(crossing)
    parents = crossing.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    joined = nodes.where("node is null").unionByName(crossing).join(small_side(parents), "parent", "left")
    return joined.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
    )
