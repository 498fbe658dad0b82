"""The tree of shared beginnings of conversations.

Every turn gets an id of fixed width: a digest of its role and text, then the
text's length, both big-endian. A conversation is the key that its turns' ids
spell, so byte order puts conversations with a common beginning side by side.
Tasks build adaptive radix trees over neighbouring keys. A node of the result
stands wherever such a tree passes the end of a turn; byte depths within an id
give none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terralens.llm.staging import staged

LENGTH_BYTES = 4
TURN_BYTES = 16 + LENGTH_BYTES
# Range of conversation ids listed in one row, and distinct conversations in one tree, as powers of two.
ROW_BITS = 9
PATH_BITS = 14
NO_IDS = hashlib.sha256(b"").hexdigest()
NODE = ("node binary, parent binary, shared boolean, conv_id long, depth long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; two turns are
    equal if role and text are. A null role or text counts as empty. Turns are
    ordered by ``turn``, null first, equal ones by role and then by a digest.
    ``conversations`` may list more ids (``conv_id``), so that conversations
    without turns count too. Rows without a conv_id are left out, repeated rows
    are repeated turns, and other columns are ignored.

    A node's members are the conversations that start with its sequence.
    ``conv_id`` is the smallest member and ``parent_conv_id`` that of the node
    one turn above (null for the empty sequence); ``depth`` counts turns;
    ``n_convs`` members; ``n_children`` nodes one turn below; ``n_leaves``
    childless nodes from this one down. ``saved_tokens`` is what storing this
    subtree once saves: over its nodes, the last text's UTF-8 bytes times the
    members after the first. ``ends_sha256`` is the SHA-256 of the ids of
    members without further turns, ascending and joined by commas. No
    conversations give no rows.

    Equal conversations are merged first, so a conversation or a beginning that
    a large share of all have is no larger for any task. Trees of neighbouring
    stretches overlap only in the nodes above the cut, whose counts add up.
    """
    stretches = staged(_distinct_paths(_paths(turns, conversations))
                       .withColumn("stretch", F.shiftright(F.monotonically_increasing_id(), PATH_BITS)), "paths")
    order = Window.orderBy("stretch")  # one row per stretch
    cuts = stretches.groupBy("stretch").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "stretch", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    cuts = cuts.toDF("stretch", "before", "after")
    nodes = staged(stretches.groupBy("stretch").cogroup(cuts.groupBy("stretch")).applyInArrow(_tree_nodes, NODE), "nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = nodes.filter("shared").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    whole = nodes.filter("NOT shared").unionByName(shared, allowMissingColumns=True).join(above, "parent", "left")
    return whole.select("conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), "n_convs",
                        "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))


def _turn_id(role: Column, text: Column) -> Column:
    """Hexadecimal digits of a turn's id."""
    named = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.md5(named), F.lpad(F.hex(F.octet_length(text)), 2 * LENGTH_BYTES, "0"))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation with its key."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    place = F.struct(F.col("turn").isNotNull().alias("known"), F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
                     role.alias("role"), _turn_id(role, text).alias("id"))
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.select(conv_id, place.alias("place"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conv_id), allowMissingColumns=True)
    ids = F.sort_array(F.collect_list("place"))["id"]
    return rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.unhex(F.array_join(ids, "")).alias("path"))


def _distinct_paths(paths: DataFrame) -> DataFrame:
    """Every key once, in order within and across partitions, with what is known of its conversations."""
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    rows = paths.groupBy("path", F.shiftright("conv_id", ROW_BITS).alias("row")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), ids.alias("ids"))
    return rows.repartitionByRange("path").sortWithinPartitions("path", "row") \
        .mapInArrow(_merge_rows, "path binary, conv_id long, n_convs long, ends_sha256 string")


def _merge_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the rows of each key, hashing its list of ids as it passes."""
    path = None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["path"] == path:
                count += row["n_convs"]
                digest.update(b"," + row["ids"].encode())
            else:
                if path is not None:
                    out.append((path, first, count, digest.hexdigest()))
                path, first, count, digest = row["path"], row["conv_id"], row["n_convs"], hashlib.sha256(row["ids"].encode())
        yield _batch(out)
    if path is not None:
        yield _batch([(path, first, count, digest.hexdigest())])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    path, first, count, digest = zip(*rows) if rows else [()] * 4
    return pa.record_batch([pa.array(path, pa.binary()), pa.array(first, pa.int64()), pa.array(count, pa.int64()),
                            pa.array(digest, pa.string())], names=["path", "conv_id", "n_convs", "ends_sha256"])


class RadixNode:
    """A node of an adaptive radix tree.

    ``prefix`` holds the bytes that all keys below have in common after the
    byte that led here, so chains without a branch are one node. ``value``
    belongs to the key that ends here. Children are found by their next byte,
    in the smallest layout that has room: up to 4 or 16 as a list of bytes
    beside a list of nodes, up to 48 by a table of 256 positions, and beyond
    that by a table of 256 nodes.
    """

    __slots__ = ("prefix", "value", "room", "index", "nodes")

    def __init__(self, prefix: bytes, value=None):
        self.prefix, self.value = prefix, value
        self.room, self.index, self.nodes = 4, bytearray(), []

    def child(self, byte: int) -> RadixNode | None:
        if self.room == 256:
            return self.nodes[byte]
        at = self.index.find(byte) if self.room < 48 else self.index[byte] - 1
        return self.nodes[at] if at >= 0 else None

    def add(self, byte: int, node: RadixNode) -> None:
        """Add a child under a byte that has none, in a larger layout if this one is full."""
        if self.room < 256 and len(self.nodes) == self.room:
            self._grow()
        if self.room == 256:
            self.nodes[byte] = node
            return
        self.nodes.append(node)
        if self.room == 48:
            self.index[byte] = len(self.nodes)
        else:
            self.index.append(byte)

    def _grow(self) -> None:
        children = list(self.children())
        self.room = {4: 16, 16: 48, 48: 256}[self.room]
        if self.room == 48:
            self.index = bytearray(256)
            for at, (byte, _) in enumerate(children, 1):
                self.index[byte] = at
            self.nodes = [node for _, node in children]
        elif self.room == 256:
            self.index, self.nodes = bytearray(), [None] * 256
            for byte, node in children:
                self.nodes[byte] = node

    def children(self) -> Iterator[tuple[int, RadixNode]]:
        """Bytes and nodes of all children."""
        if self.room < 48:
            return zip(self.index, self.nodes)
        if self.room == 48:
            return ((byte, self.nodes[at - 1]) for byte, at in enumerate(self.index) if at)
        return ((byte, node) for byte, node in enumerate(self.nodes) if node)

    def insert(self, key: bytes, value) -> None:
        """Store ``value`` under ``key`` in the tree whose root this is."""
        node, at = self, 0
        while True:
            same = len(node.prefix)
            if not key.startswith(node.prefix, at):
                same = next((i for i, (a, b) in enumerate(zip(node.prefix, key[at:at + same])) if a != b), len(key) - at)
                node._split(same)
            at += same
            if at == len(key):
                node.value = value
                return
            below = node.child(key[at])
            if below is None:
                node.add(key[at], RadixNode(key[at + 1:], value))
                return
            node, at = below, at + 1

    def _split(self, at: int) -> None:
        """Keep the first bytes of the prefix here and move all else one node down."""
        lower = RadixNode(self.prefix[at + 1:], self.value)
        lower.room, lower.index, lower.nodes = self.room, self.index, self.nodes
        byte, self.prefix, self.value = self.prefix[at], self.prefix[:at], None
        self.room, self.index, self.nodes = 4, bytearray(), []
        self.add(byte, lower)


class _Turn:
    """A node of the result while its stretch is summed up."""

    __slots__ = ("key", "above", "depth", "size", "before", "after", "conv_id", "n", "children", "leaves", "saved", "ends")

    def __init__(self, turn_id: bytes, above: _Turn | None, before: bytes | None, after: bytes | None):
        self.above, self.depth = above, above.depth + 1 if above else 0
        self.key = hashlib.md5((above.key if above else b"") + turn_id).digest()
        self.size = int.from_bytes(turn_id[-LENGTH_BYTES:])
        at = (self.depth - 1) * TURN_BYTES
        # Whether the stretches before and after this one have the node too.
        self.before = above.before and before.startswith(turn_id, at) if above else before is not None
        self.after = above.after and after.startswith(turn_id, at) if above else after is not None
        self.conv_id, self.ends = None, None
        self.n = self.children = self.leaves = self.saved = 0


def _turns(tree: RadixNode, before: bytes | None, after: bytes | None) -> Iterator[_Turn]:
    """Nodes at the ends of turns, each after the one above it."""
    top = _Turn(b"", None, before, after)
    yield top
    stack = [(tree, b"", top)]
    while stack:
        node, begun, top = stack.pop()
        path = begun + node.prefix
        whole = len(path) - len(path) % TURN_BYTES
        for at in range(0, whole, TURN_BYTES):
            top = _Turn(path[at:at + TURN_BYTES], top, before, after)
            yield top
        if node.value:
            top.conv_id, top.n, top.ends = node.value
        stack += [(below, path[whole:] + bytes([byte]), top) for byte, below in node.children()]


def _tree_nodes(paths: pa.Table, cuts: pa.Table) -> pa.Table:
    """The nodes of one stretch of keys, with its share of every count."""
    tree = RadixNode(b"")
    for path, *value in zip(*(paths[c].to_pylist() for c in ("path", "conv_id", "n_convs", "ends_sha256"))):
        tree.insert(path, value)
    turns = list(_turns(tree, cuts["before"][0].as_py(), cuts["after"][0].as_py()))
    for turn in reversed(turns):
        turn.leaves += not turn.leaves and not turn.after
        turn.saved += turn.size * (turn.n - (not turn.before))
        if above := turn.above:
            above.conv_id = turn.conv_id if above.conv_id is None else min(above.conv_id, turn.conv_id)
            above.n += turn.n
            above.children += not turn.before
            above.leaves += turn.leaves
            above.saved += turn.saved
    rows = [(t.key, t.above and t.above.key, t.before or t.after, t.conv_id, t.depth, t.above and t.above.conv_id, t.n,
             t.children, t.leaves, t.saved, t.ends) for t in turns]
    kinds = [pa.binary(), pa.binary(), pa.bool_(), *[pa.int64()] * 7, pa.string()]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[f.split()[0] for f in NODE.split(", ")])
