"""The conversation tree against a direct walk over all beginnings; all turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from terralens.llm import prefixtree


def nodes(conversations):
    """Every node by its sequence of turns."""
    members = defaultdict(list)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    out = []
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path))
        out.append((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
                    sum(len(p) == len(path) + 1 for p in below),
                    sum(not any(q[:len(p)] == p and q != p for q in below) for p in below),
                    sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up(seed, count):
    """Short conversations of few different turns, so that many begin alike; some are equal, one is long."""
    rng = random.Random(seed)
    roles, texts = ["user", "assistant", ""], ["a", "é", "", "long answer " * 3]
    all_turns = {i - 20: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(0, 6))] for i in range(count)}
    all_turns |= {2 ** 62 + i: [("user", "hello")] * 3 for i in range(40)}
    return all_turns | {900: [("user", str(i)) for i in range(300)], 901: [("user", str(i)) for i in range(290)]}


@pytest.mark.parametrize("bits", [14, 2])
def test_tree_matches_a_direct_walk(spark, monkeypatch, bits):
    monkeypatch.setattr(prefixtree, "PATH_BITS", bits)
    monkeypatch.setattr(prefixtree, "ROW_BITS", bits)
    conversations = made_up(1, 120)
    rows = [(i, None if t == 0 else t, role or None, text or None, "x") for i, turns in conversations.items()
            for t, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, DEPTH string")
    ids = spark.createDataFrame([(i,) for i in conversations] + [(None,)], "conv_id long")
    got = prefixtree.prefix_tree(turns.repartition(5), ids)
    assert sorted(map(tuple, got.collect()), key=str) == nodes(conversations)
    without_empty = {i: t for i, t in conversations.items() if t}
    assert sorted(map(tuple, prefixtree.prefix_tree(turns).collect()), key=str) == nodes(without_empty)


def test_no_conversations_and_repeated_rows(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi")] * 2, "conv_id long, turn int, role string, text string")
    assert prefixtree.prefix_tree(turns.limit(0)).count() == 0
    assert sorted(map(tuple, prefixtree.prefix_tree(turns).collect()), key=str) == nodes({1: [("user", "hi")] * 2})


def test_radix_nodes_grow_and_keep_every_key():
    rng = random.Random(3)
    keys = {bytes([rng.choice([0, 9]), rng.randrange(256), rng.randrange(3)])[:rng.randint(0, 3)] for _ in range(3000)}
    tree = prefixtree.RadixNode(b"")
    for key in rng.sample(sorted(keys), len(keys)):
        tree.insert(key, [key])
    found, stack, rooms = set(), [(b"", tree)], set()
    while stack:
        path, node = stack.pop()
        rooms.add(node.room)
        path += node.prefix
        if node.value:
            assert node.value == [path]
            found.add(path)
        stack += [(path + bytes([byte]), below) for byte, below in node.children()]
        assert all(node.child(byte) is below for byte, below in node.children())
    assert found == keys and {4, 256} <= rooms
    small = prefixtree.RadixNode(b"")
    for n, room in enumerate([4] * 4 + [16] * 12 + [48] * 32 + [256] * 208):
        small.insert(bytes([n]), n + 1)
        assert small.room == room and small.child(n).value == n + 1 and small.child((n + 1) % 256) is (None if n < 255 else small.child(0))
