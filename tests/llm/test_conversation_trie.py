"""The conversation trie against one built from plain dictionaries."""

import hashlib
import random

import pytest

from kurslake.llm.conversation_trie import Direct, Few, Node, Slots, conversation_turns, prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for prefix, convs in members.items():
        subtree = [p for p in members if p[: len(prefix)] == prefix]
        children = {p for p in members if len(p) == len(prefix) + 1 and p[:-1] == prefix}
        leaves = [p for p in subtree if not any(len(q) == len(p) + 1 and q[:-1] == p for q in subtree)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in subtree if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        rows.append((min(convs), len(prefix), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def trie(spark, rows, **options):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string, size int").repartition(3)
    return sorted((tuple(r[c] for c in COLUMNS) for r in prefix_trie(conversation_turns(table), **options).collect()), key=str)


@pytest.mark.parametrize("block_bytes", [1 << 20, 40, 0])
def test_same_as_dictionaries(spark, block_bytes):
    """Made-up chats over few texts, so that many begin alike; a third of them are equal."""
    random.seed(4)
    texts = ["", "hi", "naïve 😀", "ok\n"]
    conversations = {c: [(random.choice("ua"), random.choice(texts)) for _ in range(random.randint(1, 5))] for c in range(120)}
    conversations |= {c: [("u", "hi"), ("a", "ok\n"), ("u", "hi")] for c in range(5000, 13200, 137)}
    conversations[7] = [("u", "long")] * 300
    rows = [(c, t, role, text, "x", 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    assert trie(spark, rows, block_bytes=block_bytes) == brute_force(conversations)


def test_nulls_repeats_and_missing_ids(spark):
    rows = [
        (1, 5, "u", "b", "x", 1), (1, None, None, None, "x", 1), (1, 5, "u", "b", "x", 1),
        (2, 0, "", "", "x", 1), (None, 0, "u", "lost", "x", 1),
    ]
    assert trie(spark, rows) == brute_force({1: [("", ""), ("u", "b"), ("u", "b")], 2: [("", "")]})


def test_conversations_without_turns_and_empty_table(spark):
    schema = "conv_id long, turns array<struct<id string, size int>>"
    [root] = prefix_trie(spark.createDataFrame([(4, []), (3, [])], schema)).collect()
    assert tuple(root[c] for c in COLUMNS) == (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0


def test_layouts_grow_and_keep_their_order():
    layout, kinds = Few(), []
    nodes = {byte: Node(b"", 0, 0) for byte in range(256)}
    for byte in sorted(nodes, key=lambda b: b * 37 % 256):
        layout = layout.put(byte, nodes[byte])
        kinds.append((type(layout), getattr(layout, "room", None)))
    assert [kinds.count(k) for k in ((Few, 4), (Few, 16), (Slots, None), (Direct, None))] == [4, 12, 32, 208]
    assert layout.ordered() == [nodes[b] for b in range(256)]
    assert all(layout.find(b) is nodes[b] for b in nodes)
