import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from reviewlens.llm import prefix_tree
from reviewlens.llm.prefix_tree import conversation_turns, find_close

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _expected(conversations: dict[int, list[str]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for key, turns in sorted(conversations.items()):
        for k in range(len(turns) + 1):
            members[tuple(turns[:k])].append(key)
            if k:
                children[tuple(turns[: k - 1])].add(tuple(turns[:k]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1].split()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    out = []
    for node, of in members.items():
        ends = ",".join(str(k) for k in of if len(conversations[k]) == len(node))
        parent = min(members[node[:-1]]) if node else -1
        out.append((of[0], len(node), parent, len(of), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def _found(spark, conversations: dict[int, list[str]]) -> list[tuple]:
    rows = [(k, i, "user", t) for k, turns in conversations.items() for i, t in enumerate(turns)]
    turns = conversation_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    empty = spark.createDataFrame([(k, []) for k, t in conversations.items() if not t], turns.schema)
    found = prefix_tree.prefix_tree(turns.union(empty)).select(*COLUMNS).collect()
    return sorted(tuple(-1 if v is None else v for v in r) for r in found)


# Turns made up for the test: few distinct ones, so that many conversations begin alike.
@pytest.mark.parametrize("shard", [1, 20, 1 << 17])
def test_nodes_equal_those_of_a_plain_tree_however_it_is_split(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_tree, "SHARD", shard)
    draw = random.Random(shard)
    conversations = {k: [f"turn {draw.choice('abc')} x" for _ in range(draw.randrange(6))] for k in range(120)}
    conversations |= {k: ["turn a x", "turn a x"] for k in range(200, 260)}  # copies, more than a shard holds
    conversations[999] = ["turn b x"] * 300
    assert _found(spark, conversations) == _expected(conversations)


def test_parentheses_close_where_a_stack_closes_them():
    draw = random.Random(5)
    steps, depth = [], 0
    for _ in range(3_000):
        up = depth == 0 or draw.random() < 0.5
        steps.append(1 if up else -1)
        depth += steps[-1]
    steps += [-1] * depth
    want, stack = {}, []
    for at, step in enumerate(steps):
        if step > 0:
            stack.append(at)
        else:
            want[stack.pop()] = at
    opens = np.array(sorted(want))
    assert find_close(np.cumsum(steps), opens).tolist() == [want[k] for k in opens.tolist()]


def test_turns_are_ordered_with_nulls_as_empty(spark):
    # Turns made up for the test.
    rows = [(1, None, None, "first"), (1, 2, "user", None), (1, 1, "user", "two words"), (1, 1, "user", "two words"), (None, 1, "user", "nobody's"), (2, 5, "", "first")]
    found = {r.conv_id: r.turns for r in conversation_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert [t.words for t in found[1]] == [1, 2, 2, 0]
    assert found[1][1] == found[1][2]
    assert found[1][0] == found[2][0]  # a missing role is an empty one
    assert set(found) == {1, 2}


def test_no_conversations_have_no_nodes(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string, path int, shard int, doc string")
    assert prefix_tree.prefix_tree(conversation_turns(none)).collect() == []
