"""The prefix trie of chat turns made up for the tests, against one built of dictionaries."""

import hashlib
import random
from collections import defaultdict

from slotframe.llm.conversations import numbered_turns, prefix_trie


def trie_model(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_nodes_equal_the_model(spark):
    rng = random.Random(1)
    said = [("user", "hello there"), ("user", "hello"), ("", "hello"), ("assistant", "good day to you"), ("assistant", ""), ("user", "a\tb\n c")]
    shape = lambda: [rng.choice(said) for _ in range(rng.randint(0, 6))]
    # Ids of several shards, below zero too; a crowd of equal conversations and a long one.
    conversations = {rng.randint(-9000, 30_000): shape() for _ in range(400)}
    conversations |= {50_000 + 37 * i: said[:3] for i in range(300)} | {7: said * 60, 8: said * 60 + said[:1]}
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rows += [(c, None, "", "") for c, turns in conversations.items() if not turns] + [(None, 0, "user", "no id")]
    got = prefix_trie(spark.createDataFrame(rows, "conv_id long, position int, role string, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(trie_model(conversations), key=str)


def test_turns_are_numbered_in_order(spark):
    rows = [(1, 5, None, "b", "x"), (1, None, "user", None, "y"), (1, 5, None, "a", "z"), (2, 9, "user", "c", None)]
    got = numbered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string"))
    assert sorted(map(tuple, got.collect())) == [(1, 0, "user", ""), (1, 1, "", "a"), (1, 2, "", "b"), (2, 0, "user", "c")]


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, position int, role string, text string")).isEmpty()
