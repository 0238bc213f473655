"""The prefix trie of conversations against one built from whole sequences in memory."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from prepflow.llm.conversation_trie import SlotTable, conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def whole_trie(turns, members=()):
    """Nodes by their full sequence of turns; turn numbers must tell the turns of a conversation apart."""
    sequences = {c: [] for c in members}
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        sequences.setdefault(conv, []).append((role or "", text or ""))
    through, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(sequences):
        path = tuple(sequences[conv])
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            through[path[:depth]].append(conv)
    children = Counter(path[:-1] for path in through if path)
    leaves, saved = Counter(), Counter()
    for path, convs in through.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].split()) if path else 0
    return sorted(
        (c[0], len(p), through[p[:-1]][0] if p else None, len(c), children[p], leaves[p], saved[p],
         hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest())
        for p, c in through.items()
    )


@pytest.mark.parametrize("shard_turns", [1024, 6])
def test_trie_equals_whole_sequences(spark, shard_turns):
    # Made-up chat turns from few words, so that many openings are shared.
    draw = random.Random(3)
    turns = [(c, t, draw.choice(["user", None]), draw.choice(["hi there", "", None, "why"])) for c in range(60) for t in range(draw.randrange(7))]
    turns += [(c, t, "user", f"turn {t}") for c in (100, 101, 102) for t in range(40)]
    turns += [(c, None, "user", "first") for c in (100, 7)]
    members = [(c,) for c in (0, 200, 201)]
    found = conversation_trie(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame(members, "conv_id bigint"), shard_turns)
    assert sorted(map(tuple, found.select(COLUMNS).collect()), key=lambda r: r[:2]) == whole_trie(turns, [m[0] for m in members])


def test_odd_rows(spark):
    # Made-up turns: a repeated row, one without a conversation, and a column the trie also returns.
    turns = spark.createDataFrame([(1, 0, "user", "a b", 9), (1, 0, "user", "a b", 9), (None, 0, "user", "a", 9)], SCHEMA + ", depth int")
    assert sorted(r.depth for r in conversation_trie(turns).collect()) == [0, 1, 2]
    assert conversation_trie(turns.limit(0)).count() == 0


def test_slots_are_minimal_and_verified():
    keys = np.random.default_rng(1).integers(-(2**62), 2**62, (2, 5000))
    table = SlotTable(keys[0], keys[1])
    assert sorted(table.slots) == list(range(5000))
    assert (table.find(keys[0], keys[1]) == table.slots).all()
    assert (table.find(keys[0], keys[1] + 1) == -1).all()
    assert list(SlotTable(keys[0][:0], keys[1][:0]).find(keys[0][:2], keys[1][:2])) == [-1, -1]
