"""The tree of conversation prefixes against one built in memory. All turns are made
up for the test."""

import hashlib
import random
from collections import defaultdict

from jobflow.llm.prefix_tree import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, keys string, parent string"


def tree(turns: dict) -> list:
    """All nodes of the conversations {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(turns):
        path = tuple(turns[conv_id])
        ends[path].append(conv_id)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = leaves[path] or 1
        saved[path] += (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        if path:
            children[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    digest = lambda p: hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()
    return sorted((m[0], len(p), members[p[:-1]][0] if p else -1, len(m), children[p], leaves[p], saved[p], digest(p)) for p, m in members.items())


def found(df) -> list:
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in df.collect())


def test_tree_of_shared_prefixes(spark):
    rng = random.Random(8)
    turns, rows = {}, []
    for conv_id in range(0, 240, 2):
        start = turns.get(rng.choice([*turns, 0]), [])[: rng.randint(0, 6)]
        turns[conv_id] = start + [(rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "", "çà", "why?"])) for _ in range(rng.randint(0, 4))]
    turns[501] = [("user", str(i)) for i in range(300)]
    turns[502] = turns[501][:20] + [("user", "back")]
    turns.update({600 + i: [("user", "hello")] for i in range(50)})
    for conv_id, own in turns.items():
        # The first turn has no number, and numbers leave gaps.
        rows += [(conv_id, None if i == 0 else 3 * i - 5, r, t or rng.choice([None, ""]), "clash", "clash") for i, (r, t) in enumerate(own)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "of no conversation", None, None))
    df = conversation_tree(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame([(c,) for c in turns], "conv_id long"))
    assert df.columns[:3] == ["conv_id", "depth", "parent_conv_id"]
    assert found(df) == tree(turns)


def test_repeated_rows_and_equal_numbers(spark):
    rows = [(1, 0, "user", "again", None, None)] * 2 + [(2, 0, None, None, None, None)]
    assert found(conversation_tree(spark.createDataFrame(rows, SCHEMA))) == tree({1: [("user", "again")] * 2, 2: [("", "")]})


def test_no_conversations(spark):
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).collect() == []
