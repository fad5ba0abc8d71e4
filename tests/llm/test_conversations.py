"""Repaired conversations against a search over all repairs. All turns are made up for the tests."""

import hashlib
import heapq
import random

from pantry.llm.conversations import repair_conversations, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string, edit string"
DUE, FOLLOWS = {0: 2, 1: 2, 2: 3, 3: 2}, {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}


def cheapest(turns):
    """Cost, letters and result of the cheapest repair, first in ASCII among equals, by uniform-cost search."""
    faults, seen = [], set()
    for turn in turns:
        left = turn[1].strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not left else "duplicate" if turn in seen else "truncated" if left[-1] not in ".!?" else None)
        seen.add(turn)
    queue, done = [(0, "", 0, 0, ())], set()
    while queue:
        cost, letters, at, state, out = heapq.heappop(queue)
        if at == len(turns) and state in (0, 3):
            return cost, letters, out, faults
        if (at, state) in done:
            continue
        done.add((at, state))
        role = "user" if DUE[state] == 2 else "assistant"
        heapq.heappush(queue, (cost + 5, letters + "I", at, DUE[state], (*out, (role, ""))))
        if at < len(turns):
            old, text = turns[at]
            heapq.heappush(queue, (cost + 2, letters + "D", at + 1, state, out))
            if faults[at] in (None, "truncated"):
                extra = 5 if faults[at] else 0
                heapq.heappush(queue, (cost + extra + 1, letters + "R", at + 1, DUE[state], (*out, (role, text))))
                if (old[:1], state) in FOLLOWS:
                    heapq.heappush(queue, (cost + extra, letters + "K", at + 1, FOLLOWS[old[:1], state], (*out, turns[at])))


def check(spark, conversations, partitions=3):
    rows = [(c, n, *turn, "own") for c, turns in conversations.items() for n, turn in enumerate(turns)]
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(partitions)).cache()
    summary = {r["conv_id"]: r for r in summarise_repairs(edits).collect()}
    left = {}
    for r in edits.where("edit <> 'Delete'").orderBy("conv_id", "place", "step").collect():
        left.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    for c, turns in conversations.items():
        cost, letters, out, faults = cheapest(turns)
        got = summary[c]
        assert (got["cost"], got["audit"]) == (cost, letters), turns
        assert left.get(c, []) == list(out)
        assert got["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        assert [got[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return summary


def made_up(seed, n):
    rng = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return [(rng.choice(roles), rng.choice(["", "same.", f"one {i}.", f"two {i}", f"three {i}! \n", "\t "])) for i in range(n)]


def test_short_conversations(spark):
    check(spark, {seed: made_up(seed, 1 + seed % 9) for seed in range(300)})


def test_one_conversation_over_many_partitions(spark):
    """A conversation that fills several parts of the sorted table, with others before and after it."""
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        conversations = {1: made_up(1, 5), 2: made_up(2, 4000), 3: made_up(3, 3)}
        check(spark, conversations, partitions=8)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)


def test_nulls_repeated_turns_and_empty_tables(spark):
    rows = [(None, None, None, None, "own"), (7, 4, "user", "Hello.", "own"), (7, None, "system", "Be brief.", "own"), (7, 9, "assistant", "Hi.", "own"),
            (7, 9, "assistant", "Hi.", "own")]
    got = {r["conv_id"]: r for r in summarise_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert (got[None]["audit"], got[None]["blank"], got[None]["gaps"]) == ("D", 1, 0)
    assert (got[7]["audit"], got[7]["duplicate"], got[7]["gaps"], got[7]["cost"]) == ("KKKD", 1, 4, 2)
    assert not summarise_repairs(repair_conversations(spark.createDataFrame([], SCHEMA))).collect()
