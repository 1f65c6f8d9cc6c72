"""Conversation repair and the prefix trie against brute force on small rows. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from lendwise.llm.prefix_trie import prefix_trie
from lendwise.llm.turn_repair import FILLED, NEXT, cheapest_edits, repair_conversations, repair_report

TURNS = "conv_id long, turn long, role string, text string"


def least_edits(turns):
    """Cost and first audit in ASCII order, by comparing whole audits from the end of the lattice."""
    best = {}
    for i in range(len(turns), -1, -1):
        here = {}
        for last in range(4):
            options = [(10**9, "")]
            if i == len(turns):
                options += [(0, "")] * (last in (0, 3))
            else:
                turn, cut = turns[i].lower(), 5 * turns[i].isupper()
                steps = [("D", 2, last)]
                if turn != "x":
                    steps.append(("R", cut + 1, FILLED[last]))
                    if (last, turn) in NEXT:
                        steps.append(("K", cut, NEXT[last, turn]))
                options += [(c + best[i + 1, q][0], e + best[i + 1, q][1]) for e, c, q in steps]
            here[last] = min(options)
        for _ in range(3):
            for last in range(4):
                cost, audit = here[FILLED[last]]
                here[last] = min(here[last], (cost + 5, "I" + audit))
        best.update({(i, last): here[last] for last in range(4)})
    return best[0, 0]


def test_the_auction_finds_the_least_edits():
    draw = random.Random(5)
    for k in range(4_000):
        turns = "".join(draw.choice("suaoxSUAOuaua") for _ in range(draw.randint(0, 40 if k % 20 else 120)))
        assert cheapest_edits(turns) == least_edits(turns)
    assert cheapest_edits("s" * 5_000)[0] == 5_000


def test_repair_of_odd_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello!"), (1, 3, "assistant", "Hello!"),
        (2, None, "user", None), (2, 0, None, "Who?"), (2, 1, "assistant", "Me."), (3, 5, "user", "cut off"), (3, 6, "assistant", "Yes. \n"),
        (None, 1, "assistant", "A."), (None, 2, "assistant", "B."),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS + ", place string, edit long")
    repaired, _ = repair_conversations(turns)
    left = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: (str(r.conv_id), r.position)):
        left[r.conv_id].append((r.role, r.text, r.edit))
    assert left[1] == [("system", "Be kind.", "K"), ("user", "Hi.", "K"), ("assistant", "Hello!", "K")]
    assert left[2] == [("user", "Who?", "R"), ("assistant", "Me.", "K")]
    assert set(left) == {1, 2}
    report = {r.conv_id: r for r in repair_report(turns, spark.createDataFrame([(1,), (2,), (3,), (9,)], "conv_id long")).collect()}
    assert (report[1].gaps, report[1].duplicate, report[1].illegal, report[1].cost, report[1].audit) == (1, 1, 1, 2, "KKKD")
    assert (report[2].gaps, report[2].blank, report[2].cost, report[2].audit) == (0, 1, 3, "DRK")
    assert (report[3].truncated, report[3].cost, report[3].audit) == (1, 4, "DD")
    text = "system:Be kind.\nuser:Hi.\nassistant:Hello!"
    assert report[1].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert report[9][1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert repair_report(turns.limit(0), turns.select("conv_id").limit(0)).count() == 0


def trie_by_hand(paths):
    """Every node of the trie over ``{conv_id: [(role, text)]}``, from its definition."""
    members = defaultdict(list)
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[tuple(paths[conv][:depth])].append(conv)
    out = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in convs if len(paths[c]) == len(node))
        out[convs[0], len(node)] = (
            members[node[:-1]][0] if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest())
    return out


@pytest.mark.parametrize("seed", range(4))
def test_trie_against_its_definition(spark, seed):
    draw = random.Random(seed)
    paths = {}
    for conv in draw.sample(range(400), 60):
        start = list(draw.choice(list(paths.values()))) if paths and draw.random() < 0.8 else []
        paths[conv] = start[:draw.randint(0, 14)] + [(draw.choice("ua"), "é" * draw.randint(0, 3)) for _ in range(draw.randint(0, 6))]
    rows = [(conv, n, *turn) for conv, path in paths.items() for n, turn in enumerate(path)]
    found = prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in paths], "conv_id long")).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == trie_by_hand(paths) and len(found) == len(trie_by_hand(paths))


def test_trie_of_odd_turns(spark):
    rows = [(1, None, None, "a"), (1, 0, "user", None), (2, 0, "", "a"), (2, 0, "user", ""), (3, 7, "user", "b")]
    turns = spark.createDataFrame([(*r, 5) for r in rows], TURNS + ", depth long")
    found = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie(turns).collect()}
    assert found == {(1, 0): 3, (1, 1): 2, (1, 2): 2, (3, 1): 1}
    assert prefix_trie(turns.limit(0)).count() == 0
