"""Repairing the structure of conversations at the least cost, by an auction for shortest paths."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.tables import stored
from lendwise.llm.turns import in_order, joined_sha256

WORD = r"[^\x20\x09-\x0D]"
CUT_OFF = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z"
LEGAL_PAIRS = ("su", "ua", "au")
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5

#: The role that may follow by what came before: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
FILLED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Turns between places of a long conversation whose distances to the end are settled first.
STRETCH = 16


@lru_cache(maxsize=1 << 14)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that make a conversation legal; of ties, the first in ASCII.

    Each character is a turn: ``x`` must be deleted, ``s``, ``u`` and ``a`` are its role's initial, ``o``
    is another role, and a capital marks a truncated text. A node of the lattice is a number of turns
    read and the last role written; the edits are its arcs. Every node has a price that no arc
    undercuts: at most the arc's cost plus the price behind it. A path grows from its start along the
    first arc that meets its price. Where none does, the price rises to the best arc's and the path
    shrinks by one node. At the end the prices on the path are exact distances, and any arc of
    another cheapest path that comes first in ASCII would have met its price, so the path is the
    answer.

    Prices are set from the end backward, each to the least that its turn adds to the cheapest price
    behind it, and the nodes at every ``STRETCH`` turns are settled at once. So paths stay short and
    time grows with the length.
    """
    n = len(turns)
    price = [0] * (4 * n + 5)
    end = 4 * n + 4

    def arcs(node: int) -> Iterator[tuple[int, str, int]]:
        """``(cost, initial, next node)`` of each edit, in ASCII order."""
        i, last = divmod(node, 4)
        if i == n:
            if last in (START, ASSISTANT):
                yield 0, "", end
            yield INSERT, "I", 4 * i + FILLED[last]
            return
        turn, follow = turns[i].lower(), node + 4 - last
        cut = TRUNCATED if turns[i].isupper() else 0
        yield DELETE, "D", node + 4
        yield INSERT, "I", 4 * i + FILLED[last]
        if turn != "x":
            if (last, turn) in NEXT:
                yield cut, "K", follow + NEXT[last, turn]
            yield cut + REROLE, "R", follow + FILLED[last]

    def path_from(start: int, ends: set[int]) -> str:
        path, edits = [start], []
        while path[-1] not in ends:
            node = path[-1]
            cost, edit, follow = min(arcs(node), key=lambda arc: arc[0] + price[arc[2]])
            if price[node] < cost + price[follow]:
                price[node] = cost + price[follow]
                if edits:
                    path.pop()
                    edits.pop()
            else:
                path.append(follow)
                edits.append(edit)
        return "".join(edits)

    settled = {end}
    for i in range(n - 1, -1, -1):
        least = DELETE if turns[i] == "x" or turns[i].isupper() else 0
        price[4 * i:4 * i + 4] = [least + min(price[4 * i + 4:4 * i + 8])] * 4
        if (n - i) % STRETCH == 0:
            for node in range(4 * i, 4 * i + 4):
                path_from(node, settled)
                settled.add(node)
    edits = path_from(0, {end})
    return price[0], edits


def surviving_turns(turns: str, edits: str) -> list[tuple[int | None, str, str | None]]:
    """``(place, edit, role)`` of each turn left: its place among ``turns`` from 1 (null: inserted) and its new role (null: its own)."""
    out, place, last = [], 0, START
    for edit in edits:
        place += edit != "I"
        if edit != "D":
            last = NEXT[last, turns[place - 1].lower()] if edit == "K" else FILLED[last]
            out.append((None if edit == "I" else place, edit, None if edit == "K" else ROLES[last]))
    return out


def marked_turns(turns: DataFrame) -> DataFrame:
    """Turns of ``(conv_id, turn, role, text)`` with ``place`` in their conversation, ``fault``, whether the
    step from the turn before is ``illegal``, whether the turn's number is ``new`` and their ``code``.

    The fault is the first that holds: ``blank`` (no character but white space, or null), ``duplicate`` (role and text
    occur earlier), ``truncated`` (the last such character is not ``.``, ``!`` or ``?``).
    """
    order = in_order("role", "text")
    seen = order.partitionBy("conv_id", "role", "text").orderBy("place")
    initial = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    fault = (
        F.when(~F.coalesce(F.col("text").rlike(WORD), F.lit(False)), "blank")
        .when(F.row_number().over(seen) > 1, "duplicate")
        .when(F.col("text").rlike(CUT_OFF), "truncated")
    )
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (
        turns.filter("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
        .withColumns({
            "place": F.row_number().over(order),
            "illegal": ~F.concat(F.lag(initial).over(order), initial).isin(*LEGAL_PAIRS),
            "new": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)),
        })
        .withColumn("fault", fault)
        .withColumn("code", F.when(F.col("fault").isin("blank", "duplicate"), "x")
                    .when(F.col("fault") == "truncated", F.upper(role)).otherwise(role))
    )


def repair_plans(marked: DataFrame) -> DataFrame:
    """One row per conversation: counts of its faults, ``gaps`` in its turn numbers, ``cost``, ``audit`` and the
    ``turns`` left. Only one letter a turn is gathered."""
    @F.pandas_udf("cost long, audit string, turns array<struct<place int, edit string, role string>>")
    def plan(codes: pd.Series) -> pd.DataFrame:
        found = [cheapest_edits(c) for c in codes]
        return pd.DataFrame({"cost": [f[0] for f in found], "audit": [f[1] for f in found],
                             "turns": [surviving_turns(c, f[1]) for c, f in zip(codes, found)]})

    codes = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "code"))), lambda x: x["code"]), "")
    faults = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    return marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new"), F.lit(0)).alias("gaps"),
        *faults, F.count_if("illegal").alias("illegal"), codes.alias("codes"),
    ).withColumn("plan", plan("codes")).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "plan.*")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns of ``(conv_id, turn, role, text)`` and the report on every conversation.

    A legal conversation is empty, or an optional system turn followed by pairs of a user and an
    assistant turn. Deleting a turn costs 2 and is due for blank and repeated ones, a new role
    costs 1, an empty inserted turn 5, and each truncated turn left 5. The first result has ``conv_id``, ``position``
    from 1, ``role``, ``text`` and ``edit`` (K kept, R with a new role, I inserted); the second has ``conv_id``,
    ``gaps``, ``blank``, ``duplicate``, ``truncated``, ``illegal``, ``cost`` and ``audit``, the initials of all edits.

    Turns with a null number come first; turns with one number follow role and text. A null text is
    blank, a null role is none of the legal ones, and rows with a null ``conv_id`` are left out.
    Other columns aren't read; an empty table gives two empty results.
    """
    marked = stored(marked_turns(turns), "marked-turns")
    plans = stored(repair_plans(marked), "repair-plans")
    left = plans.select("conv_id", F.posexplode("turns").alias("position", "t")).select(
        "conv_id", (F.col("position") + 1).alias("position"), "t.place", "t.edit", F.col("t.role").alias("new_role"))
    texts = marked.select(F.col("conv_id").alias("conv"), F.col("place").alias("at"), "role", "text")
    repaired = left.join(texts, (F.col("conv_id") == F.col("conv")) & (F.col("place") == F.col("at")), "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")
    return repaired, plans.drop("turns")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report on every ``conv_id`` of ``conversations``, with the SHA-256 of its repaired ``role:text`` lines.

    Conversations without turns have no faults, no edits and the digest of an empty text.
    """
    repaired, report = repair_conversations(turns)
    lines = repaired.select("conv_id", "position", F.concat_ws(":", F.coalesce("role", F.lit("")), "text").alias("line"))
    digests = joined_sha256(lines, ["conv_id"], "position", "line", "\n")
    known = report.join(digests, "conv_id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return conversations.select("conv_id").distinct().join(known, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
