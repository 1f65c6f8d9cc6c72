"""The prefix trie of conversations, found by digests of blocks of turns and refined where they diverge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.tables import looked_up, stored
from lendwise.llm.turns import in_order, joined_sha256

BLOCK = 4
#: Conversation ids in one piece of a node's list.
PIECE = 1000
TURN = ["conv_id", "place"]


def placed_turns(turns: DataFrame, block: int) -> DataFrame:
    """``conv_id``, ``place`` from 1, ``block`` and characters of every turn, with two-part digests of the
    conversation up to this turn (``p1``, ``p2``), up to its block's start (``s1``, ``s2``) and end (``e1``, ``e2``).

    A digest combines one hash per turn and place, so those of a prefix, a block and their joint run
    follow from each other. Only hashes and lengths are sorted, never texts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    conversation = Window.partitionBy("conv_id")
    so_far = Window.unboundedPreceding, Window.currentRow
    rows = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.char_length(text).cast("long").alias("chars"),
        *[F.xxhash64(F.lit(lane), role, text).alias(f"h{lane}") for lane in (1, 2)],
    ).withColumn("place", F.row_number().over(in_order("h1", "h2")))
    ordered, whole = conversation.orderBy("place"), Window.partitionBy("conv_id", "block")
    rows = rows.withColumns({
        "block": F.floor((F.col("place") - 1) / block), "upto": F.sum("chars").over(ordered.rowsBetween(*so_far)),
        "h1": F.xxhash64("h1", "place"), "h2": F.xxhash64("h2", "place"),
    })
    for lane in "12":
        own, prefix = F.bit_xor(f"h{lane}"), F.col(f"p{lane}")
        rows = rows.withColumn(f"p{lane}", own.over(ordered.rowsBetween(*so_far)))
        rows = rows.withColumn(f"s{lane}", prefix.bitwiseXOR(own.over(whole.orderBy("place").rowsBetween(*so_far))))
        rows = rows.withColumn(f"e{lane}", F.col(f"s{lane}").bitwiseXOR(own.over(whole)))
    return rows.drop("turn", "h1", "h2")


def node_members(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """``conv_id``, ``place``, ``chars``, ``upto``, and the node of every turn: its smallest member ``owner`` and its ``n_convs``.

    Conversations are grouped by the digest of each block and what leads to it. Where a start has one
    continuation only, all its conversations share every turn of the block. Turns are compared one by
    one only in blocks where they diverge.
    """
    placed = stored(placed_turns(turns, block), "placed-turns")
    blocks = placed.filter(F.col("place") == F.col("block") * block + 1)
    starts = (
        blocks.groupBy("block", "s1", "s2", "e1", "e2").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("owner"))
        .groupBy("block", "s1", "s2").agg(F.count(F.lit(1)).alias("ways"), F.sum("n").alias("n"), F.min("owner").alias("owner"))
        .filter("n > 1")
    )
    known = stored(looked_up(placed, starts, ["block", "s1", "s2"], TURN, "left"), "block-nodes")
    diverging = known.filter("ways > 1").drop("n", "owner")
    nodes = diverging.groupBy("place", "p1", "p2").agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("owner")).filter("n > 1")
    columns = ["conv_id", "place", "chars", "upto", F.coalesce("owner", "conv_id").alias("owner"),
               F.coalesce("n", F.lit(1)).alias("n_convs")]
    return known.filter("ways is null or ways = 1").select(*columns).unionByName(
        looked_up(diverging, nodes, ["place", "p1", "p2"], TURN, "left").select(*columns))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie over all conversations, and the node where each conversation ends.

    A node is a distinct sequence of first turns (role and text), from the empty one. The first result has ``conv_id``
    (the node's smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` below or at it and
    ``saved_tokens``: characters of its subtree's turns that members after the first repeat. The second has ``conv_id``,
    ``end_conv_id`` and ``depth``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` lists ids that may have no turns. Turns
    with a null number come first, those with one number in a fixed order of their content. A null role or text
    counts as empty, rows with a null ``conv_id`` are left out, other columns aren't read, and an empty table has
    no nodes.

    A conversation owns the end of its path, from the first turn where it is the smallest member. So
    sums over a subtree are sums over its members, and nodes are never gathered per parent.
    """
    members = stored(node_members(turns, block), "node-members")
    ids = (turns if conversations is None else conversations).select("conv_id").filter("conv_id is not null").distinct()
    least, total = ids.agg(F.min("conv_id"), F.count(F.lit(1))).first()
    own = F.col("owner") == F.col("conv_id")
    paths = members.groupBy("conv_id").agg(
        F.max("place").alias("last"), F.min(F.when(own, F.col("place"))).alias("first"),
        F.max(F.when(~own, F.struct("place", "owner")))["owner"].alias("up"), F.max(F.when(~own, F.col("upto"))).alias("shared"),
        F.max(F.struct("place", "owner"))["owner"].alias("end_conv_id"))
    paths = stored(
        ids.join(paths, "conv_id", "left").withColumns({
            "last": F.coalesce("last", F.lit(0)), "up": F.coalesce("up", F.lit(least)),
            "shared": F.coalesce("shared", F.lit(0)), "end_conv_id": F.coalesce("end_conv_id", F.lit(least)),
        }), "conversation-paths")
    branches = paths.filter("first is not null").groupBy(F.col("up").alias("at"), (F.col("first") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("branches"))
    at_end = branches.select(F.col("at").alias("conv_id"), F.col("depth").alias("last"), "branches")
    ends = paths.join(at_end, ["conv_id", "last"], "left").withColumn("leaf", F.expr("first is not null and branches is null").cast("long"))

    full = stored(members.join(ends.select("conv_id", "first", "last", "up", "shared", "leaf"), "conv_id"), "trie-members")
    below = full.filter("n_convs > 1").groupBy(F.col("owner").alias("at"), F.col("place").alias("depth")).agg(
        F.sum("leaf").alias("leaves"),
        F.sum(F.when(own, 0).otherwise(F.col("shared") - F.col("upto") + F.col("chars"))).alias("saved"))
    nodes = (
        full.filter(own)
        .select(F.col("conv_id").alias("at"), F.col("place").alias("depth"),
                F.when(F.col("place") == F.col("first"), F.col("up")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
                "n_convs", (F.col("place") < F.col("last")).cast("long").alias("onward"))
        .join(below, ["at", "depth"], "left").join(branches, ["at", "depth"], "left")
        .select(F.col("at").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
                (F.col("onward") + F.coalesce("branches", F.lit(0))).alias("n_children"),
                F.coalesce("leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved", F.lit(0)).alias("saved_tokens"))
    )
    root = ends.agg(
        F.lit(least).alias("conv_id"), F.lit(0).alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(total).alias("n_convs"), F.count_if(F.expr("first = 1")).alias("n_children"),
        F.greatest(F.sum("leaf"), F.lit(1)).alias("n_leaves"), F.sum("shared").alias("saved_tokens")).filter("n_convs > 0")
    return root.unionByName(nodes).select(*_long("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")), \
        paths.select(*_long("conv_id", "end_conv_id"), F.col("last").cast("long").alias("depth"))


def _long(*names: str) -> list[Column]:
    return [F.col(name).cast("long").alias(name) for name in names]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of :func:`conversation_trie` with the SHA-256 of the ids that end there, in order and joined by commas."""
    nodes, ends = conversation_trie(turns, conversations)
    pieces = (
        ends.groupBy("end_conv_id", "depth", F.floor(F.col("conv_id") / PIECE).alias("piece"))
        .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )
    digests = joined_sha256(pieces, ["end_conv_id", "depth"], "piece", "ids", ",").withColumnRenamed("end_conv_id", "conv_id")
    return nodes.join(digests, ["conv_id", "depth"], "left").select(
        *nodes.columns, F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
