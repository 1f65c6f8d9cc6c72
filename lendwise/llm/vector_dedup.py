"""Near-duplicate embeddings, linked through a neighbor graph refined by NN-descent."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.components import connected_components
from lendwise.llm.tables import ROW, looked_up, numbered, stored

THRESHOLD = 0.98
NEIGHBORS = 10
TABLES = 4
GROUP = 128
GROWTH = 0.001
ROUNDS = 6
BUCKET = 2048
#: Chance that no hyperplane table shows a link of exactly the threshold.
MISSED = 1e-6


def usable_vectors(rows: DataFrame, vector_col: str, label_col: str) -> DataFrame:
    """``(node, space, vector, sides)`` of vectors that can be linked.

    A space is a label and a number of dimensions. ``sides`` tells on which side of random
    hyperplanes the vector lies, 64 bits for each of ``TABLES`` tables. Null labels and vectors that are
    null, all zero or hold a null or non-finite component are left out.
    """
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_size: dict[int, np.ndarray] = {}
        for batch in batches:
            out = []
            for node, label, vector in zip(batch["node"], batch["label"], batch["vector"]):
                values = np.array([np.nan if x is None else x for x in ([] if vector is None else vector)], np.float64)
                size = np.linalg.norm(values)
                if not (np.isfinite(size) and size > 0):
                    continue
                if len(values) not in by_size:
                    by_size[len(values)] = np.random.default_rng(len(values)).standard_normal((len(values), 64 * TABLES))
                sides = np.packbits(values @ by_size[len(values)] > 0).view(">i8").tolist()
                out.append((node, f"{len(values)}:{label}", (values / size).tobytes(), sides))
            yield pd.DataFrame(out, columns=["node", "space", "vector", "sides"])

    usable = rows.filter(F.col(label_col).isNotNull()).select(
        F.col(ROW).alias("node"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vector"))
    return usable.mapInPandas(check, "node long, space string, vector binary, sides array<long>")


def _vectors(column: pa.Array) -> np.ndarray:
    """Unit vectors of one space as a matrix."""
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, np.float64).reshape(len(column), -1)


def distinct_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct vectors of each space with their number of ``copies``, and ``(copy, node)`` for every row.

    Copies link alike, so the search takes each once, however many there are. They are counted
    before the shuffle.
    """
    same = ["space", "vector"]
    distinct = stored(vectors.groupBy(*same).agg(
        F.min("node").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("sides").alias("sides")), "distinct-vectors")
    repeated = distinct.filter("copies > 1").select(*same, F.col("node").alias("first"))
    rows = looked_up(vectors.select("node", *same), repeated, same, ["node"], "left")
    return distinct, rows.select(F.col("node").alias("copy"), F.coalesce("first", "node").alias("node"))


def _closest(groups: DataFrame, vectors: DataFrame, keep: int) -> DataFrame:
    """``(node, other, cosine)``: the ``keep`` closest members of each node within its groups.

    ``groups`` has ``key`` and ``node``; it is dealt into parts of about ``GROUP`` members, so a group
    of any size stays spread out.
    """
    sizes = groups.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("parts")).filter("parts > 1")
    split = groups.join(sizes, "key", "left").select(
        "key", "node", F.pmod(F.xxhash64("node", "key"), F.coalesce("parts", F.lit(1))).alias("part"))
    members = split.join(vectors, "node").groupBy("key", "part").agg(
        F.collect_list("node").alias("nodes"), F.collect_list("vector").alias("vectors")).filter(F.size("nodes") > 1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, other, cosine = [], [], []
            for nodes, column in zip(batch["nodes"], batch["vectors"]):
                nodes, x = np.asarray(nodes.values), _vectors(column.values)
                near = x @ x.T
                np.fill_diagonal(near, -2)
                best = np.argpartition(-near, min(keep, len(nodes) - 1) - 1, axis=1)[:, :min(keep, len(nodes) - 1)]
                node.append(np.repeat(nodes, best.shape[1]))
                other.append(nodes[best].ravel())
                cosine.append(np.take_along_axis(near, best, 1).ravel())
            if node:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (node, other, cosine)], ["node", "other", "cosine"])

    return members.select("nodes", "vectors").mapInArrow(compare, "node long, other long, cosine double")


def _lists(found: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` closest distinct neighbors of each node."""
    best = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    return (found.filter("node <> other").groupBy("node", "other").agg(F.max("cosine").alias("cosine"))
            .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= keep))


def neighbor_graph(vectors: DataFrame, keep: int = NEIGHBORS, threshold: float = THRESHOLD) -> DataFrame:
    """``(node, other, cosine, place)``: each vector's closest neighbors within its space.

    The first lists come from vectors on the same side of a few random hyperplanes. In each round the
    neighbors of a vector, in both directions, are compared with each other. Rounds end when they
    hardly find new links. The graph gives most components cheaply; it needn't hold every link.
    """
    n = vectors.count()
    bits = max(1, min(40, math.ceil(math.log2(max(n, 2) / 32))))
    sides = vectors.select("node", "space", F.posexplode("sides").alias("table", "side"))
    buckets = sides.select("node", F.xxhash64("space", "table", F.shiftrightunsigned("side", 64 - bits)).alias("key"))
    only = vectors.select("node", "vector")
    graph = stored(_lists(_closest(buckets, only, keep), keep), "neighbors")
    linked = graph.filter(F.col("cosine") >= threshold).count()
    for _ in range(ROUNDS):
        around = graph.select(F.col("node").alias("key"), F.col("other").alias("node"))
        around = around.unionByName(graph.select(F.col("other").alias("key"), "node")).distinct()
        graph = stored(_lists(_closest(around, only, keep).unionByName(graph.drop("place")), keep), "neighbors")
        before, linked = linked, graph.filter(F.col("cosine") >= threshold).count()
        if linked <= (1 + GROWTH) * before:
            break
    return graph


def _block_pairs(members: DataFrame, keys: list[str], block: int) -> DataFrame:
    """Each group of ``members`` cut into blocks: one row per pair ``a``, ``b`` of them, with both blocks' members."""
    sizes = members.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = members.join(sizes, keys).withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    pairs = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return pairs.groupBy(*keys, F.least("own", "with").alias("a"), F.greatest("own", "with").alias("b")).agg(
        F.collect_list("node").alias("nodes"), F.collect_list("own").alias("owns"),
        F.collect_list("component").alias("components"), F.collect_list("copies").alias("copies"), F.collect_list("vector").alias("vectors"))


@lru_cache
def hyperplane_tables(size: int, threshold: float) -> tuple[int, int]:
    """``(tables, bits)`` that show a link of a space of ``size`` vectors in some bucket, but for a chance of ``MISSED``.

    Two vectors lie on the same side of a random hyperplane with a chance of one minus their angle
    over pi. Of the choices with buckets of ``BUCKET`` vectors or more, the one with the fewest
    comparisons is taken; without bits the space is one bucket and every pair is compared.
    """
    same = max(0.5, 1 - math.acos(max(-1.0, min(threshold, 1 - 1e-12))) / math.pi)
    choices = [(1, 0)] + [(math.ceil(math.log(MISSED) / math.log1p(-same**bits)), bits) for bits in range(1, int(math.log2(max(1, size / BUCKET))) + 1)]
    return min(choices, key=lambda choice: choice[0] / 2 ** choice[1])


def _merged(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group``, which names the first member of each member's group, after joining ``a`` with ``b`` pairwise."""
    while (apart := group[a] != group[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(group, np.maximum(group[a], group[b]), np.minimum(group[a], group[b]))
        while (group[group] != group).any():
            group = group[group]
    return group


def _bridges(vectors: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """``(src, dst)``: components to be joined because vectors of them are linked.

    A full neighbor list can hide links to other groups, however close. Here all vectors of a
    hyperplane bucket are compared, except those already in one component, and each bucket returns
    at most one row per component.
    """
    @F.pandas_udf("array<long>")
    def buckets(vector: pd.Series, size: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vector), vector.index, dtype=object)
        for (n, width), part in vector.groupby([size, vector.str.len()]):
            tables, bits = hyperplane_tables(n, threshold)
            planes = np.random.default_rng(width).standard_normal((width // 8, tables * bits))
            x = np.frombuffer(b"".join(part), np.float64).reshape(len(part), -1)
            sides = (x @ planes > 0).reshape(len(part), tables, bits) @ (1 << np.arange(bits))
            out[part.index] = pd.Series(list(sides.astype(np.int64)), part.index)
        return out

    sizes = vectors.groupBy("space").agg(F.count(F.lit(1)).alias("size"))
    placed = vectors.select("node", "space", "vector").join(components, "node", "left").join(sizes, "space").select(
        "node", "space", F.coalesce("component", "node").alias("component"), F.lit(1).alias("copies"), "vector", F.posexplode(buckets("vector", "size")).alias("table", "side"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = [], []
            for owns, components, column, a, b in zip(*(batch[c] for c in ("owns", "components", "vectors", "a", "b"))):
                names, of, n = np.unique(np.asarray(components.values), return_inverse=True, return_counts=True)
                if len(names) == 1:
                    continue
                x, own, largest, group = _vectors(column.values), np.asarray(owns.values), of == n.argmax(), np.arange(len(names))
                left, right = own == a.as_py(), own == b.as_py()
                for rows, others in ((left & ~largest, right), (left & largest, right & ~largest)):
                    rows, others = np.flatnonzero(rows), np.flatnonzero(others)
                    y = x[others].T
                    for start in range(0, len(rows), 4 * GROUP):
                        some = rows[start:start + 4 * GROUP]
                        i, j = np.nonzero(x[some] @ y >= threshold)
                        group = _merged(group, of[some[i]], of[others[j]])
                moved = group != np.arange(len(names))
                src.append(names[moved])
                dst.append(names[group[moved]])
            if src:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (src, dst)], ["src", "dst"])

    return _block_pairs(placed, ["space", "table", "side"], BUCKET).select("owns", "components", "vectors", "a", "b").mapInArrow(
        compare, "src long, dst long")


def _counts_within(members: DataFrame, threshold: float) -> DataFrame:
    """``(node, n)``: how many vectors of its component each node links with, copies of others included.

    Components are cut into blocks; each pair of blocks is compared on its own and returns one count
    per vector, never the pairs.
    """
    groups = _block_pairs(members, ["component"], 4 * GROUP)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, n = [], []
            for nodes, owns, copies, column, a, b in zip(*(batch[c] for c in ("nodes", "owns", "copies", "vectors", "a", "b"))):
                x, own = _vectors(column.values), np.asarray(owns.values)
                linked = x @ x.T >= threshold
                np.fill_diagonal(linked, False)
                if a.as_py() != b.as_py():
                    linked &= own[:, None] != own
                node.append(np.asarray(nodes.values))
                n.append(linked @ np.asarray(copies.values))
            if node:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(node)), pa.array(np.concatenate(n))], ["node", "n"])

    return groups.select("nodes", "owns", "copies", "vectors", "a", "b").mapInArrow(count, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))


def vector_duplicates(rows: DataFrame, vector_col: str = "embedding", label_col: str = "label", id_col: str = "vec_id",
                      threshold: float = THRESHOLD, keep: int = NEIGHBORS) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors with the same label are linked when their cosine is at least ``threshold``. Components
    that the neighbor lists leave apart are joined where any of their vectors are linked; then all
    links within each component are counted. Under a label with very many vectors, the search for
    what joins components overlooks a link with a chance of at most ``MISSED``. ``component_id`` is the smallest id reachable over
    links and ``kept`` marks the vector that has it (null ids last, one of repeated rows). Null, zero
    and non-finite vectors and vectors without a label link with nothing.
    """
    base = numbered(rows.select(F.col(id_col), F.col(label_col), F.col(vector_col)), "vectors")
    vectors, copies = distinct_vectors(stored(usable_vectors(base, vector_col, label_col), "unit-vectors"))
    graph = neighbor_graph(vectors, keep, threshold)
    links = graph.filter(F.col("cosine") >= threshold)
    near = stored(connected_components(links.select(F.col("node").alias("src"), F.col("other").alias("dst"))), "vector-components")
    bridges = near.select(F.col("node").alias("src"), F.col("component").alias("dst")).unionByName(_bridges(vectors, near, threshold))
    components = stored(connected_components(bridges), "vector-components")
    counts = _counts_within(components.join(vectors.select("node", "vector", "copies"), "node"), threshold)
    found = vectors.select("node", "copies").join(components, "node", "left").join(counts, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    placed = looked_up(copies, found, ["node"], ["copy"]).select(F.col("copy").alias(ROW), "component", "n_links")

    def first(row: Column) -> Column:
        return F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), row.alias("row"))

    placed = base.select(id_col, ROW).join(placed, ROW, "left").withColumn("component", F.coalesce("component", ROW))
    heads = placed.groupBy("component").agg(F.min(first(F.col(ROW))).alias("head"))
    return looked_up(placed, heads, ["component"], [ROW]).select(
        F.col(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.col("head.id").alias("component_id"), (F.col("head.row") == F.col(ROW)).alias("kept"))
