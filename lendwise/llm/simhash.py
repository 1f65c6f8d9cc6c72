"""Near duplicates by SimHash fingerprints, searched with a generalized pigeonhole index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.components import connected_components
from lendwise.llm.tables import ROW, looked_up, numbered, stored
from lendwise.session import cut_lineage

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Upper case A-Z to lower case, byte by byte.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: a bit is set when more than half of the shingle hashes set it.

    Shingles are ``words`` consecutive words, repeats included; a shorter text is one shingle and
    a text without words gives zero.
    """
    tokens = (text or "").encode().translate(LOWER).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(words, len(tokens)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[last:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255):
        bits = np.unpackbits(hashes[at:at + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed 64-bit number."""
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([simhash(t, words) for t in batch], np.uint64).view(np.int64))

    return of(text)


def _bit_counts(prints: DataFrame) -> tuple[np.ndarray, int]:
    """How many fingerprints set bits i and j together, over all of them."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((64, 64))
        for batch in batches:
            rows = np.ascontiguousarray(batch["fp"].to_numpy(np.int64)).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(rows, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        i, j = np.nonzero(total)
        yield pd.DataFrame({"i": i, "j": j, "n": total[i, j].astype(np.int64)})

    both = np.zeros((64, 64))
    for i, j, n in prints.mapInPandas(count, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n")).collect():
        both[i, j] = n
    return both, prints.count()


def _correlated_parts(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Split the 64 bits into parts, each filled with the bits most correlated with those in it."""
    share = np.diag(both) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(both / n - np.outer(share, share)) / np.outer(spread, spread)
    left, out = set(range(64)), []
    for k in range(parts):
        part = [min(left, key=lambda b: (abs(share[b] - 0.5), b))]
        left -= {part[0]}
        while len(part) < (64 * (k + 1)) // parts - (64 * k) // parts:
            part.append(max(left, key=lambda b: (related[b, part].sum(), -b)))
            left -= {part[-1]}
        out.append(sorted(part))
    return out


def _mask(bits: list[int] | tuple[int, ...]) -> int:
    return int(np.array([sum(1 << b for b in bits)], np.uint64).view(np.int64)[0])


def _allocate(costs: list[list[float]], budget: int) -> tuple[float, list[int]]:
    """Distances allowed per part, one less than the shares of ``budget`` that cost least in total."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        best = {
            total: min((best[total - s][0] + cost[s], [*best[total - s][1], s - 1])
                       for s in range(total + 1) if total - s in best)
            for total in range(budget + 1)
        }
    return best[budget]


def pigeonhole_plan(prints: DataFrame, max_bits: int = MAX_BITS) -> list[tuple[list[int], int]]:
    """Parts of the fingerprint and the distance to search within each; -1 leaves a part out.

    Two fingerprints within ``max_bits`` of each other must agree within its distance in some part
    whenever the distances, each plus one, add up to ``max_bits`` + 1. Among splits into two to
    four parts, a dynamic program picks the distances with the fewest probes and candidates. The
    candidates of a part are estimated from how often each of its values occurs in all rows.
    """
    both, n = _bit_counts(prints)
    if n < 2:
        return [(list(range(64)), max_bits)]
    splits = [_correlated_parts(both, n, parts) for parts in (2, 3, 4)]
    flat = [part for split in splits for part in split]
    values = prints.select(F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(_mask(p))) for p in flat])).alias("part", "value"))
    pairs = dict(values.groupBy("part", "value").agg(F.count(F.lit(1)).cast("double").alias("n"))
                 .groupBy("part").agg(F.sum(F.col("n") * F.col("n"))).collect())
    share = np.diag(both) / n
    plans, at = [], 0
    for split in splits:
        costs = []
        for part in split:
            differ = float(np.mean(2 * share[part] * (1 - share[part])))
            odds = differ / max(1 - differ, 0.5)
            near = [comb(len(part), d) for d in range(max_bits + 1)]
            costs.append([0.0] + [n * sum(near[:t + 1]) + pairs[at] * sum(c * odds**d for d, c in enumerate(near[:t + 1]))
                                  for t in range(max_bits + 1)])
            at += 1
        cost, distances = _allocate(costs, max_bits + 1)
        plans.append((cost, list(zip(split, distances))))
    return min(plans, key=lambda plan: plan[0])[1]


def _variants(number: int, own: Column, flips: list[int]) -> Column:
    """Search keys of one part: its own bits with each set of ``flips`` turned over."""
    return F.transform(F.from_json(F.lit(str(flips)), "array<long>"),
                       lambda flip: F.struct(F.lit(number).alias("part"), own.bitwiseXOR(flip).alias("value")))


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(src, dst)`` of distinct fingerprints ``fp`` that differ in at most ``max_bits`` bits."""
    probes, keys = [], []
    for number, (part, distance) in enumerate(pigeonhole_plan(prints, max_bits)):
        if distance < 0:
            continue
        own = F.col("fp").bitwiseAND(F.lit(_mask(part)))
        flips = [_mask(c) for d in range(distance + 1) for c in combinations(part, d)]
        probes.append(_variants(number, own, flips))
        keys.append(F.struct(F.lit(number).alias("part"), own.alias("value")))
    left = prints.select(F.col("fp").alias("src"), F.explode(F.concat(*probes)).alias("key")).select("src", "key.*")
    right = prints.select(F.col("fp").alias("dst"), F.explode(F.array(*keys)).alias("key")).select("dst", "key.*")
    close = (F.col("src") < F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits)
    return left.join(right, (left.part == right.part) & (left.value == right.value) & close).select("src", "dst")


def fingerprint_groups(rows: DataFrame, max_bits: int = MAX_BITS, id_col: str = "doc_id") -> DataFrame:
    """Add ``component_id`` and ``component_row`` to rows of ``(id, __row, fp)``.

    They are the smallest id, and its row number, among all rows whose fingerprints are linked
    directly or over others. Rows with equal fingerprints are one node of the graph, so large groups
    of copies cost no pairs.
    """
    first = F.min(F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.col(ROW).alias("row")))
    nodes = cut_lineage(rows.groupBy("fp").agg(first.alias("first")))
    members = connected_components(near_pairs(nodes.select("fp"), max_bits))
    known = nodes.join(members, nodes.fp == members.node, "left").withColumn("component", F.coalesce("component", "fp"))
    heads = known.groupBy("component").agg(F.min("first").alias("head"))
    named = looked_up(known, heads, ["component"], ["fp"]).select("fp", "head")
    return looked_up(rows, named, ["fp"], [ROW]).select(
        *rows.columns, F.col("head.id").alias("component_id"), F.col("head.row").alias("component_row"))


def simhash_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                       words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its columns, ``fingerprint`` (hexadecimal), ``component_id``, ``kept``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits; of each
    connected group the row with the smallest id is kept (null ids last, one of repeated rows).
    Texts without words, null ones too, share the fingerprint zero and are linked like any others.
    An empty table gives an empty result. Input columns named like a result are replaced by it.
    """
    base = numbered(docs, "simhash")
    prints = stored(base.select(F.col(id_col).alias("__id"), ROW, fingerprint(F.col(text_col), words).alias("fp")), "simhash-prints")
    groups = fingerprint_groups(prints, max_bits, "__id").select(
        ROW, F.struct(F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component_id").alias("id"),
                      (F.col("component_row") == F.col(ROW)).alias("kept")).alias("__group"))
    return base.join(groups, ROW).withColumns({
        "fingerprint": F.col("__group.fingerprint"), "component_id": F.col("__group.id"), "kept": F.col("__group.kept"),
    }).drop("__group", *{ROW}.difference(docs.columns))
