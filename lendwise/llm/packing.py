"""Packing tokenized documents into training sequences with first-fit decreasing."""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE = 2048
END_ID = 1
GROUP_TOKENS = 4_000_000
#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _bytes_of_characters() -> dict[str, int]:
    """The byte behind each character of a JSON vocabulary: printable Latin-1 stands for itself, the
    other bytes follow from U+0100 on in order."""
    printable = {b for b in range(256) if chr(b).isprintable() and b != 0x20}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """Byte-level tokenizer from a file of ranks (one base64 token and its id per line) or a JSON
    vocabulary, whose ids are its ranks and whose special tokens are recognized in texts."""
    special = {}
    if path.endswith(".json"):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        byte_of = _bytes_of_characters()
        ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    else:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of each length: longest first, each into the first bin that has room.

    The free room of all bins lies in a tournament tree whose inner nodes hold the larger of their
    two children, so the first bin with enough room is found from the root in one descent.
    """
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins = np.empty(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[item] = node - leaves
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def fill_gaps(sequences: list[list[tuple[int, int, int]]], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Cut pieces ``(document, start, length)`` of the emptiest sequences to fill the others' gaps.

    At most the last sequence returned has room left.
    """
    order = sorted(sequences, key=lambda s: -sum(p[2] for p in s))
    first, last = 0, len(order) - 1
    while first < last:
        gap = capacity - sum(p[2] for p in order[first])
        while gap and first < last:
            doc, start, length = order[last].pop()
            used = min(gap, length)
            order[first].append((doc, start, used))
            gap -= used
            if used < length:
                order[last].append((doc, start + used, length - used))
            if not order[last]:
                last -= 1
        if not gap:
            first += 1
    return order[:last + 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, text_col: str = "text", id_col: str = "doc_id",
                   sequence: int = SEQUENCE, end_id: int = END_ID, group_tokens: int = GROUP_TOKENS,
                   seed: int = 29) -> DataFrame:
    """Pieces of documents with their place in sequences of ``sequence`` tokens.

    A document is its token ids and ``end_id``. Documents are dealt at random into groups of about
    ``group_tokens`` tokens. Whole sequences are cut off long documents; the rests are packed within
    their group by first-fit decreasing, and remaining gaps are filled by cutting pieces of the
    emptiest sequences. The one sequence of a group that still has room joins the next group, so each
    task leaves one padded sequence. Returns ``doc_id``, ``start`` (tokens of the document before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` within the sequence. Null and empty texts give one ``end_id``; rows with null or
    repeated ids are packed like any others; an empty table gives no pieces; other columns aren't
    read. The tokenizer file must be readable on every executor.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = partial(load_tokenizer(tokenizer_path).encode_to_numpy, allowed_special="all")
        next_id = TaskContext.get().partitionId() << 40
        names: list[int | None] = []
        ids: list[np.ndarray] = []
        sizes: list[int] = []
        starts: list[int] = []

        def place(sequences: list[list[tuple[int, int, int]]]) -> pd.DataFrame:
            nonlocal next_id
            rows = []
            for pieces in sequences:
                offset = 0
                for doc, start, length in pieces:
                    part = ids[doc][start:start + length]
                    rows.append((names[doc], starts[doc] + start, length, part.tobytes(), sizes[doc], next_id, offset))
                    offset += length
                next_id += 1
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            return out.assign(doc_id=pd.array([row[0] for row in rows], dtype="Int64"))

        def close(final: bool) -> pd.DataFrame:
            """Place every full sequence; keep the one with room for the next group."""
            nonlocal names, ids, sizes, starts
            whole = [[(d, at, sequence)] for d, x in enumerate(ids) for at in range(0, len(x) - sequence + 1, sequence)]
            rests = [(d, len(x) - len(x) % sequence, len(x) % sequence) for d, x in enumerate(ids) if len(x) % sequence]
            bins: dict[int, list[tuple[int, int, int]]] = {}
            for rest, number in zip(rests, first_fit_decreasing(np.array([r[2] for r in rests], np.int64), sequence).tolist()):
                bins.setdefault(number, []).append(rest)
            packed = fill_gaps(list(bins.values()), sequence)
            open_pieces = packed.pop() if packed and not final and sum(p[2] for p in packed[-1]) < sequence else []
            out = place(whole + packed)
            left = [(names[d], ids[d][a:a + n], sizes[d], starts[d] + a) for d, a, n in open_pieces]
            names, ids, sizes, starts = ([x[k] for x in left] for k in range(4))
            return out

        for batch in batches:
            held = sum(map(len, ids))
            for name, missing, text in zip(batch["id"].tolist(), batch["missing"], batch["text"]):
                tokens = np.append(encode(text), np.uint32(end_id)).astype("<u4")
                names.append(None if missing else name)
                ids.append(tokens)
                sizes.append(len(tokens))
                starts.append(0)
                held += len(tokens)
                if held >= group_tokens:
                    yield close(final=False)
                    held = sum(map(len, ids))
        if ids:
            yield close(final=True)

    return (
        docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("id"), F.col(id_col).isNull().alias("missing"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
        .repartition(F.xxhash64("id", "text", F.lit(seed)))
        .mapInPandas(pack, PIECES)
    )
