"""Repeated passages removed by content-defined chunking."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.spans import cut_spans, keyed_texts

CUT_BITS = 4
LEAST, MOST = 24, 1024
#: Bytes of repeated chunks in a row that are removed, at least; shorter phrases are no passages.
SHORTEST = 40
GEAR = np.random.default_rng(2024).integers(0, 2**32, 256, dtype=np.uint32)


def chunk_ends(data: bytes, cut_bits: int = CUT_BITS, least: int = LEAST, most: int = MOST) -> list[int]:
    """Where the chunks of ``data`` end.

    The gear hash of a position sums a random number per byte, shifted one bit for each byte since,
    so it depends on the last 32 bytes only. A chunk ends where the top ``cut_bits`` bits are zero,
    at least ``least`` and at most ``most`` bytes after it began. After an insertion the same
    places are found again.
    """
    hashes = GEAR[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8, 16):
        longer = hashes.copy()
        longer[step:] += hashes[:-step] << np.uint32(step)
        hashes = longer
    ends, start = [], 0
    for end in (np.flatnonzero(hashes >> np.uint32(32 - cut_bits) == 0) + 1).tolist() + [len(data)]:
        while end - start > most:
            start += most
            ends.append(start)
        if end - start >= least or end == len(data) > start:
            ends.append(end)
            start = end
    return ends


def chunk_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                     cut_bits: int = CUT_BITS, least: int = LEAST, most: int = MOST, shortest: int = SHORTEST) -> DataFrame:
    """Documents without the chunks that a document with a smaller id also holds.

    Returns ``doc_id``, the remaining ``text``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_sha256``. Chunks are equal when their 128-bit digests are; chunks shorter than ``least``
    bytes (ends of documents) stay, and so do runs of repeated chunks shorter than ``shortest``. Rows with the same id count as one document, rows without an id
    as the last one; repeats within a document stay. Null and empty texts are returned empty.
    """
    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, prints, starts, ends, digests = [], [], [], [], []
            for name, mark, text in zip(batch["id"], batch["print"], batch["text"]):
                data, start = text.encode(), 0
                for end in chunk_ends(data, cut_bits, least, most):
                    if end - start >= least:
                        names.append(name)
                        prints.append(mark)
                        starts.append(start)
                        ends.append(end)
                        digests.append(xxhash.xxh3_128_digest(data[start:end]))
                    start = end
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pd.DataFrame({"a": halves[:, 0], "b": halves[:, 1], "id": np.array(names, np.int64), "print": np.array(prints, np.int64),
                                "start": np.array(starts, np.int32), "end": np.array(ends, np.int32)})

    texts = keyed_texts(docs, text_col, id_col)
    found = texts.mapInPandas(chunks, "a long, b long, id long, print long, start int, end int")
    repeated = found.groupBy("a", "b").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    spans = found.join(repeated.drop("last"), ["a", "b"]).filter("id > first").select(
        "id", "print", F.array("start").alias("starts"), F.array("end").alias("ends"))
    return cut_spans(texts, spans, shortest)
