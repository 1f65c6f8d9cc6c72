"""Cutting byte spans out of documents."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAST_ID = 2**63 - 1
SPANS = "id long, print long, starts array<int>, ends array<int>"
CUT = "doc_id long, text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def keyed_texts(docs: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """``(id, print, text)``: the id, with null as the highest number, and a number that tells apart
    rows with the same id but other text (0 where all ids are unique). A null text is empty."""
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    unique = rows.groupBy("id").count().filter("count > 1").isEmpty()
    return rows.select("id", (F.lit(0).cast("long") if unique else F.xxhash64("text")).alias("print"), "text")


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of half-open spans as maximal runs, in order; spans that touch become one."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[first], reach[np.concatenate([first[1:], [True]])]


def merged_by_document(ids: np.ndarray, prints: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
    """Spans as one row per document, in the layout of ``SPANS``."""
    order = np.lexsort((starts, prints, ids))
    ids, prints, starts, ends = ids[order], prints[order], starts[order], ends[order]
    cuts = np.flatnonzero((ids[1:] != ids[:-1]) | (prints[1:] != prints[:-1])) + 1
    begins = [0, *cuts.tolist()] if len(ids) else []
    runs = [merged(starts[a:b], ends[a:b]) for a, b in zip(begins, [*cuts.tolist(), len(ids)])]
    return pd.DataFrame({"id": ids[begins], "print": prints[begins], "starts": [r[0].astype(np.int32) for r in runs],
                         "ends": [r[1].astype(np.int32) for r in runs]}) if runs else pd.DataFrame(
        {"id": [], "print": [], "starts": [], "ends": []})


def cut_spans(texts: DataFrame, spans: DataFrame, shortest: int = 1) -> DataFrame:
    """Remove spans from documents and describe what is left.

    ``texts`` comes from :func:`keyed_texts`; ``spans`` has ``id``, ``print`` and the arrays
    ``starts`` and ``ends`` (bytes, half open, overlaps allowed, any number of rows for a document).
    Spans that touch count as one; what is then under ``shortest`` bytes stays.
    Returns ``doc_id``, the remaining ``text`` (a character that was cut through is dropped from it),
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and the SHA-256 of the remaining
    bytes. Texts are compressed while they move to their spans.
    """
    def squeeze(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        press = zstandard.ZstdCompressor(3)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "print": batch["print"], "packed": [press.compress(t.encode()) for t in batch["text"]]})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpress = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for name, packed, starts, ends in zip(batch["id"], batch["packed"], batch["starts"], batch["ends"]):
                left = data = unpress.decompress(packed)
                removed = runs = 0
                if starts is not None:
                    a, b = merged(np.concatenate(starts), np.concatenate(ends))
                    a, b = a[b - a >= shortest], b[b - a >= shortest]
                    removed, runs = int((b - a).sum()), len(a)
                    left = b"".join(data[x:y] for x, y in zip([0, *b.tolist()], [*a.tolist(), len(data)]))
                rows.append((None if name == LAST_ID else name, left.decode(errors="ignore"), len(data), removed, runs,
                             hashlib.sha256(left).hexdigest()))
            out = pd.DataFrame(rows, columns=["doc_id", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
            yield out.assign(doc_id=pd.array([row[0] for row in rows], dtype="Int64"))

    gathered = spans.groupBy("id", "print").agg(F.collect_list("starts").alias("starts"), F.collect_list("ends").alias("ends"))
    packed = texts.mapInPandas(squeeze, "id long, print long, packed binary")
    return packed.join(gathered, ["id", "print"], "left").mapInPandas(cut, CUT)
