"""Exact removal of long substrings that earlier documents also hold, with a distributed suffix array.

Every window of 50 bytes chooses one suffix by its content alone: the one whose next eight bytes have
the smallest hash. Equal windows choose the same suffix, so only chosen suffixes, about one in twenty,
need sorting. Each carries the bytes of the windows that chose it. Splitters taken from a sample of
leading bytes deal the suffixes into ranges; each range is sorted on its own. Suffixes with equal
leading bytes never lie in different ranges, so no match crosses a boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.spans import SPANS, cut_spans, keyed_texts, merged_by_document

LENGTH = 50
LEAD = 8
MARGIN = LENGTH - LEAD
#: Suffixes that a task holds before it deals them out, and that a range holds on average.
HELD, RANGE = 600_000, 250_000
SAMPLE_DOCUMENTS = 2000
HEADER = np.dtype([("id", "<i8"), ("print", "<i8"), ("at", "<u4"), ("before", "u1"), ("after", "u1")])
BLOCKS = f"range int, n int, header binary, bytes binary, {SPANS}"


def leading_words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as a number that sorts like them."""
    word = data.astype(np.uint64)
    for step in (1, 2, 4):
        word = (word[:-step] << np.uint64(8 * step)) | word[step:]
    return word


def chosen_suffixes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chosen positions, their leading words, and how many bytes before and from each position the
    windows reach that chose it. Of equal hashes the leftmost is chosen."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    words = leading_words(data)
    mixed = (words ^ (words >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    best = (mixed & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(words), dtype=np.uint64)
    reach = 1
    while reach < MARGIN + 1:
        step = min(reach, MARGIN + 1 - reach)
        best = np.minimum(best[:-step], best[step:])
        reach += step
    places = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    last = np.concatenate([first[1:], [len(places)]]) - 1
    at = places[first]
    return at, words[at], at - first, last + LENGTH - at


def bytes_around(data: np.ndarray, at: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """One row per suffix: ``MARGIN`` bytes before it and ``LENGTH`` from it, zero beyond its windows."""
    padded = np.concatenate([np.zeros(MARGIN, np.uint8), data, np.zeros(LENGTH, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, MARGIN + LENGTH)[at]
    column = np.arange(-MARGIN, LENGTH)
    return rows * ((column >= -before[:, None]) & (column < after[:, None]))


def sort_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of rows of bytes, and how many leading bytes each sorted row shares with the one before.

    Multikey quicksort with eight bytes as one key: sort by the first key, then only runs of equal
    rows by the next one.
    """
    width = -(-rows.shape[1] // 8)
    words = np.zeros((len(rows), 8 * width), np.uint8)
    words[:, :rows.shape[1]] = rows
    words = words.view(">u8").astype(np.uint64)
    order = np.argsort(words[:, 0], kind="stable")
    tied = np.zeros(len(rows), bool)
    tied[1:] = words[order[1:], 0] == words[order[:-1], 0]
    for key in range(1, width):
        inside = np.flatnonzero(tied | np.append(tied[1:], False))
        if not len(inside):
            break
        run = np.cumsum(~tied)[inside]
        order[inside] = order[inside][np.lexsort((words[order[inside], key], run))]
        tied[1:] &= words[order[1:], key] == words[order[:-1], key]
    shared = np.zeros(len(rows), np.int64)
    differ = rows[order[1:]] != rows[order[:-1]]
    shared[1:] = np.where(differ.any(1), differ.argmax(1), rows.shape[1])
    return order, shared


def earlier_windows(rows: np.ndarray, header: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, k)`` of every window, starting ``k`` bytes before its suffix, that also lies in a
    document with a smaller id.

    Sorted forward from the suffix and backward from it, rows fall into groups that share a given
    number of bytes on each side. Two windows are equal when both groups are.
    """
    n = len(rows)
    forward, ahead = sort_rows(rows[:, MARGIN:])
    backward, behind = sort_rows(rows[:, MARGIN - 1::-1])
    most_ahead, most_behind = np.zeros(n, np.int64), np.zeros(n, np.int64)
    most_ahead[forward] = np.maximum(ahead, np.append(ahead[1:], 0))
    most_behind[backward] = np.maximum(behind, np.append(behind[1:], 0))
    able = np.flatnonzero(most_ahead + most_behind >= LENGTH)
    ranks = np.empty((2, n), np.int64)
    ranks[0, forward] = ranks[1, backward] = np.arange(n)
    ranks, most_ahead, most_behind, own = ranks[:, able], most_ahead[able], most_behind[able], header[able]
    found_rows, found_k = [], []
    for k in range(MARGIN + 1):
        picked = np.flatnonzero((own["before"] >= k) & (own["after"] >= LENGTH - k) & (most_ahead >= LENGTH - k) & (most_behind >= k))
        if len(picked) < 2:
            continue
        right = np.cumsum(ahead < LENGTH - k)[ranks[0, picked]]
        left = np.cumsum(behind < k)[ranks[1, picked]]
        code, picked = (right << 32) | left, able[picked]
        order = np.lexsort((header["id"][picked], code))
        picked, code = picked[order], code[order]
        start = np.concatenate([[True], code[1:] != code[:-1]])
        first = header["id"][picked][np.flatnonzero(start)[np.cumsum(start) - 1]]
        later = picked[header["id"][picked] > first]
        found_rows.append(later)
        found_k.append(np.full(len(later), k))
    if not found_rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found_rows), np.concatenate(found_k)


def _splitters(texts: DataFrame) -> np.ndarray:
    """Leading words that cut the suffixes of all texts into even ranges, from a sample of documents."""
    n, size = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    ranges = int(size * 2 / (MARGIN + 2) / RANGE) + 1

    def leads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                words = chosen_suffixes(np.frombuffer(text.encode(), np.uint8))[1]
                yield pd.DataFrame({"lead": words[:: len(words) // 100 + 1].view(np.int64)})

    if ranges == 1:
        return np.zeros(0, np.uint64)
    sample = texts.select("text").sample(min(1.0, SAMPLE_DOCUMENTS / n), seed=5).mapInPandas(leads, "lead long").toPandas()
    words = np.sort(sample["lead"].to_numpy(np.int64).view(np.uint64))
    return np.unique(words[np.arange(1, ranges) * len(words) // ranges]) if len(words) else np.zeros(0, np.uint64)


def substring_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Documents without the bytes covered by a 50-byte string that also starts in a document with a
    smaller id.

    Strings are looked up in the input, not in what is left of it, and never cross documents.
    Returns ``doc_id``, the remaining ``text``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_sha256``. Rows with the same id count as one document, rows without an id as the last
    one. Null and empty texts are returned empty, an empty table gives an empty result.
    """
    texts = keyed_texts(docs, text_col, id_col)
    splitters = _splitters(texts)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        press = zstandard.ZstdCompressor(3)
        headers: list[np.ndarray] = []
        rows: list[np.ndarray] = []

        def flush() -> Iterator[pd.DataFrame]:
            """Settle suffixes whose bytes are all in an earlier document held here; deal out the rest."""
            header, around = np.concatenate(headers), np.concatenate(rows)
            headers.clear()
            rows.clear()
            order, _ = sort_rows(around[:, MARGIN:])
            header, around = header[order], around[order]
            key = np.zeros(len(around), np.uint64)
            for word in np.ascontiguousarray(np.pad(around, ((0, 0), (0, 4)))).view(np.uint64).T:
                key = (key ^ word) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(29)
            by_key = np.lexsort((header["id"], key))
            start = np.concatenate([[True], key[by_key[1:]] != key[by_key[:-1]]])
            head = by_key[np.flatnonzero(start)[np.cumsum(start) - 1]]
            later = header["id"][by_key] > header["id"][head]
            later[later] = ((around[by_key[later]] == around[head[later]]).all(1)
                            & (header["before"][by_key[later]] == header["before"][head[later]])
                            & (header["after"][by_key[later]] == header["after"][head[later]]))
            done = header[by_key[later]]
            if len(done):
                at = done["at"].astype(np.int64)
                spans = merged_by_document(done["id"], done["print"], at - done["before"], at + done["after"])
                yield spans.assign(range=np.arange(len(spans)) % (len(splitters) + 1), n=0, header=None, bytes=None)
            keep = np.ones(len(header), bool)
            keep[by_key[later]] = False
            header, around = header[keep], around[keep]
            leads = np.ascontiguousarray(around[:, MARGIN:MARGIN + LEAD]).view(">u8").ravel().astype(np.uint64)
            bounds = [0, *np.searchsorted(leads, splitters, "left").tolist(), len(leads)]
            blocks = [(number, b - a, press.compress(b"".join(np.ascontiguousarray(header[f][a:b]).tobytes() for f in HEADER.names)),
                       press.compress(around[a:b].tobytes()), 0, 0, None, None)
                      for number, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
            yield pd.DataFrame(blocks, columns=["range", "n", "header", "bytes", "id", "print", "starts", "ends"])

        held = 0
        for batch in batches:
            for name, mark, text in zip(batch["id"], batch["print"], batch["text"]):
                data = np.frombuffer(text.encode(), np.uint8)
                at, _, before, after = chosen_suffixes(data)
                for a in range(0, len(at), HELD):
                    part = slice(a, a + HELD)
                    header = np.zeros(len(at[part]), HEADER)
                    header["id"], header["print"], header["at"], header["before"], header["after"] = name, mark, at[part], before[part], after[part]
                    headers.append(header)
                    rows.append(bytes_around(data, at[part], before[part], after[part]))
                    held += len(header)
                    if held >= HELD:
                        yield from flush()
                        held = 0
        if headers:
            yield from flush()

    def compare(blocks: pd.DataFrame) -> pd.DataFrame:
        unpress = zstandard.ZstdDecompressor()
        settled, blocks = blocks[blocks["n"] == 0], blocks[blocks["n"] > 0]
        out = settled[["id", "print", "starts", "ends"]]
        if not len(blocks):
            return out
        header = np.zeros(int(blocks["n"].sum()), HEADER)
        at = 0
        for n, packed in zip(blocks["n"], blocks["header"]):
            raw, offset = unpress.decompress(packed), 0
            for name in HEADER.names:
                header[name][at:at + n] = np.frombuffer(raw, HEADER[name], n, offset)
                offset += n * HEADER[name].itemsize
            at += n
        rows = np.frombuffer(b"".join(map(unpress.decompress, blocks["bytes"])), np.uint8).reshape(-1, MARGIN + LENGTH)
        row, k = earlier_windows(rows, header)
        start = header["at"][row].astype(np.int64) - k
        return pd.concat([out, merged_by_document(header["id"][row], header["print"][row], start, start + LENGTH)])

    spans = texts.mapInPandas(deal, BLOCKS).groupBy("range").applyInPandas(compare, SPANS)
    return cut_spans(texts, spans)
