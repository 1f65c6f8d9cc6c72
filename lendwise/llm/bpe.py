"""Byte-level BPE as a finite-state transducer from bytes to token ids, and streaming decoding back to text."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How text is split before merging; merges never cross a match.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longest split match whose transition is stored, in characters.
LOOKAHEAD = 48
#: Transitions in each of two generations that a machine keeps, and pairs of tokens that it knows to join
#: or not. Both are caches: results never depend on them.
MOST_TRANSITIONS, MOST_PAIRS = 150_000, 200_000


class Transducer:
    """Reads the bytes of one split match and emits its tokens.

    A token sequence is the result of the merges exactly when no merge would join any two of its
    neighbors. So the machine's state is the last token emitted, and an arc emits a next token that
    stays apart from it. Several arcs may fit the bytes ahead, and one leads to the end. The machine is
    made deterministic where the input needs it: the first time that it meets a match, it follows the
    longest arcs and turns back from dead ends; the transition that it finds over the whole match is
    kept. Each position is given up at most once, as only one last token can lead to it, so long
    matches take linear time.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.growth: dict[int, tuple[list, list]] = {}
        self.split = regex.compile(SPLIT)
        self.longest = max(map(len, ranks))
        self.pairs: dict[tuple[int | None, int], bool] = {}
        self.transitions: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def _grown(self, token: int) -> tuple[list, list]:
        """How the merges build a token: its first and its last part after each merge that changes
        them, each with the rank of the next such merge."""
        if token not in self.growth:
            parts = [bytes([b]) for b in self.tokens[token]]
            first, last = [parts[0]], [parts[-1]]
            while len(parts) > 1:
                ranked = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
                if not ranked:
                    break
                at = min(ranked)[1]
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                if parts[0] != first[-1]:
                    first.append(parts[0])
                if parts[-1] != last[-1]:
                    last.append(parts[-1])
            self.growth[token] = tuple(
                [(part, self.ranks[after] if after else np.inf) for part, after in zip(side, [*side[1:], None])]
                if len(parts) == 1 else [] for side in (first, last))
        return self.growth[token]

    def apart(self, left: int | None, right: int) -> bool:
        """Whether the merges build ``right`` and never join it to ``left`` (None: at the start)."""
        begins = self._grown(right)[0]
        if left is None or not begins:
            return bool(begins)
        ends, i, j = self._grown(left)[1], 0, 0
        while True:
            (end, end_grows), (begin, begin_grows) = ends[i], begins[j]
            joined = self.ranks.get(end + begin)
            if joined is not None and joined < end_grows and joined <= begin_grows:
                return False
            if end_grows == begin_grows == np.inf:
                return True
            if end_grows <= begin_grows:
                i += 1
            else:
                j += 1

    def encode_match(self, data: bytes) -> tuple[int, ...]:
        """Token ids of one split match."""
        ranks, pairs, size = self.ranks, self.pairs, len(data)
        whole = ranks.get(data)
        if whole is not None:
            return (whole,)
        dead: set[int] = set()
        # Per open position: the token that led there, where it lies, and the end of the next arc to try.
        path, starts, ends = [None], [0], [min(size, self.longest)]
        at = 0
        while at < size:
            end, last = ends[-1], path[-1]
            while end > at:
                token = ranks.get(data[at:end])
                if token is not None and end not in dead:
                    free = pairs.get((last, token))
                    if free is None:
                        free = pairs[last, token] = self.apart(last, token)
                    if free:
                        break
                end -= 1
            else:
                dead.add(at)
                path.pop(), starts.pop(), ends.pop()
                at = starts[-1]
                continue
            ends[-1] = end - 1
            path.append(token)
            starts.append(end)
            ends.append(min(size, end + self.longest))
            at = end
        return tuple(path[1:])

    def _learned(self, match: str) -> tuple[int, ...]:
        """The transition over a match that this generation hasn't met."""
        ids = self.older.get(match) or self.encode_match(match.encode())
        if len(match) <= LOOKAHEAD:
            self.transitions[match] = ids
        if len(self.pairs) > MOST_PAIRS:
            self.pairs.clear()
        return ids

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, each of its split matches on its own."""
        out: list[int] = []
        if len(self.transitions) > MOST_TRANSITIONS:
            self.transitions, self.older = {}, self.transitions
        known, learned = self.transitions.get, self._learned
        for match in self.split.findall(text):
            out += known(match) or learned(match)
        return out


def utf8_step(state: tuple[int, int, int], byte: int) -> tuple[int, int, int] | None:
    """Next state of the UTF-8 machine, or None where ``byte`` can't follow.

    A state is how many bytes the character still needs and the range that the next one must lie in;
    (0, 0, 127) stands between characters.
    """
    need, low, high = state
    if need:
        return (need - 1, 0x80, 0xBF) if need > 1 and low <= byte <= high else BETWEEN if low <= byte <= high else None
    if byte < 0x80:
        return BETWEEN
    if 0xC2 <= byte <= 0xDF:
        return 1, 0x80, 0xBF
    if 0xE0 <= byte <= 0xEF:
        return 2, 0xA0 if byte == 0xE0 else 0x80, 0x9F if byte == 0xED else 0xBF
    if 0xF0 <= byte <= 0xF4:
        return 3, 0x90 if byte == 0xF0 else 0x80, 0x8F if byte == 0xF4 else 0xBF
    return None


BETWEEN = (0, 0, 127)
WAITING = -1


class StreamDecoder:
    """Turns token ids into text piece by piece; a character that a token cuts waits for its rest."""

    def __init__(self, tokens: dict[int, bytes]) -> None:
        self.tokens = tokens
        #: By waiting bytes and token: the text completed, and the transitions that hold from then on.
        self.waiting: dict[bytes, dict] = {b"": {WAITING: b""}}

    def _advance(self, waiting: bytes, token: int) -> tuple[str, dict]:
        """Text completed by ``token`` after the bytes ``waiting``, and the transitions from what waits then.

        Bytes that can't be part of a character become U+FFFD.
        """
        data = waiting + self.tokens[token]
        state, begin = BETWEEN, 0
        for at, byte in enumerate(data):
            if state == BETWEEN:
                begin = at
            follow = utf8_step(state, byte)
            if follow is None:
                begin, follow = at, utf8_step(BETWEEN, byte) or BETWEEN
            state = follow
        done = len(data) if state == BETWEEN else begin
        rest = self.waiting.setdefault(data[done:], {WAITING: data[done:]})
        return data[:done].decode("utf-8", "replace"), rest

    def stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Text of each token as soon as its characters are complete."""
        steps = self.waiting[b""]
        for token in ids:
            known = steps.get(token)
            if known is None:
                known = steps[token] = self._advance(steps[WAITING], token)
            text, steps = known
            yield text
        yield steps[WAITING].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_machines(path: str) -> tuple[Transducer, StreamDecoder]:
    """Encoder and decoder of a file of ranks (one base64 token and its id per line), once per worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    machine = Transducer(ranks)
    return machine, StreamDecoder(machine.tokens)


def encode_documents(docs: DataFrame, ranks_path: str, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``(doc_id, tokens)`` of every document: the token ids of its whole text.

    Each row is encoded where it lies, without a shuffle. Null and empty texts have no tokens; null and
    repeated ids stay as they are; an empty table gives an empty result; other columns aren't read.
    The file of ranks must be readable on every executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = load_machines(ranks_path)[0]
        for batch in batches:
            ids = [np.array(machine.encode(text.as_py() or ""), np.int32) for text in batch.column(1)]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens], ["doc_id", "tokens"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        encode, "doc_id long, tokens array<int>")


def decoded_text(tokens: Column | str, ranks_path: str) -> Column:
    """Text of an array of token ids; null gives an empty text."""
    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = load_machines(ranks_path)[1]
        for batch in batches:
            yield pd.Series(["".join(decoder.stream(ids.tolist() if ids is not None else ())) for ids in batch], dtype=object)

    return of(tokens)
