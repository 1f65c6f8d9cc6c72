"""Turns of conversations in order, and digests of ordered rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def in_order(*ties: str) -> WindowSpec:
    """Window over each ``conv_id`` by ``turn``, null first; turns with one number follow ``ties``."""
    return Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), *ties)


def joined_sha256(rows: DataFrame, keys: Sequence[str], order: str, text: str, separator: str) -> DataFrame:
    """``keys`` and ``sha256``: the digest of each group's texts in ``order``, joined by ``separator``.

    A digest reads its input in order, so a group passes through one task, but as a stream: the task
    holds one batch of rows at a time, whatever the size of the group.
    """
    width = len(keys)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, part in batch.itertuples(index=False, name=None):
                if key != current:
                    if current is not None:
                        done.append((*current, state.hexdigest()))
                    current, state = key, hashlib.sha256(part.encode())
                else:
                    state.update(separator.encode())
                    state.update(part.encode())
            if done:
                yield pd.DataFrame(done, columns=[*keys, "sha256"])
        if current is not None:
            yield pd.DataFrame([(*current, state.hexdigest())], columns=[*keys, "sha256"])

    return (
        rows.repartition(*keys).sortWithinPartitions(*keys, order).select(*keys, text)
        .mapInPandas(digest, ", ".join([f"{key} long" for key in keys[:width]] + ["sha256 string"]))
    )
