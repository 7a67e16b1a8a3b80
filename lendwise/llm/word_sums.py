"""Sums over the words of each text, of numbers that only the whole corpus knows.

A table gives each word, as a 64-bit hash, how often it occurs (``n``) and its numbers.  Words that make
up at least one part in ``COMMON`` of all occurrences are at most so many, whatever the corpus: their
numbers go to every task and cover most of a text.  The rest are joined by word; none of them is frequent
enough to burden a task.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.session import written

COMMON = 1 << 17
#: Distinct keys that a task counts before it hands them on.
HELD = 1 << 21


class KeyCounts:
    """Sums of several columns for each 64-bit key, merged whenever much is pending."""

    def __init__(self, columns: int):
        self._parts = [np.zeros((columns + 1, 0), np.int64)]
        self._merged = self._pending = 0

    def add(self, keys: np.ndarray, *columns: np.ndarray) -> None:
        self._parts.append(np.stack([keys.view(np.int64), *columns]))
        self._pending += len(keys)

    def full(self) -> bool:
        """Whether it is time to take the sums; merges first if that may help."""
        if self._pending > max(HELD, self._merged):
            self._merge()
        return self._merged > HELD

    def _merge(self) -> None:
        rows = np.concatenate(self._parts, axis=1)
        rows = rows[:, np.argsort(rows[0], kind="stable")]
        firsts = np.flatnonzero(np.diff(rows[0], prepend=rows[0][:1] ^ 1))
        if len(firsts):
            rows = np.concatenate([rows[:1, firsts], np.add.reduceat(rows[1:], firsts, axis=1)])
        self._parts, self._merged, self._pending = [rows], rows.shape[1], 0

    def take(self) -> np.ndarray:
        """One row of keys and one for each column; nothing is kept."""
        self._merge()
        rows = self._parts[0]
        self._parts, self._merged = [rows[:, :0]], 0
        return rows


@dataclass
class CommonWords:
    words: np.ndarray
    numbers: list[np.ndarray]

    def sums(self, words: np.ndarray, text_of: np.ndarray, texts: int) -> tuple[list[np.ndarray], pa.Array]:
        """Each number summed up over the common words of each text, and the lists of the other words."""
        words = words.view(np.int64)
        at = np.minimum(np.searchsorted(self.words, words), max(len(self.words) - 1, 0))
        known = self.words[at] == words if len(self.words) else np.zeros(len(words), bool)
        at, of = at[known], text_of[known]
        rest = np.concatenate([[0], np.cumsum(np.bincount(text_of[~known], minlength=texts))])
        others = pa.ListArray.from_arrays(pa.array(rest.astype(np.int32)), pa.array(words[~known]))
        return [np.bincount(of, x[at], texts) for x in self.numbers], others


def common_words(values: DataFrame, names: Iterable[str]) -> CommonWords:
    total = values.agg(F.sum("n")).first()[0] or 0
    found = values.where(F.col("n") * COMMON >= total).select("word", *names).orderBy("word").toArrow()
    return CommonWords(found["word"].to_numpy(), [found[name].to_numpy().astype(float) for name in names])


def with_rare_words(rows: DataFrame, values: DataFrame, names: Iterable[str]) -> DataFrame:
    """``rows`` with the numbers of the words listed in ``rare`` added to their sums so far."""
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "word-sums")
    rare = rows.select("row", F.explode("rare").alias("word")).join(values, "word")
    rare = rare.groupBy("row").agg(*(F.sum(name).alias(f"{name}_rare") for name in names))
    sums = {name: F.col(name) + F.coalesce(f"{name}_rare", F.lit(0)) for name in names}
    return rows.drop("rare").join(rare, "row", "left").withColumns(sums).drop("row", *(f"{name}_rare" for name in names))
