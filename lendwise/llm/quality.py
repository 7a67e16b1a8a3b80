"""Quality rules on repetition: how much of a text lies in n-grams and lines it has already used.

Rolling hashes find the repeated n-grams of several lengths; the measure is the share of a text's
characters inside repeats, so one long repeated passage and many short ones weigh alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.text_arrays import RollingHash, mixed, per_text, repeated, runs, terminated, utf8_chunks, word_bounds

#: Largest share of characters inside later occurrences of repeated n-grams, by n-gram length in words.
MAX_REPEATED = {5: 0.20, 7: 0.18, 10: 0.15}
#: Largest share of characters inside lines equal to an earlier line.
MAX_REPEATED_LINES = 0.30
MIN_WORDS = 50
SYMBOLS = "#*$%&|<>"

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True
MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
SCHEMA = MEASURES + "line_share double, " + ", ".join(f"share_{n} double" for n in MAX_REPEATED)


def _covered(length: int, starts: np.ndarray, n: int) -> np.ndarray:
    """Which of ``length`` words lie in a window of ``n`` words that begins at one of ``starts``."""
    steps = np.zeros(length + n + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + n, -1)
    return np.cumsum(steps)[:length] > 0


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The columns of ``SCHEMA`` for each text; ``data`` holds texts that each end in a line feed."""
    starts, ends = word_bounds(data)
    text_of = np.searchsorted(offsets, starts, "right") - 1
    word_offsets = np.searchsorted(starts, offsets)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = points[ends] - points[starts]
    out = {"n_words": np.diff(word_offsets), "word_chars": per_text(chars, word_offsets)}
    out["n_symbols"] = per_text(_IS_SYMBOL[data], offsets)
    salts = mixed(np.arange(1, len(offsets), dtype=np.uint64))
    hashes = RollingHash(data)
    total = np.maximum(out["word_chars"], 1)

    line_starts, line_ends = runs(data != 0x0A)
    words_before = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    with_word = words_before[0] < words_before[1]
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_text = np.searchsorted(offsets, line_starts, "right") - 1
    later = repeated(hashes(line_starts, line_ends) ^ salts[line_text])[1]
    line_offsets = np.searchsorted(line_starts, offsets)
    out["n_dup_lines"] = per_text(later, line_offsets)
    word_sums = np.concatenate([[0], np.cumsum(chars)])
    line_chars = (word_sums[words_before[1]] - word_sums[words_before[0]])[with_word]
    line_share = per_text(line_chars * later, line_offsets) / total

    windows = RollingHash(hashes(starts, ends))
    for n in (3, *MAX_REPEATED):
        first = np.flatnonzero(text_of[n - 1 :] == text_of[: len(text_of) - n + 1]) if len(starts) >= n else np.zeros(0, int)
        both, again = repeated(windows(first, first + n) ^ salts[text_of[first]])
        if n == 3:
            out["n_repeat_words"] = per_text(_covered(len(starts), first[both], n), word_offsets)
            out["line_share"] = line_share
        if n in MAX_REPEATED:
            out[f"share_{n}"] = per_text(chars * _covered(len(starts), first[again], n), word_offsets) / total
    return out


def _measures(text: pa.Array) -> pa.Array:
    parts = [measure(*chunk) for chunk in utf8_chunks(text)]
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    if not parts:
        return pa.array([], pa.struct([(n, pa.float64() if "share" in n else pa.int64()) for n in names]))
    return pa.StructArray.from_arrays([pa.array(np.concatenate([p[n] for p in parts])) for n in names], names)


def repetition_measures(text: Column) -> Column:
    """A struct of counts and shares for a text (null: empty): see ``SCHEMA``."""
    return F.arrow_udf(_measures, SCHEMA)(terminated(text))


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``quality``: the measures, ``base_failed`` and ``kept``.

    A text fails with fewer than 50 words, with over half its words in repeated three-word windows,
    or with too large a share of characters in repeated lines or longer n-grams.  Null and empty
    texts have no words and fail.  A column of ``docs`` named ``quality`` is replaced.
    """
    m = F.col("quality")
    failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > 50 * m.n_words)
    fine = m.line_share <= MAX_REPEATED_LINES
    for n, most in MAX_REPEATED.items():
        fine &= m[f"share_{n}"] <= most
    return docs.withColumn("quality", repetition_measures(F.col(text))).withColumn(
        "quality", m.withField("base_failed", failed).withField("kept", ~failed & fine)
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's repetition measures and whether it is worth keeping."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    judged = judge_quality(docs).select("doc_id", "quality.*")
    shares = [c for c in judged.columns if "share" in c]
    return judged.select(*(c for c in judged.columns if c not in shares), *shares)
