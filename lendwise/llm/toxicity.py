"""Toxic texts, scored by a recurrent network over words and their characters.

What a word tells on its own comes from counts: how much more often toxic than clean texts hold it,
and hold the runs of five bytes in it.  The network reads these inputs in order, in overlapping
windows over the whole text.  The text's score is that of its most toxic section, a run of windows, less
an allowance for long texts, which have more sections that look toxic by chance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.recurrent import train, window_scores
from lendwise.llm.text_arrays import CHUNK_BYTES, RollingHash, terminated, utf8_chunks, word_bounds

#: Labelled rows that a model is fitted to at most, taken by a hash of their id.
LABELLED = 4000
#: Bytes of labelled texts gathered for it at most; if there are more, the longest are shortened to equal lengths.
LABELLED_BYTES = 16_000_000
#: A shortened text is made up of so many stretches, evenly spaced from its start to its end.
STRETCHES = 32
WINDOW, STRIDE = 32, 16
#: Windows of a section, and from one section to the next.
SECTION, SECTION_STRIDE = 16, 4
#: Log odds that a text's score loses each time its length grows by a factor of e beyond one section.
ALLOWANCE = 0.25
GRAM = 5
BUCKET_BITS = 20
#: Counts are smoothed by so many texts that hold a word as often as all texts do on average.
PRIOR = 1.0
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(64 - BUCKET_BITS)


@dataclass
class Words:
    """The words of some texts: buckets of the words and of their byte runs."""

    offsets: np.ndarray
    word: np.ndarray
    gram: np.ndarray
    first_gram: np.ndarray
    end_gram: np.ndarray
    length: np.ndarray


def read_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """``data``: lower-case UTF-8 of texts that each end in a line feed."""
    starts, ends = word_bounds(data)
    padded = np.concatenate([[0x0A], data, np.full(GRAM, 0x0A)]).astype(np.uint64)
    runs = padded[: len(data) + 1].copy()
    for k in range(1, GRAM):
        runs = runs << np.uint64(8) | padded[k : len(data) + 1 + k]
    # A run may begin at the white space before a word, and is inside it unless the word is too short.
    return Words(
        np.searchsorted(starts, offsets),
        (RollingHash(data)(starts, ends) * _SPREAD >> _SHIFT).astype(np.int32),
        (runs * _SPREAD >> _SHIFT).astype(np.int32),
        starts,
        np.maximum(starts + 1, ends + 2 - GRAM),
        np.minimum(ends - starts, 20) / np.float32(10),
    )


def word_inputs(words: Words, of_word: np.ndarray, of_gram: np.ndarray) -> np.ndarray:
    """(words, 4): the word's evidence, the largest and mean of its byte runs, and its length."""
    if not len(words.word):
        return np.zeros((0, 4), np.float32)
    bounds = np.stack([words.first_gram, words.end_gram], axis=1).ravel()
    of_gram = np.append(of_gram, np.float32(0))
    most = np.maximum.reduceat(of_gram, bounds)[::2]
    mean = np.add.reduceat(of_gram, bounds)[::2] / (words.end_gram - words.first_gram)
    return np.stack([of_word, most, mean, words.length], axis=1).astype(np.float32)


def windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word positions and reality of all steps (steps, windows), and the first window of each text.

    Every text has a window; a text without words has one of padding.
    """
    n = np.diff(offsets)
    count = np.maximum(0, -(-(n - WINDOW) // STRIDE)) + 1
    first = np.cumsum(count) - count
    start = (np.arange(count.sum()) - np.repeat(first, count)) * STRIDE
    within = start + np.arange(WINDOW)[:, None]
    real = within < np.repeat(n, count)
    return np.where(real, within + np.repeat(offsets[:-1], count), -1), real, first


def _log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
    """Evidence of something that so many toxic and clean texts hold; 0 for what no text holds."""
    share = n_toxic / (n_toxic + n_clean)
    odds = (toxic + PRIOR * share) / (clean + PRIOR * (1 - share))
    return (np.log(odds) - np.log(n_toxic / n_clean)).astype(np.float32)


@dataclass
class ToxicityModel:
    word: np.ndarray
    gram: np.ndarray
    network: dict[str, np.ndarray]

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of each text, from its most toxic section."""
        words = read_words(data, offsets)
        inputs = word_inputs(words, self.word[words.word], self.gram[words.gram])
        return 1 / (1 + np.exp(-_text_scores(self.network, inputs, words.offsets)))


def _text_scores(network: dict, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    at, real, first = windows(offsets)
    inputs = np.concatenate([inputs, np.zeros((1, inputs.shape[1]), np.float32)])
    # A few thousand windows at a time stay in the processor's cache.
    scores = [window_scores(network, inputs[at[:, s : s + 4096]], real[:, s : s + 4096]) for s in range(0, at.shape[1], 4096)]
    return pooled(np.concatenate(scores).astype(np.float64), first)


def pooled(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log odds of texts from those of their windows: the mean odds of the best section, less the allowance."""
    n = np.diff(np.append(first, len(scores)))
    length = np.minimum(n, SECTION)
    count = -(-(n - length) // SECTION_STRIDE) + 1
    first_section = np.cumsum(count) - count
    text = np.repeat(np.arange(len(n)), count)
    start = first[text] + np.minimum((np.arange(len(text)) - first_section[text]) * SECTION_STRIDE, (n - length)[text])
    odds = np.append(np.exp(scores), 0.0)
    mean = np.add.reduceat(odds, np.stack([start, start + length[text]], axis=1).ravel())[::2] / length[text]
    return np.log(np.maximum.reduceat(mean, first_section)) - ALLOWANCE * np.log(n / length)


@dataclass
class SingleClass:
    """What labels of one class teach: the same score for every text."""

    value: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.full(len(offsets) - 1, self.value)


def fit(chunks: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray) -> ToxicityModel | SingleClass:
    """Fit counts and network to labelled texts, given as (bytes, offsets) of consecutive ones.

    While the network learns, a text's own label is left out of the counts behind its inputs.  A toxic
    text teaches by its most suspicious window, a clean one by its three most suspicious.  If all texts
    have the same label every text gets that label's score, and without any texts none is toxic.
    """
    toxic = toxic.astype(bool)
    if toxic.all() or not toxic.any():
        return SingleClass(float(toxic.all() and len(toxic) > 0))
    labels = np.split(toxic, np.cumsum([len(offsets) - 1 for _, offsets in chunks])[:-1])
    size = 1 << BUCKET_BITS
    # How many clean and toxic texts hold each bucket of words, and of byte runs.
    held = np.zeros((2, 2, size), np.float32)
    for chunk, y in zip(chunks, labels, strict=True):
        for k, (buckets, text) in enumerate(_buckets(read_words(*chunk), chunk[1])):
            pairs = np.unique(text << BUCKET_BITS | buckets)
            for kind in (0, 1):
                held[k, kind] += np.bincount(pairs[y[pairs >> BUCKET_BITS] == kind] & (size - 1), minlength=size)
    clean, bad = float((~toxic).sum()), float(toxic.sum())

    inputs, chosen, real_of, taught = [], [], [], []
    for chunk, y in zip(chunks, labels, strict=True):
        words, own = read_words(*chunk), []
        for k, (buckets, text) in enumerate(_buckets(words, chunk[1])):
            mine = y[text]
            others = held[k, 1][buckets] - mine, held[k, 0][buckets] - ~mine
            own.append(_log_odds(*others, np.maximum(bad - mine, 1), np.maximum(clean - ~mine, 1)))
        x = word_inputs(words, *own)
        inputs.append((x, words.offsets))
        at, real, first = windows(words.offsets)
        x = np.concatenate([x, np.zeros((1, x.shape[1]), np.float32)])
        evidence = np.maximum(x[:, 0], 0) + np.maximum(x[:, 1], 0)
        suspicion = np.sort(evidence[at], axis=0)[-4:].sum(axis=0)
        text = np.repeat(np.arange(len(y)), np.diff(np.append(first, at.shape[1])))
        order = np.lexsort((-suspicion, text))
        place = np.arange(len(order)) - first[text[order]]
        some = order[(place == 0) | (~y[text[order]] & (place < 3))]
        chosen.append(x[at[:, some]])
        real_of.append(real[:, some])
        taught.append(y[text[some]])
    y = np.concatenate(taught)
    weight = np.where(y, 0.5 / y.sum(), 0.5 / (~y).sum()) * len(y)
    network = train(np.concatenate(chosen, axis=1), np.concatenate(real_of, axis=1), y.astype(np.float32), weight.astype(np.float32))
    scores = np.concatenate([_text_scores(network, *x) for x in inputs])
    network["bias"] = network["bias"] - np.float32(_best_cut(scores, toxic))
    return ToxicityModel(_log_odds(held[0, 1], held[0, 0], bad, clean), _log_odds(held[1, 1], held[1, 0], bad, clean), network)


def _buckets(words: Words, offsets: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """The buckets of words and of byte runs, each with the texts they are in."""
    n = len(offsets) - 1
    of_gram = np.minimum(np.searchsorted(offsets, np.arange(len(words.gram)), "right") - 1, n - 1)
    return (words.word, np.repeat(np.arange(n), np.diff(words.offsets))), (words.gram, of_gram)


def _best_cut(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The score that parts toxic from clean texts with the fewest errors; amid a gap, its middle."""
    order = np.argsort(scores, kind="stable")
    wrong = np.concatenate([[0], np.cumsum(toxic[order])]) + np.concatenate([[0], np.cumsum(~toxic[order][::-1])])[::-1]
    padded = np.concatenate([[scores.min() - 1], scores[order], [scores.max() + 1]])
    best = np.flatnonzero(wrong == wrong.min())
    widest = best[np.argmax(padded[best + 1] - padded[best])]
    return float(padded[widest] + padded[widest + 1]) / 2


def _fair_size(sizes: np.ndarray) -> int:
    """The size that longer texts are shortened to, so that all fit into the bytes gathered."""
    sizes = np.sort(sizes).astype(np.int64)
    left = (LABELLED_BYTES - (np.cumsum(sizes) - sizes)) // np.arange(len(sizes), 0, -1)
    return min([CHUNK_BYTES, *left[sizes > left][:1].tolist()])


def _shortened(text: Column, size: int) -> Column:
    """Evenly spaced stretches of a text, of about ``size`` bytes together."""
    chars = F.length(text)
    part = F.greatest(F.lit(1), F.floor(chars * (size / STRETCHES) / F.octet_length(text)) - 1).cast("int")
    starts = [F.floor((chars - part) * (k / (STRETCHES - 1))).cast("int") + 1 for k in range(STRETCHES)]
    return F.concat(*(x for start in starts for x in (F.substring(text, start, part), F.lit("\n"))))


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", row_id: str = "doc_id") -> ToxicityModel | SingleClass:
    """Fit a model to a bounded sample of labelled rows; rows with a null label are left out."""
    rows = labelled.where(F.col(label).isNotNull()).select(
        F.lower(terminated(F.col(text))).alias("text"), F.col(label).cast("int").alias("label"), F.xxhash64(row_id).alias("order"), F.col(row_id).alias("id")
    )
    size = F.octet_length("text")
    sizes = rows.select("order", "id", size.alias("size")).orderBy("order", "id", "size").limit(LABELLED).toArrow()
    if len(sizes):
        rows = rows.where(F.col("order") <= sizes["order"][-1].as_py())
    most = _fair_size(sizes["size"].to_numpy())
    rows = rows.withColumn("text", F.when(size <= most, F.col("text")).otherwise(_shortened(F.col("text"), most)))
    rows = rows.orderBy("order", "id", "text").limit(LABELLED).toArrow()
    return fit([chunk for part in rows["text"].chunks for chunk in utf8_chunks(part)], rows["label"].to_numpy())


def toxicity(text: Column, model) -> Column:
    """The probability that a text is toxic, by a broadcast model; null and empty texts get that of no evidence."""

    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([model.value.score(*chunk) for chunk in utf8_chunks(texts)] or [np.zeros(0)]))

    return F.arrow_udf(of, "double")(F.lower(terminated(text))).alias("score")


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by their CRC-32: their labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def train_on_tables(spark: SparkSession, tables: str):
    """A broadcast model (its size is fixed), fitted to the labelled documents that are not held out."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    labels = labels.where(F.col("toxic").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return spark.sparkContext.broadcast(fit_toxicity(docs.join(F.broadcast(labels), "doc_id")))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's toxicity score and verdict."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), train_on_tables(spark, tables)))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
