"""Language-model scores by a probabilistic suffix tree.

The symbols are the bytes of the lower-cased words, one blank between words and an end after the last.
Contexts of up to ``DEPTH`` symbols are counted over all training texts.  Those that make up at least one
part in ``SHARE`` of all symbols can become states, so a tree has a bounded size however long the corpus.
A context becomes a state if what follows it diverges from what follows its longest shorter state by more
than the symbols that it needs to describe are worth.  A state's distribution is smoothed with that of the
shorter one, and each symbol is scored by the longest state that the text before it ends in.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.text_arrays import RollingHash, terminated, utf8_chunks, word_bounds
from lendwise.llm.word_sums import KeyCounts, common_words, with_rare_words
from lendwise.session import written

#: Longest context in bytes; a context and the next symbol fit into 64 bits.
DEPTH = 5
SHARE = 1 << 17
#: The end of a text, a byte that UTF-8 never uses.
END = 0xFF
_BLANK = 0x20
#: Bytes that one step of a scan moves on by in each stretch of the texts.
_STRETCH = 512

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LOWER[0] = 1  # Zero marks what lies before a text.


@dataclass
class Words:
    """The words of some texts: their hashes and texts, and all symbols with the place behind each text's end."""

    hashes: np.ndarray
    text_of: np.ndarray
    symbols: np.ndarray
    ends: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of texts that each end in a line feed."""
    data = _LOWER[data]
    starts, stops = word_bounds(data)
    text_of = np.searchsorted(offsets, starts, "right") - 1
    kept = np.zeros(len(data) + 1, np.int8)
    np.add.at(kept, starts, 1)
    np.add.at(kept, stops, -1)
    kept = np.cumsum(kept[:-1]).astype(bool)
    hashes = RollingHash(data)(starts, stops)
    between = stops[:-1][text_of[:-1] == text_of[1:]]
    kept[between], data[between] = True, _BLANK
    kept[offsets[1:] - 1], data[offsets[1:] - 1] = True, END
    return Words(hashes, text_of, data[kept], np.cumsum(kept)[offsets[1:] - 1])


def windows(symbols: np.ndarray) -> np.ndarray:
    """Each symbol with the ``DEPTH`` before it in its text or the end of the text before, the symbol in the lowest byte."""
    before = np.concatenate([np.full(DEPTH, END, np.uint8), symbols])
    found, inside = symbols.astype(np.uint64), np.ones(len(symbols), bool)
    for k in range(1, DEPTH + 1):
        symbol = before[DEPTH - k : len(before) - k]
        found |= np.where(inside, symbol, 0).astype(np.uint64) << np.uint64(8 * k)
        inside &= symbol != END
    return found


def _counted(batches):
    """Occurrences of words (kind 0; in all and in training texts) and of windows (kind 1; in training texts)."""
    words, grams = KeyCounts(2), KeyCounts(1)

    def rows():
        for kind, counts in enumerate((words.take(), grams.take())):
            columns = [np.full(counts.shape[1], kind, np.int8), *counts[:2], counts[-1]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["kind", "key", "n", "trained"])

    for batch in batches:
        train = batch.column(1).to_numpy(zero_copy_only=False)
        first = 0
        for data, offsets in utf8_chunks(batch.column(0)):
            chosen = train[first : first + len(offsets) - 1]
            first += len(offsets) - 1
            w = split_words(data, offsets)
            words.add(w.hashes, np.ones(len(w.hashes), np.int64), chosen[w.text_of].astype(np.int64))
            learned = np.repeat(chosen, np.diff(w.ends, prepend=0))
            grams.add(found := windows(w.symbols)[learned], np.ones(len(found), np.int64))
            if words.full() | grams.full():
                yield from rows()
    yield from rows()


@dataclass
class SuffixTree:
    """An automaton over the contexts: where each symbol leads from each of them, and its log10 probability there."""

    code: np.ndarray
    leads_to: np.ndarray
    log10: np.ndarray

    def score(self, symbols: np.ndarray) -> np.ndarray:
        """Log10 probability of each symbol after those before it.

        A state depends on the last ``DEPTH`` symbols only, so long texts are scanned in stretches side by side.
        """
        width = self.leads_to.shape[1]
        leads_to, log10 = self.leads_to.ravel(), self.log10.ravel()
        padded = np.full(DEPTH - len(symbols) % -_STRETCH + len(symbols), self.code[END], np.int32)
        padded[DEPTH : DEPTH + len(symbols)] = self.code[symbols]
        steps = np.lib.stride_tricks.sliding_window_view(padded, DEPTH + _STRETCH)[::_STRETCH].T.copy()
        state, found = np.zeros(steps.shape[1], np.int32), np.empty((_STRETCH, steps.shape[1]), np.float32)
        for k, symbol in enumerate(steps):
            at = state * width + symbol
            if k >= DEPTH:
                found[k - DEPTH] = log10[at]
            state = leads_to[at]
        return found.T.ravel()[: len(symbols)].astype(float)


def grow(length: np.ndarray, context: np.ndarray, next_of: np.ndarray, symbol: np.ndarray, n: np.ndarray) -> SuffixTree:
    """A tree from contexts (by length, then value; the first is the empty one) and how often each symbol follows.

    ``next_of``: the context that each count of ``symbol`` belongs to.  Without contexts all bytes are equally likely.
    """
    seen = np.unique(np.append(symbol, END))
    code = np.full(256, len(seen), np.int32)
    code[seen] = np.arange(len(seen))
    counts = np.zeros((max(len(length), 1), len(seen) + 1))
    counts[next_of, code[symbol]] = n
    total, kinds = counts.sum(axis=1), (counts > 0).sum(axis=1)
    chance = np.empty_like(counts)
    chance[0] = (counts[0] + 0.5) / (total[0] + 128)
    leads_to = np.zeros(counts.shape, np.int32)
    bounds = np.searchsorted(length, np.arange(DEPTH + 2))
    for k in range(1, DEPTH + 1):
        nodes, shorter = slice(*bounds[k : k + 2]), slice(*bounds[k - 1 : k + 1])
        keys = context[nodes]
        if not len(keys):
            break
        suffix = bounds[k - 1] + np.searchsorted(context[shorter], keys & ((1 << 8 * (k - 1)) - 1))
        prefix = bounds[k - 1] + np.searchsorted(context[shorter], keys >> 8)
        leads_to[prefix, code[keys & 0xFF]] = np.arange(bounds[k], bounds[k + 1])
        leads_to[nodes] = leads_to[suffix]
        before, c, weight = chance[suffix], counts[nodes], kinds[nodes, None]
        own = (c + weight * before) / (total[nodes, None] + weight)
        divergence = (c * np.log(own / before)).sum(axis=1)
        is_state = divergence > kinds[nodes] * np.log(total[nodes]) / 2
        chance[nodes] = np.where(is_state[:, None], own, before)
    return SuffixTree(code, leads_to, np.log10(chance).astype(np.float32))


def fit(grams: DataFrame) -> SuffixTree:
    """A tree from counted windows (key, trained); only contexts that can become states reach the driver."""
    grams = grams.where("trained > 0")
    symbols = grams.agg(F.sum("trained")).first()[0] or 0
    parts = F.array(*(F.struct(F.lit(k).alias("length"), F.col("key").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("gram")) for k in range(DEPTH + 1)))
    parts = grams.select("trained", F.inline(parts)).groupBy("length", "gram").agg(F.sum("trained").alias("n"))
    context = F.shiftright("gram", 8)
    # A shorter text has no context of this length, which shows in its first byte.
    whole = (F.col("length") == 0) | (F.expr("shiftright(gram, 8 * length)") > 0)
    states = (
        parts.where(whole)
        .groupBy("length", context.alias("context"))
        .agg(F.collect_list(F.struct(F.col("gram").bitwiseAND(0xFF).alias("symbol"), "n")).alias("next"), F.sum("n").alias("total"))
        .where(F.col("total") * SHARE >= symbols)
        .orderBy("length", "context")
        .select("length", "context", "next")
        .toArrow()
        .combine_chunks()
    )
    following = states["next"].combine_chunks() if len(states) else pa.array([], pa.list_(pa.struct([("symbol", pa.int64()), ("n", pa.int64())])))
    flat = following.flatten()
    next_of = np.repeat(np.arange(len(following)), following.value_lengths().to_numpy(zero_copy_only=False))
    return grow(states["length"].to_numpy(), states["context"].to_numpy(), next_of, flat.field("symbol").to_numpy(), flat.field("n").to_numpy())


_SCORES = "n_tokens long, score double, log_count double, n_known double, rare array<long>"


def _scores(text: Column, tree, common) -> Column:
    def of(texts: pa.Array) -> pa.Array:
        parts = []
        for data, offsets in utf8_chunks(texts):
            w, n = split_words(data, offsets), len(offsets) - 1
            score = np.add.reduceat(tree.value.score(w.symbols), np.concatenate([[0], w.ends[:-1]]))
            (log_count, known), rare = common.value.sums(w.hashes, w.text_of, n)
            fields = [np.bincount(w.text_of, minlength=n) + 1, score, log_count, known]
            parts.append(pa.StructArray.from_arrays([*map(pa.array, fields), rare], ["n_tokens", "score", "log_count", "n_known", "rare"]))
        return pa.concat_arrays(parts)

    return F.arrow_udf(of, _SCORES)(terminated(text))


def score_texts(rows: DataFrame, text: str, train: Column) -> DataFrame:
    """``rows`` with scores of their texts, learned from the rows where ``train`` holds.

    Adds n_tokens (words and one end), n_known (those that training texts have), train_tokens, base_score
    (log10 probability by single tokens, each counted 0.1 times more) and score (that of the tree).  Null
    texts count as empty and have an end only; a null ``train`` counts as false.  Repeated rows each keep
    their row.  Without training texts every byte has the same probability.  Columns called like an added
    one are replaced.
    """
    train = F.coalesce(train, F.lit(False))
    counts = rows.select(terminated(F.col(text)).alias("text"), train.alias("train")).mapInArrow(_counted, "kind byte, key long, n long, trained long")
    counts = written(counts.groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("trained").alias("trained")), "symbol-counts")
    words = counts.where("kind = 0").select(F.col("key").alias("word"), "n", "trained")
    texts = rows.where(train).count()
    trained, distinct = words.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0)).first()
    tokens, distinct = trained + texts, distinct + (texts > 0)

    names = ["log_count", "n_known"]
    known = (F.col("trained") > 0).cast("double")
    values = words.select("word", "n", F.log10(F.col("trained") + 0.1).alias("log_count"), known.alias("n_known"))
    share = rows.sparkSession.sparkContext.broadcast
    scores = _scores(F.col(text), share(fit(counts.where("kind = 1"))), share(common_words(values, names)))
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    others = F.struct(*(c for c in rows.columns if c not in (*added, text))).alias("of")
    scored = with_rare_words(rows.select(others, scores.alias("s")).select("of", "s.*"), values, names)
    one = F.log10(F.lit(tokens + 0.1 * (distinct + 1)))
    return scored.select(
        "of.*",
        "n_tokens",
        (F.round("n_known").cast("long") + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_count") + F.log10(F.lit(texts + 0.1)) - F.col("n_tokens") * one).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's probability, learned from nine tenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, "text", ~F.col("held_out"))
