"""Token alignment and suffix-tree scores against plain versions; all texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendwise.llm import alignment, suffix_tree

RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choice("aabcdeéAT") for _ in range(RANDOM.randint(1, 6))) for _ in range(60)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


TEXTS = [
    None, "", " ", "  two  blanks ", "a\n b\t\nc \n", "  x    y", "odd ▁ mark", "😀 中文字 é ﬁn", "<|endoftext|> </s> <unk>", "\x00 zero",
    "same words same words", "same words same words", "it's 12½ \r\n!!", "x" * 3000, prose(3000), *(prose(RANDOM.randint(5, 60)) for _ in range(40)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, score int").repartition(3)


def token_ranges(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = [sum(map(len, tokens[: k + 1])) for k in range(len(tokens))]
    return list(zip([0, *ends], ends, strict=False))


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """Encodes whole texts and looks at the bytes of every token."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = Path(os.environ["TOKENIZER_DIR"])
    a_model = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=str(folder / "piece_bpe_32k.model"))
    letters = alignment._byte_letters()
    every, pairs = [], Counter()
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a]
        b_names = [b_model.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(n[3:5], 16)]) if re.fullmatch("<0x..>", n) else n.replace("▁", " ").encode() for n in b_names]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            every.append(([], [], [], []))
            continue
        a_at, b_at = token_ranges(a_bytes), token_ranges(b_bytes)
        links, first = [], 0
        for i, (s, e) in enumerate(a_at):
            while b_at[first][1] <= s:
                first += 1
            j = first
            while j < len(b) and b_at[j][0] < e:
                links.append((a[i], b[j]))
                j += 1
        pairs.update(links)
        every.append((a, b, sorted({e for _, e in a_at} & {e for _, e in b_at}), links, a_at, b_at))
    highest = {}
    for (_, b), n in pairs.items():
        highest[b] = max(n, highest.get(b, 0))
    out = []
    for a, b, ends, links, *ranges in every:
        groups, before = [], 0
        for end in ends:
            sides = [[i for i, (s, _) in zip(ids, at, strict=True) if before <= s < end] for ids, at in zip((a, b), ranges, strict=True)]
            groups.append("|".join(",".join(map(str, side)) for side in sides))
            before = end
        best = sum(pairs[link] == highest[link[1]] for link in links)
        out.append((len(a), len(b), len(ends), len(links), best, sum(pairs[link] for link in links), ";".join(groups)))
    return out


def test_alignment_matches_whole_texts(docs):
    files = [Path(os.environ["TOKENIZER_DIR"], name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    got = {r.doc_id: tuple(r)[2:] for r in alignment.align_texts(docs, "text", *files).collect()}
    for i, want in enumerate(plain_alignment(TEXTS)):
        assert got[i] == want, TEXTS[i]
    assert got[0] == (0, 0, 0, 0, 0, 0, "")
    assert alignment.align_texts(docs.limit(0), "text", *files).count() == 0


def test_common_words_stay_known(monkeypatch):
    files = tuple(Path(os.environ["TOKENIZER_DIR"], name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligner, aligned = alignment._aligner(*files), []
    monkeypatch.setattr(alignment, "_REMEMBERED", 3)
    monkeypatch.setattr(aligner, "align", lambda words: aligned.extend(words) or alignment.Aligner.align(aligner, words))
    known = alignment._KnownWords(aligner)
    first = known(["common rare0 scarce0"])[0][0]
    assert all(known([f"common rare{i} scarce{i}"])[0][0] == first for i in range(1, 9))
    assert aligned.count(" common") == 1
    assert len(known._known) + len(known._before) < 12


def plain_scores(texts: list[str | None], train: list[bool]) -> list[tuple[float, float]]:
    """(base, score) of each text from dictionaries of contexts."""
    lower = {c: c + 32 for c in range(65, 91)} | {0: 1}
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)) for t in texts]
    known = Counter(w for ws, t in zip(words, train, strict=True) if t for w in [*ws, None])
    n, v = known.total(), len(known)
    follow: dict[bytes, Counter] = {b"": Counter()}
    end = bytes([suffix_tree.END])
    for ws, t in zip(words, train, strict=True):
        symbols = end + " ".join(ws).encode() + end
        for i in range(1, len(symbols) if t else 0):
            for k in range(min(i, suffix_tree.DEPTH) + 1):
                follow.setdefault(symbols[i - k : i], Counter())[symbols[i]] += 1
    total = follow[b""].total()
    states: dict[bytes, Counter | None] = {}

    def chance(context: bytes, symbol: int) -> float:
        while context not in states:
            context = context[1:]
        c = follow[context]
        if not context:
            return (c[symbol] + 0.5) / (total + 128)
        return (c[symbol] + len(c) * chance(context[1:], symbol)) / (c.total() + len(c))

    states[b""] = follow[b""]
    for context in sorted(follow, key=len)[1:]:
        c = follow[context]
        if c.total() * suffix_tree.SHARE < total:
            continue
        shorter = {s: chance(context[1:], s) for s in c}
        worth = sum(x * math.log((x + len(c) * shorter[s]) / (c.total() + len(c)) / shorter[s]) for s, x in c.items())
        if worth > len(c) * math.log(c.total()) / 2:
            states[context] = c
    out = []
    for ws in words:
        base = sum(math.log10((known[w] + 0.1) / (n + 0.1 * (v + 1))) for w in [*ws, None])
        symbols = end + " ".join(ws).encode() + end
        out.append((base, sum(math.log10(chance(symbols[max(0, i - suffix_tree.DEPTH) : i], symbols[i])) for i in range(1, len(symbols)))))
    return out


def test_scores_match_plain_tree(docs):
    train = [i % 4 > 0 for i in range(len(TEXTS))]
    rows = {r.doc_id: r for r in suffix_tree.score_texts(docs, "text", F.col("doc_id") % 4 > 0).collect()}
    for i, (base, score) in enumerate(plain_scores(TEXTS, train)):
        assert rows[i].base_score == pytest.approx(base, rel=1e-9)
        assert rows[i].score == pytest.approx(score, rel=1e-5), TEXTS[i]
    assert rows[0].n_tokens == 1 and rows[10].n_tokens == 5


def test_scores_without_training_texts(docs):
    row = suffix_tree.score_texts(docs, "text", F.lit(None).cast("boolean")).where("doc_id = 10").first()
    assert (row.n_known, row.train_tokens) == (0, 0) and row.base_score == pytest.approx(0)
    assert row.score == pytest.approx(-math.log10(256) * (len(TEXTS[10]) + 1), rel=1e-5)
    assert suffix_tree.score_texts(docs.limit(0), "text", F.lit(True)).count() == 0


def test_tree_beats_single_words_on_new_texts(spark):
    """Word order matters in these texts, which single words can't tell."""
    def chained() -> str:
        k, out = RANDOM.randrange(60), []
        for _ in range(80):
            out.append(WORDS[k])
            k = (k + 1) % 60 if RANDOM.random() < 0.9 else RANDOM.randrange(60)
        return " ".join(out)

    texts = spark.createDataFrame([(i, chained()) for i in range(400)], "doc_id long, text string")
    held_out = suffix_tree.score_texts(texts, "text", F.col("doc_id") % 4 > 0).where("doc_id % 4 = 0")
    base, score = held_out.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.8 * base


def test_crc_decides_what_is_held_out(spark, tmp_path):
    spark.createDataFrame([(i, "a b") for i in range(60)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in suffix_tree.document_scores(spark, str(tmp_path)).collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 10 == 0)
