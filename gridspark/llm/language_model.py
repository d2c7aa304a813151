"""Score texts with an n-gram model learned from the training documents, walked as a backoff automaton.

States are the known contexts.  From a state, a word that followed it in training has an arc with
its smoothed log-probability; any other word takes the failure arc, which adds the state's weight
and leads to the next shorter context.  One walk over a text carries the state and adds up.

With counts c and strength k the smoothing is p(w | h) = (c(hw) + k p(w | h')) / (c(h) + k), where h'
is h without its first word, and p(w) = (c(w) + 1) / (N + V + 1): a proper distribution with one
share for unknown words.  The failure arc of h therefore weighs k / (c(h) + k).

The model never stands in one place.  Each block of documents asks for the n-grams it contains, the
counts are summed by n-gram over all blocks, and every block gets its own answers back, so memory
does not grow with the corpus or its vocabulary and common n-grams travel once per block.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.blocks import by_part, into_blocks, pack_sorted, unpack_sorted
from gridspark.llm.words import lower_words

ORDER, STRENGTH = 2, 200.0
START, END = np.uint64(1), np.uint64(2)
MIX = np.uint64(0x9E3779B97F4A7C15)


def is_held_out(doc_id: int | None) -> bool:
    """Every seventh document, by checksum of its id, is kept from training; rows without an id train."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % 7 == 2


class Grams:
    """The n-grams of a block: distinct keys, how often training documents hold them, and each token's keys."""

    def __init__(self, table: pa.Table, order: int):
        self.ids = table["doc_id"].to_pylist()
        tokens, ends, at = [np.zeros(0, np.uint64)], [], 0
        for text in table["text"]:
            words = lower_words(text.as_py())
            tokens.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
            at += len(words) + 2
            ends.append(at)
        self.ends = np.array(ends, np.int64)
        starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)
        word = np.empty(at, np.uint64)
        inner = np.ones(at, bool)
        inner[starts], inner[self.ends - 1] = False, False
        word[inner], word[starts], word[self.ends - 1] = np.concatenate(tokens), START, END
        place = np.arange(at) - np.repeat(starts, self.ends - starts)
        train = np.repeat([not is_held_out(i) for i in self.ids], self.ends - starts)
        self.held_out = [is_held_out(i) for i in self.ids]
        keys, self.order = [word], order
        for m in range(1, order):  # an n-gram is the one before it, mixed with the next word; none crosses a start
            longer = np.zeros(at, np.uint64)
            longer[1:] = (keys[-1][:-1] ^ keys[-1][:-1] >> np.uint64(31)) * MIX + word[1:] + np.uint64(m)
            longer[place < m] = 0
            keys.append(longer)
        self.distinct, self.of = np.unique(np.concatenate(keys), return_inverse=True)
        self.of = self.of.reshape(order, at)
        self.counts = np.bincount(self.of[:, train].ravel(), minlength=len(self.distinct))


def _probabilities(grams: Grams, counts: np.ndarray, at: np.ndarray, m: int, strength: float, total: float) -> np.ndarray:
    """p(token | the m tokens before it) at the given places."""
    if m == 0:
        return (counts[grams.of[0, at]] + 1) / total
    lower = _probabilities(grams, counts, at, m - 1, strength, total)
    return (counts[grams.of[m, at]] + strength * lower) / (counts[grams.of[m - 1, at - 1]] + strength)


NO_ARC = 1.0  # log-probabilities are never positive


def automaton(grams: Grams, counts: np.ndarray, strength: float, total: float) -> tuple[list[float], list[float]]:
    """For each n-gram of a block: the log-probability of its arc (or NO_ARC), and its failure weight as a context."""
    arcs, weights = np.full(len(counts), NO_ARC), np.zeros(len(counts))
    for m in range(grams.order):
        keys, at = np.unique(grams.of[m], return_index=True)
        known = (counts[keys] > 0) & (grams.distinct[keys] != 0)
        if m + 1 < grams.order:
            weights[keys[known]] = np.log10(strength / (counts[keys[known]] + strength))
        known &= grams.distinct[keys] != START
        arcs[keys[known]] = np.log10(_probabilities(grams, counts, at[known], m, strength, total))
    return arcs.tolist(), weights.tolist()


def walk(keys: list[list[int]], arcs: list[float], weights: list[float], unknown: float) -> float:
    """Log-probability of one text; ``keys[m][i]`` is the (m+1)-gram that ends at token i, token 0 the start."""
    longest = len(keys) - 1
    score, held = 0.0, min(1, longest)
    for i in range(1, len(keys[0])):
        while (arc := arcs[keys[held][i]]) > 0 and held:
            score += weights[keys[held - 1][i - 1]]
            held -= 1
        if arc > 0:
            score += unknown
        else:
            score += arc
            if held < longest:
                held += 1
    return score


def training_totals(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[int, int]:
    """Number of training tokens and of distinct ones; each document ends with one end token."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def words(batches):
        for batch in batches:
            texts = [lower_words(t.as_py()) for i, t in zip(batch.column(0).to_pylist(), batch.column(1)) if not is_held_out(i)]
            n = sum(map(len, texts)) + len(texts)
            distinct = set().union(*texts)
            keys = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
            rows = [(p, keys[at].tobytes(), 0) for p, at in by_part((keys % np.uint64(parts)).astype(np.int64), parts)] + [(0, b"", n)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.int64()))], ["part", "keys", "n"])

    def count(table: pa.Table) -> pa.Table:
        distinct = np.unique(np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64))
        return pa.table({"n": [sum(table["n"].to_pylist())], "v": [len(distinct)]})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(words, "part int, keys binary, n long")
    n, v = rows.groupBy("part").applyInArrow(count, "n long, v long").agg(F.sum("n"), F.sum("v")).first()
    return n or 0, (v or 0) + bool(n)


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER, strength: float = STRENGTH) -> DataFrame:
    """One row per document: held_out, n_tokens, n_known, train_tokens, base_score (single words only) and score.

    Scores are log10 probabilities of the whole text and its end.  Null texts count as empty.
    """
    n, v = training_totals(docs, id_col, text_col)
    total = float(n + v + 1)
    dealt, parts = into_blocks(docs, id_col, text_col)

    def asked(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        g = Grams(table, order)
        rows = [(p, key[0].as_py(), pack_sorted(g.distinct[at]), g.counts[at].astype(np.int32).tobytes()) for p, at in by_part((g.distinct % np.uint64(parts)).astype(np.int64), parts)]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], ["part", "block", "keys", "counts"])

    def summed(table: pa.Table) -> pa.Table:
        keys = [unpack_sorted(x) for x in table["keys"].to_pylist()]
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int32)
        distinct, of = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(of, counts, len(distinct)).astype(np.int64)[of]
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        return pa.table({"part": table["part"], "block": table["block"], "sums": pa.array([s.tobytes() for s in np.split(sums, cuts)], pa.binary())})

    kinds = [("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]

    def scored(texts: pa.Table, answers: pa.Table) -> pa.Table:
        g = Grams(texts, order)
        sums, counts = dict(zip(answers["part"].to_pylist(), answers["sums"].to_pylist())), np.zeros(len(g.distinct), np.int64)
        for p, at in by_part((g.distinct % np.uint64(parts)).astype(np.int64), parts):
            counts[at] = np.frombuffer(sums[p], np.int64)
        arcs, weights = automaton(g, counts, strength, total)
        rows, a, unknown = [], 0, -float(np.log10(total))
        for doc_id, held_out, b in zip(g.ids, g.held_out, g.ends.tolist()):
            c = counts[g.of[0, a + 1 : b]]
            rows.append((doc_id, held_out, b - a - 1, int((c > 0).sum()), n, float(np.log10((c + 1) / total).sum()), walk(g.of[:, a:b].tolist(), arcs, weights, unknown)))
            a = b
        return pa.table([pa.array(c, t) for c, (_, t) in zip(list(zip(*rows)) or [[]] * len(kinds), kinds)], [k for k, _ in kinds])

    by_block = dealt.groupBy("block")
    answers = by_block.applyInArrow(asked, "part int, block int, keys binary, counts binary").groupBy("part").applyInArrow(summed, "part int, block int, sums binary")
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(
        scored, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
