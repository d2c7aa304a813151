"""SentencePiece encoding and decoding as a lattice of pieces.

No piece runs from a letter into a following space, so a text falls apart into words (spaces in front
included) that are encoded alone.  The distinct words of a batch are exploded into all substrings no
longer than the longest piece; these are equi-joined with the piece table, and the matches are the
edges of one lattice per word.  A fold over each lattice leaves one path: the best-scoring one
(Viterbi) for unigram models, the one that merging best pairs first arrives at for BPE models, whose
scores are merge ranks.  Characters without a piece of their own become byte pieces.

Every step works on whole arrays of words inside the task that holds their texts.  Nothing is
shuffled, and the piece table has a fixed size, set by the model file.  Words of more than
``LATTICE_CHARS`` characters (scripts without spaces, addresses, data) are first cut wherever no piece
lies across, which changes no path; parts that stay long are folded one at a time.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

SPACE = "▁"
LATTICE_CHARS = 64
LATTICE_WORDS = 4096
CUT_CHARS = 1 << 16
CACHED_WORDS = 300_000
TEXT_BYTES = 4 << 20
BPE = 2
WORD = re.compile(" +[^ ]*")
BASE = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.iinfo(np.int32).max


class PieceTable:
    """Pieces with ids and scores, ready to be joined by hash; spaces are plain spaces here."""

    def __init__(self, pieces: list[tuple[str, int, float]], byte_zero: int, merges: bool):
        self.byte_zero, self.merges = byte_zero, merges
        self.longest = max(len(p) for p, _, _ in pieces)
        chars = np.array([p for p, _, _ in pieces], f"<U{self.longest}").view(np.uint32).reshape(len(pieces), -1)
        lengths = np.array([len(p) for p, _, _ in pieces])
        keys = np.zeros(len(pieces), np.uint64)
        for n in range(self.longest):
            keys = np.where(n < lengths, keys * BASE + chars[:, n] + np.uint64(1), keys)
        order = np.argsort(keys)
        self.keys, self.chars, self.lengths = keys[order], chars[order], lengths[order]
        self.ids = np.array([i for _, i, _ in pieces], np.int32)[order]
        self.scores = np.array([s for _, _, s in pieces])[order]
        self.unknown = self.scores.min() - 10
        self.ranks = np.unique(-self.scores, return_inverse=True)[1].astype(np.int32)
        self.seen = np.zeros(1 << 20, bool)  # whether any key starts with these 20 bits
        self.seen[self.keys >> np.uint64(44)] = True

    def lattice(self, chars: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Row in the table (or -1) of each word's substring by word, start and number of characters."""
        words, width = chars.shape
        found = np.full((words, width + 1, self.longest + 1), -1, np.int32)
        keys = np.zeros((words, width + 1), np.uint64)
        for n in range(1, min(self.longest, width) + 1):
            keys = keys[:, :-1] * BASE + chars[:, n - 1 :] + np.uint64(1)
            word, start = np.nonzero(self.seen[keys >> np.uint64(44)] & (np.arange(n, width + 1) <= lengths[:, None]))
            key = keys[word, start]
            row = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            same = (self.keys[row] == key) & (self.lengths[row] == n)
            for i in range(n):  # equal hashes are not taken for equal text
                same &= self.chars[row, i] == chars[word, start + i]
            found[word[same], start[same], n] = row[same]
        return found

    def merged(self, lattice: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Where the piece that starts at each position ends (0 inside a piece) after merging best pairs first, the left one of equals."""
        words, width = lattice.shape[0], lattice.shape[1] - 1
        ends = np.tile(np.arange(1, width + 2), (words, 1))
        starts = np.maximum(ends - 2, 0)  # of the piece that ends at each position

        def rank(word, start, end):
            row = lattice[word, start, np.minimum(end - start, self.longest)]
            return np.where((row >= 0) & (end <= lengths[word]) & (end - start <= self.longest), self.ranks[row], NEVER)

        word = np.arange(words)
        pairs = rank(word[:, None], np.arange(width)[None, :], np.arange(2, width + 2)[None, :])
        pairs = np.concatenate([pairs, np.full((words, 1), NEVER)], 1)
        while True:
            own = pairs[word]
            left = own.argmin(1)
            more = own[np.arange(len(word)), left] < NEVER
            word, left = word[more], left[more]
            if not len(word):
                return ends
            middle = ends[word, left]
            end = ends[word, middle]
            ends[word, left], ends[word, middle], starts[word, end] = end, 0, left
            before = starts[word, left]
            pairs[word, middle] = NEVER
            pairs[word, before] = rank(word, before, end)
            pairs[word, left] = rank(word, left, ends[word, end])  # after the line above, which names this piece if none is before it

    def merged_alone(self, lattice: np.ndarray, length: int) -> np.ndarray:
        """``merged`` for one long word: waiting pairs stand in a heap, so time grows little faster than the word."""
        ranks = np.where(lattice >= 0, self.ranks[lattice], NEVER)
        ends, starts = list(range(1, len(lattice) + 1)), list(range(-1, len(lattice)))  # starts: of the piece that ends at each position

        def pair(left, end):
            return (ranks.item(left, end - left), left, ends[left], end) if end - left <= self.longest else (NEVER,)

        waiting = [p for i in range(length - 1) if (p := pair(i, i + 2))[0] < NEVER]
        heapq.heapify(waiting)
        while waiting:
            _, left, middle, end = heapq.heappop(waiting)
            if ends[left] != middle or ends[middle] != end:
                continue  # one of the two has been merged with another since
            ends[left], ends[middle], starts[end] = end, 0, left
            if left and (p := pair(starts[left], end))[0] < NEVER:
                heapq.heappush(waiting, p)
            if end < length and (p := pair(left, ends[end]))[0] < NEVER:
                heapq.heappush(waiting, p)
        return np.array(ends)

    def best_path(self, lattice: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Where the piece that starts at each position of the best-scoring path ends (0 elsewhere); of equals, the longer last piece."""
        words, width = lattice.shape[0], lattice.shape[1] - 1
        best, taken = np.zeros((words, width + 1)), np.zeros((words, width + 1), np.int64)
        for end in range(1, width + 1):
            best[:, end] = -np.inf
            for n in range(1, min(end, self.longest) + 1):
                row = lattice[:, end - n, n]
                score = best[:, end - n] + np.where(row >= 0, self.scores[row], self.unknown if n == 1 else -np.inf)
                better = (score >= best[:, end]) & (score > -np.inf)
                best[better, end], taken[better, end] = score[better], n
        ends, word, at = np.zeros((words, width + 1), np.int64), np.arange(words), lengths.copy()
        while len(word := word[at[word] > 0]):
            start = at[word] - taken[word, at[word]]
            ends[word, start] = at[word]
            at[word] = start
        return ends

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        by_length = sorted(range(len(words)), key=lambda i: len(words[i]))
        short = sum(len(w) <= LATTICE_CHARS for w in words)
        for own in [*(by_length[a : min(a + LATTICE_WORDS, short)] for a in range(0, short, LATTICE_WORDS)), *([i] for i in by_length[short:])]:
            lengths = np.array([len(words[i]) for i in own])
            chars = np.array([words[i] for i in own], f"<U{lengths[-1]}").view(np.uint32).reshape(len(own), -1)
            lattice = self.lattice(chars, lengths)
            if self.merges and lengths[-1] > LATTICE_CHARS:
                ends = self.merged_alone(lattice[0], int(lengths[0]))[None]
            else:
                ends = (self.merged if self.merges else self.best_path)(lattice, lengths)
            word, start = np.nonzero((ends > 0) & (np.arange(ends.shape[1]) < lengths[:, None]))
            row = lattice[word, start, ends[word, start] - start]
            lone = [chr(c).encode("utf-8", "surrogatepass") for c in chars[word[row < 0], start[row < 0]]]
            number = np.ones(len(row), np.int64)
            number[row < 0] = [len(b) for b in lone]
            ids = np.repeat(self.ids[row], number)
            ids[np.repeat(row < 0, number)] = np.frombuffer(b"".join(lone), np.uint8).astype(np.int32) + self.byte_zero
            cuts = (4 * np.cumsum(np.bincount(word, number, len(own)))).astype(np.int64).tolist()
            data = ids.astype("<i4").tobytes()
            for i, begin, end in zip(own, [0, *cuts], cuts):
                out[i] = data[begin:end]
        return out

    def parts(self, word: str) -> list[str]:
        """A long word cut at every place that no piece lies across."""
        crossed = np.zeros(len(word) + 1, np.int64)
        for a in range(0, len(word), CUT_CHARS):
            chars = np.array([word[a : a + CUT_CHARS + self.longest]]).view(np.uint32).reshape(1, -1)
            _, start, n = np.nonzero(self.lattice(chars, np.array([chars.shape[1]])) >= 0)
            np.add.at(crossed, a + start + 1, 1)
            np.add.at(crossed, a + start + n, -1)
        cuts = [0, *(np.flatnonzero(np.cumsum(crossed)[1:-1] == 0) + 1).tolist(), len(word)]
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode_long(self, words: list[str]) -> list[bytes]:
        """``encode`` for words of any length."""
        cut = [self.parts(w) for w in words]
        distinct = list(set().union(*cut))
        known = dict(zip(distinct, self.encode(distinct)))
        return [b"".join(map(known.__getitem__, parts)) for parts in cut]


def read_pieces(model: str) -> PieceTable:
    """All pieces of a model file that can stand in a text."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    with open(model, "rb") as f:
        merges = sentencepiece_model_pb2.ModelProto.FromString(f.read()).trainer_spec.model_type == BPE
    p = sentencepiece.SentencePieceProcessor(model_file=model)
    plain = [i for i in range(p.vocab_size()) if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i))]
    return PieceTable([(p.id_to_piece(i).replace(SPACE, " "), i, p.get_score(i)) for i in plain], p.piece_to_id("<0x00>"), merges)


def encode_documents(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", *more: Column) -> DataFrame:
    """``(doc_id, ids, *more)`` per row; texts that are null or empty have no ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = read_pieces(model), {}

        def encode_texts(texts: list[str]) -> list[bytes]:
            words = [WORD.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
            distinct = set().union(*words)
            if new := [w for w in distinct if w not in known]:
                if len(known) + len(new) > CACHED_WORDS:
                    known.clear()
                    new = list(distinct)
                short = [w for w in new if len(w) <= LATTICE_CHARS]
                known.update(zip(short, table.encode(short)))
                long = [w for w in new if len(w) > LATTICE_CHARS]
                known.update(zip(long, table.encode_long(long)))
            return [b"".join(map(known.__getitem__, w)) for w in words]

        for batch in batches:
            sizes = np.cumsum([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column(1)])
            cuts = np.flatnonzero(np.diff(sizes // TEXT_BYTES, prepend=0, append=-1))  # slices of whole texts
            for a, b in zip([0, *cuts], cuts):
                if a < b:
                    part = batch.slice(a, b - a)
                    found = encode_texts([t or "" for t in part.column(1).to_pylist()])
                    offsets = np.cumsum([0] + [len(x) // 4 for x in found]).astype(np.int32)
                    ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), "<i4")))
                    yield pa.RecordBatch.from_arrays([part.column(0), ids, *part.columns[2:]], schema.names)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *more)
    schema = StructType([rows.schema[0], StructField("ids", ArrayType(IntegerType())), *rows.schema[2:]])
    return rows.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the text of its ids: pieces looked up by id, bytes joined, spaces restored."""
    import sentencepiece

    p = sentencepiece.SentencePieceProcessor(model_file=model)
    table = [bytes([int(s[3:5], 16)]) if p.is_byte(i) else s.replace(SPACE, " ").encode() for i, s in enumerate(p.id_to_piece(list(range(p.vocab_size()))))]

    def decode(batches):
        for batch in batches:
            texts = []
            for row in batch.column("ids"):
                ids = row.values.to_numpy().tolist() if row.is_valid else []
                texts.append(b"".join(map(table.__getitem__, ids)).decode("utf-8", "replace")[1:])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("decoded", StringType())]))
