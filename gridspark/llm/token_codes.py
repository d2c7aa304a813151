"""Token ids as directly addressable codes: any token can be read without decoding its neighbours.

Ids are cut into 8-bit chunks, lowest first.  Level 0 has a chunk of every id, level 1 a chunk of
the ids that need more than 8 bits, and so on.  A bitmap beside each level marks the ids that
continue, and a directory of counts every 512 bits turns a position into its position one level up.

The table of segments is written as Parquet, so commits, retries and any store Spark can reach work
as usual.  A segment holds whole documents in ascending id order: their ids, where each ends, and
the code levels as binary columns.  Texts that are null or empty hold the end id alone; rows without
a doc_id come first; rows that share a doc_id are ordered by text.
"""

from __future__ import annotations

import functools
import os
import string
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEGMENT_IDS = 1 << 20
RANK_BITS = 512
#: Marks that may end a word; an apostrophe can begin a pre-token such as 's and is left out.
MARKS = string.punctuation.replace("'", "")
CACHED_WORDS = 500_000
WORDS_AT_ONCE = 5000
SLICE_BYTES = 4 << 20
#: Characters that stand for bytes in byte-level vocabularies, where they are not those of Latin-1.
BYTE_LETTERS = {byte: 162 + byte for byte in range(127, 161)} | {173: 323}
#: Little-endian ids by their number.
PACKED = [struct.Struct(f"<{n}I").pack for n in range(16)]
SEGMENTS = (
    "shard int, start long, doc_ids array<bigint>, ends array<int>, chunks array<binary>, more array<binary>, ranks array<binary>"
)


def _to_list(values: pa.Array) -> list:
    """``values.to_pylist()`` by way of numpy, which is several times faster."""
    return values.to_numpy(zero_copy_only=False).tolist()


class WordEncoder:
    """Encodes texts with a tokenizer whose pre-tokens never span white space, one distinct word at a time.

    Arrow finds the distinct words of some texts.  Most are letters with marks at their end.  If the
    tokenizer cuts such words there, which samples tell, their letters are encoded once for all
    marks and, where it ignores case and they are ASCII, for all cases.  Letters below U+0300, which no
    normal form changes, go straight to the tokenizer's model if samples of them all get the same ids there.

    Parts of words are remembered, the least recently seen half being dropped now and then, and a worker
    process keeps its encoder from task to task.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model  # each access to it takes a while
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.ignores_case = self._whole(["Word"]) == self._whole(["wORD"])
        self.plain_below, self.cuts_marks = "\x80", True
        letters = string.ascii_letters
        self.cuts_marks = self._agrees([letters, "Word", "tokenization", *(word + marks for word in ("it", "Été", letters) for marks in (MARKS, "..", *MARKS))])
        self.plain_below = "\u0300"
        if not self._agrees([word for c in map(chr, range(0x80, 0x300)) if c.isalpha() for word in (c, f"Se{c}or", f"{c}t{c}")]):
            self.plain_below = "\x80"

    def _agrees(self, samples: list[str]) -> bool:
        found = self._words(pa.array(samples)).to_pylist()
        self.recent.clear()
        return found == self._whole(samples)

    def _whole(self, words: list[str]) -> list[bytes]:
        """Ids of words by the tokenizer's full course."""
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        ends = (4 * np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(words)), side="right")).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _parts(self, parts: pa.Array) -> pa.Array:
        """Ids of distinct parts of words, from memory where they are known."""
        if len(self.recent) > CACHED_WORDS:
            self.older, self.recent = self.recent, {}
        parts = _to_list(parts)
        recent, older, tokenize, rest = self.recent, self.older, self.model.tokenize, []
        for part in parts:
            if part in recent:
                continue
            if (ids := older.get(part)) is None:
                plain = part.isascii()
                text = part.lower() if self.ignores_case and not plain else part
                if not text.isalpha() or not plain and max(part) >= self.plain_below:
                    rest.append(part)
                    continue
                if not plain:
                    text = text.encode().decode("latin-1").translate(BYTE_LETTERS)
                found = [token.id for token in tokenize(text)]
                ids = PACKED[len(found)](*found) if len(found) < len(PACKED) else np.array(found, "<u4").tobytes()
            recent[part] = ids
        for start in range(0, len(rest), WORDS_AT_ONCE):
            some = rest[start : start + WORDS_AT_ONCE]
            recent.update(zip(some, self._whole(some)))
        return pa.array([recent[part] for part in parts], pa.large_binary())

    def _words(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words."""
        letters = pc.ascii_rtrim(words, MARKS) if self.cuts_marks else words
        # Lower case can turn a letter into a letter and a mark, which would join the marks that follow.
        alpha = pc.and_(pc.utf8_is_alpha(letters), pc.invert(pc.match_substring(letters, "\u0130")))
        stems = pc.if_else(alpha, letters, words)
        if self.ignores_case:
            stems = pc.if_else(pc.and_(alpha, pc.string_is_ascii(stems)), pc.ascii_lower(stems), stems)
        stems = stems.dictionary_encode()
        ids = self._parts(stems.dictionary).take(stems.indices)
        marked = pc.and_(alpha, pc.not_equal(letters, words))
        marks = [word[n:] for word, n in zip(_to_list(words.filter(marked)), _to_list(pc.utf8_length(letters.filter(marked))))]
        marks = pa.array(marks, pa.string()).dictionary_encode()
        marks = self._parts(marks.dictionary).take(marks.indices)
        return pc.replace_with_mask(ids, marked, pc.binary_join_element_wise(ids.filter(marked), marks, pa.scalar(b"", pa.large_binary())))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of every text; null has none."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        ids = self._words(words.dictionary).take(words.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1, 8 * ids.offset)[split.offsets.to_numpy() - split.offsets[0].as_py()] // 4
        return [np.frombuffer(ids.buffers()[2] or b"", "<u4", b - a, 4 * a) for a, b in zip(ends.tolist(), ends[1:].tolist())]


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Chunk levels, continuation bitmaps and rank directories of unsigned ids."""
    chunks, more, ranks = [], [], []
    while True:
        rest = ids >> 8
        goes_on = rest > 0
        bits = np.packbits(goes_on, bitorder="little")
        per_block = np.add.reduceat(goes_on, np.arange(0, len(ids), RANK_BITS), dtype=np.uint32) if len(ids) else np.zeros(0, np.uint32)
        chunks.append((ids & 255).astype(np.uint8).tobytes())
        more.append(bits.tobytes())
        ranks.append(np.concatenate([[0], np.cumsum(per_block)]).astype("<u4").tobytes())
        if not goes_on.any():
            return chunks, more, ranks
        ids = rest[goes_on]


def unpack(chunks, more, ranks, start: int, end: int) -> np.ndarray:
    """The ids from ``start`` up to ``end``; reads only their chunks and at most one rank block before them."""
    ids, at, shift = np.zeros(end - start, np.uint32), np.arange(end - start), 0
    for level, bitmap, rank in zip(chunks, more, ranks):
        if start >= end:
            break
        ids[at] |= np.frombuffer(level, np.uint8, end - start, start).astype(np.uint32) << np.uint32(shift)
        block = start // RANK_BITS
        first = block * RANK_BITS // 8
        bits = np.unpackbits(np.frombuffer(bitmap, np.uint8)[first : -(-end // 8)], bitorder="little").view(bool)
        before, own = bits[: start % RANK_BITS], bits[start % RANK_BITS : end - block * RANK_BITS]
        start = int(np.frombuffer(rank, "<u4")[block]) + int(before.sum())
        end, at, shift = start + int(own.sum()), at[own], shift + 8
    return ids


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts, the last one apart, have at most ``SLICE_BYTES``."""
    if batch.num_rows:
        ends = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(), dtype=np.int64)
        cuts = [*np.flatnonzero(np.diff(ends // SLICE_BYTES, prepend=-1)).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def write_token_codes(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the segments to the folder ``path``."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        schema = pa.schema([
            ("shard", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int32())),
            ("chunks", pa.list_(pa.binary())), ("more", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary())),
        ])
        doc_ids, parts, size = [], [], 0

        def flush() -> pa.RecordBatch:
            levels = [[x] for x in pack(np.concatenate(parts))]
            ends = np.cumsum([len(p) for p in parts], dtype=np.int32)
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip([[shard], [start], [doc_ids], [ends], *levels], schema)], schema=schema)

        for batch in (part for b in batches for part in _slices(b)):
            for doc_id, ids in zip(batch.column(0), encoder.encode(batch.column(1))):
                doc_ids.append(doc_id.as_py())
                parts.append(np.append(ids, np.uint32(end_id)))
                size += len(parts[-1])
                if size >= SEGMENT_IDS:
                    yield flush()
                    start, doc_ids, parts, size = start + size, [], [], 0
        if parts:
            yield flush()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(segments, SEGMENTS).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every written document, each read by direct access."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, start, doc_ids, ends, chunks, more, ranks = (batch.column(i)[row] for i in range(7))
                levels = [[memoryview(x.as_buffer()) for x in column.values] for column in (chunks, more, ranks)]
                ends = np.asarray(ends.values)
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(unpack(*levels, a, b).astype("<u4").tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard.as_py()] * len(ends), pa.int32()), doc_ids.values, pa.array(starts + start.as_py(), pa.int64()),
                     pa.array(ends - starts, pa.int64()), pa.array(sums, pa.int64())],
                    ["shard", "doc_id", "own_start", "n_tokens", "ids_crc32"],
                )

    found = spark.read.schema(SEGMENTS).parquet(path)
    rows = found.mapInArrow(documents, "shard int, doc_id long, own_start long, n_tokens long, ids_crc32 long")
    # One row per shard: how many ids all earlier shards hold.
    shards = found.groupBy("shard").agg(F.max(F.col("start") + F.element_at("ends", -1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return rows.join(shards.select("shard", before.alias("before")), "shard").select(
        "doc_id", (F.col("before") + F.col("own_start")).alias("start"), "n_tokens", "ids_crc32")
