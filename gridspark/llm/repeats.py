"""Remove passages that an earlier document already has, by suffix sorting.

Every string of ``length`` bytes is marked by the smallest hash among its inner k-byte strings, so
equal strings carry equal marks wherever they stand.  Neighbouring strings mostly share a mark and
travel as one segment of text.  Where a common passage begins or ends, the text around it differs from
document to document, and one mark gathers ever more distinct segments; a phrase repeated without end
makes segments of any length.  Strings under such crowded marks are marked one by one with a hash of
all their bytes instead, which only equal strings share.
The marks split the corpus-wide suffix array into independent parts:

1. each block of documents reports its distinct marks, and learns which are known elsewhere too;
2. blocks send the segments under shared marks, equal segments once per block, dealt by mark;
3. each part sorts its suffixes and finds, for equal strings, the smallest doc_id that has them;
4. blocks remove the bytes whose strings belong to a smaller doc_id.

Suffixes are merge-sorted.  Two of them are compared by binary search for their common extension
with polynomial prefix hashes; strings found equal are then compared byte by byte, and a collision
repeats the sort with another base.

Blocks and parts grow in number with the corpus, not in size.  The text is shuffled once, by block,
and that exchange serves all three passes over it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridspark.llm.blocks import by_part, into_blocks, pack_sorted, unpack_sorted

LENGTH, MARK = 50, 20
CHUNK = 1 << 17
CROWD, SAMPLE = 1 << 15, 64  # strings in distinct segments that crowd a mark, estimated from one document in SAMPLE
NO_ID = np.iinfo(np.int64).max
CROWD_BITS, BUCKET_BITS = 26, 15  # crowded marks are known by their last bits; Spark builds bitmaps of 2^15 bits
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def marks(text: np.ndarray, length: int = LENGTH, k: int = MARK) -> np.ndarray:
    """For each start of a ``length``-byte string, the smallest mixed hash of its k-byte strings."""
    out = []
    for at in range(0, max(0, len(text) - length + 1), CHUNK):
        part = text[at : at + CHUNK + length - 1].astype(np.uint64) + np.uint64(1)
        whole, done, base, span, power = None, 0, BASES[0], 1, part
        while done < k:  # the hash of k bytes from hashes of 1, 2, 4, ... bytes
            if k & span:
                if whole is None:
                    whole = power
                else:
                    n = len(power) - done
                    whole = whole[:n] * np.uint64(pow(base, span, 1 << 64)) + power[done:]
                done += span
            power = power[:-span] * np.uint64(pow(base, span, 1 << 64)) + power[span:] if done < k else power
            span *= 2
        whole = whole ^ (whole >> np.uint64(32))
        whole *= np.uint64(BASES[1])
        whole ^= whole >> np.uint64(29)
        width, have = length - k + 1, 1
        while have * 2 <= width:
            whole = np.minimum(whole[:-have], whole[have:])
            have *= 2
        if rest := width - have:
            whole = np.minimum(whole[:-rest], whole[rest:])
        out.append(whole)
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def string_hashes(text: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Mixed hashes of the whole strings at ``starts``."""
    whole = np.zeros(len(starts), np.uint64)
    for i in range(length):
        whole = whole * np.uint64(BASES[2]) + text[starts + i] + np.uint64(1)
    whole = (whole ^ (whole >> np.uint64(32))) * np.uint64(BASES[1])
    return whole ^ (whole >> np.uint64(29))


class CrowdedMarks:
    """A set of marks as one bit for each value of their last ``CROWD_BITS`` bits: at most 8 MB for any corpus.

    A mark that shares these bits with a crowded one counts as crowded everywhere, which changes how
    its strings travel but not what is found.
    """

    def __init__(self, bitmaps: dict[int, bytes]):
        self.slot = np.zeros(1 << CROWD_BITS - BUCKET_BITS, np.int64)  # slot 0: no mark of the bucket is crowded
        self.slot[list(bitmaps)] = np.arange(1, len(bitmaps) + 1)
        self.bits = np.frombuffer(b"".join([bytes(1 << BUCKET_BITS - 3), *bitmaps.values()]), np.uint8)

    def has(self, mark: np.ndarray) -> np.ndarray:
        last = (mark & np.uint64((1 << CROWD_BITS) - 1)).astype(np.int64)
        byte = self.bits[(self.slot[last >> BUCKET_BITS] << BUCKET_BITS - 3) + ((last & (1 << BUCKET_BITS) - 1) >> 3)]
        return (byte >> (last & 7) & 1).astype(bool)


class Block:
    """The documents of one block in ascending id order, end to end (rows without an id last)."""

    def __init__(self, table: pa.Table):
        ids = table["doc_id"].to_pylist()
        texts = [t or b"" for t in table["text"].cast(pa.binary()).to_pylist()]
        rows = sorted(zip((NO_ID if i is None else i for i in ids), texts, range(len(ids))))
        self.ids = np.array([i for i, _, _ in rows], np.int64)
        self.ends = np.cumsum([len(t) for _, t, _ in rows], dtype=np.int64)
        self.text = b"".join(t for _, t, _ in rows)
        self.rows = [r for _, _, r in rows]
        self.bytes = np.frombuffer(self.text, np.uint8)

    def segments(self, crowded: CrowdedMarks | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Mark, first string, number of strings and document (by place in the block) of each segment, in text order.

        Strings under the ``crowded`` marks are segments of their own.
        """
        mark = marks(self.bytes)
        doc = np.repeat(np.arange(len(self.ids), dtype=np.int32), np.diff(self.ends, prepend=0))[: len(mark)]
        inside = np.flatnonzero(np.arange(len(mark)) + LENGTH <= self.ends[doc]) if len(mark) else np.zeros(0, np.int64)
        mark, doc = mark[inside], doc[inside]
        new = np.ones(len(inside), bool)
        new[1:] = (mark[1:] != mark[:-1]) | (doc[1:] != doc[:-1])
        first = np.flatnonzero(new)
        mark, start, count, doc = mark[first], inside[first], np.diff(first, append=len(inside)), doc[first]
        if not crowded:
            return mark, start, count, doc
        single = crowded.has(mark)
        times = np.where(single, count, 1)
        of = np.repeat(np.arange(len(mark)), times)
        start = start[of] + np.arange(len(of)) - np.repeat(np.cumsum(times) - times, times)
        mark, count, doc, single = mark[of], np.where(single, 1, count)[of], doc[of], single[of]
        mark[single] = string_hashes(self.bytes, start[single])
        return mark, start, count, doc


def crowded_marks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> CrowdedMarks:
    """The marks whose distinct segments hold about ``CROWD`` strings or more."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = Block(pa.Table.from_batches([batch]))
            mark, start, count, _ = block.segments()
            ends = string_hashes(block.bytes, start) * np.uint64(BASES[3]) + string_hashes(block.bytes, start + count - 1)
            distinct = np.unique(np.stack([mark, ends, count.astype(np.uint64)], 1), axis=0).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in distinct.T], ["mark", "segment", "strings"])

    sample = docs.where(F.pmod(F.xxhash64(id_col, F.lit("crowd")), F.lit(SAMPLE)) == 0)
    found = sample.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(segments, "mark long, segment long, strings long")
    crowded = found.distinct().groupBy("mark").agg(F.sum("strings").alias("strings")).where(F.col("strings") * SAMPLE >= CROWD)
    last = F.col("mark").bitwiseAND(F.lit((1 << CROWD_BITS) - 1))
    bitmaps = crowded.groupBy(F.shiftright(last, BUCKET_BITS).alias("bucket")).agg(
        F.bitmap_construct_agg(last.bitwiseAND(F.lit((1 << BUCKET_BITS) - 1))).alias("bits"))
    return CrowdedMarks({r["bucket"]: bytes(r["bits"]) for r in bitmaps.collect()})


def common_extension(prefix, powers, a, b, most: int) -> np.ndarray:
    """Length of the common beginning, up to ``most``, of the strings at a and b."""
    same = np.full(len(a), most)
    differ = np.flatnonzero(prefix[a + most] - prefix[a] * powers[most] != prefix[b + most] - prefix[b] * powers[most])
    x, y, found, step = a[differ], b[differ], np.zeros(len(differ), np.int64), 1 << (most.bit_length() - 1)
    while step:
        equal = prefix[x + step] - prefix[x] * powers[step] == prefix[y + step] - prefix[y] * powers[step]
        grown = step * equal
        x, y, found, step = x + grown, y + grown, found + grown, step >> 1
    same[differ] = np.minimum(found, most - 1)
    return same


def sort_suffixes(text: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at ``starts`` within each group by their first ``length`` bytes, and which equal the one before."""
    padded = np.concatenate([text, np.zeros(2 * length + 64, np.uint8)])
    eight = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))  # the eight bytes from each position
    first = eight[starts].astype(np.uint64)
    begin = np.lexsort((first, group))
    for base in BASES:
        powers = np.array([pow(base, i, 1 << 64) for i in range(length + 64)], np.uint64)
        prefix = _prefix_hashes(padded, base)
        order = begin.copy()
        g, f = group[order], first[order]
        new = np.ones(len(order), bool)
        new[1:] = (g[1:] != g[:-1]) | (f[1:] != f[:-1])
        low = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        high = np.append(np.flatnonzero(new), len(order))[np.cumsum(new)]
        width = 1
        while True:
            at = np.flatnonzero(high - low > width)  # suffixes whose first eight bytes are not enough
            if not len(at):
                break
            pair = low[at] + (at - low[at]) // (2 * width) * (2 * width)
            left = at < pair + width
            lo = np.where(left, np.minimum(pair + width, high[at]), pair)
            hi = np.where(left, np.minimum(pair + 2 * width, high[at]), pair + width)
            own, sibling = order[at], lo.copy()
            while len(busy := np.flatnonzero(lo < hi)):
                mid = (lo[busy] + hi[busy]) // 2
                a, b = starts[order[mid]], starts[own[busy]]
                same = common_extension(prefix, powers, a, b, length)
                less = np.where(same >= length, ~left[busy], padded[a + same] < padded[b + same])
                lo[busy] = np.where(less, mid + 1, lo[busy])
                hi[busy] = np.where(less, hi[busy], mid)
            place = np.where(left, at + lo - sibling, at - (pair + width) + lo)
            order[place] = own
            width *= 2
        same = np.zeros(len(order), bool)
        if len(order) > 1:
            same[1:] = (g[1:] == g[:-1]) & (common_extension(prefix, powers, starts[order[1:]], starts[order[:-1]], length) >= length)
        pairs = np.flatnonzero(same)
        a, b = starts[order[pairs]], starts[order[pairs - 1]]
        if all((eight[a + i] == eight[b + i]).all() for i in [*range(0, length - 7, 8), length - 8]):
            return order, same
    raise ArithmeticError("every hash base had a collision")


def _prefix_hashes(text: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hashes of all beginnings of ``text``: h[i+1] = h[i] * base + text[i], modulo 2^64."""
    out, at, side = np.zeros(len(text) + 1, np.uint64), 0, 1 << 12
    up = np.array([pow(base, i, 1 << 64) for i in range(side + 1)], np.uint64)
    inverse = pow(base, -1, 1 << 64)
    down = np.array([pow(inverse, i + 1, 1 << 64) for i in range(side)], np.uint64)
    while at < len(text):
        part = text[at : at + side].astype(np.uint64) + np.uint64(1)
        out[at + 1 : at + 1 + len(part)] = (np.cumsum(part * down[: len(part)], dtype=np.uint64) + out[at]) * up[1 : len(part) + 1]
        at += side
    return out


SEGMENT_COLUMNS = "part int, block int, ids binary, marks binary, counts binary, places binary, uses binary, text binary"


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: bool = False) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` per document, and with ``carry`` also kept_text and the whole ``row``.

    A byte goes when a ``LENGTH``-byte string over it also starts in a document with a smaller
    doc_id.  Texts are judged as given, so the result does not depend on any order of removal.
    Null texts count as empty.  Rows that share a doc_id do not remove from each other; rows without
    an id come after all others.  In ``kept_text`` a character that lost some of its bytes goes whole.
    """
    dealt, parts = into_blocks(docs, id_col, text_col, *([F.struct(*docs.columns).alias("row")] if carry else []))
    crowded = crowded_marks(docs, id_col, text_col)

    def own_marks(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        mark, _, _, doc = Block(table).segments(crowded)
        order = np.argsort(mark, kind="stable")
        mark, doc = mark[order], doc[order]
        first = np.flatnonzero(np.append(True, mark[1:] != mark[:-1])[: len(mark)])
        last = np.append(first[1:], len(mark)) - 1 if len(first) else first
        several = (doc[first] != doc[last]).astype(np.uint64)
        mark = mark[first] & ~np.uint64(1) | several  # the lowest bit tells whether several documents here have it
        rows = [(p, key[0].as_py(), pack_sorted(mark[at])) for p, at in by_part((mark >> np.uint64(1)) % np.uint64(parts), parts)]
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 3, (pa.int32(), pa.int32(), pa.binary()))], ["part", "block", "marks"])

    def shared_marks(table: pa.Table) -> pa.Table:
        lists = [unpack_sorted(x) for x in table["marks"].to_pylist()]
        every = np.sort(np.concatenate(lists))
        mark = every >> np.uint64(1)
        known = (every & np.uint64(1)).astype(bool)
        known[1:] |= mark[1:] == mark[:-1]
        shared = np.unique(mark[known])
        found = [x[shared[np.minimum(np.searchsorted(shared, x >> np.uint64(1)), len(shared) - 1)] == x >> np.uint64(1)] if len(shared) else x[:0] for x in lists]
        return pa.table({"block": table["block"], "shared": pa.array([(x >> np.uint64(1)).tobytes() for x in found], pa.binary())})

    def shared_segments(texts: pa.Table, shared: pa.Table) -> pa.Table:
        empty = pa.schema([("part", pa.int32()), ("block", pa.int32()), *((n, pa.binary()) for n in ("ids", "marks", "counts", "places", "uses", "text"))]).empty_table()
        known = np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x, np.uint64) for x in shared["shared"].to_pylist())]))
        if not len(known) or not texts.num_rows:
            return empty
        block = Block(texts)
        mark, start, count, doc = block.segments(crowded)
        mark >>= np.uint64(1)
        keep = np.flatnonzero(known[np.minimum(np.searchsorted(known, mark), len(known) - 1)] == mark)
        sent: dict[bytes, list] = {}
        done: list[list[int]] = []
        for m, s, n, i in zip(mark[keep].tolist(), start[keep].tolist(), count[keep].tolist(), block.ids[doc[keep]].tolist()):
            first = sent.setdefault(block.text[s : s + n + LENGTH - 1], [i, m, n])
            if first[0] == i:
                first.append(s)
            elif done and done[-1][0] + done[-1][1] == s + LENGTH - 1:
                done[-1][1] += n
            else:  # a smaller id of this block has all of it
                done.append([s, n + LENGTH - 1])
        texts_, values = list(sent), list(sent.values())
        ids, m = np.array([v[0] for v in values], np.int64), np.array([v[1] for v in values], np.uint64)
        name, rows = texts["block"][0].as_py(), []
        for p, at in by_part(m % np.uint64(parts), parts):
            own = [values[i] for i in at]
            rows.append((p, name, ids[at].tobytes(), m[at].tobytes(), np.array([v[2] for v in own], np.int32).tobytes(),
                         np.array([s for v in own for s in v[3:]], np.int64).tobytes(), np.array([len(v) - 3 for v in own], np.int32).tobytes(), b"".join(texts_[i] for i in at)))
        if done:  # passes through the next step as it is: no segments, only places with their lengths
            rows.append((name % parts, name, b"", b"", b"", np.array(done, np.int64).tobytes(), b"", b""))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), empty.schema.types)], schema=empty.schema)

    def repeated_strings(table: pa.Table) -> pa.Table:
        out = [(b, p) for b, p, i in zip(*(table[c].to_pylist() for c in ("block", "places", "ids"))) if not i]
        rows = [r for r in table.to_pylist() if r["ids"]]
        if rows:
            join = lambda c, t: np.concatenate([np.frombuffer(r[c], t) for r in rows])
            ids, mark, count, places, uses = join("ids", np.int64), join("marks", np.uint64), join("counts", np.int32).astype(np.int64), join("places", np.int64), join("uses", np.int32)
            block = np.repeat([r["block"] for r in rows], [len(r["ids"]) // 8 for r in rows])
            text = b"".join(r["text"] for r in rows)
            at = np.concatenate([[0], np.cumsum(count + LENGTH - 1)])
            # Equal segments: the smallest id keeps its place in the sort, the others lose every byte.
            smallest: dict[bytes, int] = {}
            for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                j = smallest.setdefault(text[a:b], i)
                if ids[i] < ids[j]:
                    smallest[text[a:b]] = i
            stays = np.zeros(len(ids), bool)
            stays[list(smallest.values())] = True
            least = np.array([ids[smallest[text[a:b]]] for a, b in zip(at[:-1].tolist(), at[1:].tolist())])
            lost = [(np.flatnonzero(ids > least), np.zeros(0), np.zeros(0))]
            seg, first, number = lost[0][0], np.zeros(len(lost[0][0]), np.int64), count[lost[0][0]]
            _, group, members = np.unique(mark[stays], return_inverse=True, return_counts=True)
            several = np.flatnonzero(stays)[members[group] > 1]
            if len(several):
                owner = np.repeat(several, count[several])
                inner = np.arange(len(owner)) - np.repeat(np.cumsum(count[several]) - count[several], count[several])
                order, same = sort_suffixes(np.frombuffer(text, np.uint8), at[owner] + inner, mark[owner])
                heads = np.flatnonzero(~same)
                low = np.empty(len(order), np.int64)
                low[order] = np.repeat(np.minimum.reduceat(ids[owner[order]], heads), np.diff(heads, append=len(order)))
                gone = np.flatnonzero(low < ids[owner])
                new = np.ones(len(gone), bool)
                new[1:] = (np.diff(gone) > 1) | (owner[gone[1:]] != owner[gone[:-1]])
                runs = np.flatnonzero(new)
                seg, first, number = np.append(seg, owner[gone[runs]]), np.append(first, inner[gone[runs]]), np.append(number, np.diff(runs, append=len(gone)))
            # A segment may stand at several places of its document.
            begin = np.cumsum(uses) - uses
            times = uses[seg]
            which = np.repeat(np.arange(len(seg)), times)
            place = places[begin[seg][which] + np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)] + first[which]
            spans = np.stack([place, number[which] + LENGTH - 1], 1).astype(np.int64)
            of = block[seg[which]]
            order = np.argsort(of, kind="stable")
            cuts = np.flatnonzero(np.diff(of[order], prepend=-1))
            out += [(int(of[order[a]]), spans[order[a:b]].tobytes()) for a, b in zip(cuts, np.append(cuts[1:], len(of)))]
        return pa.table({"block": pa.array([b for b, _ in out], pa.int32()), "spans": pa.array([s for _, s in out], pa.binary())})

    schema = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept_text string" * carry)

    if carry:
        schema.add(dealt.schema["row"])
    names = schema.names

    def without_repeats(texts: pa.Table, spans: pa.Table) -> pa.Table:
        block = Block(texts)
        change = np.zeros(len(block.text) + 1, np.int32)
        for s in spans["spans"].to_pylist():
            start, number = np.frombuffer(s, np.int64).reshape(-1, 2).T
            np.add.at(change, start, 1)
            np.add.at(change, start + number, -1)
        gone = np.cumsum(change[:-1]) > 0
        rows, a = [], 0
        for i, b in zip(block.ids.tolist(), block.ends.tolist()):
            cut = gone[a:b]
            kept = block.bytes[a:b][~cut].tobytes() if cut.any() else block.text[a:b]
            row = [None if i == NO_ID else i, b - a, int(cut.sum()), int(np.count_nonzero(np.diff(cut.astype(np.int8), prepend=0) == 1)), hashlib.sha256(kept).hexdigest()]
            rows.append(row + [kept.decode("utf-8", "ignore")] * carry)
            a = b
        types = [pa.int64()] * 4 + [pa.string()] * (1 + carry)
        columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * len(types), types)]
        if carry:
            columns.append(texts["row"].take(pa.array(block.rows, pa.int64())))
        return pa.table(columns, names)

    by_block = dealt.groupBy("block")
    own = by_block.applyInArrow(own_marks, "part int, block int, marks binary")
    shared = own.groupBy("part").applyInArrow(shared_marks, "block int, shared binary")
    segments = by_block.cogroup(shared.groupBy("block")).applyInArrow(shared_segments, SEGMENT_COLUMNS)
    spans = segments.groupBy("part").applyInArrow(repeated_strings, "block int, spans binary")
    return by_block.cogroup(spans.groupBy("block")).applyInArrow(without_repeats, schema)


def keep_new_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with what no document of a smaller doc_id has; ``n_chars``, where there is one, follows the text."""
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return remove_repeats(docs, carry=True).select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
