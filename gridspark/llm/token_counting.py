"""Token counts that follow edits without encoding the whole text again.

A text is cut into leaves at places where the tokenizer always starts a new pre-token: a space or
line break behind a letter, digit or sentence mark.  Counts of leaves therefore add up to the count of
the text.  Two segment trees over the leaves hold sums of characters and of tokens: the first finds
the leaves that an edit touches, the second is updated along one path.  Only those leaves are encoded
again, once for all their edits, with a neighbour where an edit destroyed the cut between them.

Trees are arrays in heap order (root at 1, leaves in the upper half) and live in the document's own
row, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAF_CHARS = 1024
CUT = re.compile(r"(?<=[\w.,;:!?)])[ \n]")
LAST = re.compile(r"[\w.,;:!?)]\Z")
#: How the public byte-level vocabularies split text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
EDITS = "array<struct<start:int,end:int,text:string>>"
EMAIL_OR_PHONE = re.compile(r"[\w.+-]+@[\w-]+\.[\w.-]*\w|\+\d[\d ()-]{8,}\d")


def load_encoding(path: str):
    """A tiktoken encoding from a file of ranks."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("from-file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def leaves(text: str, size: int = LEAF_CHARS) -> list[str]:
    out, start = [], 0
    while len(text) - start > size and (cut := CUT.search(text, start + size)):
        out.append(text[start : cut.start()])
        start = cut.start()
    return [*out, text[start:]]


def build(values: list[int]) -> list[int]:
    half = 1 << (len(values) - 1).bit_length()
    tree = [0] * half + values + [0] * (half - len(values))
    for i in range(half - 1, 0, -1):
        tree[i] = tree[2 * i] + tree[2 * i + 1]
    return tree


def put(tree: list[int], leaf: int, value: int) -> None:
    i = leaf + len(tree) // 2
    change = value - tree[i]
    while i and change:
        tree[i] += change
        i //= 2


def find(tree: list[int], offset: int) -> tuple[int, int]:
    """The last leaf that starts at or before ``offset`` and is not empty, and where it starts."""
    i, start, half = 1, 0, len(tree) // 2
    while i < half:
        i *= 2
        if offset >= start + tree[i] and tree[i + 1]:
            start += tree[i]
            i += 1
    return i - half, start


def edit(text: str, chars: list[int], tokens: list[int], edits: list[dict], count) -> tuple[str, int]:
    """Apply ascending edits and update both trees; returns the text and how many characters were encoded.

    Edits that touch the same or neighbouring leaves share a region, which is encoded once, so no
    more characters are encoded than the new text has.
    """
    half, out, done, encoded, changes, i = len(chars) // 2, [], 0, 0, [], 0
    while i < len(edits):
        first, at = find(chars, edits[i]["start"])
        if edits[i]["start"] == at and at:  # the leaf loses the character that made its cut safe
            first, at = find(chars, at - 1)
        last, here, until, new = first, at, at + chars[half + first], []
        while True:
            if i < len(edits) and edits[i]["start"] <= until:
                new += [text[here : edits[i]["start"]], edits[i]["text"]]
                here = edits[i]["end"]
                i += 1
                reach = here - 1
            elif until < len(text) and not LAST.search(text[here:until] or next((x for x in reversed(new) if x), "a")):
                reach = until  # the cut behind the region is no longer safe
            else:
                break
            if reach >= until:
                last, start = find(chars, reach)
                until = start + chars[half + last]
        region = "".join([*new, text[here:until]])
        spare, parts = last - first, leaves(region)
        parts = parts[:spare] + ["".join(parts[spare:])]
        changes += zip_longest(range(first, last + 1), parts, fillvalue="")
        out += [text[done:at], region]
        done, encoded = until, encoded + len(region)
    for leaf, part in changes:  # only now, since edits are placed by the old text
        put(chars, leaf, len(part))
        put(tokens, leaf, count(part))
    return "".join([*out, text[done:]]), encoded


def redactions(text: str) -> list[dict]:
    """Edits that hide e-mail addresses and phone numbers and drop lines repeated within the text."""
    out, seen, start = [], set(), 0
    for line in text.splitlines(keepends=True):
        if line.strip() and line in seen:
            out.append({"start": start, "end": start + len(line), "text": ""})
        else:
            out += [{"start": start + m.start(), "end": start + m.end(), "text": "<contact>"} for m in EMAIL_OR_PHONE.finditer(line)]
        seen.add(line)
        start += len(line)
    return out


def _map(df: DataFrame, make, schema: str, types: list) -> DataFrame:
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = make()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = [of(*(v.as_py() for v in row)) for row in zip(*batch.slice(at, 256).columns)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return df.mapInArrow(run, schema)


TREES = [pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32())]


def count_tokens(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text, chars, tokens)``: each text with its trees; ``tokens[1]`` is its count.  Null texts count as empty."""

    def make():
        encode = load_encoding(ranks).encode_ordinary

        def of(doc_id, text):
            parts = leaves(text or "")
            return doc_id, text or "", build([len(p) for p in parts]), build([len(encode(p)) for p in parts])

        return of

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return _map(rows, make, "doc_id long, text string, chars array<int>, tokens array<int>", TREES)


def apply_edits(counted: DataFrame, ranks: str, edits) -> DataFrame:
    """The counted texts after their edits, with ``n_before``, ``n_edits`` and ``n_encoded`` (characters encoded again).

    ``edits`` is a column of ``counted`` (type ``EDITS``, in ascending order, not overlapping, null for none) or a
    function from a text to such a list.
    """
    derive = edits if callable(edits) else None

    def make():
        encode = load_encoding(ranks).encode_ordinary

        def of(doc_id, text, chars, tokens, own=None):
            before, todo = tokens[1], derive(text) if derive else own or []
            text, encoded = edit(text, chars, tokens, todo, lambda x: len(encode(x)))
            return doc_id, text, chars, tokens, before, len(todo), encoded

        return of

    columns = ["doc_id", "text", "chars", "tokens"] + ([] if derive else [edits])
    schema = "doc_id long, text string, chars array<int>, tokens array<int>, n_before long, n_edits long, n_encoded long"
    return _map(counted.select(*columns), make, schema, TREES + [pa.int64()] * 3)
