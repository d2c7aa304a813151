"""The trie of conversation openings: which conversations begin alike, and what encoding them once would save.

Every distinct sequence of first turns is a node.  Conversations are cut into shards, ranges of
ids whose turns one task can hold as digests.  A shard keeps vertical bitmaps: for each position and
turn, the set of conversations that have this turn there.  Depth-first, the set of a node is
intersected with the postings of the next position; each result is a child, its population the
number of members.  Equal nodes of different shards share a key, so a common opening costs one row a
shard and not one a conversation.

A node's totals over its subtree need no join of parents and children.  Of all shards that hold a
node, the one with the smallest member owns it; each shard sums what it owns below every node of its
own, and those sums add up to the totals.

Turns are ordered by number, null first; turns that share a number by their content.  Null role and
text count as empty.  Rows without a conv_id are left out; repeated rows are repeated turns.  A
conversation is held whole by one task, at about 100 bytes a turn whatever the length of its texts.
An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.llm.words import count_words

SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 1 << 18

LOCAL = (
    "shard long, at int, stop int, parent int, depth long, key binary, conv_id long, n_convs long, words long, goes_on boolean, ends string"
)
PARTIAL = (
    "key binary, shard long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends string"
)
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def _shard_nodes(ids: list[int], talks: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """Nodes of one shard in depth-first order: parent, depth, key, smallest member, members, words, whether it goes on, ends."""
    postings: list[dict[bytes, int]] = [{} for _ in range(max(map(len, talks)))]
    longer = [0] * (len(postings) + 1)
    for i, talk in enumerate(talks):
        for position, (turn, _) in enumerate(talk):
            postings[position][turn] = postings[position].get(turn, 0) | 1 << i
            longer[position] |= 1 << i
    at, stack = 0, [((1 << len(ids)) - 1, 0, None, b"")]
    while stack:
        members, depth, parent, key = stack.pop()
        first = (members & -members).bit_length() - 1
        left = members & longer[depth]
        ended, ends = members ^ left, []
        while ended:
            i = (ended & -ended).bit_length() - 1
            ends.append(str(ids[i]))
            ended &= ended - 1
        words = talks[first][depth - 1][1] if depth else 0
        yield parent, depth, key, ids[first], members.bit_count(), words, left > 0, ",".join(ends)
        while left:
            turn = talks[(left & -left).bit_length() - 1][depth][0]
            child = left & postings[depth][turn]
            stack.append((child, depth + 1, at, hashlib.blake2b(key + turn, digest_size=16).digest()))
            left ^= child
        at += 1


def _local_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the sorted turns of a partition into shards and list the nodes of each."""
    schema = pa.schema([
        ("shard", pa.int64()), ("at", pa.int32()), ("stop", pa.int32()), ("parent", pa.int32()), ("depth", pa.int64()),
        ("key", pa.binary()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("words", pa.int64()), ("goes_on", pa.bool_()),
        ("ends", pa.string()),
    ])
    ids, talks, size = [], [], 0

    def flush() -> pa.RecordBatch:
        parent, *rest = map(list, zip(*_shard_nodes(ids, talks)))
        n = len(parent)
        sizes = [1] * n
        for at in range(n - 1, 0, -1):
            sizes[parent[at]] += sizes[at]
        stop = [at + k for at, k in enumerate(sizes)]
        columns = [[ids[0]] * n, range(n), stop, parent, *rest]
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, schema)], schema=schema)

    for batch in batches:
        for conv_id, turn, words in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "digest", "words"))):
            if not ids or conv_id != ids[-1]:
                if len(ids) >= SHARD_CONVERSATIONS or size >= SHARD_TURNS:
                    yield flush()
                    ids, talks, size = [], [], 0
                ids.append(conv_id)
                talks.append([])
            if turn is not None:
                talks[-1].append((turn, words))
                size += 1
    if ids:
        yield flush()


def _owned_totals(nodes: pa.Table) -> pa.Table:
    """What one shard adds to the totals of each of its nodes."""
    nodes = nodes.sort_by("at")
    col = {name: nodes[name].to_numpy() for name in ("at", "stop", "depth", "conv_id", "n_convs", "words", "top", "leaf")}
    own, words = col["conv_id"] == col["top"], col["words"]
    parent = nodes["parent"].fill_null(0).to_numpy()

    def below(values: np.ndarray) -> pa.Array:
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return pa.array(sums[col["stop"]] - sums[col["at"]])

    children = np.bincount(parent[own & (col["depth"] > 0)], minlength=len(own))
    return pa.table({
        "key": nodes["key"], "shard": nodes["shard"], "conv_id": nodes["top"], "depth": nodes["depth"],
        "parent_conv_id": pa.array(col["top"][parent], mask=col["depth"] == 0), "n_convs": nodes["n_convs"],
        "n_children": pa.array(children.astype(np.int64)), "n_leaves": below(own & col["leaf"]),
        "saved_tokens": below(col["n_convs"] * words - own * words), "ends": nodes["ends"],
    })


def _merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the rows of each node, which arrive together and in order of their shards."""
    names = [f.split()[0] for f in NODES.split(", ")]
    key, node, digest, empty, done = None, None, None, True, []

    def finished() -> pa.RecordBatch:
        types = [pa.int64()] * 7 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), types)], names)

    for batch in batches:
        for k, _, conv_id, depth, parent, *sums, ends in zip(*(c.to_pylist() for c in batch.columns)):
            if k != key:
                if node:
                    done.append((*node, digest.hexdigest()))
                key, node, digest, empty = k, [conv_id, depth, parent, 0, 0, 0, 0], hashlib.sha256(), True
            for i, value in enumerate(sums, 3):
                node[i] += value
            if ends:
                digest.update((ends if empty else "," + ends).encode())
                empty = False
        if done:
            yield finished()
            done = []
    if node:
        done.append((*node, digest.hexdigest()))
        yield finished()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the root, which has none.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further conv_ids that have
    no turns.  A node is named by its smallest member and its depth.  ``n_convs`` counts its members,
    ``n_leaves`` the childless nodes of its subtree, ``saved_tokens`` the words that need no encoding
    when each node of the subtree is encoded once, and ``ends_sha256`` digests the ids of the
    conversations that end there.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.substring(F.unhex(content), 1, 16).alias("digest"), count_words(text).alias("words"))
    if conversations is not None:
        nothing = [F.lit(None).cast(t).alias(name) for name, t in rows.dtypes[1:]]
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), *nothing))
    rows = rows.where("conv_id is not null").repartitionByRange("conv_id")
    local = rows.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest").mapInArrow(_local_tries, LOCAL)

    same = Window.partitionBy("key")
    known = local.withColumn("top", F.min("conv_id").over(same)).withColumn("leaf", ~F.max("goes_on").over(same))
    partial = known.groupBy("shard").applyInArrow(_owned_totals, PARTIAL)
    return partial.repartition("key").sortWithinPartitions("key", "shard").mapInArrow(_merge_shards, NODES)
