"""The tree of conversation prefixes, built from its deepest turns upwards.

Conversations that begin alike share prompts, and what they share need be stored or
computed only once. A node stands for the first turns that some conversations have
in common. The tree is peeled: conversations enter at their last turn, equal ones
merge into a node, the node's last turn is stripped, and what is left meets again
one level higher. Counts and sums over a subtree are complete when its top is found.

Turns at the end that no other conversation has are stripped at once, so the number
of levels follows the deepest turn that two different conversations share, not the
longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobflow.llm.notes import shuffle_partitions, with_notes
from jobflow.llm.repeats import repeated_hashes
from jobflow.llm.words import mix, prefix_sums
from jobflow.session import new_workspace

#: Key of the root, which holds no turn.
ROOT = 0
#: Bytes of listed ids that travel as one row.
LIST_BYTES = 1 << 20

NODE = pa.schema([(c, pa.int64()) for c in ("depth", "key", "parent", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")] + [(c, pa.list_(pa.int64())) for c in ("keys", "sizes")])
NODE_DDL = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'array<long>'}" for f in NODE)


def prefix_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """conv_id, and for each of its prefixes a key and the size of the last text."""
    for batch in batches:
        keys, sizes = [], []
        for turns in batch.column("turns"):
            own = turns.values
            sizes.append(own.field("size").to_numpy())
            keys.append(mix(prefix_sums(own.field("hash").to_numpy().view(np.uint64))[1:]).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *(pa.array(x, pa.list_(pa.int64())) for x in (keys, sizes))], names=["conv_id", "keys", "sizes"])


def pack_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [x.values.to_numpy().tobytes() for x in batch.column("keys")]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(packed, pa.binary())], names=[*batch.schema.names, "text"])


def unpack_keys(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(packed), np.uint64), np.array([len(x) // 8 for x in packed], np.int64)


def strip_tails(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the turns that only one kind of conversation has, and a row with
    `keys` for what it shares with others."""
    for batch in batches:
        for conv_id, n, keys, sizes, notes in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n_convs", "keys", "sizes", "notes"))):
            shared = len(np.unique(np.frombuffer(notes or b"", np.int64)))
            tail = len(keys) - shared
            saved = (n - 1) * np.cumsum(np.array(sizes[shared:][::-1], np.int64))[::-1]
            ones = np.ones(tail + 1, np.int64)
            depth = np.arange(shared, len(keys) + 1)
            children = ones.copy()
            children[-1] = 0
            parents = np.array([ROOT, ROOT, *keys], np.int64)[depth]
            columns = [depth, np.array([ROOT, *keys], np.int64)[depth], parents, ones * conv_id, ones * n, children, ones, np.append(saved[:1] if tail else [0], saved)]
            # The first row is the shared prefix: a leaf below it counts, itself does not.
            columns[6] = np.append(min(tail, 1), ones[1:])
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x, pa.int64()) for x in columns), *(pa.array([x[:shared], *[None] * tail], pa.list_(pa.int64())) for x in (keys, sizes))], schema=NODE
            )


def list_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (end, conv_id) rows as comma-joined lists of bounded size."""
    for batch in batches:
        ends, ids = batch.column("end").to_numpy(), batch.column("conv_id").to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(ends[1:] != ends[:-1]) + 1, [len(ends)]]) if len(ends) else []
        rows = []
        for a, b in zip(cuts, cuts[1:]):
            for at in range(a, b, LIST_BYTES // 20):
                some = ids[at : min(b, at + LIST_BYTES // 20)]
                rows.append((int(ends[at]), int(some[0]), ",".join(map(str, some.tolist()))))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["end", "first", "ids"])


def hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each end, over its lists in order; only one list is held."""
    end, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("end").to_pylist(), batch.column("ids").to_pylist()):
            if key != end or digest is None:
                if digest:
                    done.append((end, digest.hexdigest()))
                end, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["end", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([end]), pa.array([digest.hexdigest()])], names=["end", "ends_sha256"])


def ended_lists(ends: DataFrame) -> DataFrame:
    """(end, ends_sha256): the hash of the ids that share an end. Ranges of ids are
    joined in parallel; a hash runs over its text in one go, so the last step reads
    the joined lists of an end in order."""
    parts = shuffle_partitions(ends.sparkSession)
    lists = ends.repartitionByRange(parts, "end", "conv_id").sortWithinPartitions("end", "conv_id").mapInArrow(list_ids, "end long, first long, ids string")
    return lists.repartition(parts, "end").sortWithinPartitions("end", "first").mapInArrow(hash_lists, "end long, ends_sha256 string")


def peel(fronts: DataFrame, folder: str) -> int:
    """Write the shared nodes of each depth, from the deepest to the root, as tables
    `folder`/level=N. Returns the number of levels."""
    deepest = fronts.agg(F.max("depth")).first()[0]
    if deepest is None:
        return 0
    alive = None
    for depth in range(deepest, -1, -1):
        rows = fronts.where(F.col("depth") == depth).drop("depth", "key", "parent")
        rows = rows.unionByName(alive) if alive is not None else rows
        sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
        nodes = rows.groupBy("keys", "sizes").agg(F.min("conv_id").alias("conv_id"), *sums)
        last = F.coalesce(F.try_element_at("sizes", F.lit(-1)), F.lit(0))
        nodes.select(
            F.lit(depth).cast("long").alias("depth"), "conv_id", "n_convs", "n_children", "keys", "sizes",
            F.coalesce(F.try_element_at("keys", F.lit(-1)), F.lit(ROOT)).cast("long").alias("key"),
            F.when(F.lit(depth > 0), F.coalesce(F.try_element_at("keys", F.lit(-2)), F.lit(ROOT))).cast("long").alias("parent"),
            F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
            (F.col("saved_tokens") + (F.col("n_convs") - 1) * last).alias("saved_tokens"),
        ).write.parquet(f"{folder}/level={depth}")
        found = fronts.sparkSession.read.parquet(f"{folder}/level={depth}")
        stripped = {c: F.slice(c, 1, max(depth - 1, 0)) for c in ("keys", "sizes")}
        alive = found.withColumns({**stripped, "n_children": F.lit(1).cast("long")}).drop("depth", "key", "parent")
    return deepest + 1


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each node: conv_id (its smallest member), depth, parent_conv_id (null
    at the root), n_convs, n_children, n_leaves, saved_tokens (bytes of repeated texts
    in its subtree) and ends_sha256 (of the ids that end here, ascending, comma-joined).

    `turns` has conv_id, turn, role and text. Turns are ordered by `turn`, null first,
    and by a hash of role and text where it is equal; a repeated row is a turn of its
    own. A null role or text counts as empty. Turns without conv_id are left out.
    `conversations` may name further conv_ids, which have no turns and end at the root.
    Without any conversation there is no node. Other columns are ignored. A task holds
    24 bytes for each turn of a conversation, never its texts.
    """
    spark, folder = turns.sparkSession, new_workspace(turns.sparkSession, "prefix-tree")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.xxhash64(role, text).alias("hash"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    paths = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths.mapInArrow(prefix_keys, "conv_id long, keys array<long>, sizes array<long>").write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")

    kinds = paths.groupBy("keys", "sizes").agg(F.min("conv_id").alias("doc_id"), F.count("*").alias("n_convs"))
    kinds.mapInArrow(pack_keys, "keys array<long>, sizes array<long>, doc_id long, n_convs long, text binary").write.parquet(f"{folder}/kinds")
    kinds = spark.read.parquet(f"{folder}/kinds")
    noted = with_notes(kinds.drop("text"), repeated_hashes(kinds.select("doc_id", "text"), unpack_keys, later=False))
    noted.mapInArrow(strip_tails, NODE_DDL).write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")

    levels = peel(entries.where("keys is not null"), f"{folder}/shared")
    columns = ["depth", "key", "parent", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = entries.where("keys is null").select(columns)
    if levels:
        nodes = nodes.unionByName(spark.read.parquet(*[f"{folder}/shared/level={d}" for d in range(levels)]).select(columns))
    ends = paths.select(F.coalesce(F.try_element_at("keys", F.lit(-1)), F.lit(ROOT)).cast("long").alias("end"), "conv_id")
    nodes.join(ended_lists(ends).withColumnRenamed("end", "key"), "key", "left").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
