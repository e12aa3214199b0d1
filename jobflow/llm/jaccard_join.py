"""Group documents whose sets of word n-grams overlap by a given Jaccard share.

A partner at Jaccard share t holds at least a share t of a document's shingles, so
only documents of mostly repeated shingles are looked at; equal sets count once.

- Leaders: the smallest set in each inverted list is compared with all others in
  it, by counting in how many lists they meet. This ties large groups of copies
  together without looking at their pairs.
- The rest: a set stays open if it could still have a partner outside its group,
  that is if enough of its lists reach into others. Open sets that are tied by their
  rarest items meet in blocks, where a T-occurrence search (DivideSkip) finds their
  partners in other groups: it merges the short lists, and probes the long ones only
  for what has come up often enough.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobflow.llm.components import connected_components, follow_to_root
from jobflow.llm.notes import NO_ID, NOTES_DDL, keyed_texts, merge_notes, pack_notes, shuffle_partitions, without_no_id
from jobflow.llm.repeats import repeated_hashes, run_starts
from jobflow.llm.words import mix, ranges, split_words, text_chunks, window_hashes
from jobflow.session import new_workspace

#: (set, hash) pairs that a task gathers before it sends them on.
BLOCK_PAIRS = 2_000_000
#: Weight of a probe against a merge step when lists are divided into short and long.
PROBE_WEIGHT = 0.02
#: Items of open sets that make a block; a search holds two blocks.
BLOCK_ITEMS = 1_000_000
#: Bits of an open set's item that tell how long its list is.
LENGTH_BITS = 6

PAIRS_DDL = "part int, sets binary, groups binary, hashes binary"
PAIRS = pa.schema([("part", pa.int32()), ("sets", pa.binary()), ("groups", pa.binary()), ("hashes", pa.binary())])


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, one text after another, and their
    numbers. A text of fewer words has one shingle, all its words."""
    words = split_words(texts, fold_case=True)
    hashes, found = window_hashes(words.hashes, width), []
    for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
        if b - a >= width:
            found.append(np.unique(hashes[a : b - width + 1]))
        else:
            found.append(window_hashes(words.hashes[a:b], b - a) if b > a else hashes[:0])
    return np.concatenate(found) if found else hashes[:0], np.array([len(f) for f in found], np.int64)


def describe_sets(width: int, parts: int):
    """A note for each document: size of its set, and a hash of the whole set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            hashes, sizes = shingle_sets(texts, width)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0x5E7)))])
            ends = np.cumsum(sizes)
            bodies = np.stack([sizes.astype(np.uint64), mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))], 1)
            yield pack_notes(batch.column("doc_id").to_numpy(), [b.tobytes() for b in bodies], parts)

    return run


def keep_likely(percent: int):
    """One row for each document; its repeated shingles only if they are enough
    for a partner."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        about, repeated = {}, defaultdict(list)
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(np.frombuffer(row["sizes"], np.uint32), dtype=np.int64).tolist()
                for doc_id, a, b in zip(np.frombuffer(row["ids"], np.int64).tolist(), [0, *ends], ends):
                    if row["described"]:
                        about[doc_id] = max(about.get(doc_id, (0, 0)), tuple(np.frombuffer(row["bodies"][a:b], np.int64).tolist()))
                    else:
                        repeated[doc_id].append(row["bodies"][a:b])
        ids = list(about)
        for at in range(0, len(ids), 4096):
            some, hashes = ids[at : at + 4096], []
            for i in some:
                own = b"".join(repeated.get(i, ()))
                hashes.append(own if about[i][0] and len(own) // 8 * 100 >= percent * about[i][0] else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(some, pa.int64()), pa.array([about[i][0] for i in some], pa.int64()), pa.array([about[i][1] for i in some], pa.int64()), pa.array(hashes, pa.binary())],
                names=["doc_id", "n_shingles", "set", "hashes"],
            )

    return run


def deal_pairs(parts: int):
    """(set, group, hash) of each distinct set, dealt by hash."""

    def send(held: dict) -> pa.RecordBatch:
        hashes = np.concatenate([h for _, h in held.values()])
        size = [len(h) for _, h in held.values()]
        sets, groups = np.repeat(np.array(list(held), np.int64), size), np.repeat(np.array([g for g, _ in held.values()], np.int64), size)
        part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange(parts + 1))
        rows = [
            {"part": p, "sets": sets[at].tobytes(), "groups": groups[at].tobytes(), "hashes": hashes[at].tobytes()}
            for p in range(parts) if (at := order[bounds[p] : bounds[p + 1]]).size
        ]
        return pa.RecordBatch.from_pylist(rows, schema=PAIRS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for key, group, hashes in zip(*(batch.column(c).to_pylist() for c in ("set", "component", "hashes"))):
                if key not in held:
                    held[key] = group, np.frombuffer(hashes, np.uint64)
                    size += len(hashes) // 8
                if size >= BLOCK_PAIRS:
                    yield send(held)
                    held, size = {}, 0
        if size:
            yield send(held)

    return run


def inverted_lists(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...] | None:
    """Sets, groups, and start and size of the list of each entry, by (hash, set)."""
    held = []
    for batch in batches:
        for row in batch.to_pylist():
            held.append((np.frombuffer(row["sets"], np.int64), np.frombuffer(row["groups"], np.int64), np.frombuffer(row["hashes"], np.uint64)))
    if not held:
        return None
    sets, groups, hashes = map(np.concatenate, zip(*held))
    order = np.lexsort((sets, hashes))
    sets, groups, hashes = sets[order], groups[order], hashes[order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (sets[1:] != sets[:-1])])
    sets, groups, hashes = sets[new], groups[new], hashes[new]
    first = run_starts(hashes)
    return sets, groups, hashes, first, np.diff(np.append(first, len(sets)))


def meet_leaders(parts: int):
    """Notes for each set: the leaders of its lists here, and of how many."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (found := inverted_lists(batches)):
            return
        sets, _, _, first, size = found
        leaders = np.repeat(sets[first], size)
        order = np.lexsort((leaders, sets))
        sets, leaders = sets[order], leaders[order]
        starts = np.flatnonzero(np.concatenate([[True], (sets[1:] != sets[:-1]) | (leaders[1:] != leaders[:-1])]))
        bodies = np.stack([leaders[starts], np.diff(np.append(starts, len(sets)))], 1)
        yield pack_notes(sets[starts], [b.tobytes() for b in bodies], parts)

    return run


def follow_leaders(percent: int):
    """(set, leader, shared) where the leader shares enough of a set's lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in merge_notes(batches):
            rows = []
            for key, notes in zip(batch.column("doc_id").to_pylist(), batch.column("notes").to_pylist()):
                pairs = np.frombuffer(notes, np.int64).reshape(-1, 2)
                leaders, where = np.unique(pairs[:, 0], return_inverse=True)
                shared = np.bincount(where, pairs[:, 1]).astype(np.int64)
                enough = (shared * 100 >= percent * shared.sum()) & (leaders != key)
                rows += [(key, a, b) for a, b in zip(leaders[enough].tolist(), shared[enough].tolist())]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["set", "leader", "shared"])

    return run


def open_lists(parts: int):
    """Notes for each set: its items whose lists reach into other groups. An item is
    its hash behind the bit length of its list's size, so that rare items are small."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (found := inverted_lists(batches)):
            return
        sets, groups, hashes, first, size = found
        mixed = np.repeat(np.minimum.reduceat(groups, first) != np.maximum.reduceat(groups, first), size)
        bits = np.repeat(np.ceil(np.log2(size)).astype(np.uint64), size)
        items = (bits << np.uint64(64 - LENGTH_BITS)) | (hashes >> np.uint64(LENGTH_BITS))
        sets, items = sets[mixed], items[mixed]
        order = np.argsort(sets, kind="stable")
        sets, items = sets[order], items[order]
        starts = run_starts(sets)
        yield pack_notes(sets[starts], [items[a:b].tobytes() for a, b in zip(starts, np.append(starts[1:], len(sets)))], parts)

    return run


class Lists:
    """Inverted lists over some sets, which are numbered from 0. The sets may lack
    items that no other set has; `sizes` count them."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        items, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.lexsort((owners, items))
        items, self.sizes = items[order], sizes
        self.first = run_starts(items)
        self.items, self.lengths = items[self.first], np.diff(np.append(self.first, len(items)))
        self.owners = owners[order]
        #: List and owner as one sorted number, for probes.
        self.entries = np.repeat(np.arange(len(self.items)), self.lengths) * len(sets) + self.owners

    def partners(self, items: np.ndarray, size: int, percent: int, among: np.ndarray) -> np.ndarray:
        """The sets, out of those marked in `among`, that are partners of a set with
        these items and this size, by DivideSkip."""
        least = max(1, -(-size * percent // 100))
        own = np.minimum(np.searchsorted(self.items, items), len(self.items) - 1)
        own = own[self.items[own] == items]
        if len(own) < least:
            return own[:0]
        own = own[np.argsort(self.lengths[own], kind="stable")]
        aside = min(least - 1, int(least / (PROBE_WEIGHT * math.log2(self.lengths[own[-1]] + 1) + 1)))
        short, long = own[: len(own) - aside], own[len(own) - aside :]
        shared = np.bincount(self.owners[ranges(self.first[short], self.lengths[short])], minlength=len(among))
        likely = np.flatnonzero((shared >= least - aside) & among)
        if not len(likely):
            return likely
        probes = long[:, None] * len(among) + likely
        at = np.minimum(np.searchsorted(self.entries, probes), len(self.entries) - 1)
        shared = shared[likely] + (self.entries[at] == probes).sum(0)
        return likely[shared * 100 >= percent * (size + self.sizes[likely] - shared)]


def links_between(asking: pa.Table, listed: pa.Table, percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets of two tables that are partners, as many as it takes to
    tie all groups together that have such sets."""
    sets = [np.frombuffer(x, np.uint64) for x in listed.column("items").to_pylist()]
    lists = Lists(sets, listed.column("n_shingles").to_numpy())
    keys, groups = listed.column("set").to_numpy(), listed.column("group").to_numpy().copy()
    tied = {}
    for key, group, size, items in zip(*(asking.column(c).to_pylist() for c in ("set", "group", "n_shingles", "items"))):
        while group in tied:
            group = tied[group]
        others = groups != group
        if not others.any():
            continue
        for i in lists.partners(np.frombuffer(items, np.uint64), size, percent, others).tolist():
            if groups[i] != group:
                yield key, int(keys[i])
                tied[int(groups[i])] = group
                groups[groups == groups[i]] = group


def search_blocks(percent: int):
    """Links among the sets of one block, or between those of two."""

    def run(table: pa.Table) -> pa.Table:
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        block = table.column("block").to_numpy()
        pairs = list(links_between(table.filter(pa.array(block == low)), table.filter(pa.array(block == high)), percent)) if (block == high).any() and (block == low).any() else []
        return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})

    return run


def link_similar(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles and component_id of each document: the smallest doc_id
    that it reaches by links.

    Two documents link if their sets of `width`-word shingles have a Jaccard share
    of `percent` or more; A-Z count as a-z. A text of fewer words is one shingle.
    Texts without words, or null, have none and link with nothing. Rows that share
    a doc_id, or have none, count as one document, with the largest of their sets.
    Shingles count as equal if their 64-bit hashes are. Other columns are ignored.
    """
    spark, texts = documents.sparkSession, keyed_texts(documents)
    parts = shuffle_partitions(spark)
    repeated = repeated_hashes(texts, lambda chunk: shingle_sets(chunk, width), later=False).withColumn("described", F.lit(False))
    described = texts.mapInArrow(describe_sets(width, parts), NOTES_DDL).withColumn("described", F.lit(True))
    path = f"{new_workspace(spark, 'jaccard-join')}/sets"
    rows = repeated.unionByName(described).repartitionById(parts, "part")
    rows.mapInArrow(keep_likely(percent), "doc_id long, n_shingles long, set long, hashes binary").write.parquet(path)
    rows = spark.read.parquet(path)

    likely = rows.where("hashes is not null")
    sizes = likely.groupBy("set").agg(F.max("n_shingles").alias("n_shingles"))
    lists = likely.select("set", F.col("set").alias("component"), "hashes").mapInArrow(deal_pairs(parts), PAIRS_DDL).repartitionById(parts, "part")
    followed = lists.mapInArrow(meet_leaders(parts), NOTES_DDL).repartitionById(parts, "part").mapInArrow(follow_leaders(percent), "set long, leader long, shared long")
    both = followed.join(sizes, "set").join(sizes.selectExpr("set leader", "n_shingles n_leader"), "leader")
    links = both.where(F.col("shared") * 100 >= percent * (F.col("n_shingles") + F.col("n_leader") - F.col("shared"))).selectExpr("set a", "leader b")
    groups = follow_to_root(links)

    grouped = sizes.join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    lists = likely.select("set", "hashes").join(grouped, "set").mapInArrow(deal_pairs(parts), PAIRS_DDL).repartitionById(parts, "part")
    open_ = lists.mapInArrow(open_lists(parts), NOTES_DDL).repartitionById(parts, "part").mapInArrow(merge_notes, "doc_id long, notes binary")
    open_ = open_.selectExpr("doc_id set", "notes items").join(grouped.withColumnRenamed("component", "group"), "set")
    open_ = open_.where(F.length("items") / 8 * 100 >= percent * F.col("n_shingles")).checkpoint()
    more = open_links(open_, percent)
    if not more.isEmpty():
        groups = connected_components(groups.selectExpr("node a", "component b").unionByName(more))

    members = rows.select("doc_id", "n_shingles", "set").join(groups.withColumnRenamed("node", "set"), "set", "left")
    members = members.withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set")))
    least = members.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    out = members.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return without_no_id(out).withColumn("component_id", F.when(F.col("component_id") != NO_ID, F.col("component_id")))


def open_links(open_: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) among open sets, enough to tie all groups with partners together.

    With the rarest items first, partners share one of the first items of both: of
    so many that the others alone are too few. Sets that are tied by such items form
    a cluster. A large cluster is dealt to blocks, and each two blocks meet in a task.
    """
    early = open_.select("set", "n_shingles", "items").mapInArrow(early_items(percent), "set long, item long").checkpoint()
    first = early.groupBy("item").agg(F.min("set").alias("first"))
    clusters = connected_components(early.join(first, "item").selectExpr("set a", "first b"))
    clustered = open_.join(clusters.withColumnRenamed("node", "set"), "set")
    blocks = clustered.groupBy("component").agg(F.ceil(F.sum(F.length("items")) / (8 * BLOCK_ITEMS)).alias("blocks"))
    dealt = clustered.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("set"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    return dealt.groupBy("component", "low", "high").applyInArrow(search_blocks(percent), "a long, b long").checkpoint()


def early_items(percent: int):
    """(set, item) for the rarest items of each set, one of which any partner has
    among its own rarest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, found = [], []
            for key, size, items in zip(*(batch.column(c).to_pylist() for c in ("set", "n_shingles", "items"))):
                items = np.sort(np.frombuffer(items, np.uint64))
                found.append(items[: len(items) - -(-size * percent // 100) + 1].view(np.int64))
                sets.append(np.full(len(found[-1]), key))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (sets, found)], names=["set", "item"])

    return run


def keyed_rows(documents: DataFrame, folder: str) -> DataFrame:
    """`row` and `key`: each row with a number of its own, the same whenever it is read.

    In Parquet files a row has a place already: its file, numbered in a table under
    `folder`, and its index there. Other rows are stored under `folder` with their key.
    """
    spark = documents.sparkSession
    try:
        rows = documents.select(F.struct("*").alias("row"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    except AnalysisException:
        documents.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")).write.parquet(f"{folder}/rows")
        return spark.read.parquet(f"{folder}/rows")
    numbers = F.row_number().over(Window.orderBy("file")).cast("long")
    rows.select("file").distinct().select("file", numbers.alias("number")).write.parquet(f"{folder}/files")
    # A row for each file: fewer than the driver has listed to plan the read.
    files = F.broadcast(spark.read.parquet(f"{folder}/files"))
    return rows.join(files, "file").select("row", (F.shiftleft("number", 32) + F.col("at")).alias("key"))


def keep_one_of_each(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """The documents without near copies: of each group that `link_similar` finds,
    one with the smallest doc_id stays, unchanged.

    Rows that share a doc_id, or have none, count as documents of their own.
    """
    rows = keyed_rows(documents, new_workspace(documents.sparkSession, "near-copies"))
    groups = link_similar(rows.select(F.col("key").alias("doc_id"), "row.text"), width, percent).selectExpr("doc_id key", "component_id")
    ids = rows.select("key", F.coalesce(F.col("row.doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"))
    kept = groups.join(ids, "key").groupBy("component_id").agg(F.min(F.struct("doc_id", "key")).alias("least")).select("least.key")
    return rows.join(kept, "key", "left_semi").select("row.*")
