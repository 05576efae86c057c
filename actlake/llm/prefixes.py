"""The tree of conversation beginnings: which conversations share their first turns, and what sharing saves.

Every turn becomes a fixed-size record of its digest and its length, so a conversation is a row of records
and the texts themselves don't move.  Rows are cut into ranges by their order.  In each range, numpy sorts a
padded matrix of turn numbers; a change in any column up to depth d starts a new node of depth d there, and
``reduceat`` adds up the rows of each node.

A node reaches over the border between two ranges only if the rows beside that border share it.  Each range
therefore also sees the row before and the row after it, counts only nodes that begin in it, and hands its
parts of shared nodes on to be added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actlake.session import stored

#: Turns and conversations in one range, which one task sorts at a time.
RANGE_SIZE = 500_000
#: Depths whose turn numbers stand side by side in one matrix.
MATRIX_COLUMNS = 16
#: Members of one node that are joined to one string before they are hashed.
JOINED_IDS = 50_000

# A turn's digest and the bytes of its text.
_RECORD = np.dtype([("high", ">u8"), ("low", ">u8"), ("bytes", ">u4")])
_NO_ENDS = sha256(b"").hexdigest()
_JOINED = pa.schema([("path", pa.binary()), ("first_id", pa.int64()), ("n", pa.int64()), ("ids", pa.string())])
_PATHS = pa.schema([("path", pa.binary()), ("conv_id", pa.int64()), ("n", pa.int64()), ("ends_sha256", pa.string()), ("range", pa.int64())])
# ``node`` names a node that several ranges share, ``parent`` such a node above this one.
_NODES_DDL = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, node binary, parent binary"
)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id and the records of its turns, one after the other."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    record = F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long"), "turn", record.alias("record"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    ordered = F.array_sort(F.collect_list(F.when(F.col("record").isNotNull(), F.struct("turn", "record"))))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(ordered, lambda t: t["record"]), "")).alias("path"))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of one path as one row: path, smallest id, number of ids, ids joined by commas."""
    for batch in batches:
        rows = []
        for path, ids in groupby(zip(*(c.to_pylist() for c in batch.columns)), key=lambda row: row[0]):
            ids = [i for _, i in ids]
            rows += [(path, part[0], len(part), ",".join(map(str, part))) for part in (ids[i:i + JOINED_IDS] for i in range(0, len(ids), JOINED_IDS))]
        if rows:
            yield _batch(rows, _JOINED)


def _ranged_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each path once, with its smallest id, the number of ids, their digest and the range that it falls in.

    Rows come in the order of path and first_id, so a path's ids run through one digest from row to row.
    """
    current, smallest, count, digest = None, 0, 0, sha256()
    part, size = TaskContext.get().partitionId() << 32, 0
    done = []
    for batch in batches:
        for path, first, n, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if path == current:
                count += n
                digest.update(b",")
            else:
                if current is not None:
                    done.append((current, smallest, count, digest.hexdigest(), part + size // RANGE_SIZE))
                current, smallest, count, digest = path, first, n, sha256()
                size += 1 + len(path) // _RECORD.itemsize
            digest.update(ids.encode())
        if done:
            yield _batch(done, _PATHS)
            done = []
    if current is not None:
        yield _batch([(current, smallest, count, digest.hexdigest(), part + size // RANGE_SIZE)], _PATHS)


def _distinct_paths(paths: DataFrame) -> DataFrame:
    """Each different path once: path, conv_id (the smallest), n, ends_sha256, range.

    Equal conversations are first spread over tasks by their ids and joined there, so a path that very many
    share costs its last task only a few long strings.
    """
    spread = paths.select("path", "conv_id").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    joined = spread.mapInArrow(_joined_ids, "path binary, first_id long, n long, ids string")
    together = joined.repartitionByRange("path").sortWithinPartitions("path", "first_id")
    return together.mapInArrow(_ranged_paths, "path binary, conv_id long, n long, ends_sha256 string, range long")


def _with_neighbours(ranged: DataFrame) -> DataFrame:
    """Every range's rows, marked ``side`` 0, with the last path before it (-1) and the first one after it (1)."""
    borders = ranged.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order = Window.orderBy("range")  # one row per range
    placed = borders.select("range", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    beside = placed.select("range", F.expr("stack(2, -1, before, 1, after) as (side, path)")).where("path is not null")
    return ranged.withColumn("side", F.lit(0)).unionByName(beside, allowMissingColumns=True)


def _shared_turns(a: bytes, b: bytes | None) -> int:
    """With how many equal turns two paths begin, or -1 if there is no second one."""
    if b is None:
        return -1
    n = min(len(a), len(b)) // _RECORD.itemsize
    x, y = (np.frombuffer(p, _RECORD, n) for p in (a, b))
    return int(np.append(x != y, True).argmax())


def _node_names(path: bytes, depth: int) -> list[bytes]:
    """Digests of the path's first 0 to ``depth`` turns."""
    digest, names = sha256(), []
    for at in range(0, (depth + 1) * _RECORD.itemsize, _RECORD.itemsize):
        names.append(digest.digest())
        digest.update(path[at:at + _RECORD.itemsize])
    return names


def _dense_numbers(records: np.ndarray) -> np.ndarray:
    """Numbers from 1 for the different turns, in the order of their digests."""
    order = np.lexsort((records["low"], records["high"]))
    ordered = records[order]
    numbers = np.ones(len(records), np.int64)
    numbers[order[1:]] += np.cumsum(ordered[1:] != ordered[:-1])
    return numbers


def _levels(lengths: np.ndarray, numbers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per depth from 1: the rows that reach it, in order, where each node starts in them, and its parent's number.

    Nodes of one depth are numbered in the order of their rows.  ``lengths`` are the rows' turns, and
    ``numbers`` all their turn numbers one after the other.
    """
    begins = np.cumsum(lengths) - lengths
    rows, node = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
    for left in range(0, int(lengths.max(initial=0)), MATRIX_COLUMNS):
        rows = rows[lengths[rows] > left]
        columns = left + np.arange(MATRIX_COLUMNS)
        inside = columns < lengths[rows, None]
        matrix = np.zeros(inside.shape, np.int64)  # 0 pads a row, so it stands before those that go on
        matrix[inside] = numbers[(begins[rows, None] + columns)[inside]]
        order = np.lexsort((lengths[rows], *matrix.T[::-1], node[rows]))
        rows, matrix = rows[order], matrix[order]
        changed = np.diff(np.column_stack((node[rows], matrix)), axis=0, prepend=-1) != 0
        changed = np.logical_or.accumulate(changed, axis=1)[:, 1:]
        for column in range(min(MATRIX_COLUMNS, int(lengths[rows].max()) - left)):
            reach = matrix[:, column] > 0
            at, starts = rows[reach], np.flatnonzero(changed[reach, column])
            yield at, starts, node[at[starts]]
            node[at] = np.cumsum(changed[reach, column]) - 1


def _range_nodes(table: pa.Table) -> pa.Table:
    """All nodes of one range of paths; of those it shares with other ranges, its part."""
    side = table["side"].to_numpy()
    beside = dict(zip(side[side != 0].tolist(), table.filter(pa.array(side != 0))["path"].to_pylist()))
    own = table.filter(pa.array(side == 0))
    paths, n, ids = own["path"].to_pylist(), own["n"].to_numpy(), own["conv_id"].to_numpy()
    first, last = min(paths), max(paths)
    before, after = _shared_turns(first, beside.get(-1)), _shared_turns(last, beside.get(1))
    names = [*_node_names(first, before), *_node_names(last, after), None]
    records = np.frombuffer(b"".join(paths), _RECORD)
    lengths = np.fromiter(map(len, paths), np.int64, len(paths)) // _RECORD.itemsize
    begins = np.cumsum(lengths) - lengths

    # From the root down: each node's members, smallest member, turn's bytes, parent and, if a path ends there, its row.
    whole = lengths.argmin() if lengths.min() == 0 else -1
    levels = [tuple(np.array([value], np.int64) for value in (n.sum(), ids.min(), 0, 0, whole))]
    for depth, (rows, starts, parents) in enumerate(_levels(lengths, _dense_numbers(records)), 1):
        heads = rows[starts]  # a path that ends at a node comes before those that go on
        size = records["bytes"][begins[heads] + depth - 1].astype(np.int64)
        ended = np.where(lengths[heads] == depth, heads, -1)
        levels.append((np.add.reduceat(n[rows], starts), np.minimum.reduceat(ids[rows], starts), size, parents, ended))

    def shared(depth: int) -> np.ndarray:
        """Places in ``names`` of the nodes of one depth; only the first and the last can be shared."""
        places = np.full(len(levels[depth][0]), len(names) - 1)
        if depth <= after:
            places[-1] = before + 1 + depth
        if depth <= before:
            places[0] = depth
        return places

    # From the leaves up: what each subtree holds.
    out, parents, below = [], np.zeros(0, np.int64), ()
    for depth in range(len(levels) - 1, -1, -1):
        members, smallest, size, up, ended = levels[depth]
        held = np.zeros((4, len(members)), np.int64)
        if len(parents):
            starts = np.flatnonzero(np.diff(parents, prepend=-1))
            held[:, parents[starts]] = np.add.reduceat(below, starts, axis=1)
        leaf = held[0] == 0
        if depth == after == len(last) // _RECORD.itemsize:
            leaf[-1] = False  # the next range goes on from here
        begun = np.ones(len(members), np.int64)
        begun[0] = depth > before  # else a range before this one counts it
        held[2] += leaf
        held[3] += (members - begun) * size
        above = (levels[depth - 1][1][up], shared(depth - 1)[up]) if depth else (np.zeros(1, np.int64), np.array([len(names) - 1]))
        out.append((smallest, np.full(len(members), depth), above[0], members, *held[1:], ended, shared(depth), above[1]))
        parents, below = up, np.stack((np.ones(len(members), np.int64), begun, *held[2:]))
    *numbers, ended, node, parent = map(np.concatenate, zip(*out))
    digests = pa.concat_arrays([*own["ends_sha256"].chunks, pa.nulls(1, pa.string())])
    columns = [
        *map(pa.array, numbers), digests.take(pa.array(np.where(ended < 0, len(paths), ended))),
        *(pa.array(names, pa.binary()).take(pa.array(places)) for places in (node, parent)),
    ]
    return pa.table(columns, names=[field.split()[0] for field in _NODES_DDL.split(", ")])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of conversation beginnings.

    ``turns`` has conv_id, turn, role and text.  A node of depth d stands for all conversations that begin
    with the same d turns, equal in role and text; the root, of depth 0, for all.  Columns: ``conv_id``, the
    smallest member, ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and, summed over
    the subtree, ``saved_tokens``: the UTF-8 bytes of each turn that need not be stored or computed again.
    ``ends_sha256`` is the digest of the ids, ascending and joined by commas, that have no further turn.

    Turns go by ``turn``, nulls first; turns that tie go by digest, and repeated rows all stay.  A null role
    or text is empty, and a turn without conv_id is left out.  Conversations without turns end at the root;
    ``conversations`` names them by conv_id, and may name others too.  No rows give no nodes.  Texts stay
    where they are, but the digests of one conversation's turns must fit in memory.
    """
    ranged = stored(_distinct_paths(_paths(turns, conversations)), "conversation-ranges")
    nodes = stored(_with_neighbours(ranged).groupBy("range").applyInArrow(_range_nodes, _NODES_DDL), "conversation-nodes")
    sums = {c: F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    added = stored(nodes.where("node is not null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums.values(),
        F.max("ends_sha256").alias("ends_sha256"), F.max("parent").alias("parent"),
    ), "shared-conversation-nodes")
    whole = nodes.where("node is null").unionByName(added, allowMissingColumns=True)
    above = added.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    columns = [
        "conv_id", "depth", "parent_conv_id", *sums, F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"),
    ]
    alone = whole.where("parent is null").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")))
    joined = whole.where("parent is not null").join(above, "parent").withColumn("parent_conv_id", F.col("above"))
    return alone.select(*columns).unionByName(joined.select(*columns))
