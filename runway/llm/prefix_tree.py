"""How far conversations share their first turns, as a tree of prefixes.

Conversations are sorted by their turns, and each Arrow batch of the sorted rows is one shard. A
shard writes its tree as balanced parentheses. Blocks that know their smallest excess lead each
opening parenthesis to the one that closes it, which delimits the node's subtree; leaves are pairs
"()" counted by rank, and savings are differences of a running total.

Only the paths to a shard's first and last conversation, its spines, can go on in another shard.
Their nodes carry a key by which they are merged; all others are final where they were found.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runway.operators.joins import with_size_checked
from runway.session import written

# Hexadecimal digits of the digest that stands for a turn.
DIGEST = 32
BLOCK = 64
# A node is on the path to the shard's first conversation, to its last one, or on both.
LEFT, RIGHT = 1, 2
NO_IDS = hashlib.sha256(b"").hexdigest()

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_NODE = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
                   ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
                   ("length", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("ends", pa.string()),
                   ("shard", pa.int64()), ("spine", pa.int32())])
_NODE_SQL = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
             "saved_tokens bigint, ends_sha256 string, length bigint, node binary, parent binary, ends string, shard bigint, spine int")


def conversation_steps(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and its turns in order, each as a digest and its text's length.

    Turns are ordered by number, null first; equal numbers by role and then by the text's first
    characters and digest, so repeated rows stay as they are. A null role or text counts as empty.
    Rows without conv_id belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    # The role's length keeps ("a", "bc") and ("ab", "c") apart.
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct(F.col("turn").alias("at"), role.alias("role"), F.left(text, F.lit(DIGEST)).alias("head"), digest.alias("turn"),
                    F.length(text).alias("length"))
    rows = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint"), turn.alias("step"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps")).select(
        "conv_id", F.transform("steps", lambda s: F.struct(s["turn"].alias("turn"), s["length"].alias("length"))).alias("steps"))


class Excess:
    """Excess of opening over closing parentheses, with the smallest of each block of places."""

    def __init__(self, parentheses: np.ndarray):
        self.size = len(parentheses)
        values = np.cumsum(parentheses, dtype=np.int64)
        blocks = -(-self.size // BLOCK)
        self.values = np.full(blocks * BLOCK, np.iinfo(np.int64).max)
        self.values[:self.size] = values
        # Level k of the tree holds the smallest excess of 2**k neighbouring blocks.
        self.least = [self.values.reshape(-1, BLOCK).min(axis=1)]
        while len(self.least[-1]) > 1:
            below = self.least[-1]
            if len(below) % 2:
                below = self.least[-1] = np.append(below, np.iinfo(np.int64).max)
            self.least.append(below.reshape(-1, 2).min(axis=1))

    def _in_block(self, block: np.ndarray, after: np.ndarray, under: np.ndarray) -> np.ndarray:
        """First place of each block beyond offset ``after`` with an excess below ``under``; -1 if none."""
        found = np.empty(len(block), dtype=np.int64)
        places, rows = np.arange(BLOCK), self.values.reshape(-1, BLOCK)
        for at in range(0, len(block), 1 << 14):
            part = slice(at, at + (1 << 14))
            fits = (rows[block[part]] < under[part, None]) & (places > after[part, None])
            found[part] = np.where(fits.any(axis=1), block[part] * BLOCK + fits.argmax(axis=1), -1)
        return found

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Place of the parenthesis that closes each of ``opens``."""
        under, block = self.values[opens], opens // BLOCK
        closes = self._in_block(block, opens % BLOCK, under)
        left = np.flatnonzero(closes < 0)
        at, level, under_left = block[left], np.zeros(len(left), dtype=np.int64), under[left]
        # Up, until the blocks to the right hold a small enough excess; then down to the first such block.
        climbing = np.arange(len(left))
        for k, least in enumerate(self.least):
            right = at[climbing] + 1
            fits = (at[climbing] % 2 == 0) & (least[np.minimum(right, len(least) - 1)] < under_left[climbing]) & (right < len(least))
            at[climbing[fits]] += 1
            level[climbing[fits]] = k
            climbing = climbing[~fits]
            at[climbing] //= 2
        for k in range(len(self.least) - 1, 0, -1):
            down = np.flatnonzero(level == k)
            first = at[down] * 2
            at[down] = np.where(self.least[k - 1][first] < under_left[down], first, first + 1)
            level[down] = k - 1
        closes[left] = self._in_block(at, np.full(len(left), -1), under_left)
        return closes


def _spine_keys(path: str) -> list[bytes]:
    """A key for each prefix of a path, the empty one included."""
    keys = [b""]
    for at in range(0, len(path), DIGEST):
        keys.append(hashlib.blake2b(keys[-1] + path[at:at + DIGEST].encode(), digest_size=16).digest())
    return keys


def shard_nodes(ids: np.ndarray, paths: list[str], lengths: np.ndarray, shard: int) -> pa.RecordBatch:
    """All nodes of the tree of some conversations that are sorted by path and id.

    ``lengths`` holds the turns' text lengths of all conversations one after another.
    """
    sizes = np.array([len(p) // DIGEST for p in paths])
    shared = np.zeros(len(ids), dtype=np.int64)
    for i in range(1, len(ids)):
        a, b = paths[i - 1], paths[i]
        if a == b:
            shared[i] = sizes[i]
        else:
            while a[shared[i] * DIGEST:(shared[i] + 1) * DIGEST] == b[shared[i] * DIGEST:(shared[i] + 1) * DIGEST]:
                shared[i] += 1
    # Each conversation closes what it does not share with the one before it and opens the rest.
    opened = sizes - shared
    opened[0] += 1
    closed = np.append((sizes[:-1] - shared[1:]), sizes[-1] + 1)
    runs = np.stack([opened, closed], axis=1).ravel()
    parentheses = np.repeat(np.tile(np.array([1, -1], dtype=np.int8), len(ids)), runs)
    by = np.repeat(np.repeat(np.arange(len(ids)), 2), runs)

    excess = Excess(parentheses)
    opens = np.flatnonzero(parentheses == 1)
    closes = excess.find_close(opens)
    depth = excess.values[opens] - 1
    first, after = by[opens], by[closes] + 1
    members = after - first
    least = np.minimum.reduceat(np.append(ids, ids[-1]), np.stack([first, after], axis=1).ravel())[::2]

    # The parent is the last node before this one that is a level higher.
    span = len(opens) + 1
    order = np.argsort(depth * span + np.arange(len(opens)))
    keys = (depth * span + np.arange(len(opens)))[order]
    parent = order[np.searchsorted(keys, (depth - 1) * span + np.arange(len(opens))) - 1]
    parent[0] = -1
    children = np.bincount(parent[1:], minlength=len(opens))

    starts = np.cumsum(sizes) - sizes
    length = np.zeros(len(opens), dtype=np.int64)
    turns = depth > 0
    length[turns] = lengths[starts[first[turns]] + depth[turns] - 1]

    spine = (np.arange(len(opens)) < opened[0]) * LEFT + (closes >= len(parentheses) - closed[-1]) * RIGHT
    inner = spine == 0
    # Running totals over the final nodes: what a subtree holds is a difference.
    until = np.cumsum(np.append(0, parentheses == 1))[closes]
    leaves = np.cumsum(np.append(0, (children == 0) & inner))
    saved = np.cumsum(np.append(0, np.where(inner, (members - 1) * length, 0)))

    # A conversation ends at the last node opened so far. Equal ones open none and are sorted by id.
    digests, ends = np.full(len(opens), NO_IDS, dtype=object), np.full(len(opens), "", dtype=object)
    heads, last_open = np.flatnonzero(opened), np.cumsum(opened) - 1
    for at, to in zip(heads.tolist(), np.append(heads[1:], len(ids)).tolist()):
        joined, node = ",".join(map(str, ids[at:to].tolist())), last_open[at]
        if inner[node]:
            digests[node] = hashlib.sha256(joined.encode()).hexdigest()
        else:
            ends[node] = joined

    keys = {LEFT: _spine_keys(paths[0]), RIGHT: _spine_keys(paths[-1])}
    keys[LEFT | RIGHT] = keys[LEFT]
    node = [keys[s][d] if s else None for s, d in zip(spine.tolist(), depth.tolist())]
    final_children = np.bincount(parent[1:][inner[1:]], minlength=len(opens))
    columns = [least, depth, pa.array(least[parent], mask=parent < 0), members, final_children, leaves[until] - leaves[:-1],
               saved[until] - saved[:-1], digests, length, node, [node[p] if p >= 0 else None for p in parent.tolist()], ends,
               np.full(len(opens), shard), spine]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, _NODE)], schema=_NODE)


def _shards(batches):
    partition = TaskContext.get().partitionId()
    for k, batch in enumerate(b for b in batches if b.num_rows):
        lengths = batch.column("lengths").flatten().to_numpy()
        yield shard_nodes(batch.column("conv_id").to_numpy(), batch.column("path").to_pylist(), lengths, (partition << 32) + k)


def _digests_of_pieces(batches):
    """SHA-256 of each node's ids, whose pieces arrive in order; no more than one batch is held."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, piece in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if key != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(piece.encode())
            else:
                digest.update(b"," + piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                                         ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()], pa.string())],
                                         ["node", "ends_sha256"])


def _merged_spines(spines: DataFrame) -> DataFrame:
    """One row per node that several shards may hold parts of, with its totals over all shards."""
    once = written(spines.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("length").alias("length"), F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"), F.min("shard").alias("shard")), "spines")
    below = once.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    once = once.join(below, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).drop("more")

    # Each node adds itself to its ancestors in the first shard that holds it: they are on the same spine.
    own = once.select("node", "shard", (F.col("n_children") == 0).cast("bigint").alias("leaf"),
                      ((F.col("n_convs") - 1) * F.col("length")).alias("saved"))
    placed = spines.select("node", "shard", "spine", "depth").join(own, ["node", "shard"], "left").fillna(0, ["leaf", "saved"])
    deeper = Window.partitionBy("shard", "spine").orderBy(F.desc("depth"))
    forked = Window.partitionBy("shard")
    both = F.col("spine") == (LEFT | RIGHT)
    sums = [(F.sum(c).over(deeper) + F.when(both, F.sum(F.when(~both, F.col(c)).otherwise(0)).over(forked)).otherwise(0)).alias(c)
            for c in ("leaf", "saved")]
    added = placed.select("node", *sums).groupBy("node").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))

    pieces = spines.filter("ends <> ''").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    ends = pieces.mapInArrow(_digests_of_pieces, "node binary, ends_sha256 string")
    parents = once.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (once.join(added, "node").join(ends, "node", "left").join(parents, "parent", "left")
            .withColumn("n_leaves", F.col("n_leaves") + F.col("leaf")).withColumn("saved_tokens", F.col("saved_tokens") + F.col("saved"))
            .fillna(NO_IDS, "ends_sha256").select("node", *COLUMNS))


def prefix_tree(steps: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns among conversations given as ``conversation_steps``.

    A node is named by its smallest member ``conv_id`` and its ``depth`` in turns; the root has depth
    0 and no parent. ``n_convs`` counts the members, ``n_children`` the nodes one turn longer,
    ``n_leaves`` the childless nodes in its subtree. ``saved_tokens`` is what storing each node of the
    subtree once saves: the length of its last text for every member but one. ``ends_sha256`` digests
    the ids, in order and comma-joined, of the conversations that end there. Each conv_id must come
    once; one without turns ends at the root. Without conversations there are no nodes.
    """
    paths = steps.select("conv_id", F.array_join(F.transform("steps", lambda s: s["turn"]), "").alias("path"),
                         F.transform("steps", lambda s: s["length"].cast("bigint")).alias("lengths"))
    # Equal conversations are spread by id, however many there are.
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = written(ordered.mapInArrow(_shards, _NODE_SQL), "nodes")
    merged = written(_merged_spines(nodes.filter("spine > 0")), "merged")
    above = with_size_checked(merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    final = nodes.filter("spine = 0").join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    return final.select(*COLUMNS).unionByName(merged.select(*COLUMNS))
