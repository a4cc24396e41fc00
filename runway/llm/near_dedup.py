"""Near-duplicate documents, with min-max hashing.

A document is the set of its runs of consecutive words. Under each of many random orders of all
runs, the signature keeps both the first and the last run of the set, so one evaluation gives two
values, each equal for two sets with probability of their Jaccard similarity. Values are banded:
sets that agree in a whole band share a bucket and are compared in full.

Equal sets are one class from the start. A bucket does not pair up its members: in a few rounds,
each class is compared with random leaders of its buckets, which joins groups of copies however
large they are. What still shares a bucket but no component is then compared in full, in blocks of
sets, so that neither pairs nor copies of sets pile up around a large group.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.llm.components import connected_components
from runway.llm.words import mix, run_hashes, word_hashes
from runway.operators.joins import with_size_checked
from runway.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# Two sets of similarity 0.8 share no band with a probability of (1 - 0.8**6)**50, or 3 in 10 million.
BANDS = 50
ORDERS_PER_BAND = 3

# Rounds of comparing with leaders; in the first, a class tries only this many of them.
ROUNDS = 3
FIRST_TRIES = 2
BLOCK_SETS = 256

_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 63, BANDS * ORDERS_PER_BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; of the whole text if it has fewer."""
    words = word_hashes(text)
    return np.unique(run_hashes(words, min(size, len(words)))) if len(words) else words


def band_keys(runs: np.ndarray) -> np.ndarray:
    """One key for each band of a set's signature."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(len(_FACTORS), dtype=np.uint64)
    for at in range(0, len(runs), 1024):
        ordered = _FACTORS[:, None] * runs[None, at:at + 1024]
        np.minimum(low, ordered.min(axis=1), out=low)
        np.maximum(high, ordered.max(axis=1), out=high)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for values in (low, high):
        for part in values.reshape(BANDS, ORDERS_PER_BAND).T:
            keys = mix(keys + part)
    return keys.view(np.int64)


def _sketch(text: Column, size: int) -> Column:
    kind = pa.struct([("n_shingles", pa.int64()), ("set_id", pa.binary()), ("bands", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<n_shingles:bigint,set_id:binary,bands:array<bigint>>")
    def sketch(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            runs = shingles(text.as_py(), size)
            known = {"set_id": hashlib.blake2b(runs.tobytes(), digest_size=16).digest(), "bands": band_keys(runs)}
            out.append({"n_shingles": len(runs)} | (known if len(runs) else {}))
        return pa.array(out, kind)

    return sketch(text)


def _runs(text: Column, size: int) -> Column:
    @F.arrow_udf("binary")
    def runs(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(text.as_py(), size).tobytes() for text in texts], pa.binary())

    return runs(text)


def _similar(left: Column, right: Column, percent: int) -> Column:
    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())

    return similar(left, right)


def _confirmed(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("runs").alias("a_runs"))
    right = sets.select(F.col("id").alias("b"), F.col("runs").alias("b_runs"))
    return cut_lineage(cut_lineage(pairs).join(left, "a").join(right, "b")
                       .filter(_similar(F.col("a_runs"), F.col("b_runs"), percent)).select("a", "b"))


def _named(members: DataFrame, found: DataFrame | None) -> DataFrame:
    """Members of buckets with the component each is in so far."""
    if found is None:
        return members.withColumn("component", F.col("id"))
    return cut_lineage(members.join(found, members["id"] == found["node"], "left").select(
        "bucket", "id", "n", F.coalesce("component", "id").alias("component")))


def _tries(named: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs of each class with leaders of its buckets that are in other components."""
    leaders = cut_lineage(
        named.groupBy("bucket").agg(
            F.min(F.struct(F.xxhash64("id", F.lit(turn)).alias("draw"), F.col("id").alias("leader"),
                           F.col("n").alias("leader_n"), F.col("component").alias("other"))).alias("first"),
            F.min("component").alias("low"), F.max("component").alias("high"))
        .filter("low <> high").select("bucket", "first.leader", "first.leader_n", "first.other"))
    # Sets of too different sizes cannot be similar.
    near = 100 * F.least("n", "leader_n") >= percent * F.greatest("n", "leader_n")
    open_pairs = named.join(leaders, "bucket").filter((F.col("component") != F.col("other")) & near)
    if not turn:
        open_pairs = (open_pairs.groupBy("id", F.pmod("bucket", F.lit(FIRST_TRIES)).alias("try"))
                      .agg(F.min(F.struct(F.xxhash64("bucket"), F.col("leader").alias("leader"))).alias("drawn"))
                      .select("id", "drawn.leader"))
    return open_pairs.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()


def _links_between(percent: int):
    """Links between two blocks of sets, left out where both sets are in one component."""
    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def links(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for ours, theirs in zip(left, right):
            ours, theirs = ours.as_py(), theirs.as_py()
            sets = [np.frombuffer(row["runs"], dtype=np.uint64) for row in theirs]
            sizes = np.array([len(s) for s in sets])
            runs, starts = np.concatenate(sets), np.cumsum(sizes) - sizes
            components = np.array([row["component"] for row in theirs])
            found = []
            for row in ours:
                own = np.frombuffer(row["runs"], dtype=np.uint64)
                at = np.minimum(np.searchsorted(own, runs), len(own) - 1)
                both = np.add.reduceat((own[at] == runs).astype(np.int64), starts)
                near = (100 * both >= percent * (len(own) + sizes - both)) & (components != row["component"])
                found += [{"a": row["id"], "b": theirs[i]["id"]} for i in np.flatnonzero(near)]
            out.append(found)
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return links


def _remaining_links(named: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All links between members of one bucket that are in different components.

    Buckets with the same largest component are searched together: the members outside it are
    compared with each other and with those inside, a block of sets with a block of sets.
    """
    mains = (named.groupBy("bucket", "component").agg(F.count("*").alias("size")).groupBy("bucket")
             .agg(F.max_by("component", "size").alias("main"), F.count("*").alias("parts")).filter("parts > 1"))
    around = cut_lineage(named.join(cut_lineage(mains), "bucket").select("main", "id", "component").distinct())
    sizes = around.groupBy("main").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    placed = cut_lineage(around.join(sizes, "main").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
                         .join(sets, "id"))

    def packed(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("main", F.col("block").alias(f"{name}_block")).agg(
            F.collect_list(F.struct("id", "component", "runs")).alias(name))

    pairs = packed(placed.filter("component <> main"), "ours").join(packed(placed, "theirs"), "main")
    return cut_lineage(pairs.repartition("main", "ours_block", "theirs_block")
                       .select(F.explode(_links_between(percent)("ours", "theirs")).alias("link")).select("link.*"))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    similarity_percent: int = SIMILARITY_PERCENT, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Groups of documents linked by similar texts: (id, n_shingles, component_id).

    Two documents are linked when their sets of ``shingle_words``-word runs (A-Z lower-cased; a
    shorter text is one run) have a Jaccard similarity of at least ``similarity_percent``;
    ``component_id`` is the smallest id that links reach. A null or empty text has no set and is
    linked with nothing. Repeated ids are expected to repeat the same text.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketched = cut_lineage(texts.select("id", _sketch(F.col("text"), shingle_words).alias("s")).select("id", "s.*"))
    classes = (sketched.filter("n_shingles > 0").groupBy("set_id")
               .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n"),
                    F.first("bands").alias("bands")))
    classes = cut_lineage(classes)
    banded = classes.select("id", "n", F.explode("bands").alias("bucket"))
    shared = cut_lineage(banded.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1").select("bucket"))
    members = cut_lineage(banded.join(shared, "bucket"))
    sets = cut_lineage(texts.join(with_size_checked(members.select("id").distinct()), "id", "left_semi")
                       .select("id", _runs(F.col("text"), shingle_words).alias("runs")).dropDuplicates(["id"]))

    links = found = None
    for turn in range(ROUNDS + 1):
        named = _named(members, found)
        new = (_confirmed(sets, _tries(named, turn, similarity_percent), similarity_percent) if turn < ROUNDS
               else _remaining_links(named, sets, similarity_percent))
        links = new if links is None else links.unionByName(new)
        found = connected_components(links)

    groups = (classes.join(found, classes["id"] == found["node"], "left").filter("copies > 1 or node is not null")
              .select("set_id", F.coalesce("component", "id").alias("component")))
    return (sketched.select("id", "n_shingles", "set_id").join(cut_lineage(groups), "set_id", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id")))
