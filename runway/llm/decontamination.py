"""Benchmark passages in documents, found with Wu-Manber search over words.

Every run of ``window`` consecutive words of a benchmark item is a pattern. The search looks at
the block of two words at the end of the current window: a shift table says how far the window
may jump because no pattern holds that block any closer to its end. Only blocks that end a
pattern lead to a bucket of patterns, which are compared word by word. Clean text is passed over
in jumps of nearly a whole window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from runway.operators.ordering import expand_counts

WINDOW = 10
# Benchmark text held by one pass over the documents; a larger benchmark takes several passes.
PASS_BYTES = 32 << 20

# Words are runs of digits, letters and anything beyond ASCII; all other bytes separate them.
_SEPARATORS = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_SEPARATORS).split()


def joined(ranges: Iterable[list[int]]) -> list[list[int]]:
    """Ranges [start, end) in order, with overlapping and touching ones merged."""
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


class WordSearch:
    """Wu-Manber tables for patterns that all have the same number of words."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.longest = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block:end]
                self.shifts[block] = min(self.shifts.get(block, self.longest), length - end)
            self.buckets[pattern[-self.block:]][pattern] = items

    def find(self, words: list[bytes]):
        """(end, items) of every occurrence, in order."""
        end, block, shifts, longest = self.length, self.block, self.shifts, self.longest
        while end <= len(words):
            suffix = tuple(words[end - block:end])
            shift = shifts.get(suffix, longest)
            if shift:
                end += shift
                continue
            items = self.buckets[suffix].get(tuple(words[end - self.length:end]))
            if items:
                yield end, items
            end += 1


class PassageFinder:
    """Finds the windows of benchmark items; a shorter item is one window of all its words."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW, shortest: int = 1):
        by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = words_of(text)
            size = min(window, len(words))
            if size >= max(1, shortest):
                for at in range(len(words) - size + 1):
                    by_length[size][tuple(words[at:at + size])].add(item)
        self.searches = [WordSearch(size, dict(patterns)) for size, patterns in sorted(by_length.items())]

    def scan(self, text: str | None) -> tuple[int, list[list[int]], list[str]]:
        """Number of words, the merged word ranges [start, end) that are hit, and the items."""
        words, items, ranges = words_of(text), set(), []
        for search in self.searches:
            for end, found in search.find(words):
                items |= found
                ranges.append([end - search.length, end])
        return len(words), joined(ranges), sorted(items)


FOUND = "n_words:bigint,hits:array<struct<start:int,end:int>>,items:array<string>"
_FOUND = pa.struct([("n_words", pa.int64()),
                    ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    ("items", pa.list_(pa.string()))])


def _scan(finder: Broadcast):
    @F.arrow_udf(f"struct<{FOUND}>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = (finder.value.scan(text.as_py()) for text in texts)
        return pa.array([{"n_words": n, "hits": [{"start": a, "end": b} for a, b in hits], "items": items}
                         for n, hits, items in rows], _FOUND)

    return scan


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, shortest: int = 1,
                  id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
                  item_text_column: str = "text", pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Benchmark passages in each document: (id, n_words, hits, items).

    ``hits`` are the word ranges [start, end) inside any occurrence of a benchmark window, merged
    and in order; ``items`` the ids, as strings, of the items those windows come from. Items with
    fewer than ``shortest`` words are not searched for. A null or empty text has no words and no
    hits, in a document as in an item; without items nothing is hit.

    A null item id counts as an empty one. Repeated rows stay, each with its own result.

    The search tables are sent to every task, so each pass takes at most about ``pass_bytes`` of
    benchmark text. The results of several passes are merged by document id and text.
    """
    item = F.coalesce(F.col(item_column).cast("string"), F.lit(""))
    items = benchmark.select(item.alias("item"), F.col(item_text_column).alias("passage"))
    size = items.agg(F.sum(F.octet_length("passage"))).first()[0] or 0
    passes = -(-size // pass_bytes) or 1
    parts = []
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item", "passage"), F.lit(passes)) == k)
        finder = PassageFinder([tuple(row) for row in part.collect()], window, shortest)
        scan = _scan(documents.sparkSession.sparkContext.broadcast(finder))
        parts.append(documents.select(F.col(id_column).alias("_id"), F.md5(F.col(text_column).cast("binary")).alias("_text"),
                                      F.lit(k).alias("_pass"), scan(F.col(text_column)).alias("_found")))
    if passes == 1:
        return parts[0].select(F.col("_id").alias(id_column), "_found.*")
    # Rows with the same id and text have the same result, so one of them stands for all in each pass.
    of = [F.first(F.when(F.col("_pass") == k, F.col("_found")), ignorenulls=True).alias(f"_{k}") for k in range(passes)]
    once = reduce(DataFrame.unionAll, parts).groupBy("_id", "_text").agg(F.count_if(F.col("_pass") == 0).alias("_rows"), *of)
    every = [F.array(*[F.col(f"_{k}")[name] for k in range(passes)]) for name in ("hits", "items")]
    merged = once.select(F.col("_id").alias(id_column), "_rows", F.col("_0")["n_words"].alias("n_words"), _merged(F.flatten(every[0])).alias("hits"),
                         F.array_sort(F.array_distinct(F.flatten(every[1]))).alias("items"))
    return expand_counts(merged, "_rows")


@F.arrow_udf(ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])))
def _merged(ranges: pa.Array) -> pa.Array:
    """Ranges in order, with overlapping and touching ones joined."""
    rows = (joined([hit["start"], hit["end"]] for hit in hits) for hits in ranges.to_pylist())
    return pa.array([[{"start": a, "end": b} for a, b in row] for row in rows], _FOUND.field("hits").type)


def words_hit(hits: str = "hits"):
    """Number of words inside the merged ranges."""
    return F.aggregate(F.col(hits), F.lit(0).cast("bigint"), lambda n, hit: n + hit["end"] - hit["start"])
