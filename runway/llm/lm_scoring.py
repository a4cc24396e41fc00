"""Log-probabilities of texts under a smoothed n-gram model, as a weighted backoff automaton.

A state of the automaton is the last words read, as many of them as were seen together. Its arcs read
each word that followed them in training, with the smoothed probability. For any other word, a failure
arc drops the oldest word of the state and adds the weight of backing off. A text is scored in one walk
from left to right that carries the state.

Probabilities are those of a Dirichlet prior: after a context seen c times, a word seen x times there
has (x + m * p) / (c + m), where p is its probability after the context without its oldest word. The
weight m of each length follows from the counts (see ``prior_weight``).

The automaton grows with the corpus, so no task ever holds all of it. Documents are dealt into
chunks. Each chunk lists the n-grams it holds, with their counts in its training documents; the
lists are cut by ranges of n-gram hashes, each range adds up its counts over all chunks, and sends
back to each chunk the totals of just the n-grams that chunk asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.llm.words import mix, word_hashes

ORDER = 3
CHUNK_BYTES = 16 << 20
# Long texts are walked in stretches of this many tokens, side by side.
STRETCH = 512
# A chunk's arcs take many times the memory of its texts, so they are made for this many tokens at a time.
PART_TOKENS = 1 << 19
# Counts are summed up in half powers of two.
BANDS = 128

_START, _END = np.uint64(1), np.uint64(2)
_CODEC = "zstd"


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, which is many times slower on large arrays of hashes."""
    values = np.sort(values)
    return values[_new(values)]


def _new(values: np.ndarray) -> np.ndarray:
    """Which of sorted values differ from the one before."""
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return new


def _looked_up(values: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The count of each value's key; looked up in order, which is many times faster than at random."""
    order, held = np.argsort(values), np.empty(len(values))
    held[order] = counts[np.searchsorted(keys, values[order])]
    return held


class TokenRuns:
    """The tokens of a chunk of texts, ends included, and the n-grams that end with them.

    The n-grams are made anew for each pass, one length after another, since all of them at once
    take many times the memory of the texts.
    """

    def __init__(self, texts: pa.ChunkedArray, order: int = ORDER):
        parts = [np.append(word_hashes(text.as_py()), _END) for text in texts]
        self.order, self.lengths = order, np.array([len(p) for p in parts], dtype=np.int64)
        self.words = np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)
        self.first = np.zeros(len(self.words), dtype=bool)
        self.first[np.cumsum(self.lengths) - self.lengths] = True

    def grams(self) -> Iterator[np.ndarray]:
        """The n-gram that ends at each token, for one length after another."""
        gram = self.words
        yield gram
        for size in range(1, self.order):
            # The n-gram that ends at a token is the shorter one that ends before it, plus the token.
            gram = np.roll(gram, 1)
            gram[self.first] = _START
            gram *= np.uint64(2 * size + 1)
            gram += self.words
            gram = mix(gram)
            yield gram

    def counted(self, chosen: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The distinct n-grams of each length, and how often each occurs in the chosen texts."""
        tokens = np.repeat(chosen, self.lengths)
        for gram in self.grams():
            distinct, held = distinct_sorted(gram), np.sort(gram[tokens])
            starts = np.flatnonzero(_new(held))
            total = np.zeros(len(distinct), dtype=np.uint64)
            total[np.searchsorted(distinct, held[starts])] = np.diff(starts, append=len(held))
            yield distinct, total

    def counts(self, chosen: np.ndarray) -> list[np.ndarray]:
        """How often each distinct n-gram occurs in the chosen texts."""
        return [total for _, total in self.counted(chosen)]

    def distinct(self) -> list[np.ndarray]:
        """The distinct n-grams of each length, sorted."""
        return [distinct_sorted(gram) for gram in self.grams()]

    def parts(self, tokens: int = PART_TOKENS) -> Iterator[TokenRuns]:
        """The texts in turn, as many at a time as have about so many tokens."""
        ends = np.concatenate([[0], np.cumsum(self.lengths)])
        cuts = distinct_sorted(np.append(np.searchsorted(ends, np.arange(0, ends[-1], tokens)), len(self.lengths)))
        for a, b in zip(cuts, cuts[1:]):
            part, held = copy(self), slice(ends[a], ends[b])
            part.lengths, part.words, part.first = self.lengths[a:b], self.words[held], self.first[held]
            yield part


def _cuts(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where sorted hashes pass from one range to the next."""
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def _pack(values: np.ndarray) -> bytes:
    """Compressed bytes of 64-bit values: the first bytes of all, then the second ones, and so on."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), _CODEC, asbytes=True)


def _unpack(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * size, _CODEC), dtype=np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view(np.uint64).reshape(size)


@dataclass(frozen=True)
class Totals:
    """n-grams of one length in all training texts: how many there are, and their uses, by band of count."""

    grams: np.ndarray
    uses: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Totals:
        seen = counts[counts > 0].astype(np.float64)
        band = (2 * np.log2(seen)).astype(np.int64)
        return cls(np.bincount(band, minlength=BANDS).astype(np.uint64), np.bincount(band, seen, BANDS).astype(np.uint64))

    def pack(self) -> bytes:
        return _pack(np.concatenate([self.grams, self.uses]))

    @classmethod
    def merged(cls, packed: list[bytes]) -> Totals:
        return cls(*np.sum([_unpack(data, 2 * BANDS) for data in packed], axis=0, dtype=np.uint64).reshape(2, BANDS))

    @property
    def tokens(self) -> int:
        return int(self.uses.sum())

    @property
    def distinct(self) -> int:
        return int(self.grams.sum())

    @property
    def discount(self) -> float:
        """What every seen word gives up for unseen ones; from the words seen once and twice."""
        once, twice = int(self.grams[0]), int(self.grams[2])
        return min(0.95, once / (once + 2 * twice)) if once else 0.5


def prior_weight(contexts: Totals, grams: Totals) -> float:
    """How many uses of a context its prior counts for.

    If any one token is left out of the training texts, those whose n-gram occurs once become new in
    their context. The weight is the one at which backing off is as frequent as that.
    """
    held = contexts.grams > 0
    uses = contexts.uses[held].astype(np.float64)
    left = uses / contexts.grams[held] - 1
    low, high = -10.0, 40.0
    for _ in range(60):
        middle = (low + high) / 2
        enough = np.sum(uses * 2 ** middle / (left + 2 ** middle)) >= float(grams.grams[0])
        low, high = (low, middle) if enough else (middle, high)
    return 2 ** high


class Automaton:
    """The arcs that the texts of a chunk can take, for each token and each length of the state before it.

    Words never seen are one unknown word, which has the probability mass that the seen words give
    up. Over all words and the unknown one, the probabilities after any state add up to 1.

    ``counts`` are those of the n-grams in ``known``, by default the distinct ones of the texts.
    """

    def __init__(self, runs: TokenRuns, counts: list[np.ndarray], totals: list[Totals], known: list[np.ndarray] | None = None):
        laid_out = map(_looked_up, runs.grams(), known or runs.distinct(), counts)
        self.lengths, self.uses = runs.lengths, next(laid_out)
        words, d = totals[0], totals[0].discount
        n = max(words.tokens, 1)
        unseen = max(d * words.distinct, 1e-3 if words.tokens else 1.0) / n
        chance = np.where(self.uses > 0, (self.uses - d) / n, unseen)
        # Every text has one end, so ends count the texts and thereby the starts.
        texts = self.uses[-1] if len(self.uses) else 0.0
        self.has_arc, self.arc, self.failure = [self.uses > 0], [np.log10(chance)], [np.zeros(0)]
        before = self.uses
        for length, seen in enumerate(laid_out, 1):
            context = np.roll(before, 1)
            context[runs.first] = texts
            m = prior_weight(totals[length - 1], totals[length])
            context += m
            chance *= m
            chance += seen
            chance /= context
            self.has_arc.append(seen > 0)
            self.arc.append(np.log10(chance))
            self.failure.append(np.log10(m / context))
            before = seen

    def walk(self, stretch: int = STRETCH) -> np.ndarray:
        """log10 probability of each token, with all texts read side by side from left to right.

        Long texts are cut into stretches. Each one but a text's first starts without a state, as many
        tokens early as a state can hold. What it gives those tokens is overwritten by the stretch
        they belong to, which reaches them later.
        """
        longest = len(self.arc) - 1
        lengths, stretch = self.lengths, max(stretch, 2 * longest + 1)
        pieces = -(-lengths // stretch)
        part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = np.repeat(np.cumsum(lengths) - lengths, pieces) + part * stretch
        end = np.minimum(begin + stretch, np.repeat(np.cumsum(lengths), pieces))
        begin = begin - longest * (part > 0)
        order = np.argsort(begin - end, kind="stable")
        begin, size = begin[order], (end - begin)[order]
        state = np.where(part[order] > 0, 0, longest)
        scores = np.zeros(int(lengths.sum()))
        for step in range(int(size[0]) if len(size) else 0):
            reading = int(np.searchsorted(-size, -step))
            at, held, score = begin[:reading] + step, state[:reading], np.zeros(reading)
            for length in range(longest, 0, -1):
                fails = (held == length) & ~self.has_arc[length][at]
                score += np.where(fails, self.failure[length][at], 0.0)
                held = held - fails
            for length in range(longest + 1):
                score += np.where(held == length, self.arc[length][at], 0.0)
            scores[at] = score
            # An unknown word leads back to the state without words.
            state[:reading] = np.where((held > 0) | self.has_arc[0][at], np.minimum(held + 1, longest), 0)
        return scores


def score_texts(documents: DataFrame, training: Column, order: int = ORDER, id_column: str = "doc_id",
                text_column: str = "text", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Score every whole text with a model learned from the rows where ``training`` is true.

    Returns (id, n_tokens, n_known, train_tokens, base_score, score): the tokens are the words
    (A-Z lower-cased) and one end; ``n_known`` of them occur among the ``train_tokens``.
    ``base_score`` is the log10 probability under single-word counts with 0.5 added to each,
    ``score`` that of the backoff model. A null or empty text is just its end. Without training
    rows every token is unknown. Repeated rows are counted and scored each time.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                            F.coalesce(training, F.lit(False)).alias("training"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    at_least = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = max(at_least, -(-size // chunk_bytes))
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int"))

    questions = pa.schema([("range", pa.int32()), ("chunk", pa.int32()), ("length", pa.int32()), ("size", pa.int32()),
                           ("keys", pa.binary()), ("counts", pa.binary())])

    def ask(table: pa.Table) -> pa.Table:
        runs = TokenRuns(table["text"], order)
        chunk, out = table["chunk"][0].as_py(), []
        for length, (keys, total) in enumerate(runs.counted(table["training"].to_numpy())):
            cuts = _cuts(keys, chunks)
            out.append(pa.Table.from_pylist([
                {"range": i, "chunk": chunk, "length": length, "size": b - a, "keys": _pack(np.diff(keys[a:b], prepend=np.uint64(0))),
                 "counts": _pack(total[a:b])} for i, (a, b) in enumerate(zip(cuts, cuts[1:]))], questions))
        return pa.concat_tables(out)

    def answer(table: pa.Table) -> pa.Table:
        out = []
        for length in range(order):
            lists = table.filter(pc.field("length") == length).to_pylist()
            keys = [np.cumsum(_unpack(row["keys"], row["size"]), dtype=np.uint64) for row in lists]
            distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.bincount(place, np.concatenate([_unpack(row["counts"], row["size"]) for row in lists]).astype(np.float64),
                                minlength=len(distinct)).astype(np.uint64)
            parts = np.split(total[place], np.cumsum([len(k) for k in keys])[:-1])
            summary = Totals.of(total).pack()
            out += [{"chunk": row["chunk"], "length": length, "range": row["range"], "size": row["size"],
                     "counts": _pack(part), "totals": summary} for row, part in zip(lists, parts)]
        return pa.Table.from_pylist(out, pa.schema([
            ("chunk", pa.int32()), ("length", pa.int32()), ("range", pa.int32()), ("size", pa.int32()),
            ("counts", pa.binary()), ("totals", pa.binary())]))

    def traverse(texts: pa.Table, answers: pa.Table) -> pa.Table:
        runs = TokenRuns(texts["text"], order)
        answers = sorted(answers.to_pylist(), key=lambda row: (row["length"], row["range"]))
        by_length = [[row for row in answers if row["length"] == length] for length in range(order)]
        totals = [Totals.merged([row["totals"] for row in rows]) for rows in by_length]
        counts = [np.concatenate([_unpack(row["counts"], row["size"]) for row in rows]) for rows in by_length]
        del answers, by_length
        known, out = runs.distinct(), []
        for part in runs.parts():
            automaton, starts = Automaton(part, counts, totals, known), np.cumsum(part.lengths) - part.lengths
            base = np.log10((automaton.uses + 0.5) / (totals[0].tokens + 0.5 * (totals[0].distinct + 1)))
            out.append((np.add.reduceat((automaton.uses > 0).astype(np.int64), starts), np.add.reduceat(base, starts),
                        np.add.reduceat(automaton.walk(), starts)))
        n_known, base_score, score = map(np.concatenate, zip(*out))
        return pa.table({"id": texts["id"], "n_tokens": runs.lengths, "n_known": n_known,
                         "train_tokens": np.full(len(score), totals[0].tokens), "base_score": base_score, "score": score})

    asked = dealt.groupBy("chunk").applyInArrow(
        ask, "range int, chunk int, length int, size int, keys binary, counts binary")
    answered = asked.groupBy("range").applyInArrow(
        answer, "chunk int, length int, range int, size int, counts binary, totals binary")
    id_type = documents.select(id_column).schema[0].dataType.simpleString()
    scored = dealt.groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInArrow(
        traverse, f"id {id_type}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    return scored.withColumnRenamed("id", id_column)
