"""URL filtering by many wildcard rules at once, with a bit-parallel Shift-And automaton.

All rules are packed into the bits of a few 64-bit words. One step reads one character of a URL
and advances every rule together: shift, mask with the character's bits, and keep the bits that
stand on a wildcard. A batch of URLs is advanced side by side, so the cost per character does not
depend on the number of rules until they fill another word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# Stands between host and path; Unicode reserves this code point for internal use.
HOST_END = "\ufdd0"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A host, optionally followed by ``/`` and the start of a path, and what to do with matches.

    The rule fits the host and all its subdomains. ``*`` stands for any run of characters and
    ``?`` for one character; neither crosses from the host into the path.
    """

    pattern: str
    verdict: str


class ShiftAnd:
    """Anchored glob patterns over code points, matched together.

    Bit i of a pattern means "its first i symbols are read". A pattern's last bit loops on every
    character, so each pattern matches any string that it is a prefix of.
    """

    def __init__(self, globs: list[str]):
        literals = sorted({ord(c) for g in globs for c in g if c not in "*?"} | {ord(HOST_END)})
        self.codes = np.array(literals, dtype=np.uint32)
        starts, accepts, steps, stars = [], [], [], []
        size = 0
        for glob in globs:
            starts.append(size)
            for symbol in glob:
                if symbol == "*":
                    stars.append(size)
                else:
                    size += 1
                    steps.append((size, symbol))
            accepts.append(size)
            size += 1
        words = max(1, -(-size // 64))
        # One row of masks per literal, and a last one for every other character.
        self.step = np.zeros((len(literals) + 1, words), dtype=np.uint64)
        self.loop = np.zeros_like(self.step)
        end = literals.index(ord(HOST_END))
        for bit, symbol in steps:
            if symbol == "?":
                self._set(self.step, slice(None), bit)
                self._clear(self.step, end, bit)
            else:
                self._set(self.step, literals.index(ord(symbol)), bit)
        for bit in stars:
            self._set(self.loop, slice(None), bit)
            self._clear(self.loop, end, bit)
        for bit in accepts:
            self._set(self.loop, slice(None), bit)
        self.start = np.zeros(words, dtype=np.uint64)
        for bit in starts:
            self.start[bit // 64] |= np.uint64(1 << bit % 64)
        self.accepts = np.array(accepts, dtype=np.int64)

    @staticmethod
    def _set(masks: np.ndarray, row, bit: int) -> None:
        masks[row, bit // 64] |= np.uint64(1 << bit % 64)

    @staticmethod
    def _clear(masks: np.ndarray, row, bit: int) -> None:
        masks[row, bit // 64] &= ~np.uint64(1 << bit % 64)

    def matches(self, texts: list[str]) -> np.ndarray:
        """A row per text and a column per pattern: whether the pattern matches the text."""
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
        found = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        kinds = np.where(self.codes[found] == codes, found, len(self.codes))
        # Longest first: the texts still being read are always the first rows.
        order = np.argsort(-lengths, kind="stable")
        offsets = (np.cumsum(lengths) - lengths)[order]
        active = len(texts) - np.searchsorted(lengths[order][::-1], np.arange(lengths.max(initial=0)), side="right")
        state = np.tile(self.start, (len(texts), 1))
        for at, rows in enumerate(active):
            kind, now = kinds[offsets[:rows] + at], state[:rows]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:rows] = (moved & self.step[kind]) | (now & self.loop[kind])
        hit = (state[:, self.accepts // 64] >> (self.accepts % 64).astype(np.uint64)) & np.uint64(1)
        out = np.empty(hit.shape, dtype=bool)
        out[order] = hit.astype(bool)
        return out


class UrlRules:
    """Rules in order of preference: the longest pattern that fits a URL decides."""

    ROWS_AT_ONCE = 2048

    def __init__(self, rules: list[UrlRule]):
        self.rules = sorted(rules, key=lambda r: (-len(r.pattern), r.pattern))
        globs = []
        for rule in self.rules:
            host, slash, path = rule.pattern.partition("/")
            glob = host.lower() + HOST_END + slash + path
            globs += [glob, "*." + glob]
        self.automaton = ShiftAnd(globs)

    def first(self, urls: list[str]) -> np.ndarray:
        """Index in ``rules`` of the rule that decides each canonical URL, or -1."""
        out = np.full(len(urls), -1, dtype=np.int64)
        for lo in range(0, len(urls) if self.rules else 0, self.ROWS_AT_ONCE):
            hit = self.automaton.matches(urls[lo:lo + self.ROWS_AT_ONCE])
            hit = hit[:, ::2] | hit[:, 1::2]
            out[lo:lo + len(hit)] = np.where(hit.any(axis=1), hit.argmax(axis=1), -1)
        return out


def url_host(url: Column) -> Column:
    """Host of a URL, A-Z lower-cased; empty for null or without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL_PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL up to its query or fragment; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[UrlRule], patterns: list[UrlRule] = (),
               default: str = ALLOW, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Allow or block every URL: (id, host, path, rule, verdict, pattern).

    The longest of ``rules`` that fits decides and is named in ``rule``. Where none fits, the
    longest of the more general ``patterns`` decides and is named in ``pattern``; else ``default``
    holds. A null URL or one without a scheme has an empty host and path, which only wildcards can
    fit. Repeated rows are judged alike; other columns are not read. Nothing is shuffled.
    """
    first, second = UrlRules(list(rules)), UrlRules(list(patterns))

    @F.arrow_udf("struct<rule:string,pattern:string,verdict:string>")
    def judge(urls: pa.Array) -> pa.Array:
        urls = urls.to_pylist()
        out = []
        for i, j in zip(first.first(urls), second.first(urls)):
            rule = first.rules[i] if i >= 0 else None
            pattern = second.rules[j] if j >= 0 and rule is None else None
            out.append({"rule": rule and rule.pattern, "pattern": pattern and pattern.pattern,
                        "verdict": (rule or pattern).verdict if rule or pattern else default})
        return pa.array(out, pa.struct([("rule", pa.string()), ("pattern", pa.string()), ("verdict", pa.string())]))

    parts = pages.select(F.col(id_column), url_host(F.col(url_column)).alias("host"),
                         url_path(F.col(url_column)).alias("path"))
    return (parts.withColumn("judged", judge(F.concat("host", F.lit(HOST_END), "path")))
            .select(id_column, "host", "path", "judged.rule", "judged.verdict", "judged.pattern"))
