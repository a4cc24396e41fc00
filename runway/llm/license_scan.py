"""License notices in documents, found by patience alignment with their published wording.

Words that occur once in the text and once in the template anchor the alignment; the longest run
of anchors in the same order on both sides is kept, and the gaps between them are aligned in the
same way. The share of the template's words that find a partner is its coverage, which survives
inserted names, reflowed lines and small edits. Licenses whose notices differ in a word or two are
told apart by the words without a partner, on either side.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.llm.decontamination import words_of
from runway.llm.license_texts import LICENSE_NOTICES

COVERAGE = 0.8


def longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by their first number, whose second numbers also rise."""
    tails: list[int] = []
    ends: list[int] = []
    back = [-1] * len(pairs)
    for i, (_, value) in enumerate(pairs):
        at = bisect_left(tails, value)
        back[i] = ends[at - 1] if at else -1
        tails[at:at + 1], ends[at:at + 1] = [value], [i]
    out, i = [], ends[-1] if ends else -1
    while i >= 0:
        out.append(pairs[i])
        i = back[i]
    return out[::-1]


def align(text: list[bytes], template: list[bytes]) -> list[tuple[int, int]]:
    """Partners (text word, template word) by patience alignment, in order."""
    out, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            out.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            out.append((a_end, b_end))
        ours, theirs = Counter(text[a:a_end]), Counter(template[b:b_end])
        where = {word: b + i for i, word in enumerate(template[b:b_end]) if theirs[word] == 1}
        anchors = longest_increasing([(a + i, where[word]) for i, word in enumerate(text[a:a_end])
                                      if word in where and ours[word] == 1])
        for i, j in anchors:
            out.append((i, j))
            todo.append((a, i, b, j))
            a, b = i + 1, j + 1
        if anchors:
            todo.append((a, a_end, b, b_end))
    return sorted(out)


class LicenseScanner:
    """Templates with the words that lead to them: the ones that fewest templates share.

    A template has more leads than words that a notice may lack, so every notice has one of them.
    """

    def __init__(self, notices: dict[str, str], coverage: float = COVERAGE):
        self.coverage = coverage
        self.templates = {name: words_of(text) for name, text in notices.items()}
        shared = Counter(word for words in self.templates.values() for word in set(words))
        self.leads: dict[bytes, list[tuple[str, int]]] = {}
        for name, words in self.templates.items():
            rare = sorted(range(len(words)), key=lambda i: (words.count(words[i]), shared[words[i]], -len(words[i])))
            for i in rare[:int((1 - coverage) * len(words) + 1e-9) + 1]:
                self.leads.setdefault(words[i], []).append((name, i))

    def scan(self, text: str | None) -> list[dict]:
        """Notices covered well enough, in text order; where some overlap, the one with the best balance of words."""
        words, found, tried = words_of(text), [], set()
        for at, word in enumerate(words):
            for name, place in self.leads.get(word, ()):
                template = self.templates[name]
                slack = 2 + len(template) // 10
                lo, hi = max(0, at - place - slack), at - place + len(template) + slack
                if (name, lo) in tried:
                    continue
                tried.add((name, lo))
                partners = align(words[lo:hi], template)
                share = len(partners) / len(template)
                if share >= self.coverage:
                    start, end = lo + partners[0][0], lo + partners[-1][0] + 1
                    unmatched = len(template) + end - start - 2 * len(partners)
                    found.append((len(partners) - unmatched, share, name, start, end))
        kept: list[dict] = []
        for _, share, name, start, end in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[3])):
            if all(end <= k["start"] or k["end"] <= start for k in kept):
                kept.append({"license": name, "coverage": share, "start": start, "end": end})
        return sorted(kept, key=lambda k: k["start"])


def scan_licenses(documents: DataFrame, notices: dict[str, str] | None = None, coverage: float = COVERAGE,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License notices of every document: (id, notices).

    ``notices`` holds (license, coverage, start, end) in text order, positions counting words, ends
    exclusive. Of overlapping notices the one stays that has most matched words left after taking off
    unmatched ones. Null, empty and unlicensed texts have none. Repeated rows are answered alike. Nothing is shuffled.
    """
    scanner = LicenseScanner(notices or LICENSE_NOTICES, coverage)
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<license:string,coverage:double,start:int,end:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([scanner.scan(text.as_py()) for text in texts], kind)

    return documents.select(F.col(id_column), scan(F.col(text_column)).alias("notices"))
