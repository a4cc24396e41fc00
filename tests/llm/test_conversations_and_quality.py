"""Prefix trees, conversation repair and quality rules against brute force on small rows.

All chat turns and texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import pytest

from runway.llm import conversation_repair, prefix_tree, quality_rules

TURN = "conv_id bigint, turn int, role string, text string, depth int, node string"


def turns(spark, rows):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, 3, "x") for row in rows], TURN)


def test_prefix_tree(spark):
    rows = [(5, 1, "user", "hi"), (5, 2, "assistant", "hello"), (7, 0, "user", "hi"), (7, 9, "assistant", "hello"), (7, 10, "user", "x" * 3000),
            (6, None, None, None), (None, 1, "user", "lost"), (8, 2, "b", "c"), (8, 1, "a", "bc"), (9, 1, "ab", "c"), (9, 1, "ab", "c")]
    got = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in prefix_tree.prefix_tree(prefix_tree.conversation_steps(turns(spark, rows))).collect()}
    none, digest = hashlib.sha256(b"").hexdigest(), lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[5, 0] == (None, 5, 4, 4, 7, none)
    assert got[5, 1] == (5, 2, 1, 1, 7, none)
    assert got[5, 2] == (5, 2, 1, 1, 5, digest("5"))
    assert got[7, 3] == (5, 1, 0, 1, 0, digest("7"))
    assert got[6, 1] == (5, 1, 0, 1, 0, digest("6"))
    assert got[8, 2] == (8, 1, 0, 1, 0, digest("8")) and got[9, 2] == (9, 1, 0, 1, 0, digest("9"))
    assert len(got) == 9
    assert prefix_tree.prefix_tree(prefix_tree.conversation_steps(turns(spark, rows[:0] or rows)).limit(0)).count() == 0


def test_copies_in_many_shards_are_one_node(spark):
    rows = [(c, t, "user", f"turn {t}") for c in range(300) for t in range(3)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 9)
    got = prefix_tree.prefix_tree(prefix_tree.conversation_steps(turns(spark, rows))).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    ends = hashlib.sha256(",".join(map(str, range(300))).encode()).hexdigest()
    assert sorted((r["depth"], r["n_convs"], r["saved_tokens"], r["n_leaves"]) for r in got) == [(d, 300, 299 * 6 * min(3, 4 - d), 1) for d in range(4)]
    assert [r["ends_sha256"] for r in got if r["depth"] == 3] == [ends]


def cheapest_by_enumeration(rows):
    """Smallest (cost, audit) over every choice of edits with up to two insertions in each gap."""
    best = None
    for inserts in itertools.product(range(3), repeat=len(rows) + 1):
        if sum(inserts) > 4:
            continue
        for choice in itertools.product("DKR", repeat=len(rows)):
            audit, roles, cost = "I" * inserts[0], ["?"] * inserts[0], 3 * inserts[0]
            for (role, fault), letter, more in zip(rows, choice, inserts[1:]):
                if letter != "D" and fault in (conversation_repair.BLANK, conversation_repair.DUPLICATE):
                    break
                cost += {"D": 4, "K": 0, "R": 3}[letter] + 3 * more + 3 * (letter != "D" and fault == conversation_repair.TRUNCATED)
                roles += ([] if letter == "D" else [role[0] if letter == "K" else "?"]) + ["?"] * more
                audit += letter + "I" * more
            else:
                pattern = "".join("[ua]" if r == "?" else re.escape(r) for r in roles)
                fits = any(re.fullmatch(pattern, s + "ua" * n) for s in ("", "s") for n in range(1, 6)) or not roles
                if fits and (best is None or (cost, audit) < best):
                    best = cost, audit
    return best


def test_repair_is_cheapest_and_first():
    rng = random.Random(5)
    for _ in range(60):
        rows = [(rng.choice(["system", "user", "assistant", "tool"]), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randrange(0, 5))]
        repair, audit = conversation_repair.Repair(), ""
        for role, fault in rows:
            audit += "".join(e.letter for e in repair.add(role, "text", fault))
        cost, rest = repair.finish()
        assert (cost, audit + "".join(e.letter for e in rest)) == cheapest_by_enumeration(rows), rows


def test_certain_edits_are_forgotten():
    repair, held = conversation_repair.Repair(), 0
    for k in range(4000):
        repair.add("user" if k % 2 == 0 else "assistant", "fine.", conversation_repair.SOUND)
        held = max(held, max(e.length for e in repair.survivors.values()) - repair.root.length)
    assert held < 20


def test_repair_report_and_turns(spark):
    rows = [(1, 1, "user", "Hi."), (1, 3, "assistant", " \n"), (1, 4, "assistant", "Yes!"), (2, None, None, None), (3, 1, "user", "Hi."),
            (3, 1, "user", "Hi."), (None, 1, "user", "lost"), (4, 1, "system", "Be kind."), (4, 2, "user", "long " * 5000)]
    got = {r["conv_id"]: tuple(r)[1:-1] for r in conversation_repair.repair_report(turns(spark, rows)).collect()}
    assert got == {1: (1, 1, 0, 0, 1, 4, "KDK"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 0, 1, 0, 1, 7, "KDI"), 4: (0, 0, 0, 1, 0, 6, "KKI")}
    fixed = conversation_repair.repaired_turns(turns(spark, rows)).collect()
    assert sorted(map(tuple, fixed)) == [(1, 1, "user", "Hi."), (1, 2, "assistant", "Yes!"), (3, 1, "user", "Hi."), (3, 2, "assistant", ""),
                                         (4, 1, "system", "Be kind."), (4, 2, "user", "long " * 5000), (4, 3, "assistant", "")]
    assert conversation_repair.repair_report(turns(spark, rows).limit(0)).count() == 0


def counted(text):
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = list(zip(words, words[1:], words[2:]))
    times = Counter(runs)
    hit = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(hit)


def test_quality_statistics():
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "A a A a A a", "é# x|y\n\né# x|y\n", "a b c a b c", "long word " * 30000]
    texts += ["".join(rng.choice("ab AB\n#é") for _ in range(rng.randrange(60))) for _ in range(300)]
    for text in texts:
        assert tuple(quality_rules.text_statistics(text).values())[:5] == counted(text), text


def test_junk_is_rejected_and_does_not_widen_the_usual(spark):
    rng = random.Random(8)

    def prose(n):
        return " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randrange(1, 10))) for _ in range(n)) + "."

    rows = [(k, prose(rng.randrange(60, 400)), None if k % 3 == 0 else "en", "s", 1, "x") for k in range(600)]
    rows += [(1000 + k, prose(200).upper() if k % 2 else prose(200).replace(" ", " ### "), "en", "s", 1, "x") for k in range(120)]
    rows += [(2000, None, None, None, None, None), (2001, "too short", "en", "s", 1, "x"), (2002, prose(200), "xx", "rare", 1, "x"), (0, rows[0][1], None, "s", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_words int, group string")
    got = quality_rules.judge_quality(docs).collect()
    assert len(got) == len(rows)
    assert all(r["kept"] == (r["doc_id"] < 1000 or r["doc_id"] == 2002) for r in got), [tuple(r) for r in got if r["kept"] != (r["doc_id"] < 1000)]
    assert quality_rules.judge_quality(docs.limit(0)).count() == 0
