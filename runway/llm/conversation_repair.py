"""Cheapest repair of conversations whose turns are out of order, blank, repeated or cut off.

A well-formed conversation has an optional system turn and then pairs of a user's turn and an
assistant's, or no turn at all. A Viterbi search over what came last finds the cheapest edits. All
surviving histories hang in one tree of back-pointers, whose nodes count their uses. Once all
survivors share an ancestor, the edits up to it are certain: they are written out and forgotten.
So a task holds only the undecided end of one conversation, and equally cheap histories are
compared over just that end, in full.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
RETYPE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# What came last: nothing yet, a system turn, a user's or an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {START: (USER, "user"), SYSTEM: (USER, "user"), USER: (ASSISTANT, "assistant"), ASSISTANT: (USER, "user")}
_KEEP = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
_LEGAL = {"su", "ua", "au"}


class Edit:
    """One edit of a history; ``role`` is None if it leaves no turn."""

    __slots__ = ("parent", "cost", "letter", "role", "text", "length", "uses")

    def __init__(self, parent: Edit | None, cost: int, letter: str, role: str | None, text: str):
        self.parent, self.cost, self.letter, self.role, self.text = parent, cost, letter, role, text
        self.length, self.uses = (parent.length + 1, 0) if parent else (0, 0)


def _comes_first(one: Edit, other: Edit) -> bool:
    """Whether one history's letters sort before another's, read back to where the two part."""
    mine, theirs = [], []
    while one is not other:
        a, b = one.length, other.length
        if a >= b:
            mine.append(one.letter)
            one = one.parent
        if b >= a:
            theirs.append(other.letter)
            other = other.parent
    return mine[::-1] < theirs[::-1]


class Repair:
    """Takes the turns of one conversation in order and gives back edits as soon as they are certain."""

    def __init__(self):
        self.root = Edit(None, 0, "", None, "")
        self.survivors = {START: self.root}
        self.root.uses = 1
        self._insert(self.survivors)

    def _offer(self, found: dict[int, Edit], state: int, edit: Edit) -> bool:
        best = found.get(state)
        if best and (best.cost < edit.cost or best.cost == edit.cost and not _comes_first(edit, best)):
            return False
        edit.uses += 1
        edit.parent.uses += 1
        found[state] = edit
        if best:
            self._release(best)
        return True

    def _release(self, edit: Edit) -> None:
        """Give up one use of an edit, and of all before it that only it used."""
        edit.uses -= 1
        while not edit.uses and edit.parent:
            edit = edit.parent
            edit.uses -= 1

    def _insert(self, found: dict[int, Edit]) -> None:
        changed = True
        while changed:
            changed = False
            for state, edit in list(found.items()):
                after, role = _NEXT[state]
                if found.get(state) is edit:
                    changed |= self._offer(found, after, Edit(edit, edit.cost + INSERT_COST, "I", role, ""))

    def add(self, role: str, text: str, fault: int) -> list[Edit]:
        found: dict[int, Edit] = {}
        for state, edit in self.survivors.items():
            self._offer(found, state, Edit(edit, edit.cost + DELETE_COST, "D", None, ""))
            if fault in (BLANK, DUPLICATE):
                continue
            cost = edit.cost + (TRUNCATED_COST if fault == TRUNCATED else 0)
            after, name = _NEXT[state]
            self._offer(found, after, Edit(edit, cost + RETYPE_COST, "R", name, text))
            kept = _KEEP.get((state, role[:1]))
            if kept is not None:
                self._offer(found, kept, Edit(edit, cost, "K", role, text))
        self._insert(found)
        self._drop_hopeless(found)
        for edit in self.survivors.values():
            self._release(edit)
        self.survivors = found
        return self._certain(next(iter(found.values()))) if self.root.uses == 1 else []

    def _drop_hopeless(self, found: dict[int, Edit]) -> None:
        """Give up histories that cannot win any more.

        After an assistant's turn, all may follow that may follow a system turn; and what may follow
        nothing costs at most one deletion more, that of a system turn.
        """
        least = found[ASSISTANT].cost
        for state, most in ((START, least + DELETE_COST), (SYSTEM, least)):
            if state in found and found[state].cost > most:
                self._release(found.pop(state))

    def _certain(self, survivor: Edit) -> list[Edit]:
        """The edits shared by all survivors, which the tree then no longer holds."""
        line = []
        while survivor is not self.root:
            line.append(survivor)
            survivor = survivor.parent
        done, held = [], {id(edit) for edit in self.survivors.values()}
        while line and self.root.uses == 1 and id(self.root) not in held:
            self.root = line.pop()
            self.root.parent = None
            done.append(self.root)
        return done

    def finish(self) -> tuple[int, list[Edit]]:
        """The lowest cost of a well-formed conversation and the edits not given back yet."""
        ends = [self.survivors[s] for s in (START, ASSISTANT) if s in self.survivors]
        best = ends[0]
        for edit in ends[1:]:
            if edit.cost < best.cost or edit.cost == best.cost and _comes_first(edit, best):
                best = edit
        line, edit = [], best
        while edit is not self.root:
            line.append(edit)
            edit = edit.parent
        return best.cost, line[::-1]


class Conversation:
    """Faults, edits and repaired turns of one conversation, whose turns arrive in order."""

    def __init__(self, conv_id: int, with_turns: bool):
        self.conv_id, self.repair, self.seen = conv_id, Repair(), set()
        self.faults, self.illegal, self.before = [0, 0, 0, 0], 0, None
        self.first = self.last = None
        self.distinct = self.position = 0
        self.audit, self.digest = [], hashlib.sha256()
        self.turns: list[tuple] | None = [] if with_turns else None

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        if self.before is not None and self.before + role[:1] not in _LEGAL:
            self.illegal += 1
        self.before = role[:1]
        fault = self._fault(role, text)
        self.faults[fault] += 1
        self._write(self.repair.add(role, text, fault))

    def _fault(self, role: str, text: str) -> int:
        kept = text.rstrip(SPACES)
        # The role's length keeps ("a", "bc") and ("ab", "c") apart.
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        repeated = key in self.seen
        self.seen.add(key)
        return BLANK if not kept else DUPLICATE if repeated else SOUND if kept[-1] in ".!?" else TRUNCATED

    def _write(self, edits: list[Edit]) -> None:
        for edit in edits:
            self.audit.append(edit.letter)
            if edit.role is not None:
                line = f"{edit.role}:{edit.text}"
                self.digest.update((f"\n{line}" if self.position else line).encode("utf-8", "surrogatepass"))
                self.position += 1
                if self.turns is not None:
                    self.turns.append((self.conv_id, self.position, edit.role, edit.text))

    def report(self) -> tuple:
        cost, edits = self.repair.finish()
        self._write(edits)
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return (self.conv_id, gaps, *self.faults[1:], self.illegal, cost, "".join(self.audit), self.digest.hexdigest())


REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
          "audit string, repaired_sha256 string")
TURNS = "conv_id bigint, turn bigint, role string, text string"
_REPORT = pa.schema([(n, pa.string() if n in ("audit", "repaired_sha256") else pa.int64()) for n in
                     ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")])
_TURNS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _repaired(with_turns: bool):
    schema = _TURNS if with_turns else _REPORT

    def run(batches):
        current = None
        for batch in batches:
            done = []
            for conv_id, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or conv_id != current.conv_id:
                    if current:
                        report = current.report()
                        done += current.turns if with_turns else [report]
                    current = Conversation(conv_id, with_turns)
                current.add(turn, role, text)
            if with_turns and current:
                done += current.turns
                current.turns = []
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
        if current:
            report = current.report()
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in (current.turns if with_turns else [report])], schema)

    return run


def _in_order(conversations: DataFrame) -> DataFrame:
    rows = conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    Turns are taken by number, null first; equal numbers by role and text. A null role or text counts
    as empty; rows without conv_id are left out. Roles count by their first letter: s, u or a.

    ``gaps`` is how many numbers are missing between the first and the last. Each turn counts for its
    first fault: ``blank``, ``duplicate`` of an earlier role and text, ``truncated`` (does not end in
    . ! or ?). ``illegal`` counts neighbours that may not follow each other. ``audit`` names an edit
    per turn: Keep; Rerole, which makes it the user's or assistant's turn that is due; Delete, which
    blank and repeated turns need; and Insert, an empty turn. Of equally cheap repairs, the one whose
    audit sorts first is taken. ``repaired_sha256`` digests the repaired ``role:text`` lines.
    """
    return _in_order(conversations).mapInArrow(_repaired(False), REPORT)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The turns of the repaired conversations, numbered from 1; see ``repair_report``."""
    return _in_order(conversations).mapInArrow(_repaired(True), TURNS)
