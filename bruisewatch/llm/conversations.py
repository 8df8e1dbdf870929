"""Repair of broken conversations by the cheapest edits.

A repaired conversation has, after an optional system turn, user and assistant turns in
alternation, the last one by the assistant, or no turns at all. A dynamic program over the
turns keeps the cheapest edits for each state of that pattern, equally cheap ones by the
alphabetical order of their names' initials. The edits form a tree of back pointers with
reference counts. Once all surviving states descend from one edit, everything up to it is
settled and leaves memory, so a conversation of any length passes through one task as a
stream that holds only its unsettled end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEEP, REROLE, DELETE, INSERT = "keep", "rerole", "delete", "insert"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added for a turn that stays although it breaks off.
TRUNCATED = 3
BLANK_TURN, DUPLICATE_TURN, TRUNCATED_TURN = "blank", "duplicate", "truncated"

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a turn leads to, by its role's first letter.
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The role that the pattern wants next where a turn is inserted or gets a new role.
WANTED = ("user", "user", "assistant", "user")
COMPLETE = (START, ASSISTANT)
#: No state is worth more than this over another: two inserted turns and a deleted one make up for any difference.
HEAD_START = 2 * COSTS[INSERT] + COSTS[DELETE]

#: Rows and characters of text that leave a task together.
ROWS, CHARACTERS = 4096, 1 << 22

EDITS = T.StructType([
    T.StructField("step", T.LongType()), T.StructField("edit", T.StringType()), T.StructField("fault", T.StringType()),
    T.StructField("turn", T.LongType()), T.StructField("given_role", T.StringType()),
    T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])


class Edit:
    """An edit in the tree: ``uses`` counts the edits that follow it and the states that end in it."""

    __slots__ = ("before", "depth", "name", "role", "turn", "uses")

    def __init__(self, before: Edit | None, name: str, turn: tuple | None, role: str | None) -> None:
        self.before, self.name, self.turn, self.role, self.uses = before, name, turn, role, 0
        self.depth = 0 if before is None else before.depth + 1
        if before is not None:
            before.uses += 1


def precedes(a: Edit, b: Edit) -> bool:
    """Whether the edits that end in ``a`` come before those that end in ``b`` by their initials.

    Only the edits after the last common one are compared. Neither list can begin with the
    other: they treat the same turns, so the longer one would cost more.
    """
    while a.depth > b.depth:
        a = a.before
    while b.depth > a.depth:
        b = b.before
    while a.before is not b.before:
        a, b = a.before, b.before
    return a.name < b.name


class Repair:
    """The unsettled end of one conversation."""

    def __init__(self) -> None:
        self.root = Edit(None, "", None, None)
        self.root.uses = 1
        self.states: dict[int, tuple[int, Edit]] = {START: (0, self.root)}
        self._insert()

    def _offer(self, states: dict, state: int, cost: int, before: Edit, name: str, turn: tuple | None, role: str | None) -> bool:
        held = states.get(state)
        if held and held[0] < cost:
            return False
        edit = Edit(before, name, turn, role)
        edit.uses = 1
        if held and held[0] == cost and not precedes(edit, held[1]):
            self._release(edit)
            return False
        states[state] = cost, edit
        if held:
            self._release(held[1])
        return True

    def _release(self, edit: Edit) -> None:
        edit.uses -= 1
        while not edit.uses and edit.before is not None:
            edit = edit.before
            edit.uses -= 1

    def _insert(self) -> None:
        """Lets every state also be reached by inserted turns."""
        better = True
        while better:
            better = False
            for state, (cost, edit) in list(self.states.items()):
                role = WANTED[state]
                if self.states[state][1] is edit:
                    better |= self._offer(self.states, NEXT[state][role[0]], cost + COSTS[INSERT], edit, INSERT, None, role)

    def add(self, turn: tuple) -> None:
        """``turn`` is its number, role, text and fault."""
        _, role, _, fault = turn
        after: dict[int, tuple[int, Edit]] = {}
        extra = TRUNCATED if fault == TRUNCATED_TURN else 0
        for state, (cost, edit) in self.states.items():
            self._offer(after, state, cost + COSTS[DELETE], edit, DELETE, turn, role)
            if fault in (BLANK_TURN, DUPLICATE_TURN):
                continue
            kept = NEXT[state].get(role[:1])
            if kept is not None:
                self._offer(after, kept, cost + extra, edit, KEEP, turn, role)
            wanted = WANTED[state]
            if role[:1] != wanted[0]:
                self._offer(after, NEXT[state][wanted[0]], cost + COSTS[REROLE] + extra, edit, REROLE, turn, wanted)
        for _, edit in self.states.values():
            self._release(edit)
        self.states = after
        self._insert()
        limit = min(cost for cost, _ in self.states.values()) + HEAD_START
        for state in [s for s, (cost, _) in self.states.items() if cost > limit]:
            self._release(self.states.pop(state)[1])

    def settled(self) -> list[Edit]:
        """The edits that all states have in common and that were not returned before."""
        if self.root.uses != 1:
            return []
        path = [next(iter(self.states.values()))[1]]
        while path[-1] is not self.root:
            path.append(path[-1].before)
        path.reverse()
        n = 1
        while n < len(path) - 1 and path[n].uses == 1:
            n += 1
        if n == len(path):  # a state still ends in the root itself
            return []
        self.root = path[n]
        self.root.before = None
        return path[1 : n + 1]

    def finish(self) -> list[Edit]:
        """The rest of the cheapest edits."""
        best = None
        for state in COMPLETE:
            held = self.states.get(state)
            if held and (best is None or held[0] < best[0] or held[0] == best[0] and precedes(held[1], best[1])):
                best = held
        path = [best[1]]
        while path[-1] is not self.root:
            path.append(path[-1].before)
        return path[-2::-1]


def _repaired(batches: Iterable[pa.RecordBatch], names: list[str], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Edits of the conversations in a stream of turns that is sorted by conversation and turn."""
    out: list[tuple] = []
    size = step = 0
    repair = key = None

    def put(edits: list[Edit]) -> None:
        nonlocal size, step
        for e in edits:
            number, given, text, fault = e.turn or (None, None, "", None)
            out.append((key, step, e.name, fault, number, given, e.role, text))
            step, size = step + 1, size + len(text)

    def rows() -> pa.RecordBatch:
        nonlocal size
        columns = list(zip(*out, strict=True))
        types = [kind, pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
        out.clear()
        size = 0
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    for batch in batches:
        for found, *turn in zip(*(batch.column(c).to_pylist() for c in range(5)), strict=True):
            if repair is None or found != key:
                if repair is not None:
                    put(repair.finish())
                repair, key, step = Repair(), found, 0
            repair.add(tuple(turn))
            put(repair.settled())
            if len(out) >= ROWS or size >= CHARACTERS:
                yield rows()
    if repair is not None:
        put(repair.finish())
    if out:
        yield rows()


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The cheapest edits that make each conversation well-formed, a row each, in order.

    Returns ``conversation``, ``step`` from 0, ``edit`` (keep, rerole, delete or insert), the turn's
    ``fault``, its number ``turn``, its ``given_role``, and ``role`` and ``text`` after the edit;
    rows with other edits than delete are the repaired conversation. Rows of a
    conversation come out of one task, one after another.

    A turn's fault is the first of: blank (white space only), duplicate (the same role and text
    stood earlier), truncated (it ends with none of ``. ! ?``). Blank and duplicate turns go.
    Turns are taken by number, those without one first, equal ones by role and text. A null
    role fits nowhere, a null text is blank, and rows without a conversation form one
    together. Repeated rows are duplicates. Other columns are left out.
    """
    numbered = turns.select(
        F.col(key).alias("conversation"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    # The window and the last sort both work on the partitions made here: text is shuffled once.
    again = F.row_number().over(Window.partitionBy("conversation", F.xxhash64("role", "text")).orderBy("turn")) > 1
    last = F.substring(F.rtrim("text", F.lit(" \t\n\v\f\r")), -1, 1)
    fault = (F.when(last == "", BLANK_TURN).when(F.col("again"), DUPLICATE_TURN)
             .when(~last.isin(".", "!", "?"), TRUNCATED_TURN))
    judged = (numbered.repartition("conversation").withColumn("again", again)
              .sortWithinPartitions("conversation", "turn", "role", "text", "again")
              .select("conversation", "turn", "role", "text", fault.alias("fault")))
    schema = T.StructType([judged.schema["conversation"], *EDITS.fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            def whole() -> Iterator[pa.RecordBatch]:
                yield first
                yield from batches
            yield from _repaired(whole(), names, first.schema.field(0).type)

    return judged.mapInArrow(run, schema)


REPORT = T.StructType([
    *[T.StructField(n, T.LongType()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
    T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

#: Roles that may follow one another, by their first letters.
LEGAL = ("su", "ua", "au")


class Report:
    """What was wrong with one conversation and what its repair took."""

    def __init__(self) -> None:
        self.faults = {BLANK_TURN: 0, DUPLICATE_TURN: 0, TRUNCATED_TURN: 0}
        self.first = self.last = self.role = None
        self.different = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.text = hashlib.sha256()
        self.begun = False

    def add(self, edit: str, fault: str | None, turn: int | None, given: str | None, role: str, text: str) -> None:
        self.audit.append(edit[0].upper())
        self.cost += COSTS[edit] + (TRUNCATED if fault == TRUNCATED_TURN and edit != DELETE else 0)
        if edit != DELETE:
            self.text.update(f"{chr(10) if self.begun else ''}{role}:{text}".encode())
            self.begun = True
        if edit == INSERT:
            return
        if fault:
            self.faults[fault] += 1
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.different += turn != self.last
            self.last = turn
        self.illegal += self.role is not None and self.role + given[:1] not in LEGAL
        self.role = given[:1]

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.different
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


def report_repairs(edits: DataFrame) -> DataFrame:
    """One row for each repaired ``conversation``, from the edits as :func:`repair_conversations` returns them.

    ``gaps`` counts turn numbers missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` the faulty turns; ``illegal`` the neighbours whose roles can't follow
    one another. ``cost`` and ``audit``, the initials of all edits, describe the
    repair, and ``repaired_sha256`` is the digest of its lines ``role:text``. Only the
    initials of a conversation are held in memory.
    """
    schema = T.StructType([edits.schema["conversation"], *REPORT.fields])
    columns = ["conversation", "edit", "fault", "turn", "given_role", "role", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = key = kind = None
        for batch in batches:
            done = []
            kind = batch.schema.field(0).type
            for found, *edit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if report is None or found != key:
                    if report is not None:
                        done.append((key, *report.row()))
                    report, key = Report(), found
                report.add(*edit)
            yield _reports(done, kind, schema.names)
        if report is not None:
            yield _reports([(key, *report.row())], kind, schema.names)

    return edits.select(*columns).mapInArrow(run, schema)


def _reports(rows: list[tuple], kind: pa.DataType, names: list[str]) -> pa.RecordBatch:
    types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
