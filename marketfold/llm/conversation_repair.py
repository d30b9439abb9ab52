"""Repairing the structure of conversations at the least cost.

A well-formed conversation is empty, or an optional system message followed by
pairs of a user's and an assistant's message. Messages may be kept, given another
role or deleted, and empty ones inserted. The cheapest repair is found as the
lightest derivation in a weighted hypergraph: a conversation read up to some
message, together with a reading of that message, gives a conversation read one
message further. Knuth's agenda settles these items from the lightest up.

A conversation is read as a stream. Whatever all repairs that can still win have
in common is settled and written out, so a long one needs no more memory than the
stretch on which they differ.
"""

from __future__ import annotations

import hashlib
import heapq
import os.path
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketfold.llm.tasks import map_batches

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What an undeleted message costs that ends in mid-sentence.
TRUNCATED_COST = 1
ROLES = {"u": "user", "a": "assistant"}
#: Which messages, by the initial of their role, may follow what was read.
FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
COMPLETE = {"", "a"}
#: The most it costs to go on from one place in the pattern as if at another: an
#: inserted answer and a deleted system message.
DETOUR = COSTS[INSERT] + COSTS[DELETE]
WINDOW = 128

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_EDIT_SCHEMA = "conv_id long, turn long, edit string, fault string, given_role string, role string, text string"
_AUDIT_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)
_OUTPUT_ROWS, _OUTPUT_CHARS = 5000, 8 << 20

Weight = tuple[int, str]


def readings(role: str, fault: str | None) -> dict[str, Weight]:
    """How one message can be read: as nothing, or as a message of a role."""
    ways = {"": (COSTS[DELETE], DELETE)}
    if fault in ("blank", "duplicate"):
        return ways
    extra = TRUNCATED_COST if fault == "truncated" else 0
    for initial in ROLES:
        ways[initial] = (COSTS[REROLE] + extra, REROLE)
    if role[:1] in ("s", "u", "a"):
        ways[role[0]] = (COSTS[KEEP] + extra, KEEP)
    return ways


def lightest_derivations(messages: list[dict[str, Weight]], begin: dict[str, Weight], last: bool) -> dict[str, Weight]:
    """The lightest way to each state after all ``messages``, from the weighted
    states before them. If they are the ``last``, only the lightest complete one.

    Weights are costs with the edits made; equal costs are told apart by the
    edits' order in ASCII. On the agenda, readings come before conversations of the
    same cost and shorter ones before longer ones. Every deduction then weighs more
    than all it is drawn from, and an item is final when it is popped.
    """
    end = len(messages)
    agenda = [(cost, 0, audit, state) for state, (cost, audit) in begin.items()]
    agenda += [(cost, -1, edit, i, kind) for i, ways in enumerate(messages) for kind, (cost, edit) in ways.items()]
    heapq.heapify(agenda)
    read: list[dict[str, Weight]] = [{} for _ in range(end + 1)]
    known: list[list[tuple[str, int, str]]] = [[] for _ in messages]

    def deduce(at: int, state: str, weight: Weight, kind: str, cost: int, edit: str) -> None:
        following = FOLLOWS[state].get(kind) if kind else state
        if following is not None and following not in read[at + 1]:
            heapq.heappush(agenda, (weight[0] + cost, at + 1, weight[1] + edit, following))

    while agenda:
        cost, at, edits, *rest = heapq.heappop(agenda)
        if at < 0:
            row, kind = rest
            known[row].append((kind, cost, edits))
            for state, weight in read[row].items():
                deduce(row, state, weight, kind, cost, edits)
            continue
        state = rest[0]
        if state in read[at]:
            continue
        if at == end and read[end] and cost > min(read[end].values())[0] + DETOUR:
            break
        read[at][state] = (cost, edits)
        if at == end and last and state in COMPLETE:
            return {state: (cost, edits)}
        for kind in ROLES:
            following = FOLLOWS[state].get(kind)
            if following is not None and following not in read[at]:
                heapq.heappush(agenda, (cost + COSTS[INSERT], at, edits + INSERT, following))
        if at < end:
            for reading in known[at]:
                deduce(at, state, (cost, edits), *reading)
    return read[end]


class Repair:
    """The repair of one conversation whose messages arrive in order."""

    def __init__(self, window: int = WINDOW):
        self._window = window
        self._state = ""  # where the settled part ends
        self._open: list[tuple] = []  # messages that are read but not settled
        self._fresh: list[tuple] = []
        self._ways: dict[str, Weight] = {"": (0, "")}  # repairs of the open part

    def add(self, message: tuple) -> Iterator[tuple]:
        """Take ``(turn, role, text, fault)``; give edits that are settled by now."""
        self._fresh.append(message)
        if len(self._fresh) == self._window:
            yield from self._settle(last=False)

    def finish(self) -> Iterator[tuple]:
        yield from self._settle(last=True)

    def _settle(self, last: bool) -> Iterator[tuple]:
        ways = lightest_derivations([readings(m[1], m[3]) for m in self._fresh], self._ways, last)
        self._open += self._fresh
        self._fresh = []
        edits = os.path.commonprefix([audit for _, audit in ways.values()])
        self._ways = {state: (cost, audit[len(edits) :]) for state, (cost, audit) in ways.items()}
        n_read = 0
        for edit in edits:
            turn, given, text, fault = (None, None, "", None) if edit == INSERT else self._open[n_read]
            n_read += edit != INSERT
            if edit == DELETE:
                yield turn, edit, fault, given, None, None
                continue
            kind = given[0] if edit == KEEP else next(k for k in ROLES if k in FOLLOWS[self._state])
            self._state = FOLLOWS[self._state][kind]
            yield turn, edit, fault, given, given if edit == KEEP else ROLES[kind], text
        self._open = self._open[n_read:]


def _fault() -> Column:
    """What is wrong with a message of itself, the first that applies."""
    said = F.btrim("text", F.lit(_WHITE_SPACE))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    return (
        F.when(said == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    )


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The edits that make every conversation well-formed at the least cost.

    ``conversations`` has one row per message: ``conv_id``, ``turn``, ``role`` and
    ``text``. Returns one row per edit, those of a conversation together and in
    order: ``conv_id``, ``turn``, ``edit`` (K keep, R give another role, D delete,
    I insert), ``fault`` (blank, duplicate, truncated or null), ``given_role``, and
    the repaired ``role`` and ``text``, null where a message is deleted.

    Messages are read by turn, those without one first; equal turns by role and
    text. A null role or text counts as one space. Rows without a ``conv_id`` are
    one conversation. Repeated rows are duplicates of the first. Other columns play
    no part.
    """
    rows = conversations.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    # The window and the sort both keep to this one partitioning.
    judged = rows.repartition("conv_id").withColumn("fault", _fault())
    ordered = judged.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return map_batches(ordered, _repair_batches, _EDIT_SCHEMA)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = [("conv_id", pa.int64()), ("turn", pa.int64())]
    fields += [(name, pa.string()) for name in ("edit", "fault", "given_role", "role", "text")]
    schema = pa.schema(fields)
    edits: list[tuple] = []
    n_chars = 0
    for conv_id, messages in groupby(_rows(batches), key=lambda row: row[0]):
        repair = Repair()
        for edit in _edits(repair, messages):
            edits.append((conv_id, *edit))
            n_chars += len(edit[-1] or "")
            if len(edits) == _OUTPUT_ROWS or n_chars > _OUTPUT_CHARS:
                yield _batch(edits, schema)
                edits, n_chars = [], 0
    if edits:
        yield _batch(edits, schema)


def _edits(repair: Repair, messages: Iterator[tuple]) -> Iterator[tuple]:
    for message in messages:
        yield from repair.add(message[1:])
    yield from repair.finish()


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def audit_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation about the edits that ``repair_conversations`` made.

    Returns ``gaps`` (turns missing between the first and the last), ``blank``,
    ``duplicate`` and ``truncated`` messages, ``illegal`` (neighbours whose given
    roles may not follow each other), ``cost``, ``audit`` (the edits' initials) and
    ``repaired_sha256`` of the repaired messages, ``role:text`` on lines of their
    own. Reads the edits where they were made, in their order, so ``edits`` must
    come straight from the repair.
    """
    return map_batches(edits, _audit_batches, _AUDIT_SCHEMA)


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _AUDIT_SCHEMA.split(", ")]
    schema = pa.schema([(n, pa.string() if n in ("audit", "repaired_sha256") else pa.int64()) for n in names])
    done: list[tuple] = []
    for conv_id, edits in groupby(_rows(batches), key=lambda row: row[0]):
        done.append((conv_id, *_audit(edits)))
        if len(done) == _OUTPUT_ROWS:
            yield _batch(done, schema)
            done = []
    if done:
        yield _batch(done, schema)


def _audit(edits: Iterator[tuple]) -> tuple:
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    illegal = cost = n_turns = 0
    first_turn = last_turn = before = None
    audit, digest, separator = [], hashlib.sha256(), ""
    for _, turn, edit, fault, given, role, text in edits:
        audit.append(edit)
        cost += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        if fault:
            faults[fault] += 1
        if given is not None:
            illegal += before is not None and before + given[:1] not in ("su", "ua", "au")
            before = given[:1]
        if turn is not None and turn != last_turn:
            first_turn = turn if first_turn is None else first_turn
            last_turn, n_turns = turn, n_turns + 1
        if role is not None:
            digest.update(f"{separator}{role}:{text}".encode("utf-8", "surrogatepass"))
            separator = "\n"
    gaps = last_turn - first_turn + 1 - n_turns if n_turns else 0
    return gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()
