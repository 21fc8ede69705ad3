"""Repair of conversations whose turns are blank, repeated, cut short or in the wrong order.

The roles of a sound conversation follow a grammar: an optional system turn, then pairs of a
user and an assistant turn. A generalised LR parser reads the turns with every weighted edit at
once: keep, change the role, delete, insert. Its stacks share their history in one graph, and
of stacks that expect the same next role only the cheapest survives, ties going to the least
edit string. So the work per turn is constant, and turns whose edits all surviving stacks
agree on leave the parser at once.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
ROLES = {"u": "user", "a": "assistant"}
# Initials of two roles in a row that the grammar allows.
FOLLOWING = ("su", "ua", "au")

# The grammar's LR table: parser state and role initial to the next state.
EMPTY, SYSTEM, ASKED, ANSWERED = range(4)
SHIFT = {
    (EMPTY, "s"): SYSTEM,
    (EMPTY, "u"): ASKED,
    (SYSTEM, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}
ACCEPTING = (EMPTY, ANSWERED)


@dataclass(frozen=True)
class Costs:
    """Weights of the edits; ``truncated`` is added where a turn that was cut short stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Node:
    """An edit in the graph of stacks; stacks with a common past share its nodes."""

    __slots__ = ("before", "edit", "row")

    def __init__(self, before: Node | None, edit: str, row: tuple | None):
        self.before, self.edit, self.row = before, edit, row


class Repairer:
    """Parses one conversation turn by turn and hands out edits as soon as they are certain.

    A stack top is (cost, rank, node): ranks order the edit strings up to the last turn read.
    Every such string holds one letter K, R or D per turn and ends with it, so none is the
    beginning of another, and their order stays what it is however they go on.
    """

    def __init__(self, costs: Costs = Costs()):
        self.costs, self.root = costs, Node(None, "", None)
        self.tops = {EMPTY: (0, 0, self.root)}
        self.held, self.look_at = 0, 32

    def _inserted(self):
        """Every top as it is, and after inserting the turns that the grammar expects next."""
        for state, (cost, rank, node) in self.tops.items():
            yield state, cost, rank, node, ""
            for letters in ("I", "II"):
                role = next(r for r in ROLES if (state, r) in SHIFT)
                state, cost = SHIFT[state, role], cost + self.costs.insert
                yield state, cost, rank, node, letters

    def _inserts(self, node: Node, state: int, letters: str) -> Node:
        """The node after the inserted turns that lead to ``state``."""
        last = "u" if state == ASKED else "a"
        for role in (last if len(letters) == 1 else "ua" if last == "a" else "au") if letters else "":
            node = Node(node, "I", (ROLES[role], ""))
        return node

    def read(self, initial: str, fault: str | None, row: tuple) -> list[tuple[str, tuple]]:
        """Take the next turn; returns the edits that have become certain.

        ``row`` begins with role and text. It comes back with its edit, without the text if deleted.
        """
        c = self.costs
        best: dict[int, tuple] = {}

        def offer(state, key, *how):
            if state not in best or key < best[state][0]:
                best[state] = (key, *how)

        for state, cost, rank, node, inserts in self._inserted():
            offer(state, (cost + c.delete, rank, inserts + "D"), state, node, inserts, "D", None)
            if fault in (BLANK, DUPLICATE):
                continue
            stay = cost + (c.truncated if fault == TRUNCATED else 0)
            if (state, initial) in SHIFT:
                offer(SHIFT[state, initial], (stay, rank, inserts + "K"), state, node, inserts, "K", None)
            for role in ROLES:
                if (state, role) in SHIFT:
                    offer(SHIFT[state, role], (stay + c.rerole, rank, inserts + "R"), state, node, inserts, "R", ROLES[role])
        # No top that costs more than this over the cheapest can win: the cheapest could imitate it.
        bound = min(key[0] for key, *_ in best.values()) + 2 * (c.insert + c.delete)
        order = {edits: i for i, edits in enumerate(sorted({key[1:] for key, *_ in best.values()}))}
        self.tops = {}
        for state, (key, before, node, inserts, edit, role) in best.items():
            if key[0] <= bound:
                kept = (row[0], None, *row[2:]) if edit == "D" else (role or row[0], *row[1:])
                self.tops[state] = (key[0], order[key[1:]], Node(self._inserts(node, before, inserts), edit, kept))
        return self._certain()

    def _certain(self) -> list[tuple[str, tuple]]:
        """Edits that all tops have in common; they leave the graph. Looked for whenever it has doubled."""
        self.held += 1
        if self.held < self.look_at:
            return []
        shared, deepest = None, None
        for _, _, node in self.tops.values():
            path = []
            while node is not self.root:
                path.append(node)
                node = node.before
            shared = {id(n) for n in path} if shared is None else shared & {id(n) for n in path}
            deepest = next((n for n in path if id(n) in shared), None)
        out = self._take(deepest) if deepest else []
        self.held -= len(out)
        self.look_at = 2 * max(self.held, 16)
        return out

    def _take(self, tip: Node) -> list[tuple[str, tuple]]:
        out, node = [], tip
        while node is not self.root:
            out.append((node.edit, node.row))
            node = node.before
        tip.before, self.root = None, tip
        return out[::-1]

    def close(self) -> list[tuple[str, tuple]]:
        """The edits of the cheapest repair that were not handed out yet."""
        ends = [(cost, rank, letters, state, node) for state, cost, rank, node, letters in self._inserted() if state in ACCEPTING]
        _, _, letters, state, node = min(ends, key=lambda end: end[:3])
        return self._take(self._inserts(node, state, letters))


def _conversations(batches, costs: Costs):
    """Events of the sorted turns in ``batches``: (conversation, turn read or None, edits that are certain, whether it ends)."""
    last, parser = None, None
    for batch in batches:
        for conv, turn, role, text, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))):
            if parser and conv != last:
                yield last, None, parser.close(), True
                parser = None
            parser, last = parser or Repairer(costs), conv
            yield conv, (turn, role, fault), parser.read(role[:1], fault, (role, text, turn, fault)), False
    if parser:
        yield last, None, parser.close(), True


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with their first fault, each conversation whole and in order in one partition."""
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    # Repeats are found apart from the order of turns, so no task remembers the texts of a conversation.
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy(F.col("turn").asc_nulls_first())
    fault = F.when(end == "", BLANK).when(F.row_number().over(same) > 1, DUPLICATE).when(~end.isin(*SENTENCE_ENDS), TRUNCATED)
    found = rows.withColumn("fault", fault)
    return found.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", F.col("fault").asc_nulls_first())


def _batches(rows, fields: list[tuple[str, pa.DataType]], size: int = 1 << 22):
    """Record batches of about ``size`` characters."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += 64 + sum(len(v) for v in row if isinstance(v, str))
        if chars >= size:
            yield _batch(held, fields)
            held, chars = [], 0
    yield _batch(held, fields)


def _batch(rows: list[tuple], fields: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def _cost(edit: str, fault: str | None, costs: Costs) -> int:
    if edit == "D":
        return costs.delete
    return {"K": 0, "R": costs.rerole, "I": costs.insert}[edit] + (costs.truncated if fault == TRUNCATED else 0)


def repair_turns(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """The cheapest repair of every conversation, one row per edit.

    ``turns`` has conv_id, turn, role and text; further columns are ignored. Turns are read in
    the order of turn (nulls first), equal ones by role and text. A turn's first fault counts:
    blank (only white space), duplicate (role and text were there before), or truncated (it does
    not end with ".", "!" or "?"). Blank and duplicate turns must go. Null texts and roles count
    as empty; rows without conv_id form one conversation.

    Returns conv_id, place (from 0), edit (K keep, R change the role, D delete, I insert), cost,
    turn, fault, role and text. Deleted turns have no text, inserted ones an empty text and no turn.
    """
    fields = [("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()), ("turn", pa.int64()), ("fault", pa.string()), ("role", pa.string()), ("text", pa.string())]

    def rows(batches):
        place = 0
        for conv, _, edits, ends in _conversations(batches, costs):
            for edit, (role, text, *found) in edits:
                turn, fault = found or (None, None)
                yield conv, place, edit, _cost(edit, fault, costs), turn, fault, role, text
                place += 1
            place = 0 if ends else place

    schema = "conv_id long, place long, edit string, cost long, turn long, fault string, role string, text string"
    return _in_order(turns).mapInArrow(lambda batches: _batches(rows(batches), fields), schema)


def report_repairs(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Faults, cost, edits and digest of the repair that :func:`repair_turns` makes, one row per conversation.

    Returns conv_id; gaps, the turn numbers missing between the least and the greatest; the turns
    that are blank, duplicate and truncated; illegal, the neighbouring turns whose roles may not
    follow each other; cost; audit, the edits' letters; and repaired_sha256 over the lines
    "role:text" of the repaired conversation. Turns stream through, so memory grows only with the
    letters of a conversation.
    """
    counts = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
    fields = [("conv_id", pa.int64()), *((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())]

    def rows(batches):
        fresh = lambda: (dict.fromkeys(counts, 0), [], hashlib.sha256(), None, None)
        total, audit, digest, before, last = fresh()
        first = True
        for conv, read, edits, ends in _conversations(batches, costs):
            if read:
                turn, role, fault = read
                if fault:
                    total[fault] += 1
                if before is not None and before + role[:1] not in FOLLOWING:
                    total["illegal"] += 1
                if last is not None and turn != last:
                    total["gaps"] += turn - last - 1
                before, last = role[:1], turn
            for edit, (role, text, *found) in edits:
                total["cost"] += _cost(edit, found[1] if found else None, costs)
                if edit != "D":
                    digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                    first = False
                audit.append(edit)
            if ends:
                yield conv, *total.values(), "".join(audit), digest.hexdigest()
                total, audit, digest, before, last = fresh()
                first = True

    schema = "conv_id long, " + ", ".join(f"{c} long" for c in counts) + ", audit string, repaired_sha256 string"
    return _in_order(turns).mapInArrow(lambda batches: _batches(rows(batches), fields), schema)
