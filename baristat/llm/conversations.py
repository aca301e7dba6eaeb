"""Repair of chat conversations whose turns are damaged or out of order.

A good conversation alternates: perhaps a system turn first, then user and
assistant in turn, the assistant last. Each turn can be kept (K), given the role
that is due (R) or deleted (D), and a missing turn can be inserted empty (I), at
the costs below. The cheapest way is the shortest path through a graph whose nodes
are a place in the conversation and who spoke last.

A path's weight is one integer. Its high digits are the cost; its low digits, a
fixed number of places of three bits, are the letters of the edits from the first
to the last, with zeros behind them. The least integer is then the cheapest path
and among equally cheap ones the one whose letters come first, so nothing but the
minimum has to be taken.

Turns are sorted over the whole table, so a very long conversation lies in several
partitions. Each part is solved for every way to enter and leave it, and these
small tables are joined up before the edits are written.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from baristat.llm.common import WORD_PATTERN
from baristat.session import checkpointed

#: Costs of the edits, and of a turn that stays though it is cut off.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
#: In the order in which equally cheap edits are preferred: the digits 1 to 4.
LETTERS = "DIKR"
#: Who spoke last: nobody yet, the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: Who has to speak next, and who has spoken last after that.
DUE = "uuau"
NEXT = (USER, USER, ASSISTANT, USER)
#: Where a conversation may end. One that would need an insert at its end is
#: cheaper to shorten, so no insert is tried there.
ENDS = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
#: Turns whose edits share one integer.
BLOCK = 256


@lru_cache(maxsize=4096)
def paths(turns: str, end: int) -> tuple[tuple[int, str] | None, ...]:
    """The cheapest edits from each state before ``turns`` to the state ``end`` after them.

    A turn is written as its role's initial and a mark: ``.`` if it is whole,
    ``-`` if it is cut off and ``x`` if it has to go. The result has the cost and
    the letters for each state, or None where no edits lead to ``end``.
    """
    places = 3 * len(turns)
    letters_of = (1 << places) - 1

    def before(edit: str, cost: int, rest: int | None) -> int | None:
        """The weight of a path that begins with an edit and goes on with ``rest``."""
        if rest is None:
            return None
        letters = (LETTERS.index(edit) + 1 << places - 3) | (rest & letters_of) >> 3
        return (rest >> places) + cost << places | letters

    least = lambda weights: min((w for w in weights if w is not None), default=None)
    best = [0 if state == end else None for state in STATES]
    for at in range(len(turns) - 2, -1, -2):
        initial, mark = turns[at : at + 2]
        edited = []
        for state in STATES:
            options = [before("D", DELETE, best[state])]
            if mark != "x":
                extra = CUT_OFF if mark == "-" else 0
                options.append(before("R", REROLE + extra, best[NEXT[state]]))
                if initial == DUE[state]:
                    options.append(before("K", KEEP + extra, best[NEXT[state]]))
                elif initial == "s" and state == START:
                    options.append(before("K", KEEP + extra, best[SYSTEM]))
            edited.append(least(options))
        best = [least([edited[state], before("I", INSERT, edited[NEXT[state]])]) for state in STATES]

    def read(weight: int) -> tuple[int, str]:
        digits = f"{weight & letters_of:0{places}b}" if places else ""
        codes = (int(digits[i : i + 3], 2) for i in range(0, places, 3))
        return weight >> places, "".join(LETTERS[code - 1] for code in codes if code)

    return tuple(None if weight is None else read(weight) for weight in best)


@lru_cache(maxsize=4096)
def crossings(turns: str) -> list[list[tuple[int, int] | None]]:
    """For each state before ``turns`` and each behind them the cost of the edits and their letters' rank."""
    found = [[edits(turns, start, (end,)) for end in STATES] for start in STATES]
    order = sorted({path[1] for row in found for path in row if path})
    return [[path and (path[0], order.index(path[1])) for path in row] for row in found]


def route(parts: Iterable[list], start: int = START, ends: Iterable[int] = ENDS) -> list[int] | None:
    """The states around the parts on the cheapest way through all of them.

    ``parts`` are the ``crossings`` of consecutive stretches of one conversation.
    As in them, only the order of letters counts here, so ranks stand for them.
    """
    ahead = [(0, 0) if state in ends else None for state in STATES]
    ways = []
    for part in reversed(list(parts)):
        choices = []
        for row in part:
            options = [(here[0] + there[0], here[1], there[1], end) for end, (here, there) in enumerate(zip(row, ahead)) if here and there]
            choices.append(min(options, default=None))
        order = sorted({choice[1:3] for choice in choices if choice})
        ahead = [choice and (choice[0], order.index(choice[1:3])) for choice in choices]
        ways.append([choice and choice[3] for choice in choices])
    states = [start]
    for way in reversed(ways):
        states.append(way[states[-1]])
        if states[-1] is None:
            return None
    return states


def edits(turns: str, start: int = START, ends: Iterable[int] = ENDS) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits from ``start`` to one of ``ends``, if there are any."""
    blocks = [turns[i : i + 2 * BLOCK] for i in range(0, len(turns), 2 * BLOCK)] or [""]
    if len(blocks) == 1:
        return min(filter(None, (paths(turns, end)[start] for end in ends)), default=None)
    states = route(map(crossings, blocks), start, ends)
    if states is None:
        return None
    found = [paths(block, end)[begin] for block, begin, end in zip(blocks, states, states[1:])]
    return sum(cost for cost, _ in found), "".join(letters for _, letters in found)


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a sorted partition in tables that divide no conversation."""
    waiting, key = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch["key"][-1]
        first_of_last = pc.index(batch["key"], last).as_py()
        if waiting and (first_of_last or key != last):
            yield pa.Table.from_batches([*waiting, batch.slice(0, first_of_last)])
            waiting = []
        elif first_of_last:
            yield pa.Table.from_batches([batch.slice(0, first_of_last)])
        waiting.append(batch.slice(first_of_last))
        key = last
    if waiting:
        yield pa.Table.from_batches(waiting)


def _marked(table: pa.Table) -> Iterator[tuple[int, int, str, list[str | None]]]:
    """For each conversation of a table where it starts and stops, its turns and their faults."""
    keys, initials, faults, turns, texts = (table[c].to_pylist() for c in ("key", "initial", "fault", "order", "digest"))
    start = 0
    for at in range(1, len(keys) + 1):
        if at < len(keys) and keys[at] == keys[start]:
            continue
        for i in range(start + 1, at):
            if faults[i] != "blank" and (turns[i], texts[i]) == (turns[i - 1], texts[i - 1]):
                faults[i] = "duplicate"
        marks = ("-" if fault == "truncated" else "x" if fault else "." for fault in faults[start:at])
        yield start, at, "".join(map("".join, zip(initials[start:at], marks))), faults[start:at]
        start = at


def _divided_conversations(rows: DataFrame) -> dict[tuple[int, str], tuple[int, int, str]]:
    """How to enter and leave each part of the conversations that partitions divide.

    Also gives the initial before the part. A partition border divides one
    conversation at most, so there are fewer parts than two for each partition.
    """
    borders = rows.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last")).collect()
    seen = Counter(key for border in borders for key in {border["first"], border["last"]})
    divided = [key for key, times in seen.items() if times > 1]
    if not divided:
        return {}

    def ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_conversations(batches):
            for start, _, turns, _ in _marked(table):
                row = {"part": table["part"][start].as_py(), "key": table["key"][start].as_py(), "ways": json.dumps(crossings(turns)), "last": turns[-2]}
                yield pa.RecordBatch.from_pylist([row], pa.schema({"part": pa.int32(), "key": pa.string(), "ways": pa.string(), "last": pa.string()}))

    parts = rows.where(F.col("key").isin(divided)).drop("text").mapInArrow(ways, "part int, key string, ways string, last string").collect()
    found = {}
    for key in divided:
        pieces = sorted(part for part in parts if part["key"] == key)
        states = route(json.loads(piece["ways"]) for piece in pieces)
        before = ["", *(piece["last"] for piece in pieces)]
        found |= {(piece["part"], key): at for piece, at in zip(pieces, zip(states, states[1:], before))}
    return found


def repair_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """All turns in order with the edit that each gets, inserted turns among them.

    The four columns keep their names and have the repaired values. ``place``
    orders the rows, ``edit`` is K, R, D or I and ``cost`` what it costs. Without
    the rows whose edit is D the roles' initials follow the pattern
    ``(s?(ua)+)?``.

    ``fault`` is the first that holds: ``blank`` (nothing but ASCII white space),
    ``duplicate`` (the conversation had the same role and text before) or
    ``truncated`` (the last character is none of ``.!?``). Blank and duplicate
    turns are deleted. ``out_of_order`` marks turns whose role can't follow the
    one before them in the input.

    Turns with the same number are ordered by role and text, and null numbers come
    first. A null text is empty; a null or unknown role has to be replaced. Null
    conversation ids make one conversation. Other columns are not read, and an
    empty table gives an empty table.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    key = F.coalesce(F.concat(F.lit("="), F.col(conv_col).cast("string")), F.lit(""))
    fault = F.when(~text.rlike(WORD_PATTERN), "blank").when(~text.rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated")
    given = turns.select(
        key.alias("key"),
        F.coalesce(F.col(turn_col).cast("bigint"), F.lit(-(2**63))).alias("order"),
        F.col(conv_col).alias("conv"),
        F.col(turn_col).alias("turn"),
        role.alias("role"),
        text.alias("text"),
        F.rpad(F.left(role, F.lit(1)), 1, "?").alias("initial"),
        fault.alias("fault"),
        F.sha2(F.concat_ws("\n", F.length(role).cast("string"), role, text).cast("binary"), 256).alias("digest"),
    )
    first = given.groupBy("key", "digest").agg(F.min("order").alias("first"))
    repeated = (F.col("first") < F.col("order")) & ~F.col("fault").eqNullSafe("blank")
    in_order = given.join(first, ["key", "digest"]).withColumn("fault", F.when(repeated, "duplicate").otherwise(F.col("fault"))).drop("first")
    spread = in_order.repartitionByRange("key", "order", "role", F.left("text", F.lit(64))).sortWithinPartitions("key", "order", "role", "text")
    rows = checkpointed(spread).withColumn("part", F.spark_partition_id())
    divided = _divided_conversations(rows)
    types = {field.name: field.dataType.simpleString() for field in given.schema}

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_conversations(batches):
            source, conversation, roles, letters, costs, faults, jumps = [], [], [], [], [], [], []
            part, given_roles = table["part"][0].as_py(), table["role"].to_pylist()
            for start, _, turns, found in _marked(table):
                begin, end, before = divided.get((part, table["key"][start].as_py()), (START, None, ""))
                state, at = begin, 0
                for edit in edits(turns, begin, ENDS if end is None else (end,))[1]:
                    inserted = edit == "I"
                    source.append(None if inserted else start + at)
                    conversation.append(start)
                    letters.append(edit)
                    role = given_roles[start + at] if edit in "KD" else ROLES[DUE[state]]
                    roles.append(role)
                    if edit != "D":
                        state = SYSTEM if role[0] == "s" else NEXT[state]
                    if inserted:
                        costs.append(INSERT)
                        faults.append(None)
                        jumps.append(False)
                        continue
                    initial, mark = turns[2 * at], turns[2 * at + 1]
                    costs.append({"K": KEEP, "R": REROLE, "D": DELETE}[edit] + (CUT_OFF if mark == "-" and edit != "D" else 0))
                    faults.append(found[at])
                    jumps.append(bool(before) and before + initial not in ("su", "ua", "au"))
                    before, at = initial, at + 1
            taken = table.select(["turn", "text"]).take(pa.array(source, pa.int64()))
            columns = {
                "conv": table["conv"].take(pa.array(conversation, pa.int64())),
                "turn": taken["turn"],
                "role": pa.array(roles, pa.string()),
                "text": pc.fill_null(taken["text"], ""),
                "edit": pa.array(letters, pa.string()),
                "cost": pa.array(costs, pa.int64()),
                "fault": pa.array(faults, pa.string()),
                "out_of_order": pa.array(jumps, pa.bool_()),
            }
            yield from pa.table(columns).to_batches()

    schema = f"conv {types['conv']}, turn {types['turn']}, role string, text string, edit string, cost bigint, fault string, out_of_order boolean"
    return rows.mapInArrow(repaired, schema).select(
        F.col("conv").alias(conv_col),
        F.col("turn").alias(turn_col),
        F.col("role").alias(role_col),
        F.col("text").alias(text_col),
        F.monotonically_increasing_id().alias("place"),
        "edit",
        "cost",
        "fault",
        "out_of_order",
    )


def repair_summaries(
    repaired: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation of ``repair_conversations``: what was wrong and what was done.

    ``gaps`` counts turn numbers that are missing between the first and the last,
    ``audit`` has the edits' letters in order, and ``repaired_sha256`` is a digest
    of the repaired conversation, written as one line ``role:text`` per turn.
    """
    turns = F.array_distinct(F.collect_list(turn_col))
    line = F.when(F.col("edit") != "D", F.concat(role_col, F.lit(":"), text_col))
    rows = F.sort_array(F.collect_list(F.struct("place", "edit", line.alias("line"))))
    has = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    found = repaired.groupBy(conv_col).agg(
        F.coalesce(F.max(turn_col) - F.min(turn_col) + 1 - F.size(turns), F.lit(0)).cast("bigint").alias("gaps"),
        *map(has, ("blank", "duplicate", "truncated")),
        F.count_if("out_of_order").alias("illegal"),
        F.sum("cost").alias("cost"),
        rows.alias("rows"),
    )
    return found.select(
        *found.columns[:-1],
        F.array_join("rows.edit", "").alias("audit"),
        F.sha2(F.array_join("rows.line", "\n").cast("binary"), 256).alias("repaired_sha256"),
    )
