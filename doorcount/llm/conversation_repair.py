"""Cheapest repair of conversations whose turns were lost, repeated, blanked or given wrong roles.

A conversation is to read: an optional system turn, then user and assistant in
turn.  Its rows and the roles written so far span a lattice, whose arcs keep,
rerole, delete or insert a turn at a whole-number cost.  The cheapest way
through is found by an auction: every node has a price, a path grows from the
origin along arcs whose cost equals the drop in price, and shrinks after
raising the price of an end from which no such arc leaves.  Once the path
arrives, all cheapest repairs consist of such tight arcs, and the first in
the order of their letters is traced.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorcount.session import reliable_checkpoint

#: Costs of the edits, and of leaving a truncated turn in place.
RETITLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: What was written last: nothing yet, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Rows between two levels of the lattice whose prices are made exact for every role.
STRETCH = 16
NOT_BLANK = r"[^\x20\x09-\x0D]"


def _arcs(code: str) -> list[list[tuple[str, int, int, int]]]:
    """Per role written last: the arcs (edit, cost, rows used up, role written) at a row of this code.

    Codes are the initial of the row's role, ``-`` for roles that cannot stay,
    in upper case (``_``) if the text is truncated, ``x`` if the row must go,
    and ``.`` behind the last row.
    """
    arcs = []
    for last in (NOTHING, SYSTEM, USER, ASSISTANT):
        following = ASSISTANT if last == USER else USER
        ways = [("I", INSERT, 0, following)]
        if code != ".":
            ways.append(("D", DELETE, 1, last))
        if code not in "x.":
            letter, extra = code.lower(), TRUNCATED * (code.isupper() or code == "_")
            ways.append(("R", RETITLE + extra, 1, following))
            if letter == "ua"[following == ASSISTANT] or letter == "s" and last == NOTHING:
                ways.append(("K", extra, 1, SYSTEM if letter == "s" else following))
        arcs.append(sorted(ways))
    return arcs


ARCS = {code: _arcs(code) for code in "sua-SUA_x."}
#: The least that any arc past a row costs.
LEAST = {code: min((a[1] for ways in ARCS[code] for a in ways if a[2]), default=0) for code in ARCS}
#: Cost of ending behind each role: the missing turns are inserted.
ENDING = (0, 2 * INSERT, INSERT, 0)


def _prices(codes: str) -> array:
    """Prices of all nodes, four a row, under which every arc of a cheapest repair is tight.

    The lattice is settled from its end, a stretch of rows at a time: with the
    prices behind a stretch exact, one auction for each role at its head makes
    those exact too.  Paths therefore stay short in the longest conversation.
    """
    n = len(codes)
    price = array("q", bytes(32 * n)) + array("q", ENDING)
    for low in reversed(range(0, n, STRETCH)):
        high = min(low + STRETCH, n)
        bound = min(price[4 * high:4 * high + 4])
        for i in reversed(range(low, high)):
            bound += LEAST[codes[i]]
            price[4 * i:4 * i + 4] = array("q", [bound] * 4)
        for origin in range(4 * low, 4 * low + 4):
            path = [origin]
            while path[-1] < 4 * high:
                i, last = divmod(path[-1], 4)
                least, end = min((cost + price[4 * (i + step) + role], 4 * (i + step) + role)
                                 for _, cost, step, role in ARCS[codes[i]][last])
                if price[path[-1]] < least:
                    price[path[-1]] = least
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(end)
    return price


@lru_cache(maxsize=1 << 16)
def cheapest_repair(codes: str) -> tuple[int, str, list[str]]:
    """Cost, edits, and what becomes of each row.

    The edits are the first in ASCII order among the cheapest.  What becomes of
    a row is a string of role initials: lower case for turns inserted before
    it (and, at the last row, behind it), upper case for the row itself.
    """
    price, n = _prices(codes), len(codes)
    ways = lambda i, last: ((edit, i + step, role) for edit, cost, step, role in ARCS[codes[i] if i < n else "."][last]
                            if price[4 * i + last] == cost + price[4 * (i + step) + role])
    # Tight arcs can also lead to nodes whose price was never raised to the true cost; those end nowhere.
    arrives = bytearray(4 * n) + bytearray(b"\1\1\1\1")
    for i in reversed(range(n)):
        for _ in range(3):
            for last in range(4):
                arrives[4 * i + last] = any(arrives[4 * j + role] for _, j, role in ways(i, last))
    i, last, edits, results = 0, NOTHING, [], [""] * n
    while i < n or last in (SYSTEM, USER):
        edit, j, role = next(way for way in ways(i, last) if arrives[4 * way[1] + way[2]])
        if edit != "D":
            results[min(i, n - 1)] += "-sua"[role] if edit == "I" else "-SUA"[role]
        edits.append(edit)
        i, last = j, role
    return price[NOTHING], "".join(edits), results


def faulty_turns(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every turn with its ``place`` in its conversation and its first ``fault``, if any.

    Faults are ``blank`` (no character but blanks), ``duplicate`` (role and
    text stood earlier in the conversation) and ``truncated`` (the last
    character that is no blank is not one of ``.!?``).  ``illegal`` marks turns
    whose role cannot follow the one before.
    """
    plain = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit(" ")).alias("role"),
                        F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    order = Window.partitionBy("id").orderBy("place")
    initial = F.substring("role", 1, 1)
    fault = (F.when(~F.col("text").rlike(NOT_BLANK), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    pair = F.concat(F.lag(initial).over(order), initial)
    return (plain.withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy("turn", "role", "text")))
            .withColumn("copy", F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("place")))
            .withColumn("illegal", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)))
            .select("id", "place", "turn", "role", "text", fault.alias("fault"), "illegal"))


def repair_plans(turns: DataFrame) -> DataFrame:
    """``id``, ``cost``, ``audit`` (the edits) and ``results`` (what becomes of each turn) of each conversation.

    Only one letter for each turn reaches the search, never a text.
    """
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "x")
            .when(F.col("fault") == "truncated", F.translate(F.upper(letter), "-", "_")).otherwise(letter))
    coded = turns.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", code.alias("code")))).alias("codes")).select(
        "id", F.array_join(F.transform("codes", lambda c: c["code"]), "").alias("codes"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cheapest_repair(codes) for codes in batch.column("codes").to_pylist()]
            cost, audit, results = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(cost, pa.int64()), pa.array(audit, pa.string()), pa.array(results, pa.list_(pa.string()))],
                ["id", "cost", "audit", "results"])

    kind = turns.schema["id"].dataType.simpleString()
    return coded.mapInArrow(solve, f"id {kind}, cost long, audit string, results array<string>")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``id``, ``place``, ``step``, ``role``, ``text`` in their order."""
    # Plans meet turns by conversation, so texts stay where they are.
    own = turns.join(plans.select("id", "results"), "id").select(
        "id", "place", "role", "text", F.element_at("results", F.col("place")).alias("result"))
    parts = own.where("result != ''").select("id", "place", "role", "text", F.posexplode(F.split("result", "")).alias("step", "to"))
    stays, initial = F.col("to").rlike("[A-Z]"), F.lower("to")
    renamed = F.when(initial == "u", "user").otherwise("assistant")
    return parts.select("id", "place", "step",
                        F.when(stays & (F.substring("role", 1, 1) == initial), F.col("role")).otherwise(renamed).alias("role"),
                        F.when(stays, F.col("text")).otherwise("").alias("text"))


def repair_conversations(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find the faults of conversations and mend each one as cheaply as possible.

    A repaired conversation is empty, or an optional system turn followed by
    pairs of user and assistant.  Keeping a turn is free, giving it the role
    of user or assistant costs 1, deleting it 2, inserting an empty turn 5, and
    leaving a truncated one 5.  Blank turns and repeats must be deleted.

    Returns a report for each conversation (``gaps`` in the turn numbers,
    turns by first fault, ``illegal`` successions of roles, ``cost`` and
    ``audit``, the edits K, R, D and I in order) and the repaired turns.
    Turns are taken in ascending order, null ones first, equal ones by role and
    text.  Null roles and texts are one space.  Rows without a key are left out,
    and other columns are ignored.

    A conversation's turns are ordered in one task, which spills to disk.
    """
    turns = faulty_turns(rows, key, turn, role, text)
    # Both results need the plans, which are small.
    plans = reliable_checkpoint(repair_plans(turns))
    number = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    report = (turns.groupBy("id").agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"), number("blank"), number("duplicate"),
                                      number("truncated"), F.count_if("illegal").alias("illegal"))
              .join(plans.select("id", "cost", "audit"), "id").withColumnRenamed("id", key))
    return report, repaired_turns(turns, plans).withColumnRenamed("id", key)
