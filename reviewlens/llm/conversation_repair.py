"""Repairs the turn structure of conversations at the least cost.

A repaired conversation is an optional system turn, then user and assistant turns in
turns, ending with the assistant.  Keeping, re-roling, deleting and inserting turns are arcs of a
lattice: turns read so far by role written last.  An auction finds the cheapest
path: it extends a path from the start along the best-priced arc, or raises the price of
its last node and steps back.  The final prices are a dual solution, so the tight arcs,
whose cost is just the difference in price, hold all cheapest repairs; the one whose edits
come first in the alphabet is traced.

Long conversations are solved in pieces from the end, each with the prices found so far at
its exit, so that time grows with the number of turns.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: Added for each truncated turn that stays.
TRUNCATED_COST = 1
#: Nothing written yet, then the initial of the role written last.
STATES = "-sua"
#: By state, the role that may follow in a repaired conversation; a system turn only comes first.
FOLLOWS = {"-": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Edits that complete a conversation from a state.
ENDS = {"-": "", "s": INSERT * 2, "u": INSERT, "a": ""}
#: Turns solved at once.
PIECE = 16
#: Code of a turn that has to be deleted.
MUST_GO = "x"

Node = tuple[int, str]
_PLAN = "struct<faults:string,cost:bigint,audit:string,places:array<int>,roles:array<string>>"
_PLAN_ARROW = pa.struct(
    [("faults", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]
    + [("places", pa.list_(pa.int32())), ("roles", pa.list_(pa.string()))]
)


def _arcs(codes: str, at: int, state: str) -> list[tuple[str, int, Node]]:
    """Edits from a node, with their cost and the node they lead to.

    A turn's code is its role's initial, in upper case if the turn is truncated, or MUST_GO.
    """
    code, follows = codes[at], FOLLOWS[state]
    found = [(DELETE, COST[DELETE], (at + 1, state)), (INSERT, COST[INSERT], (at, follows))]
    if code != MUST_GO:
        more = TRUNCATED_COST if code.isupper() else 0
        initial = code.lower()
        if initial == follows or (initial == "s" and state == "-"):
            found.append((KEEP, COST[KEEP] + more, (at + 1, initial)))
        found.append((REROLE, COST[REROLE] + more, (at + 1, follows)))
    return sorted(found)


def _auction(arcs: dict, price: dict, origin: Node, target: Node) -> None:
    """Raises prices until that of the origin is its distance to the target."""
    path = [origin]
    while path[-1] != target:
        node = path[-1]
        best, onward = min((cost + price[to], to) for _, cost, to in arcs[node])
        if price[node] < best:
            price[node] = best
            if len(path) > 1:
                path.pop()
        else:
            path.append(onward)


def _trace(arcs: dict, price: dict, origin: Node, target: Node) -> tuple[str, str]:
    """Edits along tight arcs from origin to target, first in the alphabet, and the exit state."""
    path, choices, dead = [("", origin)], [iter(arcs[origin])], set()
    while path[-1][1] != target:
        node = path[-1][1]
        for edit, cost, to in choices[-1]:
            if price[node] == cost + price[to] and to not in dead:
                path.append((edit, to))
                choices.append(iter(arcs.get(to, ())))
                break
        else:  # a dead end: prices off the cheapest paths may be too low
            dead.add(node)
            path.pop()
            choices.pop()
    return "".join(edit for edit, _ in path), path[-2][1][1]


@lru_cache(maxsize=65536)
def _solve(codes: str, exits: tuple[int, ...]) -> dict[str, tuple[int, str, str]]:
    """For each state before these turns: least cost, edits, and the state after them.

    ``exits`` has the cost that follows from each state after them.
    """
    target = (len(codes) + 1, "")
    arcs = {(at, state): _arcs(codes, at, state) for at in range(len(codes)) for state in STATES}
    arcs |= {(len(codes), state): [("", cost, target)] for state, cost in zip(STATES, exits, strict=True)}
    price = dict.fromkeys([*arcs, target], 0)
    found = {}
    for state in STATES:
        _auction(arcs, price, (0, state), target)
        found[state] = (price[0, state], *_trace(arcs, price, (0, state), target))
    return found


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Least cost and edits for the codes of a conversation's turns."""
    exits, base, solved = tuple(COST[INSERT] * len(ENDS[state]) for state in STATES), 0, []
    for start in reversed(range(0, len(codes), PIECE)):
        solved.append(_solve(codes[start : start + PIECE], exits))
        costs = [solved[-1][state][0] for state in STATES]
        base += min(costs)  # pieces with the same turns and price differences are solved once
        exits = tuple(cost - min(costs) for cost in costs)
    state, edits = STATES[0], []
    for piece in reversed(solved):
        _, some, state = piece[state]
        edits.append(some)
    return base + exits[0], "".join(edits) + ENDS[state]


def _apply(audit: str, codes: str) -> tuple[list[int | None], list[str | None]]:
    """For each repaired turn its place before (none if inserted) and its new role (none if kept)."""
    places, roles, at, state = [], [], 0, STATES[0]
    for edit in audit:
        if edit in (KEEP, REROLE, INSERT):
            state = codes[at].lower() if edit == KEEP else FOLLOWS[state]
            places.append(None if edit == INSERT else at)
            roles.append(None if edit == KEEP else ROLES[state])
        at += edit != INSERT
    return places, roles


def _plan(codes: pa.Array, keys: pa.Array) -> pa.Array:
    """Faults and cheapest edits, from the codes of turns and hashes of their role and text."""
    found = []
    for code, key in zip(codes.to_pylist(), keys, strict=True):
        first = np.zeros(len(code), bool)
        first[np.unique(key.values.to_numpy(), return_index=True)[1]] = True
        faults = "".join(
            "b" if c == MUST_GO else "d" if not new else "t" if c.isupper() else "-"
            for c, new in zip(code, first.tolist(), strict=True)
        )
        valid = "".join(MUST_GO if fault in "bd" else c for c, fault in zip(code, faults, strict=True))
        cost, audit = cheapest_edits(valid)
        places, roles = _apply(audit, valid)
        found.append({"faults": faults, "cost": cost, "audit": audit, "places": places, "roles": roles})
    return pa.array(found, _PLAN_ARROW)


def _code(turn: Column) -> Column:
    """One character for a turn; ``o`` stands for a role that can't stay."""
    initial = F.substring(turn["role"], 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    said = F.btrim(turn["text"], F.lit(" \t\n\v\f\r"))
    whole = F.substring(said, -1, 1).isin(".", "!", "?")
    return F.when(said == "", MUST_GO).when(whole, initial).otherwise(F.upper(initial))


def repair(turns: DataFrame) -> DataFrame:
    """One row per conv_id: counts of faults, the cheapest repair, and the repaired turns.

    ``turns`` has conv_id, turn, role and text.  Turns go by number, nulls first; equal
    numbers by role and text.  A turn is blank, a duplicate of an earlier one, or truncated
    (it doesn't end in ``.``, ``!`` or ``?``); the first that holds counts.  ``gaps`` counts
    missing numbers, ``illegal`` neighbours whose roles don't follow each other.  ``audit``
    has a letter for each edit in order: D delete, I insert, K keep, R new role.

    A null role or text is a space, and a null conv_id is a conversation of its own.  Other
    columns are not read.  An empty table gives an empty result.  A conversation is one row
    of the result, so its turns must fit in memory; the edits need one letter for each.
    """
    said = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    turn = F.struct("turn", said("role"), said("text"))
    in_order = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    coded = in_order.select(
        "conv_id",
        "turns",
        F.array_join(F.transform("turns", _code), "").alias("codes"),
        F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])).alias("keys"),
        F.array_join(F.transform("turns", lambda t: F.rpad(F.substring(t["role"], 1, 1), 1, " ")), "").alias("initials"),
        F.array_compact(F.array_distinct("turns.turn")).alias("numbers"),
    )
    plan = coded.withColumn("plan", F.arrow_udf(_plan, _PLAN)("codes", "keys"))
    count = lambda fault: F.regexp_count("plan.faults", F.lit(fault)).cast("bigint")
    span = F.array_max("numbers") - F.array_min("numbers") + 1 - F.size("numbers")
    legal = F.regexp_count("initials", F.lit("(?=su|ua|au)"))
    old = lambda place: F.get("turns", place)
    repaired = F.zip_with(
        "plan.places",
        "plan.roles",
        lambda place, role: F.struct(
            F.coalesce(role, old(place)["role"]).alias("role"), F.coalesce(old(place)["text"], F.lit("")).alias("text")
        ),
    )
    return plan.select(
        "conv_id",
        F.coalesce(span, F.lit(0)).cast("bigint").alias("gaps"),
        count("b").alias("blank"),
        count("d").alias("duplicate"),
        count("t").alias("truncated"),
        (F.length("initials") - 1 - legal).cast("bigint").alias("illegal"),
        "plan.cost",
        "plan.audit",
        repaired.alias("repaired"),
    )
