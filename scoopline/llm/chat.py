"""Repair of conversation roles at minimum cost, and rendering as chat text.

A legal conversation may begin with a system turn and then alternates between
user and assistant, starting with the user. Real logs break this: two user turns
in a row, a missing answer, a system turn in the middle. Each turn may be kept,
merged into the turn before it, relabelled, or preceded by an inserted empty
turn, each at a cost. Dynamic programming over the three states of the legal-turn
automaton finds the cheapest repair of the whole conversation.

A step of this program is a small matrix of costs, and the matrices of
neighbouring stretches can be combined. So a conversation may be spread over many
partitions: each stretch is summed up in one matrix, the best states at the
borders follow from these, and each stretch is then repaired on its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from scoopline.llm.storage import stored

ROLES = ["system", "user", "assistant"]
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}

KEEP, MERGE, INSERT, RELABEL = 0, 2, 3, 4
# Making a turn a system turn, or the reverse, is the last resort.
RELABEL_SYSTEM = 6
NEVER = 1 << 20

# Other names for the roles, in any case.
SYNONYMS = {"system": SYSTEM, "developer": SYSTEM, "user": USER, "human": USER, "prompter": USER,
            "assistant": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT, "gpt": ASSISTANT}
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _moves(role: int) -> list[list[tuple[int, str]]]:
    """Cheapest (cost, action) from each state to each state for one turn of ``role`` (START: unknown role)."""
    table = [[(NEVER, "")] * 4 for _ in range(4)]

    def offer(a: int, b: int, cost: int, action: str) -> None:
        table[a][b] = min(table[a][b], (cost, action))

    for state in range(4):
        for to in NEXT[state]:
            changed = RELABEL_SYSTEM if SYSTEM in (role, to) else RELABEL
            offer(state, to, KEEP if to == role else changed, "keep" if to == role else "relabel")
            for after in NEXT[to]:
                if after == role:
                    offer(state, after, INSERT, "insert")
        if state != START:
            offer(state, state, MERGE if state == role else MERGE + RELABEL, "merge")
    return table


_TABLE = [_moves(role) for role in range(4)]
_COSTS = [np.array([[cost for cost, _ in row] for row in table], dtype=np.int64) for table in _TABLE]


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Costs of two stretches in a row: for each entry and exit state the cheapest state between."""
    return np.minimum((first[:, :, None] + second[None, :, :]).min(axis=1), NEVER)


def stretch_costs(roles: np.ndarray) -> np.ndarray:
    """The cost matrix of a stretch of turns."""
    total = np.where(np.eye(4, dtype=bool), 0, NEVER)
    for role in roles:
        total = combine(total, _COSTS[role])
    return total


def repair_stretch(roles: np.ndarray, enter: int, leave: int) -> list[tuple[str, int, int]]:
    """The cheapest (action, state before, state after) of each turn between two given states."""
    costs = np.full(4, NEVER, dtype=np.int64)
    costs[enter] = 0
    came = np.zeros((len(roles), 4), dtype=np.int8)
    for i, role in enumerate(roles):
        options = costs[:, None] + _COSTS[role]
        came[i] = options.argmin(axis=0)
        costs = options.min(axis=0)
    steps, state = [], leave
    for i in range(len(roles) - 1, -1, -1):
        before = int(came[i, state])
        steps.append((_TABLE[roles[i]][before][state][1], before, state))
        state = before
    return steps[::-1]


def border_states(costs: list[np.ndarray]) -> list[int]:
    """The cheapest states before, between and after the stretches of a conversation, given their cost matrices."""
    total, came = np.array([0, NEVER, NEVER, NEVER]), []
    for stretch in costs:
        options = total[:, None] + np.reshape(stretch, (4, 4))
        came.append(options.argmin(axis=0))
        total = np.minimum(options.min(axis=0), NEVER)
    states = [int(total.argmin())]
    for back in reversed(came):
        states.append(int(back[states[-1]]))
    return states[::-1]


@F.pandas_udf(ArrayType(LongType()))
def _costs(roles: pd.Series) -> pd.Series:
    return pd.Series([stretch_costs(r).ravel() for r in roles], dtype=object)


@F.pandas_udf(ArrayType(IntegerType()))
def _borders(costs: pd.Series) -> pd.Series:
    return pd.Series([border_states(list(c)) for c in costs], dtype=object)


@F.pandas_udf(ArrayType(StructType().add("action", StringType()).add("before", IntegerType()).add("after", IntegerType())))
def _steps(roles: pd.Series, enter: pd.Series, leave: pd.Series) -> pd.Series:
    return pd.Series([[dict(zip(("action", "before", "after"), step, strict=True)) for step in repair_stretch(r, a, b)]
                      for r, a, b in zip(roles, enter, leave, strict=True)], dtype=object)


def _rendered(text: Column) -> Column:
    """A turn's share of the chat text; the shares of a conversation, in order, make up the whole."""
    names = F.array(F.lit(""), *map(F.lit, ROLES))
    said = F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))
    inserted = F.when(F.col("after") == USER, ROLES[ASSISTANT - 1]).otherwise(ROLES[USER - 1])
    opened = F.concat(
        F.when(F.col("before") == START, "").otherwise(CLOSE),
        F.when(F.col("action") == "insert", F.concat(F.lit(OPEN), inserted, F.lit("\n" + CLOSE))).otherwise(""),
        F.lit(OPEN), F.get(names, F.col("after")), F.lit("\n"), said)
    return F.concat(F.when(F.col("action") == "merge", F.concat(F.lit("\n"), said)).otherwise(opened),
                    F.when(F.col("last"), CLOSE).otherwise(""))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair and render all conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per turn: ``conv_id``, ``turn``, ``position`` (its order in the
    conversation), ``role`` as given, ``action``, ``new_role`` and ``rendered``.
    Turns are taken by ``turn``, nulls first and ties in any fixed order. Unknown
    and null roles are relabelled or merged, null texts are empty, repeated rows
    are turns like any other, and turns without ``conv_id`` are left out.
    """
    role = F.lower(F.trim("role"))
    number = F.coalesce(F.create_map(*[F.lit(x) for pair in SYNONYMS.items() for x in pair])[role], F.lit(START))
    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = stored(
        turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text", number.alias("number"))
        .repartitionByRange(partitions, "conv_id", "turn", F.xxhash64("role", "text"))
        .sortWithinPartitions("conv_id", "turn", F.xxhash64("role", "text"))
        .withColumn("position", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()), "turns")
    stretches = stored(
        ordered.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("position", "number"))).alias("t"))
        .withColumn("costs", _costs(F.col("t.number"))), "stretches")
    borders = (stretches.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("s"))
               .withColumn("states", _borders(F.col("s.costs")))
               .select("conv_id", "states", F.posexplode("s.part").alias("n", "part"))
               .select("conv_id", "part", F.get("states", F.col("n")).alias("enter"),
                       F.get("states", F.col("n") + 1).alias("leave"),
                       (F.col("n") == F.size("states") - 2).alias("final")))
    steps = (stretches.join(borders, ["conv_id", "part"])
             .withColumn("steps", _steps(F.col("t.number"), "enter", "leave"))
             .select("final", F.size("t").alias("turns"), F.posexplode(F.arrays_zip("t.position", "steps")).alias("n", "z"))
             .select(F.col("z.position").alias("position"), "z.steps.*",
                     (F.col("final") & (F.col("n") == F.col("turns") - 1)).alias("last")))
    names = F.array(F.lit(None).cast("string"), *map(F.lit, ROLES))
    return ordered.join(steps, "position").select(
        "conv_id", "turn", "position", "role", "action", F.get(names, F.col("after")).alias("new_role"),
        _rendered(F.col("text")).alias("rendered"))
