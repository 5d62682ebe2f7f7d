"""Repair of the turn structure of conversations.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Blank and repeated turns must go; others may
stay, change their speaker or go, and empty turns may be inserted. The cheapest
edits win.

Each conversation is first written as a signature: one letter per turn for its
role and fault. What the rest of a conversation costs depends only on the rest
of its signature and on the grammar's state. So the distinct signatures of all
conversations form one automaton that shares equal endings: sorted from their
last letter on, each ending is a node that is built once, with its cost and
its best next edit for every state.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nftlens.functions.workers import ship_by_value
from nftlens.llm.common import WHITE, stored
from nftlens.operators.ranking import group_row_number

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: Letters of a signature, by role: system, user, assistant, other.
SOUND, CUT_OFF, BLANK, REPEATED = "suax", "SUAX", "0123", "4567"
ROLES = str.maketrans(CUT_OFF + BLANK + REPEATED, SOUND * 3)
SPEAKERS = {"u": "user", "a": "assistant"}

# States of the grammar: 0 at the start, 1 after a system turn, 2 after a user
# turn, 3 after an assistant turn. A conversation may end in 0 and 3.
NEXT = (("u", 2), ("u", 2), ("a", 3), ("u", 2))
NEVER = (1 << 60, "", 0)


def with_inserts(ways: list[tuple]) -> list[tuple]:
    """The best (cost, edit, next state) of each state, if turns may also be inserted here."""
    for _ in ways:  # no state needs more inserts than there are states
        ways = [min(way, (INSERT + ways[then][0], "I", then)) for way, (_, then) in zip(ways, NEXT)]
    return ways


END = with_inserts([(0, "", 0), NEVER, NEVER, (0, "", 3)])


def node_before(letter: str, after: list[tuple]) -> list[tuple]:
    """The node of an ending that starts with ``letter`` and goes on with the node ``after``."""
    ways = []
    late = TRUNCATED if letter in CUT_OFF else 0
    for state, (speaker, then) in enumerate(NEXT):
        ways.append((DELETE + after[state][0], "D", state))
        if letter not in BLANK + REPEATED:
            ways[-1] = min(ways[-1], (REROLE + late + after[then][0], "R", then))
            role = letter.lower()
            if role == speaker:
                ways[-1] = min(ways[-1], (KEEP + late + after[then][0], "K", then))
            elif role == "s" and state == 0:
                ways[-1] = min(ways[-1], (KEEP + late + after[1][0], "K", 1))
    return with_inserts(ways)


class Endings:
    """The automaton along the signature read last; read them in order of their reversed letters."""

    def __init__(self):
        self.read, self.nodes = "", [END]

    def edits(self, reversed_signature: str) -> tuple[int, str, list[tuple]]:
        """Cost, edits, and the repaired turns: (position of the kept turn or
        None, new role or None)."""
        shared = len(os.path.commonprefix([self.read, reversed_signature]))
        del self.nodes[shared + 1 :]
        for letter in reversed_signature[shared:]:
            self.nodes.append(node_before(letter, self.nodes[-1]))
        self.read = reversed_signature
        left, state, audit, turns = len(reversed_signature), 0, [], []
        cost = self.nodes[left][0][0]
        while edit := self.nodes[left][state][1]:
            position = None if edit == "I" else len(reversed_signature) - left + 1
            if edit != "D":
                turns.append((position, None if edit == "K" else SPEAKERS[NEXT[state][0]]))
            audit.append(edit)
            state = self.nodes[left][state][2]
            left -= edit != "I"
        return cost, "".join(audit), turns


def letter_of(role: Column, text: Column, repeated: Column) -> Column:
    """A turn's letter: its role's initial and its first fault."""
    initial = F.substring(role, 1, 1)
    place = F.when(initial.isin("s", "u", "a"), F.instr(F.lit(SOUND), initial)).otherwise(4)
    fault = (
        F.when(~text.rlike(f"[^{WHITE}]"), F.lit(BLANK))
        .when(repeated, F.lit(REPEATED))
        .when(~text.rlike(rf"[.!?][{WHITE}]*\z"), F.lit(CUT_OFF))
        .otherwise(F.lit(SOUND))
    )
    return F.substring(fault, place, F.lit(1))


def numbered(turns: DataFrame) -> DataFrame:
    """(conv_id, position, turn, role, text, letter): positions count from 1 by
    turn. A conversation of any length is numbered by many tasks."""
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = stored(group_row_number(rows, ["conv_id"], ["turn", "role", "text"], "position"))
    said = F.sha2(F.concat_ws("\0", "role", "text"), 256)
    first = rows.groupBy("conv_id", said.alias("said")).agg(F.min("position").alias("position")).select("conv_id", "position", F.lit(True).alias("first"))
    return rows.join(first, ["conv_id", "position"], "left").withColumn(
        "letter", letter_of(F.col("role"), F.col("text"), F.col("first").isNull())).drop("first")


def signatures(rows: DataFrame) -> DataFrame:
    """Per conversation: its signature, one letter per turn, and the gaps in its turn numbers."""
    in_order = F.array_sort(F.collect_list(F.struct("position", "letter")))
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return rows.groupBy("conv_id").agg(F.array_join(in_order["letter"], "").alias("signature"), F.coalesce(missing, F.lit(0)).alias("gaps"))


def repairs(conversations: DataFrame) -> DataFrame:
    """The edits of each distinct ``signature``: illegal, cost, audit, turns."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        endings = Endings()
        for batch in batches:
            out = []
            for backwards in batch["backwards"]:
                signature = backwards[::-1]
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(signature.translate(ROLES)))
                out.append((signature, illegal, *endings.edits(backwards)))
            yield pd.DataFrame(out, columns=["signature", "illegal", "cost", "audit", "turns"])

    distinct = conversations.select(F.reverse("signature").alias("backwards")).distinct()
    return distinct.repartitionByRange("backwards").sortWithinPartitions("backwards").mapInPandas(
        build, "signature string, illegal long, cost long, audit string, turns array<struct<position: int, role: string>>")


def hashes(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation as lines ``role:text``. The turns stream
    through one task per conversation, since the hash needs them in order; none
    is held."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of, digest = None, None
        for batch in batches:
            done = []
            for conversation, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                line = f"{role}:{text}".encode()
                if conversation == of:
                    digest.update(b"\n" + line)
                else:
                    if digest:
                        done.append((of, digest.hexdigest()))
                    of, digest = conversation, hashlib.sha256(line)
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        if digest:
            yield pd.DataFrame([(of, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])

    id_type = dict(repaired.dtypes)["conv_id"]
    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInPandas(run, f"conv_id {id_type}, repaired_sha256 string")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, repaired turns) of a table ``(conv_id, turn, role, text)``.

    The report has one row per conversation: turn numbers missing (``gaps``),
    turns by first fault (``blank``, ``duplicate``, ``truncated``), neighbours
    whose roles can't follow each other (``illegal``), the edits' ``cost`` and
    their letters (``audit``): keep, rerole, delete, insert; of equally cheap
    ones the first in the alphabet. The repaired turns are ``(conv_id, place,
    role, text)``, places from 0 without gaps.

    Turns count in order of their numbers, nulls first; with equal numbers, in
    order of role and text. A null role or text is one space, so such a text is
    blank. Rows without a conv_id take no part; other columns are ignored.
    """
    rows = stored(numbered(turns))
    found = signatures(rows)
    found = stored(found.join(repairs(found), "signature"))

    def letters(kind: str) -> Column:
        return F.length(F.regexp_replace("signature", f"[^{kind}]", "")).cast("long")

    report = found.select("conv_id", "gaps", letters(BLANK).alias("blank"), letters(REPEATED).alias("duplicate"),
                          letters(CUT_OFF).alias("truncated"), "illegal", "cost", "audit")
    planned = found.select("conv_id", F.posexplode("turns").alias("place", "t")).select("conv_id", "place", "t.position", F.col("t.role").alias("new_role"))
    repaired = planned.join(rows.select("conv_id", "position", "role", "text"), ["conv_id", "position"], "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired


ship_by_value(__name__)
