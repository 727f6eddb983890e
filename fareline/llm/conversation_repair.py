"""Repairing the turn structure of conversations at the least cost.

Conversations are written as letters, one for each turn's role and fault. Re-Pair
finds letter pairs that many of them share and names each pair by a new symbol,
again and again. The cheapest repair of a symbol is computed once, from those of
its two parts, and serves every conversation in which it occurs.

Rows that share a turn are taken in the order of their role and then of a hash of
their text, so that copies are adjacent. A null role or text counts as one space;
rows without ``conv_id`` form one conversation, and those without a turn come first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.llm.repair_grammar import cheapest_edits, grammar_matrices
from fareline.session import saved

# Pairs named in a round, and rounds. What stays unnamed is computed for each sequence.
PAIRS, ROUNDS = 48, 5
_FIRST_SYMBOL = 0xE000  # private use characters name the pairs
_BLOCK = 4096

FAULTS = ["blank", "duplicate", "truncated", "illegal"]


def _turns(rows: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return rows.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def conversation_faults(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``gaps``, ``blank``, ``duplicate``, ``truncated``, ``illegal`` and ``letters`` of each conversation.

    A turn counts for its first fault only. ``gaps`` are missing turn numbers;
    ``illegal`` counts neighbours whose roles may not follow each other.
    """
    role = F.col("role")
    turns = _turns(rows).select(
        "conv_id",
        "turn",
        "role",
        "digest",
        F.left("role", F.lit(1)).alias("initial"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("empty"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut"),
    )
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "digest")
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    last_turn, pair = F.lag("turn").over(ordered), F.concat(F.lag("initial").over(ordered), "initial")
    turns = turns.select(
        "*",
        (F.row_number().over(ordered) - 1).alias("at"),
        F.coalesce(F.col("turn") != last_turn, F.col("turn").isNotNull()).alias("new"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
    )
    turns = turns.withColumn("again", F.row_number().over(same) > 1)
    fault = F.when(F.col("empty"), "blank").when(F.col("again"), "duplicate").when(F.col("cut"), "truncated")
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = F.when(fault.isin("blank", "duplicate"), "x").when(fault == "truncated", F.upper(letter)).otherwise(letter)
    counts = [F.count_if(fault == name).alias(name) for name in FAULTS[:3]]
    blocks = turns.groupBy("conv_id", F.expr(f"at div {_BLOCK}").alias("block")).agg(
        F.min("turn").alias("first"),
        F.max("turn").alias("last"),
        F.count_if("new").alias("turns"),
        *counts,
        F.count_if("illegal").alias("illegal"),
        _in_order("at", letter),
    )
    gaps = F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("turns"), F.lit(0)).alias("gaps")
    return blocks.groupBy("conv_id").agg(gaps, *[F.sum(name).alias(name) for name in FAULTS], _in_order("block", F.col("letters")))


def _in_order(place: str, text: Column) -> Column:
    found = F.sort_array(F.collect_list(F.struct(F.col(place).alias("place"), text.alias("text"))))
    return F.array_join(found["text"], "").alias("letters")


def shared_pairs(sequences: DataFrame) -> tuple[DataFrame, list[tuple[str, str]]]:
    """``letters`` with ``packed``, the same in symbols, and the pair that each symbol names.

    A round counts all neighbours in all sequences and names the commonest ones.
    """
    packed, rules = sequences.select("letters", F.col("letters").alias("packed")), []
    for _ in range(ROUNDS):
        starts = F.sequence(F.lit(1), F.length("packed") - 1)
        pairs = F.explode(F.transform(starts, lambda i: F.substring("packed", i, F.lit(2)))).alias("pair")
        counts = packed.filter(F.length("packed") > 1).select(pairs).groupBy("pair").count().filter("count > 1")
        common = [r.pair for r in counts.orderBy(F.desc("count"), "pair").limit(PAIRS).collect()]
        if not common:
            break
        shorter = F.col("packed")
        for pair in common:
            rules.append((chr(_FIRST_SYMBOL + len(rules)), pair))
            shorter = F.replace(shorter, F.lit(pair), F.lit(rules[-1][0]))
        packed = saved(packed.select("letters", shorter.alias("packed")), "packed-turns")
    return packed, rules


def cheapest_repairs(faults: DataFrame) -> DataFrame:
    """Adds ``cost`` and ``audit``, the letters of the cheapest edits, to what ``conversation_faults`` gives."""
    packed, rules = shared_pairs(saved(faults.select("letters").distinct(), "turn-letters"))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = grammar_matrices(rules)
        for batch in batches:
            found = [cheapest_edits(sequence, known) for sequence in batch["packed"].to_pylist()]
            cost, audit = pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch["letters"], cost, audit], ["letters", "cost", "audit"])

    return faults.join(packed.mapInArrow(repaired, "letters string, cost long, audit string"), "letters")


def repaired_turns(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` from 0, ``edit``, ``role`` and ``text``.

    A conversation's turns lie together and in order. They pass through a task one
    by one, after their conversation's ``audit``, so a long one needs no more memory.
    """
    turns = _turns(rows).withColumn("audit", F.lit(None).cast("string"))
    audits = repairs.select("conv_id", "audit")
    both = turns.unionByName(audits, allowMissingColumns=True).withColumn("is_turn", F.col("audit").isNull())
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "digest")
    kind = rows.schema["conv_id"].dataType.simpleString()
    columns = ordered.select("conv_id", "audit", "role", "text")
    return columns.mapInArrow(_repaired, f"conv_id {kind}, place long, edit string, role string, text string")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    audit, at, place, offset, current = "", 0, 0, 0, None
    for batch in batches:
        out: list[tuple] = []

        def add(edit: str, role: str, text: str) -> None:
            nonlocal place
            wanted = ("user", "assistant")[(place - offset) % 2]
            out.append((current, place, edit, role if edit == "K" else wanted, text))
            place += 1

        for conv, begins, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if begins is not None:
                audit, at, place, current = begins, 0, 0, conv
                offset = (len(audit) - audit.count("D")) % 2  # an odd number of turns begins with a system turn
            else:
                if audit[at] != "D":
                    add(audit[at], role, text)
                at += 1
            while at < len(audit) and audit[at] == "I":  # inserted before the next turn, or at the end
                add("I", "", "")
                at += 1
        columns = list(zip(*out, strict=True)) or [()] * 5
        kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.string()]
        names = ["conv_id", "place", "edit", "role", "text"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines, from turns that lie together and in order."""
    current, state = None, None
    for batch in batches:
        done = []
        for conv, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text")), strict=True):
            if place == 0:
                if state is not None:
                    done.append((current, state.hexdigest()))
                current, state = conv, hashlib.sha256()
            state.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        kind = batch.schema.field("conv_id").type
        yield _digests(done, kind)
    if state is not None:
        yield _digests([(current, state.hexdigest())], kind)


def _digests(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])


def repair_report(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text of each conversation.

    ``conversations`` names more ``conv_id`` values to report; those without rows
    have no faults and an empty repair. An empty table gives no rows.
    """
    schema: StructType = rows.schema
    repairs = saved(cheapest_repairs(conversation_faults(rows)), "repairs")
    kind = schema["conv_id"].dataType.simpleString()
    digests = repaired_turns(rows, repairs).mapInArrow(_hashed, f"conv_id {kind}, sha256 string")
    ids = repairs.select("conv_id")
    ids = (ids if conversations is None else ids.unionByName(conversations.select("conv_id"))).distinct()
    report = ids.alias("i")
    for part, name in ((repairs, "r"), (digests, "d")):
        report = report.join(part.alias(name), F.col("i.conv_id").eqNullSafe(F.col(f"{name}.conv_id")), "left")
    numbers = ["gaps", *FAULTS, "cost"]
    return report.select(
        "i.conv_id",
        *[F.coalesce(F.col(f"r.{name}").cast("long"), F.lit(0)).alias(name) for name in numbers],
        F.coalesce("r.audit", F.lit("")).alias("audit"),
        F.coalesce("d.sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
