"""Chat training texts from every participant's point of view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_PER_PART = 256


def _header(role: Column, name: Column) -> Column:
    named = F.when(role == "user", F.concat(F.lit(" name="), name)).otherwise(F.lit(""))
    return F.concat(F.lit("<|im_start|>"), role, named, F.lit("\n"))


def rotate_perspectives(turns: DataFrame, system_role: str = "system", turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Each dialogue once per participant: that speaker is the assistant, the others are named users.

    ``turns`` has ``conv_id``, ``turn`` (a number), ``role`` (the speaker's name) and
    ``text``. Returns ``conv_id``, ``speaker``, ``part``, ``n_turns``, ``text`` and
    ``learned``: the spans (``start``, ``end`` in code points) of the assistant's
    words and their end marks, on which a model should be trained.

    Turns of ``system_role`` are instructions: they stay as they are in every
    rendering and are no participant. A dialogue of more than ``turns_per_part``
    turn numbers comes in consecutive parts, so that none has to fit in one row.
    Equal turn numbers are ordered by name and text; a null turn counts as 0, a null
    role as the speaker ``unknown`` and a null text as empty. Rows with a null
    conv_id form one dialogue.
    """
    turn = F.coalesce("turn", F.lit(0))
    name = F.coalesce("role", F.lit("unknown"))
    rows = turns.select(
        "conv_id",
        F.floor(turn / turns_per_part).cast("long").alias("part"),
        F.struct(turn.alias("turn"), name.alias("name"), F.coalesce("text", F.lit("")).alias("text")).alias("said"),
    )
    parts = rows.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("said")).alias("said"))
    speakers = (
        rows.select(F.col("conv_id").alias("of"), F.col("said.name").alias("speaker"))
        .filter(F.col("speaker") != system_role)
        .distinct()
    )
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))

    def message(said: Column) -> Column:
        own = said["name"] == F.col("speaker")
        role = F.when(said["name"] == system_role, "system").when(own, "assistant").otherwise("user")
        return F.struct(
            _header(role, said["name"]).alias("header"),
            F.concat(said["text"], F.lit("<|im_end|>")).alias("body"),
            own.alias("own"),
        )

    nothing = F.struct(
        F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,end:long>>").alias("spans")
    )

    def mark(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["header"])
        end = start + F.length(m["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(m["own"], F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    rendered = views.withColumn("messages", F.transform("said", message))
    text = F.array_join(F.transform("messages", lambda m: F.concat(m["header"], m["body"], F.lit("\n"))), "")
    return rendered.select(
        "conv_id",
        "speaker",
        "part",
        F.size("messages").alias("n_turns"),
        text.alias("text"),
        F.aggregate("messages", nothing, mark)["spans"].alias("learned"),
    )
