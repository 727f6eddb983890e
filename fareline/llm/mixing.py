"""Mixing sources to target weights, measured in words.

Every source gets a target of words. A target of 2.4 times the source takes each
document twice (complete epochs) and then draws 0.4 of the source's words by
Efraimidis-Spirakis sampling: a document's key is an exponential random number
divided by its quality weight, and documents are taken in the order of their
keys until the budget is reached.

The running total over the keys never needs a source in one task: keys fall into
bins on a logarithmic scale, bins are summed, and only the bin in which the budget
ends is looked at again, divided into finer bins until it holds a single document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.columns import WORD
from fareline.session import saved

BINS = 1024
MAX_EPOCHS = 3


def cycled_weights(position: Column, weights: list[float]) -> Column:
    """The weight for a source's position (from 0) in code-point order, repeating ``weights``."""
    return F.element_at(F.array(*map(F.lit, map(float, weights))), (position % len(weights) + 1).cast("int"))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plain_share(text: Column) -> Column:
    """Quality weight from 0.1 to 1: the share of a text's words made of letters and closing marks."""
    plain = F.regexp_count(text, F.lit(r"(?<![^\x20\x09-\x0D])\p{L}++[.,;:!?]?(?![^\x20\x09-\x0D])"))
    return F.lit(0.1) + 0.9 * F.coalesce(plain / F.nullif(word_count(text), F.lit(0)), F.lit(0.0))


def source_targets(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of each source.

    All words are shared out by weight. No target exceeds ``MAX_EPOCHS`` times its
    source; what is left over goes to the others by weight again. In order of
    size by weight, the capped sources come first, so one pass of running sums
    finds the level at which the rest share.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    capped = totals.withColumn("weight", cycled_weights(position, weights)).withColumn(
        "cap", F.col("source_size") * float(MAX_EPOCHS)
    )
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = capped.withColumn("level", left / sharing)
    # The first source that stays under its cap sets the level for itself and all after it.
    under = F.col("level") * F.col("weight") <= F.col("cap")
    first = F.min(F.when(under, F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)
    target = F.least("cap", F.coalesce(first["level"] * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: list[float], seed: int = 17) -> DataFrame:
    """How often the mix takes each document of ``docs``.

    Returns ``doc_id``, ``size`` (words), ``source``, ``source_size``, ``target``,
    ``times``, ``taken`` (words, repeats counted) and ``mark``, a hash of the text. ``weights`` repeat over the
    sources in code-point order, a null source last. Documents are taken whole:
    the drawn part ends with the last document that fits, and the one document
    that fills the remaining gap best is added if it brings the total nearer. A
    text without words has size 0 and is taken once per complete epoch. Keys
    depend on ``doc_id``, ``size`` and ``seed``, so reruns agree; rows equal in
    all of these are drawn alike.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(2**52))
    uniform = (key + 0.5) / float(2**52)
    rows = saved(
        docs.select(
            "doc_id", "source", F.xxhash64("text").alias("mark"), word_count(text).alias("size"), plain_share(text).alias("weight")
        ).withColumn(
            # The logarithm of the exponential key, moved between 0 and 1: it lies between -37 and 6.
            "place",
            (F.log(-F.log(uniform) / F.col("weight")) + 37) / 43,
        ),
        "sizes",
    )
    targets = source_targets(rows, weights)
    epochs = F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)))
    targets = targets.withColumn("epochs", F.coalesce(epochs, F.lit(0)).cast("int")).withColumn(
        "budget", F.col("target") - F.col("epochs") * F.col("source_size")
    )
    targets = saved(targets, "targets")
    cuts = _cuts(rows, targets)
    same = F.col("s.source").eqNullSafe(F.col("c.source"))
    joined = rows.alias("s").join(cuts.alias("c"), same).select("s.*", *(f"c.{c}" for c in _CUT))
    drawn = F.coalesce(F.col("place") < F.col("cut"), F.lit(False))
    off = F.abs(F.col("size") - F.col("gap"))
    # Of the documents behind the cut, the one that fills the gap best.
    filler = (
        joined.filter(~drawn & (off < F.col("gap")))
        .groupBy("source")
        .agg(F.min(F.struct(off.alias("off"), F.col("place"), F.col("doc_id"))).alias("f"))
        .select("source", F.col("f.place").alias("f_place"), F.col("f.doc_id").alias("f_id"))
    )
    same = F.col("j.source").eqNullSafe(F.col("f.source"))
    picked = joined.alias("j").join(filler.alias("f"), same, "left")
    fills = F.coalesce((F.col("place") == F.col("f_place")) & (F.col("j.doc_id") == F.col("f_id")), F.lit(False))
    times = F.least(F.col("epochs") + (drawn | fills).cast("int"), F.lit(MAX_EPOCHS))
    return picked.select(
        "j.doc_id", "size", "j.source", "source_size", "target", times.alias("times"), (times * F.col("size")).alias("taken"), "mark"
    )


_CUT = ["source_size", "target", "epochs", "cut", "gap"]


def _cuts(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the place up to which documents are drawn, and the words still missing there."""
    state = targets.withColumn("cut", F.lit(0.0)).withColumn("gap", F.col("budget"))
    width = 1.0
    while width > 1e-15:  # beyond this, doubles do not tell places apart
        width /= BINS
        bins = (
            rows.alias("r")
            .join(state.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
            .filter((F.col("place") >= F.col("cut")) & (F.col("place") < F.col("cut") + width * BINS))
            .groupBy("t.source", F.floor((F.col("place") - F.col("cut")) / width).alias("bin"))
            .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n"))
        )
        running = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
        # Bins that fit whole are drawn; the next level divides the first that does not.
        passed = (
            bins.withColumn("running", running)
            .join(state.select(F.col("source").alias("of"), "gap"), F.col("source").eqNullSafe(F.col("of")))
            .groupBy("source")
            .agg(
                F.coalesce(F.max(F.when(F.col("running") <= F.col("gap"), F.col("running"))), F.lit(0)).alias("fits"),
                F.min(F.when(F.col("running") > F.col("gap"), F.struct("bin", "n"))).alias("stop"),
            )
        )
        state = saved(
            state.alias("t")
            .join(passed.alias("p"), F.col("t.source").eqNullSafe(F.col("p.source")), "left")
            .select(
                "t.source",
                "source_size",
                "target",
                "epochs",
                (F.col("cut") + F.coalesce(F.col("stop.bin"), F.lit(BINS)) * width).alias("cut"),
                (F.col("gap") - F.coalesce(F.col("fits"), F.lit(0))).alias("gap"),
                F.coalesce(F.col("stop.n"), F.lit(0)).alias("left"),
            ),
            "cuts",
        )
        if state.filter("left > 1").isEmpty():
            break
    return state


def mixed_documents(docs: DataFrame, weights: list[float], seed: int = 17) -> DataFrame:
    """``docs`` with every document repeated as often as the mix takes it.

    Rows with the same id and text are taken alike, rows without an id too.
    """
    times = mix_sources(docs, weights, seed).filter("times > 0")
    times = times.select("doc_id", "source", "mark", "times").distinct().alias("t")
    marked = docs.withColumns({"_mark": F.xxhash64("text")}).alias("d")
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ("doc_id", "source")]
    repeated = marked.join(times, [*same, F.col("_mark") == F.col("t.mark")])
    turns = F.explode(F.sequence(F.lit(1), F.col("t.times"))).alias("_turn")
    return repeated.select("d.*", turns).drop("_turn", "_mark")
