"""Spans of personal data: exact formats, and look-alikes that boosted trees find likely.

Formats with a check (mail address, IP address, card number, phone number) are
certain. Beyond them, generous patterns propose every string with an @ and every
run of digits. Trees learn from format and context which proposals are personal
data. The certain spans teach them, but a proposal without a check is not thereby
harmless: it is unlabelled. So the trees do not see what the checks look for, such
as a leading +, and unlabelled proposals that resemble certain ones take no part in
the final fit. A threshold, set on proposals kept out of the fit, decides which
others are added. All of it runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.boosted_trees import fit_trees, tree_score
from fareline.llm.columns import let

KINDS = ["email", "ip", "card", "phone"]

# Possessive forms of the formats: they match the same text without backtracking.
# \G lets a match begin right behind the one before it.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold at least for a kind to occur; cheap to look for.
HINTS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
    "card": r"[0-9](?:[\x20-]?[0-9]){13}",
    "phone": r"\+[0-9][\x20().0-9-]",
}
PROPOSALS = {
    "at": r"[^\x20\x09-\x0D@]++@[^\x20\x09-\x0D@]++",
    "number": r"[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+",
}
CONTEXT = 24
CUES = r"(?i)(mail|phone|tel|call|fax|mobile|card|visa|ip|host|address|contact)\W*$"
MIN_PRECISION = 0.99
# The margin that trees give where a third of the proposals are checked: half of ln(1/3 : 2/3).
RESEMBLING = -0.35


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _holds(kind: str, found: Column) -> Column:
    """Whether a match of the kind's pattern passes its check."""
    digits = _digits(found)
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def matches(text: Column, pattern: str, hint: str) -> Column:
    """Every match of ``pattern`` with its place: an array of ``start``, ``end`` and ``found``."""
    kind = "array<struct<start:int,end:int,found:string>>"
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)

    def placed(pieces: Column) -> Column:
        def add(state: Column, match: Column) -> Column:
            start = state["at"] + F.get(pieces["between"], F.size(state["spans"]))
            end = start + F.length(match)
            span = F.struct(start.alias("start"), end.alias("end"), match.alias("found"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))
        return F.aggregate(pieces["found"], start, add)["spans"]

    pieces = F.struct(found.alias("found"), between.alias("between"))
    return F.when(text.rlike(hint), let(pieces, placed)).otherwise(F.array().cast(kind))


def certain_spans(text: Column) -> Column:
    """All checked spans: an array of ``start``, ``rank`` (of the kind), ``end`` and ``kind``, in this order."""

    def of(rank: int, kind: str) -> Column:
        found = F.filter(matches(text, PATTERNS[kind], HINTS[kind]), lambda m: _holds(kind, m["found"]))
        return F.transform(found, lambda m: _span(m, F.lit(rank), F.lit(kind)))

    return F.sort_array(F.concat(*(of(rank, kind) for rank, kind in enumerate(KINDS))))


def _span(match: Column, rank: Column, kind: Column) -> Column:
    return F.struct(match["start"].alias("start"), rank.alias("rank"), match["end"].alias("end"), kind.alias("kind"))


def _refuted(found: Column) -> Column:
    """Whether a number has the form of a card or IP address but fails its check."""
    dotted = found.rlike(r"^[0-9]+(\.[0-9]+){3}$")
    return F.when(dotted, ~_holds("ip", found)).otherwise(
        ~found.contains("@") & (F.length(_digits(found)) >= 14) & ~_holds("card", found)
    )


def _features(text: Column, match: Column) -> Column:
    """Format and context of a proposal, as numbers.

    Lengths are coarse, so that a number with and without its country code look alike.
    """
    found = match["found"]
    digits = F.length(_digits(found))
    before = F.substring(text, F.greatest(match["start"] - CONTEXT, F.lit(0)) + 1, F.least(match["start"], F.lit(CONTEXT)))
    values = [
        found.contains("@"),
        F.when(digits < 10, 0).when(digits < 14, 1).when(digits < 20, 2).otherwise(3),
        found.rlike(r"[0-9][\x20()-]+[0-9]"),
        found.rlike(r"^[0-9]+(\.[0-9]+){3}$"),
        _refuted(found),
        before.rlike(CUES),
        before.rlike(r"[\p{L}\p{N}_]$") | F.substring(text, match["end"] + 1, F.lit(1)).rlike(r"[\p{L}\p{N}_]"),
    ]
    return F.array(*(F.coalesce(v.cast("double"), F.lit(0.0)) for v in values))


def _overlaps(match: Column, spans: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < match["end"]) & (match["start"] < s["end"]))


def _proposals(text: Column) -> Column:
    return F.concat(matches(text, PROPOSALS["at"], "@"), matches(text, PROPOSALS["number"], r"[0-9][\x20()./-]{0,2}[0-9]"))


def fit_detector(spans: DataFrame) -> tuple[str, float] | None:
    """Trees over proposals and the margin from which on they are accepted.

    ``spans`` has ``text``, ``certain`` and ``proposed``. A proposal that a certain span
    touches is an example of personal data, one that fails its check is none, and any
    other is unlabelled. First trees tell the examples from all others. Unlabelled
    proposals that they find to resemble the examples are left out; the others count as
    harmless for the trees returned. All proposals take part: their features have few
    values, so equal ones are counted first. A fifth of them, picked by a hash, sets the
    lowest margin at which ``MIN_PRECISION`` of the accepted ones are personal data. None
    if the examples are all of one sort or no margin is that precise.
    """
    rows = spans.select("text", "certain", F.explode("proposed").alias("p")).select(
        _features(F.col("text"), F.col("p")).alias("features"),
        _overlaps(F.col("p"), F.col("certain")).cast("int").alias("label"),
        _refuted(F.col("p.found")).alias("refuted"),
        (F.pmod(F.xxhash64("p", F.substring("text", 1, 200)), F.lit(5)) != 0).alias("fitted"),
    )
    kinds = ["features", "label", "refuted", "fitted"]
    examples = rows.groupBy(*kinds).count().repartition(1).sortWithinPartitions(*kinds).cache()
    try:
        fitted = F.col("fitted")
        if examples.filter(fitted).agg(F.count_distinct("label")).first()[0] < 2:
            return None
        resembling = tree_score(fit_trees(examples.filter(fitted)), F.col("features")) >= RESEMBLING
        known = examples.filter((F.col("label") == 1) | F.col("refuted") | ~resembling)
        if known.filter(fitted).agg(F.count_distinct("label")).first()[0] < 2:
            return None
        trees = fit_trees(known.filter(fitted))
        margins = [k / 4 for k in range(9)]
        scored = known.filter(~fitted).select(
            tree_score(trees, F.col("features")).alias("margin"), (F.col("label") * F.col("count")).alias("right"), "count"
        )

        def precision(least: float) -> Column:
            right, of = (F.sum(F.when(F.col("margin") >= least, F.col(c))) for c in ("right", "count"))
            return right / of

        precise = scored.agg(*map(precision, margins)).first()
        good = [m for m, p in zip(margins, precise, strict=True) if p is not None and p >= MIN_PRECISION]
        return (trees, good[0]) if good else None
    finally:
        examples.unpersist()


def personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``certain`` and ``spans``: the checked spans, and these with the accepted proposals.

    Spans are ordered by ``start``, then kind; places are code points, the end is
    exclusive. Null texts have none. An accepted proposal touches no certain span.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumn("certain", certain_spans(text))
    detector = fit_detector(
        found.select(text.alias("text"), "certain", _proposals(text).alias("proposed")).filter(F.size("proposed") > 0)
    )
    if detector is None:
        return found.withColumn("spans", F.col("certain"))
    trees, least = detector

    def accepted(match: Column) -> Column:
        likely = let(_features(text, match), lambda features: tree_score(trees, features)) >= least
        return ~_overlaps(match, F.col("certain")) & likely

    def named(match: Column) -> Column:
        digits = F.length(_digits(match["found"]))
        dotted = match["found"].rlike(r"^[0-9]+(\.[0-9]+){3}$")
        rank = F.when(match["found"].contains("@"), 0).when(dotted, 1).when(digits >= 14, 2).otherwise(3)
        return _span(match, rank, F.element_at(F.array(*map(F.lit, KINDS)), rank + 1))

    added = F.transform(F.filter(_proposals(text), accepted), named)
    return found.withColumn("spans", F.sort_array(F.concat("certain", added)))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets.

    Null and empty texts stay as they are, and so do all other columns, whatever their names.
    """

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], gap, mark).alias("out")
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate("spans", start, cut, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    found = personal_data(docs.select("text", F.struct(*docs.columns).alias("row")))
    return found.select(*(done.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of checked spans of each kind, their SHA-256 as text, and all spans."""

    def count(kind: str) -> Column:
        return F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = personal_data(docs.select("doc_id", "text"))
    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(span_text(F.col("certain")), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )
