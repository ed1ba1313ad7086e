"""Finding and masking credentials left in texts.

Spans are half-open ranges of code points. Three fixed patterns give the base spans; a sliding
Shannon entropy over long unbroken strings adds those that no pattern names.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import free_name, read_corpus

# Span kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LENGTH = 8
# A run of the character class is matched whole, so asking for the length in the pattern finds
# the same runs as measuring them afterwards.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"

WINDOW = 20
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}"
# Random letters change case far more often than names joined from words: seven capitals at most three
# small letters apart, or two single small letters between capitals.
MIXED_CASE = r"(?:[A-Z][a-z]{0,3}){7}|[A-Z][a-z][A-Z].*[A-Z][a-z][A-Z]"
# Character classes of a candidate, tried in turn: (pattern, least entropy in bits per character
# of a window). Strings with letters and digits belong to one, and letters alone only if their case
# is mixed as above, so words, joined names and numbers do not.
CLASSES = (
    (r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
    (r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9]+$", 3.5),
    (r"^(?=.*[0-9])(?=.*[A-Za-z])", 3.7),
    (rf"^(?=.*[a-z])(?=.*(?:{MIXED_CASE}))[A-Za-z]+$", 3.5),
)
# Strings that look random and are no secrets: identifiers in UUID form, file paths, names joined
# from words and numbers, and values marked as samples.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[/_-]*([A-Za-z]+|[0-9]+)([/_=-]+([A-Za-z]+|[0-9]+))+[/_-]*$",
    r"(?i)example|sample|placeholder|dummy",
)
SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def _located(text: Column, found: Column, pattern: str, kind: int) -> Column:
    """Spans of the strings ``found`` by ``pattern``: the text between matches gives the offsets."""
    gaps = F.zip_with(F.split(text, pattern, -1), found,
                      lambda gap, value: F.struct(F.char_length(gap).alias("gap"), value.alias("value")))
    walked = F.aggregate(
        gaps, F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")),
        lambda done, x: F.when(x["value"].isNull(), done).otherwise(F.struct(
            (done["at"] + x["gap"] + F.char_length(x["value"])).alias("at"),
            F.concat(done["spans"], F.array(F.struct(
                (done["at"] + x["gap"]).alias("start"), F.lit(kind).alias("kind"),
                (done["at"] + x["gap"] + F.char_length(x["value"])).alias("end"),
                x["value"].alias("value")))).alias("spans"))),
        lambda done: done["spans"])
    return F.when(F.size(found) > 0, walked).otherwise(F.array().cast(SPAN))


def _hot_range(value: Column, least: Column) -> Column:
    """First and last character of the windows of ``value`` whose entropy reaches ``least``.

    The window holds a count per character and the sum of c*log2(c) over them. One step adds a
    character, takes one away, and changes the sum by the differences of the two counts.
    """
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)])
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))
    steps = F.zip_with(codes, F.concat(F.array_repeat(F.lit(-1), WINDOW), codes),
                       lambda new, old: F.struct(new.alias("new"), old.alias("old")))

    def step(s, x):
        grown = F.get(s["counts"], x["new"]) + 1
        shrunk = F.get(s["counts"], x["old"]) + F.when(x["new"] == x["old"], 1).otherwise(0)
        total = (s["total"] + F.get(weight, grown) - F.get(weight, grown - 1)
                 - F.when(x["old"] < 0, 0.0).otherwise(F.get(weight, shrunk) - F.get(weight, shrunk - 1)))
        hot = (s["at"] + 1 >= WINDOW) & (math.log2(WINDOW) - total / WINDOW >= least)
        return F.when(x["new"].isNull(), s).otherwise(F.struct(
            (s["at"] + 1).alias("at"), total.alias("total"),
            F.transform(s["counts"], lambda c, code: c + F.when(code == x["new"], 1).otherwise(0)
                        - F.when(code == x["old"], 1).otherwise(0)).alias("counts"),
            F.when(hot & (s["first"] < 0), s["at"] + 1 - WINDOW).otherwise(s["first"]).alias("first"),
            F.when(hot, s["at"] + 1).otherwise(s["last"]).alias("last")))

    start = F.struct(F.lit(0).alias("at"), F.lit(0.0).alias("total"),
                     F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(-1).alias("first"), F.lit(-1).alias("last"))
    return F.aggregate(steps, start, step, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))


def _entropy_spans(candidates: Column, allowed: Sequence[str]) -> Column:
    def least(value):
        chosen = F.lit(None).cast("double")
        for pattern, bits in reversed(CLASSES):
            chosen = F.when(value.rlike(pattern), bits).otherwise(chosen)
        return chosen

    def suspicious(span):
        keep = least(span["value"]).isNotNull()
        for pattern in allowed:
            keep = keep & ~span["value"].rlike(pattern)
        return keep

    ranges = F.transform(F.filter(candidates, suspicious), lambda span: F.struct(
        span.alias("span"), _hot_range(span["value"], least(span["value"])).alias("hot")))
    return F.transform(F.filter(ranges, lambda r: r["hot"]["first"] >= 0), lambda r: F.struct(
        (r["span"]["start"] + r["hot"]["first"]).alias("start"), F.lit(3).alias("kind"),
        (r["span"]["start"] + r["hot"]["last"]).alias("end"), r["span"]["value"].alias("value")))


def find_credentials(docs: DataFrame, text_col: str = "text", out: str = "spans",
                     allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Add ``out``: an array of (start, kind, end, value) for every suspected credential.

    ``kind`` counts in ``KINDS``. Matches of one kind do not overlap; spans of different kinds
    may. ``assign`` covers a name such as *token* with its value of 8 characters or more,
    ``access`` an access-key id of 16 or more, ``hex`` a lower-case hexadecimal run of 32 or
    more. ``entropy`` covers the part of an unbroken string of 20 characters or more in which
    some window of 20 is as varied as random text of its character class; strings matching a
    pattern in ``allowed`` give no entropy span, and base spans ignore that list.

    Everything is a column expression on the row itself: no shuffle, no Python in the tasks.
    Null and empty texts have an empty array. Other columns and repeated rows stay as they are;
    a column already named ``out`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    patterns = (ASSIGN, ACCESS, HEX, CANDIDATE)
    row = F.struct(*[docs[c] for c in docs.columns])
    # Each step reads the previous one's columns several times, so each pattern runs once per text.
    found = docs.select(row.alias("row"), text.alias("text"),
                        *[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"m{k}") for k, p in enumerate(patterns)])
    spans = found.select("row", *[_located(F.col("text"), F.col(f"m{k}"), p, k).alias(f"s{k}")
                                  for k, p in enumerate(patterns)])
    base = F.filter("s0", lambda s: F.char_length(F.regexp_extract(s["value"], ASSIGN, 2)) >= ASSIGN_LENGTH)
    merged = F.array_sort(F.concat(base, F.col("s1"), F.col("s2"), _entropy_spans(F.col("s3"), allowed)))
    return spans.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != out], merged.alias(out))


def mask_credentials(docs: DataFrame, text_col: str = "text", mask: str = "[CREDENTIAL]") -> DataFrame:
    """Replace every credential span in the text by ``mask``; overlapping spans become one mask."""
    spans = free_name(docs, "_spans")
    spanned = find_credentials(docs, text_col, spans)
    text = F.col(text_col)
    masked = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda done, s: F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(s["start"] < done["at"], done["text"]).otherwise(
                F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mask))
            ).alias("text")),
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.char_length(text))))
    return spanned.select(*[F.when(F.size(spans) > 0, masked).otherwise(text).alias(c) if c == text_col
                            else F.col(c) for c in docs.columns])


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def credential_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Number of base spans of each kind, their digest, and all spans of every document."""
    found = find_credentials(read_corpus(spark, root).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{KINDS[k]}") for k in range(3)],
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] < 3)).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))
