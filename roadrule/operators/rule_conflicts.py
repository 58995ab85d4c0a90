"""Rules that contradict each other or that another rule makes superfluous.

Which texts pass a rule depends on a few things only: the number a text reads
as, its length, its form and whether it equals some value.  So a set of texts
that meets every bound from both sides, in every form and length that any rule
tells apart, shows how two rules relate.  The rules themselves judge these
texts, which keeps this check in step with scoring.
"""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrule.functions import checks as C
from roadrule.functions import values as V
from roadrule.operators import journey as J
from roadrule.operators import rules as R

CONTRADICTORY, REDUNDANT = "contradictory", "redundant"
IDENTIFIER_LENGTHS = (15, 17)
FORMS = [
    "", " ", "x", "X", "NaN", "Infinity", "-Infinity", "A" * 17, "A" * 15, "1-1-1-1-1-1", "2024-01-01-00-00-00",
    "2020-1-1 0:0:0.0", "2000-1-1 0:0:0.0", "9999-1-1 0:0:0.0", "2020-1-1 0:0:0.0-1-1",
]


def _bounds(rules: list[R.Rule]) -> list[float | int]:
    """Every number that some rule compares with, in order."""
    found = {C.RANGE_VALUE_STANDIN, C.RANGE_BOUND_STANDIN, C.COMPARE_TARGET_STANDIN, C.COMPARE_VALUE_STANDIN, 0}
    for r in rules:
        for text in (r.value_one, r.value_two):
            whole, decimal = V.parse_int(text), V.parse_double(text)
            if whole is not None:
                found.add(whole)
            elif decimal is not None and math.isfinite(decimal):
                found.add(decimal)
    return sorted(found)


def _numbers(bounds: list[float | int]) -> list[str]:
    """Texts of numbers on, just beside and between the bounds, whole and decimal."""
    out = []
    for b in bounds:
        near = math.floor(b), math.ceil(b)
        out += [str(n) for n in (near[0] - 1, *near, near[1] + 1)] + [f"{n}.0" for n in near]
        if abs(b) < 2**53:
            out += [repr(x) for x in (float(b), math.nextafter(b, -math.inf), math.nextafter(b, math.inf))]
            out.append(f"{float(b):e}")
    for a, b in pairwise(bounds):
        out += [str((math.floor(a) + math.ceil(b)) // 2)]
        if max(abs(a), abs(b)) < 2**53:
            out.append(repr((a + b) / 2))
    return out


def _filled(text: str) -> list[str]:
    """A number also with as many digits as identifiers have; a final D may stand for "decimal" or in a name."""
    sign = text[:1] if text[:1] in ("-", "+") else ""
    digits = text[len(sign) :]
    if not digits[:1].isdigit():
        return [text]
    zeros = [n - len(text) for n in IDENTIFIER_LENGTHS if n > len(text)]
    return [text, *(sign + "0" * n + digits for n in zeros), *(sign + "0" * (n - 1) + digits + "D" for n in zeros)]


def _stretched(text: str, lengths: list[int]) -> list[str]:
    """``text`` in each greater length, filled up where some rule does not mind."""
    more = [n - len(text) for n in lengths if n > len(text)]
    zeros = [text[:1] + "0" * n + text[1:] for n in more if text[:1] in ("-", "+", "0")]
    zeros += ["0" * n + text for n in more if text[:1].isdigit()]
    return [text, *zeros, *(s for n in more for s in (text + " " * n, " " * n + text, text + "x" * n))]


def telling_texts(rules: list[R.Rule]) -> list[str]:
    """Texts that between them show every way in which ``rules`` differ; none holds a comma or line break."""
    limits = [V.parse_int32(r.value_one) for r in rules if r.kind == "VALIDLENGTH"]
    lengths = sorted({*IDENTIFIER_LENGTHS, *(n + d for n in limits if n is not None and n >= 0 for d in (0, 1))})
    named = [x for r in rules if r.kind == "COMPARATOR_STRING" for x in (r.value_one, r.value_one.upper(), r.value_one.lower())]
    texts = {s for t in [*FORMS, *_numbers(_bounds(rules)), *named] for u in _filled(t) for s in _stretched(u, lengths)}
    return sorted(t for t in texts if not set(t) & set(",\r\n"))


def rule_conflicts(spark: SparkSession, rules: list[R.Rule], as_of: Column) -> DataFrame:
    """Ordered pairs of rules on one known field with a finding and, where there is one, a witness.

    ``contradictory``: no text passes both.  ``redundant``: every text that
    passes the other rule passes this one too, and dropping this one never
    changes where a line is routed.  ``witness`` passes exactly one of the two.
    """
    fields: dict[str, list[R.Rule]] = {}
    for r in rules:
        if r.field_one in J.RULE_NAMES:
            fields.setdefault(r.field_one, []).append(r)
    judged = None
    for own in fields.values():
        texts = spark.createDataFrame([(t,) for t in telling_texts(own)], "text string")
        verdicts = [F.struct(
            F.lit(r.doc_id).alias("doc_id"), F.lit(r.field_one).alias("field_one"), F.lit(r.severe).alias("severe"),
            R.rule_pass(r, F.col("text"), as_of).alias("passes"),
        ) for r in own]
        rows = texts.select("text", F.inline(F.array(*verdicts)))
        judged = rows if judged is None else judged.union(rows)
    if judged is None:
        return spark.createDataFrame([], "doc_id string, other_doc_id string, field_one string, finding string, witness string")
    passing = judged.groupBy("doc_id", "field_one", "severe").agg(F.collect_set(F.when(F.col("passes"), F.col("text"))).alias("texts"))
    a, b = passing.alias("a"), passing.alias("b")
    pairs = a.join(b, (F.col("a.field_one") == F.col("b.field_one")) & (F.col("a.doc_id") != F.col("b.doc_id"))).select(
        F.col("a.doc_id").alias("doc_id"), F.col("b.doc_id").alias("other_doc_id"), F.col("a.field_one").alias("field_one"),
        F.arrays_overlap("a.texts", "b.texts").alias("meet"),
        F.array_except("a.texts", "b.texts").alias("only_this"),
        F.array_except("b.texts", "a.texts").alias("only_other"),
        (F.col("b.severe") | ~F.col("a.severe")).alias("harmless"),
    )
    finding = F.when(~F.col("meet"), CONTRADICTORY).when((F.size("only_other") == 0) & F.col("harmless"), REDUNDANT)
    # The shortest text shows the difference best.
    telling = F.transform(F.concat("only_this", "only_other"), lambda t: F.struct(F.length(t).alias("n"), t.alias("text")))
    witness = F.array_min(telling)["text"]
    return pairs.select("doc_id", "other_doc_id", "field_one", finding.alias("finding"), witness.alias("witness")).where("finding IS NOT NULL")
