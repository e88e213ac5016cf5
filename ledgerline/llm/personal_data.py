"""Personal data in text: e-mail and network addresses, card and phone numbers.

Strict patterns find well-formed spans.  Wider patterns propose more in the text
outside them, and boosted trees judge each proposal by its form and the text
around it.  As truth for the trees, the strict spans of all documents are
rewritten the looser ways in which people write them, such as ``(555) 010-0000``
or ``name (at) host (dot) com``, with their context kept.  The cut is the lowest
score at which nearly all accepted proposals were true.

Everything runs as column expressions: the fitted trees become one as well.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# The look-behinds start each search at the beginning of a run of fitting characters,
# or where the last match ended, so long runs are read once.
_STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_VALID = {
    "email": "true",
    "ip": "forall(split(value, '[.]'), x -> coalesce(try_cast(x as decimal(38, 0)) <= 255, false))",
    "card": "length(regexp_replace(value, '[ -]', '')) between 16 and 19 "
            "and luhn_check(regexp_replace(value, '[ -]', ''))",
    "phone": "length(regexp_replace(value, '[^0-9]', '')) between 8 and 15",
}
_WIDE = {
    "email": r"(?:\G|(?<![\w.%+-]))[\w.%+-]++ ?(?:@|[(\[]at[)\]]) ?[\w-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]++)++",
    "number": r"\+?[0-9(](?:[ ().-]{0,2}[0-9]){6,}+",
}
_FEATURES = {
    "digits": "length(regexp_replace(value, '[^0-9]', ''))",
    "marks": "length(regexp_replace(value, '[0-9A-Za-z]', ''))",
    "dots": "length(value) - length(replace(value, '.', ''))",
    "at": "instr(value, '@')",
    "plus": "if(startswith(value, '+'), 1, 0)",
    "first": "length(regexp_extract(value, '[0-9]+', 0))",
    "last": "length(regexp_extract(value, '[0-9]*$', 0))",
    "checked": "if(luhn_check(regexp_replace(value, '[^0-9]', '')), 1, 0)",
    "joined": "if(before rlike '[0-9A-Za-z]$' or after rlike '^[0-9A-Za-z]', 1, 0)",
    "named": "if(lower(before) rlike '(mail|phone|tel|call|fax|card|visa|address|contact)[a-z]*[: .]*$', 1, 0)",
}
_DIGITS = "regexp_replace(value, '[^0-9]', '')"
# Looser ways to write a strict span of each kind.
_LOOSE = {
    "email": ["replace(replace(value, '@', ' (at) '), '.', ' (dot) ')", "replace(replace(value, '@', '[at]'), '.', '[dot]')",
              "replace(value, '@', ' (at) ')", "replace(value, '@', ' @ ')"],
    "ip": [],
    "card": [f"regexp_replace({_DIGITS}, '([0-9]{{4}})(?=[0-9])', '$1{mark}')" for mark in (".", " - ")],
    "phone": ["if(value rlike '[ ().-]', substring(value, 2), null)",
              *[f"if(length({_DIGITS}) > 9, regexp_replace({_DIGITS}, '^.*(...)(...)(....)$', '{form}'), null)"
                for form in ("($1) $2-$3", "$1-$2-$3", "$1.$2.$3", "$1 $2 $3")]],
}
# What may stand in the same places without being personal data: dates, plain numbers, wrong check digits.
_OTHER = ["'2021-03-14'", "'14.03.2021'", "'20210314'", "'1048576000'",
          f"if(length({_DIGITS}) > 15, concat(left({_DIGITS}, length({_DIGITS}) - 1), "
          f"pmod(int(right({_DIGITS}, 1)) + 1, 10)), null)"]
# Proposals of these forms may be personal data, so they are no examples of other text.
_UNSURE = (r"[(\[]at[)\]]|^[+]?[0-9]{0,3}[ .-]*[(]?[0-9]{2,5}[)]?[ .-]{1,2}[0-9]{3,4}[ .-]?[0-9]{3,4}$"
           .replace("\\", "\\\\"))
CONTEXT = 24
TREES, DEPTH = 8, 3
# Share of accepted proposals that must be true.
PRECISION = 0.98
_SPAN = "struct<kind:int,start:int,end:int>"


def _found(text: str, pattern: str, condition: str = "true") -> str:
    """An expression for the matches of ``pattern``: start, end (exclusive) and value, in code points.

    The text between matches gives their places.
    """
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return f"""filter(aggregate(
        zip_with(slice(split({text}, '{quoted}', -1), 1, size(regexp_extract_all({text}, '{quoted}', 0))),
                 regexp_extract_all({text}, '{quoted}', 0), (gap, value) -> struct(length(gap) as gap, value)),
        cast(array() as array<struct<start:int,end:int,value:string>>),
        (found, x) -> array_append(found, struct(
            coalesce(try_element_at(found, -1).end, 0) + x.gap as start,
            coalesce(try_element_at(found, -1).end, 0) + x.gap + length(x.value) as end, x.value as value))),
        x -> {re.sub(r"\bvalue\b", "x.value", condition.replace("x ->", "y ->").replace("(x ", "(y "))})"""


def _with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base`` (strict spans, by kind and start) and ``proposed`` (wide ones outside them)."""
    base = [f"transform({_found('_text', _STRICT[kind], _VALID[kind])}, "
            f"x -> struct({i} as kind, x.start as start, x.end as end))" for i, kind in enumerate(KINDS)]
    # Most texts lack the character that a kind can't do without.
    needed = ("instr(_text, '@') > 0", "_text rlike '[0-9][.][0-9]'", "_text rlike '[0-9][ -]?[0-9]'",
              "instr(_text, '+') > 0")
    base = [f"if({test}, {found}, cast(array() as array<{_SPAN}>))" for test, found in zip(needed, base, strict=True)]
    kind = ("case when instr(x.value, '@') > 0 or x.value rlike '[A-Za-z]' then 0 "
            "when x.value rlike '^[0-9]+([.][0-9]+){3}$' then 1 "
            "when length(regexp_replace(x.value, '[^0-9]', '')) > 12 then 2 else 3 end")
    wide = ", ".join(f"if({test}, {_found('_rest', _WIDE[name])}, "
                     "cast(array() as array<struct<start:int,end:int,value:string>>))"
                     for name, test in (("email", "_rest rlike '@|[(\\\\[]at[)\\\\]]'"), ("number", "_rest rlike '[0-9]'")))
    return (docs.withColumn("_text", F.coalesce("text", F.lit("")))
            .withColumn("base", F.expr(f"concat({', '.join(base)})"))
            .withColumn("_rest", F.expr("aggregate(base, _text, (rest, x) -> overlay("
                                        "rest placing repeat('\\t', x.end - x.start) from x.start + 1))"))
            .withColumn("proposed", F.expr(f"""transform(concat({wide}), x -> struct(
                {kind} as kind, x.start as start, x.end as end, x.value as value,
                substring(_text, greatest(x.start - {CONTEXT}, 0) + 1, least(x.start, {CONTEXT})) as before,
                substring(_text, x.end + 1, {CONTEXT}) as after))""")))


def _features(prefix: str) -> dict[str, str]:
    fields = r"\b(value|before|after)\b"
    return {name: re.sub(fields, prefix + r"\1", text) for name, text in _FEATURES.items()}


class Judge(NamedTuple):
    """The fitted trees as an expression over a proposal ``x``, and the least score to accept."""

    score: str
    cut: float


def _tree(lines: list[str], names: list[str]) -> str:
    """One printed decision tree as nested CASE expressions."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return line.split(":")[1].strip() + "D"
    feature, limit = re.search(r"feature (\d+) <= ([^)]+)\)", line).groups()
    low = _tree(lines, names)
    lines.pop(0)
    return f"case when {names[int(feature)]} <= {limit}D then {low} else {_tree(lines, names)} end"


def _examples(docs: DataFrame) -> DataFrame:
    """Proposals made from strict spans: rewritten ones (label 1) and other text in their place (label 0).

    The ways to write one span weigh as much as one proposal together.
    """
    forms = []
    for i, kind in enumerate(KINDS):
        made = [f"struct({label}D as label, {1 / len(texts)}D as weight, {text} as form)"
                for label, texts in ((1, _LOOSE[kind]), (0, _OTHER)) for text in texts]
        forms.append(f"when {i} then array({', '.join(made)})")
    spans = (docs.select("doc_id", "_text", F.explode_outer("base").alias("b")).where("b is not null")
             .selectExpr("doc_id", "b.kind as kind", "substring(_text, b.start + 1, b.end - b.start) as value",
                         f"substring(_text, greatest(b.start - {CONTEXT}, 0) + 1, least(b.start, {CONTEXT})) as before",
                         f"substring(_text, b.end + 1, {CONTEXT}) as after"))
    made = (spans.withColumn("made", F.explode(F.expr(f"case kind {' '.join(forms)} end"))).where("made.form is not null")
            .selectExpr("doc_id", "made.label", "made.weight", "length(before) as start",
                        "length(before) + length(made.form) as end", "concat(before, made.form, after) as text"))
    return (_with_spans(made).select("doc_id", "label", "weight", "start", "end", F.explode_outer("proposed").alias("x"))
            .where("x.start < end and start < x.end").select("doc_id", "label", "weight", "x"))


def _score(model: GBTClassificationModel, names: list[str]) -> str:
    """The fitted trees as one expression; ``names`` are those of the features in it."""
    trees = [_tree(tree.toDebugString.strip().split("\n")[1:], names) for tree in model.trees]
    return " + ".join(f"{weight}D * ({text})" for weight, text in zip(model.treeWeights, trees, strict=True))


def fit_judge(docs: DataFrame) -> Judge | None:
    """Fit the trees on the proposals in all of ``docs``; None if they have nothing to tell apart.

    The proposals in all documents set the cut too: those of each half are graded by trees
    that only the other half has taught.  Proposals with equal features become one row that
    weighs as much as all of them.
    """
    features = _features("x.")
    found = _with_spans(docs.select("doc_id", "text"))
    # An outer explode, as Spark would search each text once more to skip those without proposals.
    other = (found.select("doc_id", F.explode_outer("proposed").alias("x")).where(f"not x.value rlike '{_UNSURE}'")
             .select("doc_id", F.lit(0.0).alias("label"), F.lit(1.0).alias("weight"), "x"))
    rows = (other.unionByName(_examples(found))
            .select(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).alias("part"), "label", "weight",
                    *[F.expr(text).cast("double").alias(name) for name, text in features.items()])
            .groupBy("part", "label", "weight", *features).agg(F.count("*").alias("n"))
            .withColumn("weight", F.col("weight") * F.col("n")))
    rows = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows).select(
        "part", "label", "weight", "features", *features).cache()
    try:
        counts = {(part, label): n for part, label, n in rows.groupBy("part", "label").count().collect()}
        if len({label for _, label in counts}) < 2:
            return None
        # Spark looks for split points in a sample of the rows unless the square of the bins covers them all.
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, weightCol="weight",
                              maxBins=max(32, math.isqrt(sum(counts.values())) + 1))
        score = _score(trees.fit(rows), [f"({text})" for text in features.values()])
        # A half with one label only can't teach how to grade the other.
        grades = [f"when part = {1 - part} then {_score(trees.fit(rows.where(F.col('part') == part)), list(features))}"
                  for part in (0, 1) if {(part, 0.0), (part, 1.0)} <= counts.keys()]
        if not grades:
            return None
        graded = (rows.select("label", "weight", F.floor(F.expr(f"case {' '.join(grades)} end") * 50).alias("grade"))
                  .where("grade is not null").groupBy("grade").agg(F.sum(F.expr("label * weight")), F.sum("weight"))
                  .orderBy(F.desc("grade")).collect())
    finally:
        rows.unpersist()
    cut, true, all_accepted = float("inf"), 0.0, 0.0
    for grade, right, count in graded:
        true, all_accepted = true + right, all_accepted + count
        if true >= PRECISION * all_accepted:
            cut = grade / 50
    return Judge(score, cut)


def find_personal_data(docs: DataFrame, judge: Judge | None) -> DataFrame:
    """``docs`` with ``base`` and ``spans``: arrays of kind (place in ``KINDS``), start and end.

    ``base`` holds the well-formed spans: per kind the leftmost matches that do not
    overlap.  ``spans`` adds the proposals that ``judge`` accepts and that overlap no
    base span or earlier accepted proposal.  Both are sorted by kind and start;
    places are code points, ends exclusive.  Null and empty texts have no spans.
    """
    found = _with_spans(docs)
    accepted = f"cast(array() as array<{_SPAN}>)"
    if judge and judge.cut < float("inf"):
        accepted = f"""aggregate(
            array_sort(filter(proposed, x -> {judge.score} >= {judge.cut}D),
                       (a, b) -> case when a.start <> b.start then a.start - b.start else b.end - a.end end),
            {accepted}, (kept, x) -> if(coalesce(try_element_at(kept, -1).end, 0) <= x.start,
                array_append(kept, struct(x.kind as kind, x.start as start, x.end as end)), kept))"""
    return (found.withColumn("spans", F.expr(f"array_sort(concat(base, {accepted}))"))
            .drop("_text", "_rest", "proposed"))


def redact(spans: Column | str = "spans", text: str = "text") -> Column:
    """The text with each span replaced by its kind in brackets; spans that overlap become one."""
    names = ", ".join(f"'{kind.upper()}'" for kind in KINDS)
    return F.expr(f"""if(size({spans}) = 0, {text}, aggregate(
        array_sort({spans}, (a, b) -> case when a.start <> b.start then a.start - b.start else b.end - a.end end),
        struct(0 as place, cast(array() as array<string>) as parts),
        (done, x) -> struct(greatest(done.place, x.end) as place, if(x.start < done.place, done.parts, concat(done.parts,
            array(substring({text}, done.place + 1, x.start - done.place),
                  concat('[', element_at(array({names}), x.kind + 1), ']')))) as parts),
        done -> concat(array_join(done.parts, ''), substring({text}, done.place + 1))))""")


def span_list(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = ", ".join(f"'{kind}'" for kind in KINDS)
    return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', element_at(array({names}), x.kind + 1), "
                  "x.start, x.end)), ',')")
