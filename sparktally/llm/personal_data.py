"""Find personal data by labelers that vote, weighed without any labelled example.

Strict patterns find e-mail and IP addresses, card and phone numbers; those always
count.  Looser patterns propose further spans: credentials and phone numbers in local
form.  For each proposal, labelers look at its form, at lists of telling words and at
its surroundings, and vote.  Expectation maximisation estimates how far each labeler
can be trusted, and a classifier of the span's own features, trained on the resulting
probabilities, decides.

Everything that touches texts is a column expression; the models are fitted on counts
of vote patterns, of which there are a few dozen whatever the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.operators.common import checkpointed

KINDS = ("email", "ip", "card", "phone")
# A match may begin where its first run of characters does, or where the match before it ended;
# possessive quantifiers keep the search linear in the length of the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDED = {"email": "[^@]@[^@]", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
PROPOSALS = {
    "credential": r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{16,}+",
    "local_phone": r"(?<![0-9+)-])(?<![0-9)] )\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4}(?![0-9-])",
}
CONTEXT = 24
# Words before a value that say it is private.
GAZETTEER = ("password", "passwd", "passwort", "contraseña", "secret", "token", "key", "login", "phone", "tel", "call", "fax", "mobile")
SPAN = "array<struct<kind:string,start:bigint,end:bigint,value:string,before:string>>"


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern with their code-point ranges and what stands before them."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(so_far: Column, pair: Column) -> Column:
        begin = so_far["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["value"].alias("value"),
                        F.right(pair["gap"], F.lit(CONTEXT)).alias("before"))
        return F.struct(F.coalesce(end, begin).alias("at"),
                        F.when(pair["value"].isNotNull(), F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"]).alias("spans"))

    return F.aggregate(pairs, start, add)["spans"]


def _luhn(digits: Column) -> Column:
    """True if the digits, every second one from the right doubled, sum to a multiple of ten."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: (d.cast("int") * (1 + i % 2)))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def _valid(span: Column, kind: str) -> Column:
    value = span["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        small = lambda p: F.when(F.length(F.ltrim(p, F.lit("0"))) <= 3,
                                 F.right(F.concat(F.lit("000"), p), F.lit(3)).cast("int") <= 255).otherwise(False)
        return F.forall(F.split(value, r"\."), small)
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def find_candidates(documents: DataFrame) -> DataFrame:
    """``(doc_id, base, proposed)``: valid strict matches, and looser ones that overlap none of them."""
    rows = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    none = F.array().cast(SPAN)
    for kind in KINDS:
        rows = rows.withColumn(kind, F.when(F.col("text").rlike(NEEDED[kind]), _spans(F.col("text"), kind, PATTERNS[kind])).otherwise(none))
    for kind, pattern in PROPOSALS.items():
        rows = rows.withColumn(kind, F.when(F.col("text").rlike(pattern), _spans(F.col("text"), kind, pattern)).otherwise(none))
    valid = lambda kind: F.filter(kind, lambda s: _valid(s, kind))
    base = F.concat(*map(valid, KINDS))
    rows = rows.select("doc_id", base.alias("base"), F.concat(*PROPOSALS).alias("loose"))
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    return rows.select("doc_id", "base", F.filter("loose", apart).alias("proposed"))


def votes(span: Column) -> list[Column]:
    """What each labeler says of a span: 1 private, 0 not."""
    value, before = span["value"], F.lower(span["before"])
    form = value.rlike(r"^(?:AKIA[A-Z0-9]{16}|[0-9a-f]{16,}|\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4})$")
    listed = before.rlike("(?:" + "|".join(GAZETTEER) + r")\W*$")
    assigned = before.rlike(r"""[=:]\s*["']?$""") | value.startswith("AKIA")
    mixed = F.length(F.regexp_replace(value, "[^0-9]", "")) * 8 >= F.length(value)
    return [v.cast("int") for v in (form, listed, assigned, mixed)]


def features(span: Column) -> list[Column]:
    """What the classifier sees: the form of the span itself, in steps."""
    value = span["value"]
    changes = F.length(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[A-Za-z]+", "a"))
    return [x.cast("int") for x in (F.length(value) <= 40, changes >= 4, value.rlike("[a-z]") & value.rlike("[A-Z]"), value.rlike(r"[() -]"),
                                    F.exists(F.array(*votes(span)[1:3]), lambda v: v == 1))]


def estimate_reliabilities(patterns: Sequence[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that spans of each vote pattern are private, by expectation maximisation.

    Labelers are taken to err independently, and at first to be right four times in five.
    """
    if not patterns:
        return {}
    labelers = len(patterns[0][0])
    share, yes, no = 0.5, [0.8] * labelers, [0.2] * labelers  # yes, no: how often each votes 1 on private and other spans
    likely: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes_, _ in patterns:
            private = share * math.prod(y if v else 1 - y for v, y in zip(votes_, yes))
            other = (1 - share) * math.prod(n if v else 1 - n for v, n in zip(votes_, no))
            likely[votes_] = private / (private + other)
        total = sum(n for _, n in patterns)
        private = sum(likely[v] * n for v, n in patterns)
        share = min(0.99, max(0.01, private / total))
        # Two imagined votes each keep the rates off 0 and 1.
        yes = [(sum(likely[v] * n * v[i] for v, n in patterns) + 1.6) / (private + 2) for i in range(labelers)]
        no = [(sum((1 - likely[v]) * n * v[i] for v, n in patterns) + 0.4) / (total - private + 2) for i in range(labelers)]
    return likely


def train_classifier(rows: Sequence[tuple[tuple[int, ...], float, float]], steps: int = 400) -> list[float]:
    """Logistic regression on rows (features, weight, probability); the first coefficient is the constant."""
    if not rows:
        return []
    width, total = len(rows[0][0]) + 1, sum(w for _, w, _ in rows)
    coefficients = [0.0] * width
    for _ in range(steps):
        slope = [0.001 * c for c in coefficients]
        for x, weight, target in rows:
            x = (1, *x)
            error = 1 / (1 + math.exp(-sum(c * v for c, v in zip(coefficients, x)))) - target
            slope = [s + error * v * weight / total for s, v in zip(slope, x)]
        coefficients = [c - 2.0 * s for c, s in zip(coefficients, slope)]
    return coefficients


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``(doc_id, base, spans)``: the strict matches, and all spans found, ordered by place.

    ``documents`` has a ``doc_id`` and a ``text``; null texts have no spans.
    """
    candidates = checkpointed(find_candidates(documents))
    span = F.col("span")
    counted = (candidates.select(F.explode("proposed").alias("span"))
               .groupBy(F.array(*votes(span)).alias("votes"), F.array(*features(span)).alias("features"))
               .agg(F.count(F.lit(1)).alias("n")).collect())
    patterns: dict[tuple[int, ...], int] = {}
    for r in counted:
        patterns[tuple(r.votes)] = patterns.get(tuple(r.votes), 0) + r.n
    likely = estimate_reliabilities(sorted(patterns.items()))
    model = train_classifier(sorted((tuple(r.features), float(r.n), likely[tuple(r.votes)]) for r in counted))
    added = F.array().cast(SPAN)
    if model:
        private = lambda s: sum((F.lit(c) * x for c, x in zip(model[1:], features(s))), F.lit(model[0])) > 0
        added = F.filter("proposed", private)
    rank = lambda s: F.array_position(F.array(*[F.lit(k) for k in (*KINDS, *PROPOSALS)]), s["kind"])
    ordered = lambda spans: F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return candidates.select("doc_id", ordered(F.col("base")).alias("base"), ordered(F.concat("base", added)).alias("spans"))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document the strict matches of each kind, their digest, and all spans as ``kind:start:end`` joined by commas."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return find_personal_data(documents).select(
        "doc_id", *map(count, KINDS), F.sha2(written("base").cast("binary"), 256).alias("base_sha256"), written("spans").alias("spans"))
