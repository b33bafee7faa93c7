"""Personal data in texts: fixed patterns, and a classifier that weak labels train.

Every match of a pattern is a candidate span. Labelers vote on it: its form, lists of
known values and the words before it. No labeler is always right, so expectation-
maximisation estimates from the candidates of all texts how reliable each is, and with
that how likely each candidate is personal data. These likelihoods train a classifier.
Spans that pass the strict test of their kind always count; the classifier adds others.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.session import checkpoint_root

#: Least likelihood at which the classifier adds a span.
SURE = 0.9
#: Characters before a span in which cue words count.
CONTEXT = 40
ROUNDS = 30
BLOCK = 256

SPAN = ("start", "kind", "end", "strict", "form", "listed", "context", "size")
LABELERS = ("form", "listed", "context")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once for each row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_digits(least: int, most: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_digits(value)).between(least, most)


def _passes_luhn(value: Column) -> Column:
    def added(digit: Column, place: Column) -> Column:
        digit = digit.cast("int")
        return F.when(place % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    digits = _digits(value)
    right_to_left = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    total = F.aggregate(F.transform(right_to_left, added), F.lit(0), lambda s, x: s + x)
    return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(False)


class Kind(NamedTuple):
    """How spans of one kind are found and what the labelers look for.

    ``strict``: whether a match counts in any case. ``candidate``: whether it is considered
    at all. ``listed`` and ``cues``: patterns of known values and of words before the span.
    """

    name: str
    pattern: str
    strict: Callable[[Column], Column]
    candidate: Callable[[Column], Column]
    listed: str
    cues: str


def _always(value: Column) -> Column:
    return F.lit(True)


def _never(value: Column) -> Column:
    return F.lit(False)


#: Matches are the leftmost ones that don't overlap. Possessive repeats and the looks behind only save
#: retries that can't succeed, so that long runs of letters or digits take linear time.
KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         _always, _always, r"\.(com|org|net|edu|gov|info|io|de|fr|es|it|uk|br|eu)$",
         r"mail|contact|write|reach|correo|kontakt"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
         lambda v: v.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.|$)){4}$"), _always,
         r"^(?!0|10\.|127\.|22[4-9]|2[3-9][0-9])", r"\bip\b|address|host|server|client|login"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", _passes_luhn, _has_digits(12, 19),
         r"^(4|5[1-5]|34|37|6011|65)", r"card|visa|credit|payment|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _has_digits(9, 15), _has_digits(7, 17),
         r"^\+(1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])", r"phone|tel|call|fax|mobile|cell|ring"),
    Kind("local_phone", r"(?<![0-9+.)(-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
         _never, _always, r"^\(?[2-9][0-9]{2}\)?[ .-][2-9]", r"phone|tel|call|fax|mobile|cell|ring"),
    Kind("secret", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
         _never, _always, r"^([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|(AKIA|ghp_|sk-|xox).+)$",
         r"(token|key|secret|passw|auth|credential)\w*\W*$"),
]


def _ends(lengths: Column) -> Column:
    """Running sums, in blocks: appending to one array would take the square of its size."""
    def sums(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0)),
                           lambda a, x: F.array_append(a, F.element_at(a, -1) + x))

    numbers = F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / BLOCK).cast("int"))
    blocks = F.transform(numbers, lambda b: sums(F.slice(lengths, b * BLOCK + 1, BLOCK)))

    def joined(blocks: Column) -> Column:
        return _let(sums(F.transform(blocks, lambda s: F.element_at(s, -1))), lambda before: F.flatten(
            F.transform(blocks, lambda s, b: F.transform(
                F.slice(s, 2, F.size(s) - 1), lambda x: x + F.get(before, b)))))

    return _let(blocks, joined)


def _votes(condition: Column, otherwise: int) -> Column:
    return F.when(condition, 1).otherwise(otherwise)


def _candidates(text: Column, number: int, kind: Kind) -> Column:
    def spans(found: Column) -> Column:
        # the text between the matches gives their places and the words before them
        def placed(gaps: Column) -> Column:
            ends = _ends(F.transform(found, lambda m, i: F.length(F.get(gaps, i)) + F.length(m)))
            return _let(ends, lambda ends: F.filter(F.transform(
                found, lambda m, i: span(m, F.get(ends, i), F.get(gaps, i))), lambda s: s.isNotNull()))

        return F.when(F.exists(found, kind.candidate),
                      _let(F.split(text, kind.pattern, -1), placed)).otherwise(none)

    def span(match: Column, end: Column, gap: Column) -> Column:
        strict = kind.strict(match)
        values = ((end - F.length(match)), F.lit(number), end, strict,
                  _votes(strict, 0 if kind.strict is _never else -1), _votes(match.rlike(kind.listed), -1),
                  _votes(F.lower(F.right(gap, F.lit(CONTEXT))).rlike(kind.cues), 0),
                  F.least(F.floor(F.length(match) / 8), F.lit(8)).cast("int"))
        return F.when(kind.candidate(match), F.struct(*[v.alias(n) for v, n in zip(values, SPAN, strict=True)]))

    none = F.array().cast("array<struct<start:int,kind:int,end:int,strict:boolean,"
                          "form:int,listed:int,context:int,size:int>>")
    return _let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), spans)


def candidate_spans(text: Column) -> Column:
    """All candidates of a whole text with their votes, by place; none for null.

    Places count code points from 0; the end is exclusive. Candidates that
    overlap a strict span are left out.
    """
    text = F.coalesce(text, F.lit(""))
    found = F.flatten(F.array(*[_candidates(text, i, kind) for i, kind in enumerate(KINDS)]))

    def apart(spans: Column) -> Column:
        return _let(F.filter(spans, lambda s: s["strict"]), lambda strict: F.filter(
            spans, lambda s: s["strict"] | ~F.exists(
                strict, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))))

    return F.sort_array(_let(found, apart))


def estimate_likelihoods(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[list[float], list[dict]]:
    """Likelihood that candidates with the same votes are personal data, by expectation-maximisation.

    ``patterns``: the votes (1 for, -1 against, 0 for no opinion) and their number. Also returns
    each labeler's reliability: how often it votes each way on personal data and on other spans.
    """
    likely = [min(0.95, max(0.05, 0.5 + 0.25 * sum(votes))) for votes, _ in patterns]
    rates: list[dict] = []
    for _ in range(ROUNDS):
        total = sum(n for _, n in patterns)
        rates = []
        for k in range(len(patterns[0][0])):
            # a prior keeps labelers from being taken as worse than chance, or as perfect
            sums = {(v, c): 0.02 * total + (0.1 * total if v == (1 if c else -1) else 0) + 1e-9
                    for v in (-1, 0, 1) for c in (0, 1)}
            for p, (votes, n) in zip(likely, patterns, strict=True):
                sums[votes[k], 1] += p * n
                sums[votes[k], 0] += (1 - p) * n
            rates.append({(v, c): sums[v, c] / sum(sums[u, c] for u in (-1, 0, 1)) for v, c in sums})
        for i, (votes, _) in enumerate(patterns):
            yes, no = 0.5, 0.5  # a frequent kind must not speak for a rare one
            for rate, vote in zip(rates, votes, strict=True):
                yes, no = yes * rate[vote, 1], no * rate[vote, 0]
            likely[i] = yes / (yes + no)
    return likely, rates


def _features(span: Callable[[str], Column]) -> list[Column]:
    votes = [F.when(span(name) == v, 1.0).otherwise(0.0) for name in LABELERS for v in (1, -1)]
    return [*votes, *[F.when(span("kind") == i, 1.0).otherwise(0.0) for i in range(len(KINDS))],
            span("size").cast("double")]


def train_classifier(candidates: DataFrame) -> Callable[[Column], Column]:
    """A function that gives the likelihood of a span, trained on rows of ``SPAN`` columns.

    All rows count, but only their number for each combination of votes, kind and size reaches
    the driver: a few thousand combinations exist.
    """
    grouped = candidates.groupBy("kind", "size", *LABELERS).count().orderBy("kind", "size", *LABELERS)
    rows = grouped.collect()
    if not rows:
        return lambda span: F.lit(0.0)
    likely, _ = estimate_likelihoods([(tuple(r[name] for name in LABELERS), r["count"]) for r in rows])
    weighted = [(*r[:-1], label, float(r["count"] * (p if label else 1 - p)))
                for r, p in zip(rows, likely, strict=True) for label in (0.0, 1.0)]
    training = candidates.sparkSession.createDataFrame(
        weighted, "kind int, size int, form int, listed int, context int, label double, weight double")
    features = [c.alias(f"x{i}") for i, c in enumerate(_features(F.col))]
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(
        VectorAssembler(inputCols=[f"x{i}" for i in range(len(features))], outputCol="features")
        .transform(training.select("label", "weight", *features)))
    weights, constant = model.coefficients.toArray().tolist(), float(model.intercept)

    def likelihood(span: Column) -> Column:
        score = sum((w * x for w, x in zip(weights, _features(lambda n: span[n]), strict=True)), F.lit(constant))
        return 1 / (1 + F.exp(-score))

    return likelihood


def with_personal_data(docs: DataFrame, candidates: str = "candidates", to: str = "spans") -> DataFrame:
    """Add the spans of personal data to rows that have :func:`candidate_spans`.

    ``to`` becomes an array of ``start``, ``kind`` (its number in ``KINDS``), ``end`` and
    ``strict``, ordered by place and kind; empty for null or empty texts. Repeated rows count and
    are treated alike. The column ``candidates`` goes, all rows and other columns stay. The input is
    written to the checkpoint folder once, so leave out what isn't needed.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.checkpoint()
    likelihood = train_classifier(docs.select(F.inline(candidates)))
    chosen = F.filter(candidates, lambda s: s["strict"] | (likelihood(s) >= SURE))
    return docs.withColumn(to, F.transform(chosen, lambda s: F.struct(
        *[s[c].alias(c) for c in SPAN[:4]]))).drop(candidates)


def span_list(spans: str | Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: str | Column, spans: str | Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans by the first."""
    text = F.col(text) if isinstance(text, str) else text
    spans = F.col(spans) if isinstance(spans, str) else spans
    names = F.array(*[F.lit(f"<{k.name.upper()}>") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        part = F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.get(names, s["kind"]))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(
            s["start"] >= state["at"], F.array_append(state["parts"], part)).otherwise(state["parts"]).alias("parts"))

    done = F.aggregate(spans, start, step)
    return F.when(F.size(spans) > 0, _let(done, lambda d: F.concat(
        F.array_join(d["parts"], ""), F.substring(text, d["at"] + 1, F.length(text))))).otherwise(text)
