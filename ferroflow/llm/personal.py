"""Personal data in texts, found by rules and by weak supervision, with DataFrame functions only.

Exact rules find e-mail addresses, IP addresses, card and phone numbers; what they find always counts. Looser
patterns add candidates: written-out addresses, phone numbers without a country, and credentials such as access
tokens, which look like any other long code and are told apart by what stands before them. Labelers of three sorts vote on every candidate: pattern rules, gazetteers (lists of
known endings and prefixes) and words standing before it. Expectation-maximisation over the vote counts
estimates how reliable each labeler is and how likely each candidate is to be real. With these likelihoods as labels,
a last classifier over votes and length is trained, and the spans it accepts are added. Both models work on a
table of distinct vote patterns, whose size does not depend on the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "secret"]
LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Whole runs of 14 to 19 digits, single spaces or hyphens between them; other runs cannot be cards.
CARD = r"[0-9](?<![0-9][0-9])(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])"
#: Looser forms: written-out addresses, phone numbers without a country, and whole runs of 20 to 200 letters and digits.
WRITTEN_EMAIL = rf"{LOCAL}{{1,64}}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:\x20?(?:[(\[]dot[)\]]|\.)\x20?[A-Za-z0-9-]++)++"
LOCAL_PHONE = r"(?<![0-9+.)-])(?<![0-9+.)-][\x20(])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])"
CODE = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]{0,40}+[0-9])[A-Za-z0-9_+/-]{20,200}+(?![A-Za-z0-9_+/-])"
#: Gazetteers: endings of addresses, first digits of card issuers, how access keys of well-known services begin.
ENDINGS = r"(?i)(com|org|net|edu|gov|info|io|de|fr|es|uk|eu|it|nl|ch|at|example)$"
ISSUERS = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)"
SERVICES = r"^(AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk-|sk_live_|rk_live_|npm_|hf_|eyJ)"
#: Words that speak for or against personal data when they stand just before it.
FOR = r"(?i)\b(e-?mail|mail|contact|write|call|phone|tel|fax|mobile|card|visa|pay|correo|courriel|telefon|karte|tarjeta|carte)\b"
AGAINST = r"(?i)\b(isbn|issn|order|invoice|version|serial|article|ticket|item|no|nr|id)\b"
SECRET = r"(?i)(token|secret|passw(or)?d|pwd|api.?key|access.?key|private.?key|credentials?|bearer|auth)"
#: What stands right before an assigned value.
ASSIGNED = r"[=:]\x20?[\"'`]?$|(?i)bearer\x20$"
BEFORE = 24
LABELERS = 4
SPAN = "struct<start:int,kind:int,stop:int,value:string,before:string,sure:boolean>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether a number's check digit is right: from the end, every second digit is doubled."""
    places = F.filter(F.split(F.reverse(digits(value)), ""), lambda d: d != "")
    total = F.aggregate(
        F.transform(places, lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise((2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5).cast("int"))),
        F.lit(0), lambda total, d: total + d,
    )
    return total % 10 == 0


def length_between(value: Column, least: int, most: int) -> Column:
    return F.length(digits(value)).between(least, most)


def small_parts(value: Column) -> Column:
    part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return value.rlike(rf"^{part}(\.{part}){{3}}$")


#: For each pattern: the kind, a quick test that the text may hold it, which matches count, and whether they are certain.
RULES: list[tuple[str, int, Callable[[Column], Column], Callable[[Column], Column], Callable[[Column], Column]]] = [
    (EMAIL, 0, lambda t: F.contains(t, F.lit("@")), lambda v: F.lit(True), lambda v: F.lit(True)),
    (IP, 1, lambda t: t.rlike(r"[0-9]\.[0-9]"), small_parts, lambda v: F.lit(True)),
    (CARD, 2, lambda t: t.rlike(r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]"), luhn, lambda v: F.lit(True)),
    (PHONE, 3, lambda t: F.contains(t, F.lit("+")), lambda v: length_between(v, 10, 15), lambda v: F.lit(True)),
    (WRITTEN_EMAIL, 0, lambda t: F.contains(t, F.lit("at)")) | F.contains(t, F.lit("at]")), lambda v: F.lit(True), lambda v: F.lit(False)),
    (LOCAL_PHONE, 3, lambda t: t.rlike("[0-9]{3}[\\x20.-][0-9]{4}"), lambda v: F.lit(True), lambda v: F.lit(False)),
    (CODE, 4, lambda t: t.rlike("[0-9][A-Za-z]|[A-Za-z][0-9]"), lambda v: v.rlike("[A-Za-z]") & v.rlike("[0-9]"), lambda v: F.lit(False)),
]


def matches(text: Column, pattern: str, kind: int, counts: Callable[[Column], Column], sure: Callable[[Column], Column]) -> Column:
    """Spans of a pattern's matches, from left to right, positions in code points.

    The text between matches and the matches themselves are measured in turn, which gives every position.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("last"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        gap, hit = piece["gap"], piece["hit"]
        begin = state["at"] + F.length(gap)
        stop = begin + F.coalesce(F.length(hit), F.lit(0))
        before = F.right(F.concat(state["last"], gap), F.lit(BEFORE))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"), hit.alias("value"), before.alias("before"), sure(hit).alias("sure"))
        spans = F.when(hit.isNotNull() & counts(hit), F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(stop.alias("at"), F.coalesce(hit, F.lit("")).alias("last"), spans.alias("spans"))

    return F.aggregate(pieces, start, step, lambda state: state["spans"])


def candidates(text: Column) -> Column:
    """All spans of a text in order; loose ones only where no certain span overlaps them."""
    none = F.array().cast(f"array<{SPAN}>")
    found = F.flatten(F.array(*[F.when(quick(text) & text.rlike(p), matches(text, p, kind, counts, sure)).otherwise(none) for p, kind, quick, counts, sure in RULES]))
    overlapped = lambda s: F.exists(found, lambda t: t["sure"] & (t["start"] < s["stop"]) & (s["start"] < t["stop"]))
    return F.array_sort(F.when(F.exists(found, lambda s: ~s["sure"]), F.filter(found, lambda s: s["sure"] | ~overlapped(s))).otherwise(found))


def votes(span: Column) -> list[Column]:
    """For each labeler 1 (personal), 0 (not) or -1 (no opinion).

    A code is a secret by rule if it has the many different characters of a random one, by context if a word such as
    "token" stands before it, and by place if it is assigned to something; commit ids and file names are not.
    """
    value, kind, before = span["value"], span["kind"], span["before"]
    secret = kind == 4
    mixed = F.size(F.array_distinct(F.split(F.lower(value), ""))) >= 10
    rule = F.when(secret, mixed.cast("int")).otherwise(span["sure"].cast("int"))
    gazetteer = (
        F.when(kind == 0, value.rlike(ENDINGS).cast("int")).when(kind == 2, digits(value).rlike(ISSUERS).cast("int"))
        .when(secret & value.rlike(SERVICES), 1).otherwise(-1)
    )
    context = F.when(secret, before.rlike(SECRET).cast("int")).when(before.rlike(AGAINST), 0).when(before.rlike(FOR), 1).otherwise(-1)
    place = F.when(secret, before.rlike(ASSIGNED).cast("int")).when(before.rlike(r"[\p{L}\p{N}_=/#]$"), 0).otherwise(1)
    return [rule, gazetteer, context, place]


def size_class(span: Column) -> Column:
    return F.least(F.floor(F.length(span["value"]) / 4), F.lit(12)).cast("int")


def train(patterns: list[tuple[int, tuple[int, ...], int, int]], rounds: int = 50) -> tuple[list[float], dict[tuple[int, int, int], float]]:
    """Fit labeler reliabilities, then the span classifier.

    patterns: (kind, votes, size class, count). Returns a starting score per kind, and what each
    (feature, kind, value) adds to it; a score above 0 is personal data. Features are the labelers, then size.
    """
    # Until reliabilities are known, the majority decides.
    real = [0.5 + 0.4 * ((seen.count(1) > seen.count(0)) - (seen.count(1) < seen.count(0))) for _, seen, _, _ in patterns]

    def fitted(width: int) -> tuple[list[float], dict[tuple[int, int, int], float]]:
        sums: dict[tuple, float] = {}
        for (kind, seen, size, count), likely in zip(patterns, real, strict=True):
            for truth, part in ((1, count * likely), (0, count * (1 - likely))):
                sums[kind, truth] = sums.get((kind, truth), 1.0) + part
                for feature, value in enumerate((*seen, size)[:width]):
                    sums[feature, kind, value, truth] = sums.get((feature, kind, value, truth), 0.5) + part
        added = {}
        for feature, kind, value in {k[:3] for k in sums if len(k) == 4}:
            rate = [sums.get((feature, kind, value, truth), 0.5) / sums[kind, truth] for truth in (0, 1)]
            added[feature, kind, value] = 0.0 if feature < LABELERS and value < 0 else math.log(rate[1] / rate[0])
        return [math.log(sums.get((k, 1), 1.0) / sums.get((k, 0), 1.0)) for k in range(len(KINDS))], added

    for _ in range(rounds):
        base, added = fitted(LABELERS)
        scores = [base[kind] + sum(added[f, kind, v] for f, v in enumerate(seen)) for kind, seen, _, _ in patterns]
        real = [1 / (1 + math.exp(-max(-30.0, min(30.0, s)))) for s in scores]
    return fitted(LABELERS + 1)


def learn_acceptance(spans: DataFrame) -> Callable[[Column], Column]:
    """Which spans count, by a classifier trained on the votes over the lists in column spans."""
    span = F.col("span")
    seen = spans.select(F.explode("spans").alias("span"))
    counted = seen.groupBy(span["kind"].alias("kind"), F.array(*votes(span)).alias("votes"), size_class(span).alias("size")).count()
    patterns = [(r["kind"], tuple(r["votes"]), r["size"], r["count"]) for r in counted.collect()]
    base, added = train(sorted(patterns))
    weights = F.create_map(*[F.lit(x) for (f, k, v), w in added.items() for x in (f"{f} {k} {v}", w)]) if added else F.create_map().cast("map<string,double>")

    def accepted(span: Column) -> Column:
        values = [*votes(span), size_class(span)]
        parts = [F.coalesce(F.try_element_at(weights, F.concat_ws(" ", F.lit(f), span["kind"], v)), F.lit(0.0)) for f, v in enumerate(values)]
        return span["sure"] | (sum(parts, F.element_at(F.array(*map(F.lit, base)), span["kind"] + 1)) > 0)

    return accepted


def find_personal(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and spans (start, kind, stop, value, before, sure) of each document, in order.

    Positions count code points from 0; stop is exclusive; kind is an index into KINDS; sure marks what the
    exact rules found. A null text counts as empty. Rows that repeat a key are documents of their own. Texts are
    searched twice, to train and to mark, so that no personal data is written to scratch folders.
    """
    found = candidates(F.coalesce(text, F.lit("")))
    accepted = learn_acceptance(docs.select(found.alias("spans")))
    return docs.select(F.col(key).alias("doc_id"), F.filter(found, accepted).alias("spans"))


def mask_personal(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """The rows of docs with personal data replaced by its kind, and the length of the new text where it changed.

    Rows stay where they are and are never matched by key. A null text stays null; other columns stay as they are.
    """
    found = candidates(F.coalesce(F.col(text), F.lit("")))
    accepted = learn_acceptance(docs.select(found.alias("spans")))
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(whole.alias("kept"), F.filter(found, accepted).alias("spans"))
    new = F.when(F.size("spans") > 0, masked(F.col("kept")[text], F.col("spans"))).otherwise(F.col("kept")[text])
    rows = rows.select("kept", new.alias("new"), (F.size("spans") > 0).alias("changed"))
    size = F.when(F.col("changed"), F.length("new").cast("long")).otherwise(F.col("kept")[length])
    return rows.select(*[{text: F.col("new"), length: size}.get(c, F.col("kept")[c]).alias(c) for c in docs.columns])


def written(spans: Column) -> Column:
    """kind:start:stop of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        new = F.struct(F.concat(state["done"], between, F.element_at(names, span["kind"] + 1)).alias("done"), span["stop"].alias("at"))
        return F.when(span["start"] >= state["at"], new).otherwise(state)

    return F.aggregate(spans, start, step, lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text))))
