"""Personal data in texts: spans that fixed formats prove, and more that weak labelers agree on.

E-mail and IP addresses, payment cards and international phone numbers in
their strict formats are always reported.  Looser candidates, such as an
address spelt with "(at)" or a phone number without its country code, are judged: a format labeler, a
gazetteer and a context labeler vote on every candidate, strict ones included.
Expectation-maximisation estimates from their agreement how reliable each
labeler is, and its posteriors train a logistic classifier of spans.

All work on texts is DataFrame expressions.  Spark's driver sees only the
number of candidates for each combination of votes, of which there are a few
dozen at most.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.common import read_table, staged

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers and look-behinds keep long runs of letters or digits from being read again and again.
_LOCAL = "A-Za-z0-9._%+-"
STRICT = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_AT, _DOT = r"\x20?[(\[]at[)\]]\x20?", r"(?:\x20?[(\[]dot[)\]]\x20?|\x20dot\x20)"
_NAME = "[A-Za-z0-9-]++"
LOOSE = {
    # either sign may be spelt out; a bare "at" counts only where a dot is spelt out too
    "email": rf"(?<![{_LOCAL}])[{_LOCAL}]++(?:{_AT}{_NAME}(?:(?:{_DOT}|\.){_NAME})++|(?:@|\x20at\x20){_NAME}(?:{_DOT}{_NAME})++)",
    # ten digits in groups of 3, 3 and 4, and the national forms of Germany, France and Spain
    "phone": r"(?<![0-9+.,/-])(?:\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}|0[0-9]{2,4}[\x20/-][0-9]{5,8}"
             r"|0[1-9](?:[\x20.][0-9]{2}){4}|[679][0-9]{2}\x20[0-9]{3}\x20[0-9]{3})(?![0-9.,/-]?[0-9])",
}
#: Common top-level domains, for the gazetteer's vote on addresses.
DOMAINS = "com org net edu gov int io co info biz eu uk de fr es it nl ch at be pt pl se ru cn jp in br au ca us"
#: Words that announce each kind of data in the languages at hand.
CUES = {"email": "mail|contact|write|schreib|écri|correo", "ip": r"\bip\b|address|host|server|adresse",
        "card": "card|visa|credit|karte|carte|tarjeta", "phone": "phone|call|tel|mobile|fax|ruf|appel|llam"}
_SPAN = "array<struct<start:int,end:int,value:string,before:string>>"


#: Matches whose places are summed up at once.  An array that grows by one is copied each time, so it must stay short.
RUN = 128


def _matches(text: Column, pattern: str) -> Column:
    """Matches of a pattern with their place in code points and up to 40 characters before them.

    Places are counted within runs of matches first and then moved by the
    length of all earlier runs.
    """
    step = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                      lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        span = F.struct(start.alias("start"), (start + F.length(x["hit"])).alias("end"), x["hit"].alias("value"),
                        F.right(x["gap"], F.lit(40)).alias("before"))
        return F.when(x["hit"].isNull(), done).otherwise(
            F.struct((start + F.length(x["hit"])).alias("at"), F.concat(done["out"], F.array(span)).alias("out")))

    none = F.array().cast(_SPAN)

    def placed(steps: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / RUN).cast("int")), lambda k: F.aggregate(
            F.slice(steps, k * RUN + 1, F.lit(RUN)), F.struct(F.lit(0).alias("at"), none.alias("out")), add))

    def moved(runs: Column) -> Column:
        before = F.aggregate(runs, F.array(F.lit(0)), lambda done, run: F.concat(done, F.array(F.element_at(done, -1) + run["at"])))
        return F.transform(F.arrays_zip(runs.alias("run"), before.alias("by")), lambda x: F.transform(x["run"]["out"], lambda s: F.struct(
            (s["start"] + x["by"]).alias("start"), (s["end"] + x["by"]).alias("end"), s["value"].alias("value"), s["before"].alias("before"))))

    # transform() over an array of one element computes the element once
    once = lambda made, use: F.element_at(F.transform(F.array(made), use), 1)
    return F.coalesce(F.flatten(F.filter(once(once(step, placed), moved), lambda r: r.isNotNull())), none)


def _of(function: Callable, *first) -> Callable[[Column], Column]:
    """``function`` with its first arguments given, as a function of one array element."""
    return lambda element: function(*first, element)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        d = F.substring(F.reverse(digits), i + 1, F.lit(1)).cast("int") * (1 + i % 2)
        return total + d - F.when(d > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _proper(kind: str, span: Column) -> Column:
    value = span["value"]
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        count = F.length(_digits(value))
        return F.when(count.between(16, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _gazetteer(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.regexp_extract(F.lower(value), "([a-z0-9-]+)$", 1).isin(DOMAINS.split())
    if kind == "ip":
        return ~value.rlike(r"^(0|127|255)\.")
    if kind == "card":
        return value.rlike("^[3-6]")
    return F.right(_digits(value), F.lit(10)).rlike("^(0[1-9]|[2-9])")


def _votes(kind: str, strict: bool, span: Column) -> Column:
    """Votes of the labelers, 1 for and 0 against; without a cue the context labeler abstains (-1)."""
    return F.struct(F.lit(kind).alias("kind"), F.lit(int(strict)).alias("shape"), _gazetteer(kind, span["value"]).cast("int").alias("listed"),
                    F.when(F.lower(span["before"]).rlike(CUES[kind]), 1).otherwise(-1).alias("cue"))


def reliabilities(counts: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> list[float]:
    """Posterior of each vote pattern being real, by expectation-maximisation over (votes, count)."""
    voters = len(counts[0][0]) if counts else 0
    right = [[0.7, 0.8]] * voters  # share of correct votes on false and on real candidates
    real, post = 0.5, []
    for _ in range(rounds):
        post = []
        for votes, _n in counts:
            odds = [1 - real, real]
            for j, v in enumerate(votes):
                if v >= 0:
                    odds = [odds[0] * (right[j][0] if v == 0 else 1 - right[j][0]), odds[1] * (right[j][1] if v == 1 else 1 - right[j][1])]
            post.append(odds[1] / sum(odds))
        total = sum(n for _, n in counts)
        real = (1 + sum(p * n for p, (_, n) in zip(post, counts))) / (2 + total)
        # a few imagined votes keep a labeler that nothing contradicts from counting as infallible
        right = [[(7 + sum((1 - p) * n for p, (v, n) in zip(post, counts) if v[j] == 0)) / (10 + sum((1 - p) * n for p, (v, n) in zip(post, counts) if v[j] >= 0)),
                  (8 + sum(p * n for p, (v, n) in zip(post, counts) if v[j] == 1)) / (10 + sum(p * n for p, (v, n) in zip(post, counts) if v[j] >= 0))]
                 for j in range(voters)]
    return post


def span_classifier(counts: list[tuple[tuple[int, ...], int]], steps: int = 2000) -> list[float]:
    """Weights (bias first) of a logistic regression on votes, trained on the posteriors of ``reliabilities``."""
    post = reliabilities(counts)
    total = sum(n for _, n in counts) or 1
    weights = [0.0] * (1 + (len(counts[0][0]) if counts else 3))
    for _ in range(steps):
        slope = [1e-3 * w for w in weights]
        for (votes, n), p in zip(counts, post):
            x = [1.0, *((v > 0) - (v == 0) for v in votes)]
            error = 1 / (1 + math.exp(-sum(a * b for a, b in zip(weights, x)))) - p
            slope = [s + error * n / total * b for s, b in zip(slope, x)]
        weights = [w - s for w, s in zip(weights, slope)]
    return weights


def _likely(kind: str, weights: list[float], span: Column) -> Column:
    votes = _votes(kind, False, span)
    return sum((w * F.when(votes[name] == 1, 1.0).when(votes[name] == 0, -1.0).otherwise(0.0)
                for w, name in zip(weights[1:], ("shape", "listed", "cue"))), F.lit(weights[0])) > 0


def _named(kind: str, span: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"))


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns
    doc_id, one array of proven spans for each kind (start and end in code
    points, value, text before) and ``added``, the candidates (kind, start,
    end) that the classifier accepts and that meet no proven span.  Null and
    empty texts have no spans.  Each row is judged by its own text, also where
    ids are null or repeated; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    holds = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    loose_holds = {"email": text.rlike(r"[(\[]at[)\]]|dot"), "phone": text.rlike("[0-9][ ./-][0-9]{2}")}
    none = F.array().cast(_SPAN)

    def found(patterns: dict[str, str], kind: str, when: dict[str, Column]) -> Column:
        spans = _matches(text, patterns[kind])
        return F.when(when[kind], spans).otherwise(none) if kind in when else spans

    raw = docs.select("doc_id", *[found(STRICT, k, holds).alias(k) for k in KINDS],
                      *[found(LOOSE, k, loose_holds).alias(f"loose_{k}") for k in LOOSE])
    sure = raw.select("doc_id", *[F.filter(k, _of(_proper, k)).alias(k) for k in KINDS], *[f"loose_{k}" for k in LOOSE])
    apart = lambda s: ~F.exists(F.concat(*KINDS), lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    spans = staged(sure.select("doc_id", *KINDS, *[F.filter(f"loose_{k}", apart).alias(f"loose_{k}") for k in LOOSE]), "spans")

    votes = F.concat(*[F.transform(k, _of(_votes, k, True)) for k in KINDS],
                     *[F.transform(f"loose_{k}", _of(_votes, k, False)) for k in LOOSE])
    table = (spans.select(F.explode(votes).alias("v")).groupBy("v.kind", "v.shape", "v.listed", "v.cue").count()
             .orderBy("kind", "shape", "listed", "cue").collect())
    added = []
    for kind in LOOSE:
        weights = span_classifier([((r["shape"], r["listed"], r["cue"]), r["count"]) for r in table if r["kind"] == kind])

        added.append(F.transform(F.filter(f"loose_{kind}", _of(_likely, kind, weights)), _of(_named, kind)))
    return spans.select("doc_id", *KINDS, F.concat(*added).alias("added"))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Proven spans of every row of ``documents``, counted and as a checksum, and all spans as kind:start:end."""
    found = personal_data(read_table(spark, source_dir, "documents"))

    def written(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    def with_added(kind: str) -> Column:
        own = F.transform(F.filter("added", lambda s: s["kind"] == kind), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
        return F.array_sort(F.concat(F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))), own))

    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(F.array_join(F.concat(*[written(k, F.col(k)) for k in KINDS]), ","), 256).alias("base_sha256"),
                        F.array_join(F.concat(*[written(k, with_added(k)) for k in KINDS]), ",").alias("spans"))
