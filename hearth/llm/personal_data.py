"""Personal data in text: patterns propose spans, checksums confirm them, context scores them.

Only SQL expressions. A pattern's matches and the text between them alternate, so their
lengths give the position of every match, and joining them again gives the redacted text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters before a match in which a context word counts, and the least score of a span.
CONTEXT_CHARS = 40
LEAST_SCORE = 0.5
CONTEXT_BONUS = 0.4
# Matches that are placed together.
GROUPED = 256


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _digits_between(found: Column, least: int, most: int) -> Column:
    return F.length(_digits(found)).between(least, most)


def luhn_valid(found: Column) -> Column:
    """12 to 19 digits whose Luhn checksum is right."""
    return F.when(_digits_between(found, 12, 19), F.call_function("luhn_check", _digits(found))).otherwise(False)


def mod97_valid(found: Column) -> Column:
    """An account number whose ISO 7064 check digits (modulo 97) are right."""
    plain = F.regexp_replace(found, "[^A-Z0-9]", "")
    turned = F.split(F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4)), "")
    code = lambda c: F.when(c.between("A", "Z"), F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    rest = F.aggregate(
        F.filter(turned, lambda c: c != ""), F.lit(0),
        lambda a, c: (a * F.when(c.between("A", "Z"), 100).otherwise(10) + code(c)) % 97,
    )
    return rest == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``hint`` is a cheap test that a text may hold it, ``prior`` the
    score of a valid match without a context word. A match that isn't ``valid`` is dropped."""

    name: str
    pattern: str
    hint: Callable[[Column], Column]
    valid: Callable[[Column], Column]
    prior: float = 1.0
    context: str = ""


# A run is matched from its start only; \G lets a match begin where the last one ended. That
# and possessive quantifiers keep the search linear in very long runs.
BASE_KINDS = (
    Kind(
        "email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda t: t.contains("@"), lambda m: F.lit(True),
    ),
    Kind(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda t: t.rlike(r"[0-9]\.[0-9]"),
        lambda m: m.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|(?<=0))(?:\.|$)){4}"),
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", lambda t: t.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"), luhn_valid),
    Kind(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: t.contains("+"), lambda m: _digits_between(m, 9, 15),
    ),
)
# Data that the broad patterns miss: numbers that run into others, and formats that need a
# checksum or a word nearby to be told from other numbers.
MORE_KINDS = (
    Kind(
        "card_number", r"(?<![0-9])(?:[0-9]{12,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])",
        lambda t: t.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"), luhn_valid, 0.8, "card|visa|credit|debit",
    ),
    Kind(
        "phone_number", r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{3,4}(?![0-9])",
        lambda t: t.contains("+"), lambda m: _digits_between(m, 9, 15), 0.8, "phone|tel|call|mobile|fax",
    ),
    Kind(
        "iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        lambda t: t.rlike(r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}"), mod97_valid, 0.9, "iban|account|bank",
    ),
    Kind(
        "social_security", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda t: t.rlike("[0-9]{3}-[0-9]{2}-[0-9]{4}"), lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"),
        0.2, r"ssn|social\s+security",
    ),
    # Keys and passwords that were left in code or settings: the value, after a name that tells.
    Kind(
        "secret", r"(?<=['\"])(?<=(?i:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key)['\"]?[\x20]{0,3}[:=][\x20]{0,3}['\"])"
        r"[A-Za-z0-9+/_.=-]{16,200}(?=['\"])",
        lambda t: t.rlike(r"(?i)(?:token|secret|passw(?:or)?d|key)['\"]?\x20{0,3}[:=]\x20{0,3}['\"]"), lambda m: F.lit(True),
    ),
)

_SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"


def _pieces(text: Column, kind: Kind) -> tuple[Column, Column]:
    """The matches of a kind's pattern, and the text before each and after the last."""
    return F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern, -1)


def _score(found: Column, before: Column, kind: Kind) -> Column:
    """Null for an invalid match."""
    score = F.lit(kind.prior)
    if kind.context:
        near = F.right(before, F.lit(CONTEXT_CHARS)).rlike(rf"(?i)\b(?:{kind.context})\b")
        score = F.when(near, min(kind.prior + CONTEXT_BONUS, 1.0)).otherwise(kind.prior)
    return F.when(kind.valid(found), score)


def spans_of(text: Column, kind: Kind) -> Column:
    """Spans of one kind: code-point positions, the end exclusive, and a score."""
    found, gaps = _pieces(text, kind)
    none = F.array().cast(_SPAN)
    pairs = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda f, g: F.struct(f.alias("found"), g.alias("gap")))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["found"])
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"),
                        _score(piece["found"], piece["gap"], kind).alias("score"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span).cast(_SPAN)).alias("spans"))

    def shifted(spans: Column, by: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["kind"].alias("kind"), (s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["score"].alias("score")
        ))

    # Adding to a list copies it. Matches are placed in groups and the groups in the text, so that
    # no long list is copied for every match.
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    groups = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(found) - 1) / GROUPED).cast("int")),
        lambda i: F.aggregate(F.slice(pairs, i * GROUPED + 1, F.lit(GROUPED)), start, step),
    )
    spans = F.flatten(F.aggregate(
        groups, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans")),
        lambda state, group: F.struct(
            (state["at"] + group["at"]).alias("at"),
            F.concat(state["spans"], F.array(shifted(group["spans"], state["at"])).cast(f"array<{_SPAN}>")).alias("spans"),
        ),
        lambda state: state["spans"],
    ))
    spans = F.when(F.size(found) > 0, spans).otherwise(none)
    return F.when(kind.hint(text), F.filter(spans, lambda s: s["score"] >= LEAST_SCORE)).otherwise(none)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every whole text.

    Returns one row per row of ``docs``: the id column, ``base`` (spans of the broad patterns
    in ``BASE_KINDS``) and ``spans`` (those and the ones of ``MORE_KINDS`` that don't lie in
    them), both sorted by start and then kind. Matches of one kind don't overlap. A null or
    empty text has empty lists; other columns aren't read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    order = {k.name: i for i, k in enumerate((*BASE_KINDS, *MORE_KINDS))}
    place = lambda kind: F.element_at(F.create_map(*(F.lit(x) for pair in order.items() for x in pair)), kind)

    def in_order(spans: Column) -> Column:
        keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), place(s["kind"]).alias("place"), s.alias("span")))
        return F.when(F.size(spans) > 1, F.transform(F.array_sort(keyed), lambda k: k["span"])).otherwise(spans)

    found = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text")).select(
        id_col, F.concat(*(spans_of(text, k) for k in BASE_KINDS)).alias("base"),
        F.concat(*(spans_of(text, k) for k in MORE_KINDS)).alias("more"),
    )
    outside = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] <= m["start"]) & (m["end"] <= b["end"])))
    return found.select(
        id_col, in_order(F.col("base")).alias("base"),
        F.when(F.size("more") > 0, in_order(F.concat("base", outside))).otherwise(in_order(F.col("base"))).alias("spans"),
    )


def redact(docs: DataFrame, text_col: str = "text", kinds: Sequence[Kind] = (*MORE_KINDS, *BASE_KINDS)) -> DataFrame:
    """The rows with every span of a text replaced by its kind in brackets, such as
    ``[EMAIL]``; null stays null and every other column stays."""
    for kind in kinds:
        text = F.col(text_col)
        found, gaps = _pieces(text, kind)

        def put(gap: Column, match: Column) -> Column:
            mark = F.when(match.isNotNull() & (_score(match, gap, kind) >= LEAST_SCORE), f"[{kind.name.upper()}]")
            return F.concat(gap, mark.otherwise(F.coalesce(match, F.lit(""))))

        docs = docs.withColumn(
            text_col, F.when(kind.hint(text), F.array_join(F.zip_with(gaps, found, put), "")).otherwise(text)
        )
    return docs


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
