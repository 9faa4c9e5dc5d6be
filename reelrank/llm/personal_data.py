"""Find and mask personal data with Spark's own functions only.

Patterns propose spans: e-mail and IP addresses, card and phone numbers, and
IBANs. Check sums confirm numbers; words nearby confirm identity numbers and secret
keys, which have no check sum.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import free_names

KINDS = ("email", "ip", "card", "phone", "iban", "id_number", "secret")
# Each pattern starts only where a run of its characters starts, or where the
# match before it ended, and never gives back what it has taken: matches are
# the same, and long runs cost linear time.
_MAIL_CHAR = "[A-Za-z0-9._%+-]"
_PATTERNS = {
    "email": rf"(?:\G|(?<!{_MAIL_CHAR})){_MAIL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[0-9]{1,3})?)(?![A-Za-z0-9])",
    "id_number": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    # Keys and passwords: long runs with letters and digits.
    "secret": r"(?<![A-Za-z0-9_+/=.-])(?=[A-Za-z_+/-]{0,64}[0-9])(?=[0-9_+/-]{0,64}[A-Za-z])[A-Za-z0-9_+/-]{16,}+=*+(?![.@A-Za-z0-9])",
}
# What a text must hold for a kind to be looked for at all.
_HINTS = {"email": "@", "phone": "+"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_CONTEXT_CHARS = 60
# Matches whose spans are gathered in one list.
_BLOCK = 256
_CONTEXT = {
    "iban": "(?i)iban|bic|swift|bank|account|konto|cuenta|compte",
    "id_number": "(?i)ssn|social|security|identi|passport|ausweis|dni|tax",
    "secret": "(?i)token|secret|passw|api.?key|access.?key|private.?key|credential|bearer",
}
#: Score of a pattern match alone, what a passed check sum and a context word add,
#: and the score from which a span counts.
BASE_SCORE, CHECK_SCORE, CONTEXT_SCORE, LEAST_SCORE = 0.3, 0.5, 0.3, 0.6


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digit sum of a number is right, every second digit from the
    right being doubled."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    each = F.transform(F.split(F.reverse(digits), ""),
                       lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.get(doubled, d.cast("int"))))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10 == 0


def _mod97(iban: Column) -> Column:
    """Whether an account number has the remainder 1, its first four characters
    moved to the end and its letters read as 10 to 35."""
    plain = F.regexp_replace(iban, " ", "")
    moved = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    value = lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
    return F.aggregate(moved, F.lit(0), lambda r, c: (r * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97) == 1


def _passes(kind: str, match: Column, near: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        digits = _digits(match)
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    checked = _mod97(match) if kind == "iban" else F.lit(False)
    score = (F.lit(BASE_SCORE) + F.when(checked, CHECK_SCORE).otherwise(0.0)
             + F.when(near, CONTEXT_SCORE).otherwise(0.0))
    enough = score >= LEAST_SCORE - 1e-9
    return checked & enough if kind == "iban" else enough


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, kind: str) -> Column:
    """Start and end, in code points, of the confirmed matches of ``kind``.

    The text between matches tells where they lie: each match starts after all
    gaps and matches before it. Context words count on both sides of a match, and
    for all matches of a list: those that follow each other closely. Matches that
    need a context word wait until one comes or their list ends.
    """
    pattern, spans = _PATTERNS[kind], "array<struct<start:bigint,end:bigint>>"
    pairs = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    none = F.array().cast(spans)

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.coalesce(F.length(pair["match"]), F.lit(0))
        hit = F.array(F.struct(begin.cast("bigint").alias("start"), end.cast("bigint").alias("end")))
        is_match = pair["match"].isNotNull()
        if kind not in _CONTEXT:
            good = is_match & _passes(kind, pair["match"], F.lit(False))
            return F.struct(end.cast("bigint").alias("at"), F.when(good, F.concat(state["found"], hit)).otherwise(state["found"]).alias("found"),
                            state["waiting"].alias("waiting"), state["near"].alias("near"))
        close = F.length(pair["gap"]) <= _CONTEXT_CHARS
        after = F.substring(pair["gap"], 1, _CONTEXT_CHARS).rlike(_CONTEXT[kind])
        near = F.right(pair["gap"], F.lit(_CONTEXT_CHARS)).rlike(_CONTEXT[kind]) | (close & state["near"])
        good = is_match & _passes(kind, pair["match"], near)
        maybe = is_match & ~good & _passes(kind, pair["match"], F.lit(True))
        found = F.concat(state["found"], F.when(after, state["waiting"]).otherwise(none), F.when(good, hit).otherwise(none))
        waiting = F.concat(F.when(close & ~after, state["waiting"]).otherwise(none), F.when(maybe, hit).otherwise(none))
        return F.struct(end.cast("bigint").alias("at"), found.alias("found"), waiting.alias("waiting"), near.alias("near"))

    # Spans are gathered block by block: adding each to one long list would copy it every time.
    blocks = _bound(pairs, lambda p: F.transform(F.sequence(F.lit(0), F.floor((F.size(p) - 1) / _BLOCK).cast("int")),
                                                 lambda i: F.slice(p, i * _BLOCK + 1, _BLOCK)))

    def block_step(state: Column, block: Column) -> Column:
        fresh = F.struct(state["at"].alias("at"), none.alias("found"), state["waiting"].alias("waiting"), state["near"].alias("near"))
        return _bound(F.aggregate(block, fresh, step), lambda s: F.struct(
            s["at"].alias("at"), F.concat(state["found"], F.array(s["found"])).alias("found"), s["waiting"].alias("waiting"), s["near"].alias("near")))

    first = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{spans}>").alias("found"), none.alias("waiting"), F.lit(False).alias("near"))
    found = F.array_sort(F.flatten(F.aggregate(blocks, first, block_step, lambda state: state["found"])))
    worth = text.contains(_HINTS[kind]) if kind in _HINTS else text.rlike(pattern)
    return F.when(worth, found).otherwise(none)


def _labelled(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def with_personal_data(df: DataFrame, text_col: str = "text", name: str = "found") -> DataFrame:
    """Add ``name``: an array of ``kind``, ``start`` and ``end`` (code points, end
    exclusive) of the personal data in each text, by kind as in ``KINDS``, then
    start. Spans of different kinds may overlap. A null text has none."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    labelled = [_labelled(_spans(text, kind), kind) for kind in KINDS]
    return df.withColumn(name, F.concat(*labelled))


def masked(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with every stretch of personal data replaced by its kind in angle
    brackets, such as ``<email>``; overlapping spans are replaced as one. Texts
    without any, and null texts, stay as they are."""
    spans, = free_names(df, "found")
    found = with_personal_data(df, text_col, spans)
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    state = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))
    text = F.col(text_col)

    def step(state: Column, span: Column) -> Column:
        parts = F.when(span["start"] < state["at"], state["parts"]).otherwise(F.concat(state["parts"], F.array(
            text.substr(state["at"].cast("int") + 1, (span["start"] - state["at"]).cast("int")), F.concat(F.lit("<"), span["kind"], F.lit(">")))))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    whole = F.aggregate(ordered, state, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), text.substr(s["at"].cast("int") + 1, F.length(text))))
    return found.withColumn(text_col, F.when(F.size(spans) > 0, whole).otherwise(text)).select(*df.columns)


def span_list(spans: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """The spans of ``kinds`` as text: kind:start:end, joined by commas."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    """How many spans of ``kind`` there are."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")

