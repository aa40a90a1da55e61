"""Personal data in texts: patterns propose, check digits confirm, nearby words adjust the score.

All steps are Spark expressions on each text by itself; nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.spans import find_spans, once

# Characters on each side of a match that are searched for context words.
CONTEXT = 40
# Texts are cut into blocks of this many characters, so that a context is read without passing
# over the whole text. No context spans more than two blocks.
BLOCK = 256
CONTEXT_SCORE = 0.2


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    score: float
    context: str


# An address may start after another match or after a character that it cannot hold; repeats
# that nothing can follow are possessive, so that long runs are passed over once.
KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.8,
         r"(?i)mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, r"(?i)\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.7, r"(?i)card|visa|credit|carte|tarjeta|karte"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, r"(?i)phone|call|mobile|tel|fax"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}\b", 0.7, r"(?i)iban|bank|account|konto|compte|cuenta"),
]


def digits_of(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check digit of payment cards: every second digit from the right counts double."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda digit: digit.cast("int"))
    counted = F.transform(values, lambda digit, k: F.when(k % 2 == 0, digit).when(digit > 4, 2 * digit - 9)
                          .otherwise(2 * digit))
    return F.aggregate(counted, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """The check number of bank accounts: moved to the end, letters as 10 to 35, the rest is 1."""
    compact = F.regexp_replace(account, r"\x20", "")
    moved = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, sign: F.when(
        sign.rlike("[0-9]"), (rest * 10 + F.ascii(sign) - 48) % 97)
        .otherwise((rest * 100 + F.ascii(sign) - 55) % 97)) == 1


def confirmed(kind: str, found: Column) -> Column:
    """Whether a match of the kind's pattern is what it looks like."""
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
            "^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return once(digits_of(found), lambda digits: F.char_length(digits).between(14, 19) & passes_luhn(
            F.substring(digits, 1, 19)))
    if kind == "phone":
        return F.char_length(digits_of(found)).between(10, 15)
    if kind == "iban":
        return passes_mod97(found)
    return F.lit(True)


def stretch(blocks: Column, start: Column, length: Column) -> Column:
    """Up to ``CONTEXT`` characters of the text in ``blocks``, from ``start`` on."""
    two = F.array_join(F.slice(blocks, F.floor(start / BLOCK).cast("int") + 1, F.lit(2)), "")
    return F.substring(two, start % BLOCK + 1, length)


def has_context(blocks: Column, span: Column, words: str) -> Column:
    """Whether one of the words stands close before or after the span."""
    before = F.greatest(span["start"] - CONTEXT, F.lit(0))
    return (stretch(blocks, before, span["start"] - before).rlike(words)
            | stretch(blocks, span["end"], F.lit(CONTEXT)).rlike(words))


def kind_spans(text: Column, blocks: Column, kind: Kind) -> Column:
    """Confirmed matches of one kind as (start, end, kind, score)."""
    return F.transform(
        F.filter(find_spans(text, kind.pattern), lambda span: confirmed(kind.name, span["found"])),
        lambda span: F.struct(
            span["start"].alias("start"), span["end"].alias("end"), F.lit(kind.name).alias("kind"),
            (F.lit(kind.score) + F.when(has_context(blocks, span, kind.context), CONTEXT_SCORE)
             .otherwise(0.0)).alias("score")))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal``: an array of (start, end, kind, score) in code points, end exclusive.

    Kinds: email, ip (parts up to 255), card (14 to 19 digits with a right check digit), phone
    (+ and 10 to 15 digits) and iban (right check number). The score is higher if a word that
    goes with the kind stands within 40 characters before or after it. Matches of one kind do not overlap
    each other; a failed match is not tried again at another length. NULL and empty texts hold
    none. An input column named personal is replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    blocks = F.regexp_extract_all(content, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return docs.withColumn("personal", once(blocks, lambda parts: F.concat(
        *[kind_spans(content, parts, kind) for kind in KINDS])))
