"""Secrets in texts, found through a trigram index.

Every rule is a regular expression. From it follows which three-letter pieces a text must hold
for the rule to match at all. Posting lists of those trigrams are intersected per rule, and only
the texts that remain are searched with its expression. A rule without such trigrams searches
every text. All steps are Spark expressions and joins.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.spans import find_spans, listed

ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """A match counts if the given group of it (0: all) has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0


# A private key reaches to its END line, whatever quotes, line marks or escaped line ends its
# lines carry. Without one it reaches over the lines that hold only base64, and over long or
# padded pieces of base64 on other lines.
KEY_HEADERS = r"(?:(?:\s|\\[nr])*+(?:Proc-Type|DEK-Info):\x20?[A-Za-z0-9,-]++)*+"
KEY_LINE = r"(?:\\[nr]|[\s\"',>#*|])*+(?:[A-Za-z0-9+/]{20,}+=*+|[A-Za-z0-9+/]++=++)"
KEY_SHORT_LINE = r"[\x20\t]*+(?:\r?\n|(?:\\r)?\\n)[\x20\t]*+[A-Za-z0-9+/]++(?=[\x20\t]*+(?:[\r\n\\\"']|$))"
PRIVATE_KEY = (r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
               r"(?:(?:[^-]++|-(?!----))*+-{5,}END [A-Z ]{0,20}PRIVATE KEY-----"
               rf"|{KEY_HEADERS}(?:{KEY_LINE}|{KEY_SHORT_LINE})*+)")

RULES = [
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
]


def _texts(part: tuple) -> set[str] | None:
    """All texts that a piece of a parsed expression matches, if they are few."""
    kind, value = str(part[0]), part[1]
    if kind == "LITERAL":
        return {chr(value)}
    if kind == "IN" and all(str(name) == "LITERAL" for name, _ in value):
        return {chr(code) for _, code in value}
    if kind == "SUBPATTERN":
        return _sequence(value[-1])
    if kind == "BRANCH":
        found = [_sequence(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if kind == "MAX_REPEAT" and value[1] == 1:
        found = _sequence(value[2])
        return found and (found | {""} if value[0] == 0 else found)
    return None


def _sequence(parts) -> set[str] | None:
    found = [_texts(part) for part in parts]
    if None in found:
        return None
    texts = {"".join(choice) for choice in product(*found)}
    return texts if len(texts) <= ALTERNATIVES else None


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; a text that matches holds all trigrams of at least one set.

    Taken from the stretch of the expression whose shortest text is the longest. Empty if no
    stretch has three letters: such a rule needs every text searched.
    """
    stretches, current = [], {""}
    for part in re._parser.parse(pattern):
        texts = _texts(part)
        joined = {a + b for a in current for b in texts} if texts else None
        if not joined or len(joined) > ALTERNATIVES:
            stretches.append(current)
            joined = texts or {""}
        current = joined
    best = max([*stretches, current], key=lambda texts: min(map(len, texts)))
    if min(map(len, best)) < 3:
        return []
    sets = {frozenset(text[k:k + 3].lower() for k in range(len(text) - 2)) for text in best}
    return sorted((one for one in sets if not any(other < one for other in sets)), key=sorted)


def trigram_postings(texts: DataFrame, rules: list[Rule]) -> DataFrame:
    """The inverted index: (trigram, key) for each trigram that a rule asks for."""
    trigrams = sorted({trigram for rule in rules for one in trigram_query(rule.pattern) for trigram in one})
    held = F.filter(F.array(*map(F.lit, trigrams)).cast("array<string>"), lambda trigram: F.contains("folded", trigram))
    return (texts.select("key", F.lower("text").alias("folded")).select("key", F.explode(held).alias("trigram")))


def rule_candidates(postings: DataFrame, rules: list[Rule]) -> DataFrame:
    """(key, candidates): the kinds whose trigrams a text holds, by intersecting postings."""
    asked = [(trigram, f"{rule.kind}.{k}", rule.kind, len(one)) for rule in rules
             for k, one in enumerate(trigram_query(rule.pattern)) for trigram in sorted(one)]
    queries = postings.sparkSession.createDataFrame(asked, "trigram string, part string, kind string, needed int")
    return (postings.join(F.broadcast(queries), "trigram").groupBy("key", "part", "kind", "needed")
            .agg(F.count_distinct("trigram").alias("held")).where("held = needed")
            .groupBy("key").agg(F.collect_set("kind").alias("candidates")))


def rule_spans(text: Column, rule: Rule) -> Column:
    """Matches of one rule that are long enough, as (start, end, kind)."""
    long_enough = F.filter(find_spans(text, rule.pattern, rule.group),
                           lambda span: F.char_length(span["value"]) >= rule.shortest)
    return F.transform(long_enough, lambda span: F.struct(
        span["start"].alias("start"), span["end"].alias("end"), F.lit(rule.kind).alias("kind")))


def find_secrets(docs: DataFrame, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """Add ``secrets``: an array of (start, end, kind) in code points, end exclusive.

    Matches of one rule do not overlap each other; those of different rules may. NULL and empty
    texts hold none. Repeated rows are each searched. An input column named secrets is replaced.
    """
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    # Maps have no hash; rows that are equal but for them share a key, which does no harm.
    hashed = [F.col(f"`{field.name}`") for field in docs.schema if "map<" not in field.dataType.simpleString()]
    texts = docs.select(row.alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                        F.xxhash64(*hashed).alias("key"))
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    candidates = rule_candidates(trigram_postings(texts.select("key", "text"), indexed), indexed)
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    found = [F.when(F.array_contains("candidates", rule.kind), rule_spans(F.col("text"), rule)).otherwise(none)
             if rule in indexed else rule_spans(F.col("text"), rule) for rule in rules]
    return (texts.join(candidates, "key", "left").select("row", F.concat(*found).alias("secrets"))
            .select(*[F.col("row")[name].alias(name) for name in docs.columns if name != "secrets"], "secrets"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span, or run of overlapping spans, replaced by ``[secret]``."""
    ordered = F.sort_array(spans)
    state = F.aggregate(
        ordered, F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda so_far, span: F.when(span["end"] <= so_far["at"], so_far).otherwise(F.struct(
            F.when(span["start"] < so_far["at"], so_far["done"]).otherwise(F.concat(
                so_far["done"], F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"]), F.lit("[secret]"),
            )).alias("done"), span["end"].alias("at"))),
        lambda so_far: F.concat(so_far["done"], F.substring(text, so_far["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, state).otherwise(text)
