"""Finding credentials in texts with a trigram inverted index and regular expressions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qosmos.llm.text import if_small, stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: every leftmost, non-overlapping match of ``pattern`` that is long enough.

    ``group`` is the capturing group whose length counts (0: the whole match).
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Kinds of secrets, in the order in which spans that start together are listed.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Formats that providers publish for their tokens and keys.
TOKEN_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """The trigrams that any match must hold: a match has all trigrams of at least one set.

    Trigrams are in lower case. An empty set among the alternatives means that a match can
    do without any trigram; the result is then ``[frozenset()]`` and texts must be scanned.
    """
    def join(left: list[list[str]], right: list[list[str]]) -> list[list[str]]:
        """Each alternative is a list of literal runs; only the last run can still grow."""
        return [[*a[:-1], a[-1] + b[0], *b[1:]] for a in left for b in right]

    def runs(node) -> list[list[str]]:
        out = [[""]]
        for op, value in node:
            name = str(op)
            if name == "LITERAL":
                new = [[chr(value).lower()]]
            elif name == "SUBPATTERN":
                new = runs(value[3])
            elif name == "BRANCH":
                new = [r for branch in value[1] for r in runs(branch)]
            elif name == "MAX_REPEAT" and value[:2] == (0, 1) and len(value[2]) == 1 and str(value[2][0][0]) == "LITERAL":
                new = [[""], *runs(value[2])]
            else:
                new = [["", ""]]  # anything may stand here
            out = join(out, new)
        return out

    sets = {frozenset(r[i:i + 3] for r in alternative for i in range(len(r) - 2)) for alternative in runs(regex_parser.parse(pattern))}
    least = [s for s in sets if not any(other < s for other in sets)]  # a set that holds another adds nothing
    return sorted(least, key=sorted) if frozenset() not in sets else [frozenset()]


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index ``(trigram, doc_id)`` of the texts for the given trigrams, in lower case."""
    held = F.filter(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]), lambda t: t.isNotNull())
    return docs.select("doc_id", F.lower("text").alias("low")).select(F.explode(held).alias("trigram"), "doc_id")


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``(doc_id, kinds)``: the documents whose postings satisfy the trigram query of a rule, with those rules."""
    tests = []
    held = F.col("trigrams")
    for rule in rules:
        ways = [F.size(F.array_intersect(held, F.array(*map(F.lit, sorted(s))))) == len(s) for s in trigram_query(rule.pattern)]
        tests.append(F.when(reduce(Column.__or__, ways), F.lit(rule.kind)))
    per_doc = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))
    return per_doc.select("doc_id", F.filter(F.array(*tests), lambda k: k.isNotNull()).alias("kinds")).where(F.size("kinds") > 0)


def spans(text: Column, rule: Rule, place: int) -> Column:
    """The matches of a rule as ``array<struct<start, place, end, kind>>`` in code points, end exclusive.

    Spark returns matches without positions; the lengths of the pieces between them give those.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    sizes = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("whole"), judged.alias("judged"))
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["gap"])
        end = start + F.coalesce(F.char_length(piece["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        good = F.char_length(piece["judged"]) >= rule.least  # null after the last match
        return F.struct(end.alias("at"), F.when(good, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    found = F.aggregate(sizes, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda state: state["found"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + TOKEN_RULES) -> DataFrame:
    """Every secret in the whole texts of ``docs (doc_id, text)``.

    Returns one row per row of the input: ``doc_id`` and ``spans``, an array of structs
    ``start, place, end, kind`` (code points, end exclusive; place is the rule's position)
    by start, then rule. A null text counts as empty. Repeated rows each get their spans;
    a null doc_id is scanned like any other. Other columns are ignored.

    Rules with mandatory trigrams run only on documents whose postings satisfy their
    trigram query; the others scan every text.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = tuple(rule for rule in rules if queries[rule.kind] != [frozenset()])
    trigrams = sorted({t for rule in indexed for s in queries[rule.kind] for t in s})
    if indexed:
        hits = if_small(stored(candidates(postings(texts, trigrams), indexed), "secret-candidates"))
        texts = texts.join(hits.withColumnRenamed("doc_id", "hit_id"), F.col("doc_id").eqNullSafe(F.col("hit_id")), "left")
    found = []
    for place, rule in enumerate(rules):
        all_spans = spans(F.col("text"), rule, place)
        found.append(F.when(F.array_contains("kinds", rule.kind), all_spans) if rule in indexed else all_spans)
    present = F.filter(F.array(*found), lambda a: a.isNotNull())
    return texts.select("doc_id", F.array_sort(F.flatten(present)).alias("spans"))
