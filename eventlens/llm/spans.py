"""Places of pattern matches in texts, found with SQL functions alone.

``split`` and ``regexp_extract_all`` cut a text at the same matches, so the
lengths of the pieces and of the matches give each match's place in code points.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string,before:string>"
CONTEXT = 60
STRETCH = 512


@dataclass(frozen=True)
class Rule:
    """A kind of span: its pattern (no match may be empty), a test of matches, and a cheap test of texts.

    ``valid`` gets the matched string. ``needle`` is a string that every match
    contains, so texts without it are not searched.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column] | None = None
    needle: str | None = None


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def before_each(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of a non-empty array of positive numbers, all numbers before it combined (0 for the first).

    Stretches of the array are combined first, so a place looks at few numbers
    even in a very long array. ``numbers`` is used several times: bind it with ``let``.
    """
    def all_of(some: Column) -> Column:
        return F.aggregate(some, F.lit(0), combine)

    stretches = F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / STRETCH).cast("int"))
    wholes = F.transform(stretches, lambda k: all_of(F.slice(numbers, k * STRETCH + 1, STRETCH)))

    def at(place: Column, whole: Column) -> Column:
        stretch = F.floor(place / STRETCH).cast("int")
        return combine(all_of(F.slice(whole, 1, stretch)), all_of(F.slice(numbers, stretch * STRETCH + 1, place % STRETCH)))

    return let(wholes, lambda whole: F.transform(numbers, lambda _, place: at(place, whole)))


def _located(pieces: Column, found: Column, rule: Rule, rank: int) -> Column:
    """Spans of the matches that pass the rule's test, from the text between matches and the matches."""
    def spans(pairs: Column, begins: Column) -> Column:
        def span(pair: Column, place: Column) -> Column:
            start = F.get(begins, place) + F.length(pair["before"])
            return F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(pair["value"])).alias("end"), F.lit(rule.kind).alias("kind"),
                pair["value"].alias("value"), F.substring(pair["before"], -CONTEXT, CONTEXT).alias("before"),
            )

        located = F.transform(pairs, span)
        return F.filter(located, lambda s: rule.valid(s["value"])) if rule.valid else located

    pairs = F.zip_with(F.slice(pieces, 1, F.size(found)), found, lambda before, value: F.struct(before.alias("before"), value.alias("value")))
    return let(pairs, lambda p: let(
        F.transform(p, lambda x: F.length(x["before"]) + F.length(x["value"])),
        lambda lengths: let(before_each(lengths, lambda a, b: a + b), lambda begins: spans(p, begins))))


def with_spans(docs: DataFrame, rules: list[Rule], wanted: Callable[[Rule], Column] | None = None) -> DataFrame:
    """Replace the text column by ``spans``: all rules' spans by start, then in the rules' order.

    A null text has no spans. ``wanted`` says in which rows a rule is searched at all.
    """
    text, kept = F.coalesce("text", F.lit("")), [c for c in docs.columns if c != "text"]
    nothing = F.array().cast("array<string>")
    found = []
    for i, rule in enumerate(rules):
        search = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
        tests = [t for t in (wanted and wanted(rule), rule.needle and F.contains(text, F.lit(rule.needle))) if t is not None]
        for test in tests:
            search = F.when(test, search).otherwise(nothing)
        found.append(search.alias(f"found_{i}"))
    matched = docs.select(*kept, text.alias("text"), *found)
    spans = [
        F.when(F.size(f"found_{i}") > 0, _located(F.split("text", rule.pattern, -1), F.col(f"found_{i}"), rule, i))
        .otherwise(F.array().cast(f"array<{SPAN}>")) for i, rule in enumerate(rules)
    ]
    return matched.select(*kept, F.sort_array(F.concat(*spans)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def number_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
