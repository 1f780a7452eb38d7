"""Personal data in texts: fixed patterns, and more identifiers learnt from their contexts.

Emails, IP addresses, card and phone numbers of the usual written forms are
seeds. The last one, two and three words before a seed are lexical patterns for
its kind ("tel", "me at", "call me at"). Looser candidates (numbers without a country code, "name (at) host.org")
that stand behind such patterns are instances of a bipartite graph with them.
Confidence flows over the graph in turns: a pattern is as good as its instances,
an instance as good as its best patterns together. Candidates behind patterns
that end up trustworthy are reported as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.spans import Rule, digits, with_spans
from eventlens.session import saved

BASE = ("email", "ip", "card", "phone")
NAME = "[A-Za-z0-9._%+-]"
HOST = "[A-Za-z0-9-]"
WORD = r"[\p{L}\p{M}]++"
GAP = r"[^\p{L}\p{M}\p{N}]"


def _small_parts(value: Column) -> Column:
    """Whether the parts of a dotted number are at most 255."""
    return F.forall(F.split(value, r"\."), lambda p: F.regexp_like(p, F.lit("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))


# Possessive quantifiers and the checks of the character before keep the search linear in very long runs.
RULES = [
    Rule("email", rf"(?:\G|(?<!{NAME})){NAME}++@{HOST}++(?:\.{HOST}++)++", needle="@"),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+", _small_parts, needle="."),
    Rule("card", "[0-9](?:[ -]?[0-9]){11,}+", lambda v: (F.length(digits(v)) <= 19) & F.call_function("luhn_check", digits(v))),
    Rule("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(digits(v)).between(9, 15), needle="+"),
]
LOOSE = [
    Rule("loose_number", r"(?<![0-9A-Za-z+.-])[0-9(](?:[ ().-]?[0-9]){6,18}+(?![0-9A-Za-z])", lambda v: F.length(digits(v)).between(7, 15)),
    Rule("loose_email", rf"(?<!{NAME}){NAME}++ ?[(\[]at[)\]] ?{HOST}++(?:\.{HOST}++)++", needle="at"),
]
#: Which kinds a loose candidate can turn out to be.
FITS = {"loose_number": ("phone", "card"), "loose_email": ("email",)}


def patterns_of(before: Column) -> Column:
    """The last word, two words and three words before a span, in lower case and without punctuation; numbers end them."""
    found = F.regexp_extract(F.lower(before), rf"(?<![\p{{L}}\p{{M}}\p{{N}}])((?:{WORD}{GAP}+){{0,2}}{WORD}){GAP}*$", 1)
    words = F.filter(F.split(found, f"{GAP}+"), lambda w: w != "")
    return F.transform(words, lambda _, i: F.array_join(F.slice(words, -1 - i, i + 1), " "))


def trusted_patterns(instances: DataFrame, turns: int = 3, confidence: float = 0.6, seeds: int = 3) -> DataFrame:
    """(pattern, kind, trust) of the patterns that can be trusted.

    ``instances`` has (pattern, kind, value, seed): which value stands behind
    which pattern, and whether it is a seed of that kind. A pattern needs
    ``seeds`` different seeds and, at the end, at least ``confidence``. Patterns
    of different lengths often come from one place, so they don't add up.
    """
    edges = saved(instances.groupBy("pattern", "kind", "value").agg(F.max("seed").alias("seed")))
    enough = edges.groupBy("pattern", "kind").agg(F.sum(F.col("seed").cast("int")).alias("seeds")).where(F.col("seeds") >= seeds)
    edges = saved(edges.join(enough.select("pattern", "kind"), ["pattern", "kind"]))
    score = F.col("seed").cast("double")
    scored = edges.withColumn("score", score)
    for turn in range(turns):
        patterns = scored.groupBy("pattern", "kind").agg((F.sum("score") / (F.count("*") + 1)).alias("trust"))
        if turn + 1 < turns:
            length, doubts = F.size(F.split("pattern", " ")), F.log(1 - F.least("trust", F.lit(0.999)))
            doubt = F.exp(F.least(*[F.sum(F.when(length == n, doubts)) for n in (1, 2, 3)]))
            values = edges.join(patterns, ["pattern", "kind"]).groupBy("kind", "value").agg((1 - doubt).alias("belief"))
            scored = edges.join(values, ["kind", "value"]).withColumn("score", F.greatest(score, "belief"))
    return patterns.where(F.col("trust") >= confidence).select("pattern", "kind", F.round("trust", 6).alias("trust"))


def find_personal_data(docs: DataFrame, turns: int = 3, confidence: float = 0.6, seeds: int = 3) -> DataFrame:
    """(doc_id, spans, fixed) of every row: all spans, and those of the fixed patterns alone.

    Spans have start, rank, end and kind, ends exclusive, in code points.
    Spans of the fixed patterns always stay. Learnt ones have the kind of their
    most trusted pattern and never overlap a fixed one. Rows come out as often as they come
    in, with null ids too; null and empty texts have no spans.
    """
    kinds = {r.kind: i for i, r in enumerate(RULES)}
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    found = with_spans(rows, RULES + LOOSE)
    fixed = F.filter("spans", lambda s: s["rank"] < len(RULES))
    loose = F.filter("spans", lambda s: (s["rank"] >= len(RULES)) & ~F.exists("fixed", lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"])))
    found = saved(found.withColumn("fixed", fixed).withColumn("loose", loose).drop("spans"))

    def behind(spans: str) -> DataFrame:
        each = found.where(F.size(spans) > 0).select("key", F.explode(spans).alias("s"))
        return each.select("key", "s.start", "s.end", "s.kind", F.lower("s.value").alias("value"), F.explode(patterns_of(F.col("s.before"))).alias("pattern"))

    fits = F.create_map(*[x for k, v in FITS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    unseen = behind("loose").withColumn("kind", F.explode(fits[F.col("kind")]))
    instances = behind("fixed").withColumn("seed", F.lit(True)).unionByName(unseen.withColumn("seed", F.lit(False)))
    trusted = trusted_patterns(instances.select("pattern", "kind", "value", "seed"), turns, confidence, seeds)
    ranks = F.create_map(*[F.lit(x) for k in kinds.items() for x in k])
    best = F.max(F.struct("trust", (-ranks[F.col("kind")]).alias("rank")))
    learnt = unseen.join(trusted, ["pattern", "kind"]).groupBy("key", "start", "end").agg((-best["rank"]).alias("rank"))
    names = F.array(*map(F.lit, kinds))
    span = F.struct("start", "rank", "end", names[F.col("rank")].alias("kind"))
    more = learnt.groupBy("key").agg(F.collect_list(span).alias("more"))
    plain = F.transform("fixed", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return found.join(more, "key", "left").select("doc_id", F.sort_array(F.concat(plain, F.coalesce("more", none))).alias("spans"), plain.alias("fixed"))
