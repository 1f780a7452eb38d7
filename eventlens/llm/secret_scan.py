"""Secrets in texts, found through an inverted index of trigrams.

Each rule's pattern gives a Boolean trigram query: some alternative must have all
its trigrams in a text. Posting lists say which documents hold which of these
trigrams; intersecting them leaves the documents where a rule can match, and only
those are searched with the pattern. A pattern without a mandatory trigram is
searched for everywhere. Trigrams are compared in lower case.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser as patterns

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.spans import Rule, before_each, let, with_spans

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    Rule("assign", ASSIGNED, lambda v: F.length(F.regexp_extract(v, ASSIGNED, 2)) >= 6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("code_host", "gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}"),
    Rule("cloud_key", "AIza[A-Za-z0-9_-]{35}"),
]
BASE = ("assign", "access", "hex")
MOST_STRINGS = 64
CHUNK = 1024


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match contains whole; empty if nothing is mandatory."""
    def options(item) -> set[str] | None:
        """The strings an item can match, if they are few."""
        kind, what = item
        if kind is op.LITERAL:
            return {chr(what).lower()}
        if kind is op.IN and all(k is op.LITERAL for k, _ in what):
            return {chr(c).lower() for _, c in what}
        if kind is op.SUBPATTERN:
            return strings(what[-1])
        if kind is op.BRANCH:
            parts = [strings(p) for p in what[1]]
            return None if None in parts else set().union(*parts)
        if kind is op.MAX_REPEAT and what[1] == 1:
            inner = strings(what[2])
            return None if inner is None else inner | ({""} if what[0] == 0 else set())
        return None

    def strings(items) -> set[str] | None:
        out = {""}
        for item in items:
            some = options(item)
            if some is None or len(out) * len(some) > MOST_STRINGS:
                return None
            out = {a + b for a in out for b in some}
        return out

    best: list[frozenset[str]] = []
    run = {""}
    for item in [*patterns.parse(pattern), (op.ANY, None)]:
        some = options(item)
        if some is not None and len(run) * len(some) <= MOST_STRINGS:
            run = {a + b for a in run for b in some}
            continue
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run}
        least = [s for s in sets if not any(o < s for o in sets)]
        if all(sets) and (not best or min(map(len, least)) > min(map(len, best))):
            best = sorted(least, key=sorted)
        run = some if some is not None else {""}
    return best


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """(key, rules): the names of indexed rules that can match in the texts of each key."""
    queries = [(r.kind, i, t, len(q)) for r in rules for i, q in enumerate(trigram_query(r.pattern)) for t in sorted(q)]
    wanted = F.array(*map(F.lit, sorted({t for _, _, t, _ in queries})))
    texts = docs.select("key", F.lower("text").alias("text")).where("text is not null")
    postings = texts.select("key", F.explode(F.filter(wanted, lambda t: F.contains("text", t))).alias("trigram"))
    asked = F.array(*[F.struct(F.lit(k).alias("rule"), F.lit(i).alias("part"), F.lit(t).alias("trigram"), F.lit(n).alias("n")) for k, i, t, n in queries])
    uses = postings.select("key", F.explode(F.filter(asked, lambda q: q["trigram"] == F.col("trigram"))).alias("q")).select("key", "q.*")
    held = uses.groupBy("key", "rule", "part", "n").agg(F.count_distinct("trigram").alias("held")).where("held = n")
    return held.groupBy("key").agg(F.collect_set("rule").alias("rules"))


def find_secrets(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """The rows with ``spans`` in place of text: (start, rank, end, kind, value, before), ends exclusive, in code points.

    Every row gives one row, repeated rows and null ids included; a null or
    empty text has no spans. Columns named key, rules or spans are replaced.
    """
    rules = rules or RULES
    keyed = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    found = keyed.join(candidates(keyed, rules), "key", "left")
    everywhere = {r.kind for r in rules if not trigram_query(r.pattern)}
    spans = with_spans(found, rules, lambda r: None if r.kind in everywhere else F.coalesce(F.array_contains("rules", r.kind), F.lit(False)))
    return spans.drop("key", "rules")


def redact(docs: DataFrame, mark: str = "[secret]", rules: list[Rule] | None = None) -> DataFrame:
    """The rows with every secret in their text replaced by ``mark``; overlapping secrets get one mark.

    Null texts stay null, and texts without secrets stay as they are.
    """
    found = find_secrets(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")), rules)
    whole = F.col("row.text")

    def masked(chunks, ends):
        """The text in ``chunks``, where ``ends`` says up to where the spans before each span reach."""
        def between(start, end):
            first = F.floor(start / CHUNK).cast("int")
            near = F.array_join(F.slice(chunks, first + 1, F.floor(end / CHUNK).cast("int") - first + 1), "")
            return F.substring(near, start % CHUNK + 1, end - start)

        def part(span, place):
            done = F.get(ends, place)
            return F.concat(between(done, F.greatest(done, span["start"])), F.when(span["start"] >= done, F.lit(mark)).otherwise(F.lit("")))

        last = F.array_max(F.transform("spans", lambda s: s["end"]))
        return F.concat(F.array_join(F.transform("spans", part), ""), between(last, F.length(whole)))

    chunks = F.regexp_extract_all(whole, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    reached = let(F.transform("spans", lambda s: s["end"]), lambda ends: before_each(ends, lambda a, b: F.greatest(a, b)))
    text = F.when(F.size("spans") > 0, let(chunks, lambda c: let(reached, lambda r: masked(c, r)))).otherwise(whole)
    return found.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
