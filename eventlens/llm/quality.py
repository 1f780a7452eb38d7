"""Text quality rules whose limits follow the corpus.

Each text gets a few counts in one pass, without leaving its row. Quantile
sketches of the resulting rates are built per language and source, and merged
per language and for everything where a group is small. A group's limits lie
several spreads of its middle half from its median, so uniform sources lose
nothing and only rows far outside their own group fail. Where junk widens that
half too, the spreads of the language and of the whole corpus bound the limits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import saved

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 8
#: Rates with the least distance that their limits keep from the median.
RATES = {"symbol_rate": 0.1, "dup_line_rate": 0.4, "repeat_rate": 0.25, "word_length": 2.0}


def _repeated_words(hashes: Column) -> Column:
    """Words covered by 8-word windows that occur twice or more, from the window hashes in sorted order."""
    at = F.filter(hashes, lambda x, i: (x["h"] == F.get("sorted", i - 1)["h"]) | (x["h"] == F.get("sorted", i + 1)["h"]))
    starts = F.sort_array(F.transform(at, lambda x: x["i"]))
    nothing = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words"))
    return F.aggregate(
        starts, nothing,
        lambda seen, i: F.struct(i.alias("last"), (seen["words"] + F.least(F.lit(WINDOW), i - seen["last"])).alias("words")),
        lambda seen: seen["words"],
    )


def text_counts(docs: DataFrame) -> DataFrame:
    """Replace the text column by n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words (bigint).

    Words are runs without ASCII white space. Lines without a word count
    nowhere. A null text has zeros.
    """
    text, kept = F.coalesce("text", F.lit("")), [c for c in docs.columns if c != "text"]
    split = docs.select(
        *kept, F.filter(F.split(text, BLANKS), lambda w: w != "").alias("words"), F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]"))).alias("lines"),
    )
    windows = F.transform(F.sequence(F.lit(1), F.size("words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    counted = split.select(
        *kept, "n_symbols", F.size("words").alias("n_words"), F.aggregate("words", F.lit(0), lambda n, w: n + F.length(w)).alias("word_chars"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(F.size("words") > WINDOW, windows).alias("windows"),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    in_order = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    numbers = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    ordered = counted.select(*kept, *numbers, F.when(repeats, in_order).alias("sorted"))
    words = F.when(F.col("sorted").isNotNull(), _repeated_words(F.col("sorted"))).otherwise(0)
    return ordered.select(*kept, *[F.col(n).cast("long") for n in numbers], words.cast("long").alias("n_repeat_words"))


def _rates(counts: DataFrame) -> DataFrame:
    return counts.withColumns({
        "symbol_rate": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)), "dup_line_rate": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_rate": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)), "word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    })


def group_limits(rated: DataFrame, spread: float, least: int) -> DataFrame:
    """(lang, source, low_<rate>, high_<rate>) from mergeable sketches; groups under ``least`` rows use wider ones."""
    def merged(sketches: DataFrame, by: list[str], name: str) -> DataFrame:
        sums = [F.kll_merge_agg_double(r).alias(r) for r in RATES]
        return sketches.groupBy(*by).agg(F.sum("n").alias("n"), *sums).select(*by, F.struct("n", *RATES).alias(name))

    parts = saved(rated.groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in RATES]))
    own = parts.select("lang", "source", F.struct("n", *RATES).alias("own"))
    lang, whole = merged(parts, ["lang"], "wide").withColumnRenamed("lang", "l"), merged(parts, [], "whole")
    joined = own.join(lang, F.col("lang").eqNullSafe(F.col("l"))).join(F.broadcast(whole))
    large = lambda name, other: F.when(F.col(f"{name}.n") >= least, F.col(name)).otherwise(F.col(other))
    use = joined.withColumn("wide", large("wide", "whole")).withColumn("own", large("own", "wide"))
    limits = []
    for rate, slack in RATES.items():
        lows, highs = [], []
        for level in ("own", "wide", "whole"):
            if level == "whole" and rate == "word_length":
                continue  # some languages have no blanks between words
            low, middle, high = (F.kll_sketch_get_quantile_double(F.col(f"{level}.{rate}"), F.lit(q)) for q in (0.25, 0.5, 0.75))
            own, reach = middle if level == "own" else own, F.greatest(spread * (high - low), F.lit(slack))
            lows.append(F.least(own, middle) - reach)
            highs.append(F.greatest(own, middle) + reach)
        limits += [F.greatest(*lows).alias(f"low_{rate}"), F.least(*highs).alias(f"high_{rate}")]
    return saved(use.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *limits))


def judge(docs: DataFrame, spread: float = 6.0, least: int = 200) -> DataFrame:
    """Each row's counts, ``base_failed`` and ``kept``; columns other than doc_id, text, lang and source are ignored.

    base_failed: under 20 words, or over 30 % of the words in repeated windows.
    kept: not base_failed, and symbols, repeated lines, repeated words and word
    length within the limits of the row's language and source. ``spread`` is
    how many times the distance between the 25th and 75th percentile the limits
    lie from the median. Null languages and sources are groups of their own.
    """
    counts = saved(text_counts(docs.select("doc_id", "lang", "source", "text")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rated = _rates(counts).withColumn("base_failed", failed)
    limits = group_limits(rated.where("not base_failed"), spread, least)
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    inside = reduce(Column.__and__, [F.col(r).between(F.col(f"low_{r}"), F.col(f"high_{r}")) for r in RATES])
    judged = rated.join(limits, same, "left")
    return judged.select(*counts.columns, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"))
