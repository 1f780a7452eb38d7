"""Line parsers: raw feed and log lines to typed event rows, with rejects kept.

Every parser applies a fixed schema by field position and infers nothing. It
returns an *annotated* frame holding the typed columns, the original line and a
``reason`` that is NULL for valid lines. ``valid_rows`` and ``rejected_rows``
split it, so a job can write its results and its quarantine from one parse
instead of failing on the first malformed line.

CSV feeds split at every ',' and trim U+0020 spaces around each field. Field
kinds: ``long``/``int`` are an optional '-' then ASCII digits in range;
``text`` must be non-empty; ``opt`` becomes NULL when empty; ``time`` is
integer epoch seconds turned into a timestamp. Extra trailing fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import seconds_to_ts, strict_int, strict_long, trim_spaces

# Field layouts of the headerless CSV feeds: (column name, kind) by position.
FEED_LAYOUTS: dict[str, list[tuple[str, str]]] = {
    "behavior": [("user_id", "long"), ("item_id", "long"), ("category_id", "int"), ("behavior", "text"), ("ts", "time")],
    "ad_click": [("user_id", "long"), ("ad_id", "long"), ("province", "text"), ("city", "opt"), ("ts", "time")],
    "login": [("user_id", "long"), ("ip", "opt"), ("event_type", "text"), ("ts", "time")],
    "order": [("order_id", "long"), ("event_type", "text"), ("tx_id", "opt"), ("ts", "time")],
    "receipt": [("tx_id", "text"), ("pay_channel", "text"), ("ts", "time")],
}

ACCESS_TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"
ACCESS_COLUMNS = ["ip", "user_id", "ts", "method", "url"]


def feed_columns(feed: str) -> list[str]:
    return [name for name, _ in FEED_LAYOUTS[feed]]


def _typed(field: Column, kind: str) -> Column:
    if kind == "long":
        return strict_long(field)
    if kind == "int":
        return strict_int(field)
    if kind == "text":
        return F.when(field != "", field)
    if kind == "opt":
        return F.when(field != "", field)
    if kind == "time":
        return seconds_to_ts(strict_long(field))
    raise ValueError(f"unknown field kind {kind}")


def annotate_feed(lines: DataFrame, feed: str, line_col: str = "line") -> DataFrame:
    """Parse one feed's lines; adds typed columns and ``reason`` (NULL if valid)."""
    layout = FEED_LAYOUTS[feed]
    parts = F.split(F.col(line_col), ",", -1)
    typed = [_typed(trim_spaces(F.get(parts, i)), kind).alias(name) for i, (name, kind) in enumerate(layout)]
    reason = _reason_expr(layout, line_col)
    return lines.select(F.col(line_col).alias("line"), *typed, reason.alias("reason"))


def annotate_access_log(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse web-server log lines ``IP - USER dd/MM/yyyy:HH:mm:ss ZONE METHOD URL``.

    Fields split at every single space, so a doubled space makes an empty field
    and shifts the rest. The time is read as UTC whatever the zone field says.
    The session must be in UTC (see ``eventlens.session.use_utc``). ``keep``
    names other columns of ``lines`` to carry along.
    """
    parts = F.split(F.col(line_col), " ", -1)
    time_text = F.get(parts, 3)
    shape_ok = time_text.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    ts = F.when(shape_ok, F.try_to_timestamp(time_text, F.lit(ACCESS_TIME_PATTERN)))
    reason = F.when(F.size(parts) < 7, F.lit("fewer than 7 fields")).when(ts.isNull(), F.lit("bad time"))
    return lines.select(
        *keep,
        F.col(line_col).alias("line"),
        F.get(parts, 0).alias("ip"),
        F.get(parts, 1).alias("user_id"),
        ts.alias("ts"),
        F.get(parts, 5).alias("method"),
        F.get(parts, 6).alias("url"),
        reason.alias("reason"),
    )


def valid_rows(annotated: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose line passed every check, with the typed columns only."""
    return annotated.filter(F.col("reason").isNull()).select(*columns)


def rejected_rows(annotated: DataFrame, source: str | Column) -> DataFrame:
    """Rejected lines as (source, line, reason)."""
    src = F.lit(source) if isinstance(source, str) else source
    return annotated.filter(F.col("reason").isNotNull()).select(
        src.alias("source"), "line", "reason"
    )


def _on_error(annotated: DataFrame, columns: list[str], on_error: str) -> DataFrame:
    if on_error == "drop":
        return valid_rows(annotated, columns)
    if on_error == "keep":
        return annotated.select(*columns, "line", "reason")
    if on_error == "fail":
        failed = F.raise_error(F.concat(F.lit("malformed line ("), F.col("reason"), F.lit("): "), F.col("line")))
        return annotated.select(
            *[F.when(F.col("reason").isNull(), F.col(c)).otherwise(failed.cast(annotated.schema[c].dataType))
              .alias(c) for c in columns])
    raise ValueError(f"on_error must be 'drop', 'keep' or 'fail', not {on_error!r}")


def parse_feed(lines: DataFrame, feed: str, on_error: str = "drop") -> DataFrame:
    """Typed rows of one feed; ``lines`` may hold other feeds, which are skipped.

    ``on_error``: "drop" skips rejected lines (quarantine them with
    ``rejected_rows``), "keep" returns every line with its ``reason``, "fail"
    stops the job at the first rejected line.
    """
    if "feed" in lines.columns:
        lines = lines.filter(F.col("feed") == feed)
    return _on_error(annotate_feed(lines, feed), feed_columns(feed), on_error)


def parse_access_log(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed requests of an access log; ``on_error`` as in ``parse_feed``."""
    return _on_error(annotate_access_log(lines), ACCESS_COLUMNS, on_error)


def feed_rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines of every CSV feed in a (feed, line) frame, with the feed as source.

    One scan: each line is checked by the parser of its own feed. Lines of an
    unknown feed are rejected as such.
    """
    case = None
    for feed, layout in FEED_LAYOUTS.items():
        r = _reason_expr(layout)
        case = F.when(F.col("feed") == feed, r) if case is None else case.when(F.col("feed") == feed, r)
    case = case.otherwise(F.lit("unknown feed"))
    return (
        lines.select("feed", "line", case.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .select(F.col("feed").alias("source"), "line", "reason")
    )


def _reason_expr(layout: list[tuple[str, str]], line_col: str = "line") -> Column:
    parts = F.split(F.col(line_col), ",", -1)
    n = len(layout)
    reason = F.when(F.size(parts) < n, F.lit(f"fewer than {n} fields"))
    for i, (name, kind) in enumerate(layout):
        if kind == "opt":
            continue
        reason = reason.when(_typed(trim_spaces(F.get(parts, i)), kind).isNull(), F.lit(f"bad {name}"))
    return reason


def access_rejects(lines: DataFrame) -> DataFrame:
    """Rejected access-log lines with source 'access'."""
    return rejected_rows(annotate_access_log(lines), "access")
