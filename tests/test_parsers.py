"""Line parsers keep exactly the lines that fit the layout, and quarantine the rest."""

from __future__ import annotations

import calendar

from eventlens.sources import parsers


def _epoch(ts):
    return calendar.timegm(ts.timetuple())


def _lines(spark, feed, lines):
    return spark.createDataFrame([(feed, x) for x in lines], "feed string, line string")


def test_behavior_lines(spark):
    lines = [
        "7,42,2,pv,1700000000",
        " 7 , 42 , 2 , pv , 1700000000 ",        # padded fields are trimmed
        "7,42,2,pv,1700000000,extra",            # extra fields are ignored
        "user_id,item_id,category_id,behavior,timestamp",  # header
        "",                                      # blank line
        "7,42,2,pv",                             # too few fields
        "n/a,42,2,pv,1700000000",                # non-numeric id
        "7,42,3000000000,pv,1700000000",         # category beyond int
        "7,42,2,,1700000000",                    # empty behaviour
        "\u00a07,42,2,pv,1700000000",            # leading no-break space breaks the field
        "\ufeff7,42,2,pv,1700000000",            # byte-order mark breaks the field
        "7;42;2;pv;1700000000",                  # wrong separator
        "7,42,2,pv,2023-11-14",                  # date instead of seconds
        "99999999999999999999,42,2,pv,1",        # beyond bigint
        "-7,42,-2,PV,1700000000",                # negative ids and case are kept
    ]
    df = _lines(spark, "behavior", lines)
    ann = parsers.annotate_feed(df, "behavior")
    good = parsers.valid_rows(ann, parsers.feed_columns("behavior")).collect()
    assert [(r.user_id, r.item_id, r.category_id, r.behavior) for r in good] == [
        (7, 42, 2, "pv"), (7, 42, 2, "pv"), (7, 42, 2, "pv"), (-7, 42, -2, "PV")]
    assert all(_epoch(r.ts) == 1700000000 for r in good)
    bad = parsers.rejected_rows(ann, "behavior").collect()
    assert len(bad) + len(good) == len(lines)
    assert {r.reason for r in bad} >= {"fewer than 5 fields", "bad user_id", "bad category_id", "bad behavior", "bad ts"}


def test_optional_fields_become_null(spark):
    orders = parsers.parse_feed(_lines(spark, "order", ["1,create,,100", "1,pay,ab12,105"]), "order").collect()
    assert [(r.event_type, r.tx_id) for r in orders] == [("create", None), ("pay", "ab12")]
    clicks = parsers.parse_feed(_lines(spark, "ad_click", ["1,2,beijing,,100"]), "ad_click").collect()
    assert clicks[0].city is None and clicks[0].province == "beijing"
    logins = parsers.parse_feed(_lines(spark, "login", ["1,,fail,100", "1,10.0.0.1,,100"]), "login").collect()
    assert [(r.ip, r.event_type) for r in logins] == [(None, "fail")]


def test_feed_rejects_checks_each_feed_with_its_own_layout(spark):
    df = _lines(spark, "receipt", ["tx1,wechat,100", "tx1,wechat", ",wechat,100"])
    rows = parsers.feed_rejects(df).collect()
    assert sorted(r.reason for r in rows) == ["bad tx_id", "fewer than 3 fields"]
    assert all(r.source == "receipt" for r in rows)


def test_access_log(spark):
    lines = [
        "10.0.0.1 - - 14/11/2023:22:13:20 +0000 GET /item/42",
        "10.0.0.1 - alice 14/11/2023:22:13:20 +0800 POST /a?b=c extra",   # field 3 and the zone are ignored
        "10.0.0.1 - -  14/11/2023:22:13:20 +0000 GET /x",   # doubled space shifts fields
        "10.0.0.1 - - 31/13/2025:25:61:00 +0000 GET /x",     # impossible date
        "10.0.0.1 - - 29/02/2023:00:00:00 +0000 GET /x",     # no roll-over to March
        "10.0.0.1 - - 4/11/2023:22:13:20 +0000 GET /x",      # one-digit day
        "10.0.0.1 - - 14/11/2023:22:13:20 +0000 GET",        # no URL
    ]
    from eventlens.session import use_utc
    use_utc(spark)
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    good = parsers.parse_access_log(df).collect()
    assert [(r.user_id, r.method, r.url) for r in good] == [("-", "GET", "/item/42"), ("-", "POST", "/a?b=c")]
    assert _epoch(good[0].ts) == 1700000000
    assert parsers.access_rejects(df).count() == 5


def test_on_error_modes(spark):
    import pytest
    df = _lines(spark, "receipt", ["tx1,wechat,100", "tx1,wechat"])
    assert parsers.parse_feed(df, "receipt").count() == 1
    kept = parsers.parse_feed(df, "receipt", on_error="keep").collect()
    assert sorted(r.reason or "" for r in kept) == ["", "fewer than 3 fields"]
    with pytest.raises(Exception, match="malformed line"):
        parsers.parse_feed(df, "receipt", on_error="fail").collect()


def test_read_lines_batch_and_stream(spark, tmp_path):
    from eventlens.sources.tables import read_lines
    folder = tmp_path / "logs"
    folder.mkdir()
    # made-up feed lines for the test
    (folder / "a.log").write_text("7,42,2,pv,1700000000\n8,43,2,buy,1700000001\n")
    batch = read_lines(spark, str(folder))
    assert sorted(r.line for r in batch.collect()) == ["7,42,2,pv,1700000000", "8,43,2,buy,1700000001"]
    stream = read_lines(spark, str(folder), streaming=True)
    assert stream.isStreaming and stream.columns == ["line"]
