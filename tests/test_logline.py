"""Permissive and strict reading of single log lines, edge cases included."""

from __future__ import annotations

import datetime
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows

from quarry.functions import logline
from quarry.functions import weblog as wl
from quarry.functions.weblog import ipv4_network
from quarry.plans import access_log as al
from quarry.plans import traffic
from quarry.plans.access_log_sql import PARSED_REQUESTS_SQL

# Made-up log lines for the test; addresses are documentation ranges.
EDGE_LINES = [
    '192.0.2.1 - - [05/Mar/2024:01:10:00 +0330] "GET /a?x=1 HTTP/1.1" 200 512 "-" "UA/1"',
    '192.0.2.1 - - [05/Mar/2024:01:10:01 +0000] "HEAD /a HTTP/1.1" 304 - "-" "UA/1"',
    '192.0.2.2 - bob [05/Mar/2024:02:00:00 +0000] "GET /b HTTP/1.0" 404 7',
    '2001:db8::1 - - [05/Mar/2024:03:00:00 -0800] "GET /big HTTP/2.0" 200 3000000000 "-" "UA/2"',
    '192.0.2.3 - - [05/Mar/2024:04:00:00 +0000] "POST /c HTTP/1.1" 500 9 "-" "say \\"hi\\"" "-"',
    '192.0.2.4 - - [31/Feb/2024:04:00:00 +0000] "GET /d HTTP/1.1" 200 1 "-" "UA/1"',
    '192.0.2.5 - - [05/Mar/2024:05:00:00 +0000] "-" 400 0 "-" "-"',
    "garbage",
    "",
    '192.0.2.6 - - [05/Mar/2024:06:00:00 +0000] "GET /e HTTP/1.1" 200 10 "-" "UA/3"\r',
    '192.0.2.7 - - [05/Mrz/2024:06:00:00 +0000] "GET /f HTTP/1.1" 200 10 "-" "UA/3"',
    '192.0.2.8 - - [05/Mar/24:06:00:00 +0000] "GET /g HTTP/1.1" 200 10 "-" "UA/3"',
    '192.0.2.9 - - [05/Mar/2024:06:00:00 +0000] "GET /search?q=a b HTTP/1.1" 200 10 "-" "UA/3"',
    '192.0.2.10 - - [05/Mar/2024:06:00:00 +0000] "GET /h HTTP/1.1" 200 99999999999999999999 "-" "UA/3"',
    '192.0.2.11 - - [05/Mar/2024:06:00:00 +0000] "\\x16\\x03\\x01" 400 157 "-" "-"',
    '192.0.2.12 - - [05/Mar/2024:06:00:00 +0000] "GET /i HTTP/1.1" 200 10 "https://r.example.com/" "UA/4',
]

_START = '192.0.2.1 - - [05/Mar/2024:01:10:00 +0000] "GET /a HTTP/1.1" 200 5'
# Made-up lines with the first part that breaks the strict rule, None for valid ones.
JUDGED_LINES = [
    (_START, None),
    (_START + " \t\r", None),
    (_START + ' "-" "UA"', None),
    (_START + ' "-" "UA" more "of it', None),
    (_START + ' "https://r.example.com/\\"x\\"" "say \\"hi\\""', None),
    (_START.replace("/a ", '/a\\"b '), None),
    (_START.replace("/a ", "/a\\ "), None),
    (None, "empty"),
    ("", "empty"),
    (" \t\u00a0\r", "empty"),
    ("garbage", "client"),
    ("192.0.2.1  - -" + _START[13:], "client"),
    ("GET / HTTP/1.1", "timestamp"),
    (_START.replace("05/Mar", "31/Feb"), "timestamp"),
    (_START.replace(":01:", ":25:"), "timestamp"),
    (_START.replace("] ", "]"), "request"),
    (_START.replace("GET /a HTTP/1.1", "-"), "request"),
    (_START.replace("/a", "/a b"), "request"),
    (_START.replace("/a", '/a"b'), "request"),
    (_START.replace('1.1"', '1.1\\"'), "request"),
    (_START.replace("200", "20"), "response"),
    (_START + "x", "response"),
    (_START[:-2], "response"),
    (_START + " junk", "ending"),
    (_START + ' "https://r.exam', "ending"),
    (_START + ' "https://r.example.com/"', "ending"),
    (_START + ' "-" "Mozilla/5', "ending"),
    (_START + ' "-" "Mozilla\\"', "ending"),
    (_START + ' "-" "UA"more', "ending"),
]

UTC = datetime.timezone.utc
FIELDS = ["ip", "timestamp", "method", "url", "status", "bytes", "referer", "user_agent", "valid"]


def _ts(*args, tz=0):
    local = datetime.datetime(*args, tzinfo=datetime.timezone(datetime.timedelta(hours=tz)))
    return local.astimezone(UTC).replace(tzinfo=None)


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(v, "f", i + 1) for i, v in enumerate(EDGE_LINES)]
    lines = spark.createDataFrame(rows, "value string, log_file string, line_no bigint")
    out = logline.parse_lines_with_validity(lines, keep=("line_no",)).orderBy("line_no").collect()
    return {r["line_no"]: r for r in out}


def test_offset_crossing_midnight(parsed):
    r = parsed[1]
    assert r["timestamp"] == datetime.datetime(2024, 3, 4, 21, 40, 0)
    assert (r["method"], r["url"], r["status"], r["bytes"]) == ("GET", "/a?x=1", 200, 512)
    assert (r["referer"], r["user_agent"]) == ("-", "UA/1")
    assert r["valid"]


def test_dash_bytes(parsed):
    r = parsed[2]
    assert r["bytes"] is None and r["user_agent"] == "UA/1" and r["status"] == 304
    assert r["valid"]


def test_common_format_line(parsed):
    r = parsed[3]
    assert r["referer"] is None and r["user_agent"] is None and r["bytes"] == 7
    assert r["valid"]


def test_ipv6_and_large_body(parsed):
    r = parsed[4]
    assert r["ip"] == "2001:db8::1" and r["bytes"] == 3_000_000_000
    assert r["timestamp"] == _ts(2024, 3, 5, 3, 0, 0, tz=-8)
    assert r["valid"]


def test_escaped_quotes_and_extra_field(parsed):
    r = parsed[5]
    assert r["user_agent"] == 'say \\"hi\\"'
    assert r["valid"]


def test_impossible_date(parsed):
    r = parsed[6]
    assert r["timestamp"] is None and r["url"] == "/d" and r["status"] == 200
    assert not r["valid"]


def test_dash_request(parsed):
    r = parsed[7]
    assert r["method"] is None and r["url"] is None and r["status"] == 400
    assert not r["valid"]


def test_junk_and_empty(parsed):
    junk, empty = parsed[8], parsed[9]
    assert junk["ip"] == "garbage"
    assert all(junk[c] is None for c in logline.REQUEST_COLUMNS if c != "ip")
    assert all(empty[c] is None for c in logline.REQUEST_COLUMNS)
    assert not junk["valid"] and not empty["valid"]


def test_trailing_carriage_return_ignored(parsed):
    r = parsed[10]
    assert r["user_agent"] == "UA/3" and r["valid"]


def test_unknown_month_and_short_year(parsed):
    assert parsed[11]["timestamp"] is None and not parsed[11]["valid"]
    assert parsed[12]["timestamp"] is None and not parsed[12]["valid"]


def test_space_inside_url_splits_tokens(parsed):
    r = parsed[13]
    assert r["url"] == "/search?q=a" and r["status"] == 200
    assert not r["valid"]


def test_bytes_beyond_64_bits(parsed):
    r = parsed[14]
    assert r["bytes"] is None and r["status"] == 200 and r["valid"]


def test_tls_noise_request(parsed):
    r = parsed[15]
    assert r["method"] == "\\x16\\x03\\x01" and r["url"] is None
    assert not r["valid"]


def test_unclosed_user_agent(parsed):
    r = parsed[16]
    assert r["referer"] == "https://r.example.com/" and r["user_agent"] is None


def test_timestamp_independent_of_session_zone(spark):
    line = EDGE_LINES[0]
    df = spark.createDataFrame([(line,)], "value string")
    before = df.select(F.unix_micros(logline.log_timestamp(F.col("value")))).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = df.select(F.unix_micros(logline.log_timestamp(F.col("value")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_the_first_broken_part_is_named(spark):
    rows = [(i, v) for i, (v, _) in enumerate(JUDGED_LINES)]
    value = F.col("value")
    judged = spark.createDataFrame(rows, "i int, value string").select(
        "i", logline.reject_reason(value).alias("reason"), logline.strict_valid(value).alias("valid")
    )
    found = {r["i"]: (r["reason"], r["valid"]) for r in judged.collect()}
    for i, (line, reason) in enumerate(JUDGED_LINES):
        assert found[i] == (reason, reason is None), line


def test_strict_equals_permissive_on_valid_rows(spark):
    rows = [(v, "f", i + 1, datetime.datetime(2024, 3, 6)) for i, v in enumerate(EDGE_LINES)]
    lines = spark.createDataFrame(rows, "value string, log_file string, line_no bigint, arrived_at timestamp")
    strict = al.strict(lines)
    permissive = al.parse(lines)
    valid_ids = [r["line_no"] for r in strict.select("line_no").collect()]
    assert sorted(valid_ids) == [1, 2, 3, 4, 5, 10, 14]
    assert strict.exceptAll(permissive).count() == 0
    assert al.rejects(lines).count() + strict.count() == len(EDGE_LINES)


def test_render_then_parse_round_trip(spark):
    """Typed requests rendered as combined-format lines parse back to the same values."""
    rng = random.Random(8)
    # Made-up requests with odd but legal values: IPv6, big bodies, '-' bytes,
    # escaped quotes in agents, query strings, offsets on both sides of UTC.
    rows = []
    for i in range(400):
        ts = datetime.datetime(2024, 3, 4) + datetime.timedelta(seconds=rng.randint(0, 14 * 86400))
        rows.append(
            (
                i,
                rng.choice(["10.0.0.1", "2001:db8::7", "192.0.2.44", "203.0.113.9"]),
                ts,
                rng.choice([0, 60, 210, -480, -420]),
                rng.choice(["GET", "POST", "HEAD", "PUT"]),
                rng.choice(["/", "/a?x=1&y=2", "/img/p/1.jpg", "/caf%C3%A9"]),
                rng.choice([200, 301, 404, 500]),
                rng.choice([None, 0, 17, 3_000_000_000]),
                rng.choice(["-", "https://shop.example.com/cart"]),
                rng.choice(["UA/1", 'say \\"hi\\"', "Mozilla/5.0 (X11; Linux)"]),
            )
        )
    schema = (
        "line_no long, ip string, ts timestamp, offset int, method string, url string, status int, "
        "bytes long, referer string, user_agent string"
    )
    typed = spark.createDataFrame(rows, schema)
    # The session zone is UTC, so formatting instant + offset prints local wall time.
    local = F.timestamp_micros(F.unix_micros("ts") + F.col("offset").cast("bigint") * F.lit(60_000_000))
    off = F.abs(F.col("offset"))
    zone = F.concat(
        F.when(F.col("offset") < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad((off / 60).cast("int").cast("string"), 2, "0"),
        F.lpad((off % 60).cast("string"), 2, "0"),
    )
    line = F.concat(
        F.col("ip"), F.lit(" - - ["), F.date_format(local, "dd/MMM/yyyy:HH:mm:ss"), F.lit(" "), zone,
        F.lit('] "'), F.col("method"), F.lit(" "), F.col("url"), F.lit(' HTTP/1.1" '),
        F.col("status").cast("string"), F.lit(" "), F.coalesce(F.col("bytes").cast("string"), F.lit("-")),
        F.lit(' "'), F.col("referer"), F.lit('" "'), F.col("user_agent"), F.lit('"'),
    )
    lines = typed.select("line_no", line.alias("value"))
    parsed = logline.parse_lines_with_validity(lines, keep=("line_no",)).alias("p")
    joined = parsed.join(typed.alias("t"), "line_no")
    fields = ["ip", "method", "url", "status", "bytes", "referer", "user_agent"]
    checks = [F.col(f"p.{c}").eqNullSafe(F.col(f"t.{c}")).alias(c) for c in fields]
    checks.append((F.col("p.timestamp") == F.col("t.ts")).alias("timestamp"))
    result = joined.select(F.col("p.valid").alias("valid"), *checks)
    assert result.count() == len(rows)
    for c in result.columns:
        assert result.filter(~F.col(c)).count() == 0, c


def test_reports_on_an_empty_log(spark):
    empty = spark.createDataFrame([], "value string, log_file string, line_no bigint, arrived_at timestamp")
    requests = al.parse(empty)
    for report in (traffic.methods, traffic.top_ips, traffic.hourly_traffic, traffic.top_urls_daily,
                   traffic.daily_traffic, traffic.traffic_anomalies, traffic.bytes_quantiles_approx):
        assert report(requests).count() == 0
    counts = al.row_counts(empty).first()
    assert (counts["total_rows"], counts["valid_rows"], counts["rejected_rows"], counts["distinct_lines"]) == (0, 0, 0, 0)


def test_ipv4_network_rule(spark):
    # Made-up addresses, valid and not.
    cases = {
        "10.1.2.3": "10.1.2.0/24",
        "0010.1.2.3": "0010.1.2.0/24",
        "255.255.255.255": "255.255.255.0/24",
        "256.1.2.3": None,
        "1.2.3": None,
        "1.2.3.4.5": None,
        "+1.2.3.4": None,
        "2001:db8::1": None,
        "99999999999.1.1.1": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "ip string")
    got = {r["ip"]: r["n"] for r in df.select("ip", ipv4_network(F.col("ip")).alias("n")).collect()}
    assert got == cases


def _mutated_lines(seed: int, count: int) -> list[str]:
    """Made-up log lines: well-formed shapes with random insertions, deletions,
    cuts and trailing white space."""
    rng = random.Random(seed)
    pieces = ['"', "\\", " ", "\t", "\r", "\x0b", "\x85", " ", "\xa0", "-", "[", "]", "\x00", "�", "é", "%"]

    def shaped() -> str:
        ts = rng.choice(["05/Mar/2024:01:10:00 +0330", "31/Feb/2024:04:00:00 +0000", "05/Mrz/2024:01:00:00 +0000",
                         "05/Mar/24:06:00:00 +0000", "29/Feb/2024:23:59:59 -0800"])
        req = rng.choice(["GET /a?x=1 HTTP/1.1", "-", "GET /a b HTTP/1.1", "\\x16\\x03", "GET", "", 'POST /c\\"d HTTP/1.1'])
        tail = rng.choice(["", ' "-" "UA/1"', ' "r" "say \\"hi\\""', ' "r" "ua" "-"', ' "r"', ' "r" "ua', " extra"])
        size = rng.choice(["512", "-", "3000000000", "99999999999999999999", ""])
        status = rng.choice(["200", "404", "20", "2000"])
        ip = rng.choice(["192.0.2.1", "2001:db8::1", "", "x"])
        return f'{ip} - {rng.choice(["-", "bob"])} [{ts}] "{req}" {status} {size}{tail}'

    out = []
    for _ in range(count):
        chars = list(shaped())
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(chars))
            op = rng.random()
            if op < 0.4:
                chars.insert(pos, rng.choice(pieces))
            elif op < 0.7 and chars:
                del chars[min(pos, len(chars) - 1)]
            else:
                chars = chars[:pos]
        out.append("".join(chars) + rng.choice(["", "\r", " ", "\t"]))
    return out


def test_parse_agrees_with_reference_sql_on_mutated_lines(spark, scratch_dir):
    lines = _mutated_lines(7, 3000)
    rows = [(v, "f", i, datetime.datetime(2024, 3, 6)) for i, v in enumerate(lines)]
    path = os.path.join(scratch_dir, "access_log.parquet")
    spark.createDataFrame(rows, "value string, log_file string, line_no bigint, arrived_at timestamp").write.parquet(path)
    table = spark.read.parquet(path)
    marked = table.select("line_no", logline.strict_valid(F.col("value")).alias("valid"))
    spark_rows = al.parse(table).join(marked, "line_no").select("line_no", *FIELDS).collect()
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    con.sql(f"CREATE VIEW access_log AS SELECT * FROM read_parquet('{path}/*.parquet')")
    sql_rows = con.sql(f"SELECT line_no, {', '.join(FIELDS)} FROM ({PARSED_REQUESTS_SQL})").fetchall()
    assert_same_rows(spark_rows, sql_rows)


def test_url_parts_agree_with_sql_on_random_strings(spark, scratch_dir):
    # Made-up URL-like strings built from scheme, host, port, path and query pieces.
    rng = random.Random(5)
    bits = ["https://", "http://", "://", ":", "/", "?", "#", "shop.example.com", "Shop.Example.COM", "a", ".",
            "b.jpg", ".JPG", "x=1", "&", " ", "\r", ":8080", "é", "..", "1", "255", "256", "010"]
    values = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 6))) for _ in range(5000)]
    path = os.path.join(scratch_dir, "urls")
    spark.createDataFrame([(v,) for v in values], "s string").write.parquet(path)
    s = F.col("s")
    got = spark.read.parquet(path).select(
        "s", wl.referer_host(s), wl.referer_path(s), wl.url_path(s), wl.file_extension(s), wl.ipv4_network(s)
    ).collect()
    con = duckdb.connect()
    con.sql(f"CREATE VIEW x AS SELECT * FROM read_parquet('{path}/*.parquet')")
    want = con.sql(r"""
        SELECT s,
          CASE WHEN strpos(s, '://') > 0
               THEN NULLIF(lower(regexp_extract(substr(s, strpos(s, '://') + 3), '^([^/?#:]*)', 1)), '') END,
          COALESCE(NULLIF(CASE WHEN strpos(s, '://') > 0
               THEN regexp_extract(substr(s, strpos(s, '://') + 3), '^[^/?#:]*([^?#]*)', 1) ELSE '' END, ''), '/'),
          split_part(s, '?', 1),
          CASE WHEN regexp_matches(regexp_extract(split_part(s, '?', 1), '([^/]*)$', 1), '\.[^.]+$')
               THEN lower(regexp_extract(regexp_extract(split_part(s, '?', 1), '([^/]*)$', 1), '\.([^.]+)$', 1))
               ELSE '(none)' END,
          CASE WHEN regexp_full_match(s, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
                AND TRY_CAST(split_part(s, '.', 1) AS INTEGER) <= 255 AND TRY_CAST(split_part(s, '.', 2) AS INTEGER) <= 255
                AND TRY_CAST(split_part(s, '.', 3) AS INTEGER) <= 255 AND TRY_CAST(split_part(s, '.', 4) AS INTEGER) <= 255
               THEN regexp_extract(s, '^([0-9]+\.[0-9]+\.[0-9]+)\.', 1) || '.0/24' END
        FROM x""").fetchall()
    assert_same_rows(got, want)
