"""Traffic reports over parsed requests.

Each report has a core ``f(requests) -> DataFrame`` over the output of
``access_log.parse`` (or any DataFrame with those columns) and a query
``log_*(spark, root)`` that reads and parses the log first.  All time parts are
UTC (or an explicit zone) whatever the session time zone.

Plans: grouped counts are partial + final hash aggregates, so the hot crawler
address is pre-counted in every task; top-k reports plan as
``TakeOrderedAndProject``; per-day top-k filters ``row_number`` and gets a
partial ``WindowGroupLimit`` ahead of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import timeparts as tp
from quarry.functions import weblog as wl
from quarry.operators.ranking import count_by, top_groups, top_k_per_group
from quarry.plans.access_log import parse, parsed_requests
from quarry.sources.tables import read_access_log
from quarry.staging import stage


def rows() -> F.Column:
    """Row count of a group (counts nulls too)."""
    return F.count(F.lit(1))


def _sum_bytes() -> F.Column:
    return F.sum("bytes").cast("bigint")


# ---------------------------------------------------------------- the five classic reports


def methods(requests: DataFrame) -> DataFrame:
    """Requests per exact method (null one group), most first."""
    return count_by(requests, "method", "count")


def status_codes(requests: DataFrame) -> DataFrame:
    """Requests per exact status code (null one group), most first."""
    return count_by(requests, "status", "count")


def top_ips(requests: DataFrame, k: int = 10) -> DataFrame:
    """The k addresses with most requests, with requests and total bytes."""
    return top_groups(
        requests,
        ["ip"],
        [rows().alias("requests"), _sum_bytes().alias("total_bytes")],
        [F.col("requests").desc(), F.col("ip").asc_nulls_first()],
        k,
    )


def hourly_traffic(requests: DataFrame) -> DataFrame:
    """Requests per UTC hour of day, null hour one group, ascending."""
    counted = requests.groupBy(tp.utc_hour(F.col("timestamp")).alias("hour")).agg(rows().alias("requests"))
    return counted.orderBy(F.col("hour").asc_nulls_first())


def hourly_traffic_local(requests: DataFrame, tz: str) -> DataFrame:
    """Requests per wall-clock hour in zone ``tz`` (daylight saving applied)."""
    counted = requests.groupBy(tp.local_hour(F.col("timestamp"), tz).alias("hour")).agg(rows().alias("requests"))
    return counted.orderBy(F.col("hour").asc_nulls_first())


def top_urls(requests: DataFrame, k: int = 10) -> DataFrame:
    """The k most requested exact URLs (null url one group)."""
    return top_groups(
        requests,
        ["url"],
        [rows().alias("hits")],
        [F.col("hits").desc(), F.col("url").asc_nulls_first()],
        k,
    )


# ---------------------------------------------------------------- more rankings


def top_paths(requests: DataFrame, k: int = 10) -> DataFrame:
    """The k most requested paths (query string removed) with distinct URLs behind each."""
    staged = requests.filter(F.col("url").isNotNull()).select(wl.url_path(F.col("url")).alias("path"), "url")
    return top_groups(
        staged,
        ["path"],
        [rows().alias("hits"), F.count_distinct("url").alias("distinct_urls")],
        [F.col("hits").desc(), F.col("path").asc()],
        k,
    )


def top_ips_by_bytes(requests: DataFrame, k: int = 10) -> DataFrame:
    """The k addresses that received the most bytes."""
    return top_groups(
        requests.filter(F.col("ip").isNotNull()),
        ["ip"],
        [_sum_bytes().alias("total_bytes"), rows().alias("requests")],
        [F.col("total_bytes").desc_nulls_last(), F.col("ip").asc()],
        k,
    )


def top_networks(requests: DataFrame, k: int = 10) -> DataFrame:
    """The k IPv4 /24 networks with most requests, with distinct addresses."""
    staged = requests.select(wl.ipv4_network(F.col("ip")).alias("network"), "ip").filter(
        F.col("network").isNotNull()
    )
    return top_groups(
        staged,
        ["network"],
        [rows().alias("requests"), F.count_distinct("ip").alias("clients")],
        [F.col("requests").desc(), F.col("network").asc()],
        k,
    )


def site_search_terms(requests: DataFrame, search_path: str = "/search", k: int = 20) -> DataFrame:
    """The k most frequent terms of the site's own search (``q`` of ``search_path``).

    Terms are URL-decoded (``+`` as a space), trimmed and lower-cased; an empty
    term or a malformed percent encoding is dropped.  Per term: requests and
    distinct clients, most requests first, ties by term.
    """
    url = F.col("url")
    raw = F.regexp_extract(url, r"[?&]q=([^&#]*+)", 1)
    term = F.nullif(F.lower(F.trim(F.try_url_decode(raw))), F.lit(""))
    staged = requests.filter(wl.url_path(url) == F.lit(search_path)).select(term.alias("term"), "ip")
    return top_groups(
        staged.filter(F.col("term").isNotNull()),
        ["term"],
        [rows().alias("requests"), F.count_distinct("ip").alias("distinct_clients")],
        [F.col("requests").desc(), F.col("term").asc()],
        k,
    )


def top_referer_hosts(requests: DataFrame, k: int = 10) -> DataFrame:
    """The k referring hosts sending most requests."""
    staged = requests.select(wl.referer_host(F.col("referer")).alias("referer_host"), "ip").filter(
        F.col("referer_host").isNotNull()
    )
    return top_groups(
        staged,
        ["referer_host"],
        [rows().alias("requests"), F.count_distinct("ip").alias("distinct_clients")],
        [F.col("requests").desc(), F.col("referer_host").asc()],
        k,
    )


def top_user_agents(requests: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent exact user-agent strings with distinct clients."""
    return top_groups(
        requests.filter(F.col("user_agent").isNotNull()),
        ["user_agent"],
        [rows().alias("requests"), F.count_distinct("ip").alias("distinct_clients")],
        [F.col("requests").desc(), F.col("user_agent").asc()],
        k,
    )


def busiest_minutes(requests: DataFrame, k: int = 10) -> DataFrame:
    """The k UTC clock minutes with most requests."""
    staged = requests.filter(F.col("timestamp").isNotNull()).select(
        tp.utc_trunc_minute(F.col("timestamp")).alias("minute"), "ip"
    )
    return top_groups(
        staged,
        ["minute"],
        [rows().alias("requests"), F.count_distinct("ip").alias("distinct_clients")],
        [F.col("requests").desc(), F.col("minute").asc()],
        k,
    )


def top_urls_daily(requests: DataFrame, k: int = 3) -> DataFrame:
    """The k most requested exact URLs of each UTC day."""
    hits = (
        requests.filter(F.col("timestamp").isNotNull() & F.col("url").isNotNull())
        .groupBy(tp.utc_date(F.col("timestamp")).alias("day"), "url")
        .agg(rows().alias("hits"))
    )
    ranked = top_k_per_group(hits, ["day"], [F.col("hits").desc(), F.col("url").asc()], k)
    return ranked.select("day", "rank", "url", "hits")


def top_ips_daily(requests: DataFrame, k: int = 5) -> DataFrame:
    """The k heaviest clients of each UTC day by requests."""
    per_ip = (
        requests.filter(F.col("timestamp").isNotNull() & F.col("ip").isNotNull())
        .groupBy(tp.utc_date(F.col("timestamp")).alias("day"), "ip")
        .agg(rows().alias("requests"), _sum_bytes().alias("total_bytes"))
    )
    ranked = top_k_per_group(per_ip, ["day"], [F.col("requests").desc(), F.col("ip").asc()], k)
    return ranked.select("day", "rank", "ip", "requests", "total_bytes")


# ---------------------------------------------------------------- daily and shape views


def status_classes_daily(requests: DataFrame) -> DataFrame:
    """Requests per UTC day and status class, with the share of that day."""
    counted = requests.groupBy(
        tp.utc_date(F.col("timestamp")).alias("day"), wl.status_class(F.col("status")).alias("status_class")
    ).agg(rows().alias("requests"))
    day_total = F.sum("requests").over(Window.partitionBy("day"))
    return counted.withColumn("share", F.col("requests") / day_total)


def daily_traffic(requests: DataFrame) -> DataFrame:
    """Per UTC day: requests, bytes, distinct clients and server errors."""
    return requests.groupBy(tp.utc_date(F.col("timestamp")).alias("day")).agg(
        rows().alias("requests"),
        _sum_bytes().alias("total_bytes"),
        F.count_distinct("ip").alias("distinct_clients"),
        F.count_if(wl.is_server_error(F.col("status"))).alias("server_errors"),
    )


def method_status_matrix(requests: DataFrame) -> DataFrame:
    """Per method, rows in each status class 1xx-5xx and the rest."""
    status = F.col("status")
    bands = [(f"c{d}xx", d * 100) for d in range(1, 6)]
    aggs = [F.count_if((status >= lo) & (status <= lo + 99)).alias(name) for name, lo in bands]
    aggs.append(F.count_if(status.isNull() | (status < 100) | (status > 599)).alias("c_other"))
    return requests.groupBy("method").agg(*aggs)


def weekday_hour_heatmap(requests: DataFrame) -> DataFrame:
    """Requests per ISO weekday and UTC hour."""
    ts = F.col("timestamp")
    return (
        requests.filter(ts.isNotNull())
        .groupBy(tp.iso_weekday(tp.utc_date(ts)).alias("weekday"), tp.utc_hour(ts).alias("hour"))
        .agg(rows().alias("requests"))
    )


def bot_traffic_share(requests: DataFrame) -> DataFrame:
    """Per UTC day, the share of requests whose user agent names a robot."""
    counted = (
        requests.filter(F.col("timestamp").isNotNull())
        .groupBy(tp.utc_date(F.col("timestamp")).alias("day"))
        .agg(rows().alias("requests"), F.count_if(wl.is_bot_agent(F.col("user_agent"))).alias("bot_requests"))
    )
    return counted.withColumn("bot_share", F.col("bot_requests") / F.col("requests"))


def content_types(requests: DataFrame) -> DataFrame:
    """Requests and bytes per file extension of the requested path."""
    return (
        requests.filter(F.col("url").isNotNull())
        .groupBy(wl.file_extension(F.col("url")).alias("extension"))
        .agg(rows().alias("requests"), _sum_bytes().alias("total_bytes"))
    )


def url_error_rates(requests: DataFrame, min_requests: int = 100) -> DataFrame:
    """Client and server error rates per path with at least ``min_requests``."""
    status = F.col("status")
    per_path = (
        requests.filter(F.col("url").isNotNull() & status.isNotNull())
        .groupBy(wl.url_path(F.col("url")).alias("path"))
        .agg(
            rows().alias("requests"),
            F.count_if(wl.is_client_error(status)).alias("client_errors"),
            F.count_if(wl.is_server_error(status)).alias("server_errors"),
        )
    )
    return per_path.filter(F.col("requests") >= min_requests).withColumn(
        "error_rate", (F.col("client_errors") + F.col("server_errors")) / F.col("requests")
    )


def error_burst_hours(requests: DataFrame, min_errors: int = 5, min_share: float = 0.05) -> DataFrame:
    """UTC hours whose server-error count and share both pass the thresholds."""
    per_hour = (
        requests.filter(F.col("timestamp").isNotNull())
        .groupBy(tp.utc_trunc_hour(F.col("timestamp")).alias("hour_start"))
        .agg(rows().alias("requests"), F.count_if(wl.is_server_error(F.col("status"))).alias("server_errors"))
        .withColumn("error_share", F.col("server_errors") / F.col("requests"))
    )
    return per_hour.filter((F.col("server_errors") >= min_errors) & (F.col("error_share") >= min_share))


def hourly_series(requests: DataFrame) -> DataFrame:
    """Requests per UTC clock hour over every hour of the covered dates (0 where none).

    The hours are a distributed range between the first and the last date, so
    one line with a far-off date makes many rows but no long task.
    """
    ts = F.col("timestamp")
    # One row per hour, read twice (span and join).
    counts = stage(
        requests.filter(ts.isNotNull())
        .groupBy(tp.utc_trunc_hour(ts).alias("hour_start"))
        .agg(rows().alias("requests")),
        "hourly-counts",
    )
    day = F.unix_date(tp.utc_date(F.col("hour_start")))
    span = counts.agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
    hours = (0, 0) if span["first"] is None else (span["first"] * 24, (span["last"] + 1) * 24)
    grid = requests.sparkSession.range(*hours).select(
        F.timestamp_micros(F.col("id") * F.lit(3_600_000_000)).alias("hour_start")
    )
    return grid.join(counts, "hour_start", "left").select(
        "hour_start", F.coalesce(F.col("requests"), F.lit(0)).cast("bigint").alias("requests")
    )


def traffic_anomalies(requests: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """UTC hours whose request count departs more than ``z_limit`` standard
    deviations from the mean of the same hour of day."""
    series = hourly_series(requests).withColumn("h", tp.utc_hour(F.col("hour_start")))
    # One row for each of the 24 hours of day.
    usual = series.groupBy("h").agg(
        F.avg("requests").alias("mean_requests"), F.stddev_pop("requests").alias("std_requests")
    )
    scored = series.join(F.broadcast(usual), "h").withColumn(
        "z_score", (F.col("requests") - F.col("mean_requests")) / F.col("std_requests")
    )
    return scored.filter((F.col("std_requests") > 0) & (F.abs(F.col("z_score")) > z_limit)).select(
        "hour_start", "requests", "mean_requests", "std_requests", "z_score"
    )


def traffic_forecast(requests: DataFrame, history_days: int = 7) -> DataFrame:
    """Next-day hourly request forecast.

    For each hour of day, the forecast is the mean of that hour over the last
    ``history_days`` observed days, with a band of +-1.96 standard deviations
    (floored at 0).  The forecast day is the day after the last observed date.
    """
    series = hourly_series(requests).withColumn("day", tp.utc_date(F.col("hour_start")))
    last_day = series.agg(F.max("day").alias("day")).first()["day"]
    series = series.withColumn("last_day", F.lit(last_day).cast("date"))
    recent = series.filter(F.col("day") > F.date_sub(F.col("last_day"), history_days))
    per_hour = recent.groupBy(tp.utc_hour(F.col("hour_start")).alias("hour"), "last_day").agg(
        F.avg("requests").alias("forecast_requests"),
        F.stddev_pop("requests").alias("sd"),
        F.count_distinct("day").alias("history_days"),
    )
    next_day = F.date_add(F.col("last_day"), 1)
    return per_hour.select(
        F.timestamp_micros(
            (F.unix_date(next_day).cast("bigint") * 24 + F.col("hour")) * F.lit(3_600_000_000)
        ).alias("hour_start"),
        "hour",
        "forecast_requests",
        F.greatest(F.col("forecast_requests") - 1.96 * F.col("sd"), F.lit(0.0)).alias("lower_requests"),
        (F.col("forecast_requests") + 1.96 * F.col("sd")).alias("upper_requests"),
        "history_days",
    ).orderBy("hour_start")


def new_vs_returning_daily(requests: DataFrame) -> DataFrame:
    """Per UTC day: active clients, those seen for the first time, and returning ones.

    Works on distinct (day, ip) pairs, so a hot client contributes one row per
    day, not one per request.
    """
    pairs = (
        requests.filter(F.col("ip").isNotNull() & F.col("timestamp").isNotNull())
        .select(tp.utc_date(F.col("timestamp")).alias("day"), "ip")
        .distinct()
    )
    first = pairs.withColumn("first_day", F.min("day").over(Window.partitionBy("ip")))
    return (
        first.groupBy("day")
        .agg(
            rows().alias("active_clients"),
            F.count_if(F.col("day") == F.col("first_day")).alias("new_clients"),
        )
        .withColumn("returning_clients", F.col("active_clients") - F.col("new_clients"))
    )


def distinct_clients_daily_approx(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact requests and a HyperLogLog++ estimate of distinct clients."""
    return (
        requests.filter(F.col("ip").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(tp.utc_date(F.col("timestamp")).alias("day"))
        .agg(rows().alias("requests"), F.approx_count_distinct("ip", rsd).alias("approx_clients"))
    )


def bytes_quantiles_approx(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per status class: rows and approximate 50th / 90th / 99th percentile of bytes."""
    staged = requests.select(wl.status_class(F.col("status")).alias("status_class"), "bytes").filter(
        F.col("status_class").isNotNull() & F.col("bytes").isNotNull()
    )
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    return (
        staged.groupBy("status_class")
        .agg(rows().alias("rows"), q.alias("q"))
        .select(
            "status_class",
            "rows",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def sample_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each raw line kept independently with probability ``fraction``, parsed and tagged by status class.

    Only the kept lines are parsed.
    """
    stratum = F.coalesce(wl.status_class(F.col("status")), F.lit("other"))
    return parse(lines.filter(F.rand(seed) < fraction)).select(
        stratum.alias("stratum"), "log_file", "line_no", "ip", "timestamp", "status", "url"
    )


# ---------------------------------------------------------------- queries


def log_methods(spark: SparkSession, root: str) -> DataFrame:
    """Requests per HTTP method, most frequent first."""
    return methods(parsed_requests(spark, root))


def log_status_codes(spark: SparkSession, root: str) -> DataFrame:
    """Requests per exact status code, most frequent first."""
    return status_codes(parsed_requests(spark, root))


def log_top_ips(spark: SparkSession, root: str) -> DataFrame:
    """Ten clients with most requests, with their bytes."""
    return top_ips(parsed_requests(spark, root))


def log_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Requests per UTC hour of day."""
    return hourly_traffic(parsed_requests(spark, root))


def log_hourly_traffic_tz(spark: SparkSession, root: str, tz: str = "America/Los_Angeles") -> DataFrame:
    """Requests per local hour of day in ``tz``."""
    return hourly_traffic_local(parsed_requests(spark, root), tz)


def log_top_urls(spark: SparkSession, root: str) -> DataFrame:
    """Ten most requested exact URLs."""
    return top_urls(parsed_requests(spark, root))


def log_top_paths(spark: SparkSession, root: str) -> DataFrame:
    """Ten most requested paths without query strings."""
    return top_paths(parsed_requests(spark, root))


def log_top_ips_by_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Ten clients that received the most bytes."""
    return top_ips_by_bytes(parsed_requests(spark, root))


def log_status_classes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Requests per UTC day and status class with daily share."""
    return status_classes_daily(parsed_requests(spark, root))


def log_daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Daily requests, bytes, clients and server errors."""
    return daily_traffic(parsed_requests(spark, root))


def log_busiest_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Ten busiest UTC minutes."""
    return busiest_minutes(parsed_requests(spark, root))


def log_method_status_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per method: requests in each status class 1xx-5xx and the rest."""
    return method_status_matrix(parsed_requests(spark, root))


def log_weekday_hour_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Requests by ISO weekday and UTC hour."""
    return weekday_hour_heatmap(parsed_requests(spark, root))


def log_top_urls_daily(spark: SparkSession, root: str) -> DataFrame:
    """Three most requested URLs of each UTC day."""
    return top_urls_daily(parsed_requests(spark, root))


def log_top_ips_daily(spark: SparkSession, root: str) -> DataFrame:
    """Five heaviest clients of each UTC day."""
    return top_ips_daily(parsed_requests(spark, root))


def log_top_networks(spark: SparkSession, root: str) -> DataFrame:
    """Ten busiest IPv4 /24 networks."""
    return top_networks(parsed_requests(spark, root))


def log_traffic_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Hours far from the usual volume of their hour of day."""
    return traffic_anomalies(parsed_requests(spark, root))


def log_error_burst_hours(spark: SparkSession, root: str) -> DataFrame:
    """UTC hours with an unusual share of server errors."""
    return error_burst_hours(parsed_requests(spark, root))


def log_content_types(spark: SparkSession, root: str) -> DataFrame:
    """Requests and bytes by file extension."""
    return content_types(parsed_requests(spark, root))


def log_url_error_rates(spark: SparkSession, root: str) -> DataFrame:
    """Error rates of paths with at least 100 requests."""
    return url_error_rates(parsed_requests(spark, root))


def log_top_referer_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Ten referring hosts sending most requests."""
    return top_referer_hosts(parsed_requests(spark, root))


def log_site_search_terms(spark: SparkSession, root: str) -> DataFrame:
    """Twenty most frequent site-search terms, with requests and distinct clients."""
    return site_search_terms(parsed_requests(spark, root))


def log_top_user_agents(spark: SparkSession, root: str) -> DataFrame:
    """Ten most frequent user agents."""
    return top_user_agents(parsed_requests(spark, root))


def log_bot_traffic_share(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of self-declared robot requests."""
    return bot_traffic_share(parsed_requests(spark, root))


def log_new_vs_returning_daily(spark: SparkSession, root: str) -> DataFrame:
    """New and returning clients per UTC day."""
    return new_vs_returning_daily(parsed_requests(spark, root))


def log_distinct_clients_daily_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct clients per UTC day."""
    return distinct_clients_daily_approx(parsed_requests(spark, root))


def log_bytes_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate response-size percentiles per status class."""
    return bytes_quantiles_approx(parsed_requests(spark, root))


def log_sample_lines(spark: SparkSession, root: str) -> DataFrame:
    """One percent Bernoulli sample of parsed requests, tagged by status class."""
    return sample_lines(read_access_log(spark, root))


def log_hourly_series(spark: SparkSession, root: str) -> DataFrame:
    """Requests per UTC clock hour over every hour of the covered dates, zero-filled."""
    return hourly_series(parsed_requests(spark, root))


def log_traffic_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-day hourly request forecast from the observed series."""
    return traffic_forecast(parsed_requests(spark, root))
