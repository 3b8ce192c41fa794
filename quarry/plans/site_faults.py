"""Requests for pages that are not there: scanners that probe the site, and broken links on its own pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import weblog as wl
from quarry.plans.access_log import parsed_requests
from quarry.plans.behaviour import SITE_HOST
from quarry.staging import stage

#: Answers that say a page is not to be had, and those that say it is gone.
REFUSED, GONE = (403, 404, 410), (404, 410)


def scanner_clients(requests: DataFrame, min_paths: int = 3) -> DataFrame:
    """Clients that asked for at least ``min_paths`` different paths which the site has never served to anyone.

    One row per address: ``missing_paths, missing_requests, requests, first_probe,
    last_probe``.  Requests are first reduced to one row per client and path, and
    only clients that were refused often enough are looked at further.
    """
    tried = stage(
        requests.where("ip IS NOT NULL AND url IS NOT NULL AND status IS NOT NULL")
        .groupBy("ip", wl.url_path(F.col("url")).alias("path"))
        .agg(
            F.count("*").alias("requests"), F.count_if(F.col("status").isin(*REFUSED)).alias("refused"),
            F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
        ),
        "paths-by-client",
    )
    only_refused = F.col("refused") == F.col("requests")
    clients = tried.groupBy("ip").agg(F.sum("requests").alias("all_requests"), F.count_if(only_refused).alias("paths"))
    suspects = clients.where(F.col("paths") >= min_paths).select("ip", "all_requests")
    missing = tried.groupBy("path").agg(F.min(only_refused).alias("missing")).where("missing").select("path")
    probes = tried.where(only_refused).join(suspects, "ip").join(missing, "path", "left_semi")
    found = probes.groupBy("ip").agg(
        F.count("*").alias("missing_paths"), F.sum("requests").alias("missing_requests"),
        F.first("all_requests").alias("requests"), F.min("first").alias("first_probe"), F.max("last").alias("last_probe"),
    )
    return found.where(F.col("missing_paths") >= min_paths)


def broken_links(requests: DataFrame, site_host: str = SITE_HOST) -> DataFrame:
    """Links between the site's pages that led to a missing one, and whether it has been served since.

    One row per pair of pages: ``failures, transitions, clients, last_failed,
    served_since``.  ``served_since`` is null where no failure has a readable time.
    """
    internal = wl.referer_host(F.col("referer")) == site_host
    failed = F.col("status").isin(*GONE)
    asked = stage(
        requests.where("url IS NOT NULL")
        .groupBy(F.when(internal, wl.referer_path(F.col("referer"))).alias("from_path"), wl.url_path(F.col("url")).alias("to_path"), "ip")
        .agg(
            F.count("*").alias("transitions"), F.count_if(failed).alias("failures"),
            F.max(F.when(failed, F.col("timestamp"))).alias("last_failed"),
            F.max(F.when(F.col("status").between(200, 399), F.col("timestamp"))).alias("last_served"),
        ),
        "followed-links",
    )
    # Rows are one per client, so those with a failure count its clients.
    links = asked.where("from_path IS NOT NULL").groupBy("from_path", "to_path").agg(
        F.sum("failures").alias("failures"), F.sum("transitions").alias("transitions"),
        F.count(F.when(F.col("failures") > 0, F.col("ip"))).alias("clients"), F.max("last_failed").alias("last_failed"),
    )
    served = asked.where("last_served IS NOT NULL").groupBy("to_path").agg(F.max("last_served").alias("last_served"))
    since = F.when(F.col("last_failed").isNotNull(), F.coalesce(F.col("last_served") > F.col("last_failed"), F.lit(False)))
    return (
        links.where("failures > 0")
        .join(served, "to_path", "left")
        .select("from_path", "to_path", "failures", "transitions", "clients", "last_failed", since.alias("served_since"))
    )


def log_scanner_clients(spark: SparkSession, root: str) -> DataFrame:
    """Clients probing the site for weak spots: several paths that it has never served."""
    return scanner_clients(parsed_requests(spark, root))


def log_broken_links(spark: SparkSession, root: str) -> DataFrame:
    """Links on the site's own pages that led visitors to a missing page."""
    return broken_links(parsed_requests(spark, root))
