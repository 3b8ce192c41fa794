"""What visitors do within a visit: the way to the checkout, where buyers came from, and pages read together.

Visits are the sessions of ``quarry.plans.behaviour``.  Requests are grouped by
client and short time bucket before they are numbered, so that no task holds the
history of one client.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import weblog as wl
from quarry.functions.timeparts import utc_date
from quarry.operators.lookup import look_up
from quarry.operators.ranking import top_k_per_group
from quarry.operators.sessions import number_sessions, time_bucket
from quarry.plans.access_log import parsed_requests
from quarry.plans.behaviour import SITE_HOST
from quarry.staging import stage

VISIT = ["ip", "session_index"]


def shop_steps(path: Column) -> dict[str, Column]:
    """The steps of a purchase, in order; a path belongs to one at most."""
    return {"product": path.startswith("/product/"), "cart": path == "/cart", "checkout": path == "/checkout"}


def visit_funnel(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per UTC day of the visits' start: all visits, those that reach each step, and the share that reach the last.

    Only answered requests (status 200 to 399) count for steps.  A step is reached
    at its earliest request that is not before the step ahead of it was reached.

    Each step is one aggregate over its own requests, which are reduced to their
    distinct times first; other requests only tell when a visit begins.
    """
    steps = shop_steps(wl.url_path(F.col("url")))
    number = F.lit(0)
    for i, (_, matches) in enumerate(steps.items(), start=1):
        number = F.when(matches & F.col("status").between(200, 399), i).otherwise(number)
    timed = requests.where("ip IS NOT NULL AND timestamp IS NOT NULL").select("ip", "timestamp", F.coalesce(number, F.lit(0)).alias("step"))
    events = stage(
        timed.groupBy(
            "ip", time_bucket(F.col("timestamp"), gap_seconds).alias("bucket"), "step",
            F.when(F.col("step") > 1, F.col("timestamp")).alias("at"),
        ).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")),
        "funnel-events",
    )
    events = stage(events.join(number_sessions(events, "ip", gap_seconds), ["ip", "bucket"]).drop("bucket", "at"), "funnel-visits")
    first, *later = steps
    reached = events.groupBy(*VISIT).agg(
        utc_date(F.min("first")).alias("day"), F.min(F.when(F.col("step") == 1, F.col("first"))).alias(first)
    )
    before = first
    for i, step in enumerate(later, start=2):
        ahead = reached.where(F.col(before).isNotNull()).select(*VISIT, F.col(before).alias("since"))
        found = events.where(F.col("step") == i).join(ahead, VISIT).where("first >= since")
        reached = reached.join(found.groupBy(*VISIT).agg(F.min("first").alias(step)), VISIT, "left")
        before = step
    counts = reached.groupBy("day").agg(
        F.count("*").alias("visits"), *[F.count(step).alias(f"{step}_visits") for step in steps]
    )
    return counts.withColumn("conversion", F.col(f"{before}_visits") / F.col("visits"))


def order_sources(requests: DataFrame, site_host: str = SITE_HOST, gap_seconds: int = 1800) -> DataFrame:
    """Per outside host that sent visitors: ``visits`` it sent, ``orders`` credited to it, and their ``buyers``.

    A visit is an order from its first answered request for the checkout.  The order
    is credited to the host of the client's latest arrival up to that time, in this
    visit or an earlier one, and to null if there is none.

    A short time bucket has one order of a client at most.  So arrivals in the
    order's own bucket are compared with one time, and of every earlier bucket only
    the last arrival counts; no task sorts a client's whole history.
    """
    host = wl.referer_host(F.col("referer"))
    ordered = shop_steps(wl.url_path(F.col("url")))["checkout"] & F.col("status").between(200, 399)
    timed = requests.where("ip IS NOT NULL AND timestamp IS NOT NULL").select(
        "ip", "timestamp", F.when(host != site_host, host).alias("host"), F.coalesce(ordered, F.lit(False)).alias("ordered")
    )
    exact = F.when(F.col("host").isNotNull() | F.col("ordered"), F.col("timestamp")).alias("at")
    bucket = time_bucket(F.col("timestamp"), gap_seconds).alias("bucket")
    events = stage(
        timed.groupBy("ip", bucket, "host", "ordered", exact).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")),
        "order-events",
    )
    visits = number_sessions(events, "ip", gap_seconds)
    arrivals = events.where("host IS NOT NULL")
    sent = arrivals.select("ip", "bucket", "host").distinct().join(visits, ["ip", "bucket"]).select(*VISIT, "host").distinct()
    orders = events.where("ordered").join(visits, ["ip", "bucket"]).groupBy(*VISIT).agg(F.min("at").alias("ordered_at"))
    orders = stage(orders.withColumn("bucket", time_bucket(F.col("ordered_at"), gap_seconds)), "orders")

    # The latest time wins, and at equal times the least host.
    arrivals = arrivals.groupBy("ip", "bucket", "at").agg(F.min("host").alias("host"))
    latest = F.max(F.struct("at", "host"))
    same = arrivals.join(orders, ["ip", "bucket"]).where("at <= ordered_at").groupBy("ip", "bucket").agg(latest.alias("same"))
    by_client = Window.partitionBy("ip").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = arrivals.groupBy("ip", "bucket").agg(latest.alias("latest")).join(orders, ["ip", "bucket"], "full")
    before = buckets.withColumn("before", F.last("latest", ignorenulls=True).over(by_client)).where("ordered_at IS NOT NULL")
    credited = before.join(same, ["ip", "bucket"], "left").select("ip", F.coalesce("same.host", "before.host").alias("host"))

    none = F.lit(0).cast("long")
    credits = credited.groupBy("host").agg(F.count("*").alias("orders"), F.count_distinct("ip").alias("buyers"))
    both = sent.groupBy("host").agg(F.count("*").alias("visits")).select("host", "visits", none.alias("orders"), none.alias("buyers"))
    both = both.unionByName(credits.withColumn("visits", none))
    return both.groupBy(F.col("host").alias("referer_host")).agg(*[F.sum(c).alias(c) for c in ("visits", "orders", "buyers")])


def related_pages(requests: DataFrame, count: int = 5, least_together: int = 3, gap_seconds: int = 1800) -> DataFrame:
    """For every page the ``count`` others most often read in the same visits, by Jaccard similarity.

    A visit reads a page when the page is served with status 200 and has no file
    extension.  Visits of clients that ever name themselves robots are left out,
    and so are pairs with fewer than ``least_together`` visits in common.

    Pages with fewer visits than that cannot be in such a pair and go first.  Pairs
    are formed visit by visit, and each task adds up its own before the shuffle, so
    a page that nearly every visit reads adds one number per partner and task.
    """
    page = F.when((F.col("status") == 200) & (wl.file_extension(F.col("url")) == "(none)"), wl.url_path(F.col("url")))
    seen = stage(
        requests.where("ip IS NOT NULL AND timestamp IS NOT NULL")
        .select("ip", "timestamp", page.alias("page"), wl.is_bot_agent(F.col("user_agent")).alias("robot"))
        .groupBy("ip", time_bucket(F.col("timestamp"), gap_seconds).alias("bucket"), "page")
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.max("robot").alias("robot")),
        "page-reads",
    )
    people = seen.join(seen.where("robot").select("ip").distinct(), "ip", "left_anti")
    reads = people.where("page IS NOT NULL").join(number_sessions(people, "ip", gap_seconds), ["ip", "bucket"])
    reads = stage(reads.select(*VISIT, "page").distinct(), "visited-pages")
    pages = reads.groupBy("page").agg(F.count("*").alias("copies")).where(F.col("copies") >= least_together)
    pages = stage(pages.withColumn("id", F.monotonically_increasing_id()), "pages")

    often_read = reads.join(pages.select("page"), "page", "left_semi")
    visits = look_up(often_read, pages, "page").groupBy(*VISIT).agg(F.array_sort(F.collect_list("id")).alias("ids"))
    one = visits.where(F.size("ids") > 1).select("ids", F.posexplode("ids").alias("place", "a"))
    pairs = one.select("a", F.explode(F.slice("ids", F.col("place") + 2, F.size("ids"))).alias("b"))
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("visits_together"))
    pairs = stage(pairs.where(F.col("visits_together") >= least_together), "page-pairs")

    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "visits_together"))
    left = pages.select(F.col("id").alias("a"), "page", F.col("copies").alias("own"))
    right = pages.select(F.col("id").alias("b"), F.col("page").alias("related_page"), F.col("copies").alias("other"))
    together = F.col("visits_together")
    scored = both.join(left, "a").join(right, "b").withColumn("similarity", together / (F.col("own") + F.col("other") - together))
    best = top_k_per_group(scored, ["page"], [F.desc("similarity"), F.asc("related_page")], count)
    return best.select("page", "rank", "related_page", "visits_together", "similarity")


def log_visit_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Daily purchase funnel: visits that reach a product page, the basket and the checkout."""
    return visit_funnel(parsed_requests(spark, root))


def log_order_sources(spark: SparkSession, root: str) -> DataFrame:
    """Which outside sites bring buyers: each order goes to the site that last sent the buyer."""
    return order_sources(parsed_requests(spark, root))


def log_related_pages(spark: SparkSession, root: str) -> DataFrame:
    """See-also links: the five pages most closely tied to each page by shared visits."""
    return related_pages(parsed_requests(spark, root))
