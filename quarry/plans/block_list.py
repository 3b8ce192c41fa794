"""A firewall list that blocks all known robots and nobody else."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.config import job_dir
from quarry.functions import weblog as wl
from quarry.plans.access_log import parsed_requests
from quarry.sources.tables import read_client_labels
from quarry.staging import stage


def latest_label() -> Column:
    """Aggregate: whether a client's latest label names a robot; of labels at one time, a robot's wins."""
    return F.max(F.struct("labeled_at", "is_bot"))["is_bot"] == 1


def robot_networks(requests: DataFrame, labels: DataFrame, widest: int = 24) -> DataFrame:
    """The fewest networks, none wider than /``widest``, that hold every robot and no other visitor.

    Returns ``network, robots, requests`` and ``lowest``, the number of a network's
    first address.  Requests are counted by address first.  A network is blocked if
    it holds only robots and the next wider one does not.
    """
    number = wl.ipv4_number(F.col("ip")).alias("address")
    labelled = labels.select(number, "labeled_at", "is_bot").groupBy("address").agg(latest_label().alias("robot"))
    seen = requests.select(number).groupBy("address").agg(F.count("*").alias("requests"))
    addresses = labelled.where("address IS NOT NULL").join(seen.where("address IS NOT NULL"), "address", "full")
    addresses = addresses.select(
        "address", F.coalesce("robot", F.lit(False)).alias("robot"), F.coalesce("requests", F.lit(0)).alias("requests")
    )
    bits = F.explode(F.sequence(F.lit(widest), F.lit(32))).alias("bits")
    size = F.expr("shiftleft(1L, 32 - bits)")
    networks = addresses.select("*", bits).groupBy("bits", (F.col("address") - F.col("address") % size).alias("lowest"))
    robots_only = networks.agg(F.min("robot").alias("clean"), F.count("*").alias("robots"), F.sum("requests").alias("requests"))
    robots_only = stage(robots_only.where("clean").drop("clean"), "robot-networks")
    upper_half = (F.col("lowest") + size / 2).cast("long")
    halves = robots_only.select((F.col("bits") + 1).alias("bits"), F.explode(F.array("lowest", upper_half)).alias("lowest"))
    blocked = robots_only.join(halves, ["bits", "lowest"], "left_anti")
    parts = [(F.shiftright("lowest", shift) % 256).cast("string") for shift in (24, 16, 8, 0)]
    network = F.concat(F.concat_ws(".", *parts), F.lit("/"), F.col("bits").cast("string"))
    return blocked.select(network.alias("network"), "robots", "requests", "lowest")


def log_block_list_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the networks to block as one text file, a line each in order of address, and return them with their counts."""
    networks = stage(robot_networks(parsed_requests(spark, root), read_client_labels(spark, root)), "block-list")
    listed = networks.repartition(1).sortWithinPartitions("lowest").select("network")
    listed.write.mode("overwrite").text(os.path.join(job_dir(spark, "log_block_list_job", root), "networks"))
    return networks.drop("lowest")
