"""The master song list against a plain search for connected tracks."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.config import job_dir
from quarry.plans import master_list
from quarry.plans.tracks import clean_tracks
from table_checks import assert_same_rows, data_root


def plain_title(name):
    squeeze = lambda text: re.sub(r"\s+", "", text).lower()
    return None if name is None else squeeze(re.sub(r"\[[^\]]*\]", "", re.sub(r"\([^)]*\)", "", name))) or squeeze(name) or None


def plain_master_list(rows):
    tracks = defaultdict(list)
    for r in rows:
        tracks[r["track_name"], r["artists_name"]].append(r)
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for name, artists in tracks:
        credited = {a.strip() for a in (artists or "").split(",")} - {""}
        top(("track", name, artists))
        for artist in credited if plain_title(name) else ():
            parent[top(("track", name, artists))] = top(("key", plain_title(name), artist))
    songs = defaultdict(list)
    for name, artists in tracks:
        songs[top(("track", name, artists))].append((name, artists))
    most = lambda track: max((r["streams"] for r in tracks[track] if r["streams"] is not None), default=None)
    for members in songs.values():
        order = lambda t: (most(t) is None, -(most(t) or 0), *((part is not None, (part or "").encode()) for part in t))
        streams = [most(t) for t in members if most(t) is not None]
        years = [r["released_year"] for t in members for r in tracks[t] if r["released_year"] is not None]
        yield (*min(members, key=order), len(members), sum(len(tracks[t]) for t in members), sum(streams) if streams else None, min(years, default=None))


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_master_list(spark, table):
    root = data_root(table)
    wanted = list(plain_master_list(clean_tracks(spark, root).collect()))
    master_list.tracks_master_job(spark, root)
    assert_same_rows(master_list.tracks_master_job(spark, root).collect(), wanted)
    target = job_dir(spark, "tracks_master_job", root)
    tracks, songs = (spark.read.parquet(os.path.join(target, name)) for name in ("tracks", "songs"))
    assert tracks.join(songs, "song").count() == tracks.count() == sum(w[2] for w in wanted)


def test_songs_are_joined_through_others(spark):
    """Made-up entries: versions with guests, one title of different artists, and entries without title or artist."""
    rows = [
        ("Blue Sky", "A", 5), ("blue sky (Live)", "A, B", 9), ("BLUESKY [Remix] ", "B", None), ("Blue Sky", "C", 1), ("Blue Sky", "A", 7),
        ("(Intro)", "A", 1), ("( intro )", "A", 2), ("(Outro)", "A", 3), (None, "A", 4), (None, "B", 4), ("Blue Sky", None, 2), ("Blue Sky", " ,", 2),
    ]
    tracks = spark.createDataFrame(rows, "track_name string, artists_name string, streams long").withColumn("released_year", F.lit(2001))
    found = master_list.master_list(master_list.song_of_tracks(tracks)).drop("song").collect()
    assert_same_rows(found, list(plain_master_list(tracks.collect())))
    assert ("blue sky (Live)", "A, B", 3, 4, 16, 2001) in [tuple(r) for r in found] and len(found) == 8
