"""Similar tracks and nearest neighbours against exhaustive search."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators.neighbours import nearest_neighbours
from quarry.plans import track_links
from quarry.plans.tracks import clean_tracks
from table_checks import data_root


def exact_distances(points, count):
    """Sorted distances of each point to its nearest ones, itself included."""
    rows = [np.sort(np.sqrt(((points - p) ** 2).sum(axis=1)))[:count] for p in points]
    return np.array(rows)


@pytest.mark.parametrize("cell_points", [10, 100, 10_000])
def test_neighbours_are_near_enough(spark, cell_points):
    draw = np.random.default_rng(2)
    points = np.unique(np.concatenate([draw.integers(0, 30, (900, 3)), np.full((1, 3), 500)]), axis=0).astype(float)
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, point array<double>")
    found = {}
    for r in nearest_neighbours(rows, 6, cell_points=cell_points).collect():
        assert np.isclose(r["distance"], np.linalg.norm(points[r["id"]] - points[r["other"]]))
        found.setdefault(r["id"], {})[r["other"]] = r["distance"]
    assert sorted(found) == list(range(len(points))) and all(len(f) == 6 for f in found.values())
    got = np.array([sorted(found[i].values()) for i in range(len(points))])
    assert (got <= 1.1 * exact_distances(points, 6) + 1e-9).all()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_similar_tracks(spark, name):
    tracks = clean_tracks(spark, data_root(name))
    profiles = {}
    for r in tracks.select("track_name", "artists_name", *track_links.PROFILE).collect():
        if None not in r[2:]:
            profiles.setdefault((r[0], r[1]), []).append(r[2:])
    names = sorted(profiles, key=repr)
    points = np.array([np.mean(profiles[n], axis=0) for n in names])
    place = {n: i for i, n in enumerate(names)}
    lists = {}
    for r in track_links.similar_tracks(tracks).collect():
        own, other = (r["track_name"], r["artists_name"]), (r["similar_track_name"], r["similar_artists_name"])
        assert own != other and np.isclose(r["distance"], np.linalg.norm(points[place[own]] - points[place[other]]))
        lists.setdefault(own, {})[r["rank"]] = (r["distance"], other)
    assert set(lists) == set(names)
    for own, ranks in lists.items():
        assert sorted(ranks) == [1, 2, 3, 4, 5] and len({o for _, o in ranks.values()}) == 5
    got = np.array([[lists[n][k][0] for k in range(1, 6)] for n in names])
    assert (np.diff(got, axis=1) >= 0).all()
    assert (got <= 1.1 * exact_distances(points, 6)[:, 1:] + 1e-9).all()


def test_tracks_that_share_one_profile(spark):
    # Made-up tracks: eight alike, one far away, and one without a feature.
    rows = [(f"t{i}", "a", 1) for i in range(8)] + [("far", None, 90), ("none", "a", None)]
    columns = ", ".join(f"{c} int" for c in track_links.PROFILE)
    tracks = spark.createDataFrame([(t, a, *[v] * 7) for t, a, v in rows], f"track_name string, artists_name string, {columns}")
    found = track_links.similar_tracks(tracks).collect()
    assert len(found) == 9 * 5
    assert all((r["distance"] == 0) == (r["track_name"] != "far") for r in found)
    assert track_links.similar_tracks(tracks.limit(0)).count() == 0
    assert track_links.similar_tracks(tracks.where("track_name IN ('t0', 'far')")).count() == 2


def plain_network(credits):
    """Per artist: partners, joint rows, least name of the circle and its size, by merging sets."""
    circles, partners, joint = {}, {}, {}
    for text in credits:
        names = {n for part in (text or "").split(",") if (n := part.strip(" \t\n\r\x0b\f"))}
        merged = set(names).union(*(circles.get(n, set()) for n in names))
        for n in merged:
            circles[n] = merged
        for n in names:
            partners.setdefault(n, set()).update(names - {n})
            joint[n] = joint.get(n, 0) + (len(names) > 1)
    least = {n: min(c, key=lambda x: x.encode()) for n, c in circles.items()}
    return {(n, len(partners[n]), joint[n], least[n], len(circles[n])) for n in partners}


def test_artist_network(spark):
    # Made-up credits: a chain, a long list, repeats, blanks and names out of order.
    credits = ["b, a", "a,b", "b, c", "c , d,, d", "solo", "solo", None, "", " , ", "é, z", "x, x", ", ".join(f"n{i}" for i in range(300)), "n7, a"]
    tracks = spark.createDataFrame([(c,) for c in credits], "artists_name string")
    assert {tuple(r) for r in track_links.artist_network(tracks).collect()} == plain_network(credits)
    assert track_links.artist_network(tracks.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_artist_network_of_the_catalogue(spark, name):
    credits = [r[0] for r in clean_tracks(spark, data_root(name)).select("artists_name").collect()]
    found = track_links.tracks_artist_network(spark, data_root(name)).collect()
    assert {tuple(r) for r in found} == plain_network(credits) and len(found) == len(set(found))
