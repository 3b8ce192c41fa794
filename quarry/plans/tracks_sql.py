"""Reference SQL (DuckDB dialect) for the catalogue queries.

``CLEAN_TRACKS_SQL`` types the raw text table on its own terms: a cell is a
number when, trimmed and without commas, it fully matches an optional minus
and ASCII digits, and it fits the column type.  Means rounded half up use
exact integer arithmetic.
"""

_TEXT = ["track_name", "artists_name", "key", "mode"]
_INT = [
    "artist_count",
    "released_year",
    "released_month",
    "released_day",
    "in_playlists",
    "in_charts",
    "streams",
    "bpm",
    "danceability_percent",
    "valence_percent",
    "energy_percent",
    "acousticness_percent",
    "instrumentalness_percent",
    "liveness_percent",
    "speechiness_percent",
]
_ORDER = [
    "track_name",
    "artists_name",
    "artist_count",
    "released_year",
    "released_month",
    "released_day",
    "in_playlists",
    "in_charts",
    "streams",
    "bpm",
    "key",
    "mode",
    "danceability_percent",
    "valence_percent",
    "energy_percent",
    "acousticness_percent",
    "instrumentalness_percent",
    "liveness_percent",
    "speechiness_percent",
]


def _num(col: str) -> str:
    t = "BIGINT" if col == "streams" else "INTEGER"
    digits = f"replace(regexp_replace({col}, '^[\\s\\x0b\\x{{a0}}]+|[\\s\\x0b\\x{{a0}}]+$', '', 'g'), ',', '')"
    return f"CASE WHEN regexp_full_match({digits}, '-?[0-9]+') THEN TRY_CAST({digits} AS {t}) END AS {col}"


CLEAN_TRACKS_SQL = "SELECT " + ",\n  ".join(
    f"NULLIF({c}, '') AS {c}" if c in _TEXT else _num(c) for c in _ORDER
) + "\nFROM track_catalog"

_WITH = "WITH tracks AS (" + CLEAN_TRACKS_SQL + ")\n"


def _half_up(col: str) -> str:
    p = f"sum(CAST({col} AS HUGEINT))"
    n = f"count({col})"
    return f"CASE WHEN {n} > 0 THEN sign({p}) * ((abs({p}) * 200 + {n}) // ({n} * 2)) / 100.0 END"


TOP_SONGS_SQL = _WITH + """
SELECT track_name, artists_name, streams, danceability_percent, energy_percent, valence_percent FROM tracks
ORDER BY streams DESC NULLS LAST, track_name ASC NULLS FIRST, artists_name ASC NULLS FIRST,
  danceability_percent ASC NULLS FIRST, energy_percent ASC NULLS FIRST, valence_percent ASC NULLS FIRST
LIMIT 10
"""

YEARLY_TRENDS_SQL = _WITH + f"""
SELECT released_year,
  CAST({_half_up('danceability_percent')} AS DOUBLE) AS avg_danceability,
  CAST({_half_up('energy_percent')} AS DOUBLE) AS avg_energy,
  CAST({_half_up('valence_percent')} AS DOUBLE) AS avg_valence,
  count(*)::BIGINT AS number_of_songs
FROM tracks GROUP BY released_year ORDER BY released_year ASC NULLS FIRST
"""

TOP_ARTISTS_SQL = _WITH + """
SELECT artists_name, count(*)::BIGINT AS song_count, sum(streams)::BIGINT AS total_streams FROM tracks
GROUP BY artists_name ORDER BY song_count DESC, artists_name ASC NULLS FIRST LIMIT 5
"""

BPM_DISTRIBUTION_SQL = _WITH + """
SELECT CASE WHEN bpm < 90 THEN 'Slow (< 90)' WHEN bpm < 120 THEN 'Medium (90-120)'
            WHEN bpm < 150 THEN 'Fast (120-150)' WHEN bpm >= 150 THEN 'Very Fast (150+)' END AS bpm_range,
  count(*)::BIGINT AS song_count
FROM tracks GROUP BY 1 ORDER BY bpm_range ASC NULLS FIRST
"""

CLUB_SONGS_SQL = _WITH + """
SELECT track_name, artists_name, danceability_percent, energy_percent,
  (danceability_percent + energy_percent) / 2.0 AS club_score
FROM tracks
ORDER BY club_score DESC NULLS LAST, track_name ASC NULLS FIRST, artists_name ASC NULLS FIRST,
  danceability_percent ASC NULLS FIRST, energy_percent ASC NULLS FIRST
LIMIT 10
"""

AVG_STREAMS_SQL = _WITH + f"""
SELECT CAST({_half_up('streams')} AS DOUBLE) AS average_streams FROM tracks
"""

DEDUP_SQL = _WITH + """
SELECT track_name, artists_name, max(streams) AS streams, count(*)::BIGINT AS listings
FROM tracks GROUP BY track_name, artists_name
"""

DUPLICATES_SQL = _WITH + """
SELECT track_name, artists_name, count(*)::BIGINT AS listings,
  count(DISTINCT streams)::BIGINT AS distinct_streams,
  (count(*) - count(DISTINCT tracks))::BIGINT AS exact_copies
FROM tracks GROUP BY track_name, artists_name HAVING count(*) >= 2
"""

ARTIST_SPLIT_STATS_SQL = _WITH + """
SELECT artist, count(*)::BIGINT AS tracks, count(*) FILTER (WHERE n = 1)::BIGINT AS solo_tracks,
  sum(streams)::BIGINT AS total_streams
FROM (
  SELECT rid, streams, artist, count(*) OVER (PARTITION BY rid) AS n
  FROM (
    SELECT DISTINCT rid, streams, trim(part, ' \t\n\r') AS artist
    FROM (SELECT row_number() OVER () AS rid, streams, unnest(string_split(artists_name, ',')) AS part
          FROM tracks WHERE artists_name IS NOT NULL)
    WHERE trim(part, ' \t\n\r') <> ''
  )
) GROUP BY artist
"""

KEY_MODE_COUNTS_SQL = _WITH + """
SELECT key,
  count(*) FILTER (WHERE mode = 'Major')::BIGINT AS major,
  count(*) FILTER (WHERE mode = 'Minor')::BIGINT AS minor,
  count(*) FILTER (WHERE mode IS NULL OR mode NOT IN ('Major', 'Minor'))::BIGINT AS other
FROM tracks GROUP BY key
"""

MONTHLY_RELEASES_SQL = _WITH + """
SELECT released_year, released_month, count(*)::BIGINT AS tracks, avg(streams) AS avg_streams
FROM tracks WHERE released_year IS NOT NULL AND released_month BETWEEN 1 AND 12
GROUP BY released_year, released_month
"""

DECADE_SUMMARY_SQL = _WITH + """
SELECT CAST(floor(released_year / 10) * 10 AS INTEGER) AS decade, count(*)::BIGINT AS tracks,
  sum(streams)::BIGINT AS total_streams, avg(bpm) AS avg_bpm,
  count(*) FILTER (WHERE mode = 'Major') / count(*) AS major_share
FROM tracks GROUP BY 1
"""

TOP_SONG_PER_YEAR_SQL = _WITH + """
SELECT released_year, track_name, artists_name, streams FROM (
  SELECT *, row_number() OVER (PARTITION BY released_year
    ORDER BY streams DESC, track_name ASC NULLS FIRST, artists_name ASC NULLS FIRST) AS r
  FROM tracks WHERE released_year IS NOT NULL AND streams IS NOT NULL
) WHERE r = 1
"""

PLAYLIST_REACH_SQL = _WITH + """
SELECT track_name, artists_name, in_playlists, streams,
  CASE WHEN in_playlists <> 0 THEN streams / in_playlists END AS streams_per_playlist
FROM tracks WHERE in_playlists IS NOT NULL
ORDER BY in_playlists DESC, streams DESC NULLS LAST, track_name ASC NULLS FIRST, artists_name ASC NULLS FIRST
LIMIT 10
"""

CHART_PRESENCE_SQL = _WITH + """
SELECT released_year, count(*)::BIGINT AS tracks,
  count(*) FILTER (WHERE in_charts > 0)::BIGINT AS charted,
  count(*) FILTER (WHERE in_charts IS NULL)::BIGINT AS unknown,
  count(*) FILTER (WHERE in_charts > 0) / count(*) AS charted_share
FROM tracks GROUP BY released_year
"""

REJECTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT NULLIF(track_name, '') AS track_name, NULLIF(artists_name, '') AS artists_name,
  '{c}' AS "column", {c} AS raw_value
FROM track_catalog
WHERE {c} IS NOT NULL
  AND regexp_replace({c}, '^[\\s\\x0b\\x{{a0}}]+|[\\s\\x0b\\x{{a0}}]+$', '', 'g') <> ''
  AND (SELECT {_num(c).rsplit(' AS ', 1)[0]}) IS NULL"""
    for c in _INT
)
