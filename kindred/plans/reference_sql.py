"""Reference SQL (DuckDB dialect) stating what some jobs return, over views named as the tables.

These are independent statements of the results, used by the tests to check the Spark
jobs; each constant is named for what it computes.
"""

_CLEAN = """
WITH valid AS (
    SELECT user_id, movie_id, rating, rated_at
    FROM ratings
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
      AND rating >= 0.5 AND rating <= 5 AND rating * 2 = floor(rating * 2)
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS rn
    FROM valid
), clean AS (
    SELECT user_id, movie_id, rating, rated_at FROM ranked WHERE rn = 1
)
"""

CLEAN_RATINGS = _CLEAN + "SELECT user_id, movie_id, rating, rated_at FROM clean"

RATINGS_REJECTS = """
SELECT user_id, movie_id, rating, rated_at, reason, count(*) AS n_rows
FROM (
    SELECT user_id, movie_id, rating, rated_at,
        CASE
            WHEN movie_id IS NULL OR rating IS NULL OR rated_at IS NULL THEN 'null_field'
            WHEN rating = 0 THEN 'not_rated'
            WHEN NOT (rating >= 0.5 AND rating <= 5 AND rating * 2 = floor(rating * 2)) THEN 'bad_rating'
        END AS reason
    FROM ratings
) AS r
WHERE reason IS NOT NULL
GROUP BY user_id, movie_id, rating, rated_at, reason
"""

RAW_RATINGS = "SELECT user_id, movie_id, rating, rated_at FROM ratings"

MOVIE_ZERO_FILLED_MEANS = _CLEAN + """
SELECT movie_id, sum(rating) / (SELECT count(DISTINCT user_id) FROM clean) AS mean
FROM clean GROUP BY movie_id
"""

USER_RATING_SCALER = _CLEAN + """
, m AS (SELECT count(DISTINCT movie_id)::DOUBLE AS m FROM clean)
SELECT user_id,
    sum(rating) / any_value(m.m) AS mean,
    CASE WHEN count(*) = any_value(m.m) AND min(rating) = max(rating) THEN 0.0
         ELSE sqrt(greatest(sum(rating * rating) / any_value(m.m) - pow(sum(rating) / any_value(m.m), 2), 0))
    END AS scale
FROM clean, m
GROUP BY user_id
"""

RATINGS_SHUFFLE_ORDER = _CLEAN + """
, keyed AS (
    SELECT user_id, movie_id, md5(concat_ws(':', '42', user_id::VARCHAR, movie_id::VARCHAR)) AS shuffle_key
    FROM clean
)
SELECT user_id, movie_id, shuffle_key,
    row_number() OVER (ORDER BY shuffle_key, user_id, movie_id) AS position
FROM keyed
"""

RATINGS_HOLDOUT_SPLIT = _CLEAN + """
, keyed AS (
    SELECT user_id, movie_id,
        row_number() OVER (ORDER BY md5(concat_ws(':', '42', user_id::VARCHAR, movie_id::VARCHAR)),
                           user_id, movie_id) AS position
    FROM clean
)
SELECT user_id, movie_id, position <= ceil((SELECT count(*) FROM clean) * 0.1) AS is_test
FROM keyed
"""

MOVIE_RATING_STATS = _CLEAN + """
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at
FROM clean GROUP BY movie_id
"""

REQUEST_COLD_START_FLAGS = _CLEAN + """
SELECT q.request_id, q.user_id, q.movie_id,
    coalesce(q.movie_id IN (SELECT movie_id FROM clean), false) AS known_item,
    q.user_id IN (SELECT user_id FROM clean) AS known_user
FROM rating_requests AS q
"""

SMALL_SUBSET_TRACKS = """
SELECT track_id, set_split, track_genre_top FROM tracks WHERE set_subset = 'small'
"""

TRACKS_AS_STORED = """
SELECT track_id, album_id, album_title, artist_id, artist_name, set_split, set_subset,
    track_title, track_genre_top, track_genres, track_duration, track_listens, track_date_created
FROM tracks
"""
