WITH parsed0 AS (
    SELECT file_name, received_at, line_no, line, regexp_replace(line, '\r$', '') AS body
    FROM rating_files
),
parsed1 AS (
    SELECT *, (line_no = 1 OR regexp_replace(body, '\s', '', 'g') = '') AS skipped,
           string_split(body, ',') AS f
    FROM parsed0
),
parsed2 AS (
    SELECT *, len(f) = 4 AS four,
           list_transform(list_transform(f, lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                          lambda s: CASE WHEN length(s) >= 2 AND starts_with(s, '"') AND ends_with(s, '"')
                                         THEN s[2:-2] ELSE s END) AS g
    FROM parsed1
),
parsed3 AS (
    SELECT *,
           CASE WHEN four AND regexp_full_match(g[1], '[0-9]+') THEN TRY_CAST(g[1] AS BIGINT) END AS uid,
           CASE WHEN four AND regexp_full_match(g[2], '[0-9]+') THEN TRY_CAST(g[2] AS BIGINT) END AS mid,
           CASE WHEN four AND regexp_full_match(g[3], '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(g[3] AS DOUBLE) END AS rv,
           CASE WHEN four AND regexp_full_match(g[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                     AND TRY_CAST(g[4][18:19] AS INTEGER) < 60
                THEN timezone('UTC', try_strptime(replace(g[4], 'T', ' '), '%Y-%m-%d %H:%M:%S'))
                WHEN four AND regexp_full_match(g[4], '[0-9]+') AND TRY_CAST(g[4] AS BIGINT) <= 9223372036854
                THEN to_timestamp(TRY_CAST(g[4] AS BIGINT)) END AS ts
    FROM parsed2
),
parsed AS (
    SELECT file_name, received_at, line_no, line, skipped, uid AS user_id, mid AS movie_id,
           CASE WHEN rv * 2 = floor(rv * 2) AND rv * 2 BETWEEN 1 AND 10 THEN rv::FLOAT END AS rating,
           ts AS rated_at,
           CASE WHEN skipped THEN NULL
                WHEN NOT four THEN 'fields'
                WHEN uid IS NULL THEN 'user_id'
                WHEN mid IS NULL THEN 'movie_id'
                WHEN NOT (rv * 2 = floor(rv * 2) AND rv * 2 BETWEEN 1 AND 10) OR rv IS NULL THEN 'rating'
                WHEN ts IS NULL THEN 'rated_at' END AS reason
    FROM parsed3
),
clean AS (
    SELECT DISTINCT user_id, movie_id, rating, rated_at FROM parsed WHERE NOT skipped AND reason IS NULL
),
cand AS (
    SELECT user_id, movie_id, rating, rated_at, 0 AS from_drop FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
    UNION ALL
    SELECT user_id, movie_id, rating, rated_at, 1 FROM clean
),
after_drops AS (
    SELECT user_id, movie_id,
           arg_max(rating, (rated_at IS NOT NULL, coalesce(rated_at, TIMESTAMPTZ '1970-01-01 00:00:00+00'), from_drop, rating)) AS rating,
           arg_max(rated_at, (rated_at IS NOT NULL, coalesce(rated_at, TIMESTAMPTZ '1970-01-01 00:00:00+00'), from_drop, rating)) AS rated_at
    FROM cand GROUP BY user_id, movie_id
),
before_drops AS (
    SELECT user_id, movie_id,
           arg_max(rating, (rated_at IS NOT NULL, coalesce(rated_at, TIMESTAMPTZ '1970-01-01 00:00:00+00'), rating)) AS rating,
           arg_max(rated_at, (rated_at IS NOT NULL, coalesce(rated_at, TIMESTAMPTZ '1970-01-01 00:00:00+00'), rating)) AS rated_at
    FROM cand WHERE from_drop = 0 GROUP BY user_id, movie_id
),
compared AS (
    SELECT a.*, b.user_id IS NULL OR a.rating <> b.rating OR a.rated_at IS DISTINCT FROM b.rated_at AS changed
    FROM after_drops a LEFT JOIN before_drops b USING (user_id, movie_id)
),
keyed AS (
    SELECT 'user' AS kind, user_id AS id, rating, rated_at, changed FROM compared
    UNION ALL
    SELECT 'movie', movie_id, rating, rated_at, changed FROM compared
)
SELECT kind, id, count(*) AS n, avg(rating::DOUBLE) AS mean_rating, coalesce(stddev_samp(rating::DOUBLE), 0) AS std_rating,
       max(rated_at) AS last_rated_at, bool_or(changed) AS changed
FROM keyed GROUP BY kind, id
