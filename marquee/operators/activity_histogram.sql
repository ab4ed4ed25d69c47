WITH act AS (SELECT 'user' AS entity, user_id AS id, count(rating) AS n FROM ratings GROUP BY user_id
             UNION ALL
             SELECT 'movie', movie_id, count(rating) FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id),
src AS (SELECT * FROM act),
b AS (SELECT entity,
             (CASE WHEN min(n) = max(n) THEN min(n) - 0.5 ELSE min(n) END)::DOUBLE AS lo,
             (CASE WHEN min(n) = max(n) THEN max(n) + 0.5 ELSE max(n) END)::DOUBLE AS hi,
             50 AS nb
      FROM src GROUP BY entity),
bins AS (SELECT entity, nb, i AS bin, lo + ((i - 1) * (hi - lo)) / nb AS elo,
                CASE WHEN i = nb THEN hi ELSE lo + (i * (hi - lo)) / nb END AS ehi
         FROM b, range(1, 51) r(i) WHERE i <= nb)
SELECT bins.entity, bin::INTEGER AS bin, elo AS lo, ehi AS hi,
       (SELECT count(*) FROM src s
        WHERE s.entity = bins.entity AND s.n >= elo AND (s.n < ehi OR (bin = nb AND s.n = ehi))) AS count
FROM bins
