-- uses: feature_grades
WITH placed AS (
    SELECT *, row_number() OVER (series ORDER BY arrived_at, batch_id) AS place,
        count(*) OVER series AS last_place
    FROM feature_grades WINDOW series AS (PARTITION BY feed, feature)
), islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY feed, feature ORDER BY place) AS island
    FROM placed WHERE level > 0
)
SELECT feed, feature,
    arg_min(batch_id, place) AS first_batch_id, arg_max(batch_id, place) AS last_batch_id,
    min(arrived_at) AS started_at, max(arrived_at) AS ended_at,
    count(*) AS n_batches, count(*) FILTER (level = 2) AS n_high,
    bool_or(place = last_place) AS ongoing
FROM islands GROUP BY feed, feature, island HAVING count(*) >= 2
