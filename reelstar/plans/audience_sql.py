"""Reference SQL (DuckDB dialect) for audience reports."""

AUDIENCE_BY_AGE_GROUP_SQL = """
WITH spans AS (
    SELECT DISTINCT movie_id, viewer_id, epoch_us(started_at) AS s, epoch_us(ended_at) AS e
    FROM viewings WHERE ended_at > started_at),
marked AS (
    SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY movie_id, viewer_id ORDER BY s, e
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens
    FROM spans),
islands AS (
    SELECT *, sum(opens) OVER (PARTITION BY movie_id, viewer_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS island
    FROM marked),
stretches AS (
    SELECT movie_id, viewer_id, max(e) - min(s) AS micros FROM islands GROUP BY movie_id, viewer_id, island),
ages AS (SELECT DISTINCT viewer_id, 2027 - year(date_of_birth) AS years FROM viewers)
SELECT movie_id,
    CASE WHEN years <= 30 THEN 'young' WHEN years <= 65 THEN 'middle-aged' WHEN years > 65 THEN 'senior' ELSE 'unknown' END AS age_category,
    count(DISTINCT viewer_id) AS viewers, CAST(sum(micros) // 1000000 AS BIGINT) AS watched_seconds
FROM stretches LEFT JOIN ages USING (viewer_id)
GROUP BY ALL
"""
