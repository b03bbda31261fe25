"""Reference SQL (DuckDB dialect) for the final state of the snapshot-feed jobs, as batch queries."""

SNAPSHOT_DEDUP_SQL = "SELECT DISTINCT * FROM rating_snapshots"

LATEST_RATINGS_SQL = """
WITH s AS (SELECT DISTINCT * FROM rating_snapshots),
best AS (
    SELECT movie_id, avg_rating, total_votes, median_rating FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY observed_at DESC, snapshot_id DESC) AS rn FROM s)
    WHERE rn = 1
)
SELECT * FROM best
UNION ALL
SELECT DISTINCT movie_id, avg_rating, total_votes, median_rating FROM ratings
WHERE movie_id NOT IN (SELECT movie_id FROM s)
"""

DAILY_VOTE_GROWTH_SQL = """
WITH s AS (SELECT DISTINCT *, CAST(observed_at AS DATE) AS day FROM rating_snapshots),
cnt AS (SELECT movie_id, day, count(*) AS snapshots FROM s GROUP BY movie_id, day),
last AS (
    SELECT movie_id, day, total_votes AS votes_end FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id, day ORDER BY observed_at DESC, snapshot_id DESC) AS rn
        FROM s) WHERE rn = 1
)
SELECT c.movie_id, c.day, CAST(c.snapshots AS BIGINT) AS snapshots, l.votes_end,
    l.votes_end - lag(l.votes_end) OVER (PARTITION BY c.movie_id ORDER BY c.day) AS votes_gained
FROM cnt c JOIN last l ON c.movie_id = l.movie_id AND c.day = l.day
"""

LATE_SNAPSHOT_REPORT_SQL = """
WITH s AS (SELECT DISTINCT *, epoch_us(ingested_at) - epoch_us(observed_at) AS delay FROM rating_snapshots)
SELECT CAST(ingested_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS snapshots,
    CAST(sum(CASE WHEN delay > 86400000000 THEN 1 ELSE 0 END) AS BIGINT) AS late_snapshots,
    CAST(floor(max(delay) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM s GROUP BY 1
"""

HOURLY_SNAPSHOT_COUNTS_SQL = """
WITH s AS (
    SELECT DISTINCT * FROM rating_snapshots WHERE epoch_us(ingested_at) - epoch_us(observed_at) <= 172800000000
)
SELECT date_trunc('hour', observed_at) AS window_start, CAST(count(*) AS BIGINT) AS snapshots,
    CAST(count(DISTINCT movie_id) AS BIGINT) AS movies, CAST(max(total_votes) AS BIGINT) AS max_votes
FROM s GROUP BY 1
"""

WEEKLY_VOTE_CHART_SQL = """
WITH last AS (
  SELECT movie_id, CAST(date_trunc('week', observed_at) AS DATE) AS week_start,
         arg_max(total_votes, struct_pack(o := observed_at, s := snapshot_id)) AS votes
  FROM rating_snapshots GROUP BY ALL
), gains AS (
  SELECT *, votes - lag(votes) OVER (PARTITION BY movie_id ORDER BY week_start) AS votes_gained FROM last
), chart AS (
  SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY votes_gained DESC, movie_id) AS INTEGER) AS position,
         movie_id, CAST(votes_gained AS BIGINT) AS votes_gained
  FROM gains WHERE votes_gained IS NOT NULL QUALIFY position <= 10
)
SELECT c.*, p.position AS previous_position
FROM chart c LEFT JOIN chart p ON p.movie_id = c.movie_id AND p.week_start = c.week_start - 7
"""
