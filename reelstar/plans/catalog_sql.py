"""Reference SQL (DuckDB dialect) for the catalogue analytics and audits.

Each statement says directly what its report holds, over the staging tables
registered as views; tests compare the Spark plans with them.
"""

_EXACT_MEAN_2 = (
    "CAST(CAST(CASE WHEN {n} > 0 THEN sign({s}) * (({f} * abs({s}) + {n}) // (2 * {n})) END AS DECIMAL(36,0))"
    " * 0.01::DECIMAL(3,2) AS DECIMAL({p},2))"
)


def exact_mean_sql(s: str, n: str, scale: int, precision: int) -> str:
    """SQL text for the exact mean of integer sum ``s`` (units 10^-scale) over ``n``, rounded to 2 places."""
    return _EXACT_MEAN_2.format(s=s, n=n, f=2 * 10 ** (2 - scale), p=precision)


RATINGS_RANGE_AUDIT_SQL = """
SELECT movie_id, avg_rating, total_votes, median_rating,
    concat_ws(',',
        CASE WHEN avg_rating < 0 OR avg_rating > 10 THEN 'avg_rating' END,
        CASE WHEN median_rating < 0 OR median_rating > 10 THEN 'median_rating' END,
        CASE WHEN total_votes < 1 THEN 'total_votes' END) AS problem
FROM (SELECT DISTINCT * FROM ratings)
WHERE avg_rating < 0 OR avg_rating > 10 OR median_rating < 0 OR median_rating > 10 OR total_votes < 1
"""

PRIMARY_KEY_AUDIT_SQL = """
SELECT 'movie' AS table_name, movie_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM movie GROUP BY movie_id HAVING count(*) > 1
UNION ALL
SELECT 'person', name_id, count(*) FROM person GROUP BY name_id HAVING count(*) > 1
UNION ALL
SELECT 'ratings', movie_id, count(*) FROM ratings GROUP BY movie_id HAVING count(*) > 1
UNION ALL
SELECT 'director_mapping', movie_id || '|' || name_id, count(*) FROM director_mapping
GROUP BY movie_id, name_id HAVING count(*) > 1
UNION ALL
SELECT 'genre', genre, count(*) FROM genre GROUP BY genre HAVING count(*) > 1
UNION ALL
SELECT 'role_mapping', movie_id || '|' || name_id, count(*) FROM role_mapping
GROUP BY movie_id, name_id HAVING count(*) > 1
"""

_FK = """
SELECT '{child}.{col}' AS fk, c.{col} AS orphan_value, CAST(count(*) AS BIGINT) AS orphan_rows
FROM {child} c
WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})
GROUP BY c.{col}
"""

FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    _FK.format(child=c, col=col, parent=p, pcol=pc)
    for c, col, p, pc in [
        ("director_mapping", "movie_id", "movie", "movie_id"),
        ("director_mapping", "name_id", "person", "name_id"),
        ("genre", "movie_id", "movie", "movie_id"),
        ("role_mapping", "movie_id", "movie", "movie_id"),
        ("role_mapping", "name_id", "person", "name_id"),
    ]
)

_RULES = [
    ("movie", "movie_id", "not_null"), ("movie", "movie_id", "length", 20),
    ("movie", "title", "not_null"), ("movie", "title", "length", 256),
    ("movie", "yearr", "not_null"), ("movie", "date_published", "not_null"), ("movie", "duration", "not_null"),
    ("movie", "country", "length", 256), ("movie", "languages", "length", 256),
    ("movie", "production_company", "length", 256),
    ("person", "name_id", "not_null"), ("person", "name_id", "length", 20),
    ("person", "name", "not_null"), ("person", "name", "length", 48),
    ("ratings", "movie_id", "not_null"), ("ratings", "movie_id", "length", 20),
    ("ratings", "avg_rating", "not_null"), ("ratings", "total_votes", "not_null"),
    ("ratings", "median_rating", "not_null"),
    ("director_mapping", "movie_id", "not_null"), ("director_mapping", "movie_id", "length", 20),
    ("director_mapping", "name_id", "not_null"), ("director_mapping", "name_id", "length", 20),
    ("genre", "genre", "not_null"), ("genre", "genre", "length", 50),
    ("genre", "movie_id", "not_null"), ("genre", "movie_id", "length", 20),
    ("role_mapping", "movie_id", "not_null"), ("role_mapping", "movie_id", "length", 20),
    ("role_mapping", "name_id", "not_null"), ("role_mapping", "name_id", "length", 20),
    ("role_mapping", "category", "not_null"), ("role_mapping", "category", "length", 20),
]


def _rule_sql(rule: tuple) -> str:
    table, col, kind = rule[:3]
    cond = f"{col} IS NULL" if kind == "not_null" else f"length({col}) > {rule[3]}"
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{kind}' AS rule, "
        f"CAST(count(*) AS BIGINT) AS rows FROM {table} WHERE {cond}"
    )


STAGING_CONSTRAINT_AUDIT_SQL = (
    "SELECT * FROM (\n" + "\nUNION ALL\n".join(_rule_sql(r) for r in _RULES) + "\n) WHERE rows > 0"
)

YEAR_DATE_MISMATCH_SQL = """
SELECT movie_id, yearr, date_published, yearr - CAST(year(date_published) AS BIGINT) AS difference
FROM (SELECT DISTINCT movie_id, yearr, date_published FROM movie)
WHERE yearr IS NOT NULL AND date_published IS NOT NULL AND yearr <> year(date_published)
"""

PERSON_NAME_COLLISIONS_SQL = """
SELECT name, CAST(count(DISTINCT name_id) AS BIGINT) AS people, min(name_id) AS min_name_id, max(name_id) AS max_name_id
FROM person WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT name_id) > 1
"""

_DURATION_BAND = """CASE WHEN duration BETWEEN 0 AND 30 THEN 'short' WHEN duration BETWEEN 31 AND 90 THEN 'medium'
    WHEN duration > 90 THEN 'long' ELSE 'unknown' END"""
_INCOME_BAND = """CASE WHEN worldwide_gross_income BETWEEN 0 AND 500000 THEN 'poor'
    WHEN worldwide_gross_income BETWEEN 500001 AND 5000000 THEN 'good'
    WHEN worldwide_gross_income > 5000000 THEN 'great' ELSE 'unknown' END"""
_RATING_BAND = """CASE WHEN avg_rating BETWEEN 0 AND 2.5 THEN 'bad' WHEN avg_rating BETWEEN 2.6 AND 5.0 THEN 'average'
    WHEN avg_rating BETWEEN 5.1 AND 7.5 THEN 'good' WHEN avg_rating BETWEEN 7.6 AND 10 THEN 'great'
    ELSE 'unknown' END"""

MOVIE_BAND_DISTRIBUTION_SQL = f"""
SELECT {_DURATION_BAND} AS duration_score, {_INCOME_BAND} AS income_score,
    CAST(count(DISTINCT movie_id) AS BIGINT) AS movies
FROM movie GROUP BY 1, 2
"""

RATING_BAND_DISTRIBUTION_SQL = f"""
SELECT {_RATING_BAND} AS rating_score, CAST(count(DISTINCT movie_id) AS BIGINT) AS movies,
    CAST(sum(total_votes) AS BIGINT) AS votes
FROM (SELECT DISTINCT * FROM ratings) GROUP BY 1
"""

RELEASES_BY_MONTH_SQL = """
SELECT CAST(year(date_published) AS INTEGER) AS year, CAST(month(date_published) AS INTEGER) AS month,
    monthname(date_published) AS month_name, CAST(count(DISTINCT movie_id) AS BIGINT) AS movies
FROM movie WHERE date_published IS NOT NULL GROUP BY 1, 2, 3
"""

_ITEMS = "list_distinct(list_filter(list_transform(string_split({c}, ','), lambda x: trim(x)), lambda x: x <> ''))"

LANGUAGE_BREAKDOWN_SQL = f"""
SELECT language, CAST(count(DISTINCT movie_id) AS BIGINT) AS movies, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT movie_id, unnest({_ITEMS.format(c='languages')}) AS language FROM movie WHERE languages IS NOT NULL)
GROUP BY language ORDER BY movies DESC, language
"""

MOVIES_PER_COUNTRY_SQL = f"""
SELECT country, CAST(count(DISTINCT movie_id) AS BIGINT) AS movies,
    {exact_mean_sql('sum(CAST(worldwide_gross_income AS HUGEINT))', 'count(worldwide_gross_income)', 0, 38)}
        AS avg_income
FROM (SELECT movie_id, worldwide_gross_income, unnest({_ITEMS.format(c='country')}) AS country
      FROM (SELECT DISTINCT * FROM movie WHERE country IS NOT NULL))
GROUP BY country
"""

COMPANY_YEAR_INCOME_ROLLUP_SQL = """
SELECT CASE grouping(production_company, year) WHEN 0 THEN 'company_year' WHEN 1 THEN 'company' ELSE 'total' END
        AS level,
    production_company, year, CAST(count(DISTINCT movie_id) AS BIGINT) AS movies,
    CAST(sum(CAST(worldwide_gross_income AS HUGEINT)) AS DECIMAL(38,0)) AS total_income
FROM (SELECT *, CAST(year(date_published) AS INTEGER) AS year FROM (SELECT DISTINCT * FROM movie))
GROUP BY ROLLUP (production_company, year)
"""

COMPANY_TOP_GROSSERS_SQL = """
WITH t AS (
    SELECT DISTINCT production_company, movie_id, worldwide_gross_income AS income FROM movie
    WHERE production_company IS NOT NULL AND worldwide_gross_income > 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY production_company ORDER BY income DESC, movie_id) AS rn,
        sum(CAST(income AS HUGEINT)) OVER (PARTITION BY production_company) AS total,
        count(DISTINCT movie_id) OVER (PARTITION BY production_company) AS movies
    FROM t
)
SELECT production_company, movie_id, income, CAST(total AS DECIMAL(38,0)) AS total_income,
    CAST(income AS DOUBLE) / CAST(total AS DOUBLE) AS share, CAST(movies AS BIGINT) AS movies
FROM ranked WHERE rn = 1
"""

TOP_PRODUCTION_COMPANIES_DISTINCT_SQL = """
SELECT production_company, CAST(count(DISTINCT movie_id) AS BIGINT) AS movie_count
FROM movie GROUP BY production_company
ORDER BY movie_count DESC, production_company ASC NULLS LAST LIMIT 10
"""

MOVIES_PER_YEAR_DISTINCT_SQL = """
SELECT CAST(year(date_published) AS INTEGER) AS year, CAST(count(DISTINCT movie_id) AS BIGINT) AS movie_count
FROM movie WHERE date_published IS NOT NULL AND movie_id IN (SELECT movie_id FROM genre)
GROUP BY 1 ORDER BY 1
"""

_PEARSON = "CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END"

DURATION_RATING_CORRELATION_SQL = f"""
WITH j AS (
    SELECT CAST(d.duration AS DOUBLE) AS x, CAST(r.avg_rating AS DOUBLE) AS y,
        CASE WHEN d.duration BETWEEN 1 AND 30 THEN 'short' WHEN d.duration BETWEEN 31 AND 90 THEN 'medium'
             ELSE 'long' END AS band
    FROM (SELECT DISTINCT movie_id, duration FROM movie WHERE duration > 0) d
    JOIN (SELECT DISTINCT movie_id, avg_rating FROM ratings) r ON d.movie_id = r.movie_id
)
SELECT band, CAST(count(*) AS BIGINT) AS pairs, {_PEARSON} AS correlation FROM j GROUP BY band
UNION ALL
SELECT 'all', CAST(count(*) AS BIGINT), {_PEARSON} FROM j
"""

HEAVY_COMPANIES_SQL = """
WITH p AS (SELECT DISTINCT movie_id, production_company FROM movie WHERE production_company IS NOT NULL)
SELECT production_company, CAST(count(*) AS DOUBLE) AS movies_estimate FROM p GROUP BY production_company
HAVING count(*) >= 0.01 * (SELECT count(*) FROM p)
"""

GENRE_PAIR_COOCCURRENCE_SQL = """
WITH g AS (SELECT DISTINCT movie_id, genre FROM genre)
SELECT a.genre AS genre_a, b.genre AS genre_b, CAST(count(*) AS BIGINT) AS movies
FROM g a JOIN g b ON a.movie_id = b.movie_id AND a.genre < b.genre GROUP BY 1, 2
"""

VOTE_WEIGHTED_GENRE_RATING_SQL = """
SELECT g.genre, CAST(count(DISTINCT g.movie_id) AS BIGINT) AS movies, CAST(sum(r.total_votes) AS BIGINT) AS votes,
    CASE WHEN sum(r.total_votes) <> 0
         THEN CAST(sum(r.avg_rating * r.total_votes) AS DOUBLE) / CAST(sum(r.total_votes) AS DOUBLE) END
        AS weighted_rating
FROM (SELECT DISTINCT movie_id, genre FROM genre) g JOIN (SELECT DISTINCT * FROM ratings) r ON g.movie_id = r.movie_id
GROUP BY g.genre
"""

GENRE_YEAR_TREND_SQL = """
WITH c AS (
    SELECT g.genre, CAST(year(m.date_published) AS INTEGER) AS year, count(DISTINCT g.movie_id) AS movies
    FROM (SELECT DISTINCT movie_id, genre FROM genre) g JOIN movie m ON g.movie_id = m.movie_id
    WHERE m.date_published IS NOT NULL GROUP BY 1, 2
)
SELECT c.genre, c.year, CAST(c.movies AS BIGINT) AS movies, CAST(coalesce(p.movies, 0) AS BIGINT) AS prev_movies,
    CAST(c.movies - coalesce(p.movies, 0) AS BIGINT) AS change
FROM c LEFT JOIN c p ON p.genre = c.genre AND p.year = c.year - 1
"""

TOP_MOVIES_PER_GENRE_SQL = """
WITH best AS (
    SELECT movie_id, avg_rating, total_votes FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY avg_rating DESC, total_votes DESC) AS rn
        FROM ratings) WHERE rn = 1
), ranked AS (
    SELECT g.genre, b.movie_id, b.avg_rating, b.total_votes,
        row_number() OVER (PARTITION BY g.genre ORDER BY b.avg_rating DESC, b.total_votes DESC, b.movie_id) AS rank
    FROM (SELECT DISTINCT movie_id, genre FROM genre) g JOIN best b ON g.movie_id = b.movie_id
)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, avg_rating, total_votes FROM ranked WHERE rank <= 3
"""

GENRE_INCOME_RATING_CORRELATION_SQL = f"""
WITH j AS (
    SELECT g.genre, log10(CAST(i.worldwide_gross_income AS DOUBLE)) AS x, CAST(r.avg_rating AS DOUBLE) AS y
    FROM (SELECT DISTINCT movie_id, genre FROM genre) g
    JOIN (SELECT DISTINCT movie_id, worldwide_gross_income FROM movie WHERE worldwide_gross_income > 0) i
        ON g.movie_id = i.movie_id
    JOIN (SELECT DISTINCT movie_id, avg_rating FROM ratings) r ON g.movie_id = r.movie_id
)
SELECT genre, CAST(count(*) AS BIGINT) AS rows, {_PEARSON} AS correlation FROM j GROUP BY genre
"""

_CREDITS = """
SELECT name_id, movie_id, max(acted) AS acted, max(directed) AS directed FROM (
    SELECT name_id, movie_id, 1 AS acted, 0 AS directed FROM role_mapping
    UNION ALL SELECT name_id, movie_id, 0, 1 FROM director_mapping) GROUP BY name_id, movie_id
"""

PROLIFIC_PEOPLE_SQL = f"""
WITH c AS ({_CREDITS}),
per AS (SELECT name_id, count(*) AS movies, sum(acted) AS acted_movies, sum(directed) AS directed_movies
        FROM c GROUP BY name_id)
SELECT per.name_id, n.name, CAST(movies AS BIGINT) AS movies, CAST(acted_movies AS BIGINT) AS acted_movies,
    CAST(directed_movies AS BIGINT) AS directed_movies
FROM per LEFT JOIN (SELECT name_id, min(name) AS name FROM person GROUP BY name_id) n ON n.name_id = per.name_id
ORDER BY movies DESC, per.name_id LIMIT 20
"""

CAST_SIZE_DISTRIBUTION_SQL = """
WITH m AS (
    SELECT movie_id, count(DISTINCT name_id) AS cast_size,
        max(CASE WHEN name_id = 'nm000000000000' THEN 1 ELSE 0 END) AS ph
    FROM role_mapping GROUP BY movie_id
)
SELECT CAST(cast_size AS BIGINT) AS cast_size, CAST(count(*) AS BIGINT) AS movies,
    CAST(sum(ph) AS BIGINT) AS placeholder_movies
FROM m GROUP BY cast_size
"""

DIRECTOR_GENRE_SHARE_SQL = """
WITH j AS (
    SELECT d.name_id, d.movie_id, g.genre
    FROM (SELECT DISTINCT name_id, movie_id FROM director_mapping) d
    JOIN (SELECT DISTINCT movie_id, genre FROM genre) g ON d.movie_id = g.movie_id
), directed AS (SELECT name_id, count(DISTINCT movie_id) AS n FROM j GROUP BY name_id)
SELECT j.name_id, j.genre, CAST(count(*) AS BIGINT) AS movies, CAST(count(*) AS DOUBLE) / max(directed.n) AS share
FROM j JOIN directed ON j.name_id = directed.name_id GROUP BY j.name_id, j.genre
"""

DIRECTOR_ACTOR_OVERLAP_SQL = """
SELECT d.movie_id, CAST(count(DISTINCT d.name_id) AS BIGINT) AS directors,
    CAST(count(DISTINCT CASE WHEN d.name_id IN (SELECT name_id FROM role_mapping) THEN d.name_id END) AS BIGINT)
        AS acting_directors
FROM director_mapping d GROUP BY d.movie_id
"""

DIRECTOR_AGE_AT_RELEASE_SQL = """
SELECT DISTINCT d.name_id, d.movie_id, CAST(year(m.date_published) - year(p.date_of_birth) AS INTEGER) AS age_years,
    CASE WHEN year(m.date_published) - year(p.date_of_birth) <= 30 THEN 'young'
         WHEN year(m.date_published) - year(p.date_of_birth) BETWEEN 31 AND 65 THEN 'middle-aged'
         ELSE 'senior' END AS age_category
FROM (SELECT DISTINCT name_id, movie_id FROM director_mapping) d
JOIN person p ON p.name_id = d.name_id
JOIN movie m ON m.movie_id = d.movie_id
WHERE p.date_of_birth IS NOT NULL AND m.date_published IS NOT NULL
"""

KNOWN_FOR_MOVIES_EXPLODE_SQL = f"""
WITH pairs AS (
    SELECT DISTINCT name_id, unnest({_ITEMS.format(c='known_for_movies')}) AS movie_id
    FROM person WHERE known_for_movies IS NOT NULL
)
SELECT name_id, movie_id, movie_id IN (SELECT movie_id FROM movie WHERE movie_id IS NOT NULL) AS known FROM pairs
"""

PEOPLE_BY_AGE_DISTINCT_SQL = """
SELECT age_category, CAST(count(DISTINCT name_id) AS BIGINT) AS people FROM (
    SELECT name_id,
        CASE WHEN year(current_date) - year(date_of_birth) <= 30 THEN 'young'
             WHEN year(current_date) - year(date_of_birth) BETWEEN 31 AND 65 THEN 'middle-aged'
             WHEN year(current_date) - year(date_of_birth) > 65 THEN 'senior' ELSE 'unknown' END AS age_category
    FROM person WHERE name_id IN (SELECT name_id FROM role_mapping))
GROUP BY age_category ORDER BY people DESC, age_category
"""

TOP_DIRECTORS_DISTINCT_SQL = f"""
WITH j AS (
    SELECT d.name_id, d.movie_id, CAST(round(r.avg_rating * 10) AS HUGEINT) AS tenths
    FROM (SELECT DISTINCT movie_id, name_id FROM director_mapping) d
    JOIN (SELECT DISTINCT movie_id, avg_rating FROM ratings) r ON d.movie_id = r.movie_id
), agg AS (
    SELECT name_id, {exact_mean_sql('sum(tenths)', 'count(tenths)', 1, 5)} AS avg_rating,
        CAST(count(DISTINCT movie_id) AS BIGINT) AS movie_count
    FROM j GROUP BY name_id
)
SELECT agg.name_id, n.name AS director_name, avg_rating, movie_count
FROM agg LEFT JOIN (SELECT name_id, min(name) AS name FROM person GROUP BY name_id) n ON n.name_id = agg.name_id
ORDER BY avg_rating DESC NULLS LAST, movie_count DESC, agg.name_id LIMIT 5
"""
