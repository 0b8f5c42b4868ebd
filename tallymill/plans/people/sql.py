"""DuckDB SQL equivalents of the people queries."""

PEOPLE_AGE_REPORT = "SELECT age, count(*) AS people_count FROM people GROUP BY ALL"

PEOPLE_NAMES = "SELECT name FROM people"

PEOPLE_JOBS_REPORT = "SELECT name, age, job FROM people JOIN person_jobs USING (name)"

YOUNGER_PEOPLE = "SELECT name, age FROM people WHERE age < 30"

FILTER_COMPARE = """
SELECT *, 'over' AS side FROM people WHERE age > 30
UNION ALL
SELECT *, 'under' AS side FROM people WHERE age < 30
"""

DROP_NULLS_SUBSET = "SELECT * FROM people WHERE age IS NOT NULL"

FILL_NULLS_BY_COLUMN = """
SELECT coalesce(name, 'Unknown') AS name, coalesce(age, 0) AS age FROM people
"""

GLOBAL_RANK = "SELECT *, rank() OVER (ORDER BY age NULLS FIRST) AS rank FROM people"

JOB_COUNTS = "SELECT job, count(*) AS job_rows FROM person_jobs GROUP BY ALL"

JOIN_MATCH_AUDIT = """
WITH counts AS (
    SELECT coalesce(p.name, j.name) AS name,
        coalesce(p.n, 0) AS people_rows, coalesce(j.n, 0) AS job_rows
    FROM (SELECT name, count(*) AS n FROM people GROUP BY ALL) p
    FULL JOIN (SELECT name, count(*) AS n FROM person_jobs GROUP BY ALL) j
        ON p.name IS NOT DISTINCT FROM j.name
)
SELECT *, if(name IS NULL, 0, people_rows * job_rows) AS joined_rows,
    CASE
        WHEN name IS NULL THEN 'null_name'
        WHEN job_rows = 0 THEN 'no_job'
        WHEN people_rows = 0 THEN 'no_person'
        WHEN joined_rows = 1 THEN 'one_to_one'
        ELSE 'multiplied'
    END AS outcome
FROM counts
"""

JOB_AGE_SUMMARY = f"""
SELECT job, count(*) AS holders, count(*) FILTER (age > 30) AS over_30, avg(age) AS mean_age,
    rank() OVER (ORDER BY count(*) DESC) AS job_rank
FROM ({PEOPLE_JOBS_REPORT}) WHERE age IS NOT NULL GROUP BY job
"""

CACHE_TABLE = """
UNPIVOT (
    SELECT count(*) AS "all", count(*) FILTER (age > 30) AS over_30,
        count(*) FILTER (age < 30) AS under_30, count(name) FILTER (age IS NOT NULL) AS complete
    FROM people
) ON COLUMNS(*) INTO NAME question VALUE row_count
"""
