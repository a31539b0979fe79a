"""DuckDB reference queries that the tests compare against the people registry jobs' output."""

PEOPLE_WITH_AGES = """
SELECT *,
    CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND date_of_birth >= '0001' THEN try_cast(date_of_birth AS DATE) END AS dob,
    (2025 - year(dob) - (strftime(dob, '%m-%d') > '09-01')::INTEGER)::INTEGER AS age,
    first_name || ' ' || last_name AS name
FROM people
"""

OVER_FIFTY_COUNTS = f"""
SELECT count(*) AS total_people, count(*) FILTER (age > 50) AS older_than_50,
    count(*) - count(age) AS unknown_age
FROM ({PEOPLE_WITH_AGES})
"""

AGE_DISTRIBUTION = f"""
SELECT age, count(*) AS people_count FROM ({PEOPLE_WITH_AGES})
GROUP BY age ORDER BY 2, 1 NULLS FIRST
"""

JOB_TITLES = """
SELECT job_title, count(*) AS people_count, avg(salary) AS avg_salary FROM people GROUP BY ALL
"""

SALARY_EXTREMES = """
SELECT 'ascending' AS direction,
    row_number() OVER (ORDER BY salary, person_id)::INTEGER AS position, *
FROM people WHERE salary IS NOT NULL QUALIFY position <= 5
UNION ALL
SELECT 'descending', row_number() OVER (ORDER BY salary DESC, person_id)::INTEGER AS position, *
FROM people WHERE salary IS NOT NULL QUALIFY position <= 5
"""

SHARED_BIRTHDAYS = f"""
SELECT dob, count(*) AS people_count,
    coalesce(list(name ORDER BY name) FILTER (name IS NOT NULL), []) AS names
FROM ({PEOPLE_WITH_AGES}) WHERE dob IS NOT NULL GROUP BY dob HAVING count(*) > 1
"""

SHARED_BIRTHDAY_NAMES = f"""
SELECT dob, name, count(*) AS namesakes,
    (sum(count(*)) OVER (PARTITION BY dob))::BIGINT AS people_count
FROM ({PEOPLE_WITH_AGES}) WHERE dob IS NOT NULL GROUP BY dob, name QUALIFY people_count > 1
"""

EMAIL_FORMAT_CHECKS = r"""
SELECT person_id, email,
    email LIKE '_%@_%._%' AND NOT regexp_matches(email, '[ \t\n\v\f\r]') AS is_email
FROM people
"""

THEME_PREFERENCES = """
WITH pairs AS (
    SELECT person_id, email, CASE
        WHEN regexp_full_match(preferences || ', ', '("[^"]*"=>("[^"]*"|NULL), )+')
        THEN regexp_extract_all(preferences, '"[^"]*"=>("[^"]*"|NULL)') END AS found
    FROM people)
SELECT person_id, email,
    string_split([pair FOR pair IN found IF starts_with(pair, '"theme"')][1], '"')[4] AS theme_pref
FROM pairs
"""

UNIQUE_EMAILS = """
SELECT min(person_id) AS person_id, arg_min(email, person_id) AS email, count(*) - 1 AS rejected
FROM people WHERE email IS NOT NULL GROUP BY lower(email)
UNION ALL SELECT person_id, email, 0 FROM people WHERE email IS NULL
"""

UPDATED_USER_SETTINGS = """
SELECT person_id, email, coalesce(lower(email) LIKE '%@example.org', false) AS has_preferences,
    CASE WHEN has_preferences THEN 'dark' END AS theme,
    CASE WHEN has_preferences THEN 'en' END AS language
FROM people
"""
