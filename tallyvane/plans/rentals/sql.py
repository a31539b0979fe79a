"""DuckDB reference queries that the tests use to validate the rental reports."""

_CATEGORIES = """
    SELECT film_id, title, unnest(list_distinct(categories)) AS category FROM films"""

_GENRES = (
    "Action Adventure Biography Comedy Crime Fantasy Musical Mystery Romance Thriller War Western"
).split()

_TABLES = ("rentals", "payments", "inventory", "films", "rental_customers", "stores")

WIDE_RENTALS = f"""
SELECT rental_id, category, rental_date, return_date, customer_id, inventory_id, store_id, film_id,
    title
FROM rentals JOIN inventory USING (inventory_id) JOIN ({_CATEGORIES}) USING (film_id)
"""

TABLE_SHAPES = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS row_count,
        (SELECT count(*) FROM (DESCRIBE {name}))::INTEGER AS column_count
    FROM {name}""" for name in _TABLES)

SPEND_EXPORT = f"""
WITH totals AS (
    SELECT payments.customer_id, film_id, sum(amount)::DECIMAL(28, 2) AS total_amount_paid
    FROM payments JOIN rentals USING (rental_id) JOIN inventory USING (inventory_id) GROUP BY ALL)
SELECT title AS film_title, category AS category_name,
    first_name || ' ' || last_name AS customer_name, rental_date, total_amount_paid
FROM ({WIDE_RENTALS}) JOIN rental_customers USING (customer_id)
    JOIN totals USING (customer_id, film_id)
"""

TOP_TITLES_BY_REVENUE = f"""
SELECT row_number() OVER (ORDER BY sum(total_amount_paid) DESC, film_title)::INTEGER AS position,
    film_title, sum(total_amount_paid) AS revenue
FROM ({SPEND_EXPORT}) GROUP BY film_title ORDER BY position LIMIT 5
"""

CUSTOMERS_PER_CATEGORY = f"""
SELECT category_name, count(DISTINCT customer_name) AS customer_count
FROM ({SPEND_EXPORT}) GROUP BY ALL ORDER BY 2 DESC, 1
"""

ACTION_TITLES_ABOVE_AVERAGE = f"""
WITH chosen AS (SELECT * FROM ({SPEND_EXPORT}) WHERE category_name = 'Action')
SELECT film_title, category_name, sum(total_amount_paid) AS revenue FROM chosen GROUP BY ALL
HAVING revenue * (SELECT count(*) FROM chosen) > (SELECT sum(total_amount_paid) FROM chosen)
ORDER BY revenue DESC, film_title
"""

REVENUE_BUCKETS = f"""
WITH pairs AS (
    SELECT sum(total_amount_paid) AS spent FROM ({SPEND_EXPORT}) GROUP BY customer_name, film_title)
SELECT CASE WHEN spent < 10 THEN '< $10' WHEN spent > 50 THEN '> $50' ELSE '$10 - $50' END
        AS revenue_bucket,
    count(*) AS pair_count
FROM pairs GROUP BY ALL ORDER BY 2 DESC, 1
"""

TOP_FILMS_BY_RENTALS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, film_id)::INTEGER AS position, film_id, title,
    count(*) AS rentals
FROM rentals JOIN inventory USING (inventory_id) JOIN films USING (film_id)
GROUP BY film_id, title ORDER BY position LIMIT 10
"""

FILM_REVENUE = """
SELECT film_id, title, count(DISTINCT rental_id) AS rentals,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM rentals JOIN inventory USING (inventory_id) JOIN films USING (film_id)
    LEFT JOIN payments USING (rental_id)
GROUP BY ALL
"""

CATEGORY_SHARES = f"""
WITH wide AS ({WIDE_RENTALS}), whole AS (SELECT count(*) FROM wide)
SELECT category, count(*) AS rentals,
    ((2000 * count(*) + (FROM whole)) // (2 * (FROM whole))) / 10 AS percentage
FROM wide GROUP BY category ORDER BY 2 DESC, 1
"""

CATEGORY_DURATIONS = f"""
SELECT category, avg(epoch_us(return_date) - epoch_us(rental_date)) / 86400e6 AS avg_duration_days,
    count(return_date) AS returned_rentals
FROM ({WIDE_RENTALS}) GROUP BY ALL ORDER BY 2 DESC, 1
"""

_GENRE_PIVOT_COLUMNS = ", ".join(
    f"""count(*) FILTER (category = '{genre}') AS "{genre.lower()}" """
    for genre in _GENRES
)

GENRES_BY_MONTH = f"""
SELECT strftime(rental_date, '%Y-%m') AS rental_month, {_GENRE_PIVOT_COLUMNS},
    count(*) FILTER (category NOT IN {tuple(_GENRES)}) AS other
FROM ({WIDE_RENTALS}) GROUP BY ALL ORDER BY 1
"""

# Exact counts for validating the sketch-based estimates.
CUSTOMERS_PER_CATEGORY_AND_MONTH = f"""
SELECT category, coalesce(period, 'all') AS month, count(*) AS rentals,
    count(DISTINCT customer_id) AS customers
FROM (SELECT *, strftime(rental_date, '%Y-%m') AS period FROM ({WIDE_RENTALS}))
GROUP BY GROUPING SETS ((category, period), (category))
"""

TOP_CUSTOMERS_BY_RENTALS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, customer_id)::INTEGER AS position, customer_id,
    first_name, last_name, count(*) AS rental_count
FROM rentals LEFT JOIN rental_customers USING (customer_id)
GROUP BY customer_id, first_name, last_name ORDER BY position LIMIT 5
"""

TOP_CUSTOMERS_BY_SPEND = """
SELECT row_number() OVER (ORDER BY sum(amount) DESC, customer_id)::INTEGER AS position, customer_id,
    first_name || ' ' || last_name AS customer_name, sum(amount)::DECIMAL(28, 2) AS total_spend
FROM payments JOIN rental_customers USING (customer_id) WHERE customer_name IS NOT NULL
GROUP BY customer_id, customer_name ORDER BY position LIMIT 10
"""

TOP_CUSTOMERS_PER_COUNTRY = """
SELECT country, rentals.customer_id, first_name || ' ' || last_name AS customer_name,
    sum(amount)::DECIMAL(28, 2) AS total_payment,
    rank() OVER (PARTITION BY country ORDER BY sum(amount) DESC)::INTEGER AS country_rank
FROM rentals JOIN rental_customers USING (customer_id) JOIN stores USING (store_id)
    JOIN payments USING (rental_id)
GROUP BY 1, 2, 3 QUALIFY country_rank <= 3 ORDER BY 1, 4 DESC, 2
"""

CUSTOMER_SUMMARIES = f"""
WITH favourites AS (
    SELECT customer_id, category FROM ({WIDE_RENTALS}) GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1)
SELECT customer_id,
    (SELECT count(*) FROM rentals WHERE customer_id = c.customer_id) AS rentals,
    (SELECT max(rental_date) FROM rentals WHERE customer_id = c.customer_id) AS last_rental,
    (SELECT sum(amount) FROM payments WHERE customer_id = c.customer_id)::DECIMAL(28, 2)
        AS total_spend,
    category AS favourite_category
FROM rental_customers c LEFT JOIN favourites USING (customer_id)
"""

STORE_REVENUE = """
SELECT store_id, sum(amount)::DECIMAL(28, 2) AS total_revenue
FROM payments JOIN rentals USING (rental_id) JOIN inventory USING (inventory_id)
    JOIN stores USING (store_id)
GROUP BY ALL ORDER BY 1
"""

STORE_MONTHS = """
SELECT store_id, strftime(rental_date, '%Y-%m') AS month, country,
    count(DISTINCT rental_id) AS rentals, count(DISTINCT rentals.customer_id) AS customers,
    count(DISTINCT rental_id) FILTER (return_date IS NULL) AS unreturned,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM rentals JOIN inventory USING (inventory_id) JOIN stores USING (store_id)
    LEFT JOIN payments USING (rental_id)
GROUP BY 1, 2, 3
"""

RENTALS_PER_MONTH = """
SELECT strftime(rental_date, '%Y-%m') AS month, count(*) AS rentals
FROM rentals GROUP BY ALL ORDER BY 1
"""

RENTALS_PER_WEEKDAY = """
SELECT day_number, dayname(DATE '2023-12-31' + day_number) AS day_of_week,
    nullif(count(rental_id), 0) AS rentals
FROM unnest([1, 2, 3, 4, 5, 6, 7]) days(day_number)
    LEFT JOIN rentals ON isodow(rental_date) = day_number
GROUP BY day_number ORDER BY 1
"""

RENTALS_PER_HOUR = """
SELECT hour(rental_date)::INTEGER AS rental_hour, count(*) AS rentals
FROM rentals GROUP BY ALL ORDER BY 1
"""

MONTHS_BY_YEAR = """
SELECT month(rental_date)::INTEGER AS month,
    nullif(count(*) FILTER (year(rental_date) = 2023), 0) AS y2023,
    nullif(count(*) FILTER (year(rental_date) = 2024), 0) AS y2024,
    nullif(count(*) FILTER (year(rental_date) = 2025), 0) AS y2025
FROM rentals GROUP BY 1 ORDER BY 1
"""

OPEN_LOANS_ON_DATE = """
SELECT rental_id, customer_id, rental_date::DATE AS from_date, return_date::DATE AS to_date
FROM rentals WHERE from_date <= '2025-08-23' AND (to_date IS NULL OR to_date > '2025-08-23')
"""

DOUBLE_BOOKINGS = """
SELECT a.inventory_id, a.rental_id AS rental_a, b.rental_id AS rental_b,
    greatest(a.rental_date, b.rental_date)::DATE AS overlap_from,
    least(a.return_date, b.return_date)::DATE AS overlap_to
FROM rentals a JOIN rentals b ON a.inventory_id = b.inventory_id AND a.rental_id < b.rental_id
WHERE overlap_to IS NULL OR overlap_from < overlap_to
"""

OVERLAPS_PER_LOAN = f"""
SELECT inventory_id, rental_id, count(*) AS "overlaps"
FROM (SELECT inventory_id, unnest([rental_a, rental_b]) AS rental_id FROM ({DOUBLE_BOOKINGS}))
GROUP BY ALL
"""

OPEN_LOANS_PER_STORE_AND_DAY = """
WITH loans AS (
    SELECT store_id, rental_date::DATE AS from_date, return_date::DATE AS to_date
    FROM rentals JOIN inventory USING (inventory_id) WHERE to_date IS NULL OR from_date < to_date),
spans AS (
    SELECT store_id, min(from_date) AS first_day,
        (SELECT max(greatest(rental_date, return_date))::DATE FROM rentals) AS last_day
    FROM loans SEMI JOIN stores USING (store_id) GROUP BY store_id),
grid AS (
    SELECT store_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date
    FROM spans)
SELECT grid.*, count(from_date) AS loans_out
FROM grid LEFT JOIN loans ON loans.store_id = grid.store_id
    AND from_date <= date AND date < coalesce(to_date, 'infinity')
GROUP BY ALL
"""

FILMS_RENTED_TOGETHER = """
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY film_id) AS size FROM (
        SELECT DISTINCT film_id, customer_id
        FROM rentals JOIN inventory USING (inventory_id) JOIN films USING (film_id))),
pairs AS (
    SELECT a.film_id, b.film_id AS other_film_id, count(*) AS shared_customers,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id
    GROUP BY a.film_id, b.film_id, a.size, b.size)
SELECT film_id,
    (row_number() OVER (PARTITION BY film_id ORDER BY similarity DESC, other_film_id))::INTEGER
        AS "position",
    other_film_id, shared_customers, similarity
FROM pairs QUALIFY "position" <= 5
"""

PAYMENT_HISTOGRAM = """
WITH ends AS (
    SELECT CASE WHEN min(amount) = max(amount) THEN 0.5 ELSE 0 END AS pad,
        (min(amount) - pad)::DECIMAL(30, 2) AS low, (max(amount) + pad)::DECIMAL(30, 2) AS high
    FROM payments HAVING count(*) > 0),
bins AS (
    SELECT bin, low * 20 + (high - low) * (bin - 1) AS lower_20, lower_20 + high - low AS upper_20
    FROM (SELECT *, unnest(range(1, 21))::INTEGER AS bin FROM ends))
SELECT bin, lower_20::DOUBLE / 20 AS lower_edge, upper_20::DOUBLE / 20 AS upper_edge,
    (SELECT count(*) FROM payments
        WHERE amount * 20 >= lower_20 AND (amount * 20 < upper_20 OR bin = 20)) AS payments
FROM bins
"""

PAYMENT_DENSITY = """
WITH shape AS (
    SELECT min(amount)::DOUBLE AS low, (max(amount) - min(amount))::DOUBLE AS span,
        stddev_samp(amount) * pow(count(*), -0.2) AS h
    FROM payments HAVING min(amount) < max(amount)),
grid AS (
    SELECT *, low + span * point / 199 AS x
    FROM (SELECT *, unnest(range(200))::INTEGER AS point FROM shape)),
curve AS (
    SELECT point, x, span / 20 / (h * sqrt(2 * pi()))
        * (SELECT sum(exp(-pow((x - amount::DOUBLE) / h, 2) / 2)) FROM payments) AS raw_height
    FROM grid)
SELECT point, x, CASE WHEN raw_height < 1e-12 THEN 0 ELSE raw_height END AS height FROM curve
"""

PAYMENT_BOX_STATS = """
WITH paid AS (SELECT dayname(payment_date) AS day_of_week, amount FROM payments),
boxes AS (
    SELECT day_of_week, quantile_cont((amount * 100)::DOUBLE, [0.25, 0.5, 0.75]) AS cents
    FROM paid GROUP BY ALL),
fenced AS (
    SELECT *, (amount * 100)::DOUBLE BETWEEN cents[1] - 1.5 * (cents[3] - cents[1])
        AND cents[3] + 1.5 * (cents[3] - cents[1]) AS inside
    FROM paid JOIN boxes USING (day_of_week))
SELECT day_of_week, count(*) AS payments, max(cents[1]) / 100 AS q1, max(cents[2]) / 100 AS median,
    max(cents[3]) / 100 AS q3, min(amount) FILTER (inside) AS lower_whisker,
    max(amount) FILTER (inside) AS upper_whisker, count(*) FILTER (NOT inside) AS outliers
FROM fenced GROUP BY day_of_week
"""

PAYMENT_TOTALS_BY_TIME_OF_DAY = """
SELECT CASE WHEN hour(payment_date) BETWEEN 6 AND 17 THEN 'Day' ELSE 'Night' END AS time_of_day,
    sum(amount)::DECIMAL(28, 2) AS total_amount
FROM payments GROUP BY ALL
"""

DUPLICATE_PAYMENTS = """
SELECT customer_id, rental_id, amount, payment_date, min(payment_id) AS first_payment_id,
    count(*) AS postings, (sum(amount) - amount)::DECIMAL(28, 2) AS excess
FROM payments GROUP BY 1, 2, 3, 4 HAVING postings > 1
"""
