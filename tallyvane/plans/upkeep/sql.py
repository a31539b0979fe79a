"""DuckDB reference queries that the tests use to validate the table maintenance jobs."""

# (table, ID column, foreign key column, parent table)
_FOREIGN_KEYS = (
    ("rentals", "rental_id", "inventory_id", "inventory"),
    ("rentals", "rental_id", "customer_id", "rental_customers"),
    ("payments", "payment_id", "customer_id", "rental_customers"),
    ("payments", "payment_id", "rental_id", "rentals"),
    ("inventory", "inventory_id", "film_id", "films"),
    ("inventory", "inventory_id", "store_id", "stores"),
    ("rental_customers", "customer_id", "store_id", "stores"),
)

_ORPHANS = " UNION ALL ".join(
    f"""
    SELECT '{table}', 'foreign_key:{column}', {row_id} FROM {table}
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent})"""
    for table, row_id, column, parent in _FOREIGN_KEYS
)

CONSTRAINT_VIOLATIONS = f"""
WITH offences(table_name, rule, row_id) AS (
    SELECT 'places', 'primary_key', place_id FROM places
    QUALIFY count(*) OVER (PARTITION BY place_id) > 1
    UNION ALL SELECT 'places', 'not_null:name', place_id FROM places WHERE name IS NULL
    UNION ALL SELECT 'weather_readings', 'primary_key', reading_id FROM weather_readings
    QUALIFY count(*) OVER (PARTITION BY reading_id) > 1
    UNION ALL SELECT 'weather_readings', 'unique', reading_id FROM weather_readings
    QUALIFY count(DISTINCT reading_id) OVER (PARTITION BY city, utc_timestamp, local_timestamp) > 1
    UNION ALL {_ORPHANS})
SELECT *, count(*) AS row_count FROM offences GROUP BY ALL
"""

REFRESHED_ORDER_SUMMARY = """
SELECT c_custkey AS customer_id, c_name AS name,
    count(o_orderkey) FILTER (o_orderdate < '1996-01-01') AS stale_orders,
    sum(o_totalprice) FILTER (o_orderdate < '1996-01-01' AND isfinite(o_totalprice)) AS stale_spent,
    count(o_orderkey) AS total_orders,
    sum(o_totalprice) FILTER (isfinite(o_totalprice)) AS total_spent
FROM customer LEFT JOIN orders ON o_custkey = c_custkey GROUP BY c_custkey, c_name
"""
