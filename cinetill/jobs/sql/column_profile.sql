-- Row, null and distinct counts of every column of three tables.
WITH figures AS (
    SELECT 'shop_orders' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM shop_orders
    ) UNPIVOT (counts FOR column_name IN (*))
    UNION ALL
    SELECT 'orderdetail', * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM orderdetail
    ) UNPIVOT (counts FOR column_name IN (*))
    UNION ALL
    SELECT 'customers', * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM customers
    ) UNPIVOT (counts FOR column_name IN (*))
)
SELECT table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
       counts[3] AS distinct_count
FROM figures
