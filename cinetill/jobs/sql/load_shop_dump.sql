-- Control totals of every column once the characters that Latin-9 lacks have become "?".
WITH cells AS (
    SELECT 'customers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'shop_orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'orderdetail', * FROM (SELECT COLUMNS(*)::VARCHAR FROM orderdetail)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'inventory', * FROM (SELECT COLUMNS(*)::VARCHAR FROM inventory)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'movies', * FROM (SELECT COLUMNS(*)::VARCHAR FROM movies)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'people', * FROM (SELECT COLUMNS(*)::VARCHAR FROM people)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'credits', * FROM (SELECT COLUMNS(*)::VARCHAR FROM credits)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'movie_attributes', * FROM (SELECT COLUMNS(*)::VARCHAR FROM movie_attributes)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
), fields AS (
    SELECT 'customers' AS table_name, * FROM (DESCRIBE customers)
    UNION ALL SELECT 'shop_orders', * FROM (DESCRIBE shop_orders)
    UNION ALL SELECT 'orderdetail', * FROM (DESCRIBE orderdetail)
    UNION ALL SELECT 'products', * FROM (DESCRIBE products)
    UNION ALL SELECT 'inventory', * FROM (DESCRIBE inventory)
    UNION ALL SELECT 'movies', * FROM (DESCRIBE movies)
    UNION ALL SELECT 'people', * FROM (DESCRIBE people)
    UNION ALL SELECT 'credits', * FROM (DESCRIBE credits)
    UNION ALL SELECT 'movie_attributes', * FROM (DESCRIBE movie_attributes)
), totals AS (
    SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
           sum(length(value)) AS chars,
           sum(length(regexp_replace(translate(value, '€ŠšŽžŒœŸ', ''),
                                     '[^?¤¦¨´¸¼½¾\x{100}-\x{10FFFF}]', '', 'g'))) AS marks,
           sum(try_cast(value AS DECIMAL(18, 2))) AS amount
    FROM cells GROUP BY ALL
)
SELECT table_name, column_name, coalesce(row_count, 0) AS row_count,
       coalesce(null_count, 0) AS null_count,
       if(column_type = 'VARCHAR', coalesce(chars, 0), NULL)::BIGINT AS chars,
       if(column_type = 'VARCHAR', coalesce(marks, 0), NULL)::BIGINT AS marks,
       if(column_type LIKE 'DECIMAL%', coalesce(amount, 0), NULL)::DECIMAL(28, 2) AS amount
FROM fields LEFT JOIN totals USING (table_name, column_name)
