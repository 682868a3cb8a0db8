-- Ten log-scale sales classes between the smallest and largest value, halves rounding up.
WITH texts AS (SELECT regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS text FROM listing_lines),
bodies AS (SELECT regexp_replace(text, ',$', '') AS body FROM texts WHERE length(text) > 10),
objects AS (
  SELECT json_extract(body, '$.image_paths') AS paths, json_extract(body, '$.view_sales') AS sales
  FROM bodies WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
firsts AS (
  SELECT json_extract_string(paths, '$[0]') AS first_path, json_type(paths, '$[0]') AS first_type,
         CASE WHEN json_type(sales) = 'VARCHAR' THEN trim(json_extract_string(sales, '$'))
              WHEN json_type(sales) IN ('BIGINT', 'UBIGINT') THEN CAST(sales AS VARCHAR) END AS sales_text
  FROM objects WHERE json_type(paths) = 'ARRAY' AND json_array_length(paths) > 0
),
listings AS (
  SELECT split_part(first_path, '/', 2) AS image_name, TRY_CAST(sales_text AS BIGINT) AS view_sales
  FROM firsts
  WHERE first_type = 'VARCHAR' AND contains(first_path, '/') AND regexp_full_match(sales_text, '[+-]?[0-9]+')
    AND TRY_CAST(sales_text AS BIGINT) IS NOT NULL
),
dedup AS (SELECT image_name, max(view_sales) AS view_sales FROM listings GROUP BY image_name),
logged AS (SELECT *, CASE WHEN view_sales > 0 THEN ln(view_sales) ELSE 0.0 END AS v FROM dedup),
bounds AS (SELECT min(v) AS lo, max(v) AS hi FROM logged)
SELECT image_name, view_sales,
       CAST(CASE WHEN hi = lo THEN 0 ELSE floor((v - lo) / ((hi - lo) / 9) + 0.5) END AS INTEGER) AS sales_class
FROM logged, bounds
