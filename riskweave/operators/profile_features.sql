-- Five attribute values per user with a valid profile; smallest tuple wins.
WITH valid AS (
  SELECT DISTINCT user_id, attr_1, attr_2, attr_3, attr_4, attr_5 FROM user_info
  WHERE attr_1 IS NOT NULL AND attr_2 IS NOT NULL AND attr_3 IS NOT NULL AND attr_4 IS NOT NULL AND attr_5 IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY attr_1, attr_2, attr_3, attr_4, attr_5) AS rn FROM valid
)
SELECT user_id, CAST(attr_1 AS DOUBLE) AS attr_1, CAST(attr_2 AS DOUBLE) AS attr_2, CAST(attr_3 AS DOUBLE) AS attr_3,
       CAST(attr_4 AS DOUBLE) AS attr_4, CAST(attr_5 AS DOUBLE) AS attr_5
FROM ranked WHERE rn = 1
