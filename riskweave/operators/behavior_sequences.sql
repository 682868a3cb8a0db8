-- Sub-behaviour tokens per user, ascending by ts + behavior, ties by token.
SELECT user_id,
       list(CAST(sub_behavior AS VARCHAR) ORDER BY ts + behavior, CAST(sub_behavior AS VARCHAR)) AS tokens
FROM browse_history WHERE behavior BETWEEN 0 AND 299 AND sub_behavior BETWEEN 0 AND 11
GROUP BY user_id
