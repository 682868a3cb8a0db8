-- Sub-behaviour tokens per user, newest first, ties by token descending.
SELECT user_id,
       list(CAST(sub_behavior AS VARCHAR) ORDER BY ts DESC, CAST(sub_behavior AS VARCHAR) DESC) AS tokens
FROM browse_history WHERE behavior BETWEEN 0 AND 299 AND sub_behavior BETWEEN 0 AND 11
GROUP BY user_id
