-- uses: activity
, pairs AS (
    SELECT account_stage AS from_stage,
           lead(account_stage) OVER (PARTITION BY account_key ORDER BY stage_valid_from) AS to_stage,
           lead(stage_valid_from) OVER (PARTITION BY account_key ORDER BY stage_valid_from) AS nxt
    FROM account_stage_backfill
), ranks(stage, pos) AS (
    VALUES ('New Account', 1), ('First Week', 2), ('First Month', 3), ('Established', 4)
)
SELECT p.from_stage, p.to_stage, count(*) AS transitions,
       coalesce(max(t.pos) < max(f.pos), FALSE) AS backward
FROM pairs p LEFT JOIN ranks f ON f.stage = p.from_stage LEFT JOIN ranks t ON t.stage = p.to_stage
WHERE p.nxt IS NOT NULL
GROUP BY p.from_stage, p.to_stage
