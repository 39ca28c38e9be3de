-- uses: activity
, stays AS (
    SELECT account_stage, stage_valid_to IS NOT NULL AS has_ended,
           date_diff('day', stage_valid_from, coalesce(stage_valid_to, TIMESTAMP '2024-04-01 00:00:00')) AS days
    FROM account_stage_backfill
), lengths AS (
    SELECT e.account_stage, e.days AS stay_days, count(*) AS at_risk, count(*) FILTER (s.has_ended AND s.days = e.days) AS ended
    FROM (SELECT DISTINCT account_stage, days FROM stays WHERE has_ended) e
    JOIN stays s ON s.account_stage = e.account_stage AND s.days >= e.days
    GROUP BY ALL
), shares AS (
    SELECT a.*, (SELECT product(1 - b.ended / b.at_risk) FROM lengths b
                 WHERE b.account_stage = a.account_stage AND b.stay_days <= a.stay_days) AS share_remaining
    FROM lengths a
)
SELECT *, min(stay_days) FILTER (share_remaining <= 0.5 + 1e-9) OVER (PARTITION BY account_stage) AS median_days FROM shares
