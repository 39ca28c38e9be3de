-- uses: warehouse
, registry_latest AS (
    SELECT provider_code, provider_name, is_active, provider_status FROM (
        SELECT *, row_number() OVER (PARTITION BY provider_code ORDER BY onboarded_at DESC) AS rn
        FROM provider_registry WHERE provider_code IS NOT NULL)
    WHERE rn = 1
)
SELECT d.provider_key, d.provider_code,
       CASE WHEN r.provider_code IS NULL THEN d.provider_code ELSE r.provider_name END AS provider_name,
       CASE WHEN r.provider_code IS NULL THEN NULL ELSE r.is_active END AS is_active,
       d.insert_timestamp,
       CASE WHEN r.provider_code IS NULL THEN NULL ELSE r.provider_status END AS provider_status
FROM dim_provider d LEFT JOIN registry_latest r ON d.provider_code = r.provider_code
