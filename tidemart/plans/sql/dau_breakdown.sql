SELECT dt, attribute, attribute_value, count(*) AS devices,
    count(*) / sum(count(*)) OVER (PARTITION BY dt, attribute) AS share
FROM (
    SELECT dt,
        unnest(['channel', 'province_id', 'version_code', 'is_new', 'user_gender']) AS attribute,
        unnest([channel, province_id, version_code, is_new, gender]) AS attribute_value
    FROM first_visits LEFT JOIN user_info ON user_id = CAST(id AS VARCHAR)
)
GROUP BY dt, attribute, attribute_value
