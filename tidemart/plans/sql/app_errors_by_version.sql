SELECT dt, version_code, count(*) AS messages, count(*) FILTER (is_error) AS errors, errors / messages AS error_rate,
    count(DISTINCT mid) AS devices, count(DISTINCT mid) FILTER (is_error) AS error_devices,
    first(error_code ORDER BY times DESC, error_code) FILTER (error_code IS NOT NULL) AS top_error_code
FROM (
    SELECT *, count(*) OVER (PARTITION BY dt, version_code, error_code) AS times
    FROM (
        SELECT DISTINCT payload, strftime(event_time, '%Y-%m-%d') AS dt, device.version_code, device.mid,
            is_error, failure.error_code
        FROM app_messages
        WHERE has_common AND event_time IS NOT NULL
    )
)
GROUP BY dt, version_code
