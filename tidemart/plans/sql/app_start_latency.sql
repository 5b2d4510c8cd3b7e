SELECT version_code, operate_system, starts, timed,
    times[(50 * timed + 99) // 100] AS p50_ms,
    times[(90 * timed + 99) // 100] AS p90_ms,
    times[(99 * timed + 99) // 100] AS p99_ms,
    ad_starts, ad_skips
FROM (
    SELECT version_code, operate_system, count(*) AS starts, count(*) FILTER (loading_time_ms >= 0) AS timed,
        list(loading_time_ms ORDER BY loading_time_ms) FILTER (loading_time_ms >= 0) AS times,
        count(open_ad_id) AS ad_starts, count(open_ad_id) FILTER (open_ad_skip_ms > 0) AS ad_skips
    FROM (SELECT DISTINCT payload, device.*, launch.* FROM app_messages WHERE is_start)
    GROUP BY ALL
)
