-- App messages with their sections as structs. doc is null unless the payload is a JSON object.
SELECT msg_offset, shard, payload, doc,
    json_type(doc, '$.err') IS NOT DISTINCT FROM 'OBJECT' AS is_error,
    json_type(doc, '$.common') IS NOT DISTINCT FROM 'OBJECT' AS has_common,
    json_type(doc, '$.page') IS NOT DISTINCT FROM 'OBJECT' AND has_common AND NOT is_error AS is_page,
    json_type(doc, '$.start') IS NOT DISTINCT FROM 'OBJECT' AND has_common AND NOT is_error AS is_start,
    {
        mid: texts['common.mid'], user_id: texts['common.uid'], province_id: texts['common.ar'],
        channel: texts['common.ch'], is_new: texts['common.is_new'], model: texts['common.md'],
        operate_system: texts['common.os'], version_code: texts['common.vc'], brand: texts['common.ba']
    } AS device,
    {
        page_id: texts['page.page_id'], last_page_id: texts['page.last_page_id'],
        page_item: texts['page.item'], page_item_type: texts['page.item_type'],
        during_time: numbers['page.during_time'], source_type: texts['page.source_type']
    } AS page,
    {
        entry: texts['start.entry'], open_ad_id: texts['start.open_ad_id'],
        loading_time_ms: numbers['start.loading_time'], open_ad_ms: numbers['start.open_ad_ms'],
        open_ad_skip_ms: numbers['start.open_ad_skip_ms']
    } AS launch,
    {error_code: texts['err.error_code'], msg: texts['err.msg']} AS failure,
    numbers['ts'] AS ts,
    epoch_ms(CASE WHEN ts BETWEEN 0 AND 253402300799999 THEN ts END) AS event_time
FROM (
    SELECT *,
        CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc,
        flatten([
            [section || '.' || name FOR name IN json_keys(doc, '$.' || section) IF name SIMILAR TO '\w+']
            FOR section IN ['common', 'page', 'start', 'err']
        ]) || ['ts'] AS paths,
        [(p, doc ->> ('$.' || p)) FOR p IN list_distinct(paths)
            IF json_type(doc, '$.' || p) NOT IN ('OBJECT', 'ARRAY')] AS scalars,
        map_from_entries(scalars) AS texts,
        map_from_entries([(s[1], try_cast(s[2] AS BIGINT)) FOR s IN scalars IF s[2] SIMILAR TO '-?\d+']) AS numbers
    FROM app_log
)
