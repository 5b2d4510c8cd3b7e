-- Change events with their envelope, and the scalar fields of their data as text.
SELECT msg_offset, epoch_us(arrived_at) AS arrival_us, doc, field,
    envelope['table'] AS table_name,
    envelope['type'] AS change_type,
    CASE WHEN envelope['ts'] SIMILAR TO '-?\d+' THEN try_cast(envelope['ts'] AS BIGINT) END AS ts,
    CASE change_type
        WHEN 'insert' THEN 'I' WHEN 'bootstrap-insert' THEN 'I' WHEN 'update' THEN 'U' WHEN 'delete' THEN 'D'
    END AS op,
    json_type(doc, '$.data') IS NOT DISTINCT FROM 'OBJECT' AS has_data,
    field['id'] AS row_id,
    map_from_entries([
        (e.key, try_cast(e.value AS BIGINT))
        FOR e IN map_entries(field) IF CAST(try_cast(e.value AS BIGINT) AS VARCHAR) = e.value
    ]) AS ids,
    ids['id'] AS id
FROM (
    SELECT *,
        CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc,
        map_from_entries([
            (name, doc ->> ('$.' || name)) FOR name IN ['table', 'type', 'ts']
            IF json_type(doc, '$.' || name) NOT IN ('OBJECT', 'ARRAY')
        ]) AS envelope,
        [name FOR name IN list_distinct(json_keys(doc, '$.data')) IF name SIMILAR TO '\w+'] AS names,
        map_from_entries([
            (name, doc ->> ('$.data.' || name)) FOR name IN names
            IF json_type(doc, '$.data.' || name) NOT IN ('OBJECT', 'ARRAY')
        ]) AS field
    FROM db_changes
)
