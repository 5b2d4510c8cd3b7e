-- The elements of the displays and actions of page messages, with their scalar fields as text.
SELECT *, map_from_entries([
    (name, element ->> ('$.' || name))
    FOR name IN ['display_type', 'action_id', 'item', 'item_type', 'order', 'pos_id', 'ts']
    IF json_type(element, '$.' || name) NOT IN ('OBJECT', 'ARRAY')
]) AS field
FROM (
    SELECT *, unnest(elements) AS element, CAST(generate_subscripts(elements, 1) AS INT) AS item_no
    FROM (
        SELECT *, 'displays' AS kind, json_extract(doc, '$.displays[*]') AS elements FROM app_messages
        UNION ALL
        SELECT *, 'actions', json_extract(doc, '$.actions[*]') FROM app_messages
    )
    WHERE is_page
)
