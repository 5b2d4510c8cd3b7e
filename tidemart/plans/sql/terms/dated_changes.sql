-- Changes of rows with an integer id, with the day of the row's create_time if that is valid.
SELECT *,
    CASE WHEN created SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d' AND created >= '0001'
        AND try_cast(created AS TIMESTAMP) IS NOT NULL THEN created[:10] END AS create_date
FROM (SELECT *, field['create_time'] AS created FROM change_events)
WHERE op IS NOT NULL AND id IS NOT NULL
