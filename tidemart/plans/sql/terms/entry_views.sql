-- Usable page rows with no page before them.
SELECT * FROM page_rows WHERE mid IS NOT NULL AND ts IS NOT NULL AND last_page_id IS NULL
