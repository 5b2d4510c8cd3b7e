-- Each report request with the lines of its day that match its keyword.
SELECT *
FROM (
    SELECT *,
        [lower(t) FOR t IN regexp_extract_all(item_name, '\p{Han}|(?:[^\PL\p{Han}]|[^\PN\p{Han}])+')] AS terms
    FROM report_requests
)
JOIN sold_lines ON create_date = report_date
WHERE len(terms) > 0 AND list_has_all(tokens, terms)
