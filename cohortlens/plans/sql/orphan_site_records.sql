SELECT r.dataset, count(*) AS "rows"
FROM cohort_records r LEFT JOIN sites s ON lower(regexp_replace(dataset, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = s.site_code
WHERE s.site_code IS NULL
GROUP BY r.dataset
