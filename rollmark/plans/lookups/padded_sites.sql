-- The site numbers behind each three-character site.
SELECT lpad(site_text, 3, '0') AS site, count(DISTINCT site_text) AS n_numbers, min(site_text::BIGINT) AS least,
       max(site_text::BIGINT) AS greatest
FROM $site_numbers
GROUP BY ALL
