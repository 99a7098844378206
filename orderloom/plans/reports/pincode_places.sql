-- Each listed pincode once, with its smallest non-empty values.
-- uses: pincode_sheet_load
SELECT pincode, min(nullif(statename, '')) AS statename, min(nullif(tier, '')) AS tier, min(nullif(zones, '')) AS zone
FROM pincode_sheet_load
WHERE pincode != ''
GROUP BY pincode
