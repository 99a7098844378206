-- uses: order_item_status
SELECT record_id,
       CASE WHEN contains(fulfillment_status, 'RTO') AND len(sent) < 2 THEN '013'
            WHEN len(sent) = 0 THEN '050'
            WHEN regexp_matches(sent[1], '0(0[1-9]|1[0-9]|2[0-2])$') THEN right(sent[1], 3)
            ELSE '052' END AS normalised_code,
       CASE WHEN regexp_matches(fulfillment_status, 'RTO|^Cancelled$')
              OR trim(repaired_status, e' \t\r\n') = 'Cancelled' THEN normalised_code END AS final_code
FROM (SELECT *, [code FOR code IN [cancellation_code, f_cancellation_code] IF code IS NOT NULL] AS sent
      FROM order_items)
JOIN (SELECT DISTINCT * FROM order_item_status) USING (record_id)
