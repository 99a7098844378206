-- uses: order_items_clean
SELECT *,
       if(contains(status_list, ','), 'In Process', status_list) AS order_status,
       CASE WHEN contains(consolidated_category, 'F&B') AND contains(consolidated_category, 'Undefined') THEN 'F&B'
            WHEN contains(consolidated_category, ',') THEN 'Multi Category'
            ELSE consolidated_category END AS category
FROM (SELECT load_day, network_order_id, network_transaction_id,
             coalesce(string_agg(DISTINCT domain_code, ',' ORDER BY domain_code), '') AS domain_code,
             string_agg(DISTINCT item_status, ',' ORDER BY item_status) AS status_list,
             string_agg(DISTINCT category, ',' ORDER BY category) AS consolidated_category
      FROM order_items_clean
      WHERE network_order_id IS NOT NULL AND network_transaction_id IS NOT NULL
      GROUP BY ALL)
