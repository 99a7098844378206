SELECT record_id,
       CASE WHEN c = '' THEN 'F&B'
            WHEN c IS NULL AND (s = 'hub.zunkabite.example/partner' OR contains(s, 'ovenquill')) THEN 'F&B'
            WHEN starts_with(c, 'Agri') OR contains(domain_code, 'AGR') OR contains(s, 'krishvolo') THEN 'Agriculture'
            WHEN c IS NULL AND contains(s, 'sabzorra') THEN 'Grocery'
            WHEN c IS NULL AND contains(s, 'tavomeal') THEN 'F&B'
            WHEN i IN ('F&B', 'Grocery') THEN i
            WHEN i IS NULL THEN 'Undefined'
            ELSE coalesce(c, 'Others') END AS category
FROM (SELECT record_id, domain_code, seller_np AS s, item_category AS i, item_consolidated_category AS c
      FROM order_items)
