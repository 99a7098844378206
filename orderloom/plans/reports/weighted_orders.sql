-- Order rows with their provider key and what each adds to the counts of orders.
SELECT *, lower(seller_np || '_' || provider_id) AS provider_key, coalesce(no_key, 0) AS n,
       if(order_status = 'Delivered', n, 0) AS n_delivered, if(order_status = 'Cancelled', n, 0) AS n_cancelled,
       if(on_time_del = 1, n_delivered, 0) AS n_on_time
FROM order_level
