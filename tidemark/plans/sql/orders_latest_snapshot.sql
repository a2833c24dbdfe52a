-- Each order's most recently extracted row.
select distinct * from shop_orders
qualify row_number() over (partition by order_id order by extracted_at desc) = 1
