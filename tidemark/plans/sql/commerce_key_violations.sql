-- Keys held by more than one row in the commerce tables.
select 'shop_orders' as table_name, order_id as key_value, count(*) as row_count,
       count(distinct (order_id, customer_id, order_status, order_purchase_timestamp, order_delivered_timestamp, extracted_at)) as distinct_rows
from shop_orders group by order_id having count(*) > 1
union all
select 'order_items', order_id || '|' || cast(order_item_id as varchar), count(*),
       count(distinct (order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value))
from order_items group by order_id, order_item_id having count(*) > 1
union all
select 'products', product_id, count(*),
       count(distinct (product_id, product_category_name, product_name_length, product_description_length, product_photos_qty, product_weight_g))
from products group by product_id having count(*) > 1
