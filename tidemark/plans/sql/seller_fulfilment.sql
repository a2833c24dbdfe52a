-- Per seller: orders, delivered and unfulfilled ones, and the mean days from purchase to delivery.
with state as (
    select * from shop_orders
    qualify row_number() over (partition by order_id order by extracted_at desc) = 1
)
select i.seller_id, count(*) as orders, count(*) filter (o.order_status = 'delivered') as delivered_orders,
       count(*) filter (o.order_status in ('canceled', 'unavailable')) as unfulfilled_orders,
       avg(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_timestamp) / 86400e6)
           filter (o.order_status = 'delivered') as mean_delivery_days
from (select distinct order_id, seller_id from order_items) i join state o on i.order_id = o.order_id
group by i.seller_id
