-- Every distinct item row with its order's newest state and the reason it is set aside, if any.
with state as (
    select * from shop_orders
    qualify row_number() over (partition by order_id order by extracted_at desc) = 1
)
select i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id, i.price, i.freight_value,
       lower(trim(o.order_status, ' ')) as order_status, o.order_purchase_timestamp as placed_at,
       o.order_delivered_timestamp as delivered_at, lower(trim(p.product_category_name, ' ')) as product_category,
       case when o.order_id is null then 'unknown_order'
            when o.order_purchase_timestamp is null then 'no_purchase_time' end as quarantine_reason
from (select distinct * from order_items) i
left join state o on i.order_id = o.order_id
left join (select distinct * from products) p on i.product_id = p.product_id
