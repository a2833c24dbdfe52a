-- Units and summed price per Monday-start week and product category over delivered orders, all years.
with o as (
  select order_id, order_purchase_timestamp as placed_at from shop_orders
  where order_status = 'delivered' and order_purchase_timestamp is not null
)
select cast(date_trunc('week', o.placed_at) as date) as placed_week, p.product_category_name as product_category,
       count(*) as units, cast(sum(i.price) as decimal(38, 2)) as total_price
from order_items i join o using (order_id) left join products p using (product_id)
group by 1, 2
