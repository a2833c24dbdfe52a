-- Distinct sellers (a NULL seller_id counting as one seller) with a delivered unit per purchase date, all years.
with o as (
  select order_id, order_purchase_timestamp as placed_at from shop_orders
  where order_status = 'delivered' and order_purchase_timestamp is not null
)
select cast(o.placed_at as date) as placed_date,
       count(distinct i.seller_id) + max(case when i.seller_id is null then 1 else 0 end) as active_sellers
from order_items i join o using (order_id)
group by 1
