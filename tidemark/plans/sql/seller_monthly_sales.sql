-- Per seller and month of 2017: distinct orders, units, sales and the monthly active flag.
with pairs as (
    select i.seller_id, i.order_id, i.price, o.order_purchase_timestamp as placed_at
    from order_items i join shop_orders o on i.order_id = o.order_id
    where o.order_status = 'delivered' and year(o.order_purchase_timestamp) = 2017
)
select cast(date_trunc('month', placed_at) as date) as placed_month, seller_id,
       count(distinct (order_id, placed_at)) as orders, count(*) as units, cast(sum(price) as decimal(38,2)) as sales,
       count(distinct (order_id, placed_at)) >= 25 as is_monthly_active
from pairs group by 1, 2
