-- Active sellers per observed day, week and month of 2017.
with units as (
    select distinct i.order_id, i.seller_id, o.order_purchase_timestamp as placed_at
    from order_items i join shop_orders o on i.order_id = o.order_id
    where o.order_status = 'delivered' and year(o.order_purchase_timestamp) = 2017
),
per as (
    select 'day' as grain, cast(placed_at as date) as p, seller_id, count(*) as n from units group by all
    union all
    select 'week', cast(date_trunc('week', placed_at) as date), seller_id, count(*) from units group by all
    union all
    select 'month', cast(date_trunc('month', placed_at) as date), seller_id, count(*) from units group by all
)
select grain, p as period_start, cast(date_trunc('month', p) as date) as placed_month,
       cast(sum(case when n >= (case grain when 'day' then 1 when 'week' then 5 else 25 end) then 1 else 0 end) as bigint) as num_active_sellers
from per group by grain, p
