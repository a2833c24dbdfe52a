-- Monthly active sellers and mean weekly / daily active sellers, every year.
with units as (
    select distinct i.order_id, i.seller_id, o.order_purchase_timestamp as placed_at
    from order_items i join shop_orders o on i.order_id = o.order_id
    where o.order_status = 'delivered' and o.order_purchase_timestamp is not null
),
per as (
    select 'day' as grain, cast(placed_at as date) as p, seller_id, count(*) as n from units group by all
    union all
    select 'week', cast(date_trunc('week', placed_at) as date), seller_id, count(*) from units group by all
    union all
    select 'month', cast(date_trunc('month', placed_at) as date), seller_id, count(*) from units group by all
),
stats as (
    select grain, p, cast(date_trunc('month', p) as date) as m,
           sum(case when n >= (case grain when 'day' then 1 when 'week' then 5 else 25 end) then 1 else 0 end) as k
    from per group by grain, p
)
select m.p as placed_month, cast(m.k as bigint) as monthly_active_sellers,
       (select avg(k) from stats w where w.grain = 'week' and w.m = m.p) as avg_weekly_active_sellers,
       (select avg(k) from stats d where d.grain = 'day' and d.m = m.p) as avg_daily_active_sellers
from stats m where m.grain = 'month'
