-- Sellers by the month they first became active, and how many of them are active in each later month.
with units as (
    select distinct i.order_id, i.seller_id, o.order_purchase_timestamp as placed_at
    from order_items i join shop_orders o on i.order_id = o.order_id
    where o.order_status = 'delivered' and o.order_purchase_timestamp is not null
), monthly as (
    select seller_id, cast(date_trunc('month', placed_at) as date) as month, count(*) as n from units group by all
), active as (
    select seller_id, month, min(month) over (partition by seller_id) as cohort_month from monthly where n >= 25
), cohorts as (
    select cohort_month, count(*) as cohort_sellers from active where month = cohort_month group by all
)
select c.cohort_month, m.month as active_month, c.cohort_sellers, count(a.month) as active_sellers,
       count(a.month) / c.cohort_sellers as retention
from cohorts c
join (select distinct month from monthly) m on m.month >= c.cohort_month
left join active a on a.cohort_month = c.cohort_month and a.month = m.month
group by 1, 2, 3
