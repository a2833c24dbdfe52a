-- Orders placed, delivered and still open at the end of each day, counted order by order.
with state as (
    select distinct on (order_id) * from shop_orders order by order_id, extracted_at desc
), counted as (
    select cast(order_purchase_timestamp as date) as placed, cast(order_delivered_timestamp as date) as delivered
    from state
    where order_purchase_timestamp is not null and coalesce(order_status, '') not in ('canceled', 'unavailable')
      and (coalesce(order_status, '') <> 'delivered' or order_delivered_timestamp is not null)
), days as (
    select cast(unnest(generate_series(min(placed), greatest(max(placed), max(delivered)), interval 1 day)) as date) as calendar_date
    from counted
)
select calendar_date, count(*) filter (where placed = calendar_date) as placed,
       count(*) filter (where delivered = calendar_date) as delivered,
       count(*) filter (where placed <= calendar_date and (delivered is null or delivered > calendar_date)) as open_orders
from days, counted
group by calendar_date
