-- Spells of each seller without 30 days between two orders, compared order by order.
with units as (
    select distinct i.order_id, i.seller_id, o.order_purchase_timestamp as placed_at
    from order_items i join shop_orders o on i.order_id = o.order_id
    where o.order_status = 'delivered' and o.order_purchase_timestamp is not null
), marked as (
    select *, coalesce(placed_at - lag(placed_at) over (partition by seller_id order by placed_at) < interval 30 day, false) as goes_on
    from units
), numbered as (
    select *, count(*) filter (where not goes_on) over (partition by seller_id order by placed_at) as spell from marked
), spells as (
    select seller_id, min(placed_at) as spell_start, max(placed_at) as spell_end, count(*) as orders
    from numbered group by seller_id, spell
)
select *, epoch_us(lead(spell_start) over (partition by seller_id order by spell_start) - spell_end) / 86400e6 as dormant_days
from spells
