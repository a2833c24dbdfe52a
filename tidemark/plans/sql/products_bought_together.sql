-- For each product, the five others that most delivered orders hold beside it.
with held as (
    select distinct order_id, product_id from order_items
    where order_id in (select order_id from shop_orders where order_status = 'delivered')
), pairs as (
    select a.product_id, b.product_id as partner_id, count(*) as orders_together
    from held a join held b on a.order_id = b.order_id and a.product_id <> b.product_id
    group by all
), ranked as (
    select *, row_number() over (partition by product_id order by orders_together desc, partner_id) as partner_rank
    from pairs
)
select r.product_id, r.partner_rank, r.partner_id, r.orders_together, r.orders_together / h.orders as order_share
from ranked r join (select product_id, count(*) as orders from held group by all) h on r.product_id = h.product_id
where r.partner_rank <= 5
