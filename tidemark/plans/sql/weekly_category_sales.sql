-- Units and price sum per Monday-start week and category, delivered orders of 2017.
select cast(date_trunc('week', o.order_purchase_timestamp) as date) as placed_week,
       p.product_category_name as product_category, count(*) as units, cast(sum(i.price) as decimal(38,2)) as total_price
from order_items i join shop_orders o on i.order_id = o.order_id
left join products p on i.product_id = p.product_id
where o.order_status = 'delivered' and year(o.order_purchase_timestamp) = 2017
group by 1, 2
