-- Units per category in November 2017.
select p.product_category_name as product_category, count(*) as num_sold
from order_items i join shop_orders o on i.order_id = o.order_id
left join products p on i.product_id = p.product_id
where o.order_status = 'delivered'
  and o.order_purchase_timestamp >= timestamp '2017-11-01' and o.order_purchase_timestamp < timestamp '2017-12-01'
group by 1
