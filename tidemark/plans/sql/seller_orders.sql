-- Distinct delivered seller orders of 2017.
select distinct i.order_id, i.seller_id, o.order_purchase_timestamp as placed_at
from order_items i join shop_orders o on i.order_id = o.order_id
where o.order_status = 'delivered' and year(o.order_purchase_timestamp) = 2017
