-- Every unit of a delivered 2017 order, with purchase time and category.
select i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price,
       o.order_purchase_timestamp as placed_at, p.product_category_name as product_category
from order_items i join shop_orders o on i.order_id = o.order_id
left join products p on i.product_id = p.product_id
where o.order_status = 'delivered' and year(o.order_purchase_timestamp) = 2017
