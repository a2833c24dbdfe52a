-- Item rows whose order or product is unknown.
select i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price,
       i.order_id not in (select order_id from shop_orders where order_id is not null) as missing_order,
       i.product_id not in (select product_id from products where product_id is not null) as missing_product
from order_items i
where i.order_id not in (select order_id from shop_orders where order_id is not null)
   or i.product_id not in (select product_id from products where product_id is not null)
