-- Each month of 2017: its three best-selling categories by units.
with m as (
    select cast(date_trunc('month', o.order_purchase_timestamp) as date) as placed_month,
           p.product_category_name as product_category, count(*) as num_sold
    from order_items i join shop_orders o on i.order_id = o.order_id
    left join products p on i.product_id = p.product_id
    where o.order_status = 'delivered' and year(o.order_purchase_timestamp) = 2017
    group by 1, 2
)
select placed_month,
       cast(row_number() over (partition by placed_month order by num_sold desc, product_category asc nulls last) as int) as category_rank,
       product_category, num_sold
from m qualify category_rank <= 3
