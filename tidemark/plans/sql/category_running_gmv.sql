-- Weekly sales, cumulative GMV and growth per category through 2017.
with w as (
    select cast(date_trunc('week', o.order_purchase_timestamp) as date) as placed_week,
           p.product_category_name as product_category, sum(i.price) as weekly_sales
    from order_items i join shop_orders o on i.order_id = o.order_id
    left join products p on i.product_id = p.product_id
    where o.order_status = 'delivered' and year(o.order_purchase_timestamp) = 2017
    group by 1, 2
),
g as (
    select *, sum(weekly_sales) over (partition by product_category order by placed_week) as gmv from w
)
select placed_week, product_category, cast(weekly_sales as decimal(38,2)) as weekly_sales, cast(gmv as decimal(38,2)) as gmv,
       cast(gmv as double) / nullif(cast(lag(gmv) over (partition by product_category order by placed_week) as double), 0) as gmv_growth_rate
from g
