-- Weekly cumulative GMV of November 2017's top three categories, through 2017.
with sales as (
    select i.price, o.order_purchase_timestamp as placed_at, p.product_category_name as product_category
    from order_items i join shop_orders o on i.order_id = o.order_id
    left join products p on i.product_id = p.product_id
    where o.order_status = 'delivered' and year(o.order_purchase_timestamp) = 2017
),
top3 as (
    select product_category, count(*) as num_sold from sales
    where placed_at >= timestamp '2017-11-01' and placed_at < timestamp '2017-12-01'
    group by 1 order by num_sold desc, product_category asc nulls last limit 3
),
weekly as (
    select cast(date_trunc('week', placed_at) as date) as placed_week, product_category, sum(price) as w
    from sales where product_category in (select product_category from top3 where product_category is not null)
    group by 1, 2
),
g as (
    select placed_week, product_category,
           sum(w) over (partition by product_category order by placed_week) as gmv from weekly
)
select placed_week, product_category, cast(gmv as decimal(38,2)) as gmv,
       cast(gmv as double) / nullif(cast(lag(gmv) over (partition by product_category order by placed_week) as double), 0)
           as gmv_growth_rate
from g
union all
select null, null, null, null from top3 where product_category is null
order by placed_week asc nulls last, product_category asc nulls last
