-- Top-three category GMV with every week of 2017 present.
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
weeks as (
    select cast(unnest(generate_series(date '2016-12-26', date '2017-12-25', interval 7 day)) as date) as placed_week
),
spine as (
    select w.placed_week, t.product_category from weeks w, top3 t where t.product_category is not null
),
weekly as (
    select cast(date_trunc('week', placed_at) as date) as placed_week, product_category, sum(price) as w
    from sales group by 1, 2
),
f as (
    select s.placed_week, s.product_category, coalesce(w.w, 0) as weekly_sales
    from spine s left join weekly w using (placed_week, product_category)
),
g as (select *, sum(weekly_sales) over (partition by product_category order by placed_week) as gmv from f)
select placed_week, product_category, cast(weekly_sales as decimal(38,2)) as weekly_sales, cast(gmv as decimal(38,2)) as gmv,
       cast(gmv as double) / nullif(cast(lag(gmv) over (partition by product_category order by placed_week) as double), 0) as gmv_growth_rate
from g
