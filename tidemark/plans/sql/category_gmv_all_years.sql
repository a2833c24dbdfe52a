-- Each year's November top three categories and their weekly cumulative GMV within the year.
with sales as (
    select i.price, o.order_purchase_timestamp as placed_at, year(o.order_purchase_timestamp) as sales_year,
           p.product_category_name as product_category
    from order_items i join shop_orders o on i.order_id = o.order_id
    left join products p on i.product_id = p.product_id
    where o.order_status = 'delivered' and o.order_purchase_timestamp is not null
),
ranked as (
    select sales_year, product_category,
           row_number() over (partition by sales_year order by count(*) desc, product_category asc nulls last) as r
    from sales where month(placed_at) = 11 group by 1, 2
),
top3 as (select * from ranked where r <= 3),
weekly as (
    select s.sales_year, cast(date_trunc('week', placed_at) as date) as placed_week, s.product_category, sum(price) as w
    from sales s join top3 t on s.sales_year = t.sales_year and s.product_category = t.product_category
    group by 1, 2, 3
),
g as (select *, sum(w) over (partition by sales_year, product_category order by placed_week) as gmv from weekly)
select cast(sales_year as int) as sales_year, placed_week, product_category, cast(gmv as decimal(38,2)) as gmv,
       cast(gmv as double) / nullif(cast(lag(gmv) over (partition by sales_year, product_category order by placed_week) as double), 0) as gmv_growth_rate
from g
union all
select cast(sales_year as int), null, null, null, null from top3 where product_category is null
