-- Error of three forecast rules on each category's last four full weeks.
with pairs as (
    select p.product_category_name as product_category, i.price,
           cast(date_trunc('week', o.order_purchase_timestamp) as date) as week
    from order_items i join shop_orders o on i.order_id = o.order_id
    left join products p on i.product_id = p.product_id
    where o.order_status = 'delivered' and o.order_purchase_timestamp is not null
), span as (
    select min(week) as first_week, date_diff('day', min(week), max(week)) // 7 - 4 as history from pairs
), weeks as (
    select c.product_category, w.i, s.history, coalesce(sum(p.price), 0) as value
    from (select distinct product_category from pairs) c cross join span s
    cross join lateral (select unnest(range(s.history + 4)) as i) w
    left join pairs p on p.product_category is not distinct from c.product_category
                     and p.week = s.first_week + cast(7 * w.i as integer)
    group by all
), lines as (
    select product_category, regr_slope(value, i) as slope, regr_intercept(value, i) as intercept,
           max(value) filter (i = history - 1) as last_value
    from weeks where i < history group by all
), forecasts as (
    select h.product_category, h.value, unnest(['trend', 'last_week', 'year_ago']) as rule,
           unnest([l.intercept + l.slope * h.i, cast(l.last_value as double), cast(coalesce(y.value, 0) as double)]) as forecast
    from weeks h join lines l on h.product_category is not distinct from l.product_category
    left join weeks y on y.product_category is not distinct from h.product_category and y.i = h.i - 52
    where h.i >= h.history and h.history >= 2
)
select product_category, rule, cast(sum(value) as decimal(38,2)) as actual_value,
       avg(abs(forecast - cast(value as double))) as mean_abs_error
from forecasts group by all
