"""Approximate and graph jobs against exact brute-force answers computed in DuckDB and Python."""

import os

import pytest

from compare import duck_rows
from tidemark.plans import commerce

ITEMS = """
with docs as (select distinct * from playlist_docs where http_status = 200),
pages as (select distinct * from item_pages where http_status = 200),
arrs as (
  select crawl_id, playlist_id, json_extract(body, '$.tracks.items[*]') as arr from docs
  union all
  select crawl_id, playlist_id, json_extract(body, '$.items[*]') from pages
),
items as (select crawl_id, playlist_id, unnest(arr) as item from arrs)
"""

CATEGORIES = "cats as (select crawl_id, min(category_id) as category_id from listing_pages group by 1)"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _union_find_components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        label = min(members)
        for m in members:
            out[m] = (label, len(members))
    return out


DELIVERED = """with o as (select order_id, order_purchase_timestamp as placed_at from shop_orders
  where order_status = 'delivered' and order_purchase_timestamp is not null)"""


def test_monthly_distinct_sellers_within_five_percent(spark, base):
    exact = dict(duck_rows(DELIVERED + """
        select cast(date_trunc('month', placed_at) as date), count(distinct seller_id)
        from order_items join o using (order_id) group by 1""", base))
    got = {r.placed_month: r.approx_sellers for r in commerce.approx_monthly_distinct_sellers(spark, base).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def test_category_price_quantiles_rank(spark, base):
    prices = duck_rows(DELIVERED + """
        select p.product_category_name, i.price from order_items i join o using (order_id)
        left join products p using (product_id) where year(o.placed_at) = 2017""", base)
    per_cat: dict = {}
    for cat, price in prices:
        per_cat.setdefault(cat, []).append(float(price))
    got = {r.product_category: r for r in commerce.approx_category_price_quantiles(spark, base).collect()}
    assert set(got) == set(per_cat)
    for cat, ps in per_cat.items():
        ps.sort()
        n = len(ps)
        assert got[cat].units == n
        for q, v in ((0.5, got[cat].p50_price), (0.9, got[cat].p90_price)):
            ranks = [i + 1 for i, x in enumerate(ps) if x == float(v)]
            assert ranks, (cat, q, v)
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1), (cat, q, v)
