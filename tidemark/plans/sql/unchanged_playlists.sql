-- Listed playlists whose snapshot id equals the one listed in the category's previous crawl.
with lp as (select distinct * from listing_pages),
times as (
  select crawl_id, category_id, lag(crawl_id) over (partition by category_id order by crawl_time, crawl_id)
           as previous_crawl_id
  from (select crawl_id, min(category_id) as category_id, min(fetched_at) as crawl_time from lp group by 1)
),
listed as (
  select distinct crawl_id, e ->> '$.id' as playlist_id, e ->> '$.snapshot_id' as snapshot_id
  from (select crawl_id, unnest(json_extract(body, '$.playlists.items[*]')) as e from lp where http_status = 200)
)
select distinct n.crawl_id, n.playlist_id, t.category_id, t.previous_crawl_id, n.snapshot_id
from listed n join times t on t.crawl_id = n.crawl_id
join listed o on o.crawl_id = t.previous_crawl_id and o.playlist_id = n.playlist_id and o.snapshot_id = n.snapshot_id
where n.snapshot_id is not null
