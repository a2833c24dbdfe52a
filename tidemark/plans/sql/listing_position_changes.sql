-- Position of each listed playlist per crawl and its move since the category's previous crawl.
with lp as (select distinct * from listing_pages),
times as (
  select crawl_id, category_id, lag(crawl_id) over (partition by category_id order by crawl_time, crawl_id)
           as previous_crawl_id
  from (select crawl_id, min(category_id) as category_id, min(fetched_at) as crawl_time from lp group by 1)
),
entries as (
  select crawl_id, page_offset, unnest(arr) as e, unnest(range(len(arr))) as pos
  from (select crawl_id, page_offset, json_extract(body, '$.playlists.items[*]') as arr
        from lp where http_status = 200)
),
pos as (select crawl_id, e ->> '$.id' as playlist_id, min(page_offset + pos) as entry_position from entries group by 1, 2)
select p.crawl_id, p.playlist_id, t.category_id, p.entry_position::int as entry_position,
       q.entry_position::int as previous_position, (q.entry_position - p.entry_position)::int as moved
from pos p left join times t on t.crawl_id = p.crawl_id
left join pos q on q.crawl_id = t.previous_crawl_id and q.playlist_id = p.playlist_id
