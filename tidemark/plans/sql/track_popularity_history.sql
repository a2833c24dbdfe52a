-- Popularity per track and crawl with the maximum of the track's previous crawl by crawl time.
with docs as (select distinct * from playlist_docs where http_status = 200),
pages as (select distinct * from item_pages where http_status = 200),
arrs as (
  select crawl_id, playlist_id, fetched_at, 0 as base, json_extract(body, '$.tracks.items[*]') as arr from docs
  union all
  select crawl_id, playlist_id, fetched_at, page_offset, json_extract(body, '$.items[*]') from pages
),
items as (
  select crawl_id, playlist_id, fetched_at, base, unnest(arr) as item, unnest(range(len(arr))) as pos from arrs
),
times as (select crawl_id, min(fetched_at) as crawl_time from (select distinct * from listing_pages) group by 1),
per as (
  select item ->> '$.track.id' as track_id, crawl_id, min((item ->> '$.track.popularity')::int) as min_popularity,
         max((item ->> '$.track.popularity')::int) as max_popularity, count(*) as occurrences
  from items where item ->> '$.track.id' is not null group by 1, 2
)
select p.track_id, p.crawl_id, t.crawl_time, p.min_popularity, p.max_popularity, p.occurrences,
       lag(p.max_popularity) over (partition by p.track_id order by t.crawl_time nulls first, p.crawl_id) as previous_max
from per p left join times t using (crawl_id)
