-- Playlist pairs of one crawl sharing at least five distinct tracks, with the Jaccard index.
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
sets as (
  select distinct crawl_id, playlist_id, item ->> '$.track.id' as track_id from items
  where item ->> '$.track.id' is not null
),
sizes as (select crawl_id, playlist_id, count(*) as n from sets group by 1, 2),
shared as (
  select a.crawl_id, a.playlist_id as playlist_a, b.playlist_id as playlist_b, count(*) as shared
  from sets a join sets b on a.crawl_id = b.crawl_id and a.track_id = b.track_id and a.playlist_id < b.playlist_id
  group by 1, 2, 3 having count(*) >= 5
)
select s.crawl_id, s.playlist_a, s.playlist_b, s.shared,
       s.shared::double / (sa.n + sb.n - s.shared)::double as jaccard
from shared s
join sizes sa on sa.crawl_id = s.crawl_id and sa.playlist_id = s.playlist_a
join sizes sb on sb.crawl_id = s.crawl_id and sb.playlist_id = s.playlist_b
