-- Playlists, tracks, credits and names per crawl and artist.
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
credited as (
  select crawl_id, playlist_id, item ->> '$.track.id' as track_id,
         unnest(json_extract(item, '$.track.artists[*]')) as a
  from items
)
select crawl_id, a ->> '$.id' as artist_id, count(distinct playlist_id) as playlists,
       count(distinct track_id) as tracks, count(*) as items, count(distinct a ->> '$.name') as names
from credited where a ->> '$.id' is not null group by 1, 2
