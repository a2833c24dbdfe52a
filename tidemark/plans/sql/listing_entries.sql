-- Listing entries: one row per element of playlists.items of every distinct 200 listing page.
with pages as (select distinct * from listing_pages where http_status = 200),
arrs as (
  select crawl_id, category_id, page_offset, json_extract(body, '$.playlists.items[*]') as arr from pages
),
exploded as (
  select crawl_id, category_id, page_offset, unnest(arr) as e, unnest(range(len(arr))) as pos from arrs
)
select crawl_id, category_id, (page_offset + pos)::int as entry_position,
       e ->> '$.id' as playlist_id, e ->> '$.name' as name, e ->> '$.description' as description,
       e ->> '$.snapshot_id' as snapshot_id, e ->> '$.tracks.href' as tracks_url,
       (e ->> '$.tracks.total')::bigint as total_tracks
from exploded
