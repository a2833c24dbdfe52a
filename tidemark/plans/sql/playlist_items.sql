-- Assembled playlist items: document items, then continuation-page items at page offset + index;
-- a playlist with no items at all keeps one row at position 0 with NULL item fields.
with docs as (select distinct * from playlist_docs where http_status = 200),
pages as (
  select distinct p.* from item_pages p
  where p.http_status = 200
    and exists (select 1 from docs d where d.crawl_id = p.crawl_id and d.playlist_id = p.playlist_id)
),
first_arr as (select crawl_id, playlist_id, 0 as base, json_extract(body, '$.tracks.items[*]') as arr from docs),
rest_arr as (select crawl_id, playlist_id, page_offset as base, json_extract(body, '$.items[*]') as arr from pages),
exploded as (
  select crawl_id, playlist_id, base, unnest(arr) as item, unnest(range(len(arr))) as pos
  from (select * from first_arr union all select * from rest_arr)
),
items as (
  select crawl_id, playlist_id, (base + pos)::int as item_position, item from exploded
  union all
  select d.crawl_id, d.playlist_id, 0, null::json from docs d
  where not exists (select 1 from exploded x where x.crawl_id = d.crawl_id and x.playlist_id = d.playlist_id)
)
select crawl_id, playlist_id, item_position, item ->> '$.added_at' as added_at,
       (item ->> '$.is_local')::boolean as is_local,
       item ->> '$.track.id' as track_id, item ->> '$.track.name' as track_name,
       (item ->> '$.track.popularity')::int as popularity, item ->> '$.track.uri' as uri,
       item ->> '$.track.album.album_type' as album_type,
       case when json_type(item, '$.track') = 'OBJECT' then json_array_length(item, '$.track.artists')::int end
         as artist_count
from items
