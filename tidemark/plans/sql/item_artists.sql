-- Artist credits of assembled items; a NULL track or empty artist list keeps one NULL credit.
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
),
with_artists as (
  select crawl_id, playlist_id, item_position, item ->> '$.track.id' as track_id,
         json_extract(item, '$.track.artists[*]') as arts
  from items
),
credited as (
  select crawl_id, playlist_id, item_position, track_id, unnest(arts) as a, unnest(range(len(arts))) as apos
  from with_artists where len(arts) > 0
)
select crawl_id, playlist_id, item_position, apos::int as artist_position, a ->> '$.id' as artist_id,
       a ->> '$.name' as artist_name, track_id
from credited
union all
select crawl_id, playlist_id, item_position, null::int, null, null, track_id
from with_artists where arts is null or len(arts) = 0
