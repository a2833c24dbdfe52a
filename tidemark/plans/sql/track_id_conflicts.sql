-- Track ids, NULL included, with two or more distinct track rows within one crawl.
with docs as (select distinct * from playlist_docs where http_status = 200),
pages as (
  select distinct p.* from item_pages p
  where p.http_status = 200
    and exists (select 1 from docs d where d.crawl_id = p.crawl_id and d.playlist_id = p.playlist_id)
),
arrs as (
  select crawl_id, playlist_id, json_extract(body, '$.tracks.items[*]') as arr from docs
  union all
  select crawl_id, playlist_id, json_extract(body, '$.items[*]') from pages
),
exploded as (select crawl_id, playlist_id, unnest(arr) as item from arrs),
items as (
  select crawl_id, item from exploded
  union all
  select d.crawl_id, null::json from docs d
  where not exists (select 1 from exploded x where x.crawl_id = d.crawl_id and x.playlist_id = d.playlist_id)
),
versions as (
  select distinct crawl_id, item ->> '$.track.album.album_type' as album_type, item ->> '$.track.id' as id,
         item ->> '$.track.name' as name, (item ->> '$.track.popularity')::int as popularity,
         item ->> '$.track.uri' as uri
  from items
)
select crawl_id, id as track_id, count(*) as versions, min(popularity) as min_popularity,
       max(popularity) as max_popularity
from versions group by crawl_id, id having count(*) >= 2
