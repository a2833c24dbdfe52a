-- Tracks added to or removed from a playlist between consecutive successful fetches.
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
sets as (
  select distinct crawl_id, playlist_id, track_id from (
    select crawl_id, playlist_id, unnest(arr) ->> '$.track.id' as track_id from arrs)
  where track_id is not null
),
fetches as (
  select playlist_id, crawl_id, previous_crawl_id from (
    select playlist_id, crawl_id,
           lag(crawl_id) over (partition by playlist_id order by fetched_at, crawl_id) as previous_crawl_id
    from docs)
  where previous_crawl_id is not null
)
select f.playlist_id, f.crawl_id, f.previous_crawl_id, s.track_id, 'added' as change_kind
from fetches f join sets s on s.playlist_id = f.playlist_id and s.crawl_id = f.crawl_id
where not exists (select 1 from sets o where o.playlist_id = f.playlist_id and o.crawl_id = f.previous_crawl_id
                  and o.track_id = s.track_id)
union all
select f.playlist_id, f.crawl_id, f.previous_crawl_id, s.track_id, 'removed'
from fetches f join sets s on s.playlist_id = f.playlist_id and s.crawl_id = f.previous_crawl_id
where not exists (select 1 from sets o where o.playlist_id = f.playlist_id and o.crawl_id = f.crawl_id
                  and o.track_id = s.track_id)
