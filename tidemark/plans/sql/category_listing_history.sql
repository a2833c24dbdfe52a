-- Playlists listed per crawl and the change in the listed set since the category's previous crawl.
with lp as (select distinct * from listing_pages),
times as (
  select crawl_id, category_id, crawl_time,
         lag(crawl_id) over (partition by category_id order by crawl_time, crawl_id) as previous_crawl_id
  from (select crawl_id, min(category_id) as category_id, min(fetched_at) as crawl_time from lp group by 1)
),
entries as (
  select crawl_id, unnest(json_extract(body, '$.playlists.items[*]')) ->> '$.id' as playlist_id
  from lp where http_status = 200
),
ids as (select distinct crawl_id, playlist_id from entries where playlist_id is not null)
select t.crawl_id, t.category_id, t.crawl_time,
       (select count(*) from entries e where e.crawl_id = t.crawl_id) as entries,
       (select count(distinct playlist_id) from entries e where e.crawl_id = t.crawl_id) as playlists,
       (select max((body ->> '$.playlists.total')::bigint) from lp
         where lp.crawl_id = t.crawl_id and lp.page_offset = 0 and lp.http_status = 200) as reported_total,
       case when t.previous_crawl_id is not null then
         (select count(*) from ids a where a.crawl_id = t.crawl_id
            and not exists (select 1 from ids b where b.crawl_id = t.previous_crawl_id and b.playlist_id = a.playlist_id))
       end as added,
       case when t.previous_crawl_id is not null then
         (select count(*) from ids b where b.crawl_id = t.previous_crawl_id
            and not exists (select 1 from ids a where a.crawl_id = t.crawl_id and a.playlist_id = b.playlist_id))
       end as removed
from times t
where exists (select 1 from lp where lp.crawl_id = t.crawl_id and lp.http_status = 200)
