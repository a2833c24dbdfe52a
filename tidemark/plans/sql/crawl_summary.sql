-- Volume and timing of each crawl over the distinct rows of the three landed tables.
with lp as (select distinct * from listing_pages),
pd as (select distinct * from playlist_docs),
ip as (select distinct * from item_pages),
rows as (
  select crawl_id, category_id, http_status, fetched_at, 'l' as src,
         case when http_status = 200 then coalesce(json_array_length(body, '$.playlists.items'), 0) end as entries,
         null::bigint as items
  from lp
  union all
  select crawl_id, null, http_status, fetched_at, 'd', null,
         case when http_status = 200 then coalesce(json_array_length(body, '$.tracks.items'), 0) end
  from pd
  union all
  select crawl_id, null, http_status, fetched_at, 'p', null,
         case when http_status = 200 then coalesce(json_array_length(body, '$.items'), 0) end
  from ip
)
select crawl_id, min(category_id) as category_id, count(*) filter (where src = 'l') as listing_pages,
       count(*) filter (where src = 'd') as playlist_docs, count(*) filter (where src = 'p') as item_pages,
       coalesce(sum(entries), 0)::bigint as listed_entries, coalesce(sum(items), 0)::bigint as items,
       count(*) filter (where http_status <> 200) as failed, min(fetched_at) as started_at,
       max(fetched_at) as finished_at
from rows group by crawl_id
