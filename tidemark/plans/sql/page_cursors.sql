-- Paging cursor of every distinct 200 page: next URL and its integer offset and limit.
with facts as (
  select 'listing_pages' as source, crawl_id, null::varchar as playlist_id, page_offset,
         body ->> '$.playlists.next' as next_url
  from (select distinct * from listing_pages where http_status = 200)
  union all
  select 'playlist_docs', crawl_id, playlist_id, 0, body ->> '$.tracks.next'
  from (select distinct * from playlist_docs where http_status = 200)
  union all
  select 'item_pages', crawl_id, playlist_id, page_offset, body ->> '$.next'
  from (select distinct * from item_pages where http_status = 200)
),
params as (
  select *, regexp_extract(next_url, '[?&]offset=([^&#]*)', 1) as o,
            regexp_extract(next_url, '[?&]limit=([^&#]*)', 1) as l
  from facts
)
select source, crawl_id, playlist_id, page_offset::int as page_offset, next_url,
       case when regexp_full_match(o, '[+-]?[0-9]+') then try_cast(o as int) end as next_offset,
       case when regexp_full_match(l, '[+-]?[0-9]+') then try_cast(l as int) end as next_limit
from params
