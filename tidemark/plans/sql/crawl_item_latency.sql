-- Seconds between each distinct landed row and the first row of its crawl.
with rows as (
  select 'listing_pages' as source, crawl_id, null::varchar as playlist_id, page_offset, http_status, fetched_at
  from (select distinct * from listing_pages)
  union all
  select 'playlist_docs', crawl_id, playlist_id, 0, http_status, fetched_at from (select distinct * from playlist_docs)
  union all
  select 'item_pages', crawl_id, playlist_id, page_offset, http_status, fetched_at from (select distinct * from item_pages)
)
select source, crawl_id, playlist_id, page_offset::int as page_offset, http_status,
       (epoch_us(fetched_at) - epoch_us(min(fetched_at) over (partition by crawl_id)))::double / 1e6
         as seconds_after_start
from rows
