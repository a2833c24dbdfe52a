-- Per crawl: distinct landed rows of each table, failures, and the first and last fetch time.
with rows as (
  select 'listing_pages' as source, crawl_id, category_id, null::varchar as playlist_id, page_offset::int as page_offset,
         http_status, fetched_at, body
  from listing_pages
  union
  select 'playlist_docs', crawl_id, null, playlist_id, 0, http_status, fetched_at, body from playlist_docs
  union
  select 'item_pages', crawl_id, null, playlist_id, page_offset::int, http_status, fetched_at, body from item_pages
)
select crawl_id,
       count(*) filter (where source = 'listing_pages') as listing_pages,
       count(*) filter (where source = 'playlist_docs') as playlist_docs,
       count(*) filter (where source = 'item_pages') as item_pages,
       count(*) filter (where http_status <> 200) as failed,
       min(fetched_at) as started_at, max(fetched_at) as finished_at
from rows group by crawl_id
