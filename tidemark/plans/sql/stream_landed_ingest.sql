-- Distinct union of the three landed tables in one raw layout.
select 'listing_pages' as source, crawl_id, category_id, null::varchar as playlist_id, page_offset::int as page_offset,
       http_status, fetched_at, body
from listing_pages
union
select 'playlist_docs', crawl_id, null, playlist_id, 0, http_status, fetched_at, body from playlist_docs
union
select 'item_pages', crawl_id, null, playlist_id, page_offset::int, http_status, fetched_at, body from item_pages
