-- Landed rows delivered two or more times, with their number of copies.
select 'listing_pages' as source, crawl_id, null::varchar as playlist_id, page_offset::int as page_offset,
       count(*) as copies
from listing_pages
group by crawl_id, category_id, page_offset, http_status, fetched_at, body having count(*) >= 2
union all
select 'playlist_docs', crawl_id, playlist_id, 0, count(*) from playlist_docs
group by crawl_id, playlist_id, http_status, fetched_at, body having count(*) >= 2
union all
select 'item_pages', crawl_id, playlist_id, page_offset::int, count(*) from item_pages
group by crawl_id, playlist_id, page_offset, http_status, fetched_at, body having count(*) >= 2
