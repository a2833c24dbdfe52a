-- One alert per distinct landed row whose status is not 200, with error.message of the body.
select source, crawl_id, playlist_id, page_offset, http_status, fetched_at,
       try(json_extract_string(body, '$.error.message')) as error_message
from (
  select 'listing_pages' as source, crawl_id, null::varchar as playlist_id, page_offset::int as page_offset,
         http_status, fetched_at, body, category_id
  from listing_pages
  union
  select 'playlist_docs', crawl_id, playlist_id, 0, http_status, fetched_at, body, null from playlist_docs
  union
  select 'item_pages', crawl_id, playlist_id, page_offset::int, http_status, fetched_at, body, null from item_pages
)
where http_status <> 200
