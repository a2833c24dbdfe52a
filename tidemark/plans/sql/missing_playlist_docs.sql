-- Listed playlists with no 200 document in their crawl, with the status of a failed document row.
with pages as (select distinct * from listing_pages where http_status = 200),
listed as (
  select crawl_id, min(category_id) as category_id, e ->> '$.id' as playlist_id
  from (select crawl_id, category_id, unnest(json_extract(body, '$.playlists.items[*]')) as e from pages)
  group by crawl_id, e ->> '$.id'
),
docs as (select distinct * from playlist_docs)
select l.crawl_id, l.playlist_id, l.category_id,
       (select max(d.http_status) from docs d
         where d.crawl_id = l.crawl_id and d.playlist_id = l.playlist_id and d.http_status <> 200)::int as doc_status
from listed l
where not exists (select 1 from docs d where d.crawl_id = l.crawl_id and d.playlist_id = l.playlist_id
                  and d.http_status = 200)
