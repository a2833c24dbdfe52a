-- Successful playlist documents as flat columns.
select crawl_id, playlist_id, fetched_at, body ->> '$.id' as id, body ->> '$.name' as name,
       body ->> '$.description' as description, body ->> '$.snapshot_id' as snapshot_id,
       (body ->> '$.followers.total')::bigint as followers_total, (body ->> '$.tracks.total')::bigint as tracks_total,
       body ->> '$.tracks.next' as tracks_next, json_array_length(body, '$.tracks.items')::int as first_page_items
from (select distinct * from playlist_docs where http_status = 200)
