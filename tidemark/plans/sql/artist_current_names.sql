-- Latest name of every artist by fetched_at, ties by the greater name.
with docs as (select distinct * from playlist_docs where http_status = 200),
pages as (select distinct * from item_pages where http_status = 200),
arrs as (
  select crawl_id, playlist_id, fetched_at, 0 as base, json_extract(body, '$.tracks.items[*]') as arr from docs
  union all
  select crawl_id, playlist_id, fetched_at, page_offset, json_extract(body, '$.items[*]') from pages
),
items as (
  select crawl_id, playlist_id, fetched_at, base, unnest(arr) as item, unnest(range(len(arr))) as pos from arrs
),
credited as (
  select fetched_at, unnest(json_extract(item, '$.track.artists[*]')) as a from items
),
named as (
  select a ->> '$.id' as artist_id, a ->> '$.name' as name, fetched_at from credited
  where a ->> '$.id' is not null and a ->> '$.name' is not null
),
ranked as (
  select *, row_number() over (partition by artist_id order by fetched_at desc, name desc) as r,
         count(distinct name) over (partition by artist_id) as names_seen
  from named
)
select artist_id, name, fetched_at as last_seen, names_seen from ranked where r = 1
