-- Ten tracks on the most playlists per crawl, then most items, then track id.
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
per_track as (
  select crawl_id, item ->> '$.track.id' as track_id, count(distinct playlist_id) as playlists,
         count(*) as occurrences
  from items where item ->> '$.track.id' is not null group by 1, 2
),
ranked as (
  select *, row_number() over (partition by crawl_id order by playlists desc, occurrences desc, track_id) as r
  from per_track
)
select crawl_id, r::int as track_rank, track_id, playlists, occurrences from ranked where r <= 10
