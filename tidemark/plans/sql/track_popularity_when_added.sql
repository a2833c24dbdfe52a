-- Popularity of each track at the time a playlist added it and at its last reading, found with an as-of join.
with docs as (
    select distinct * from playlist_docs where http_status = 200
), pages as (
    select distinct * from item_pages where http_status = 200
), items as (
    select crawl_id, playlist_id, unnest(from_json(body -> '$.tracks.items', '["JSON"]')) as item from docs
    union all
    select crawl_id, playlist_id, unnest(from_json(body -> '$.items', '["JSON"]')) from pages
), tracks as (
    select crawl_id, playlist_id, item ->> '$.added_at' as added_at, item ->> '$.track.id' as track_id,
           cast(item ->> '$.track.popularity' as int) as popularity
    from items where item ->> '$.track.id' is not null
), readings as (
    select t.track_id, c.crawl_time, t.crawl_id, max(t.popularity) as popularity
    from tracks t join (select crawl_id, min(fetched_at) as crawl_time from listing_pages group by crawl_id) c using (crawl_id)
    group by all having max(t.popularity) is not null
), latest as (
    select track_id, arg_max(popularity, (crawl_time, crawl_id)) as popularity_now from readings group by track_id
), per_time as (
    select track_id, crawl_time, arg_max(popularity, crawl_id) as popularity from readings group by all
), additions as (
    select distinct playlist_id, track_id, try_cast(rtrim(added_at, 'Z') as timestamp) as added_at from tracks
)
select a.playlist_id, a.track_id, a.added_at, r.popularity as popularity_then, l.popularity_now
from additions a
asof left join per_time r on a.track_id = r.track_id and a.added_at >= r.crawl_time
left join latest l on a.track_id = l.track_id
where a.added_at is not null
