-- Followers at every successful fetch of a playlist and the change since its previous fetch.
with d as (
  select playlist_id, crawl_id, fetched_at, (body ->> '$.followers.total')::bigint as followers
  from (select distinct * from playlist_docs where http_status = 200)
)
select playlist_id, crawl_id, fetched_at, followers,
       lag(followers) over w as previous_followers, followers - lag(followers) over w as follower_change
from d window w as (partition by playlist_id order by fetched_at, crawl_id)
