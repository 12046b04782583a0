-- The staging table after loading the first batch.
SELECT artist, title, play_cnt, listener_cnt, tag1, tag2, tag3, tag4, tag5 FROM track_staging WHERE batch_name = (SELECT min(batch_name) FROM track_staging)
