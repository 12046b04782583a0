-- Catalog rows per weather condition whose tags hold one of its keywords.
SELECT 'Clear' AS condition, artist, title, play_cnt, listener_cnt, tag1, tag2, tag3, tag4, tag5, load_time FROM track_catalog WHERE (coalesce(contains(lower(tag1), 'happy'), false) OR coalesce(contains(lower(tag2), 'happy'), false) OR coalesce(contains(lower(tag3), 'happy'), false) OR coalesce(contains(lower(tag4), 'happy'), false) OR coalesce(contains(lower(tag5), 'happy'), false) OR coalesce(contains(lower(tag1), 'love'), false) OR coalesce(contains(lower(tag2), 'love'), false) OR coalesce(contains(lower(tag3), 'love'), false) OR coalesce(contains(lower(tag4), 'love'), false) OR coalesce(contains(lower(tag5), 'love'), false) OR coalesce(contains(lower(tag1), 'summer'), false) OR coalesce(contains(lower(tag2), 'summer'), false) OR coalesce(contains(lower(tag3), 'summer'), false) OR coalesce(contains(lower(tag4), 'summer'), false) OR coalesce(contains(lower(tag5), 'summer'), false) OR coalesce(contains(lower(tag1), 'sunny'), false) OR coalesce(contains(lower(tag2), 'sunny'), false) OR coalesce(contains(lower(tag3), 'sunny'), false) OR coalesce(contains(lower(tag4), 'sunny'), false) OR coalesce(contains(lower(tag5), 'sunny'), false) OR coalesce(contains(lower(tag1), 'upbeat'), false) OR coalesce(contains(lower(tag2), 'upbeat'), false) OR coalesce(contains(lower(tag3), 'upbeat'), false) OR coalesce(contains(lower(tag4), 'upbeat'), false) OR coalesce(contains(lower(tag5), 'upbeat'), false) OR coalesce(contains(lower(tag1), 'pop'), false) OR coalesce(contains(lower(tag2), 'pop'), false) OR coalesce(contains(lower(tag3), 'pop'), false) OR coalesce(contains(lower(tag4), 'pop'), false) OR coalesce(contains(lower(tag5), 'pop'), false) OR coalesce(contains(lower(tag1), 'dance'), false) OR coalesce(contains(lower(tag2), 'dance'), false) OR coalesce(contains(lower(tag3), 'dance'), false) OR coalesce(contains(lower(tag4), 'dance'), false) OR coalesce(contains(lower(tag5), 'dance'), false) OR coalesce(contains(lower(tag1), 'fun'), false) OR coalesce(contains(lower(tag2), 'fun'), false) OR coalesce(contains(lower(tag3), 'fun'), false) OR coalesce(contains(lower(tag4), 'fun'), false) OR coalesce(contains(lower(tag5), 'fun'), false))
UNION ALL
SELECT 'Cloudy' AS condition, artist, title, play_cnt, listener_cnt, tag1, tag2, tag3, tag4, tag5, load_time FROM track_catalog WHERE (coalesce(contains(lower(tag1), 'indie'), false) OR coalesce(contains(lower(tag2), 'indie'), false) OR coalesce(contains(lower(tag3), 'indie'), false) OR coalesce(contains(lower(tag4), 'indie'), false) OR coalesce(contains(lower(tag5), 'indie'), false) OR coalesce(contains(lower(tag1), 'alternative'), false) OR coalesce(contains(lower(tag2), 'alternative'), false) OR coalesce(contains(lower(tag3), 'alternative'), false) OR coalesce(contains(lower(tag4), 'alternative'), false) OR coalesce(contains(lower(tag5), 'alternative'), false) OR coalesce(contains(lower(tag1), 'mellow'), false) OR coalesce(contains(lower(tag2), 'mellow'), false) OR coalesce(contains(lower(tag3), 'mellow'), false) OR coalesce(contains(lower(tag4), 'mellow'), false) OR coalesce(contains(lower(tag5), 'mellow'), false) OR coalesce(contains(lower(tag1), 'chill'), false) OR coalesce(contains(lower(tag2), 'chill'), false) OR coalesce(contains(lower(tag3), 'chill'), false) OR coalesce(contains(lower(tag4), 'chill'), false) OR coalesce(contains(lower(tag5), 'chill'), false) OR coalesce(contains(lower(tag1), 'folk'), false) OR coalesce(contains(lower(tag2), 'folk'), false) OR coalesce(contains(lower(tag3), 'folk'), false) OR coalesce(contains(lower(tag4), 'folk'), false) OR coalesce(contains(lower(tag5), 'folk'), false) OR coalesce(contains(lower(tag1), 'soft rock'), false) OR coalesce(contains(lower(tag2), 'soft rock'), false) OR coalesce(contains(lower(tag3), 'soft rock'), false) OR coalesce(contains(lower(tag4), 'soft rock'), false) OR coalesce(contains(lower(tag5), 'soft rock'), false))
UNION ALL
SELECT 'Rainy' AS condition, artist, title, play_cnt, listener_cnt, tag1, tag2, tag3, tag4, tag5, load_time FROM track_catalog WHERE (coalesce(contains(lower(tag1), 'sad song'), false) OR coalesce(contains(lower(tag2), 'sad song'), false) OR coalesce(contains(lower(tag3), 'sad song'), false) OR coalesce(contains(lower(tag4), 'sad song'), false) OR coalesce(contains(lower(tag5), 'sad song'), false) OR coalesce(contains(lower(tag1), 'heartbreak'), false) OR coalesce(contains(lower(tag2), 'heartbreak'), false) OR coalesce(contains(lower(tag3), 'heartbreak'), false) OR coalesce(contains(lower(tag4), 'heartbreak'), false) OR coalesce(contains(lower(tag5), 'heartbreak'), false) OR coalesce(contains(lower(tag1), 'ballad'), false) OR coalesce(contains(lower(tag2), 'ballad'), false) OR coalesce(contains(lower(tag3), 'ballad'), false) OR coalesce(contains(lower(tag4), 'ballad'), false) OR coalesce(contains(lower(tag5), 'ballad'), false) OR coalesce(contains(lower(tag1), 'melancholic'), false) OR coalesce(contains(lower(tag2), 'melancholic'), false) OR coalesce(contains(lower(tag3), 'melancholic'), false) OR coalesce(contains(lower(tag4), 'melancholic'), false) OR coalesce(contains(lower(tag5), 'melancholic'), false))
UNION ALL
SELECT 'Stormy' AS condition, artist, title, play_cnt, listener_cnt, tag1, tag2, tag3, tag4, tag5, load_time FROM track_catalog WHERE (coalesce(contains(lower(tag1), 'metal'), false) OR coalesce(contains(lower(tag2), 'metal'), false) OR coalesce(contains(lower(tag3), 'metal'), false) OR coalesce(contains(lower(tag4), 'metal'), false) OR coalesce(contains(lower(tag5), 'metal'), false) OR coalesce(contains(lower(tag1), 'hardcore'), false) OR coalesce(contains(lower(tag2), 'hardcore'), false) OR coalesce(contains(lower(tag3), 'hardcore'), false) OR coalesce(contains(lower(tag4), 'hardcore'), false) OR coalesce(contains(lower(tag5), 'hardcore'), false) OR coalesce(contains(lower(tag1), 'emo'), false) OR coalesce(contains(lower(tag2), 'emo'), false) OR coalesce(contains(lower(tag3), 'emo'), false) OR coalesce(contains(lower(tag4), 'emo'), false) OR coalesce(contains(lower(tag5), 'emo'), false) OR coalesce(contains(lower(tag1), 'punk'), false) OR coalesce(contains(lower(tag2), 'punk'), false) OR coalesce(contains(lower(tag3), 'punk'), false) OR coalesce(contains(lower(tag4), 'punk'), false) OR coalesce(contains(lower(tag5), 'punk'), false) OR coalesce(contains(lower(tag1), 'aggressive'), false) OR coalesce(contains(lower(tag2), 'aggressive'), false) OR coalesce(contains(lower(tag3), 'aggressive'), false) OR coalesce(contains(lower(tag4), 'aggressive'), false) OR coalesce(contains(lower(tag5), 'aggressive'), false))
UNION ALL
SELECT 'Snowy' AS condition, artist, title, play_cnt, listener_cnt, tag1, tag2, tag3, tag4, tag5, load_time FROM track_catalog WHERE (coalesce(contains(lower(tag1), 'christmas'), false) OR coalesce(contains(lower(tag2), 'christmas'), false) OR coalesce(contains(lower(tag3), 'christmas'), false) OR coalesce(contains(lower(tag4), 'christmas'), false) OR coalesce(contains(lower(tag5), 'christmas'), false) OR coalesce(contains(lower(tag1), 'winter'), false) OR coalesce(contains(lower(tag2), 'winter'), false) OR coalesce(contains(lower(tag3), 'winter'), false) OR coalesce(contains(lower(tag4), 'winter'), false) OR coalesce(contains(lower(tag5), 'winter'), false) OR coalesce(contains(lower(tag1), 'dreamy'), false) OR coalesce(contains(lower(tag2), 'dreamy'), false) OR coalesce(contains(lower(tag3), 'dreamy'), false) OR coalesce(contains(lower(tag4), 'dreamy'), false) OR coalesce(contains(lower(tag5), 'dreamy'), false) OR coalesce(contains(lower(tag1), 'ethereal'), false) OR coalesce(contains(lower(tag2), 'ethereal'), false) OR coalesce(contains(lower(tag3), 'ethereal'), false) OR coalesce(contains(lower(tag4), 'ethereal'), false) OR coalesce(contains(lower(tag5), 'ethereal'), false))
UNION ALL
SELECT 'Windy' AS condition, artist, title, play_cnt, listener_cnt, tag1, tag2, tag3, tag4, tag5, load_time FROM track_catalog WHERE (coalesce(contains(lower(tag1), 'jazz'), false) OR coalesce(contains(lower(tag2), 'jazz'), false) OR coalesce(contains(lower(tag3), 'jazz'), false) OR coalesce(contains(lower(tag4), 'jazz'), false) OR coalesce(contains(lower(tag5), 'jazz'), false) OR coalesce(contains(lower(tag1), 'instrumental'), false) OR coalesce(contains(lower(tag2), 'instrumental'), false) OR coalesce(contains(lower(tag3), 'instrumental'), false) OR coalesce(contains(lower(tag4), 'instrumental'), false) OR coalesce(contains(lower(tag5), 'instrumental'), false) OR coalesce(contains(lower(tag1), 'smooth'), false) OR coalesce(contains(lower(tag2), 'smooth'), false) OR coalesce(contains(lower(tag3), 'smooth'), false) OR coalesce(contains(lower(tag4), 'smooth'), false) OR coalesce(contains(lower(tag5), 'smooth'), false) OR coalesce(contains(lower(tag1), 'airy'), false) OR coalesce(contains(lower(tag2), 'airy'), false) OR coalesce(contains(lower(tag3), 'airy'), false) OR coalesce(contains(lower(tag4), 'airy'), false) OR coalesce(contains(lower(tag5), 'airy'), false) OR coalesce(contains(lower(tag1), 'ambient'), false) OR coalesce(contains(lower(tag2), 'ambient'), false) OR coalesce(contains(lower(tag3), 'ambient'), false) OR coalesce(contains(lower(tag4), 'ambient'), false) OR coalesce(contains(lower(tag5), 'ambient'), false))
UNION ALL
SELECT 'Hot' AS condition, artist, title, play_cnt, listener_cnt, tag1, tag2, tag3, tag4, tag5, load_time FROM track_catalog WHERE (coalesce(contains(lower(tag1), 'tropical house'), false) OR coalesce(contains(lower(tag2), 'tropical house'), false) OR coalesce(contains(lower(tag3), 'tropical house'), false) OR coalesce(contains(lower(tag4), 'tropical house'), false) OR coalesce(contains(lower(tag5), 'tropical house'), false) OR coalesce(contains(lower(tag1), 'reggaeton'), false) OR coalesce(contains(lower(tag2), 'reggaeton'), false) OR coalesce(contains(lower(tag3), 'reggaeton'), false) OR coalesce(contains(lower(tag4), 'reggaeton'), false) OR coalesce(contains(lower(tag5), 'reggaeton'), false) OR coalesce(contains(lower(tag1), 'latin pop'), false) OR coalesce(contains(lower(tag2), 'latin pop'), false) OR coalesce(contains(lower(tag3), 'latin pop'), false) OR coalesce(contains(lower(tag4), 'latin pop'), false) OR coalesce(contains(lower(tag5), 'latin pop'), false) OR coalesce(contains(lower(tag1), 'dancehall'), false) OR coalesce(contains(lower(tag2), 'dancehall'), false) OR coalesce(contains(lower(tag3), 'dancehall'), false) OR coalesce(contains(lower(tag4), 'dancehall'), false) OR coalesce(contains(lower(tag5), 'dancehall'), false))
UNION ALL
SELECT 'Cold' AS condition, artist, title, play_cnt, listener_cnt, tag1, tag2, tag3, tag4, tag5, load_time FROM track_catalog WHERE (coalesce(contains(lower(tag1), 'dark pop'), false) OR coalesce(contains(lower(tag2), 'dark pop'), false) OR coalesce(contains(lower(tag3), 'dark pop'), false) OR coalesce(contains(lower(tag4), 'dark pop'), false) OR coalesce(contains(lower(tag5), 'dark pop'), false) OR coalesce(contains(lower(tag1), 'coldwave'), false) OR coalesce(contains(lower(tag2), 'coldwave'), false) OR coalesce(contains(lower(tag3), 'coldwave'), false) OR coalesce(contains(lower(tag4), 'coldwave'), false) OR coalesce(contains(lower(tag5), 'coldwave'), false) OR coalesce(contains(lower(tag1), 'gothic'), false) OR coalesce(contains(lower(tag2), 'gothic'), false) OR coalesce(contains(lower(tag3), 'gothic'), false) OR coalesce(contains(lower(tag4), 'gothic'), false) OR coalesce(contains(lower(tag5), 'gothic'), false) OR coalesce(contains(lower(tag1), 'darkwave'), false) OR coalesce(contains(lower(tag2), 'darkwave'), false) OR coalesce(contains(lower(tag3), 'darkwave'), false) OR coalesce(contains(lower(tag4), 'darkwave'), false) OR coalesce(contains(lower(tag5), 'darkwave'), false))
