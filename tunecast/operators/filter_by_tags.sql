-- Catalog rows with 'jazz' or 'rock' inside some tag, ignoring case.
SELECT * FROM track_catalog WHERE coalesce(contains(lower(tag1), lower('jazz')), false) OR coalesce(contains(lower(tag2), lower('jazz')), false) OR coalesce(contains(lower(tag3), lower('jazz')), false) OR coalesce(contains(lower(tag4), lower('jazz')), false) OR coalesce(contains(lower(tag5), lower('jazz')), false) OR coalesce(contains(lower(tag1), lower('Rock')), false) OR coalesce(contains(lower(tag2), lower('Rock')), false) OR coalesce(contains(lower(tag3), lower('Rock')), false) OR coalesce(contains(lower(tag4), lower('Rock')), false) OR coalesce(contains(lower(tag5), lower('Rock')), false)
