-- Catalog rows per weather condition whose tags hold one of its keywords.
SELECT 'Clear' AS condition, artist, title, play_cnt, listener_cnt, tag1, tag2, tag3, tag4, tag5, load_time FROM track_catalog WHERE (coalesce(contains(lower(tag1), 'happy'), false) OR coalesce(contains(lower(tag2), 'happy'), false) OR coalesce(contains(lower(tag3), 'happy'), false) OR coalesce(contains(lower(tag4), 'happy'), false) OR coalesce(contains(lower(tag5), 'happy'), false) OR coalesce(contains(lower(tag1), 'love'), false) OR coalesce(contains(lower(tag2), 'love'), false) OR coalesce(contains(lower(tag3), 'love'), false) OR coalesce(contains(lower(tag4), 'love'), false) OR coalesce(contains(lower(tag5), 'love'), false) OR coalesce(contains(lower(tag1), 'summer'), false) OR coalesce(contains(lower(tag2), 'summer'), false) OR coalesce(contains(lower(tag3), 'summer'), false) OR coalesce(contains(lower(tag4), 'summer'), false) OR coalesce(contains(lower(tag5), 'summer'), false) OR coalesce(contains(lower(tag1), 'sunny'), false) OR coalesce(contains(lower(tag2), 'sunny'), false) OR coalesce(contains(lower(tag3), 'sunny'), false) OR coalesce(contains(lower(tag4), 'sunny'), false) OR coalesce(contains(lower(tag5), 'sunny'), false) OR coalesce(contains(lower(tag1), 'upbeat'), false) OR coalesce(contains(lower(tag2), 'upbeat'), false) OR coalesce(contains(lower(tag3), 'upbeat'), false) OR coalesce(contains(lower(tag4), 'upbeat'), false) OR coalesce(contains(lower(tag5), 'upbeat'), false) OR coalesce(contains(lower(tag1), 'pop'), false) OR coalesce(contains(lower(tag2), 'pop'), false) OR coalesce(contains(lower(tag3), 'pop'), false) OR coalesce(contains(lower(tag4), 'pop'), false) OR coalesce(contains(lower(tag5), 'pop'), false) OR coalesce(contains(lower(tag1), 'dance'), false) OR coalesce(contains(lower(tag2), 'dance'), false) OR coalesce(contains(lower(tag3), 'dance'), false) OR coalesce(contains(lower(tag4), 'dance'), false) OR coalesce(contains(lower(tag5), 'dance'), false) OR coalesce(contains(lower(tag1), 'fun'), false) OR coalesce(contains(lower(tag2), 'fun'), false) OR coalesce(contains(lower(tag3), 'fun'), false) OR coalesce(contains(lower(tag4), 'fun'), false) OR coalesce(contains(lower(tag5), 'fun'), false) OR coalesce(contains(lower(tag1), 'pop punk'), false) OR coalesce(contains(lower(tag2), 'pop punk'), false) OR coalesce(contains(lower(tag3), 'pop punk'), false) OR coalesce(contains(lower(tag4), 'pop punk'), false) OR coalesce(contains(lower(tag5), 'pop punk'), false) OR coalesce(contains(lower(tag1), 'twerk anthem'), false) OR coalesce(contains(lower(tag2), 'twerk anthem'), false) OR coalesce(contains(lower(tag3), 'twerk anthem'), false) OR coalesce(contains(lower(tag4), 'twerk anthem'), false) OR coalesce(contains(lower(tag5), 'twerk anthem'), false) OR coalesce(contains(lower(tag1), 'teen pop'), false) OR coalesce(contains(lower(tag2), 'teen pop'), false) OR coalesce(contains(lower(tag3), 'teen pop'), false) OR coalesce(contains(lower(tag4), 'teen pop'), false) OR coalesce(contains(lower(tag5), 'teen pop'), false) OR coalesce(contains(lower(tag1), 'happy dance'), false) OR coalesce(contains(lower(tag2), 'happy dance'), false) OR coalesce(contains(lower(tag3), 'happy dance'), false) OR coalesce(contains(lower(tag4), 'happy dance'), false) OR coalesce(contains(lower(tag5), 'happy dance'), false) OR coalesce(contains(lower(tag1), 'love anthem'), false) OR coalesce(contains(lower(tag2), 'love anthem'), false) OR coalesce(contains(lower(tag3), 'love anthem'), false) OR coalesce(contains(lower(tag4), 'love anthem'), false) OR coalesce(contains(lower(tag5), 'love anthem'), false) OR coalesce(contains(lower(tag1), 'party music'), false) OR coalesce(contains(lower(tag2), 'party music'), false) OR coalesce(contains(lower(tag3), 'party music'), false) OR coalesce(contains(lower(tag4), 'party music'), false) OR coalesce(contains(lower(tag5), 'party music'), false) OR coalesce(contains(lower(tag1), 'catchy as fuck'), false) OR coalesce(contains(lower(tag2), 'catchy as fuck'), false) OR coalesce(contains(lower(tag3), 'catchy as fuck'), false) OR coalesce(contains(lower(tag4), 'catchy as fuck'), false) OR coalesce(contains(lower(tag5), 'catchy as fuck'), false) OR coalesce(contains(lower(tag1), 'dance-pop'), false) OR coalesce(contains(lower(tag2), 'dance-pop'), false) OR coalesce(contains(lower(tag3), 'dance-pop'), false) OR coalesce(contains(lower(tag4), 'dance-pop'), false) OR coalesce(contains(lower(tag5), 'dance-pop'), false) OR coalesce(contains(lower(tag1), 'pop rock'), false) OR coalesce(contains(lower(tag2), 'pop rock'), false) OR coalesce(contains(lower(tag3), 'pop rock'), false) OR coalesce(contains(lower(tag4), 'pop rock'), false) OR coalesce(contains(lower(tag5), 'pop rock'), false) OR coalesce(contains(lower(tag1), 'pop-rap'), false) OR coalesce(contains(lower(tag2), 'pop-rap'), false) OR coalesce(contains(lower(tag3), 'pop-rap'), false) OR coalesce(contains(lower(tag4), 'pop-rap'), false) OR coalesce(contains(lower(tag5), 'pop-rap'), false) OR coalesce(contains(lower(tag1), 'sunshine pop'), false) OR coalesce(contains(lower(tag2), 'sunshine pop'), false) OR coalesce(contains(lower(tag3), 'sunshine pop'), false) OR coalesce(contains(lower(tag4), 'sunshine pop'), false) OR coalesce(contains(lower(tag5), 'sunshine pop'), false) OR coalesce(contains(lower(tag1), 'reggaeton'), false) OR coalesce(contains(lower(tag2), 'reggaeton'), false) OR coalesce(contains(lower(tag3), 'reggaeton'), false) OR coalesce(contains(lower(tag4), 'reggaeton'), false) OR coalesce(contains(lower(tag5), 'reggaeton'), false) OR coalesce(contains(lower(tag1), 'dancehall'), false) OR coalesce(contains(lower(tag2), 'dancehall'), false) OR coalesce(contains(lower(tag3), 'dancehall'), false) OR coalesce(contains(lower(tag4), 'dancehall'), false) OR coalesce(contains(lower(tag5), 'dancehall'), false) OR coalesce(contains(lower(tag1), 'summer hits'), false) OR coalesce(contains(lower(tag2), 'summer hits'), false) OR coalesce(contains(lower(tag3), 'summer hits'), false) OR coalesce(contains(lower(tag4), 'summer hits'), false) OR coalesce(contains(lower(tag5), 'summer hits'), false) OR coalesce(contains(lower(tag1), 'banger'), false) OR coalesce(contains(lower(tag2), 'banger'), false) OR coalesce(contains(lower(tag3), 'banger'), false) OR coalesce(contains(lower(tag4), 'banger'), false) OR coalesce(contains(lower(tag5), 'banger'), false) OR coalesce(contains(lower(tag1), 'samba'), false) OR coalesce(contains(lower(tag2), 'samba'), false) OR coalesce(contains(lower(tag3), 'samba'), false) OR coalesce(contains(lower(tag4), 'samba'), false) OR coalesce(contains(lower(tag5), 'samba'), false) OR coalesce(contains(lower(tag1), 'party'), false) OR coalesce(contains(lower(tag2), 'party'), false) OR coalesce(contains(lower(tag3), 'party'), false) OR coalesce(contains(lower(tag4), 'party'), false) OR coalesce(contains(lower(tag5), 'party'), false) OR coalesce(contains(lower(tag1), 'uplifting'), false) OR coalesce(contains(lower(tag2), 'uplifting'), false) OR coalesce(contains(lower(tag3), 'uplifting'), false) OR coalesce(contains(lower(tag4), 'uplifting'), false) OR coalesce(contains(lower(tag5), 'uplifting'), false) OR coalesce(contains(lower(tag1), 'pop perfection'), false) OR coalesce(contains(lower(tag2), 'pop perfection'), false) OR coalesce(contains(lower(tag3), 'pop perfection'), false) OR coalesce(contains(lower(tag4), 'pop perfection'), false) OR coalesce(contains(lower(tag5), 'pop perfection'), false) OR coalesce(contains(lower(tag1), 'disco pop'), false) OR coalesce(contains(lower(tag2), 'disco pop'), false) OR coalesce(contains(lower(tag3), 'disco pop'), false) OR coalesce(contains(lower(tag4), 'disco pop'), false) OR coalesce(contains(lower(tag5), 'disco pop'), false) OR coalesce(contains(lower(tag1), 'danceable'), false) OR coalesce(contains(lower(tag2), 'danceable'), false) OR coalesce(contains(lower(tag3), 'danceable'), false) OR coalesce(contains(lower(tag4), 'danceable'), false) OR coalesce(contains(lower(tag5), 'danceable'), false) OR coalesce(contains(lower(tag1), 'good vibes'), false) OR coalesce(contains(lower(tag2), 'good vibes'), false) OR coalesce(contains(lower(tag3), 'good vibes'), false) OR coalesce(contains(lower(tag4), 'good vibes'), false) OR coalesce(contains(lower(tag5), 'good vibes'), false))
UNION ALL
SELECT 'Cloudy' AS condition, artist, title, play_cnt, listener_cnt, tag1, tag2, tag3, tag4, tag5, load_time FROM track_catalog WHERE (coalesce(contains(lower(tag1), 'indie'), false) OR coalesce(contains(lower(tag2), 'indie'), false) OR coalesce(contains(lower(tag3), 'indie'), false) OR coalesce(contains(lower(tag4), 'indie'), false) OR coalesce(contains(lower(tag5), 'indie'), false) OR coalesce(contains(lower(tag1), 'alternative'), false) OR coalesce(contains(lower(tag2), 'alternative'), false) OR coalesce(contains(lower(tag3), 'alternative'), false) OR coalesce(contains(lower(tag4), 'alternative'), false) OR coalesce(contains(lower(tag5), 'alternative'), false) OR coalesce(contains(lower(tag1), 'mellow'), false) OR coalesce(contains(lower(tag2), 'mellow'), false) OR coalesce(contains(lower(tag3), 'mellow'), false) OR coalesce(contains(lower(tag4), 'mellow'), false) OR coalesce(contains(lower(tag5), 'mellow'), false) OR coalesce(contains(lower(tag1), 'chill'), false) OR coalesce(contains(lower(tag2), 'chill'), false) OR coalesce(contains(lower(tag3), 'chill'), false) OR coalesce(contains(lower(tag4), 'chill'), false) OR coalesce(contains(lower(tag5), 'chill'), false) OR coalesce(contains(lower(tag1), 'folk'), false) OR coalesce(contains(lower(tag2), 'folk'), false) OR coalesce(contains(lower(tag3), 'folk'), false) OR coalesce(contains(lower(tag4), 'folk'), false) OR coalesce(contains(lower(tag5), 'folk'), false) OR coalesce(contains(lower(tag1), 'soft rock'), false) OR coalesce(contains(lower(tag2), 'soft rock'), false) OR coalesce(contains(lower(tag3), 'soft rock'), false) OR coalesce(contains(lower(tag4), 'soft rock'), false) OR coalesce(contains(lower(tag5), 'soft rock'), false) OR coalesce(contains(lower(tag1), 'indie pop'), false) OR coalesce(contains(lower(tag2), 'indie pop'), false) OR coalesce(contains(lower(tag3), 'indie pop'), false) OR coalesce(contains(lower(tag4), 'indie pop'), false) OR coalesce(contains(lower(tag5), 'indie pop'), false) OR coalesce(contains(lower(tag1), 'indie folk'), false) OR coalesce(contains(lower(tag2), 'indie folk'), false) OR coalesce(contains(lower(tag3), 'indie folk'), false) OR coalesce(contains(lower(tag4), 'indie folk'), false) OR coalesce(contains(lower(tag5), 'indie folk'), false) OR coalesce(contains(lower(tag1), 'indie rock'), false) OR coalesce(contains(lower(tag2), 'indie rock'), false) OR coalesce(contains(lower(tag3), 'indie rock'), false) OR coalesce(contains(lower(tag4), 'indie rock'), false) OR coalesce(contains(lower(tag5), 'indie rock'), false) OR coalesce(contains(lower(tag1), 'chillwave'), false) OR coalesce(contains(lower(tag2), 'chillwave'), false) OR coalesce(contains(lower(tag3), 'chillwave'), false) OR coalesce(contains(lower(tag4), 'chillwave'), false) OR coalesce(contains(lower(tag5), 'chillwave'), false) OR coalesce(contains(lower(tag1), 'dream pop'), false) OR coalesce(contains(lower(tag2), 'dream pop'), false) OR coalesce(contains(lower(tag3), 'dream pop'), false) OR coalesce(contains(lower(tag4), 'dream pop'), false) OR coalesce(contains(lower(tag5), 'dream pop'), false) OR coalesce(contains(lower(tag1), 'post-rock'), false) OR coalesce(contains(lower(tag2), 'post-rock'), false) OR coalesce(contains(lower(tag3), 'post-rock'), false) OR coalesce(contains(lower(tag4), 'post-rock'), false) OR coalesce(contains(lower(tag5), 'post-rock'), false) OR coalesce(contains(lower(tag1), 'singer-songwriter'), false) OR coalesce(contains(lower(tag2), 'singer-songwriter'), false) OR coalesce(contains(lower(tag3), 'singer-songwriter'), false) OR coalesce(contains(lower(tag4), 'singer-songwriter'), false) OR coalesce(contains(lower(tag5), 'singer-songwriter'), false) OR coalesce(contains(lower(tag1), 'jangle pop'), false) OR coalesce(contains(lower(tag2), 'jangle pop'), false) OR coalesce(contains(lower(tag3), 'jangle pop'), false) OR coalesce(contains(lower(tag4), 'jangle pop'), false) OR coalesce(contains(lower(tag5), 'jangle pop'), false) OR coalesce(contains(lower(tag1), 'folk rock'), false) OR coalesce(contains(lower(tag2), 'folk rock'), false) OR coalesce(contains(lower(tag3), 'folk rock'), false) OR coalesce(contains(lower(tag4), 'folk rock'), false) OR coalesce(contains(lower(tag5), 'folk rock'), false) OR coalesce(contains(lower(tag1), 'alternative dance'), false) OR coalesce(contains(lower(tag2), 'alternative dance'), false) OR coalesce(contains(lower(tag3), 'alternative dance'), false) OR coalesce(contains(lower(tag4), 'alternative dance'), false) OR coalesce(contains(lower(tag5), 'alternative dance'), false) OR coalesce(contains(lower(tag1), 'twee pop'), false) OR coalesce(contains(lower(tag2), 'twee pop'), false) OR coalesce(contains(lower(tag3), 'twee pop'), false) OR coalesce(contains(lower(tag4), 'twee pop'), false) OR coalesce(contains(lower(tag5), 'twee pop'), false) OR coalesce(contains(lower(tag1), 'chillout'), false) OR coalesce(contains(lower(tag2), 'chillout'), false) OR coalesce(contains(lower(tag3), 'chillout'), false) OR coalesce(contains(lower(tag4), 'chillout'), false) OR coalesce(contains(lower(tag5), 'chillout'), false) OR coalesce(contains(lower(tag1), 'cloudy pop'), false) OR coalesce(contains(lower(tag2), 'cloudy pop'), false) OR coalesce(contains(lower(tag3), 'cloudy pop'), false) OR coalesce(contains(lower(tag4), 'cloudy pop'), false) OR coalesce(contains(lower(tag5), 'cloudy pop'), false) OR coalesce(contains(lower(tag1), 'surf rock'), false) OR coalesce(contains(lower(tag2), 'surf rock'), false) OR coalesce(contains(lower(tag3), 'surf rock'), false) OR coalesce(contains(lower(tag4), 'surf rock'), false) OR coalesce(contains(lower(tag5), 'surf rock'), false))
UNION ALL
SELECT 'Rainy' AS condition, artist, title, play_cnt, listener_cnt, tag1, tag2, tag3, tag4, tag5, load_time FROM track_catalog WHERE (coalesce(contains(lower(tag1), 'sad song'), false) OR coalesce(contains(lower(tag2), 'sad song'), false) OR coalesce(contains(lower(tag3), 'sad song'), false) OR coalesce(contains(lower(tag4), 'sad song'), false) OR coalesce(contains(lower(tag5), 'sad song'), false) OR coalesce(contains(lower(tag1), 'heartbreak'), false) OR coalesce(contains(lower(tag2), 'heartbreak'), false) OR coalesce(contains(lower(tag3), 'heartbreak'), false) OR coalesce(contains(lower(tag4), 'heartbreak'), false) OR coalesce(contains(lower(tag5), 'heartbreak'), false) OR coalesce(contains(lower(tag1), 'ballad'), false) OR coalesce(contains(lower(tag2), 'ballad'), false) OR coalesce(contains(lower(tag3), 'ballad'), false) OR coalesce(contains(lower(tag4), 'ballad'), false) OR coalesce(contains(lower(tag5), 'ballad'), false) OR coalesce(contains(lower(tag1), 'melancholic'), false) OR coalesce(contains(lower(tag2), 'melancholic'), false) OR coalesce(contains(lower(tag3), 'melancholic'), false) OR coalesce(contains(lower(tag4), 'melancholic'), false) OR coalesce(contains(lower(tag5), 'melancholic'), false) OR coalesce(contains(lower(tag1), 'crying my eyes out'), false) OR coalesce(contains(lower(tag2), 'crying my eyes out'), false) OR coalesce(contains(lower(tag3), 'crying my eyes out'), false) OR coalesce(contains(lower(tag4), 'crying my eyes out'), false) OR coalesce(contains(lower(tag5), 'crying my eyes out'), false) OR coalesce(contains(lower(tag1), 'tear-jerker'), false) OR coalesce(contains(lower(tag2), 'tear-jerker'), false) OR coalesce(contains(lower(tag3), 'tear-jerker'), false) OR coalesce(contains(lower(tag4), 'tear-jerker'), false) OR coalesce(contains(lower(tag5), 'tear-jerker'), false) OR coalesce(contains(lower(tag1), 'bittersweet'), false) OR coalesce(contains(lower(tag2), 'bittersweet'), false) OR coalesce(contains(lower(tag3), 'bittersweet'), false) OR coalesce(contains(lower(tag4), 'bittersweet'), false) OR coalesce(contains(lower(tag5), 'bittersweet'), false) OR coalesce(contains(lower(tag1), 'heartbreakingly beautiful'), false) OR coalesce(contains(lower(tag2), 'heartbreakingly beautiful'), false) OR coalesce(contains(lower(tag3), 'heartbreakingly beautiful'), false) OR coalesce(contains(lower(tag4), 'heartbreakingly beautiful'), false) OR coalesce(contains(lower(tag5), 'heartbreakingly beautiful'), false) OR coalesce(contains(lower(tag1), 'sadcore'), false) OR coalesce(contains(lower(tag2), 'sadcore'), false) OR coalesce(contains(lower(tag3), 'sadcore'), false) OR coalesce(contains(lower(tag4), 'sadcore'), false) OR coalesce(contains(lower(tag5), 'sadcore'), false) OR coalesce(contains(lower(tag1), 'sad girl'), false) OR coalesce(contains(lower(tag2), 'sad girl'), false) OR coalesce(contains(lower(tag3), 'sad girl'), false) OR coalesce(contains(lower(tag4), 'sad girl'), false) OR coalesce(contains(lower(tag5), 'sad girl'), false) OR coalesce(contains(lower(tag1), 'songs to cry to'), false) OR coalesce(contains(lower(tag2), 'songs to cry to'), false) OR coalesce(contains(lower(tag3), 'songs to cry to'), false) OR coalesce(contains(lower(tag4), 'songs to cry to'), false) OR coalesce(contains(lower(tag5), 'songs to cry to'), false) OR coalesce(contains(lower(tag1), 'breakup'), false) OR coalesce(contains(lower(tag2), 'breakup'), false) OR coalesce(contains(lower(tag3), 'breakup'), false) OR coalesce(contains(lower(tag4), 'breakup'), false) OR coalesce(contains(lower(tag5), 'breakup'), false) OR coalesce(contains(lower(tag1), 'regret'), false) OR coalesce(contains(lower(tag2), 'regret'), false) OR coalesce(contains(lower(tag3), 'regret'), false) OR coalesce(contains(lower(tag4), 'regret'), false) OR coalesce(contains(lower(tag5), 'regret'), false) OR coalesce(contains(lower(tag1), 'despondency'), false) OR coalesce(contains(lower(tag2), 'despondency'), false) OR coalesce(contains(lower(tag3), 'despondency'), false) OR coalesce(contains(lower(tag4), 'despondency'), false) OR coalesce(contains(lower(tag5), 'despondency'), false) OR coalesce(contains(lower(tag1), 'longing'), false) OR coalesce(contains(lower(tag2), 'longing'), false) OR coalesce(contains(lower(tag3), 'longing'), false) OR coalesce(contains(lower(tag4), 'longing'), false) OR coalesce(contains(lower(tag5), 'longing'), false) OR coalesce(contains(lower(tag1), 'yearning'), false) OR coalesce(contains(lower(tag2), 'yearning'), false) OR coalesce(contains(lower(tag3), 'yearning'), false) OR coalesce(contains(lower(tag4), 'yearning'), false) OR coalesce(contains(lower(tag5), 'yearning'), false) OR coalesce(contains(lower(tag1), 'cryingggg'), false) OR coalesce(contains(lower(tag2), 'cryingggg'), false) OR coalesce(contains(lower(tag3), 'cryingggg'), false) OR coalesce(contains(lower(tag4), 'cryingggg'), false) OR coalesce(contains(lower(tag5), 'cryingggg'), false))
UNION ALL
SELECT 'Stormy' AS condition, artist, title, play_cnt, listener_cnt, tag1, tag2, tag3, tag4, tag5, load_time FROM track_catalog WHERE (coalesce(contains(lower(tag1), 'metal'), false) OR coalesce(contains(lower(tag2), 'metal'), false) OR coalesce(contains(lower(tag3), 'metal'), false) OR coalesce(contains(lower(tag4), 'metal'), false) OR coalesce(contains(lower(tag5), 'metal'), false) OR coalesce(contains(lower(tag1), 'hardcore'), false) OR coalesce(contains(lower(tag2), 'hardcore'), false) OR coalesce(contains(lower(tag3), 'hardcore'), false) OR coalesce(contains(lower(tag4), 'hardcore'), false) OR coalesce(contains(lower(tag5), 'hardcore'), false) OR coalesce(contains(lower(tag1), 'emo'), false) OR coalesce(contains(lower(tag2), 'emo'), false) OR coalesce(contains(lower(tag3), 'emo'), false) OR coalesce(contains(lower(tag4), 'emo'), false) OR coalesce(contains(lower(tag5), 'emo'), false) OR coalesce(contains(lower(tag1), 'punk'), false) OR coalesce(contains(lower(tag2), 'punk'), false) OR coalesce(contains(lower(tag3), 'punk'), false) OR coalesce(contains(lower(tag4), 'punk'), false) OR coalesce(contains(lower(tag5), 'punk'), false) OR coalesce(contains(lower(tag1), 'aggressive'), false) OR coalesce(contains(lower(tag2), 'aggressive'), false) OR coalesce(contains(lower(tag3), 'aggressive'), false) OR coalesce(contains(lower(tag4), 'aggressive'), false) OR coalesce(contains(lower(tag5), 'aggressive'), false) OR coalesce(contains(lower(tag1), 'screamo'), false) OR coalesce(contains(lower(tag2), 'screamo'), false) OR coalesce(contains(lower(tag3), 'screamo'), false) OR coalesce(contains(lower(tag4), 'screamo'), false) OR coalesce(contains(lower(tag5), 'screamo'), false) OR coalesce(contains(lower(tag1), 'deathcore'), false) OR coalesce(contains(lower(tag2), 'deathcore'), false) OR coalesce(contains(lower(tag3), 'deathcore'), false) OR coalesce(contains(lower(tag4), 'deathcore'), false) OR coalesce(contains(lower(tag5), 'deathcore'), false) OR coalesce(contains(lower(tag1), 'death metal'), false) OR coalesce(contains(lower(tag2), 'death metal'), false) OR coalesce(contains(lower(tag3), 'death metal'), false) OR coalesce(contains(lower(tag4), 'death metal'), false) OR coalesce(contains(lower(tag5), 'death metal'), false) OR coalesce(contains(lower(tag1), 'black metal'), false) OR coalesce(contains(lower(tag2), 'black metal'), false) OR coalesce(contains(lower(tag3), 'black metal'), false) OR coalesce(contains(lower(tag4), 'black metal'), false) OR coalesce(contains(lower(tag5), 'black metal'), false) OR coalesce(contains(lower(tag1), 'heavy metal'), false) OR coalesce(contains(lower(tag2), 'heavy metal'), false) OR coalesce(contains(lower(tag3), 'heavy metal'), false) OR coalesce(contains(lower(tag4), 'heavy metal'), false) OR coalesce(contains(lower(tag5), 'heavy metal'), false) OR coalesce(contains(lower(tag1), 'thrash metal'), false) OR coalesce(contains(lower(tag2), 'thrash metal'), false) OR coalesce(contains(lower(tag3), 'thrash metal'), false) OR coalesce(contains(lower(tag4), 'thrash metal'), false) OR coalesce(contains(lower(tag5), 'thrash metal'), false) OR coalesce(contains(lower(tag1), 'grindcore'), false) OR coalesce(contains(lower(tag2), 'grindcore'), false) OR coalesce(contains(lower(tag3), 'grindcore'), false) OR coalesce(contains(lower(tag4), 'grindcore'), false) OR coalesce(contains(lower(tag5), 'grindcore'), false) OR coalesce(contains(lower(tag1), 'nu-metal'), false) OR coalesce(contains(lower(tag2), 'nu-metal'), false) OR coalesce(contains(lower(tag3), 'nu-metal'), false) OR coalesce(contains(lower(tag4), 'nu-metal'), false) OR coalesce(contains(lower(tag5), 'nu-metal'), false) OR coalesce(contains(lower(tag1), 'noise rock'), false) OR coalesce(contains(lower(tag2), 'noise rock'), false) OR coalesce(contains(lower(tag3), 'noise rock'), false) OR coalesce(contains(lower(tag4), 'noise rock'), false) OR coalesce(contains(lower(tag5), 'noise rock'), false) OR coalesce(contains(lower(tag1), 'sludge metal'), false) OR coalesce(contains(lower(tag2), 'sludge metal'), false) OR coalesce(contains(lower(tag3), 'sludge metal'), false) OR coalesce(contains(lower(tag4), 'sludge metal'), false) OR coalesce(contains(lower(tag5), 'sludge metal'), false) OR coalesce(contains(lower(tag1), 'hardcore punk'), false) OR coalesce(contains(lower(tag2), 'hardcore punk'), false) OR coalesce(contains(lower(tag3), 'hardcore punk'), false) OR coalesce(contains(lower(tag4), 'hardcore punk'), false) OR coalesce(contains(lower(tag5), 'hardcore punk'), false) OR coalesce(contains(lower(tag1), 'dark plugg'), false) OR coalesce(contains(lower(tag2), 'dark plugg'), false) OR coalesce(contains(lower(tag3), 'dark plugg'), false) OR coalesce(contains(lower(tag4), 'dark plugg'), false) OR coalesce(contains(lower(tag5), 'dark plugg'), false) OR coalesce(contains(lower(tag1), 'violent'), false) OR coalesce(contains(lower(tag2), 'violent'), false) OR coalesce(contains(lower(tag3), 'violent'), false) OR coalesce(contains(lower(tag4), 'violent'), false) OR coalesce(contains(lower(tag5), 'violent'), false))
UNION ALL
SELECT 'Snowy' AS condition, artist, title, play_cnt, listener_cnt, tag1, tag2, tag3, tag4, tag5, load_time FROM track_catalog WHERE (coalesce(contains(lower(tag1), 'christmas'), false) OR coalesce(contains(lower(tag2), 'christmas'), false) OR coalesce(contains(lower(tag3), 'christmas'), false) OR coalesce(contains(lower(tag4), 'christmas'), false) OR coalesce(contains(lower(tag5), 'christmas'), false) OR coalesce(contains(lower(tag1), 'winter'), false) OR coalesce(contains(lower(tag2), 'winter'), false) OR coalesce(contains(lower(tag3), 'winter'), false) OR coalesce(contains(lower(tag4), 'winter'), false) OR coalesce(contains(lower(tag5), 'winter'), false) OR coalesce(contains(lower(tag1), 'dreamy'), false) OR coalesce(contains(lower(tag2), 'dreamy'), false) OR coalesce(contains(lower(tag3), 'dreamy'), false) OR coalesce(contains(lower(tag4), 'dreamy'), false) OR coalesce(contains(lower(tag5), 'dreamy'), false) OR coalesce(contains(lower(tag1), 'ethereal'), false) OR coalesce(contains(lower(tag2), 'ethereal'), false) OR coalesce(contains(lower(tag3), 'ethereal'), false) OR coalesce(contains(lower(tag4), 'ethereal'), false) OR coalesce(contains(lower(tag5), 'ethereal'), false) OR coalesce(contains(lower(tag1), 'ambient pop'), false) OR coalesce(contains(lower(tag2), 'ambient pop'), false) OR coalesce(contains(lower(tag3), 'ambient pop'), false) OR coalesce(contains(lower(tag4), 'ambient pop'), false) OR coalesce(contains(lower(tag5), 'ambient pop'), false) OR coalesce(contains(lower(tag1), 'dreamy pop'), false) OR coalesce(contains(lower(tag2), 'dreamy pop'), false) OR coalesce(contains(lower(tag3), 'dreamy pop'), false) OR coalesce(contains(lower(tag4), 'dreamy pop'), false) OR coalesce(contains(lower(tag5), 'dreamy pop'), false) OR coalesce(contains(lower(tag1), 'snowy'), false) OR coalesce(contains(lower(tag2), 'snowy'), false) OR coalesce(contains(lower(tag3), 'snowy'), false) OR coalesce(contains(lower(tag4), 'snowy'), false) OR coalesce(contains(lower(tag5), 'snowy'), false) OR coalesce(contains(lower(tag1), 'icy'), false) OR coalesce(contains(lower(tag2), 'icy'), false) OR coalesce(contains(lower(tag3), 'icy'), false) OR coalesce(contains(lower(tag4), 'icy'), false) OR coalesce(contains(lower(tag5), 'icy'), false))
UNION ALL
SELECT 'Windy' AS condition, artist, title, play_cnt, listener_cnt, tag1, tag2, tag3, tag4, tag5, load_time FROM track_catalog WHERE (coalesce(contains(lower(tag1), 'jazz'), false) OR coalesce(contains(lower(tag2), 'jazz'), false) OR coalesce(contains(lower(tag3), 'jazz'), false) OR coalesce(contains(lower(tag4), 'jazz'), false) OR coalesce(contains(lower(tag5), 'jazz'), false) OR coalesce(contains(lower(tag1), 'instrumental'), false) OR coalesce(contains(lower(tag2), 'instrumental'), false) OR coalesce(contains(lower(tag3), 'instrumental'), false) OR coalesce(contains(lower(tag4), 'instrumental'), false) OR coalesce(contains(lower(tag5), 'instrumental'), false) OR coalesce(contains(lower(tag1), 'smooth'), false) OR coalesce(contains(lower(tag2), 'smooth'), false) OR coalesce(contains(lower(tag3), 'smooth'), false) OR coalesce(contains(lower(tag4), 'smooth'), false) OR coalesce(contains(lower(tag5), 'smooth'), false) OR coalesce(contains(lower(tag1), 'airy'), false) OR coalesce(contains(lower(tag2), 'airy'), false) OR coalesce(contains(lower(tag3), 'airy'), false) OR coalesce(contains(lower(tag4), 'airy'), false) OR coalesce(contains(lower(tag5), 'airy'), false) OR coalesce(contains(lower(tag1), 'ambient'), false) OR coalesce(contains(lower(tag2), 'ambient'), false) OR coalesce(contains(lower(tag3), 'ambient'), false) OR coalesce(contains(lower(tag4), 'ambient'), false) OR coalesce(contains(lower(tag5), 'ambient'), false) OR coalesce(contains(lower(tag1), 'jazz fusion'), false) OR coalesce(contains(lower(tag2), 'jazz fusion'), false) OR coalesce(contains(lower(tag3), 'jazz fusion'), false) OR coalesce(contains(lower(tag4), 'jazz fusion'), false) OR coalesce(contains(lower(tag5), 'jazz fusion'), false) OR coalesce(contains(lower(tag1), 'smooth jazz'), false) OR coalesce(contains(lower(tag2), 'smooth jazz'), false) OR coalesce(contains(lower(tag3), 'smooth jazz'), false) OR coalesce(contains(lower(tag4), 'smooth jazz'), false) OR coalesce(contains(lower(tag5), 'smooth jazz'), false) OR coalesce(contains(lower(tag1), 'ambient dub'), false) OR coalesce(contains(lower(tag2), 'ambient dub'), false) OR coalesce(contains(lower(tag3), 'ambient dub'), false) OR coalesce(contains(lower(tag4), 'ambient dub'), false) OR coalesce(contains(lower(tag5), 'ambient dub'), false) OR coalesce(contains(lower(tag1), 'jazz rap'), false) OR coalesce(contains(lower(tag2), 'jazz rap'), false) OR coalesce(contains(lower(tag3), 'jazz rap'), false) OR coalesce(contains(lower(tag4), 'jazz rap'), false) OR coalesce(contains(lower(tag5), 'jazz rap'), false) OR coalesce(contains(lower(tag1), 'acid jazz'), false) OR coalesce(contains(lower(tag2), 'acid jazz'), false) OR coalesce(contains(lower(tag3), 'acid jazz'), false) OR coalesce(contains(lower(tag4), 'acid jazz'), false) OR coalesce(contains(lower(tag5), 'acid jazz'), false) OR coalesce(contains(lower(tag1), 'bossa nova'), false) OR coalesce(contains(lower(tag2), 'bossa nova'), false) OR coalesce(contains(lower(tag3), 'bossa nova'), false) OR coalesce(contains(lower(tag4), 'bossa nova'), false) OR coalesce(contains(lower(tag5), 'bossa nova'), false) OR coalesce(contains(lower(tag1), 'instrumental hip hop'), false) OR coalesce(contains(lower(tag2), 'instrumental hip hop'), false) OR coalesce(contains(lower(tag3), 'instrumental hip hop'), false) OR coalesce(contains(lower(tag4), 'instrumental hip hop'), false) OR coalesce(contains(lower(tag5), 'instrumental hip hop'), false) OR coalesce(contains(lower(tag1), 'lounge'), false) OR coalesce(contains(lower(tag2), 'lounge'), false) OR coalesce(contains(lower(tag3), 'lounge'), false) OR coalesce(contains(lower(tag4), 'lounge'), false) OR coalesce(contains(lower(tag5), 'lounge'), false) OR coalesce(contains(lower(tag1), 'easy listening'), false) OR coalesce(contains(lower(tag2), 'easy listening'), false) OR coalesce(contains(lower(tag3), 'easy listening'), false) OR coalesce(contains(lower(tag4), 'easy listening'), false) OR coalesce(contains(lower(tag5), 'easy listening'), false) OR coalesce(contains(lower(tag1), 'cinematic'), false) OR coalesce(contains(lower(tag2), 'cinematic'), false) OR coalesce(contains(lower(tag3), 'cinematic'), false) OR coalesce(contains(lower(tag4), 'cinematic'), false) OR coalesce(contains(lower(tag5), 'cinematic'), false) OR coalesce(contains(lower(tag1), 'chill jazz'), false) OR coalesce(contains(lower(tag2), 'chill jazz'), false) OR coalesce(contains(lower(tag3), 'chill jazz'), false) OR coalesce(contains(lower(tag4), 'chill jazz'), false) OR coalesce(contains(lower(tag5), 'chill jazz'), false) OR coalesce(contains(lower(tag1), 'chamber jazz'), false) OR coalesce(contains(lower(tag2), 'chamber jazz'), false) OR coalesce(contains(lower(tag3), 'chamber jazz'), false) OR coalesce(contains(lower(tag4), 'chamber jazz'), false) OR coalesce(contains(lower(tag5), 'chamber jazz'), false) OR coalesce(contains(lower(tag1), 'piano jazz'), false) OR coalesce(contains(lower(tag2), 'piano jazz'), false) OR coalesce(contains(lower(tag3), 'piano jazz'), false) OR coalesce(contains(lower(tag4), 'piano jazz'), false) OR coalesce(contains(lower(tag5), 'piano jazz'), false) OR coalesce(contains(lower(tag1), 'flute'), false) OR coalesce(contains(lower(tag2), 'flute'), false) OR coalesce(contains(lower(tag3), 'flute'), false) OR coalesce(contains(lower(tag4), 'flute'), false) OR coalesce(contains(lower(tag5), 'flute'), false) OR coalesce(contains(lower(tag1), 'acoustic instrumental'), false) OR coalesce(contains(lower(tag2), 'acoustic instrumental'), false) OR coalesce(contains(lower(tag3), 'acoustic instrumental'), false) OR coalesce(contains(lower(tag4), 'acoustic instrumental'), false) OR coalesce(contains(lower(tag5), 'acoustic instrumental'), false))
UNION ALL
SELECT 'Hot' AS condition, artist, title, play_cnt, listener_cnt, tag1, tag2, tag3, tag4, tag5, load_time FROM track_catalog WHERE (coalesce(contains(lower(tag1), 'tropical house'), false) OR coalesce(contains(lower(tag2), 'tropical house'), false) OR coalesce(contains(lower(tag3), 'tropical house'), false) OR coalesce(contains(lower(tag4), 'tropical house'), false) OR coalesce(contains(lower(tag5), 'tropical house'), false) OR coalesce(contains(lower(tag1), 'reggaeton'), false) OR coalesce(contains(lower(tag2), 'reggaeton'), false) OR coalesce(contains(lower(tag3), 'reggaeton'), false) OR coalesce(contains(lower(tag4), 'reggaeton'), false) OR coalesce(contains(lower(tag5), 'reggaeton'), false) OR coalesce(contains(lower(tag1), 'baile funk'), false) OR coalesce(contains(lower(tag2), 'baile funk'), false) OR coalesce(contains(lower(tag3), 'baile funk'), false) OR coalesce(contains(lower(tag4), 'baile funk'), false) OR coalesce(contains(lower(tag5), 'baile funk'), false) OR coalesce(contains(lower(tag1), 'dembow'), false) OR coalesce(contains(lower(tag2), 'dembow'), false) OR coalesce(contains(lower(tag3), 'dembow'), false) OR coalesce(contains(lower(tag4), 'dembow'), false) OR coalesce(contains(lower(tag5), 'dembow'), false) OR coalesce(contains(lower(tag1), 'summer hits'), false) OR coalesce(contains(lower(tag2), 'summer hits'), false) OR coalesce(contains(lower(tag3), 'summer hits'), false) OR coalesce(contains(lower(tag4), 'summer hits'), false) OR coalesce(contains(lower(tag5), 'summer hits'), false) OR coalesce(contains(lower(tag1), 'samba rock'), false) OR coalesce(contains(lower(tag2), 'samba rock'), false) OR coalesce(contains(lower(tag3), 'samba rock'), false) OR coalesce(contains(lower(tag4), 'samba rock'), false) OR coalesce(contains(lower(tag5), 'samba rock'), false) OR coalesce(contains(lower(tag1), 'samba de raiz'), false) OR coalesce(contains(lower(tag2), 'samba de raiz'), false) OR coalesce(contains(lower(tag3), 'samba de raiz'), false) OR coalesce(contains(lower(tag4), 'samba de raiz'), false) OR coalesce(contains(lower(tag5), 'samba de raiz'), false) OR coalesce(contains(lower(tag1), 'latin pop'), false) OR coalesce(contains(lower(tag2), 'latin pop'), false) OR coalesce(contains(lower(tag3), 'latin pop'), false) OR coalesce(contains(lower(tag4), 'latin pop'), false) OR coalesce(contains(lower(tag5), 'latin pop'), false) OR coalesce(contains(lower(tag1), 'dancehall'), false) OR coalesce(contains(lower(tag2), 'dancehall'), false) OR coalesce(contains(lower(tag3), 'dancehall'), false) OR coalesce(contains(lower(tag4), 'dancehall'), false) OR coalesce(contains(lower(tag5), 'dancehall'), false) OR coalesce(contains(lower(tag1), 'moombahton'), false) OR coalesce(contains(lower(tag2), 'moombahton'), false) OR coalesce(contains(lower(tag3), 'moombahton'), false) OR coalesce(contains(lower(tag4), 'moombahton'), false) OR coalesce(contains(lower(tag5), 'moombahton'), false) OR coalesce(contains(lower(tag1), 'tropical'), false) OR coalesce(contains(lower(tag2), 'tropical'), false) OR coalesce(contains(lower(tag3), 'tropical'), false) OR coalesce(contains(lower(tag4), 'tropical'), false) OR coalesce(contains(lower(tag5), 'tropical'), false) OR coalesce(contains(lower(tag1), 'caliente'), false) OR coalesce(contains(lower(tag2), 'caliente'), false) OR coalesce(contains(lower(tag3), 'caliente'), false) OR coalesce(contains(lower(tag4), 'caliente'), false) OR coalesce(contains(lower(tag5), 'caliente'), false) OR coalesce(contains(lower(tag1), 'hot'), false) OR coalesce(contains(lower(tag2), 'hot'), false) OR coalesce(contains(lower(tag3), 'hot'), false) OR coalesce(contains(lower(tag4), 'hot'), false) OR coalesce(contains(lower(tag5), 'hot'), false) OR coalesce(contains(lower(tag1), 'afrobeat'), false) OR coalesce(contains(lower(tag2), 'afrobeat'), false) OR coalesce(contains(lower(tag3), 'afrobeat'), false) OR coalesce(contains(lower(tag4), 'afrobeat'), false) OR coalesce(contains(lower(tag5), 'afrobeat'), false) OR coalesce(contains(lower(tag1), 'afropiano'), false) OR coalesce(contains(lower(tag2), 'afropiano'), false) OR coalesce(contains(lower(tag3), 'afropiano'), false) OR coalesce(contains(lower(tag4), 'afropiano'), false) OR coalesce(contains(lower(tag5), 'afropiano'), false))
UNION ALL
SELECT 'Cold' AS condition, artist, title, play_cnt, listener_cnt, tag1, tag2, tag3, tag4, tag5, load_time FROM track_catalog WHERE (coalesce(contains(lower(tag1), 'dark pop'), false) OR coalesce(contains(lower(tag2), 'dark pop'), false) OR coalesce(contains(lower(tag3), 'dark pop'), false) OR coalesce(contains(lower(tag4), 'dark pop'), false) OR coalesce(contains(lower(tag5), 'dark pop'), false) OR coalesce(contains(lower(tag1), 'coldwave'), false) OR coalesce(contains(lower(tag2), 'coldwave'), false) OR coalesce(contains(lower(tag3), 'coldwave'), false) OR coalesce(contains(lower(tag4), 'coldwave'), false) OR coalesce(contains(lower(tag5), 'coldwave'), false) OR coalesce(contains(lower(tag1), 'gothic'), false) OR coalesce(contains(lower(tag2), 'gothic'), false) OR coalesce(contains(lower(tag3), 'gothic'), false) OR coalesce(contains(lower(tag4), 'gothic'), false) OR coalesce(contains(lower(tag5), 'gothic'), false) OR coalesce(contains(lower(tag1), 'darkwave'), false) OR coalesce(contains(lower(tag2), 'darkwave'), false) OR coalesce(contains(lower(tag3), 'darkwave'), false) OR coalesce(contains(lower(tag4), 'darkwave'), false) OR coalesce(contains(lower(tag5), 'darkwave'), false) OR coalesce(contains(lower(tag1), 'industrial'), false) OR coalesce(contains(lower(tag2), 'industrial'), false) OR coalesce(contains(lower(tag3), 'industrial'), false) OR coalesce(contains(lower(tag4), 'industrial'), false) OR coalesce(contains(lower(tag5), 'industrial'), false) OR coalesce(contains(lower(tag1), 'icy'), false) OR coalesce(contains(lower(tag2), 'icy'), false) OR coalesce(contains(lower(tag3), 'icy'), false) OR coalesce(contains(lower(tag4), 'icy'), false) OR coalesce(contains(lower(tag5), 'icy'), false) OR coalesce(contains(lower(tag1), 'dark ambient'), false) OR coalesce(contains(lower(tag2), 'dark ambient'), false) OR coalesce(contains(lower(tag3), 'dark ambient'), false) OR coalesce(contains(lower(tag4), 'dark ambient'), false) OR coalesce(contains(lower(tag5), 'dark ambient'), false) OR coalesce(contains(lower(tag1), 'witch house'), false) OR coalesce(contains(lower(tag2), 'witch house'), false) OR coalesce(contains(lower(tag3), 'witch house'), false) OR coalesce(contains(lower(tag4), 'witch house'), false) OR coalesce(contains(lower(tag5), 'witch house'), false) OR coalesce(contains(lower(tag1), 'blackgaze'), false) OR coalesce(contains(lower(tag2), 'blackgaze'), false) OR coalesce(contains(lower(tag3), 'blackgaze'), false) OR coalesce(contains(lower(tag4), 'blackgaze'), false) OR coalesce(contains(lower(tag5), 'blackgaze'), false) OR coalesce(contains(lower(tag1), 'depressive black metal'), false) OR coalesce(contains(lower(tag2), 'depressive black metal'), false) OR coalesce(contains(lower(tag3), 'depressive black metal'), false) OR coalesce(contains(lower(tag4), 'depressive black metal'), false) OR coalesce(contains(lower(tag5), 'depressive black metal'), false))
