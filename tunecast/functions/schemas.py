"""Declared schemas of the tables and of the landed JSON response bodies.

Bodies are parsed with narrow schemas holding only the fields a job reads,
so an unrelated odd field cannot fail a record. A `_corrupt_record` field
captures bodies that are not JSON or do not have the declared shape.
"""

from __future__ import annotations

GRID = "level1 string, level2 string, nx int, ny int"

WEATHER = (
    "level1 string, level2 string, date date, time string, pty int, reh int, "
    "rn1 double, t1h double, wsd double, sky int"
)
WEATHER_CLASSIFIED = WEATHER + ", weather_condition string"

STAGING = (
    "artist string, title string, play_cnt bigint, listener_cnt bigint, "
    "tag1 string, tag2 string, tag3 string, tag4 string, tag5 string"
)
STAGING_BATCHES = "batch_name string, " + STAGING
CATALOG = STAGING + ", load_time timestamp_ntz"

LYRICS_SCORES = (
    "region string, weather string, track_name string, album_title string, "
    "artist_name string, album_image_url string, album_url string, track_url string, "
    "listeners string, playcount string, headline string, run_time timestamp_ntz, "
    "similarity_to_headline double"
)
HEADLINES = "region string, weather string, headline string, run_time timestamp_ntz"
TRACK_LYRICS = "artist string, title string, lyrics string, run_time timestamp_ntz"

FORECAST_PAYLOADS = (
    "nx int, ny int, base_date string, base_time string, status int, body string, "
    "fetched_at timestamp_ntz"
)
CHART_PAYLOADS = "page int, fetched_at timestamp_ntz, status int, body string"
INFO_PAYLOADS = "artist string, title string, status int, body string, fetched_at timestamp_ntz"
TAG_PAYLOADS = "tag string, page int, status int, body string, fetched_at timestamp_ntz"

CORRUPT = "_corrupt_record"

# Forecast response: the item list only.
FORECAST_BODY = (
    "response struct<body: struct<items: struct<item: "
    "array<struct<category: string, fcstValue: string>>>>>, _corrupt_record string"
)

# Forecast response: the item list with the hour of each item.
FORECAST_HOURS_BODY = (
    "response struct<body: struct<items: struct<item: "
    "array<struct<category: string, fcstValue: string, fcstDate: string, fcstTime: string>>>>>, _corrupt_record string"
)

# Forecast response: whether it has items, whatever they hold.
FORECAST_ITEMS_BODY = "response struct<body: struct<items: struct<item: array<string>>>>, _corrupt_record string"

# Chart page: entries with their name and artist name.
CHART_BODY = (
    "tracks struct<track: array<struct<name: string, artist: struct<name: string>>>>, "
    "_corrupt_record string"
)

# Tag page: the artist is either a string or an object; read it as text.
TAG_BODY = (
    "tracks struct<track: array<struct<name: string, url: string, artist: string>>>, "
    "_corrupt_record string"
)

# Track lookup, as enrichment reads it: counts and tag names.
INFO_COUNTS_BODY = (
    "track struct<playcount: string, listeners: string, "
    "toptags: struct<tag: array<struct<name: string>>>>, _corrupt_record string"
)

# Track lookup, as links read it.
INFO_LINKS_BODY = (
    "track struct<url: string, artist: struct<url: string>, "
    "album: struct<image: array<struct<size: string, `#text`: string>>>>, "
    "_corrupt_record string"
)

# Track lookup, as the detail record reads it.
INFO_DETAIL_BODY = (
    "track struct<url: string, playcount: string, listeners: string, duration: string, "
    "artist: struct<url: string>, "
    "album: struct<title: string, image: array<struct<size: string, `#text`: string>>>, "
    "toptags: struct<tag: array<struct<name: string>>>, "
    "wiki: struct<summary: string>>, _corrupt_record string"
)

# Track lookup: the tag list only.
INFO_TAGS_BODY = "track struct<toptags: struct<tag: array<struct<name: string>>>>, _corrupt_record string"

JSON_OPTIONS = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}
