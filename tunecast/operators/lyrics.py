"""How close lyrics are to a headline or a search text.

A text is a vector with one number per word: how often the word occurs, times how rare it is among
the collected lyrics. The similarity of two texts is the cosine of their vectors. Words are runs of
letters, marks and digits, composed and lower-cased. A word in d of N rows of lyrics weighs
ln((1 + N) / (1 + d)) + 1, so a word that no lyrics have weighs most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunecast.functions.letters import composed
from tunecast.operators.lookups import attach_links
from tunecast.operators.ranking import top_k

WORD = r"([\p{L}\p{M}\p{N}]+)"
TRACK = ["artist", "title"]


def words(text: Column) -> Column:
    """The words of a text in order, repeats included; none for NULL."""
    return F.coalesce(F.regexp_extract_all(F.lower(composed(text)), F.lit(WORD)), F.array().cast("array<string>"))


def rarity(rows: Column, rows_with_word: Column) -> Column:
    """The weight of a word by the number of rows of lyrics, and of those that have it."""
    return F.log((1 + rows) / (1 + rows_with_word)) + 1


def word_rows(lyrics: DataFrame) -> DataFrame:
    """(word, found): in how many rows of lyrics each word occurs."""
    return lyrics.select(F.explode(F.array_distinct(words(F.col("lyrics")))).alias("word")).groupBy("word").agg(F.count("*").alias("found"))


def word_weights(texts: DataFrame, keys: list[str], text: str, found: DataFrame, rows: int) -> DataFrame:
    """Each text's different words with their weights, scaled so that the vector of a text has length 1."""
    counts = texts.select(*keys, F.explode(words(F.col(text))).alias("word")).groupBy(*keys, "word").agg(F.count("*").alias("times"))
    weight = F.col("times") * rarity(F.lit(rows), F.coalesce("found", F.lit(0)))
    weighted = counts.join(found, "word", "left").select(*keys, "word", weight.alias("weight"))
    sizes = weighted.groupBy(*keys).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("size"))
    return weighted.join(sizes, keys).select(*keys, "word", (F.col("weight") / F.col("size")).alias("weight"))


def score_headlines(headlines: DataFrame, lyrics: DataFrame) -> DataFrame:
    """The similarity of each headline of a scoring run to the lyrics of every track collected in that run.

    A track collected twice in a run counts once, with the greatest text; rows without lyrics (NULL)
    are left out, and repeated headlines count once. The similarity is NULL where the headline or the
    lyrics have no words, else from 0 to 1, rounded to 6 decimals. Headlines and lyrics meet on the
    words of a run, and a run has a few headlines per region, so the work grows with the lyrics.
    """
    found, rows = word_rows(lyrics), lyrics.count()
    lines = headlines.select("run_time", "region", "weather", "headline").distinct()
    tracks = lyrics.where("lyrics is not null").groupBy("run_time", *TRACK).agg(F.max("lyrics").alias("lyrics"))
    line_words = word_weights(lines.select("run_time", "headline").dropna().distinct(), ["run_time", "headline"], "headline", found, rows)
    track_words = word_weights(tracks, ["run_time", *TRACK], "lyrics", found, rows)
    pairs = line_words.withColumnRenamed("weight", "line_weight").join(track_words, ["run_time", "word"])
    scores = pairs.groupBy("run_time", "headline", *TRACK).agg(F.sum(F.col("line_weight") * F.col("weight")).alias("shared"))
    spoken = F.size(words(F.col("headline"))) > 0
    lines = lines.withColumn("line_spoken", F.coalesce(spoken, F.lit(False)))
    tracks = tracks.select("run_time", *TRACK, (F.size(words(F.col("lyrics"))) > 0).alias("track_spoken"))
    scored = lines.join(tracks, "run_time").join(scores, ["run_time", "headline", *TRACK], "left")
    similarity = F.when(F.col("line_spoken") & F.col("track_spoken"), F.round(F.least(F.coalesce("shared", F.lit(0.0)), F.lit(1.0)), 6))
    return scored.select("region", "weather", F.col("title").alias("track_name"), F.col("artist").alias("artist_name"), "headline", "run_time",
                         similarity.alias("similarity_to_headline"))


def lyrics_index(lyrics: DataFrame) -> DataFrame:
    """An index from words to tracks: (word, artist, title, weight, found, rows), to be stored sorted by word.

    A track's text is the newest one that is not NULL, of equally new ones the greatest.
    """
    found, rows = word_rows(lyrics), lyrics.count()
    newest = lyrics.where("lyrics is not null").groupBy(*TRACK).agg(F.max(F.struct("run_time", "lyrics")).alias("text")).select(*TRACK, F.col("text.lyrics").alias("lyrics"))
    weights = word_weights(newest, TRACK, "lyrics", found, rows)
    return weights.join(found, "word").select("word", *TRACK, "weight", "found", F.lit(rows).cast("long").alias("rows")).repartitionByRange("word").sortWithinPartitions("word")


def search_lyrics(index: DataFrame, rows: int, query: str, limit: int) -> DataFrame:
    """The `limit` tracks whose lyrics are closest to a search text, with their rank.

    Only the query's words are read from the index (the filter reaches its files), so other tracks
    cost nothing. `rows` is the number of rows of lyrics that were indexed.
    """
    asked = index.sparkSession.createDataFrame([(query or "",)], "query string").select(F.explode(words(F.col("query"))).alias("word"))
    times = {r["word"]: r["count"] for r in asked.groupBy("word").count().collect()}
    hits = index.where(F.col("word").isin(*times)) if times else index.limit(0)
    known = {r["word"]: r["found"] for r in hits.groupBy("word").agg(F.first("found").alias("found")).collect()}
    if not known:
        return index.limit(0).select(F.lit(0).alias("rank"), *TRACK, F.lit(0.0).alias("similarity"))
    weights = index.sparkSession.createDataFrame([(w, n, known.get(w, 0)) for w, n in times.items()], "word string, times long, known long")
    weights = weights.select("word", (F.col("times") * rarity(F.lit(rows), F.col("known"))).alias("asked"))
    size = weights.agg(F.sqrt(F.sum(F.col("asked") * F.col("asked")))).first()[0]
    scores = hits.join(F.broadcast(weights), "word").groupBy(*TRACK).agg((F.sum(F.col("asked") * F.col("weight")) / size).alias("similarity"))
    scores = scores.select(*TRACK, F.round(F.least("similarity", F.lit(1.0)), 6).alias("similarity")).where("similarity > 0")
    return top_k(scores, [F.desc("similarity"), *[F.col(c).asc() for c in TRACK]], limit).select("rank", *TRACK, "similarity")


def recommend_by_lyrics(index: DataFrame, rows: int, info_payloads: DataFrame, query: str, limit: int) -> DataFrame:
    """search_lyrics with album art, artist and track links from each track's latest lookup."""
    return attach_links(search_lyrics(index, rows, query, limit), info_payloads, bound_rows=limit)
