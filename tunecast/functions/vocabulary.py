"""Weather conditions and the tag keywords that suit each of them.

A catalog track suits a condition when one of its tag slots, lower-cased,
contains one of the condition's keywords as a plain substring ('fun' also
matches 'funk'). The keyword lists are fixed product data; matching is built
as literal column expressions, so it runs inside whole-stage codegen with no
join against a keyword table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The eight weather conditions, in classification-rule order of the UI.
CONDITIONS = ("Clear", "Cloudy", "Rainy", "Stormy", "Snowy", "Windy", "Hot", "Cold")

# Core keywords per condition: the vocabulary the live recommendation path uses.
CORE_KEYWORDS = {
    "Clear": ["happy", "love", "summer", "sunny", "upbeat", "pop", "dance", "fun"],
    "Cloudy": ["indie", "alternative", "mellow", "chill", "folk", "soft rock"],
    "Rainy": ["sad song", "heartbreak", "ballad", "melancholic"],
    "Stormy": ["metal", "hardcore", "emo", "punk", "aggressive"],
    "Snowy": ["christmas", "winter", "dreamy", "ethereal"],
    "Windy": ["jazz", "instrumental", "smooth", "airy", "ambient"],
    "Hot": ["tropical house", "reggaeton", "latin pop", "dancehall"],
    "Cold": ["dark pop", "coldwave", "gothic", "darkwave"],
}

# Extended keywords per condition (138 entries, core included), kept for
# coverage analysis; the live path uses the core list only.
EXTENDED_KEYWORDS = {
    "Clear": [
        "happy", "love", "summer", "sunny", "upbeat", "pop", "dance", "fun",
        "pop punk", "twerk anthem", "teen pop", "happy dance", "love anthem",
        "party music", "catchy as fuck", "dance-pop", "pop rock", "pop-rap",
        "sunshine pop", "reggaeton", "dancehall", "summer hits", "banger",
        "samba", "party", "uplifting", "pop perfection", "disco pop",
        "danceable", "good vibes",
    ],
    "Cloudy": [
        "indie", "alternative", "mellow", "chill", "folk", "soft rock",
        "indie pop", "indie folk", "indie rock", "chillwave", "dream pop",
        "post-rock", "singer-songwriter", "jangle pop", "folk rock",
        "alternative dance", "twee pop", "chillout", "cloudy pop", "surf rock",
    ],
    "Rainy": [
        "sad song", "heartbreak", "ballad", "melancholic", "crying my eyes out",
        "tear-jerker", "bittersweet", "heartbreakingly beautiful", "sadcore",
        "sad girl", "songs to cry to", "breakup", "regret", "despondency",
        "longing", "yearning", "cryingggg",
    ],
    "Stormy": [
        "metal", "hardcore", "emo", "punk", "aggressive", "screamo", "deathcore",
        "death metal", "black metal", "heavy metal", "thrash metal",
        "grindcore", "nu-metal", "noise rock", "sludge metal", "hardcore punk",
        "dark plugg", "violent",
    ],
    "Snowy": [
        "christmas", "winter", "dreamy", "ethereal", "ambient pop", "dreamy pop",
        "snowy", "icy",
    ],
    "Windy": [
        "jazz", "instrumental", "smooth", "airy", "ambient", "jazz fusion",
        "smooth jazz", "ambient dub", "jazz rap", "acid jazz", "bossa nova",
        "instrumental hip hop", "lounge", "easy listening", "cinematic",
        "chill jazz", "chamber jazz", "piano jazz", "flute", "acoustic instrumental",
    ],
    "Hot": [
        "tropical house", "reggaeton", "baile funk", "dembow", "summer hits",
        "samba rock", "samba de raiz", "latin pop", "dancehall", "moombahton",
        "tropical", "caliente", "hot", "afrobeat", "afropiano",
    ],
    "Cold": [
        "dark pop", "coldwave", "gothic", "darkwave", "industrial", "icy",
        "dark ambient", "witch house", "blackgaze", "depressive black metal",
    ],
}

TAG_SLOTS = ("tag1", "tag2", "tag3", "tag4", "tag5")

# Joins lower-cased slots into one text; keywords never contain it, so a
# keyword cannot match across two slots.
_SLOT_SEPARATOR = "\u0001"


def vocabulary(name: str = "core") -> dict[str, list[str]]:
    """Return the keyword lists of the named vocabulary ('core' or 'extended')."""
    if name == "core":
        return CORE_KEYWORDS
    if name == "extended":
        return EXTENDED_KEYWORDS
    raise ValueError(f"unknown vocabulary {name!r}; expected 'core' or 'extended'")


def lowered_tag_text(slots: tuple[str, ...] = TAG_SLOTS) -> Column:
    """All non-NULL tag slots, lower-cased and joined by a separator."""
    return F.lower(F.concat_ws(_SLOT_SEPARATOR, *[F.col(s) for s in slots]))


def contains_any(text: Column, keywords: list[str]) -> Column:
    """True when the text contains one of the keywords as a plain substring."""
    if not keywords:
        return F.lit(False)
    cond = text.contains(keywords[0])
    for kw in keywords[1:]:
        cond = cond | text.contains(kw)
    return cond


TAG_TEXT = "_tag_text"


def with_tag_text(df: DataFrame) -> DataFrame:
    """Add the lowered tag text once per row, so the keyword tests reuse it."""
    return df.withColumn(TAG_TEXT, lowered_tag_text())


def matching_conditions(vocab: str = "core", text: Column | None = None) -> Column:
    """Array of the conditions whose keywords the row's tags contain.

    `text` defaults to the column added by `with_tag_text`.
    """
    words = vocabulary(vocab)
    text = F.col(TAG_TEXT) if text is None else text
    return F.filter(
        F.array(*[F.when(contains_any(text, words[c]), F.lit(c)) for c in CONDITIONS]),
        lambda c: c.isNotNull(),
    )
