"""Unicode forms of texts, which Spark has no functions for.

The functions run on Arrow batches and need nothing but Python's standard library on the executors.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def composed(text: Column) -> Column:
    """The text with each letter and its accents as one character where there is one (NFC), so that equal texts are equal."""

    @F.pandas_udf("string")
    def form(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return form(text)


def without_marks(text: Column) -> Column:
    """The text without accents and other marks, composed again (so Korean syllables stay whole)."""

    @F.pandas_udf("string")
    def form(texts: pd.Series) -> pd.Series:
        import unicodedata

        def plain(text: str | None) -> str | None:
            if text is None or text.isascii():
                return text
            letters = (c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
            return unicodedata.normalize("NFC", "".join(letters))

        return texts.map(plain)

    return form(text)
