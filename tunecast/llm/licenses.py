"""Find license notices in texts by comparing overlapping windows of words with templates.

Windows about as long as a template are sketched with MinHash, and templates that share a band with
a window are retrieved. A window with a similarity of one half to a template shares one of the 32
bands of two rows in 9,999 of 10,000 cases. Each retrieved template is confirmed by counting how
many of its five-word shingles the passage really holds. Full license texts are retrieved by the
same bands, in overlapping blocks of 64 shingles. Where four fifths of a block's shingles are left,
some window has a similarity of 0.54 to it and shares a band with it in 99.998 of 100 cases.
"""

from __future__ import annotations

import pathlib
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from tunecast.llm.shingles import mix, runs_of, word_hashes
from tunecast.llm.texts import LETTERS_AND_DIGITS, with_text_results

# Short notices by which texts name their license, by license name.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "all rights reserved": ["All rights reserved."],
}

# The words by which a license is named, whatever the sentence around them.
_NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "MIT": ["MIT License", "SPDX-License-Identifier: MIT"],
    "BSD": ["BSD License", "BSD-2-Clause", "BSD-3-Clause", "2-Clause BSD", "3-Clause BSD"],
    "ISC": ["ISC License", "SPDX-License-Identifier: ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"],
    "Unlicense": ["SPDX-License-Identifier: Unlicense", "This is free and unencumbered software released into the public domain", "released under the Unlicense", "licensed under the Unlicense"],
}
for _short, _long, _versions in (("GPL", "GNU General Public License", ("2", "3")), ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
                                 ("LGPL", "GNU Library General Public License", ("2",)), ("AGPL", "GNU Affero General Public License", ("3",))):
    for _v in _versions:
        _NAMES.setdefault(f"{_short}-{_v if '.' in _v else _v + '.0'}", []).extend([
            f"{_long}, version {_v}", f"{_long} v{_v}", f"version {_v} of the {_long}", f"{_short}v{_v}", f"{_short}-{_v if '.' in _v else _v + '.0'}",
            f"under the terms of the {_long} as published by the Free Software Foundation, either version {_v} of the License",
            f"under the terms of the {_long} as published by the Free Software Foundation, version {_v}"])
for _short, _long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _NAMES[f"CC-{_short}-{_v}"] = [f"CC {_short} {_v}", f"Creative Commons {_long} {_v}", f"creativecommons.org/licenses/{_short}/{_v}"]
        if "NoDerivatives" in _long and _v != "4.0":
            _NAMES[f"CC-{_short}-{_v}"].append(f"Creative Commons {_long.replace('NoDerivatives', 'NoDerivs')} {_v}")
for _name, _notices in _NAMES.items():
    TEMPLATES[_name] = [*TEMPLATES.get(_name, []), *_notices]


@lru_cache(maxsize=1)
def full_texts() -> list[tuple[str, str]]:
    """(license, full text) of the licenses in the folder `license_texts`; what follows `_` in a file name tells variants apart."""
    folder = pathlib.Path(__file__).parent / "license_texts"
    return [(f.stem.split("_")[0], f.read_text(encoding="utf-8")) for f in sorted(folder.glob("*.txt"))]


SHINGLE = 5
CONTAINED = 0.8
BANDS, ROWS = 32, 2
# Words of other text that a full license text may hold in one place.
GAP = 100
# Shingles in a block of a full text; blocks start at every half of it, and the windows compared with them at every quarter.
BLOCK = 64
# Windows sketched at a time.
WINDOWS = 10_000


def _windows(shingles: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Windows of n shingles as rows; at the end of the text the last shingle is repeated."""
    return shingles[np.minimum(starts[:, None] + np.arange(n), len(shingles) - 1)]


def _starts(length: int, step: int) -> np.ndarray:
    """Where windows of `BLOCK` shingles start that cover a text of so many shingles."""
    last = max(0, length - BLOCK)
    return np.append(np.arange(0, last, step), last)


class TemplateIndex:
    """Templates by the bands of their MinHash sketches, grouped by shingle size and number of shingles; and full texts."""

    def __init__(self, templates: dict[str, list[str]], full: list[tuple[str, str]] | None = None):
        rng = np.random.default_rng(5)
        self.factors = rng.integers(1, 2**62, BANDS * ROWS).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        texts = [(name, runs_of(word_hashes(text, LETTERS_AND_DIGITS), SHINGLE)) for name, text in full or ()]
        self.full = [(name, np.unique(shingles)) for name, shingles in texts]
        self.any_full = np.unique(np.concatenate([s for _, s in self.full])) if self.full else np.zeros(0, np.uint64)
        self.blocks: dict[int, set[int]] = {}
        for i, (_, shingles) in enumerate(texts):
            for band in np.unique(self._bands(_windows(shingles, _starts(len(shingles), BLOCK // 2), BLOCK))):
                self.blocks.setdefault(int(band), set()).add(i)
        self.groups: dict[tuple[int, int], dict[int, list[tuple[str, np.ndarray]]]] = {}
        known: dict[int, list[np.ndarray]] = {}
        for name, notices in templates.items():
            for notice in notices:
                words = word_hashes(notice, LETTERS_AND_DIGITS)
                size = min(SHINGLE, len(words))
                if not size:
                    continue
                shingles = runs_of(words, size)
                known.setdefault(size, []).append(shingles)
                bands = self.groups.setdefault((size, len(shingles)), {})
                for band in self._bands(shingles[None, :])[0]:
                    bands.setdefault(int(band), []).append((name, shingles))
        self.known = {size: np.unique(np.concatenate(all_)) for size, all_ in known.items()}

    def _bands(self, windows: np.ndarray) -> np.ndarray:
        """Band hashes of windows given as rows of shingles."""
        least = np.stack([mix(windows * f).min(1) for f in self.factors], 1).reshape(len(windows), BANDS, ROWS)
        return mix(least[..., 0] * self.factors[0] + least[..., 1] * self.factors[1] + np.arange(BANDS, dtype=np.uint64))

    def _retrieved(self, shingles: np.ndarray, known: np.ndarray) -> list[int]:
        """Numbers of the full texts with a block that shares a band with a window of the text."""
        starts = _starts(len(shingles), BLOCK // 4)
        before = np.append(0, np.cumsum(known))
        # A window that is half like a block has at least half of its shingles in full texts.
        size = min(BLOCK, len(shingles))
        starts = starts[before[starts + size] - before[starts] >= size // 2]
        found: set[int] = set()
        for at in range(0, len(starts), WINDOWS):
            for band in np.unique(self._bands(_windows(shingles, starts[at : at + WINDOWS], BLOCK))):
                found |= self.blocks.get(int(band), set())
        return sorted(found)

    def _full_texts(self, words: np.ndarray) -> list[tuple[str, int, int]]:
        """(license, first word, word after the last) of full license texts; of licenses alike, the one that fits best."""
        if not self.full or len(words) < SHINGLE:
            return []
        shingles = runs_of(words, SHINGLE)
        at = np.minimum(np.searchsorted(self.any_full, shingles), len(self.any_full) - 1)
        known = self.any_full[at] == shingles
        places = np.flatnonzero(known)
        found = []
        for i in self._retrieved(shingles, known):
            name, template = self.full[i]
            inside = places[np.isin(shingles[places], template)]
            for run in np.split(inside, np.flatnonzero(np.diff(inside) > GAP) + 1):
                share = len(np.unique(shingles[run])) / len(template)
                if share >= CONTAINED:
                    found.append((share, name, int(run[0]), int(run[-1] + SHINGLE)))
        best: list[tuple[str, int, int]] = []
        for _, name, a, b in sorted(found, key=lambda f: (-f[0], f[1], f[2])):
            if all(b <= c or d <= a for _, c, d in best):
                best.append((name, a, b))
        return best

    def find(self, text: str | None) -> list[tuple[str, int, int]]:
        """(license, first word, word after the last) of every notice, by place."""
        words = word_hashes(text, LETTERS_AND_DIGITS)
        found: set[tuple[str, int, int]] = set()
        for size, known in self.known.items():
            if len(words) < size:
                continue
            shingles = runs_of(words, size)
            at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
            hits = np.flatnonzero(known[at] == shingles)
            if not len(hits):  # no window has anything in common with a template of this size
                continue
            for (other, n), bands in self.groups.items():
                if other != size:
                    continue
                step, last = max(1, n // 4), max(0, len(shingles) - n)
                # Windows start at every step; only those that hold a template's shingle can be similar to one.
                starts = np.unique((hits[:, None] - np.arange(0, n + step, step)[None, :]) // step * step)
                starts = np.unique(np.clip(starts, 0, last))
                for start, sketch in zip(starts, self._bands(_windows(shingles, starts, n)), strict=True):
                    retrieved = {id(s): (name, s) for b in sketch for name, s in bands.get(int(b), ())}
                    for name, template in retrieved.values():
                        low = max(0, start - n)
                        near = shingles[low : start + 2 * n]
                        inside = np.flatnonzero(np.isin(near, template))
                        if len(np.unique(near[inside])) >= CONTAINED * len(np.unique(template)):
                            found.add((name, int(low + inside[0]), int(low + inside[-1] + size)))
        for name, a, b in self._full_texts(words):
            # A title where the shared words begin names the text; other licenses named inside are only mentioned.
            titles = [f for f in found if f[1] <= a < f[2] and f[0] != name]
            found = {f for f in found if f[2] <= a or b <= f[1]} | {(titles[0][0] if titles else name, min([a, *(t[1] for t in titles)]), b)}
        out: list[tuple[str, int, int]] = []
        for name, a, b in sorted(found, key=lambda f: (f[0], f[1], f[2])):
            if out and out[-1][0] == name and a < out[-1][2]:
                out[-1] = (name, out[-1][1], max(b, out[-1][2]))
            else:
                out.append((name, a, b))
        return sorted(out, key=lambda f: (f[1], f[0]))


def scan_licenses(df: DataFrame, text_col: str, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """Add notices (array of license, first and end word number) to every row of `df`.

    Words are runs of letters and digits, in any case. A notice is found when the text holds at
    least four fifths of a template's shingles in one place. Without `templates`, the usual licenses
    are found by their names, standard notices and full texts. Null and empty texts have none.
    """
    chosen, full = templates or TEMPLATES, None if templates else full_texts()

    def make():
        index = TemplateIndex(chosen, full)

        def scan(texts: list) -> dict:
            return {"notices": [[{"license": n, "first": a, "end": b} for n, a, b in index.find(t)] for t in texts]}

        return scan

    return with_text_results(df, text_col, make, "notices array<struct<license:string,first:int,end:int>>")
