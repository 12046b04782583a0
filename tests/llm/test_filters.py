"""Quality rules, url filter, license notices, language and toxicity against plain restatements and held-out rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tunecast.llm import language, licenses, links, quality, queries, toxicity


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


def plain_quality(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often, hit = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            hit.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    base = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))
    return (*base, len(words) < 20 or 100 * len(hit) > 30 * len(words))


def test_rules_that_reject_most_for_their_cost_go_first():
    assert quality.ordered_rules([("a", 1.0, 0.1), ("b", 0.1, 0.1), ("c", 0.01, 0.0), ("d", 2.0, 0.9)]) == ["b", "d", "a", "c"]


def plain_url(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in queries.URL_RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_url_rules(spark, folder):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = queries.url_filter(spark, folder).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, verdict = plain_url(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_trust_and_distrust_follow_links(spark):
    def page(i, url, *to):
        return i, url, "".join(f'<a href="http://{t}/x">t</a>' for t in to)

    # Made-up pages: good.com links to friend.org; farm.org links to bad.net; alone.org links to nobody.
    pages = [page(1, "http://good.com/a", "friend.org"), page(2, "http://bad.net/es/x"), page(3, "http://farm.org/", "bad.net"),
             page(4, "http://friend.org/"), page(5, "HTTP://Alone.ORG?q#f"), page(6, None), page(7, "no scheme"), page(8, "x://"),
             page(9, "http://farm2.org/", "farm.org"), (10, "http://example.com/en/1", None)]
    df = spark.createDataFrame(pages, "id long, url string, html string")
    found = {r.id: r for r in links.judge_urls(df, "id", "url", "html", queries.URL_RULES).collect()}
    assert {i: r.verdict for i, r in found.items()} == {
        1: "allow", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow", 8: "allow", 9: "block", 10: "block"}
    assert (found[5].host, found[5].path, found[6].host) == ("alone.org", "", "")
    assert links.judge_urls(df.where("false"), "id", "url", "html", queries.URL_RULES).isEmpty()


def test_changed_and_long_notices():
    index = licenses.TemplateIndex(licenses.TEMPLATES)
    mit = licenses.TEMPLATES["MIT"][2]
    filler = " ".join(f"w{i}" for i in range(500))
    for text in (mit, filler + " " + mit.upper() + " " + filler, mit.replace("Permission", "Permissions"), mit.removesuffix(" files")):
        assert [n for n, *_ in index.find(text)] == ["MIT"]
    for text in (None, "", "license", filler, " ".join(mit.split()[:8]), "all rights", "rights reserved all"):
        assert index.find(text) == []
    twice = index.find(f"All rights reserved. {filler} ALL RIGHTS RESERVED")
    assert [(a, b) for _, a, b in twice] == [(0, 3), (503, 506)]


@pytest.mark.parametrize("text, name", [
    ("This program is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("It is free software under version 2 of the GNU General Public License.", "GPL-2.0"),
    ("# SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-2.1"), ("# SPDX-License-Identifier: AGPL-3.0-only", "AGPL-3.0"),
    ("Photo: CC BY-SA 3.0, by a friend", "CC-BY-SA-3.0"), ("To the public domain with CC0 1.0 Universal", "CC0-1.0"),
    ("You can use it under the ISC license", "ISC"), ("SPDX-License-Identifier: Unlicense", "Unlicense"),
])
def test_named_licenses(text, name):
    assert {n for n, *_ in licenses.TemplateIndex(licenses.TEMPLATES).find(text)} == {name}


def test_full_license_texts():
    index = licenses.TemplateIndex(licenses.TEMPLATES, licenses.full_texts())
    filler = " ".join(f"w{i}" for i in range(300))
    for name, text in licenses.full_texts():
        found = [f for f in index.find(f"{filler} {text} {filler}") if f[0] != "all rights reserved"]
        assert {n for n, *_ in found} == {name}
        assert max(b - a for _, a, b in found) > 0.8 * len(re.findall(r"[a-zA-Z0-9]+", text))
    gpl = dict(licenses.full_texts())["GPL-3.0"]
    affero = gpl.replace("GNU GENERAL PUBLIC LICENSE", "GNU AFFERO GENERAL PUBLIC LICENSE", 1)
    assert {n for n, *_ in index.find(affero)} == {"AGPL-3.0"}


@pytest.mark.parametrize("every", [0, 120, 40, 32])
def test_changed_full_texts_equal_a_direct_count(every):
    """Full texts with every so many words replaced, against counting the shingles of every license."""
    def shingles(text):
        words = re.findall(r"[a-z0-9]+", text.lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    full = [(n, t) for n, t in licenses.full_texts() if t.isascii()]
    index = licenses.TemplateIndex({}, full)
    for name, text in full:
        words = re.findall(r"[a-zA-Z0-9]+", text)
        changed = " ".join(f"x{i}" if every and i % every == every // 2 else w for i, w in enumerate(words))
        own = shingles(changed)
        shares = {n: 0.0 for n, _ in full}
        for n, t in full:
            shares[n] = max(shares[n], len(own & shingles(t)) / len(shingles(t)))
        want = {name} if shares[name] >= licenses.CONTAINED else set()
        assert {n for n, *_ in index.find("before it " + changed + " after it")} == want
        half = " ".join(words[: len(words) // 2])
        assert index.find(half) == []


def test_language_of_held_out_documents(spark, data_dir):
    rows = queries.language_id(spark, str(data_dir / "sf0.01")).where("held_out")
    lang = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet")).select("doc_id", "lang")
    found = rows.join(lang, "doc_id").where("lang is not null and lang_pred != 'und'").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found) > 100
    assert all(0 <= r.score <= 1 for r in found)


def test_language_without_letters_or_training():
    model = language.fit(["the cat and the dog", "der hund und die katze"], ["en", "de"])
    names, scores = model.predict([None, "", "123 !?", "and the", "und der"])
    assert names == ["und", "und", "und", "en", "de"] and list(scores[:3]) == [0, 0, 0]
    assert language.fit([], []).predict(["text"])[0] == ["und"]


def test_toxicity_of_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    rows = queries.toxicity_scores(spark, folder).where("held_out")
    found = rows.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    hit = sum(r.predicted == 1 == r.toxic for r in found)
    assert hit >= 0.85 * sum(r.toxic == 1 for r in found) > 0
    assert hit >= 0.75 * sum(r.predicted for r in found)
    assert all(0 <= r.score <= 1 for r in found)


def test_toxicity_tolerates_inserted_letters():
    rng = np.random.default_rng(2)
    parts = ["ba", "lo", "mi", "ten", "ru", "sa", "ke", "on"]
    plain = [" ".join("".join(rng.choice(parts, 3)) for _ in range(40)) for _ in range(600)]
    # "grumpfik" is an invented insult.
    toxic = [t + " grumpfik" if i % 3 == 0 else t for i, t in enumerate(plain)]
    model = toxicity.fit(toxic, [int(i % 3 == 0) for i in range(600)])
    scores = model.score([plain[1] + " grumpfik", plain[1] + " grum.pfik", plain[1] + " grumxpfik", plain[1], "", None])
    assert (scores[:3] > 0.3).all() and (scores[3:] < 0.3).all()
    assert (toxicity.fit(plain, [0] * 600).score(["x", None]) < 0.01).all()


def test_language_does_not_depend_on_neighbours():
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(list(letters + " "), 60)) for letters in ("abcde", "defgh") for _ in range(40)]
    model = language.fit(texts, ["x"] * 40 + ["y"] * 40)
    scores = {float(model.predict([a, "abd dea", b])[1][1]) for a, b in (("zz", "qq"), ("abc", "ßß"), ("", None), ("h" * 50, "a"))}
    assert len(scores) == 1 and scores == {float(model.predict(["abd dea"])[1][0])}


def test_language_learns_from_long_texts_only(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_CHARS", 50)
    rows = [(i, ("der die das und " if i % 2 else "the and of to ") * 20, "de" if i % 2 else "en") for i in range(40)]
    model = language.fit_from_table(spark.createDataFrame(rows, "id int, text string, lang string"), "id", "text", "lang")
    assert model.predict(["the and", "und das"])[0] == ["en", "de"]


def test_language_of_very_long_texts():
    # Made-up languages: the same letters, each language with other frequent ones.
    rng = np.random.default_rng(6)
    letters = np.frombuffer(b" etaoinshrdlucmfwypvbgkjqxz", np.uint8)
    share = 1 / np.arange(1, 28) ** 1.2
    orders = [np.append(letters[0], np.roll(letters[1:], 3 * k)) for k in range(4)]

    def text(k: int, n: int) -> str:
        return rng.choice(orders[k], n, p=share / share.sum()).tobytes().decode()

    model = language.fit([text(k, 1500) for k in range(4) for _ in range(60)], [f"l{k}" for k in range(4) for _ in range(60)])
    for n in (300, 20_001, 3_000_000):
        names, scores = model.predict([text(k, n) for k in range(4)] + [None])
        assert names == ["l0", "l1", "l2", "l3", language.UNKNOWN]
        assert (scores[:4] > 0.5).all() and scores[4] == 0


def test_distrust_reaches_distant_hosts(spark):
    chain = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1.0) for i in range(16)], "source string, target string, weight double")
    seeds = spark.createDataFrame([("h16", 0.0, 1.0)], "host string, trust double, distrust double")
    found = {r.host: r.distrust for r in links.propagate(seeds, chain).collect()}
    assert found == {f"h{i}": pytest.approx(links.DAMPING ** (16 - i)) for i in range(17)}
