"""Repeated passages and the suffix array against plain restatements."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from tunecast.llm import queries, repeats, suffixes


def plain_spans(texts: list[bytes], length: int = 200) -> list[list[tuple[int, int]]]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        spans: list[tuple[int, int]] = []
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                if spans and i <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], i + length)
                else:
                    spans.append((i, i + length))
        out.append(spans)
    return out


def check(rows: list, texts: list[bytes]) -> None:
    want = plain_spans(texts)
    for key, spans, kept in rows:
        assert spans == want[key], (key, spans, want[key])
        flags = np.ones(len(texts[key]), bool)
        for a, b in spans:
            flags[a:b] = False
        assert kept == np.frombuffer(texts[key], np.uint8)[flags].tobytes()


def removed(df) -> list:
    return [(r[0], [(s.start, s.end) for s in r.spans], bytes(r.kept)) for r in df.collect()]


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"abcdefgh\x00\xff"])
def test_suffix_array(alphabet):
    rng = np.random.default_rng(len(alphabet))
    base = bytes(rng.choice(list(alphabet), 60).tolist())
    strings = [base, base[5:50], bytes(rng.choice(list(alphabet), 30).tolist()), base[:40] + b"zz", b"a", base]
    array = suffixes.SuffixArray(strings, 4)
    own = [strings[array.string[i]][i - array.first[array.string[i]] :] for i in array.order]
    assert own == sorted(own) and len(own) == sum(max(0, len(s) - 3) for s in strings)
    for k in range(1, len(own)):
        a, b = own[k - 1], own[k]
        assert array.shared[k] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    groups = {own[a][:length]: b - a for length, a, b in array.maximal_repeats(4)}
    for part, n in groups.items():
        assert n == sum(s[i : i + len(part)] == part for s in strings for i in range(len(s)))
    # What occurs twice and can't be extended in all its places is there.
    for s in strings:
        for i in range(len(s)):
            for j in range(i + 4, len(s) + 1):
                at = [(t, k) for t in strings for k in range(len(t)) if t[k : k + j - i] == s[i:j]]
                before = {t[k - 1] if k else -1 for t, k in at}
                after = {t[k + j - i] if k + j - i < len(t) else -1 for t, k in at}
                if len(at) > 1 and (len(before) > 1 or -1 in before) and (len(after) > 1 or -1 in after):
                    assert groups.get(s[i:j]) == len(at)


def made_up_texts() -> list[str | None]:
    rng = np.random.default_rng(8)

    def text(n: int) -> str:
        return "".join(rng.choice(list("abcdefghij é"), n))

    shared, long = text(450), text(5000)
    texts = [None, "", "short", text(199), shared[:200], "x" + shared, shared + "y", text(300) + shared[100:330] + text(90)]
    texts += [long, long, long[:2000] + "Q" + long[2000:], long[3000:] + long[:1500], "ab" * 700, "z" * 900, text(3000)]
    texts += [text(int(rng.integers(50, 400))) + shared[40:340] + text(int(rng.integers(50, 400))) for _ in range(40)]
    return texts


@pytest.mark.parametrize("crowd", [repeats.GROUP_BLOCKS, 3])
def test_removal_from_made_up_texts(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "GROUP_BLOCKS", crowd)
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id long, text string, spans int")
    check(removed(repeats.remove_repeats(df, "id", "text")), [(t or "").encode() for t in texts])
    assert repeats.remove_repeats(df.where("false"), "id", "text").isEmpty()


def test_rows_with_equal_or_null_ids(spark):
    text = "".join(np.random.default_rng(4).choice(list("abcdefgh"), 500))
    df = spark.createDataFrame([(None, text), (7, text + "x"), (7, "other")], "id long, text string")
    found = sorted(removed(repeats.remove_repeats(df, "id", "text")), key=repr)
    assert found == sorted([(None, [(0, 500)], b""), (7, [(0, 500)], b"x"), (7, [], b"other")], key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_removal_from_documents(spark, data_dir, folder):
    path = str(data_dir / folder)
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    want = dict(zip(texts, plain_spans(list(texts.values())), strict=True))
    for r in queries.repeated_passages(spark, path).collect():
        text, kept = texts[r.doc_id], b""
        at = 0
        for a, b in want[r.doc_id]:
            kept, at = kept + text[at:a], b
        kept += text[at:]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), len(text) - len(kept), len(want[r.doc_id]))
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()
