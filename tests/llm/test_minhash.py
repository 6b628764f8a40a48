"""b-bit MinHash groups against plain Python, on small texts made up for this test."""

import collections
import random
import re

import numpy as np
import pytest

from sqlferry.llm import minhash

SCHEMA = "doc_id long, text string, node string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 2]) for i in range(len(words) - 1)} if len(words) > 1 else {tuple(words)} if words else set()


def groups(rows):
    sets, root = [shingles(text) for _, text, _ in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    lowest = {}
    for i, (doc_id, _, _) in enumerate(rows):
        if doc_id is not None:
            lowest[find(i)] = min(lowest.get(find(i), doc_id), doc_id)
    return collections.Counter((r[0], len(sets[i]), lowest[find(i)], r[0] == lowest[find(i)]) for i, r in enumerate(rows))


@pytest.fixture(scope="module")
def rows():
    """Odd texts, copies, and chains of edited copies of every similarity."""
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "ONE", "one two", "two one", "é ß", "x" * 9000, "a b a b a b", "a b a"]
    for _ in range(5):
        words = ["w%d" % rng.randrange(400) for _ in range(rng.choice([12, 60, 200]))]
        for _ in range(25):
            edited = list(words)
            for _ in range(rng.randrange(1 + len(words) // 6)):
                edited[rng.randrange(len(words))] = "e%d" % rng.randrange(10**6)
            texts.append((" ".join(edited)).upper() if rng.random() < 0.2 else "\t".join(edited))
            if rng.random() < 0.1:
                words = edited
    return [*((i, t, "n") for i, t in enumerate(texts)), (30, texts[30], "n"), (31, texts[40], "n"), (None, texts[50], "n")]


@pytest.mark.parametrize("share", [minhash.SHARE, 3])
def test_groups_match_brute_force(spark, rows, monkeypatch, share):
    monkeypatch.setattr(minhash, "SHARE", share)
    got = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert collections.Counter(map(tuple, got.collect())) == groups(rows)
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_estimate_is_corrected_for_chance(spark):
    """Sets with a similarity of 0, 1/3 and 1."""
    rng = np.random.default_rng(6)
    keys = rng.integers(0, 2**63, 4000).astype(np.uint64)
    sets = [keys[:2000], keys[2000:], keys[1000:3000]]
    low = minhash.minima(np.concatenate(sets), np.array([0, 2000, 4000]))
    signed = [[int(x) for x in s] for s in minhash.signatures(low)]
    df = spark.createDataFrame([(signed[0], signed[1], 0.0), (signed[0], signed[2], 1 / 3), (signed[2], signed[2], 1.0)], "a array<long>, b array<long>, want double")
    for got, want in df.select(minhash.estimate(df.a, df.b), "want").collect():
        assert abs(got - want) < 0.17
