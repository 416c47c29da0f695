"""Near-duplicate groups and repeated passages against brute force on small made-up texts."""

import hashlib
import random

import numpy as np

from courierlens.llm import simhash, substring_dedup

SCHEMA = "doc_id bigint, text string, row string, kept string"


def _words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["alpha", "beta", "été", "gamma", "delta", "ün", "x"]) + str(rng.randint(0, 99)) for _ in range(n))


def _groups(pairs: np.ndarray) -> list[int]:
    label = list(range(len(pairs)))
    changed = True
    while changed:
        changed = False
        for a, b in np.argwhere(pairs):
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(1)
    base = [_words(rng, 200) for _ in range(12)]
    texts = base + [t.replace("alpha1", "omega", 1) for t in base] + [base[0], base[0].upper(), None, "", " \n", "one", "one"]
    docs = spark.createDataFrame([(i, t, "r", "k") for i, t in enumerate(texts)], SCHEMA)
    found = simhash.near_duplicates(docs).orderBy("doc_id").collect()
    prints = np.array([simhash.fingerprint(t, 3) for t in texts]).view(np.uint64)
    assert [r.fingerprint for r in found] == prints.view(np.int64).tolist()
    assert [r.component_id for r in found] == _groups(np.bitwise_count(prints[:, None] ^ prints[None]) <= 3)
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in found})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_crowded_buckets_are_split_without_losing_links(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**64, 5, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (3, 60), dtype=np.uint64)
    prints = np.unique(np.concatenate([b ^ np.bitwise_xor.reduce(flips[:n]) for b in base for n in (1, 2, 3)]))
    rows = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint bigint")
    links = simhash.near_links(rows, 3, max_bucket=20).collect()
    place = {int(p): i for i, p in enumerate(prints.view(np.int64))}
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3
    found = np.eye(len(prints), dtype=bool)
    for link in links:
        assert near is not None and link.a in place and link.b in place
        found[place[link.a], place[link.b]] = True
    assert _groups(found) == _groups(near)


def _brute_force(texts: list[str | None], length: int) -> list[tuple[int, str]]:
    data = [(t or "").encode() for t in texts]
    counts: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - length + 1):
            counts[d[i : i + length]] = counts.get(d[i : i + length], 0) + 1
    result = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = np.frombuffer(d, np.uint8)[~gone].tobytes()
        result.append((int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    return result


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(3)
    passage, other = _words(rng, 30), _words(rng, 12)
    texts = [_words(rng, 20) + passage + _words(rng, 20) for _ in range(12)] + [other + _words(rng, 5) + other]
    texts += [texts[0], "ab" * 150, "z" * 101, passage[:90], None, "", passage[5:160]]
    docs = spark.createDataFrame([(i, t, "r", "k") for i, t in enumerate(texts)], SCHEMA)
    expected = _brute_force(texts, 100)
    # The second call counts single strings wherever an anchor has more than two different runs.
    for max_group in (2_000, 2):
        parts = substring_dedup.without_repeats(docs, 100, max_group).collect()
        got = {p.row.doc_id: (sum(s.end - s.start for s in p.spans), hashlib.sha256(p.kept).hexdigest()) for p in parts}
        assert [got[i] for i in range(len(texts))] == expected
    assert substring_dedup.without_repeats(docs.limit(0), 100).count() == 0


def test_short_spans_stay():
    text = "a b c d e f g h i j"
    assert substring_dedup.cut(text, [0, 10], [1, 1], 5) == (b" d e  i j", [[0, 5], [10, 15]])
    assert substring_dedup.cut(text, [0, 10], [1, 3], 5, least_words=4) == (b"a b c d e  j", [[10, 17]])


def test_one_part_of_the_bits_stays_equal():
    for max_bits in range(1, 20):
        masks = [mask % 2**64 for mask in simhash._parts(list(range(64)), max_bits + 1)]
        assert len(masks) == max_bits + 1 and all(masks)
        assert sum(masks) == 2**64 - 1 and sum(mask.bit_count() for mask in masks) == 64
