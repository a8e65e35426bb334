"""Exact, near and line duplicates against brute force over small made-up rows."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from tripforge.llm import exact, lines, simhash, vectors

WORDS = "the cat sat on a mat while it rained and no one came to see how wet this dog was".split()


@pytest.fixture(scope="module")
def texts():
    """Texts with copies, near copies, odd white space, nulls, one very long text, repeated and missing ids."""
    random.seed(3)
    base = [" ".join(random.choices(WORDS, k=random.choice((0, 1, 2, 5, 60, 90)))) for _ in range(60)]
    near = [text.replace("cat", "cow", 1) for text in base[:30]]
    spaced = [text.replace(" ", " \t\n", 1) for text in base[:20]]
    odd = [None, "", " ", "\n", "É é", "same line that is long enough\nother", "x\u00a0y", "long " * 300_000]
    rows = [(i, text, "extra") for i, text in enumerate(base + near + spaced + odd + base[:5])]
    return [*rows, rows[3], rows[3], (None, base[0], None), (None, None, None)]


def frame(spark, rows, schema="doc_id long, text string, keep_id string"):
    return spark.createDataFrame(rows, schema).repartition(7)


def components(items, linked):
    """Smallest id reachable from each id, by brute force."""
    label = {i: i for i, _ in items}
    changed = True
    while changed:
        changed = False
        for (a, x), (b, y) in itertools.combinations(items, 2):
            if label[a] != label[b] and linked(x, y):
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_exact_duplicates(spark, texts):
    groups = defaultdict(list)
    for i, text, _ in texts:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = sorted((str(i), str(min((x for x in ids if x is not None), default=None)), len(ids), hashlib.sha256(text.encode()).hexdigest())
                      for text, ids in groups.items() for i in ids)
    for fan_in in (2, 16):
        found = exact.exact_duplicates(frame(spark, texts), fan_in=fan_in).collect()
        assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == expected
        assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ("", "One", "one TWO", "a b c", "É a b c a b c a b", "x " * 70_000 + "y"):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        assert simhash.fingerprint(text) == sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups(spark, texts):
    found = simhash.near_duplicates(frame(spark, texts)).collect()
    prints = {(r.doc_id, int(r.fingerprint, 16)) for r in found}
    assert len(found) == len(texts)
    assert prints == {(i, simhash.fingerprint(text)) for i, text, _ in texts}
    label = components([x for x in prints if x[0] is not None], lambda x, y: (x ^ y).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == label


def test_posting_lists_lose_no_link(spark):
    random.seed(5)
    centres = [random.getrandbits(64) for _ in range(20)]
    values = {c ^ sum(1 << b for b in random.sample(range(64), n)) for c in centres for n in (0, 1, 1, 2, 3, 4) for _ in range(4)}
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    lists = simhash.posting_lists(spark.createDataFrame([(x,) for x in signed], "print long"), 2).collect()
    links = {pair for r in lists for pair in simhash.spanning_links(np.array(r.members), 2)}
    near = lambda x, y: ((x ^ y) & simhash.ALL).bit_count() <= 2
    assert all(near(a, b) or (a, b) for a, b in links)
    nodes = [(x, x) for x in signed]
    assert components(nodes, near) == components(nodes, lambda x, y: (x, y) in links or (y, x) in links)


def test_line_removal(spark, texts):
    shared = "This line is in very many documents"
    rows = texts + [(1000 + i, f"  {shared.upper() if i % 2 else shared}\t\nown {i} and some more words\nshort", None) for i in range(12)]
    rows += [(2000, f"{shared}\n{shared}", None), (2001, "twice is not often enough", None), (2002, "twice is not often enough", None)]
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if i is None else i)
    stays = lambda i, line: len(key(line)) < 20 or len(holders[key(line)]) < 3 or max(holders[key(line)]) == (-1 if i is None else i)
    expected = []
    for i, text, extra in rows:
        before = (text or "").split("\n")
        kept = [line for line in before if stays(i, line)]
        expected.append((str(i), "\n".join(kept), str(extra), len(before), len(before) - len(kept)))
    for batches in (1, 5):
        found = lines.drop_repeated_lines(frame(spark, rows, "doc_id long, text string, line string"), batches=batches)
        assert found.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
        assert sorted((str(r[0]), r[1], str(r[2]), r[3], r[4]) for r in found.collect()) == sorted(expected)


def made_vectors():
    random_ = np.random.default_rng(1)
    centres = random_.standard_normal((300, 24))
    near = centres[:120] + 0.1 * random_.standard_normal((120, 24))
    crowd = centres[0] + 0.05 * random_.standard_normal((1500, 24))  # more than one part of a tile
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack([centres, near, crowd]))]
    copies = [(5000 + i, rows[1][1]) for i in range(40)] + [(6000, [2 * x for x in rows[2][1]]), rows[3]]
    odd = [(7000, None), (7001, []), (7002, [0.0] * 24), (7003, [None] + [1.0] * 23), (7004, [float("nan")] * 24),
           (7005, [float("inf")] * 24), (7006, [1.0, 2.0]), (7007, [1e-200] * 24), (None, rows[0][1])]
    return rows + copies + odd


def test_near_vectors(spark):
    rows = made_vectors()
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(found) == len(rows)
    good = {i: np.array(v) for i, v in rows if i is not None and v and len(v) == 24 and None not in v and np.isfinite(v).all() and any(v)}
    ids = np.array(sorted(good))
    matrix = np.array([good[i] / np.abs(good[i]).max() for i in ids])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    links = matrix @ matrix.T >= 0.95
    expected = dict(zip(ids.tolist(), (links.sum(1) - 1).tolist()))
    result = {r.vec_id: r for r in found}
    assert all(result[i].n_links <= expected.get(i, 0) for i in result if i is not None)
    assert sum(r.n_links for i, r in result.items() if i is not None) >= 0.98 * sum(expected.values())
    assert all(result[i].n_links == 0 and result[i].kept for i in range(7000, 7008))
    assert result[5001].component_id == 1 and result[6000].component_id == 2 and result[None].component_id is None
    crowd = {result[i].component_id for i in range(420, 1920)}
    assert crowd == {0}


@pytest.mark.parametrize("operator", [exact.exact_duplicates, simhash.near_duplicates, lines.drop_repeated_lines])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_vectors(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
