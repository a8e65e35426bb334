"""Judging pages and mixing sources on small made-up tables."""

from collections import defaultdict

from tripforge.llm import hosts, mixing

RULES = {"allow": ["com/", "www.example.com/en/"], "block": ["example.com/en/", "net/es/"]}


def judge(spark, rows):
    return {r.page_id: r for r in hosts.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string, bad string"), **RULES).collect()}


def test_longest_rule_wins(spark):
    urls = ["http://a.com/x", "https://EXAMPLE.com/en/1?q=/es/", "http://www.example.com/en/", "http://b.net/es/", "http://b.net/es", "http://xcom/",
            "http://notexample.com/en/", "http://a.com", "http://b.org/com/", None, "a.com/x", "x://h#f", "://com/?", "http://a.com/é\n#x"]
    found = judge(spark, [(i, url, None, "x") for i, url in enumerate(urls)])
    assert [found[i].rule for i in range(len(urls))] == [
        "com/", "example.com/en/", "www.example.com/en/", "net/es/", None, None, "com/", None, None, None, None, None, "com/", "com/"]
    assert (found[1].host, found[1].path, found[1].verdict) == ("example.com", "/en/1", "block")
    assert [(found[i].host, found[i].path) for i in (9, 10, 11, 13)] == [("", ""), ("", ""), ("h", ""), ("a.com", "/é\n")]
    assert judge(spark, []) == {}


def test_trust_follows_links_and_distrust_goes_back(spark):
    link = '<a class=x href="{}">x</a> <a href="/own">y</a>'.format
    rows = [(i, "http://bad.net/es/", link("http://farm.org/")) for i in range(5)]
    rows += [(10, "http://feeder.org/", link("http://bad.net/es/")), (11, "http://farm.org/", None)]
    rows += [(12, "http://good.com/", link("//liked.org/")), (13, "http://liked.org/", link("HTTPS://bad.net/")), (14, "http://alone.org/", "")]
    found = judge(spark, [(*row, None) for row in rows])
    assert [found[i].verdict for i in (0, 10, 11, 12, 14)] == ["block", "block", "allow", "allow", "allow"]


def test_unrelated_pages_change_no_verdict(spark):
    """Each host of a chain links to the one before it; distrust fades by 0.85 a link and is above 0.5 for four links."""
    chain = [(0, "http://bad.net/es/", None, None), (1, "http://h1.org/", '<a href="http://bad.net/es/">x</a>', None)]
    chain += [(i, f"http://h{i}.org/", f'<a href="http://h{i - 1}.org/">x</a>', None) for i in range(2, 7)]
    for others in (0, 5000):
        found = judge(spark, chain + [(100 + i, "http://other.org/", None, None) for i in range(others)])
        assert [found[i].verdict for i in range(7)] == ["block"] * 5 + ["allow"] * 2


def test_mixing(spark):
    rows = [(i, "w " * (i % 37), ("a", "b", "b", None, "é")[i % 5], 1) for i in range(4000)]
    rows += [(5000, None, "a", 1), (5001, "", "empty", 1), (5002, "x " * 900, "b", 1), rows[7], rows[7], (None, "x y", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mixing.mix_sources(docs, weights=(3, 1, 2), total=1.5, most=2.0).collect()
    assert len(found) == len(rows)
    taken, size, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
        size[r.source] += r.size
        target[r.source] = r.target
        assert r.target == target[r.source]
    # Sources in order: a 3, b 1, empty 2, é 3, null 1; what a source can't take is shared among the others.
    weights = {"a": 3, "b": 1, "empty": 2, "é": 3, None: 1}
    left, open_, expected = 1.5 * sum(size.values()), dict(weights), {}
    while open_:
        level = left / sum(open_.values())
        full = [s for s in open_ if level * weights[s] >= 2 * size[s]]
        if not full:
            expected |= {s: level * weights[s] for s in open_}
            break
        for s in full:
            expected[s] = 2 * size[s]
            left -= expected[s]
            del open_[s]
    assert all(abs(expected[s] - target[s]) < 1e-6 for s in weights)
    assert all(abs(taken[s] - target[s]) <= 40 for s in weights)
    again = mixing.mix_sources(docs.repartition(5), weights=(3, 1, 2), total=1.5, most=2.0).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_rounding_keeps_each_probability(spark):
    """Over many seeds a document is taken as often as its probability says."""
    units = spark.createDataFrame([("s", i, 1 + i % 7, 0.3) for i in range(20)], "source string, id long, size long, part double")
    counts = defaultdict(int)
    for seed in range(12):
        rows = mixing.pivotal_rounding(units, seed).collect()
        assert len(rows) == 20
        assert abs(sum((1 + r.id % 7) * r.extra for r in rows) - 0.3 * sum(1 + i % 7 for i in range(20))) <= 7
        for r in rows:
            counts[r.id] += r.extra
    assert abs(sum(counts.values()) / 240 - 0.3) < 0.08 and max(counts.values()) < 10
