from collections import Counter
from itertools import combinations
from random import Random

from bidlens.llm.jobs import HOST_RULES
from bidlens.llm.url_rules import judge_urls, mine_rules

URLS = {
    "http://Shop.NET/en/1?x=/#y": ("shop.net", "/en/1", "net/", "block"),
    "https://a.example.net/en/": ("a.example.net", "/en/", "example.net/en/", "allow"),
    "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
    "http://badexample.com/de/": ("badexample.com", "/de/", None, None),
    "http://x.example.com/de/?q": ("x.example.com", "/de/", "example.com/de/", "block"),
    "http://a.net": ("a.net", "", None, None),
    "http://a.org#/fr/": ("a.org", "", None, None),
    "http://u://b.org/fr/x": ("u:", "//b.org/fr/x", None, None),
    "É://É.ORG/fr/é": ("É.org", "/fr/é", "org/fr/", "allow"),
    "no scheme": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_written_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id bigint, url string, verdict string")
    rows = judge_urls(pages, HOST_RULES).collect()
    assert len(rows) == len(URLS)
    for r in rows:
        host, path, rule, verdict = list(URLS.values())[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ((verdict,) if verdict else ("allow", "block"))
    assert judge_urls(pages.limit(0), HOST_RULES).count() == 0


def test_mined_rules_decide_the_rest(spark):
    # Made-up hosts: pages under /ads/ of any blocked host are alike.
    urls = [f"http://h{i}.net/ads/{i}" for i in range(30)] + [f"http://h{i}.org/fr/{i}" for i in range(30)]
    urls += ["http://other.com/ads/9", "http://other.com/fr/9", "http://other.com/new"] + ["http://other.com/ads/9"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    verdicts = {r.page_id: r.verdict for r in judge_urls(pages, HOST_RULES).collect()}
    assert [verdicts[i] for i in (60, 61, 62, 63)] == ["block", "allow", "allow", "block"]


def test_rules_need_support_and_confidence(spark):
    rows = [(["a", "b"], "block")] * 9 + [(["a"], "allow")] * 9 + [(["rare"], "block")]
    rules = mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.1, 0.9).collect()
    assert {(tuple(r.tokens), r.verdict, r.key) for r in rules} == {(("b",), "block", "b"), (("a", "b"), "block", "b")}


def subsets(tokens):
    return [frozenset(c) for n in range(1, len(tokens) + 1) for c in combinations(sorted(tokens), n)]


def test_equals_trying_every_rule(spark):
    # Made-up paths; "p" and "q" only occur together on the hosts that written rules decide.
    random, words = Random(3), ["ads", "x", "news", "pq"]
    paths = [[w for w in words if random.random() < 0.5] for _ in range(160)]
    decided = [(random.choice(["net", "org/fr"]), p) for p in paths[:100]]
    urls = ["http://" + "/".join([site, *p]).replace("pq", "p/q") + "/" for site, p in decided]
    tokens = [{t for t in u[7:].split("/") if t} for u in urls]
    verdicts = ["allow" if "org" in t else "block" for t in tokens]
    used, right = Counter(), Counter()
    for row, verdict in zip(tokens, verdicts):
        for part in subsets(row):
            used[part] += 1
            right[part, verdict] += 1
    rules = {k: n / used[k[0]] for k, n in right.items() if n >= 0.01 * len(urls) and n / used[k[0]] >= 0.9}
    asked = [[*("q" if w == "pq" else w for w in p), *random.sample(["fr", "p"], 1)] for p in paths[100:]]
    pages = urls + ["http://com/" + "/".join(p) for p in asked]
    found = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(list(enumerate(pages)), "page_id bigint, url string"), HOST_RULES).collect()}
    for i, path in enumerate(asked):
        fitting = [(rules[p, v], right[p, v], len(p), v) for p in subsets(set(path)) for v in ("allow", "block") if (p, v) in rules]
        assert found[len(urls) + i] == (max(fitting)[3] if fitting else "allow")


def test_long_common_paths_and_very_long_urls(spark):
    common = "/".join(f"s{chr(97 + i)}" for i in range(26))
    urls = [f"http://h{i}.net/{common}/{chr(97 + i % 26) * 3}" for i in range(50)] + [f"http://other.com/{common}", "http://other.com/" + "a/" * 200_000]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), HOST_RULES).collect()
    assert {r.page_id: r.verdict for r in rows} == {**dict.fromkeys(range(51), "block"), 51: "allow"}
