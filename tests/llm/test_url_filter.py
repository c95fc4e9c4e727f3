import re
from collections import defaultdict

from kaiten.llm.url_filter import BLOCK_ABOVE, DAMPING, ROUNDS, RULES, host_links, judge_urls


def split(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")


def rule(host, path):
    fits = [(len(r), r, v) for v, r in RULES
            if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    return max(fits)[1:] if fits else (None, None)


def ranks(edges, seeds):
    """Personalised PageRank over a dictionary of weighted links."""
    out, total = defaultdict(float), sum(seeds.values())
    for (a, _), n in edges.items():
        out[a] += n
    start = {h: s / total for h, s in seeds.items() if s}
    value = dict(start)
    for _ in range(ROUNDS):
        new = defaultdict(float, {h: (1 - DAMPING) * s for h, s in start.items()})
        for (a, b), n in edges.items():
            new[b] += DAMPING * n / out[a] * value.get(a, 0)
        value = new
    return value


URLS = ["http://A.example.net/en/1", "https://example.net/de/", "http://example.net", "http://x.example.com/de/a?b", "http://x.example.com/fr/",
        "http://y.org/fr/1#t", "http://y.org/en/", "http://notexample.com/de/", "no scheme", "", None, "http://?q", "x://É.ORG/FR/", "a://b://c/d",
        "http://friend.com/a", "http://shady.com/a", "http://apart.com/"]


def test_verdicts_match_brute_force(spark):
    link = lambda *hosts: "".join(f'<a class=x HREF = "https://{h}/p?q=1">t</a>' for h in hosts) + '<a href="/own">o</a>'
    html = {0: link("friend.com", "Y.org"), 5: link("friend.com"), 15: link("example.net", "x.example.com"), 14: link("y.org")}
    pages = [(i, u, html.get(i, "") if i % 4 else html.get(i), "z") for i, u in enumerate(URLS)] * 2
    edges, allowed, blocked = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, u, h, _ in pages:
        host, path = split(u)
        for target in set(re.findall(r'HREF = "https://([^/]+)', h or "")):
            edges[host, target.lower()] += host != target.lower()
        if host and rule(host, path)[1]:
            (allowed if rule(host, path)[1] == "allow" else blocked)[host] += 1
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, host string")
    assert {(r.source, r.target): r.links for r in host_links(frame).collect()} == dict(edges)
    trust, distrust = ranks(edges, allowed), ranks({(b, a): n for (a, b), n in edges.items()}, blocked)
    rows = judge_urls(frame).collect()
    assert len(rows) == len(pages)
    for r in rows:
        host, path = split(URLS[r.page_id])
        name, verdict = rule(host, path)
        assert (r.host, r.path, r.rule) == (host, path, name)
        assert abs(r.trust - trust.get(host, 0)) < 1e-9 and abs(r.distrust - distrust.get(host, 0)) < 1e-9
        assert r.verdict == (verdict or ("block" if distrust.get(host, 0) > BLOCK_ABOVE * trust.get(host, 0) else "allow"))
    verdicts = {URLS[r.page_id]: r.verdict for r in rows}
    assert verdicts["http://friend.com/a"] == "allow" and verdicts["http://shady.com/a"] == "block"


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
