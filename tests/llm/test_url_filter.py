"""URL parts and rules equal a plain reading of them; scores equal a plain power iteration."""

from __future__ import annotations

import re
from collections import Counter

from cellwright.llm.url_filter import PASSED_ON, SITE_RULES, UNIT, judge_urls

URLS = ["http://WWW.Example.com/en/a?b#c", "https://x.example.com/en/", "http://example.com/en", "ftp://a.net/es/1", "http://net/fr/",
        "http://a.org?x=/y", "http://a.org#/z", "http://É.Org/p\nq", "no url", "", None, "://h/p", "a://b://c/d", "http://notnet/es/",
        "http://bnet/fr/x", "http://user@host.com:80/p/?q"]


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.match(r"[^?#]*", rest[len(host):])[0]


def rule(host, path):
    fits = []
    for verdict, text in SITE_RULES:
        domain, rest = text.split("/", 1)
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + rest):
            fits.append((len(text), text, verdict))
    return max(fits, default=(0, None, None))[1:]


def scores(pages):
    links, seeds = Counter(), {"trust": Counter(), "distrust": Counter()}
    for _, url, html in pages:
        host, path = parts(url)
        verdict = rule(host, path)[1]
        if verdict:
            seeds["trust" if verdict == "allow" else "distrust"][host] += 1
        for target in re.findall(r'href="([^"]*)"', html or ""):
            if host and parts(target)[0] not in ("", host):
                links[host, parts(target)[0]] += 1
    out = {}
    for kind, seed in seeds.items():
        ways = links if kind == "trust" else Counter({(b, a): n for (a, b), n in links.items()})
        total = Counter()
        for (a, _), n in ways.items():
            total[a] += n
        given = {h: n / sum(seed.values()) for h, n in seed.items()}
        now = dict(given)
        for _ in range(300):
            new = Counter({h: (1 - PASSED_ON) * s for h, s in given.items()})
            for (a, b), n in ways.items():
                new[b] += PASSED_ON * now.get(a, 0) * n / total[a]
            now = new
        out[kind] = now
    return out


def test_equals_plain_reading(spark):
    hosts = [f"http://h{i}.org/x" for i in range(6)] + ["http://good.com/", "http://bad.net/es/1"]
    pages = [(i, url, None) for i, url in enumerate(URLS)]
    for i, url in enumerate(hosts * 3):
        targets = [hosts[(i * 3 + k) % len(hosts)] for k in range(1 + i % 3)]
        pages.append((100 + i, url, "<a class=x href=\"/own\">" + "".join(f'<a href="{t}">t</a>' for t in targets)))
    pages.append(pages[-1])
    pages.append((None, "http://h1.org/y", "<p>no links"))
    df = spark.createDataFrame([(*p, "k") for p in pages], "page_id long, url string, html string, kind string")
    want = scores(pages)
    got = judge_urls(df, "page_id", "url", "html", SITE_RULES).collect()
    assert len(got) == len(pages)
    urls = {p[0]: p[1] for p in pages}
    for r in got:
        host, path = parts(urls[r.page_id])
        text, verdict = rule(host, path)
        assert (r.host, r.path, r.rule) == (host, path, text)
        trust, distrust = want["trust"].get(host, 0), want["distrust"].get(host, 0)
        assert abs((r.trust or 0) / UNIT - trust) < 1e-9 and abs((r.distrust or 0) / UNIT - distrust) < 1e-9
        if verdict or abs(trust - distrust) > 1e-8 or not host:
            assert r.verdict == (verdict or ("block" if distrust > trust else "allow"))
    assert judge_urls(df.limit(0), "page_id", "url", "html", SITE_RULES).count() == 0


def test_scores_reach_far_hosts(spark):
    hosts = ["good.com", *(f"h{i}.org" for i in range(12))]
    pages = [(i, f"http://{host}/", f'<a href="//{after}/x">t</a>') for i, (host, after) in enumerate(zip(hosts, [*hosts[1:], "end.org"], strict=True))]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), "page_id", "url", "html", SITE_RULES).collect()
    assert len(got) == 13
    for r in got:
        assert abs(r.trust / UNIT - (1 - PASSED_ON) * PASSED_ON**r.page_id) < 1e-9
