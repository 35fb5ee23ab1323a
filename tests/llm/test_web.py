"""URL lists and archive revisits."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from cartwright.llm.revisits import canonical_url, resolve_revisits
from cartwright.llm.unwanted_hosts import unwanted_hosts
from cartwright.llm.url_filter import build_cascade, judge_urls


def test_cascade_is_exact_over_the_corpus(spark):
    keys = [f"host{i}.example" for i in range(4000)]
    listed = set(keys[::37])
    universe = spark.createDataFrame([(k,) for k in keys], "key string")
    cascade = build_cascade(spark.createDataFrame([(k,) for k in [*listed, "elsewhere"]], "key string"), universe)
    assert {k for k, found in zip(keys, cascade.listed(keys)) if found} == listed
    assert len(cascade.levels) > 1
    assert not build_cascade(universe.limit(0), universe).listed(keys).any()


def test_url_rules(spark):
    rows = {
        "http://a.example.net/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://EXAMPLE.net/fr/#t": ("example.net", "/fr/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "https://myexample.com/de/1": ("myexample.com", "/de/1", None, "allow"),
        "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "https://m.bad.org/x": ("m.bad.org", "/x", None, "block"),
        "https://bad.org/fr/x": ("bad.org", "/fr/x", "org/fr/", "allow"),
        "no-scheme.net/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "x://?a": ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, url, "x", "y") for i, url in enumerate([*rows, *rows])],
                                  "page_id long, url string, host string, keys string")
    hosts = spark.createDataFrame([("bad.org",), (None,)], "host string")
    got = judge_urls(pages, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"], hosts)
    assert [tuple(r)[1:] for r in sorted(got.collect(), key=lambda r: r.page_id)] == [*rows.values(), *rows.values()]
    assert judge_urls(pages.limit(0), ["net/"], []).count() == 0


def test_unwanted_hosts_are_found_by_their_words(spark):
    # Made-up hosts.
    unwanted = ["www.spam-farm.example.com", "cheap-pills.example.org", "adult-x.example", "m.casino-win.example.com",
                "free-bets.example.net", "ads-track.example.com", "casino.example", "quick-loans.example.org"]
    good = ["adult-education.example.org", "free-software.example", "farm-shop.example.com", "blog.example.net",
            "specialist.example", "credit.free.example", "link.example.com", "milford.example", "pornic.example",
            "softwarezone.example"]
    urls = [*(f"http://{host.upper()}/a" for host in unwanted), *(f"https://{host}/casino" for host in good),
            "casino.example", None]
    pages = spark.createDataFrame([(i, url) for i, url in enumerate([*urls, *urls])], "page_id long, url string")
    assert sorted(r.host for r in unwanted_hosts(pages).collect()) == sorted(unwanted)
    blocked = judge_urls(pages, [], [], unwanted_hosts(pages)).where("verdict = 'block'")
    assert blocked.count() == 2 * len(unwanted)


SCHEMA = ("record_id long, url string, kind string, fetched_at timestamp, status int, "
          "headers map<string,string>, payload_digest string, page string, found string")


@pytest.mark.parametrize("slice_seconds", [60, 3600, 10 ** 9])
def test_revisits_resolve_to_the_latest_earlier_response(spark, slice_seconds):
    start = datetime(2024, 1, 1)

    def record(i, minute, kind="response", url="http://www.A.example/x", status=200, **headers):
        at = None if minute is None else start + timedelta(minutes=minute)
        names = {k.replace("_", "-"): v for k, v in headers.items()}
        return i, url, kind, at, status, names or None, f"d{i}" if kind == "response" else None, "p", "f"

    rows = [
        record(1, 0, ETag="a", Content_Type="text/html", Date="1"), record(2, 50, ETag="b"), record(3, 50, ETag="c"),
        record(4, 90, status=500, ETag="z"), record(5, 200, Last_Modified="m"), record(6, 300),
        record(10, 0, "revisit", ETag="a"),
        record(11, 50, "revisit", "https://a.example:443/x#f", 304, etag='W/a', Date="2", Content_Type="no"),
        record(12, 100, "revisit", ETag="c"), record(13, 150, "revisit", ETag="a"),
        record(14, 250, "revisit", last_modified="m"), record(15, 350, "revisit", ETag="q"),
        record(16, 100, "revisit", "http://b.example/"), record(17, None, "revisit", ETag="a"),
        record(18, 10, "revisit", None, ETag="a")]
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA), slice_seconds).collect()}
    assert {i: (r.outcome, r.refers_to) for i, r in got.items()} == {
        10: ("no_response", None), 11: ("resolved", 1), 12: ("resolved", 3), 13: ("changed", None),
        14: ("resolved", 5), 15: ("no_validator", None), 16: ("no_response", None), 17: ("no_response", None),
        18: ("no_response", None)}
    assert got[11].headers == {"etag": "W/a", "date": "2", "content-type": "text/html"}
    assert (got[11].payload_digest, got[11].status) == ("d1", 200)


def direct_revisits(records):
    """Outcome and response of each revisit, by going through all records."""
    def names(headers):
        return {k.lower(): v for k, v in (headers or {}).items()}

    found = {}
    for number, url, kind, at, _, headers, _, *_ in records:
        if kind != "revisit":
            continue
        full = [r for r in records if r[2] == "response" and r[4] == 200 and None not in (url, at, r[1], r[3])
                and r[1].lower() == url.lower() and r[3] < at]
        if not full:
            found[number] = ("no_response", None, None)
            continue
        last = max(full, key=lambda r: (r[3], r[0]))
        own, stored = names(headers), names(last[5])
        shared = [k for k in ("etag", "last-modified") if k in own and k in stored]
        if not shared:
            found[number] = ("no_validator", None, None)
        elif own[shared[0]].removeprefix("W/") != stored[shared[0]].removeprefix("W/"):
            found[number] = ("changed", None, None)
        else:
            renewed = {k: v for k, v in own.items() if k in ("etag", "date", "vary")}
            found[number] = ("resolved", last[0], stored | renewed)
    return found


@pytest.mark.parametrize("seed", range(3))
def test_revisits_equal_a_direct_search(spark, seed):
    pick, start = random.Random(seed), datetime(2024, 1, 1)

    def headers():
        all_ = {"ETag": pick.choice(["a", "W/a", "b"]), "Last-Modified": pick.choice("mn"), "Date": pick.choice("12"),
                "Vary": "x", "Content-Type": pick.choice(["text/html", "text/plain"])}
        return {k: v for k, v in all_.items() if pick.random() < 0.6} or None

    rows = []
    for number in range(500):
        kind = pick.choice(["response", "revisit"])
        at = None if pick.random() < 0.03 else start + timedelta(minutes=pick.randrange(400))
        url = None if pick.random() < 0.03 else f"http://{pick.choice(['hot', 'hot', 'HOT', 'b', 'c'])}.example/x"
        rows.append((number, url, kind, at, pick.choice([200, 200, 404]), headers(), f"d{number}", "p", "f"))
    got = resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.record_id: (r.outcome, r.refers_to, r.headers) for r in got} == direct_revisits(rows)
    assert all(r.payload_digest == (None if r.refers_to is None else f"d{r.refers_to}") for r in got)
    assert {r.outcome for r in got} == {"resolved", "changed", "no_validator", "no_response"}


def test_no_revisits_in_an_empty_table(spark):
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_canonical_urls(spark):
    urls = ["http://WWW.a.example:80/P?utm_source=x&b=1#top", "https://a.example/P?b=1&utm_medium=y", "a.example/P/?b=1"]
    rows = spark.createDataFrame([(u,) for u in [*urls, None]], "url string").select(canonical_url("url")).collect()
    assert [r[0] for r in rows] == ["a.example/P?b=1", "a.example/P?b=1", "a.example/P/?b=1", None]
