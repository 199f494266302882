import random
import textwrap

import pytest

from staffline.llm import license_scan, packing, url_filter
from tests.llm.rows import ODD, documents


def test_host_path_and_rules(spark):
    urls = {
        "http://WWW.Example.com/en/1?x=/es/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/2#top": ("m.example.com", "/en/2", "example.com/en/", "block"),
        "https://badexample.com/en/2": ("badexample.com", "/en/2", "com/", "allow"),
        "http://a.net/es/x": ("a.net", "/es/x", "net/es/", "block"),
        "http://a.net/ES/x": ("a.net", "/ES/x", None, "allow"),
        "http://x.com": ("x.com", "", None, "allow"),
        "http://x.org?u=http://y.com/": ("x.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "com/") for i, u in enumerate([*urls, None])], "page_id bigint, url string, rule string")
    found = [tuple(r)[1:5] for r in url_filter.judge(pages, url_filter.train(url_filter.labelled_urls(spark))).orderBy("page_id").collect()]
    assert found == [*urls.values(), ("", "", None, "allow")]


def test_classifier_blocks_unseen_hosts_like_the_labelled_ones(spark):
    model = url_filter.train(url_filter.labelled_urls(spark))
    bad = ["http://casino-win.example.org/en/5", "http://cheap-pills.example.org/de/7", "http://free-bets.example.org/", "http://adult-x.example.org/fr/1"]
    good = ["http://city-museum.example.org/en/5", "http://blog.thth.example.org/de/7", "http://weather-data.example.org/"]
    pages = spark.createDataFrame(list(enumerate(bad + good)), "page_id bigint, url string")
    verdicts = [r["verdict"] for r in url_filter.judge(pages, model).orderBy("page_id").collect()]
    assert verdicts == ["block"] * len(bad) + ["allow"] * len(good)


def test_licences_are_found_in_other_spellings(spark):
    isc = "Copyright (c) 2019, Somebody\n\n" + license_scan.NOTICES["ISC"].upper().replace(". ", ".\n  ")
    texts = [*ODD, (20, isc), (21, "Some text.\nreleased under the MIT licence\nReleased under the MIT License."), (22, "Released under the MIT License, mostly.")]
    found = license_scan.find_licenses(documents(spark, texts), license_scan.known_licenses(spark)).collect()
    assert sorted(map(tuple, found)) == [(20, "ISC", True, 1), (21, "MIT", False, 2)]


def test_licences_of_several_lines_are_found_inside_other_text(spark):
    isc = license_scan.NOTICES["ISC"]
    header = "/*\n * Copyright (c) 2019 Somebody\n *\n" + "".join(f" * {line}\n" for line in textwrap.wrap(isc, 50)) + " */\nint x;"
    texts = [(1, f"ISC License\n\n{isc}"), (2, header), (3, "About.\nReleased under\nthe MIT License.\nMore."), (4, f"{isc} And more."), (5, isc[:-20])]
    found = license_scan.find_licenses(documents(spark, texts), license_scan.known_licenses(spark)).collect()
    assert sorted(map(tuple, found)) == [(1, "ISC", False, 1), (2, "ISC", False, 1), (3, "MIT", False, 1)]


def test_full_licence_texts_are_found(spark):
    known = license_scan.full_texts()
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"} <= {name for name, _ in known}
    wrapped = ["\n".join(part for line in text.splitlines() for part in textwrap.wrap(line, 75)) for _, text in known]
    texts = [*enumerate(text for _, text in known), *((100 + i, f"A title\n\nCopyright 2020 Somebody\n\n{t}\n\nAPPENDIX") for i, t in enumerate(wrapped))]
    found = license_scan.find_licenses(documents(spark, texts), license_scan.known_licenses(spark)).collect()
    assert {(r["doc_id"], r["license"], r["whole_text"]) for r in found} >= {
        (first + i, name, not first) for i, (name, _) in enumerate(known) for first in (0, 100)
    }


@pytest.mark.parametrize("capacity", [10, 100])
def test_packing_holds_every_text_once_and_keeps_conflicts_apart(spark, capacity):
    rows = [(i, "x" * (i * 7 % 45) + str(i % 50) * (i % 3)) for i in range(400)] + [(None, None), (900, ""), (901, "y" * 1000)]
    docs = documents(spark, rows)
    pieces = packing.pack_texts(docs, capacity).collect()
    texts, sources = dict(rows), {r["doc_id"]: r["source"] for r in docs.collect()}
    covered, held = {}, {}
    for p in pieces:
        covered.setdefault(p["doc_id"], []).append((p["start"], p["length"]))
        held.setdefault(p["sequence_id"], []).append(p)
    assert set(covered) == set(texts)
    for i, spans in covered.items():
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert at == len(texts[i] or "")
    for own in held.values():
        own.sort(key=lambda p: (p["offset"], p["length"]))
        assert all(a["offset"] + a["length"] == b["offset"] for a, b in zip(own, own[1:], strict=False))
        assert own[0]["offset"] == 0 and own[-1]["offset"] + own[-1]["length"] <= capacity
        for values in ([sources[p["doc_id"]] for p in own], [texts[p["doc_id"]] or None for p in own]):
            values = [v for v in values if v is not None]
            assert len(values) == len(set(values))


def test_tightest_compatible_sequence_is_chosen():
    sizes, free = [7, 6, 3, 2], (0, 0)
    assert packing.best_fit(sizes, [free] * 4, 10) == [0, 1, 0, 1]
    assert packing.best_fit(sizes, [(1, 0), free, (1, 0), free], 10) == [0, 1, 1, 0]
    assert packing.best_fit([5, 5], [(0, 1), (0, 1)], 10) == [0, 1]


def plain_best_fit(sizes, groups, capacity):
    """Every open sequence looked at for every item."""
    free, held, chosen = [], [], [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [(room, n) for n, room in enumerate(free) if room >= sizes[item] and not any(a & b for a, b in zip(held[n], groups[item], strict=True))]
        n = min(fits)[1] if fits else len(free)
        if not fits:
            free.append(capacity)
            held.append((0, 0))
        free[n] -= sizes[item]
        held[n] = tuple(a | b for a, b in zip(held[n], groups[item], strict=True))
        chosen[item] = n
    return chosen


@pytest.mark.parametrize("sources", [1, 2, 30])
def test_best_fit_equals_a_full_search(sources):
    pick = random.Random(sources)
    for capacity in (40, 900):
        sizes = [pick.randrange(capacity // pick.choice([1, 4]) + 1) for _ in range(600)]
        groups = [(pick.choice([0, 1 << pick.randrange(sources)]), 1 << pick.randrange(50)) for _ in sizes]
        assert packing.best_fit(sizes, groups, capacity) == plain_best_fit(sizes, groups, capacity)


def test_one_source_takes_no_quadratic_time():
    # Each text needs a sequence of its own; looking at all open ones would take over 30 million steps.
    looked = []
    held = packing.OpenSequences.shared
    packing.OpenSequences.shared = lambda self, chunk: looked.append(len(chunk)) or held(self, chunk)
    try:
        assert sorted(packing.best_fit([10] * 8192, [(1, 0)] * 8192, 1000)) == list(range(8192))
    finally:
        packing.OpenSequences.shared = held
    assert sum(looked) < 100_000


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert packing.pack_texts(docs).count() == 0
    assert license_scan.find_licenses(docs, license_scan.known_licenses(spark)).count() == 0
