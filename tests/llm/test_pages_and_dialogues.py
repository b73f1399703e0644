"""URL verdicts and dialogue rendering on small made-up rows."""

import os

from pyspark.sql import functions as F

from ledgerline.llm import chat, url_filter

# Made up for the tests.
URLS = {
    "https://WWW.Example.com/en/1?x=/fr/": ("www.example.com", "/en/1", "www.example.com/en/"),
    "http://a.example.com/en/2#top": ("a.example.com", "/en/2", "example.com/en/"),
    "http://badexample.com/en/2": ("badexample.com", "/en/2", "com/"),
    "http://x.net/es/": ("x.net", "/es/", "net/es/"),
    "http://x.net/de/": ("x.net", "/de/", None),
    "http://x.com": ("x.com", "", None),
    "http://x.com?u=http://y.net/fr/1": ("x.com", "", None),
    "x.com/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def test_url_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "allow") for i, u in enumerate([*URLS, None])], "page_id long, url string, verdict string")
    found = {r.page_id: r for r in url_filter.filter_urls(pages).collect()}
    assert len(found) == len(URLS) + 1
    verdicts = {a + s: v for v, a, s in url_filter.RULES}
    for i, (host, path, rule) in enumerate(URLS.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdicts[rule] if rule else found[i].verdict in ("allow", "block")
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_url_model_on_held_out_urls(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "pages.parquet"))
    judged = url_filter.filter_urls(pages).where("rule is not null").selectExpr("page_id", "host", "path", "verdict = 'block' as label")
    train, test = judged.where("page_id % 5 != 0"), judged.where("page_id % 5 = 0")
    scored = url_filter.score_urls(test, url_filter.train_url_model(train)).selectExpr("(score >= 0.5) = label as hit").collect()
    assert sum(r.hit for r in scored) > 0.9 * len(scored) > 100


def test_every_participant_is_the_assistant_once(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello <|end|> all"), (1, 2, "bob", "Hello <|end|> all"),
        (1, 300, "cem", None), (1, None, "ann", "Late"), (2, 0, None, "Alone"), (3, 0, "system", "Nobody"), (None, 0, "ann", "No dialogue"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    rendered = lambda **options: {(r.conv_id, r.speaker, r.part): r for r in chat.rotate_perspectives(table, **options).collect()}
    scene = "<|begin|>system\nBe kind.<|end|>\n"
    begun = scene + "<|begin|>user name=ann\nHi<|end|>\n<|begin|>assistant\nHello < |end|> all<|end|>\n"
    whole = rendered()
    assert set(whole) == {(1, "ann", 0), (1, "bob", 0), (1, "cem", 0), (2, "unknown", 0), (None, "ann", 0)}
    bob = whole[1, "bob", 0]
    assert bob.text == begun + "<|begin|>user name=cem\n<|end|>\n<|begin|>user name=ann\nLate<|end|>\n"
    assert [bob.text[s.start : s.end] for s in bob.spans] == ["Hello < |end|> all<|end|>"]
    # Parts count messages, not turn numbers.
    parts = rendered(part=3)
    assert {k for k in parts if k[0] == 1} == {(1, who, n) for who in ("ann", "bob", "cem") for n in (0, 1)}
    assert parts[1, "bob", 0].text == begun
    late = parts[1, "ann", 1]
    assert late.text == scene + "<|begin|>user name=cem\n<|end|>\n<|begin|>assistant\nLate<|end|>\n"
    assert [late.text[s.start : s.end] for s in late.spans] == ["Late<|end|>"] and parts[1, "bob", 1].spans == []
    assert chat.rotate_perspectives(table.limit(0), part=3).count() == 0


def test_very_long_urls(spark):
    """Time in proportion to the length, and the same n-grams as from slices of the text."""
    host, path = F.lit("ex.org"), F.lit("/ü😀" + "ab/" * 100_000)
    grams = spark.range(1).select(url_filter.url_grams(host, path).alias("g")).first()["g"]
    text = "^/ü😀" + "ab/" * 100_000 + "$"
    expected = [mark + t[i:i + n] for t, mark in (("^ex.org$", "h"), (text, "p")) for n in (3, 4) for i in range(len(t) - n + 1)]
    assert grams == expected
    assert spark.range(1).select(url_filter.url_grams(F.lit(""), F.lit("")).alias("g")).first()["g"] == []
