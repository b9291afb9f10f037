from barforge.llm import urls


def test_rules_and_parts(spark):
    rows = [(1, "HTTP://A.Example.NET/en/x?q#f"), (2, "http://example.net/de"), (3, "x://mynet/"), (4, None), (5, "no scheme"),
            (6, "http://a.example.com/de/1"), (7, "s://org/fr/"), (8, "s://b.org?x"), (8, "s://b.org?x"), (9, "a://b://c/d")]
    pages = spark.createDataFrame([(i, u, "<p>blue bird blue</p>") for i, u in rows], "page_id long, url string, html string")
    got = sorted(map(tuple, urls.judge(pages).select("page_id", "host", "path", "rule").collect()), key=str)
    assert got == sorted([
        (1, "a.example.net", "/en/x", "example.net/en/"), (2, "example.net", "/de", "net/"), (3, "mynet", "/", None),
        (4, "", "", None), (5, "", "", None), (6, "a.example.com", "/de/1", "example.com/de/"), (7, "org", "/fr/", "org/fr/"),
        (8, "b.org", "", None), (8, "b.org", "", None), (9, "b:", "//c/d", None)], key=str)


def test_names_split_into_corpus_words_and_teach_the_filter(spark):
    html = "<div>cheap casino bets " * 5 + " garden flower seeds" * 5
    taught = [(i, f"http://casino{i}.net/bets", html) for i in range(9)]
    taught += [(20 + i, f"http://garden{i}.org/fr/seeds", html) for i in range(9)]
    asked = [(50, "http://cheapcasinobets.com/x", html), (51, "http://gardenflower.com/x", None)]
    pages = spark.createDataFrame(taught + asked, "page_id long, url string, html string")
    verdicts = {r.page_id: r.verdict for r in urls.judge(pages).collect()}
    assert verdicts[50] == "block" and verdicts[51] == "allow"
    assert urls.best_split("cheapcasinobets", {"cheap": 5, "casino": 5, "bets": 5}, 30) == ["cheap", "casino", "bets"]
    assert urls.judge(pages.limit(0)).count() == 0
