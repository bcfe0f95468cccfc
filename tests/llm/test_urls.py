"""URL rules, templates and purity on small tables built here."""

from pyspark.sql import functions as F

from errorlens.llm import urls


def judged(spark, addresses, **options):
    rows = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    return {r["page_id"]: r for r in urls.judge_urls(rows, urls.SITE_RULES, **options).collect()}


def test_parts_and_rules(spark):
    cases = {
        None: ("", "", None), "": ("", "", None), "www.a.org/x": ("", "", None),
        "HTTP://A.Example.ORG/es/1?q=/x#y": ("a.example.org", "/es/1", "example.org/es/"),
        "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1"),
        "http://example.org/en/27": ("example.org", "/en/27", "org/"),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/"), "http://x.com/De/": ("x.com", "/De/", None),
        "http://x.org?u=http://y.com/de/": ("x.org", "", None), "x\ny://Ä.net#a/b": ("Ä.net", "", None),
    }
    out = judged(spark, list(cases))
    for i, (host, path, rule) in enumerate(cases.values()):
        assert (out[i]["host"], out[i]["path"], out[i]["rule"]) == (host, path, rule)
        if rule:
            assert out[i]["verdict"] == ("block" if rule in ("example.org/es/", "example.org/en/1", "com/de/") else "allow")


def test_templates_carry_labels_over(spark):
    rows = [(f"http://h.net/shop/{i}/buy", 1 if i % 2 else None) for i in range(60)]
    rows += [(f"http://h.net/news/{i}/read", 0 if i % 2 else None) for i in range(60)]
    rows += [(f"http://h.net/blog/{i}/read", None) for i in range(60)]
    table = spark.createDataFrame([(i, u, b) for i, (u, b) in enumerate(rows)], "page_id long, url string, bad int")
    out = urls.judge_urls(table, (), bad=F.col("bad")).toPandas()
    seen = out.groupby("template")["verdict"].agg(["nunique", "first", "count"])
    assert seen.loc["/shop/*/buy"].tolist() == [1, "block", 60]
    assert seen.loc["/news/*/read"].tolist() == [1, "allow", 60]
    assert seen.loc["/blog/*/read"].tolist() == [1, "allow", 60]


def test_empty_table_and_deep_paths(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert urls.judge_urls(none, urls.SITE_RULES).count() == 0
    out = judged(spark, ["http://a.net/" + "x/" * 5000] * 6)
    assert len(out) == 6 and out[0]["template"].endswith("/**")
