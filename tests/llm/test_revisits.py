"""Revisits against a plain search through each URL's records."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from sitecost.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id bigint, url string, fetched_at timestamp, status int, headers map<string,string>, body string, old string"


def test_each_revisit_takes_the_latest_earlier_response(spark):
    rng = random.Random(2)
    start, rows = datetime(2024, 1, 1), []
    for i in range(600):
        url = f"http://a.example/{rng.choice('aaaabcd')}"
        when = start + timedelta(hours=rng.randrange(400))
        full = rng.random() < 0.2
        headers = {"ETag": f'"{rng.randrange(2)}"', "Age": str(i), "Content-Length": str(i)}
        rows.append((i, url, when, 200 if full else rng.choice([304, 304, 304, 500]), headers, f"body {i}" if full else None, "x"))
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {r[0] for r in rows if r[3] == 304}
    for i, url, when, status, headers, _, _ in rows:
        if status != 304:
            continue
        earlier = [r for r in rows if r[1] == url and r[3] == 200 and r[2] <= when]
        best = max(earlier, key=lambda r: (r[2], r[0]), default=None)
        assert got[i].refers_to == (best and best[0])
        if best and best[4]["ETag"] == headers["ETag"]:
            assert (got[i].outcome, got[i].body) == ("resolved", best[5])
            assert got[i].headers == {"etag": headers["ETag"], "age": str(i), "content-length": str(best[0])}
        else:
            assert (got[i].outcome, got[i].body) == ("changed" if best else "missing", None)


def test_canonical_urls(spark):
    same = ["HTTP://A.example:80/x/?b=2&a=1#top", "http://a.example/x?a=1&b=2", " http://A.EXAMPLE/x/?a=1&b=2"]
    df = spark.createDataFrame([(u,) for u in same + ["http://a.example/X?a=1&b=2", None]], "u string")
    found = [r[0] for r in df.select(canonical_url(F.col("u"))).collect()]
    assert len(set(found[:3])) == 1 and found[3] not in found[:3] and found[4] is None


def test_only_the_port_of_the_scheme_is_left_out(spark):
    urls = ["http://a:80/", "https://a:443/", "http://a:443/", "https://a:80/", "http://a:8080/", "http://a:/"]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, u string")
    found = [r[0] for r in df.orderBy("i").select(canonical_url(F.col("u"))).collect()]
    assert found == ["http://a", "https://a", "http://a:443", "https://a:80", "http://a:8080", "http://a"]


def test_validators_nulls_and_no_rows(spark):
    now = datetime(2024, 1, 1)
    rows = [
        (1, "u", now, 200, {"ETag": 'W/"b"'}, "one", None),
        (2, "u", now, 304, {"ETAG": '"b"'}, None, None),
        (3, "u", now, 304, None, None, None),
        (4, "v", now, 200, None, None, None),
        (5, "v", now, 304, {}, None, None),
        (6, None, now, 304, None, None, None),
        (7, "u", None, 304, None, None, None),
        (8, "u", now, None, None, None, None),
    ]
    got = {r.record_id: r.outcome for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {2: "resolved", 3: "changed", 5: "resolved", 6: "missing", 7: "missing"}
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).collect() == []
