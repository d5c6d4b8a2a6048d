"""Archives that are read back, and verdicts on made-up urls."""

from __future__ import annotations

import hashlib
import re

from fundflow.llm import urls, warc
from fundflow.llm.shared import new_folder

PAGES = "page_id long, url string, html string, id string, digest string, original long, http string"


def test_archives_hold_each_payload_once(spark):
    long = "<p>\r\n\r\nWARC/1.1\r\n</p>é" * 20
    bodies = [long, "short", None, "", long, "short", "x" * 99, "x" * 99, "é" * 50, "é" * 50, "big " * 500_000, long]
    rows = [(20 - number, f"http://a.b/{number}\n" if number % 3 else None, body, "i", "d", 1, "h") for number, body in enumerate(bodies)]
    rows += [(None, None, long, None, None, None, None), rows[0], rows[-1]]
    folder = new_folder(spark, "archives")
    warc.write(spark.createDataFrame(rows, PAGES), folder)
    found = warc.read(spark, folder).collect()
    assert len(found) == len(rows)
    by_id = {row[0]: row[2] or "" for row in rows}
    by_id[None] = long
    for row in found:
        body = by_id[row.page_id].encode()
        same = [id for id, other in by_id.items() if other.encode() == body and id is not None]
        revisit = len(body) >= 100 and row.page_id != min(same)
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", min(same)) if revisit else ("response", None))
        assert row.payload == (None if revisit else body.decode())
    for row in warc.with_payloads(warc.read(spark, folder)).collect():
        assert row.payload == by_id[row.page_id]


def test_archives_of_pages_named_by_text(spark):
    names = ["a b>c\r\nd", "é/1", "z", None]
    folder = new_folder(spark, "archives")
    warc.write(spark.createDataFrame([(name, None, "same " * 30) for name in names], "page_id string, url string, html string"), folder)
    found = {row.page_id: row for row in warc.with_payloads(warc.read(spark, folder, id_type="string")).collect()}
    assert set(found) == set(names)
    assert {name: row.refers_to for name, row in found.items()} == {name: None if name == names[0] else names[0] for name in names}
    assert {row.payload for row in found.values()} == {"same " * 30}


def test_revisits_refer_to_the_smallest_id(spark):
    rows = spark.range(50).selectExpr("id", "repeat('x', 200 + int(id / 2)) AS payload")
    rows = rows.selectExpr("id", "payload", "sha2(payload, 256) AS digest", "200L + int(id / 2) AS bytes")
    found = warc.resolve_revisits(rows)
    assert {row.id: row.original for row in found.collect()} == {id: id - 1 if id % 2 else None for id in range(50)}


def test_empty_tables_of_pages(spark):
    folder = new_folder(spark, "archives")
    none = spark.createDataFrame([], PAGES)
    warc.write(none, folder)
    assert warc.read(spark, folder).count() == 0
    assert urls.judge(none, spark.createDataFrame([], "url string, bad boolean")).count() == 0


def test_rules_match_a_plain_reading(spark):
    given = [
        None, "", "no scheme", "http://Example.NET/en/a?x#y", "http://a.example.net/de/", "https://net/", "http://xnet/", "http://example.com/de/1",
        "http://example.com/de", "http://www.Example.com/de/", "http://a.org/fr/?", "http://a.org/en/", "x://a.org?/fr/", "a://b://c.net/d", "://", "://net",
        "http://a.net#/en/", "http://é.ORG/fr/É", "http://h.net\n/p\nq?r",
    ]
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    rows = [(number, url, "clash", "x") for number, url in enumerate(given)]
    outcomes = spark.createDataFrame([(None, None), ("http://a.org/", True), (None, False)], "url string, bad boolean")
    found = urls.judge(spark.createDataFrame(rows, "page_id long, url string, host string, rate string"), outcomes).collect()
    assert len(found) == len(given)
    for row in found:
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", given[row.page_id] or "")
        host = re.sub("[A-Z]", lambda char: char[0].lower(), parts[1]) if parts else ""
        path = parts[2] if parts else ""
        fitting = [rule for rule in rules if ("." + host).endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/") :])]
        best = max(fitting, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host, path, best)
        assert row.verdict == rules.get(best, row.verdict)
        assert row.verdict in ("allow", "block")


def test_reputation_of_hosts(spark):
    """Hosts with many bad pages go, few pages are no proof, and unknown hosts follow their domain."""
    seen = [("bad.co.uk", 200, 190), ("www.bad.co.uk", 3, 3), ("good.info", 200, 4), ("new.info", 1, 1), ("other.info", 300, 6), ("fine.info", 100, 1)]
    outcomes = [(f"http://{host}/{page}", page < bad) for host, pages, bad in seen for page in range(pages)]
    hosts = ["bad.co.uk", "www.bad.co.uk", "img.bad.co.uk", "good.info", "new.info", "unseen.info"]
    pages = spark.createDataFrame([(number, f"http://{host}/x") for number, host in enumerate(hosts)], "page_id long, url string")
    found = urls.judge(pages, spark.createDataFrame(outcomes, "url string, bad boolean")).orderBy("page_id").collect()
    assert [row.verdict for row in found] == ["block", "block", "block", "allow", "allow", "allow"]
    assert 0.9 < found[0].bad_rate < 0.95
    assert found[4].bad_rate < 0.9
