"""Web archives: round trips, revisits, and reading past damage made for the tests."""

import gzip
import hashlib
import random

import pytest

from shopledger.llm import queries, warc

PAGES = [(1, "https://a.example/\r\nx", "<p>one</p>"), (2, None, None), (3, "https://b.example/", ""), (4, "u", "<p>one</p>"), (4, "u", "<p>one</p>"),
         (5, "u", "WARC/1.1\r\nnot a record\r\n\r\n"), (6, "u", "é" * 700_000), (7, "u", "<p>one</p>"), (None, "u", "no id")]


def test_archives_hold_every_page(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    marked = warc.mark_revisits(pages, min_bytes=1)
    assert sorted((r.page_id, r.refers_to) for r in marked.collect() if r.refers_to) == [(1, 7), (4, 7), (4, 7)]
    rows = marked.selectExpr("string(page_id) id", "url uri", "string(refers_to) refers_to", "html payload")
    warc.write_warc(rows, f"file:{tmp_path}/w", "2024-01-01T00:00:00Z", file_bytes=1000)
    found = warc.read_warc(warc.written_files(spark, f"file:{tmp_path}/w")).collect()
    assert all(r.gap is None for r in found) and len({r.file for r in found}) > 1
    wanted = [(str(i) if i else None, b"" if i in (1, 4) else (t or "").encode()) for i, _, t in PAGES]
    assert sorted(((r.id, bytes(r.payload)) for r in found), key=str) == sorted(wanted, key=str)
    assert {r.type for r in found if r.id in ("1", "4")} == {"revisit"}
    warc.write_warc(rows.limit(0), f"{tmp_path}/none", "2024-01-01T00:00:00Z")
    assert warc.read_warc(warc.written_files(spark, f"{tmp_path}/none")).count() == 0


@pytest.mark.parametrize("zipped", [True, False])
def test_records_behind_damage_are_recovered(tmp_path, zipped):
    """Bytes are changed, cut out and put in at random; every untouched record comes back, and gaps cover the rest."""
    pick = random.Random(7)
    payloads = [bytes(pick.choices(b"abc <>\r\n", k=pick.choice([0, 5, 300, 3000]))) for _ in range(60)]
    parts = [warc.record(p, f"r{i}", "u", None, "2024-01-01T00:00:00Z") for i, p in enumerate(payloads)]
    parts = [gzip.compress(p) if zipped else p for p in parts]
    for n, damage in enumerate(("change", "cut", "insert", "end")):
        hurt = set(pick.sample(range(60), 6)) | ({59} if damage == "end" else set())
        data = []
        for i, part in enumerate(parts):
            at = pick.randrange(len(part) // 2, len(part) - 9)
            if i in hurt:
                part = {"change": part[:at] + bytes([part[at] ^ 85]) + part[at + 1 :], "insert": part[:at] + b"WARC/1.1\r\n\x1f\x8b\x08" + part[at:]}.get(
                    damage, part[:at])
            data.append(part)
        path = tmp_path / str(n)
        path.write_bytes(b"".join(data))
        found = list(warc.salvage(str(path)))
        whole = {r["id"]: r["payload"] for r in found if "gap" not in r}
        assert {f"r{i}": p for i, p in enumerate(payloads) if i not in hurt}.items() <= whole.items()
        assert all(whole[k] == payloads[int(k[1:])] for k in whole)
        assert [r["start"] for r in found] == [0, *[r["stop"] for r in found[:-1]]] and found[-1]["stop"] == path.stat().st_size
        assert any("gap" in r for r in found)


def test_plain_records_longer_than_a_chunk(tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK", 100)
    parts = [warc.record(b"x" * n, str(n), None, None, "2024-01-01T00:00:00Z") for n in (10, 70_000, 0, 99)]
    (tmp_path / "a").write_bytes(b"".join(parts))
    (tmp_path / "b").write_bytes(b"noise" * 50 + b"".join(map(gzip.compress, parts)) + b"tail")
    assert [r["size"] for r in warc.salvage(str(tmp_path / "a"))] == [10, 70_000, 0, 99]
    assert [r.get("size") for r in warc.salvage(str(tmp_path / "b"))] == [None, 10, 70_000, 0, 99, None]


def test_pages_of_the_tables(spark, small_dir):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    last = {}
    for i in sorted(pages):
        last[pages[i]] = i
    for r in queries.archived_pages(spark, small_dir).collect():
        html = pages.pop(r.page_id)
        first = last[html]
        assert (r.payload_bytes, r.payload_digest) == (len(html), warc.payload_digest(html)) and len(hashlib.sha1(html).digest()) == 20
        assert (r.record_type, r.refers_to) == (("response", None) if first == r.page_id else ("revisit", first))
    assert not pages
