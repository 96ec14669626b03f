"""Tests for ARC-to-WARC conversion on small synthetic files, some deliberately corrupted."""

import gzip
from hashlib import sha256

import pytest
from pyspark.sql.functions import substring_index

from rowgate.llm.arc_conversion import REVISIT_PROFILE, convert_arc
from rowgate.llm.warc import read_warc

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# The payload embeds a fake record header, so the parser must rely on the declared length.
PAYLOAD = b"\n\nhttp://fake.example/ 1.2.3.4 20000101000000 text/html 5\n" + bytes(
    range(256)
)


def records(version, captures):
    version_block = f"{version} 0 Test\nURL IP-address Archive-date Content-type Archive-length\n".encode()
    v2_fields = " 200 - - 0 test.arc" if version == 2 else ""
    for url, ip, date, mime, content in [
        (
            "filedesc://test.arc",
            "0.0.0.0",
            "19960923142103",
            "text/plain",
            version_block,
        ),
        *captures,
    ]:
        yield f"{url} {ip} {date} {mime}{v2_fields} {len(content)}\n".encode() + content + b"\n"


def page(url, date, payload):
    return url, "192.0.2.7", date, "text/html; charset=x", HTTP_HEADER + payload


def convert_and_read(spark, tmp_path, files, **options):
    source = tmp_path / "old crawl"
    target = str(tmp_path / "new crawl")
    source.mkdir()
    for name, content in files.items():
        (source / name).write_bytes(content)
    manifest = (
        convert_arc(spark, str(source), target, **options).orderBy("arc_file").collect()
    )
    return manifest, {row.target_uri: row for row in read_warc(spark, target).collect()}


def test_converts_both_arc_versions_and_deduplicates_payloads(spark, tmp_path):
    v1_captures = [
        page("http://a.example/x y", "20010203040506", PAYLOAD),
        page("http://a.example/small", "200102030405", b"x" * 99),
        ("dns:a.example", "-", "20010203040506", "text/dns", b"a.example. A 192.0.2.7"),
    ]
    v2_captures = [
        page("http://b.example/", "19991231235959", PAYLOAD),
        page("http://b.example/small", "19991231235959", b"x" * 99),
        page("http://b.example/empty", "19991231235959", b""),
        ("ftp://b.example/f", "0.0.0.0", "19991231235959", "no-type", PAYLOAD),
    ]
    files = {
        "one.arc": b"".join(records(1, v1_captures)),
        "two.arc.gz": b"".join(map(gzip.compress, records(2, v2_captures))),
    }
    manifest, records_by_uri = convert_and_read(spark, tmp_path, files)
    assert [row[2:] for row in manifest] == [(1, 4, 1, 0, False), (2, 5, 0, 0, False)]
    assert {
        uri: row.record_type
        for uri, row in records_by_uri.items()
        if row.record_type != "response"
    } == {
        None: "warcinfo",
        "http://a.example/x%20y": "revisit",
        "ftp://b.example/f": "resource",
    }
    original = records_by_uri["http://b.example/"]
    revisit = records_by_uri["http://a.example/x%20y"]
    assert (original.payload, revisit.payload, revisit.http_head) == (
        PAYLOAD,
        b"",
        HTTP_HEADER.decode(),
    )
    assert revisit.headers.items() >= {
        ("warc-date", "2001-02-03T04:05:06Z"),
        ("warc-ip-address", "192.0.2.7"),
        ("warc-profile", REVISIT_PROFILE),
        ("warc-refers-to", original.record_id),
        ("warc-refers-to-date", "1999-12-31T23:59:59Z"),
        ("warc-payload-digest", f"sha256:{sha256(PAYLOAD).hexdigest()}"),
        ("warc-block-digest", f"sha256:{sha256(HTTP_HEADER).hexdigest()}"),
    }
    assert records_by_uri["ftp://b.example/f"].payload == PAYLOAD
    assert "warc-ip-address" not in records_by_uri["ftp://b.example/f"].headers
    assert len({row.record_id for row in records_by_uri.values()}) == len(
        records_by_uri
    )


def test_precedence_selects_original_among_duplicates(spark, tmp_path):
    duplicates = [
        page(f"http://a.example/{n}", "20010203040506", b"x" * 100) for n in range(500)
    ]
    highest_page_first = -substring_index("url", "/", -1).cast("int")
    _, records_by_uri = convert_and_read(
        spark,
        tmp_path,
        {"a.arc": b"".join(records(1, duplicates))},
        precedence=highest_page_first,
    )
    assert {row.refers_to for row in records_by_uri.values()} == {
        None,
        records_by_uri["http://a.example/499"].record_id,
    }


def test_reports_corruption_and_converts_remaining_records(spark, tmp_path):
    def build_archive(host):
        return list(
            records(
                1, [page(f"http://{host}/{n}", "20010203", b"x" * 50) for n in (1, 2)]
            )
        )

    uncompressed = build_archive("plain")
    compressed = list(map(gzip.compress, build_archive("packed")))
    files = {
        "a.arc": b"".join(
            [uncompressed[0], b"junk\n", uncompressed[1], uncompressed[2][:-11]]
        ),
        "b.arc.gz": b"".join(compressed[:2]) + compressed[2][:12],
    }
    manifest, records_by_uri = convert_and_read(spark, tmp_path, files)
    assert [row[3:] for row in manifest] == [(3, 0, 4, True), (2, 0, 0, True)]
    assert records_by_uri["http://plain/2"].headers["warc-truncated"] == "unspecified"
    assert records_by_uri["http://packed/1"].payload == b"x" * 50


def test_empty_input_yields_no_records_and_existing_output_raises(spark, tmp_path):
    assert convert_and_read(spark, tmp_path, {}) == ([], {})
    with pytest.raises(FileExistsError):
        convert_arc(spark, str(tmp_path / "old crawl"), str(tmp_path / "new crawl"))
