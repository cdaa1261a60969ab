"""Tests for ARC-to-WARC conversion. All captures, including the corrupt ones, are synthetic."""

import gzip
import io

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr

from gridprep.llm import web_archives
from gridprep.llm.archive_records import ArchiveError, convert_arc, read_warc
from gridprep.llm.web_archives import convert_arc_files, read_warc_files
from tests.support import collect_sorted_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
HEADER_LIKE_PAYLOAD = (
    b"\nhttp://fake/ 1.1.1.1 19990101000000 text/html 3\nWARC/1.1\r\n\r\n\x00\xff"
)


def record(header: str, block: bytes) -> bytes:
    return f"{header} {len(block)}\n".encode() + block + b"\n"


ARC_V1_HEADER = record(
    "filedesc://one.arc 0.0.0.0 19960923142103 text/plain",
    b"1 0 Test\nURL IP-address ...\n",
)
ARC_V2_HEADER = record(
    "filedesc://two.arc 0.0.0.0 19970417175710 text/plain 200 - - 0 two.arc",
    b"2 0 Test\nURL ...\n",
)


def test_arc_v1_and_v2_convert_to_equivalent_warc_records():
    arc = b"".join(
        [
            ARC_V1_HEADER,
            record(
                "http://a.test/with space 10.0.0.1 19961104142103 text/html",
                HTTP_HEADER + b"abc",
            ),
            record("dns:a.test 0.0.0.0 199611041421 no-type", HEADER_LIKE_PAYLOAD),
            ARC_V2_HEADER,
            record(
                "http://b.test/ 10.0.0.2 19970417175712 text/html 200 ab12 - 209 two.arc",
                b"HTTP/1.0 200 OK\n\n",
            ),
        ]
    )
    records = list(
        read_warc(
            io.BytesIO(
                b"".join(
                    item.to_bytes() for item in convert_arc(io.BytesIO(arc), "x.arc")
                )
            )
        )
    )
    headers = [
        tuple(
            map(
                item.fields.get,
                ("warc-type", "warc-date", "warc-target-uri", "warc-ip-address"),
            )
        )
        for item in records
    ]
    assert headers == [
        ("warcinfo", "1996-09-23T14:21:03Z", None, None),
        ("response", "1996-11-04T14:21:03Z", "http://a.test/with%20space", "10.0.0.1"),
        ("resource", "1996-11-04T14:21:00Z", "dns:a.test", None),
        ("warcinfo", "1997-04-17T17:57:10Z", None, None),
        ("response", "1997-04-17T17:57:12Z", "http://b.test/", "10.0.0.2"),
    ]
    assert [records[i].payload for i in (1, 2, 4)] == [b"abc", HEADER_LIKE_PAYLOAD, b""]
    assert (
        records[1].fields["warc-payload-digest"]
        == "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"
    )
    assert records[4].fields["warc-warcinfo-id"] == records[3].fields["warc-record-id"]
    assert len({item.fields["warc-record-id"] for item in records}) == 5


@pytest.mark.parametrize(
    "arc",
    [
        record("http://a.test/ 10.0.0.1 19961104142103 text/html", b"no version block"),
        ARC_V2_HEADER
        + record("http://a.test/ 10.0.0.1 19961104142103 text/html", b"too few fields"),
        ARC_V1_HEADER
        + record("http://a.test/ 10.0.0.1 19961304142103 text/html", b"month 13"),
        ARC_V1_HEADER + b"http://a.test/ 10.0.0.1 19961104142103 text/html -1\n",
        ARC_V1_HEADER
        + b"http://a.test/ 10.0.0.1 19961104142103 text/html 99999999999999\ncut short",
    ],
)
def test_corrupt_arc_raises_archive_error(arc):
    with pytest.raises(ArchiveError):
        list(convert_arc(io.BytesIO(arc), "x.arc"))


def test_conversion_deduplicates_payloads_across_files_as_revisits(
    spark, tmp_path, nothing_is_small
):
    def make_capture(
        name: str, year: int, payload: bytes, extra_fields: str = ""
    ) -> bytes:
        return record(
            f"http://{name}/ 10.0.0.1 {year}0101000000 text/html{extra_fields}",
            HTTP_HEADER + payload,
        )

    large_payload = HEADER_LIKE_PAYLOAD * 60_000
    source = tmp_path / "old crawl"
    source.mkdir()
    duplicate = make_capture("twice", 1999, b"same record")
    (source / "one.arc").write_bytes(
        ARC_V1_HEADER
        + make_capture("late", 1999, large_payload)
        + make_capture("x", 1999, b"")
        + duplicate * 2
    )
    members = [
        ARC_V2_HEADER,
        *(
            make_capture(name, 1997, body, " 200 - - 0 two.arc")
            for name, body in [("early", large_payload), ("y", b"")]
        ),
    ]
    (source / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    (source / "torn.arc.gz").write_bytes(
        gzip.compress(ARC_V1_HEADER + make_capture("whole", 1998, b"ok"))
        + gzip.compress(large_payload)[:30]
    )

    manifest = convert_arc_files(
        spark, str(source), str(tmp_path / "first"), least_revisit_bytes=1
    )
    summary_df = manifest.selectExpr(
        "substring_index(target, '/', -1) AS name",
        "n_records",
        "n_revisits",
        "error IS NULL AS ok",
    )
    assert collect_sorted_rows(summary_df) == [
        ("one.warc", 5, 2, True),
        ("torn.warc.gz", 2, 0, False),
        ("two.warc.gz", 3, 0, True),
    ]

    records = (
        read_warc_files(spark, str(tmp_path / "first"))
        .filter("record_type <> 'warcinfo'")
        .collect()
    )
    urls = {row.record_id: row.url for row in records}
    assert sorted(
        (row.url, row.record_type, urls.get(row.refers_to), row.payload, row.intact)
        for row in records
    ) == [
        ("http://early/", "response", None, large_payload, True),
        ("http://late/", "revisit", "http://early/", b"", None),
        ("http://twice/", "response", None, b"same record", True),
        ("http://twice/", "revisit", "http://twice/", b"", None),
        ("http://whole/", "response", None, b"ok", True),
        ("http://x/", "response", None, b"", True),
        ("http://y/", "response", None, b"", True),
    ]

    convert_arc_files(
        spark,
        str(source),
        str(tmp_path / "again"),
        expr("nullif(url, 'http://late/')"),
        1,
    )
    first_output, second_output = (
        {file.name: file.read_bytes() for file in (tmp_path / run).iterdir()}
        for run in ("first", "again")
    )
    assert first_output == second_output


def test_conversion_is_idempotent_on_task_retry(spark, tmp_path, monkeypatch):
    original_convert = web_archives._convert

    def fail_on_first_attempt(*args, **kwargs):
        result = original_convert(*args, **kwargs)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return result

    monkeypatch.setattr(web_archives, "_convert", fail_on_first_attempt)
    (tmp_path / "one.arc").write_bytes(ARC_V1_HEADER)
    assert collect_sorted_rows(
        convert_arc_files(spark, str(tmp_path), str(tmp_path / "out")),
        "n_records",
        "error",
    ) == [(1, None)]
    assert [file.name for file in (tmp_path / "out").iterdir()] == ["one.warc"]


def test_empty_folder_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted_rows(
            convert_arc_files(spark, str(tmp_path), str(tmp_path / "out"))
        )
        == []
    )
    assert collect_sorted_rows(read_warc_files(spark, str(tmp_path))) == []
