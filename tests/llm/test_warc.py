import gzip
import io
import random
from collections import Counter

import pytest

from footfall.llm.warc import read_archives, resolve_revisits, write_archives
from footfall.llm.warc_records import (
    GZIP_MAGIC,
    CorruptArchiveError,
    WarcRecord,
    encode_record,
    read_records_in_range,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
)


def make_pages_df(spark, rows):
    return make_documents_df(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "lang": "url"}
    )


def record(record_id, block):
    return encode_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": record_id,
            "WARC-Date": "2025-01-01",
        },
        block,
    )


def read_in_ranges(archive, split_bytes, **options):
    file, size = io.BytesIO(archive), len(archive)
    ranges = (
        (start, min(start + split_bytes, size)) for start in range(0, size, split_bytes)
    )
    return [
        warc_record.block
        for start, end in ranges
        for warc_record in read_records_in_range(file, size, start, end, **options)
    ]


def test_pages_round_trip_and_large_duplicates_become_revisits(either_size, tmp_path):
    large_payload = "é" * 500
    small_payload = "x" * 999
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (page_id, large_payload, f"http://example.com/{page_id}")
            for page_id in range(60)
        ),
    ]
    rows += [
        (100, small_payload),
        (101, small_payload),
        (None, large_payload),
        (7, large_payload),
        (102, "a\r\n\r\nb", "http://x/\r\nWARC-Type: no"),
    ]
    archive_dir = str(tmp_path / "with space and %20")
    write_archives(make_pages_df(either_size, rows), archive_dir)

    records_df = read_archives(either_size, archive_dir, split_bytes=3000)
    assert records_df.where("record_type = 'revisit' AND length(payload) > 0").isEmpty()
    resolved_df = resolve_revisits(records_df).selectExpr(
        "bigint(headers['page-id']) AS id", "string(payload)", "record_type"
    )
    expected_types = ["revisit" if row[0] in range(59) else "response" for row in rows]
    assert collect_multiset(resolved_df) == Counter(
        (row[0], row[1] or "", record_type)
        for row, record_type in zip(rows, expected_types)
    )


def test_writes_standard_gzip_and_rejects_non_empty_directory(spark, tmp_path):
    write_archives(
        make_pages_df(spark, [(1, "<p>hello</p>", "http://example.com/")]),
        str(tmp_path),
    )
    (archive_path,) = tmp_path.iterdir()
    content = gzip.decompress(archive_path.read_bytes())
    assert content.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) and content.endswith(b"<p>hello</p>\r\n\r\n")
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, []), str(tmp_path))


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).collect() == []


def test_reads_archives_recursively(spark, tmp_path):
    for record_id, archive_dir in enumerate(
        [tmp_path, tmp_path / "segments" / "1", tmp_path / "segments" / "2"]
    ):
        archive_dir.mkdir(parents=True, exist_ok=True)
        (archive_dir / "crawl.warc.gz").write_bytes(record(record_id, b"text"))
    assert collect_multiset(
        read_archives(spark, str(tmp_path)), "record_id"
    ) == Counter([("0",), ("1",), ("2",)])


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        (
            b"3\r\n<p>\r\nB;note=x\r\na\r\n0\r\nb</p>\r\n0\r\nExpires: 0\r\n\r\n",
            b"<p>a\r\n0\r\nb</p>",
        ),
        (b"0\r\n\r\n", b""),
        (b"<p>joined by the crawler</p>", b"<p>joined by the crawler</p>"),
        (b"f" * 40 + b"\r\nshort", b"f" * 40 + b"\r\nshort"),
    ],
)
def test_payload_decodes_chunked_transfer_encoding(body, payload):
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n" + body
    assert (
        WarcRecord(0, 0, {"content-type": "application/http"}, block).payload()
        == payload
    )


def test_reads_each_record_once_regardless_of_split_boundaries():
    blocks = [generate_text(seed, seed * 3).encode() for seed in range(12)]
    archive = b"".join(record(*indexed_block) for indexed_block in enumerate(blocks))
    for split_bytes in (1, 2, 3, 97, 500, len(archive)):
        assert read_in_ranges(archive, split_bytes) == blocks


def test_magic_bytes_and_nested_archives_in_payload_are_not_parsed_as_records():
    # Random bytes are incompressible, so any data embedded in them is written to the file verbatim.
    random_bytes = random.Random(0).randbytes
    nested_archive = b"".join(record("inner", random_bytes(2000)) for _ in range(60))
    blocks = [
        b"first",
        random_bytes(40_000)
        + GZIP_MAGIC
        + gzip.compress(b"no record")
        + random_bytes(30_000)
        + nested_archive,
        b"last",
    ]
    uncompressed_member = gzip.compress(
        gzip.decompress(record(1, blocks[1])), compresslevel=0
    )
    archive = record(0, blocks[0]) + uncompressed_member + record(2, blocks[2])
    assert nested_archive[:5000] in archive
    assert read_in_ranges(archive, 9000) == blocks


@pytest.mark.parametrize("split", [50, 1000, 10**6])
def test_corrupt_record_raises_or_is_skipped(split):
    members = [record(i, b"block %d" % i) for i in range(5)]
    # Truncate the third gzip member to simulate corruption.
    archive = b"".join([*members[:2], members[2][:-20], *members[3:]])
    with pytest.raises(CorruptArchiveError):
        read_in_ranges(archive, split)
    assert read_in_ranges(archive, split, skip_damage=True) == [
        b"block 0",
        b"block 1",
        b"block 3",
        b"block 4",
    ]
