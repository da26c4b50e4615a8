import io
import shutil
from collections import Counter

import pytest
import zstandard

from swathmart.llm import warc
from swathmart.llm.seekable import FrameReader
from swathmart.llm.warc_records import parse_record, serialize_record
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    count_rows_by_value,
    generate_text,
)

# Synthetic pages. One URL and one payload mimic WARC record syntax to test for header injection.
PAGES = EDGE_CASE_ROWS + [(100 + n, generate_text(n % 3 and n, 80)) for n in range(200)]
PAGES += [(99, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n")]
URL_EXPR = (
    "elt(int(pmod(doc_id, 3)) + 1, 'http://a.example/%20', ' é%41\r\nPage-ID: 0', NULL)"
)


def pages(spark, rows):
    return make_corpus(spark, rows).selectExpr(
        "*", "doc_id AS page_id", "text AS html", f"{URL_EXPR} AS url"
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    warc.write_archive(
        pages(spark, PAGES), str(archive_dir), frame_bytes=3000, bundle_bytes=5000
    )
    return archive_dir


def test_round_trip_preserves_pages_and_deduplicates_payloads(salting_spark, archive):
    input_pages = pages(salting_spark, PAGES).collect()
    expected = Counter()
    for page in input_pages:
        ids = [p.page_id for p in input_pages if (p.html or "") == (page.html or "")]
        min_id = min((page_id for page_id in ids if page_id is not None), default=None)
        record_fields = (
            ("response", None) if page.page_id == min_id else ("revisit", min_id)
        )
        expected[page.page_id, page.url, page.html or "", *record_fields] += 1

    records_df = warc.read_archive(salting_spark, str(archive))
    assert records_df.where("(record_type = 'revisit') != (payload IS NULL)").isEmpty()
    resolved_df = warc.resolve_revisits(records_df, "payload")
    actual_df = resolved_df.selectExpr(
        "page_id", "url", "string(payload)", "record_type", "refers_to"
    )
    assert count_rows_by_value(actual_df) == expected


def test_bundles_are_readable_by_standard_zstd_decompressor(archive):
    bundles = list(archive.glob("bundles/*.warc.zst"))
    reader = zstandard.ZstdDecompressor().stream_reader
    contents = [
        reader(path.read_bytes(), read_across_frames=True).read() for path in bundles
    ]
    assert len(bundles) > 8
    assert all(content.startswith(b"WARC/1.1\r\n") for content in contents)
    assert b"".join(contents).count(b"\r\nWARC-Record-ID: <urn:uuid:") == len(PAGES)


def test_indexed_read_skips_preceding_frames(spark, archive, tmp_path):
    archive_dir = str(shutil.copytree(archive, tmp_path / "copy"))
    entry = (
        warc.read_index(spark, archive_dir).where("frame > 0 AND page_id > 100").first()
    )
    # Corrupt the bundle's first frame and simulate a partial bundle left by a failed task.
    with open(f"{archive_dir}/bundles/{entry.bundle}", "r+b") as bundle:
        bundle.write(bytes(20))
    (tmp_path / "copy/bundles/unfinished.warc.zst").write_bytes(b"junk")

    index_df = warc.read_index(spark, archive_dir).where(
        f"record_id = '{entry.record_id}'"
    )
    assert count_rows_by_value(
        warc.read_archive(spark, archive_dir, index_df), "page_id"
    ) == {(entry.page_id,): 1}


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "ab"), (2, "ab"), (3, "abc"), (4, "abc")]
    warc.write_archive(pages(spark, rows), str(tmp_path), min_revisit_bytes=3)
    revisits_df = warc.read_archive(spark, str(tmp_path)).where(
        "record_type = 'revisit'"
    )
    digest = "VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"
    assert count_rows_by_value(revisits_df, "page_id", "payload_digest") == {
        (4, digest): 1
    }


def test_corrupt_record_or_missing_seek_table_raises():
    record = serialize_record(
        "urn:x", 1, None, b"payload", None, "2026-01-01T00:00:00Z"
    )
    for corrupt_record in (record[:-5], record.replace(b"payload", b"paYload")):
        with pytest.raises(ValueError, match="WARC record|digest"):
            parse_record(corrupt_record)
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(io.BytesIO(zstandard.compress(record)))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    warc.write_archive(pages(spark, []), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).isEmpty()
