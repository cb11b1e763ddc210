"""Test WARC archives against a reference parser, and fixity audits on deliberately corrupted replicas."""

import gzip
import hashlib
import shutil
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest

from claimgate.llm import fixity, warc
from claimgate.llm.fixity import MerkleTree, audit
from tests.compare import group_rows, collect_rows
from tests.llm import corpora
from tests.llm.corpora import make_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2026, 1, 1, tzinfo=UTC)
ROWS = [
    *(
        (page_id, f"http://example.com/{page_id}", f"<p>{make_text(page_id, 150)}")
        for page_id in range(120)
    ),
    (200, None, None),
    (None, "http://example.com/a b\r\nInjected: 1", ""),
    *[(201, "http://example.com/long", make_text("long", 30_000))] * 2,
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("archive") / "with space"
    pages_df = corpora.with_clashing_columns(
        spark.createDataFrame(ROWS, PAGES_SCHEMA)
    ).repartition(3)
    assert warc.write_archive(pages_df, str(folder), CAPTURED_AT) == len(ROWS)
    (folder / "plain").mkdir()
    (folder / "plain" / "copy.warc").write_bytes(
        gzip.decompress((folder / "pages-00000.warc.gz").read_bytes())
    )
    return folder


@pytest.fixture(scope="module", autouse=True)
def small_ranges():
    with pytest.MonkeyPatch.context() as patch:
        for module, name, size in [
            (warc, "SPLIT_BYTES", 40_000),
            (warc, "CHUNK_BYTES", 701),
            (fixity, "RANGE_BYTES", 4096),
            (fixity, "REGION_BYTES", 16_384),
        ]:
            patch.setattr(module, name, size)
        yield


@pytest.fixture(scope="module")
def tree(spark, archive, tmp_path_factory) -> MerkleTree:
    return MerkleTree.build(spark, str(archive), str(tmp_path_factory.mktemp("tree")))


@pytest.fixture(scope="module")
def records(tree) -> dict[str, list[dict]]:
    return group_rows(
        collect_rows(tree.nodes(len(fixity.NODE_KEY_COLUMNS)).orderBy("offset")), "file"
    )


def test_pages_round_trip_through_reference_parser(archive):
    data = b"".join(gzip.decompress(path.read_bytes()) for path in archive.glob("*.gz"))
    actual = Counter()
    while data:
        header, _, data = data.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        block = data[: int(fields["Content-Length"])]
        data = data[int(fields["Content-Length"]) + 4 :]
        assert (version, fields["WARC-Block-Digest"]) == (
            "WARC/1.1",
            f"sha256:{hashlib.sha256(block).hexdigest()}",
        )
        assert "Injected" not in fields
        actual[block.decode()] += 1
    assert actual == Counter(html or "" for _, _, html in ROWS)


def test_records_cover_files_across_split_and_chunk_boundaries(archive, records):
    assert sum(map(len, records.values())) == len(ROWS) + len(
        records["pages-00000.warc.gz"]
    )
    for name, file_records in records.items():
        data = (archive / name).read_bytes()
        raw_records = [
            data[row["offset"] : row["offset"] + row["length"]] for row in file_records
        ]
        assert b"".join(raw_records) == data
        assert [row["sha256"] for row in file_records] == [
            hashlib.sha256(record).hexdigest() for record in raw_records
        ]
        assert all(
            row["record_id"].startswith("<urn:uuid:") and row["url"]
            for row in file_records
        )


def test_identical_replicas_have_equal_roots_and_no_findings(
    spark, archive, tree, tmp_path
):
    replica = MerkleTree.build(
        spark,
        str(shutil.copytree(archive, tmp_path / "replica")),
        str(tmp_path / "tree"),
    )
    assert (replica.root, audit(tree, replica).count()) == (tree.root, 0)


def test_audit_reports_exactly_the_corrupted_records(
    spark, archive, tree, records, tmp_path
):
    replica = shutil.copytree(
        archive, tmp_path / "replica", ignore=shutil.ignore_patterns("pages-00002*")
    )
    first, second, missing, uncompressed = (records[name] for name in sorted(records))

    def flip_bit(record: dict, byte_offset: int) -> None:
        data = bytearray((replica / record["file"]).read_bytes())
        data[record["offset"] + byte_offset] ^= 1
        (replica / record["file"]).write_bytes(data)

    flip_bit(first[3], first[3]["length"] - 20)
    flip_bit(first[20], 0)
    flip_bit(uncompressed[0], uncompressed[0]["length"] - 10)
    (replica / second[0]["file"]).write_bytes(
        (archive / second[0]["file"]).read_bytes()[: second[-2]["offset"]]
    )
    (replica / "stray.warc").write_bytes(b"no record at all")

    expected = [
        *((row, "altered") for row in (first[3], first[19], uncompressed[0])),
        *((row, "missing") for row in (first[20], *second[-2:], *missing)),
        ({"file": "stray.warc", "offset": 0, "url": None}, "unexpected"),
    ]
    findings_df = audit(
        tree, MerkleTree.build(spark, str(replica), str(tmp_path / "tree"))
    )
    actual = findings_df.select("file", "offset", "url", "finding").collect()
    assert sorted(actual) == sorted(
        (row["file"], row["offset"], row["url"], finding) for row, finding in expected
    )


def test_audit_of_empty_archive_reports_all_records_missing(
    spark, tree, records, tmp_path
):
    assert (
        warc.write_archive(
            spark.createDataFrame([], PAGES_SCHEMA),
            str(tmp_path / "empty"),
            CAPTURED_AT,
        )
        == 0
    )
    empty_tree = MerkleTree.build(
        spark, str(tmp_path / "empty"), str(tmp_path / "tree")
    )
    assert audit(tree, empty_tree).groupBy("finding").count().collect() == [
        ("missing", sum(map(len, records.values())))
    ]


def test_write_archive_refuses_to_overwrite(spark, archive):
    with pytest.raises(FileExistsError):
        warc.write_archive(
            spark.createDataFrame([], PAGES_SCHEMA), str(archive), CAPTURED_AT
        )
