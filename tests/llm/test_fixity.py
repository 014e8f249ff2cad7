"""Fixity audit tests. All archives and the corruption applied to them are synthetic."""

import gzip
import hashlib
import io
import shutil
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from pointstream.llm import warc
from pointstream.llm.fixity import MerkleTree, audit
from pointstream.llm.tables import SCHEMAS
from pointstream.plans.small_frames import create_small_df
from tests.llm.support import make_random_text, with_conflicting_columns
from tests.support import rows

DATE = datetime(2025, 1, 2, tzinfo=UTC)
PAGES = [
    (key, f"https://example.org/{key}", make_random_text(150, key))
    for key in range(400)
]
TREE_OPTIONS = {"n_shelves": 16, "range_bytes": (32_768, 4_096)}


def write(spark, pages, folder, **options):
    pages_df = with_conflicting_columns(
        create_small_df(spark, pages, SCHEMAS["pages"])
    ).coalesce(1)
    return warc.write_warc(pages_df, str(folder), DATE, **options)


def build_merkle_tree(spark, folder):
    return MerkleTree.build(
        warc.read_records(spark, str(folder)), f"{folder}-tree", **TREE_OPTIONS
    )


def parse_warc_records(content):
    """Return the URI and body of each record, parsing strictly by Content-Length."""
    stream, records = io.BytesIO(content), []
    while version := stream.readline():
        assert version == b"WARC/1.1\r\n"
        headers = dict(
            line[:-2].decode().split(": ", 1) for line in iter(stream.readline, b"\r\n")
        )
        records.append(
            (
                headers["WARC-Target-URI"],
                stream.read(int(headers["Content-Length"])).decode(),
            )
        )
        assert stream.read(4) == b"\r\n\r\n"
    return records


@pytest.fixture(scope="module")
def primary(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archives") / "primary"
    pages_df = create_small_df(spark, PAGES, SCHEMAS["pages"])
    partitioned_df = pages_df.repartitionById(4, expr("int(page_id / 100)"))
    warc.write_warc(partitioned_df.sortWithinPartitions("page_id"), str(folder), DATE)
    locations_df = warc.read_records(spark, str(folder)).select(
        "uri", "file", "offset", "length"
    )
    return (
        folder,
        build_merkle_tree(spark, folder),
        {row[0]: row[1:] for row in locations_df.collect()},
    )


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip_and_records_cover_each_byte_once(
    spark, tmp_path, monkeypatch, compress
):
    monkeypatch.setattr(warc, "_BLOCK_BYTES", 777)
    edge_cases = [
        (None, None, None),
        *[(1, "a b\r\n", "é\r\n\r\nWARC/")] * 2,
        (2, "x", make_random_text(30_000, 1)),
    ]
    folder = tmp_path / "a b%20"
    written_df = write(
        spark, edge_cases + PAGES[:60], folder, compress=compress, file_bytes=20_000
    )
    contents = {
        name: (folder / name).read_bytes() for (name,) in rows(written_df, "file")
    }
    all_bytes = b"".join(contents.values())
    assert parse_warc_records(
        gzip.decompress(all_bytes) if compress else all_bytes
    ) == [
        ("", ""),
        *[("a%20b%0D%0A", edge_cases[1][2])] * 2,
        *[page[1:] for page in edge_cases[3:] + PAGES[:60]],
    ]

    records = rows(warc.read_records(spark, str(folder)))
    raw_records = [
        contents[name][offset : offset + size] for name, offset, size, *_ in records
    ]
    assert (len(records), b"".join(raw_records)) == (64, all_bytes)
    assert [record[3] for record in records] == [
        hashlib.sha256(raw).digest() for raw in raw_records
    ]
    assert [record[5] for record in records[4:]] == [page[1] for page in PAGES[:60]]
    assert rows(warc.read_records(spark, str(folder), split_bytes=1_001)) == records
    with pytest.raises(FileExistsError):
        write(spark, edge_cases, folder)


def test_identical_replicas_need_only_root_comparison(spark, primary, tmp_path):
    folder, expected, _ = primary
    actual = build_merkle_tree(spark, shutil.copytree(folder, tmp_path / "mirror"))
    result = audit(MerkleTree.load(spark, expected.folder), actual)
    assert (result.compared, rows(result.findings), actual.root()) == (
        [1],
        [],
        expected.root(),
    )


def test_locates_corrupted_byte_by_traversing_one_branch(
    spark, primary, tmp_path, either_size
):
    folder, expected, locations = primary
    mirror = shutil.copytree(folder, tmp_path / "mirror")
    name, offset, length = locations[PAGES[170][1]]
    content = bytearray((mirror / name).read_bytes())
    content[offset + length - 20] ^= 1
    (mirror / name).write_bytes(content)
    result = audit(expected, build_merkle_tree(spark, mirror))
    assert rows(result.findings, "file", "offset", "status", "uri") == [
        (name, offset, "altered", PAGES[170][1])
    ]
    assert sum(result.compared) < len(PAGES) / 10


def test_classifies_missing_moved_and_unexpected_records(spark, primary, tmp_path):
    folder, expected, locations = primary
    mirror = shutil.copytree(folder, tmp_path / "mirror")
    name, offset, length = locations[PAGES[95][1]]
    content = (mirror / name).read_bytes()
    (mirror / name).write_bytes(content[:offset] + content[offset + length :])
    (mirror / locations[PAGES[399][1]][0]).unlink()
    (mirror / "stray.warc").write_bytes(b"no header at all")
    findings_df = audit(expected, build_merkle_tree(spark, mirror)).findings
    assert dict(rows(findings_df, "uri", "status")) == {
        None: "unexpected",
        **{page[1]: "missing" for page in [PAGES[95], *PAGES[300:]]},
        **{page[1]: "moved" for page in PAGES[96:100]},
    }
    assert findings_df.count() == 106


def test_handles_empty_replica(spark, primary, tmp_path):
    assert rows(write(spark, [], tmp_path / "empty")) == []
    empty_tree = build_merkle_tree(spark, tmp_path / "empty")
    assert (empty_tree.root(), rows(audit(empty_tree, empty_tree).findings)) == (
        None,
        [],
    )
    assert rows(audit(primary[1], empty_tree).findings, "status") == [
        ("missing",)
    ] * len(PAGES)


@pytest.mark.parametrize("compress", [True, False])
def test_reads_long_header_and_ignores_header_embedded_in_body(
    spark, tmp_path, compress
):
    url = "https://example.org/" + make_random_text(9_000, 1).replace(" ", "/")
    body_with_header = (
        "a\r\n\r\nWARC/1.1\r\nWARC-Target-URI: forged\r\nContent-Length: 1\r\n\r\nb"
    )
    write(
        spark,
        [(1, url, body_with_header), PAGES[0]],
        tmp_path / "warc",
        compress=compress,
    )
    records = rows(warc.read_records(spark, str(tmp_path / "warc"), split_bytes=5_000))
    assert [record[5] for record in records] == [url, PAGES[0][1]]


def test_reports_missing_empty_file(spark, tmp_path):
    for name in ("here/a b%.warc", "here/sub/c.warc.gz", "there/a b%.warc"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).touch()
    findings_df = audit(
        build_merkle_tree(spark, tmp_path / "here"),
        build_merkle_tree(spark, tmp_path / "there"),
    ).findings
    assert rows(findings_df, "file", "status", "expected_length") == [
        ("sub/c.warc.gz", "missing", 0)
    ]


def test_bucket_spans_few_files_and_root_is_stable_with_duplicates_and_nulls(
    spark, tmp_path, uncoalesced
):
    records_df = spark.range(4_000).selectExpr(
        "if(id = 0, '', string(id % 200)) AS file",
        "id * 500 AS offset",
        "500L AS length",
        "binary(string(id)) AS digest",
        *[f"string(NULL) AS {name}" for name in ("record_id", "uri")],
    )
    tree = MerkleTree.build(records_df, str(tmp_path / "plain"))
    for level in (tree.depth - 1, tree.depth):
        paths = list(tmp_path.glob(f"plain/level-{level}/*.parquet"))
        buckets_per_file = [pq.read_table(path)["shelf"].to_numpy() for path in paths]
        assert (
            len(paths) == 8
            and sum(ids.min() <= 500 <= ids.max() for ids in buckets_per_file) <= 2
        )

    edge_case_df = with_conflicting_columns(
        records_df.union(records_df)
        .replace("", None, "file")
        .replace(0, None, "offset")
    )
    assert MerkleTree.build(edge_case_df, str(tmp_path / "odd")).root() == tree.root()
