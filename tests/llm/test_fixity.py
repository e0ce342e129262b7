import gzip
import hashlib
import io
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, when

from tallyhouse.llm.fixity import (
    RANGE_BYTES,
    audit_replica,
    hash_archives,
    hash_files,
    read_merkle_trees,
    write_merkle_trees,
)
from tallyhouse.llm.warc import hash_records
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import generate_text, add_conflicting_columns

ARCHIVES_SCHEMA = "replica string, archive string, content binary"
SMALL_RANGE_BYTES = (1024, 4096, 16_384, RANGE_BYTES[-1])


def make_warc_record(index, block):
    header = f"WARC/1.1\r\nWARC-Record-ID: r{index}\r\nWARC-Target-URI: http://example.org/{index}\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


# The archives and their corruption are synthetic. The last record embeds another record as its payload.
RECORDS = [make_warc_record(i, generate_text(i, 3 * i).encode()) for i in range(60)] + [
    make_warc_record(60, make_warc_record(0, b""))
]
OFFSETS = list(accumulate(map(len, RECORDS), initial=0))
VALID_ARCHIVE = b"".join(RECORDS)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_hashes_stored_bytes_of_each_record(pack):
    stored_records = list(map(pack, [*RECORDS, make_warc_record(61, b"x" * 3_000_000)]))
    actual = [
        (record.record_id, record.length, record.digest)
        for record in hash_records(io.BytesIO(b"".join(stored_records)))
    ]
    assert actual == [
        (f"r{i}", len(record), hashlib.sha256(record).digest())
        for i, record in enumerate(stored_records)
    ]


@settings(deadline=None, max_examples=300)
@given(st.sampled_from([bytes, gzip.compress]), st.integers(0, 10**6))
def test_bit_flip_affects_only_one_record(pack, seed):
    stored_records = list(map(pack, RECORDS[:5]))
    content = b"".join(stored_records)
    actual = list(hash_records(io.BytesIO(flip_bit(content, seed % len(content)))))
    assert [record.length for record in actual] == list(map(len, stored_records))
    assert (
        sum(
            record.digest != hashlib.sha256(original).digest()
            for record, original in zip(actual, stored_records)
        )
        == 1
    )


def test_audit_locates_every_corruption_type(spark, tmp_path):
    replica_archives = {
        "same": VALID_ARCHIVE,
        None: VALID_ARCHIVE,
        "bits": flip_bit(flip_bit(VALID_ARCHIVE, OFFSETS[8] - 9), OFFSETS[50]),
        "cut": VALID_ARCHIVE[: OFFSETS[59] + 20],
        "gap": VALID_ARCHIVE[: OFFSETS[58]] + VALID_ARCHIVE[OFFSETS[59] :],
        "tail": VALID_ARCHIVE + b"junk",
        "gone": None,
    }
    rows = [
        row
        for name, content in replica_archives.items()
        for row in [("a", name, VALID_ARCHIVE), ("b", name, content)]
    ]
    rows += [
        ("b", "same", VALID_ARCHIVE),
        ("b", "new", b""),
        ("c", "same", b"junk"),
        (None, "same", b"junk"),
    ]
    archives_df = add_conflicting_columns(
        make_df(spark, ARCHIVES_SCHEMA, rows), "offset", "digest"
    )
    write_merkle_trees(
        hash_archives(archives_df), str(tmp_path / "trees"), SMALL_RANGE_BYTES
    )
    report_df = audit_replica(
        read_merkle_trees(spark, str(tmp_path / "trees")), "a", "b"
    )
    mismatches = [
        ("bits", "corrupt", 7),
        ("bits", "corrupt", 50),
        ("cut", "corrupt", 59),
        ("cut", "missing", 60),
    ]
    mismatches += [("gap", "missing", 58), ("gap", "moved", 59), ("gap", "moved", 60)]
    assert_rows(
        report_df.select("archive", "status", "offset", "n_records", "record_id"),
        [
            *(
                (name, status, OFFSETS[index], 1, f"r{index}")
                for name, status, index in mismatches
            ),
            ("tail", "unexpected", len(VALID_ARCHIVE), 1, None),
            ("same", "intact", 0, 61, None),
            (None, "intact", 0, 61, None),
            ("gone", "archive_missing", 0, 61, None),
            ("new", "archive_unexpected", 0, 1, None),
        ],
    )


def test_file_audit_skips_matching_subtrees(spark, tmp_path):
    for replica, content in [
        ("a", VALID_ARCHIVE),
        ("b", flip_bit(VALID_ARCHIVE, OFFSETS[3] - 9)),
    ]:
        (tmp_path / replica / "day 1").mkdir(parents=True)
        (tmp_path / replica / "day 1" / "crawl.warc").write_bytes(content)
        write_merkle_trees(
            hash_files(spark, replica, str(tmp_path / replica)),
            f"{tmp_path}/{replica}-tree",
            SMALL_RANGE_BYTES,
        )
    trees_df = read_merkle_trees(spark, f"{tmp_path}/a-tree", f"{tmp_path}/b-tree")
    in_matching_subtree = expr("replica = 'b' AND level = 0 AND offset >= 1024")
    tampered_df = trees_df.withColumn(
        "digest", when(in_matching_subtree, lit(b"x")).otherwise(col("digest"))
    )
    expected = (
        "day 1/crawl.warc",
        "corrupt",
        OFFSETS[2],
        len(RECORDS[2]),
        1,
        "r2",
        "http://example.org/2",
    )
    assert_rows(audit_replica(tampered_df, "a", "b"), [expected])


def test_empty_input_returns_empty_report(spark, tmp_path):
    write_merkle_trees(
        hash_archives(make_df(spark, ARCHIVES_SCHEMA, [])), str(tmp_path / "trees")
    )
    assert_rows(
        audit_replica(read_merkle_trees(spark, str(tmp_path / "trees")), "a", "b"), []
    )
