"""Test WARC round trips and fixity checks, using synthetic pages and deliberately injected corruption."""

import gzip
import hashlib
import random

import pytest

from tallyglot.llm import fixity
from tallyglot.llm.fixity import build_merkle_trees, locate_corruption
from tallyglot.llm.warc import read_warc, write_warc
from tallyglot.runtime.session import create_local_df
from tests.llm.support import generate_random_words, with_conflicting_columns
from tests.support.frames import collect_sorted_rows, write_files

NODE_BYTES = (1024, 4096)


def record(uri, content=None):
    content = content or hashlib.sha512(uri.encode()).hexdigest()
    header = (
        f"WARC/1.1\r\nWARC-Target-URI: {uri}\r\nContent-Length: {len(content)}\r\n\r\n"
    )
    return gzip.compress(f"{header}{content}\r\n\r\n".encode(), 0, mtime=0)


def records(prefix, count):
    return [record(f"{prefix}{i}") for i in range(count)]


def flip_bit(data, offset=40):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def build_trees_from_warc(spark, warc_dir, files):
    warc_dir.mkdir()
    write_files(
        warc_dir,
        {f"{name}.warc.gz": b"".join(members) for name, members in files.items()},
    )
    return build_merkle_trees(
        with_conflicting_columns(read_warc(spark, str(warc_dir), False)), NODE_BYTES
    )


def test_pages_round_trip_with_small_files_and_splits(spark, tmp_path):
    rng = random.Random(41)
    warc_dir = tmp_path / "a [b] 100%"
    rows = [
        (f"http://a.example/{i}", " ".join(generate_random_words(rng, 200)))
        for i in range(60)
    ]
    rows += [
        rows[0],
        ("http://é.example", "é\r\n\r\nWARC/1.1\r\n\r\n"),
        ("long", "x" * 20_000_000),
    ]
    edge_cases = [(None, None), ("a b\r\nWARC-Type: forged", "")]
    pages_df = with_conflicting_columns(
        create_local_df(spark, "url string, html string", rows + edge_cases)
    )
    write_warc(pages_df.coalesce(2), str(warc_dir), file_bytes=8000)

    expected = [(url, html.encode()) for url, html in rows]
    expected += [("about:blank", b""), ("a%20b%0D%0AWARC-Type:%20forged", b"")]
    actual = read_warc(spark, str(warc_dir), split_bytes=500).collect()
    assert sorted((row.url, row.content) for row in actual) == sorted(expected)
    assert len({row.record_id for row in actual}) == len(expected)
    assert len(list(warc_dir.iterdir())) > 2
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(warc_dir))


@pytest.mark.parametrize("split_bytes", [37, 1 << 20])
def test_corrupt_file_rows_cover_each_byte_exactly_once(spark, tmp_path, split_bytes):
    a, b, c, d, e = records("r", 5)
    parts = [
        b"junk\x1f\x8b\x08" * 9,
        a,
        flip_bit(b) + gzip.compress(b"no record"),
        c,
        d,
        e[:-9],
    ]
    write_files(tmp_path, {"a b%41.warc.gz": b"".join(parts)})
    actual = collect_sorted_rows(read_warc(spark, str(tmp_path), False, split_bytes))
    assert [row[2:4] for row in actual] == [
        (len(p), hashlib.sha256(p).digest()) for p in parts
    ]
    assert [row[4] for row in actual] == [False, True, False, True, True, False]


def test_locates_every_corruption_type(shuffling_spark, tmp_path):
    files = {
        name: records(name, 30) for name in ("intact", "rot", "edit", "cut", "shift")
    }
    replica_files = {name: list(members) for name, members in files.items()}
    files["lost"], replica_files["stray"] = records("lost", 1), records("stray", 1)
    replica_files["rot"][17] = flip_bit(replica_files["rot"][17])
    replica_files["edit"][4] = record("edit4", "x" * 128)
    del replica_files["cut"][29], replica_files["shift"][27]

    original = build_trees_from_warc(shuffling_spark, tmp_path / "original", files)
    replica = build_trees_from_warc(
        shuffling_spark, tmp_path / "replica", replica_files
    )
    assert collect_sorted_rows(
        original.roots.intersect(replica.roots).select("file")
    ) == [("intact.warc.gz",)]
    findings_df = locate_corruption(original, replica)
    assert collect_sorted_rows(findings_df.select("url", "problem")) == [
        ("cut29", "missing"),
        ("edit4", "changed"),
        ("lost0", "missing"),
        ("rot17", "unreadable"),
        ("shift27", "missing"),
        ("shift28", "moved"),
        ("shift29", "moved"),
        ("stray0", "extra"),
    ]
    assert findings_df.filter("url = 'rot17'").first().offset == len(
        b"".join(files["rot"][:17])
    )


def test_traverses_only_corrupt_merkle_branch(spark, tmp_path, monkeypatch):
    members = records("r", 500)
    comparison_counts = []
    original_differing = fixity._differing
    original = build_trees_from_warc(
        spark, tmp_path / "original", {"a": members, "b": members}
    )
    corrupted = [*members[:300], flip_bit(members[300]), *members[301:]]
    replica = build_trees_from_warc(
        spark, tmp_path / "replica", {"a": members, "b": corrupted}
    )

    def spy_differing(expected_df, actual_df):
        comparison_counts.append(expected_df.count())
        return original_differing(expected_df, actual_df)

    monkeypatch.setattr(fixity, "_differing", spy_differing)
    assert collect_sorted_rows(locate_corruption(original, replica).select("url")) == [
        ("r300",)
    ]
    n_roots, n_inner_nodes, n_leaves, n_candidate_records = comparison_counts
    assert (n_roots, n_inner_nodes, n_leaves) == (
        1,
        len(b"".join(members)) // 4096 + 1,
        4,
    )
    assert n_candidate_records <= 5


def test_replica_root_depends_on_file_names_and_contents(spark, tmp_path, monkeypatch):
    first, second = records("r", 20), records("s", 20)
    original = build_trees_from_warc(
        spark, tmp_path / "original", {"a": first, "b": second}
    )
    swapped = build_trees_from_warc(
        spark, tmp_path / "swapped", {"a": second, "b": first}
    )
    assert original.replica_root != swapped.replica_root
    expected_dtypes = locate_corruption(original, swapped).dtypes

    small_splits_df = read_warc(
        spark, str(tmp_path / "original"), False, split_bytes=300
    )
    identical = build_merkle_trees(small_splits_df, NODE_BYTES)
    monkeypatch.delattr(fixity, "_differing")
    findings_df = locate_corruption(original, identical)
    assert findings_df.isEmpty() and findings_df.dtypes == expected_dtypes


def test_reads_uncompressed_files_with_embedded_records_and_corruption(spark, tmp_path):
    a, b, c, d = map(gzip.decompress, records("r", 4))
    nested_record = gzip.decompress(record("quoting", a.decode() * 100))
    bad_length_record = b.replace(b"Content-Length: ", b"Content-Length: 999999999")
    parts = [b"junk WARC/1.1\r\n\r\n", a, nested_record, bad_length_record, c, d[:-9]]
    write_files(
        tmp_path, {"a.warc": b"".join(parts), "empty.warc": b"", "other.txt": a}
    )
    actual = collect_sorted_rows(read_warc(spark, str(tmp_path), split_bytes=37))
    assert [row[2:4] for row in actual] == [
        (len(p), hashlib.sha256(p).digest()) for p in parts
    ]
    assert [row[6] for row in actual] == [None, "r0", "quoting", None, "r2", None]
    assert actual[2][7] == a * 100


def test_locates_bit_flip_in_uncompressed_file(spark, tmp_path):
    members = [gzip.decompress(member) for member in records("r", 40)]
    corrupted = [*members[:25], flip_bit(members[25], 100), *members[26:]]
    trees = []
    for name, raw_records in (("original", members), ("replica", corrupted)):
        (tmp_path / name).mkdir()
        write_files(
            tmp_path / name,
            {"a.warc": b"".join(raw_records), "b.warc.gz": record("other")},
        )
        trees.append(
            build_merkle_trees(
                read_warc(spark, str(tmp_path / name), False), NODE_BYTES
            )
        )
    findings_df = locate_corruption(*trees).select("file", "url", "problem")
    assert collect_sorted_rows(findings_df) == [("a.warc", "r25", "changed")]


def test_empty_archives_report_no_corruption(spark, tmp_path):
    write_warc(create_local_df(spark, "url string, html string", []), str(tmp_path))
    trees = build_merkle_trees(read_warc(spark, str(tmp_path)))
    assert locate_corruption(trees, trees).isEmpty()
