"""File fingerprinting tests on synthetic files, including deliberately broken links and names."""

import hashlib
import io
import os
import tracemalloc
from types import SimpleNamespace

import pytest
from pyarrow import fs
from pyspark.sql.functions import collect_list, spark_partition_id

from tenantlens.sources import folders
from tenantlens.sources.folders import (
    MountedFolder,
    RemoteFolder,
    compute_file_fingerprints,
    store_at,
)
from tests.comparison import assert_rows

FILES = {
    "s1/a.abf": b"\x00\xff",
    "s1/_b.abf": b"b",
    "s1/.c.abf": b"",
    "_old/d.abf": b"d",
    ".hidden/x=1/deep/[é] 100%*.gz": b"not compressed",
    "many chunks.abf": bytes(range(251)) * 30_000,
}


def fingerprint(name, content):
    return name, len(content), hashlib.sha256(content).hexdigest().upper()


@pytest.fixture
def folder(tmp_path):
    root = tmp_path / "my backups"
    for name, content in FILES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    (root / "empty").mkdir()
    return root


def test_hashes_files_regardless_of_name_and_reports_unreadable_paths(spark, folder):
    (folder / "broken").symlink_to(folder / "gone")
    (folder / "s1" / "loop").symlink_to(folder)
    (folder / "linked").symlink_to(folder / "_old" / "d.abf")
    os.mkfifo(folder / "pipe")
    (folder / os.fsdecode(b"latin \xe9")).write_bytes(b"e")
    assert_rows(
        compute_file_fingerprints(spark, store_at(spark, str(folder))),
        *map(fingerprint, FILES, FILES.values()),
        fingerprint("linked", b"d"),
        fingerprint("latin \\xe9", b"e"),
        *((name, None, None) for name in ("broken", "s1/loop", "pipe")),
    )


def test_hashes_files_matching_glob_on_arrow_filesystem(spark, folder):
    store = RemoteFolder(fs.SubTreeFileSystem(str(folder), fs.LocalFileSystem()))
    expected = [
        fingerprint(name, content)
        for name, content in FILES.items()
        if "d." not in name
    ]
    assert_rows(compute_file_fingerprints(spark, store, pattern="[!d]*"), *expected)


def test_unlistable_folder_is_reported_and_missing_root_raises(spark, folder):
    class RestrictedFolder(MountedFolder):
        def entries(self, name):
            if name == b"s1/":
                raise PermissionError(name)
            return MountedFolder.entries(self, name)

    fingerprints_df = compute_file_fingerprints(
        spark, RestrictedFolder(os.fsencode(folder)), pattern="?.abf"
    )
    assert_rows(fingerprints_df, ("s1/", None, None), fingerprint("_old/d.abf", b"d"))
    assert compute_file_fingerprints(
        spark, store_at(spark, str(folder / "empty"))
    ).isEmpty()
    with pytest.raises(FileNotFoundError):
        store_at(spark, str(folder / "absent"))


def test_hashes_file_over_two_gigabytes_with_bounded_memory():
    class ZeroStream(io.RawIOBase):
        left = 2**31 + 1

        def read(self, size):
            size = min(size, self.left)
            self.left -= size
            return bytes(size)

    expected_hash = hashlib.sha256(b"\0")
    for chunk in [bytes(2**21)] * 2**10:
        expected_hash.update(chunk)
    tracemalloc.start()
    actual = folders._fingerprint_file(
        SimpleNamespace(open=lambda _: ZeroStream()), b"zeros"
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        actual == (2**31 + 1, expected_hash.hexdigest().upper())
        and peak_bytes < 4 * folders.CHUNK_BYTES
    )


def test_large_file_gets_own_partition_and_small_files_are_distributed(spark, tmp_path):
    (tmp_path / "large").write_bytes(bytes(30 * 2**20))
    for i in range(200):
        (tmp_path / str(i)).write_bytes(b"x")
    fingerprints_df = compute_file_fingerprints(spark, store_at(spark, str(tmp_path)))
    partitions = sorted(
        fingerprints_df.groupBy(spark_partition_id())
        .agg(collect_list("path"))
        .collect()
    )
    assert (
        partitions[0][1] == ["large"]
        and max(len(paths) for _, paths in partitions) < 200
    )
