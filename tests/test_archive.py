"""Tests that raw files are archived and restored byte for byte. The edge-case file contents are synthetic."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import unquote

import pytest

from isohyet.plans.archive import Archive, CopySizeMismatchError
from isohyet.sources import landing
from tests.builders import lines
from tests.comparison import assert_same_rows, list_data_files

CONTENT = (
    b"".join(b'{"line": %d}\n' % (number * 7919 % 5000) for number in range(5000))
    + "\n\n é\r\n{cut\n".encode()
)


def reassemble_archived_files(root_dir) -> dict[str, bytes]:
    def read_partition(partition_dir: Path) -> bytes:
        return b"".join(
            part_file.read_bytes() for part_file in sorted(partition_dir.glob("part-*"))
        )

    return {
        unquote(partition_dir.name.partition("=")[2]): read_partition(partition_dir)
        for partition_dir in Path(root_dir).glob("file_name=*")
    }


@pytest.fixture
def landed(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "big one+100%.jsonl").write_bytes(CONTENT)
    (landing_dir / "small.jsonl").write_bytes(b"\xff not UTF-8\n")
    (landing_dir / "unfinished.jsonl.tmp").write_bytes(b"x\n")
    return landing_dir


def test_round_trip_preserves_bytes_across_splits_and_part_files(
    spark, workspace, landed
):
    workspace.archive = replace(workspace.archive, piece_bytes=15_000)
    originals = {path.name: path.read_bytes() for path in landed.glob("*.jsonl")}

    workspace.archive.store(spark, str(landed))
    workspace.archive.restore(spark, workspace.landing_folder)

    assert len(list_data_files(workspace.archive.folder)) > 4
    assert (
        reassemble_archived_files(workspace.archive.folder)
        == reassemble_archived_files(workspace.landing_folder)
        == originals
    )
    assert_same_rows(
        workspace.archive.inventory(spark),
        [
            (f"raw/weather/{name}", name, content.count(b"\n"), len(content))
            for name, content in originals.items()
        ],
    )


def test_round_trip_preserves_files_a_line_reader_would_alter(
    spark, workspace, tmp_path
):
    bom = "\ufeff".encode()
    originals = {
        "marked.jsonl": bom + b"{}\n" + bom + b"{}\n",
        "cut.jsonl": b"{}",
        "empty.jsonl": b"",
    }
    originals["_hidden.jsonl"] = b"{}\n"
    for name, content in originals.items():
        (tmp_path / name).write_bytes(content)
    archive = replace(workspace.archive, piece_bytes=6)
    archive.store(spark, str(tmp_path), only_changed=True)
    files_before = list_data_files(archive.folder)
    archive.store(spark, str(tmp_path), only_changed=True)
    assert list_data_files(archive.folder) == files_before

    archive.restore(spark, workspace.landing_folder)
    assert reassemble_archived_files(workspace.landing_folder) == originals
    assert_same_rows(
        archive.inventory(spark).drop("archive_key"),
        [
            ("marked.jsonl", 2, 12),
            ("cut.jsonl", 1, 2),
            ("empty.jsonl", 0, 0),
            ("_hidden.jsonl", 1, 3),
        ],
    )


def test_write_files_preserves_line_order(spark_setting, workspace):
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [str(i * 31 % 500) for i in range(500)]
    landing.write_files(
        lines({"a.jsonl": texts}).orderBy("line_text"), workspace.landing_folder
    )
    assert reassemble_archived_files(workspace.landing_folder) == {
        "a.jsonl": "".join(f"{text}\n" for text in texts).encode()
    }


def test_rerun_overwrites_only_matching_keys(spark, workspace, landed):
    landing.write_files(
        lines({"older.jsonl": ["kept"], "small.jsonl": ["stale", "copy"]}),
        workspace.archive.folder,
    )
    workspace.archive.store(spark, str(landed))
    archived = reassemble_archived_files(workspace.archive.folder)
    assert (archived["older.jsonl"], archived["small.jsonl"]) == (
        b"kept\n",
        b"\xff not UTF-8\n",
    )


def test_unchanged_files_can_be_skipped(spark, workspace, landed):
    workspace.archive.store(spark, str(landed), only_changed=True)
    files_before = list_data_files(workspace.archive.folder)
    (landed / "small.jsonl").write_bytes(b"as long, ok\n")
    workspace.archive.store(spark, str(landed), only_changed=True)
    rewritten = files_before ^ list_data_files(workspace.archive.folder)
    assert {Path(name).parent.name for name, _ in rewritten} == {
        "file_name=small.jsonl"
    }
    assert (
        reassemble_archived_files(workspace.archive.folder)["small.jsonl"]
        == b"as long, ok\n"
    )


def test_store_is_noop_when_archive_is_not_configured(spark, landed):
    paths_before = set(landed.parent.rglob("*"))
    Archive().store(spark, str(landed))
    assert set(landed.parent.rglob("*")) == paths_before


def test_restore_raises_if_it_would_duplicate_a_file(spark, workspace, landed):
    workspace.archive.store(spark, str(landed))
    with pytest.raises(CopySizeMismatchError):
        workspace.archive.restore(spark, str(landed))
