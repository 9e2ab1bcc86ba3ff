from pathlib import Path

import pytest

from reelfeed.filesystem import Location
from reelfeed.plans import loading
from reelfeed.plans.loading import load_new_entries
from tests.support import write_file


def content(folder: Path) -> dict[str, bytes | None]:
    return {
        str(path.relative_to(folder)): path.read_bytes() if path.is_file() else None
        for path in folder.rglob("*")
    }


@pytest.fixture
def drop(tmp_path) -> Path:
    drop_dir = tmp_path / "drop"
    write_file(drop_dir / "_a 100%.tsv", "n", "1")
    write_file(drop_dir / "old/deep/b.txt", "text")
    (drop_dir / "old/nothing").mkdir()
    (drop_dir / "not really.gz").write_bytes(bytes(range(256)))
    return drop_dir


def test_new_entries_are_copied_byte_for_byte(spark, drop, tmp_path):
    target_dir = tmp_path / "not/yet/there"
    statuses = load_new_entries(spark, str(drop), str(target_dir))
    assert statuses == dict.fromkeys(["_a 100%.tsv", "not really.gz", "old"], "loaded")
    assert content(target_dir) == content(drop)


@pytest.mark.parametrize("store_can", ["write in place", "concatenate", "neither"])
def test_large_files_are_copied_in_chunks(
    spark, drop, tmp_path, monkeypatch, store_can
):
    original_concatenate = Location.concatenate

    def concatenate_without_checksums(self, parts):
        self._fs = self._fs.getRawFileSystem()
        original_concatenate(self, parts)

    monkeypatch.setattr(loading, "PIECE_BYTES", 100)
    monkeypatch.setattr(loading, "BUFFER_BYTES", 30)
    if store_can != "write in place":
        monkeypatch.setattr(loading, "IN_PLACE_SCHEMES", ())
    if store_can == "concatenate":
        monkeypatch.setattr(Location, "can_concatenate", lambda self: True)
        monkeypatch.setattr(Location, "concatenate", concatenate_without_checksums)
    write_file(drop / "empty")

    load_new_entries(spark, str(drop), str(tmp_path / "store"))

    assert content(tmp_path / "store") == content(drop)


def test_already_loaded_entries_are_skipped_even_if_modified(spark, drop, tmp_path):
    target_dir = tmp_path / "store"
    load_new_entries(spark, str(drop), str(target_dir))
    initial_content = content(target_dir)
    write_file(drop / "_a 100%.tsv", "changed")
    write_file(drop / "old/gained.tsv", "n")
    write_file(drop / "new.tsv", "n")

    statuses = load_new_entries(spark, str(drop), str(target_dir))

    assert [name for name, status in statuses.items() if status == "loaded"] == [
        "new.tsv"
    ]
    assert content(target_dir) == initial_content | {"new.tsv": b"n\n"}


def test_rerun_completes_interrupted_load(spark, drop, tmp_path, monkeypatch):
    target_dir = tmp_path / "cluster/store"
    original_move_to = Location.move_to

    def interrupt_directory_move(self, target):
        if target.name == "old":
            raise KeyboardInterrupt
        original_move_to(self, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "move_to", interrupt_directory_move)
        load_new_entries(spark, str(drop), str(target_dir))
    assert content(target_dir).items() < content(drop).items()

    assert load_new_entries(spark, str(drop), str(target_dir))["old"] == "loaded"
    assert content(target_dir) == content(drop)
    assert [path.name for path in target_dir.parent.iterdir()] == ["store"]


def test_error_includes_path_inaccessible_to_executors(
    spark, drop, tmp_path, monkeypatch
):
    original_copy_entries = loading._copy_entries

    def copy_from_unmounted_path(names, source, *folders):
        original_copy_entries(names, source / "not-mounted", *folders)

    monkeypatch.setattr(loading, "_copy_entries", copy_from_unmounted_path)
    with pytest.raises(Exception, match="an executor cannot see .*not-mounted"):
        load_new_entries(spark, str(drop), str(tmp_path / "store"))
    assert content(tmp_path / "store") == {}


def test_missing_drop_directory_raises(spark, tmp_path):
    with pytest.raises(NotADirectoryError):
        load_new_entries(spark, str(tmp_path / "absent"), str(tmp_path / "store"))
