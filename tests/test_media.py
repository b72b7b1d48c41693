"""Tests for batch and video discovery from file listings and on-disk directory trees."""

import pyarrow as pa
import pytest

from reelgauge.errors import EmptyBatchError, NoBatchError
from reelgauge.sources import inventory
from reelgauge.sources.inventory import list_folders, build_inventory
from reelgauge.sources.media import FolderStore, ListedStore, MediaStore
from tests.building import listing, write_tree
from tests.comparing import physical_plan, collect_sorted_tuples


@pytest.fixture(params=["listed", "inventory", "folder"])
def store_of(request, spark, tmp_path):
    def make_store(*paths: str, prefix: str = "in/") -> MediaStore:
        if request.param == "listed":
            return ListedStore(listing(spark, *paths), "store://", prefix)
        root = write_tree(tmp_path / "my [videos] 100%", *paths)
        if request.param == "inventory":
            return ListedStore(build_inventory(spark, root, prefix), "store://", prefix)
        return FolderStore(spark, root, prefix, "store://")

    return make_store


def test_manifest_lists_videos_under_prefix_recursively(store_of):
    store = store_of(
        "in/a/Copy of 1.MP4",
        "in/a/deep/er/x (1)%20.mp4",
        "in/2.mp4",
        "in/a/3.jpg",
        "other/a/4.mp4",
    )
    assert collect_sorted_tuples(store.manifest()) == [
        ("in/2.mp4", None, "store://in/2.mp4", "video/mp4", 2),
        ("in/a/Copy of 1.MP4", "a", "store://in/a/Copy of 1.MP4", "video/mp4", 1),
        (
            "in/a/deep/er/x (1)%20.mp4",
            "a",
            "store://in/a/deep/er/x (1)%20.mp4",
            "video/mp4",
            None,
        ),
    ]


def test_latest_batch_is_selected_lexicographically_not_by_date(store_of):
    store = store_of(
        "2024-10-01/1.mp4", "2024-9-3/2.mp4", "2024-9-30/3.mp4", "9.mp4", prefix=""
    )
    assert collect_sorted_tuples(store.work_list(), "batch", "video_id") == [
        ("2024-9-30", 3)
    ]
    assert collect_sorted_tuples(store.work_list("2024-9-3"), "video_id") == [(2,)]


def test_empty_latest_batch_raises_instead_of_falling_back(store_of):
    with pytest.raises(EmptyBatchError, match="batch b"):
        store_of("in/a/1.mp4", "in/b/").work_list()


def test_files_directly_under_prefix_do_not_form_a_batch(store_of):
    with pytest.raises(NoBatchError):
        store_of("in/1.mp4", "other/a/2.mp4").work_list()


def test_missing_prefix_yields_empty_manifest(store_of):
    store = store_of("other/a/2.mp4")
    assert store.latest_batch() is None
    assert store.manifest().isEmpty()


def test_manifest_does_not_read_file_contents(spark, tmp_path):
    plan = physical_plan(FolderStore(spark, write_tree(tmp_path, "a/1.mp4")).manifest())
    assert "ReadSchema: struct<path:string>" in plan
    assert "binaryFile" not in plan


def test_folder_store_includes_empty_and_hidden_videos(spark, tmp_path):
    root = write_tree(tmp_path, "a/1.mp4", "a/_retry/3.mp4", "a/_4.mp4")
    (tmp_path / "a" / "2.mp4").touch()
    assert collect_sorted_tuples(FolderStore(spark, root).work_list(), "video_id") == [
        (None,),
        (1,),
        (2,),
        (3,),
    ]


def test_large_folder_listing_is_paginated_lazily(tmp_path, monkeypatch):
    monkeypatch.setattr(inventory, "ENTRIES_PER_PAGE", 2)
    pages = list_folders(
        write_tree(tmp_path, *"abcde"), [pa.record_batch({"path": [""]})]
    )
    first_page = next(pages)
    for file in tmp_path.iterdir():
        file.write_text("")
    assert all(first_page["size_bytes"].to_pylist())
    assert [page["size_bytes"].to_pylist() for page in pages] == [[0, 0], [0]]


def test_inventory_includes_folders_and_empty_and_hidden_files(spark, tmp_path):
    root = write_tree(tmp_path, "_old/.1.mp4", "a/")
    (tmp_path / "a" / "2.mp4").touch()
    assert collect_sorted_tuples(
        build_inventory(spark, root), "path", "size_bytes > 0"
    ) == [("_old/", False), ("_old/.1.mp4", True), ("a/", False), ("a/2.mp4", False)]
