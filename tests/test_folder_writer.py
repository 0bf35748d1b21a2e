"""Test that tasks writing per-user folders avoid contention and clean up their staging output."""

import os
from pathlib import Path
from types import SimpleNamespace

from ledgerloom.jobs import exports
from ledgerloom.sources import mounted
from tests.support.compare import rows
from tests.support.rows import make_base_tables


def test_user_folders_are_not_created_directly_in_shared_parent(
    spark, tables, out, monkeypatch
):
    def guard_mkdir(mkdir_fn):
        def wrapper(path, **kwargs):
            if os.path.basename(path).startswith("user="):
                raise AssertionError(f"{path} was made in place")
            mkdir_fn(path, **kwargs)

        return wrapper

    os_attrs = {
        name: getattr(os, name)
        for name in ("path", "rename", "replace", "rmdir", "scandir")
    }
    mock_os = SimpleNamespace(
        **os_attrs, mkdir=guard_mkdir(os.mkdir), makedirs=guard_mkdir(os.makedirs)
    )
    monkeypatch.setattr(mounted, "os", mock_os)
    exported_df = exports.export_accounts_csv(spark, tables(**make_base_tables()), out)
    assert rows(exported_df, "user_id", "account_id") == [
        ("1", "a1"),
        ("1", "a2"),
        ("2", "a3"),
    ]


def test_tasks_can_share_folders_and_existing_folder_is_preserved(spark, out):
    Path(out, "0").mkdir(parents=True)
    original_inode = Path(out, "0").stat().st_ino
    lines_df = spark.range(400, numPartitions=8)
    lines_df = lines_df.selectExpr("string(id % 50) AS folder", "string(id) AS line")
    mounted.write_lines(lines_df, out, "n", lines_per_file=9)
    assert sorted(os.listdir(out)) == sorted(map(str, range(50)))
    assert Path(out, "0").stat().st_ino == original_inode
    for folder in range(50):
        contents = sorted(file.read_text() for file in Path(out, f"{folder}").iterdir())
        assert contents == sorted(f"n\n{n}\n" for n in range(folder, 400, 50))
