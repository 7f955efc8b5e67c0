import os
import tempfile

from relscope.sources import workspace


def test_written_tables_keep_rows_and_types(spark):
    table = spark.sql("SELECT id, IF(id = 1, NULL, 'x') AS s, array(id) AS a FROM range(3)")
    written = workspace.materialize(table, "rows")
    assert written.schema.simpleString() == table.schema.simpleString()
    assert sorted(written.collect()) == sorted(table.collect())


def test_without_a_shared_folder_local_mode_uses_one_temporary_folder(spark, monkeypatch):
    monkeypatch.setattr(workspace, "_FOLDERS", {})
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default=None: default)
    folder = workspace.application_folder(spark)
    assert folder.startswith(tempfile.gettempdir()) and os.path.isdir(folder)
    assert workspace.new_folder(spark, "part").startswith(f"{folder}/part-")
