"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from stratum.session import CHECKPOINT_CONF, folder_tag, shared_dir, work_dir


def test_shared_dir_follows_the_session_setting(spark):
    configured = spark.conf.get(CHECKPOINT_CONF)
    assert shared_dir(spark) == configured.rstrip("/")
    assert work_dir(spark, "stratum", "warehouse") == f"{configured.rstrip('/')}/stratum/warehouse"
    assert spark.sparkContext.getCheckpointDir() is not None


def test_folder_tags_are_stable_and_distinct(tmp_path):
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    assert folder_tag(a) == folder_tag(a + "/../a")
    assert folder_tag(a) != folder_tag(b)
    assert len(folder_tag(a)) == 10
