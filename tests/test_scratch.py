"""Tests that scratch space is under the shared checkpoint directory and that each run cleans up only its own files."""

import pytest

from claimgate.scratch import materialize, scratch, scratch_scope
from claimgate.sources import schemas
from claimgate.storage import Location
from claimgate.streaming.replay import Replay
from claimgate.streaming.runner import running
from tests.extracts import make_df, message


def test_scratch_space_is_under_session_checkpoint_dir(spark):
    assert scratch(spark, "test").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scope_removes_only_its_own_directories_even_on_failure(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        outer = scratch(spark, "outer")
        outer.make_folder()
        with pytest.raises(OSError), scratch_scope():
            inner = scratch(spark, "inner")
            (inner / "note").create_text("")
            raise OSError("crash made up for the test")
        assert (outer.exists(), inner.exists()) == (True, False)
    assert not outer.exists()
    assert unscoped_df.count() == 3


def test_stream_cleans_up_scratch_space_after_each_micro_batch(spark, folder):
    replay = Replay(folder).add(make_df(spark, [message(0, None)], schemas.MESSAGES))
    stream, files = replay.settings.read(replay), []
    with running(
        stream,
        lambda df, _: files.extend(materialize(df).inputFiles()),
        replay.settings,
    ) as query:
        replay.feed(query)
    assert files
    assert not any(Location(spark, path).exists() for path in files)
