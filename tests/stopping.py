"""Inject a job failure after a table version is written but before it is committed."""

from contextlib import contextmanager

import pytest

from tillroll.sources import filesystem


@contextmanager
def stopped_before_commit(table, version: int):
    """Make the commit of the given table version fail, and assert that the block raises that error."""
    original_create_marker = filesystem.create_marker

    def create_marker_or_fail(spark, file, content):
        if (
            file.startswith(f"{table.folder}/")
            and int(file.rpartition("-")[2]) == version
        ):
            raise RuntimeError("stopped by the test")
        original_create_marker(spark, file, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(filesystem, "create_marker", create_marker_or_fail)
        yield
