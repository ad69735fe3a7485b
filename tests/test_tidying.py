"""Long-running jobs remove what they wrote and no longer need, and nothing else."""

import pytest
from spendkit.workspace import list_dirs, materialize, passing_intermediates


def test_intermediates_go_with_their_batch(spark):
    kept = materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), passing_intermediates(spark):
        passing = materialize(spark.range(4))
        assert passing.count() == 4
        1 / 0
    assert kept.count() == 3
    folder = passing.inputFiles()[0].rsplit("/", 2)[0]
    parent, name = folder.rsplit("/", 1)
    assert name.startswith("intermediate-") and name not in list_dirs(spark, parent)
