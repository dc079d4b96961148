import os

import pytest

from edgeloom.sources import workspace as W


def test_a_block_removes_its_own_intermediate_tables(spark, tmp_path):
    rows = spark.range(3)
    _, earlier = W.write_intermediate(rows, "earlier")
    with W.intermediates_removed(spark) as made:
        W.cut_lineage(rows, "passing").write.parquet(f"{tmp_path}/result")
        kept, folder = W.write_intermediate(rows, "kept")
        with pytest.raises(ZeroDivisionError), W.intermediates_removed(spark) as inner:
            W.cut_lineage(rows, "inner")
            1 / 0
        passing = made[0]
        made.remove(folder)
    assert not os.path.exists(passing) and not os.path.exists(inner[0])
    assert os.path.exists(earlier) and os.path.exists(f"{tmp_path}/result")
    assert kept.count() == 3


def test_only_tables_written_here_are_removed(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/given")
    W.remove_intermediate(spark, f"{tmp_path}/given")
    assert os.path.exists(f"{tmp_path}/given")
