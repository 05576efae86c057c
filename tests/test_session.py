import pytest

from actlake import fs
from actlake.session import checkpoint_root, scratch_path, stored, stored_result, temporary_tables


@pytest.fixture()
def tables(spark):
    def named(prefix):
        return {f.path.split("/")[-2] for f in fs.list_data_files(spark, checkpoint_root(spark)) if f"/{prefix}" in f.path}
    return named


def test_a_stored_result_outlives_the_tables_on_the_way(spark, tables):
    def doubled():
        inner = stored_result(lambda: stored(spark.range(5), "passing-a"), "passing-b")
        assert len(tables("passing-")) == 1
        return inner.union(inner)

    result = stored_result(doubled, "lasting")
    assert result.count() == 10
    assert not tables("passing-") and len(tables("lasting-")) == 1


def test_tables_go_after_an_error_but_others_stay(spark, tables):
    other = scratch_path(spark, "passing-other")
    with pytest.raises(ZeroDivisionError), temporary_tables():
        stored(spark.range(3), "passing-c")
        spark.range(2).write.parquet(other)
        1 / 0
    assert tables("passing-") == {other.split("/")[-1]}
