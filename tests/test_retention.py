import os

import pytest

from lotbook.sinks.tables import VersionedTable


def versions(root):
    """How many versions of the whole table have data, and how many a pointer (leaving out checksum files)."""
    return [sum(not name.startswith(".") for name in os.listdir(f"{root}/{kind}/_all")) for kind in ("data", "_pointers")]


def test_a_fixed_number_of_versions_stays(spark, workdir):
    earlier = VersionedTable(spark, workdir)
    earlier.commit(spark.range(1))  # not to be touched: no version kept count of it
    table, reader = VersionedTable(spark, workdir, keep=3), None
    for n in range(2, 16):
        table.commit(spark.range(n).coalesce(1))
        if n == 13:
            reader = table.read()
        assert table.current_paths() and max(versions(workdir)) <= 4
    assert reader.count() == 13 and table.read().count() == 15  # two commits later the reader still has its files
    assert versions(workdir) == [4, 4]


def test_parts_are_counted_apart_and_one_version_always_stays(spark, workdir):
    table = VersionedTable(spark, workdir, keep=1)
    for n in (1, 2, 3):
        table.commit(spark.range(n), part="a")
        table.commit(spark.range(10 * n), part="b")
    assert table.read().count() == 33
    with pytest.raises(ValueError):
        VersionedTable(spark, workdir, keep=0)
