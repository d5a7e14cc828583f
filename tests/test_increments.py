"""Reports that read only what was added."""

import glob
import os
import tempfile

from tabscope.operators.increments import shape_after_changes
from tabscope.operators.reports import table_shape
from tabscope.sources.tables import Source


def test_only_new_files_are_read(spark):
    folder, state = tempfile.mkdtemp(prefix="tabscope-grows-"), tempfile.mkdtemp(prefix="tabscope-state-")
    path, source = f"{folder}/sales.parquet", Source(folder)

    def add(first, last):
        spark.range(first, last).selectExpr("id", "repeat('x', cast(id as int)) as word", "id % 2 as part").coalesce(1) \
            .write.mode("append").partitionBy("part").parquet(path)

    def full():
        return table_shape(source.read_all(spark)).collect()

    def kept():
        return shape_after_changes(spark, source, state).collect()

    add(0, 10)
    old = glob.glob(f"{path}/*/*.parquet")
    assert kept() == full() and kept() == full()
    add(10, 13)
    expected = full()
    # made-up damage: the files of the first run can no longer be read, but look the same from outside
    whole = {}
    for name in old:
        stat = os.stat(name)
        with open(name, "rb+") as f:
            whole[name] = f.read()
            f.seek(0)
            f.write(b"\0" * stat.st_size)
        os.utime(name, ns=(stat.st_atime_ns, stat.st_mtime_ns))
    assert kept() == expected and expected[0].row_count == 13
    for name, content in whole.items():
        with open(name, "wb") as f:
            f.write(content)
        os.utime(name, (1, 1))  # changed files: all is read anew
    assert kept() == full() == expected
