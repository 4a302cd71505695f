import time
from pathlib import Path

from starforge.streaming.replay import split_into_deliveries
from tests.support import assert_rows_equal


def test_deliveries_are_written_without_buffering_entire_input(spark, folder):
    def wait_for_files(batches):
        yield from batches
        deadline = time.monotonic() + 20
        while len(list(Path(folder).rglob("part-*.parquet"))) < 3:
            if time.monotonic() > deadline:
                raise TimeoutError("the task holds its rows back")
            time.sleep(0.1)

    source_df = spark.range(300_000, numPartitions=1).mapInArrow(
        wait_for_files, "id long"
    )
    delivery_dfs = [
        spark.read.parquet(path) for path in split_into_deliveries(source_df, 3, folder)
    ]
    totals = [df.selectExpr("count(*)", "sum(id)").first() for df in delivery_dfs]
    assert_rows_equal(
        totals, [(100_000, sum(range(offset, 300_000, 3))) for offset in range(3)]
    )
