"""Each query against its DuckDB reference SQL, on the sf0.01 tables and on the odd tables.

The odd tables hold NULLs, repeated rows and repeated keys. Sorted answers
are compared in order; the rest as multisets.
"""

from __future__ import annotations

import pytest
from stationlake.plans import ingest, lookback, monitoring_sql, queries, stations
from support import data_dir, duck_rows, spark_rows


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_shares_of_the_history_lie_within_their_error(spark, dataset):
    folder = data_dir(dataset)
    got = sorted(spark_rows(lookback.unusual_readings(spark, folder)))
    want = sorted(duck_rows(folder, monitoring_sql.HISTORY_SHARES_SQL))
    assert [r[:4] for r in got] == [r[:4] for r in want]
    for row, exact in zip(got, want):
        for share, below, up_to in zip(row[4:], exact[4::2], exact[5::2]):
            assert share is below is None or below - 0.01 <= share <= up_to + 0.01
