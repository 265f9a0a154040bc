"""What finding the kept pair costs, on made-up reports."""

from __future__ import annotations

from twinfix.operators.pairing import representative_pair_of_members


def _shuffled_rows(df):
    """Rows that the exchanges of the plan wrote when ``df`` was collected."""
    total, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.metrics().contains("shuffleRecordsWritten"):
            total += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_most_reports_are_shuffled_once(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # Two SIMs report every five minutes for two days.
        members = spark.range(1152).selectExpr(
            "1L AS group_id", "DATE'2024-03-01' AS month_start", "1 AS period", "id % 2 AS accessid",
            "timestamp_seconds(1709510400 + 300 * (id div 2)) AS gpsrecord_timestamp",
            "1.0D AS longitude", "2.0D AS latitude", "int(id % 2 + 1) AS _r", "2 AS _k",
        )
        best = representative_pair_of_members(members)
        (row,) = best.collect()
        assert (row.objectid_t1, row.noted_datetime_t1) == (1, row.noted_datetime_t2)
        assert 1152 <= _shuffled_rows(best) < 1.25 * 1152
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
