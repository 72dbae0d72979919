"""Physical plan checks: filters reach the scans, scans read only needed columns,
and no batch job plans a cartesian product or evaluates Python row by row."""

import contextlib
import io

import pytest

from bazaar.plans import lifecycle, orders


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_status_filter_reaches_the_scan(spark, small_root):
    text = plan_text(orders.delivery_backlog(spark, small_root))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,CREATED)]" in text
    assert "ReadSchema: struct<order_id:bigint,status:string,email:string>" in text


def test_report_scans_only_needed_columns(spark, small_root):
    from bazaar.operators import sales as ops
    from bazaar.sources.tables import read_table

    df = ops.product_statistics(
        read_table(spark, small_root, "products"),
        read_table(spark, small_root, "order_lines"),
        read_table(spark, small_root, "shop_orders"),
    )
    text = plan_text(df)
    assert "ReadSchema: struct<order_id:bigint,status:string>" in text
    assert "ReadSchema: struct<product_id:bigint,name:string>" in text
    assert "In(status, [COMPLETE,CREATED,PENDING])" in text


def test_replay_shuffles_events_once_by_order(spark, small_root):
    """After de-duplication, the escrow join and the windows share one shuffle of the events."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(lifecycle.replayed(spark, small_root))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert text.count("Window") >= 3
    # De-duplication, then one exchange for the events and one for the escrows on the order key.
    assert text.count("hashpartitioning(") == 3
    assert text.count("hashpartitioning(_wkey") == 3


def test_only_wallets_that_may_run_short_go_through_python(spark, small_root):
    from bazaar.operators.funds import uncovered_payments
    from bazaar.sources.tables import read_table

    events, escrows, balances = (read_table(spark, small_root, name) for name in ("lifecycle_events", "escrows", "balances"))
    assert "MapIn" not in plan_text(lifecycle.apply_payments_with_funds(spark, small_root))
    rich = balances.selectExpr("wallet", "CAST(1000000000 AS BIGINT) AS balance").union(escrows.selectExpr("buyer", "CAST(1000000000 AS BIGINT)"))
    rich = rich.union(events.selectExpr("sender", "CAST(1000000000 AS BIGINT)"))
    assert uncovered_payments(events, escrows, rich).count() == 0
