"""The analyses of the report share one layout of the orders and their lines."""

from lapsekit.operators.orders import order_values
from lapsekit.plans.report import laid_out_by_order
from lapsekit.sources.tables import SCHEMAS, Tables


def test_orders_meet_their_lines_without_another_shuffle(spark, capsys):
    empty = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    orders = spark.createDataFrame([(1, 7), (1, 7), (2, None), (3, 8)], "id long, customer_id long")
    lines = spark.createDataFrame(
        [(1, 5, 2, 3), (1, 5, 2, 3), (2, 6, 1, None), (4, 6, 1, 1), (None, 6, 1, 1)],
        "order_id long, product_id long, quantity int, unit_price int",
    )
    tables = Tables(**(empty | {"purchase_orders": orders, "order_lines": lines}))
    with laid_out_by_order(tables) as stored:
        assert stored.purchase_orders.count() == 4 and stored.order_lines.count() == 5
        values = order_values(stored.purchase_orders, stored.order_lines)
        assert {(x["id"], x["customer_id"], x["amount"]) for x in values.collect()} == {(1, 7, 12), (2, None, 0)}
        values.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
        assert any(x.name.startswith("by_order_") for x in spark.catalog.listTables())
    assert not any(x.name.startswith("by_order_") for x in spark.catalog.listTables())
