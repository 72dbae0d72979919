from bazaar.sources.jdbc import SHOP_TABLES, conform


def test_database_columns_map_to_declared_schemas(spark):
    # Rows shaped like the database's order table; the values are made up.
    raw = spark.createDataFrame(
        [(7, "386.20", "COMPLETE", "2025-01-01 10:00:00", "a@b.cd")],
        "id int, totalPrice string, status string, timestamp string, user string",
    )
    ours, columns = SHOP_TABLES["orders"]
    df = conform(raw, ours, columns)
    assert df.schema.simpleString() == (
        "struct<order_id:bigint,total_price:decimal(10,2),status:string,created_at:timestamp_ntz,email:string>"
    )
    row = df.first()
    assert row["order_id"] == 7 and str(row["total_price"]) == "386.20"
