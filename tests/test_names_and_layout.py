"""Header normalisation, layout validation and column routing (no Spark jobs)."""

import pytest

from starmart.functions.headers import HeaderCollisionError, check_headers, header_collisions, normalize_name
from starmart.operators.layout import StarSpec, layout_problems, route_columns, spec_from_rows

SPEC = StarSpec.of("Sales", [("PRODUCT", ["UNITPRICE"]), ("CUSTOMER", []), ("ORDER", [])],
                   ["ORDERPRIORITY", "ORDERQUANTITY"])
COLUMNS = ["PRODUCTID", "ORDERID", "ORDERDATE", "ORDERPRIORITY", "ORDERQUANTITY", "DISCOUNT", "UNITPRICE",
           "SHIPPINGPRICE", "TOTAL", "TOTALAFTERDISCOUNT", "BOXSIZE", "SHIPPINGCOST", "BOXCOST", "DELIVERYDATE",
           "CUSTOMERID", "CUSTOMERNAME", "CUSTOMERREGION", "CUSTOMERSEGMENT", "PRODUCTNAME", "PRODUCTCATEGORY",
           "PRODUCTBASEMARGIN", "REVENUE"]


def test_normalize_name():
    assert normalize_name("Order  Date") == "ORDERDATE"
    assert normalize_name("unit_price") == "UNIT_PRICE"
    assert normalize_name("a.b") == "A.B"
    assert normalize_name("Tab\there") == "TAB\tHERE"
    assert normalize_name("straße") == "STRASSE"


def test_header_collisions():
    assert header_collisions(["Order ID", "OrderID", "x"]) == {"ORDERID": ["Order ID", "OrderID"]}
    with pytest.raises(HeaderCollisionError, match="Order ID"):
        check_headers(["Order ID", "OrderID"])


def test_standard_routing_matches_stored_column_lists():
    r = route_columns(COLUMNS, SPEC)
    assert r.fact_columns == ["PRODUCTID", "ORDERID", "ORDERPRIORITY", "ORDERQUANTITY", "DISCOUNT",
                              "SHIPPINGPRICE", "TOTAL", "TOTALAFTERDISCOUNT", "BOXSIZE", "SHIPPINGCOST",
                              "BOXCOST", "DELIVERYDATE", "CUSTOMERID", "REVENUE"]
    assert r.dim_columns["CUSTOMER"] == ["CUSTOMERID", "CUSTOMERNAME", "CUSTOMERREGION", "CUSTOMERSEGMENT"]
    assert r.dim_columns["PRODUCT"] == ["UNITPRICE", "PRODUCTID", "PRODUCTNAME", "PRODUCTCATEGORY",
                                        "PRODUCTBASEMARGIN"]
    assert r.dim_columns["ORDER"] == ["ORDERID", "ORDERDATE"]
    assert r.tables_of("PRODUCTID") == ["dim_PRODUCT", "fact_SALES"]


def test_substring_rules():
    spec = StarSpec.of("Sales", [("CUSTOMER", []), ("ORDER", [])], [])
    r = route_columns(["ORDERID", "CUSTOMERID", "REORDERLEVEL", "CUSTOMERORDERCOUNT"], spec)
    assert "REORDERLEVEL" in r.dim_columns["ORDER"]
    assert "CUSTOMERORDERCOUNT" in r.dim_columns["CUSTOMER"]
    assert "CUSTOMERORDERCOUNT" not in r.dim_columns["ORDER"]


def test_listed_and_pinned_goes_to_dimension():
    spec = StarSpec.of("Sales", [("PRODUCT", ["UNITPRICE"])], ["UNITPRICE"])
    r = route_columns(["PRODUCTID", "UNITPRICE", "X"], spec)
    assert r.dim_columns["PRODUCT"] == ["UNITPRICE", "PRODUCTID"]
    assert r.fact_columns == ["PRODUCTID", "X"]


def test_layout_problems():
    raw = ["Product ID", "ProductID", "Order ID", "Unit Price"]
    spec = StarSpec.of("Sales", [("PRODUCT", ["UNITPRICE", "ORDERID"]), ("ORDER", ["UNITPRICE"]),
                                 ("CUSTOMER", [])], ["NOPE"])
    found = {(p, c) for p, c, _ in layout_problems(raw, spec)}
    assert ("header_collision", "PRODUCTID") in found
    assert ("listed_twice", "UNITPRICE") in found
    assert ("unknown_column", "NOPE") in found
    assert ("missing_key", "CUSTOMERID") in found
    assert ("key_moved", "ORDERID") in found
    assert layout_problems([c for c in COLUMNS], SPEC) == []


def test_spec_from_rows_normalises_and_orders():
    rows = [
        {"entry_id": 3, "sheet": "Sales", "dimension": "ORDER", "position": 3, "column_name": None, "role": "dimension"},
        {"entry_id": 1, "sheet": "Sales", "dimension": "PRODUCT", "position": 1, "column_name": None, "role": "dimension"},
        {"entry_id": 4, "sheet": "Sales", "dimension": "PRODUCT", "position": 1, "column_name": "Unit Price",
         "role": "listed"},
        {"entry_id": 5, "sheet": "Sales", "dimension": None, "position": None, "column_name": "order priority",
         "role": "pinned"},
    ]
    spec = spec_from_rows(rows)
    assert spec.dimension_names == ["PRODUCT", "ORDER"]
    assert spec.dimensions[0][1] == ("UNITPRICE",)
    assert spec.pinned == ("ORDERPRIORITY",)
    assert spec.fact_table == "fact_SALES"
