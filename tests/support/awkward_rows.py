"""Edge-case rows for every rule. All names, contact details and corrupted texts are synthetic test data."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

NOW = datetime(2026, 6, 1, 12)
SPECIAL_CHARS_TEXT = ' "Quoted", back\\slash\\" \r\n line\rbreaks\n\ttab #Ёж 😀 '


def make_export_row(
    order_id, names="Cable", prices="10", quantities="1", **overrides
) -> dict:
    return {
        "order_id": order_id,
        "order_date": date(2026, 2, 3),
        "customer_name": "Ann Example",
        "customer_email": "ann@test.example",
        "customer_phone": "+999 1",
        "delivery_address": "Northtown, Main Street, 1",
        "product_names": names,
        "product_prices": prices,
        "product_quantities": quantities,
        "total_amount": Decimal(10),
        "status": "paid",
        **overrides,
    }


# (export row, expected rejection reason) pairs. The reason is None for valid rows.
EXPORT_CASES = [
    (make_export_row(1, " Cable ,Cable,  Hub", "1.005, 0.994 ,007", "002,1, 3"), None),
    (
        make_export_row(
            2, prices="9999999999.994", customer_name="Aaron", customer_phone="+999 2"
        ),
        None,
    ),
    (
        make_export_row(
            3,
            "Cable, Cable",
            "0, 0",
            "2147483647, 2147483647",
            delivery_address=", no city",
        ),
        None,
    ),
    (
        make_export_row(
            4, "Hub, Hub", "9000000000, 9000000000", "1, 1", delivery_address="no comma"
        ),
        None,
    ),
    (make_export_row(5, "Twin"), None),
    (make_export_row(5, "Twin"), None),
    (make_export_row(6), "duplicate_id"),
    (make_export_row(6, status=None), "null_field"),
    (make_export_row(None), "null_field"),
    (make_export_row(None), "null_field"),
    (make_export_row(7, "Cable, 2 m"), "uneven_lists"),
    (make_export_row(8, "", "", ""), "empty_name"),
    (make_export_row(9, "A, ", "1, 1", "1, 1"), "empty_name"),
    (make_export_row(10, prices="1."), "bad_price"),
    (make_export_row(11, prices="1\n"), "bad_price"),
    (make_export_row(12, prices="1e3"), "bad_price"),
    (make_export_row(13, prices="١٢"), "bad_price"),
    (make_export_row(14, quantities="0"), "bad_quantity"),
    (make_export_row(15, quantities="+1"), "bad_quantity"),
    (make_export_row(16, quantities="2147483648"), "bad_quantity"),
    (make_export_row(17, prices="9999999999.995"), "amount_overflow"),
    (make_export_row(18, prices="5000000000", quantities="2"), "amount_overflow"),
    (make_export_row(19, prices="9" * 50), "amount_overflow"),
    (
        make_export_row(20, total_amount=Decimal("-0.01"), status="lost"),
        "negative_total",
    ),
    (make_export_row(21, status="Paid"), "bad_status"),
]


def _make_order_line(order_date: date, **overrides) -> dict:
    return {
        "order_date": order_date,
        "order_datetime": datetime(2026, 3, 8, 2, 30),
        "order_id": 1,
        "customer_id": 1,
        "customer_name": "Ann Example",
        "customer_email": "x.CUSTOMER120@test.example",
        "region_name": "",
        "product_id": -1,
        "product_name": "Cable",
        "category": "",
        "quantity": 1,
        "price": Decimal(5),
        "line_total": Decimal(5),
        "order_status": "cancelled",
        **overrides,
    }


def _make_customer(customer_id: int, name: str, segment: str | None = None) -> dict:
    return {
        "customer_id": customer_id,
        "customer_name": name,
        "email": f"c{customer_id}@test.example",
        "phone": "",
        "segment": segment,
    }


def _make_order(
    order_id: int, customer_id: int, address: str, status: str = "new"
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_date": date(2026, 6, 1),
        "delivery_address": address,
        "status": status,
        "total_amount": Decimal(0),
    }


def _make_order_item(
    order_id: int,
    product_id: int,
    quantity: int = 1,
    price: str = "2.50",
    snapshot: str | None = None,
) -> dict:
    return {
        "order_id": order_id,
        "product_id": product_id,
        "quantity": quantity,
        "price_at_order": Decimal(price),
        "product_name_snapshot": snapshot,
    }


def _make_request(
    request_id: int, op: str, order_id=None, customer=None, status=None, basket=None
) -> dict:
    basket_items = basket and [
        item and {"product_name": item[0], "quantity": item[1]} for item in basket
    ]
    return {
        "request_id": request_id,
        "requested_at": datetime(2026, 7, 1, 23, 59, 59),
        "op": op,
        "order_id": order_id,
        "customer_email": customer and f"c{customer}@test.example",
        "new_status": status,
        "basket": basket_items,
    }


# (place-order request, expected outcome) pairs.
PLACE_ORDER_CASES = [
    (
        _make_request(
            1, "place", -101, -1, basket=[("Twin", 1), ("Free", 5), ("Twin", 2)]
        ),
        "placed",
    ),
    (
        _make_request(
            1, "place", -101, -1, basket=[("Twin", 1), ("Free", 5), ("Twin", 2)]
        ),
        "placed",
    ),
    (_make_request(2, "place", -102, -99, basket=[("Twin", 1)]), "unknown_customer"),
    (_make_request(3, "place", -102, -1, basket=[("Twin", 1)]), "bad_order_id"),
    (_make_request(4, "place", -1, -1, basket=[("Twin", 1)]), "bad_order_id"),
    (_make_request(5, "place", None, -1, basket=[("Twin", 1)]), "bad_order_id"),
    (_make_request(6, "place", -106, -3, basket=[("Twin", 1)]), "no_address"),
    (_make_request(7, "place", -107, -1, basket=[]), "bad_basket"),
    (_make_request(8, "place", -108, -1), "bad_basket"),
    (_make_request(9, "place", -109, -1, basket=[("Twin", 1), None]), "bad_basket"),
    (
        _make_request(10, "place", -110, -1, basket=[("Twin", 2), ("Twin", -1)]),
        "bad_basket",
    ),
    (_make_request(11, "place", -111, -1, basket=[("twin", 1)]), "bad_basket"),
    (
        _make_request(12, "place", -112, -1, basket=[("Twin", 1_000_000_000)]),
        "too_large",
    ),
    (
        _make_request(
            13, "place", -113, -1, basket=[("Free", 2**31 - 1), ("Free", 2**31 - 1)]
        ),
        "placed",
    ),
]


def make_product(
    product_id: int,
    title: str,
    description: str | None = None,
    tags: str | None = None,
    **overrides,
) -> dict:
    return {
        "id": product_id,
        "title": title,
        "description": description,
        "category": "cables",
        "brand": "",
        "price": Decimal(30000),
        "rating": Decimal(4),
        "reviews_count": 0,
        "in_stock": True,
        "tags": tags,
        "created_at": datetime(2026, 3, 8, 2, 30, 0, 999999),
        **overrides,
    }


_PRODUCTS = [
    make_product(-1, "Twin", price=Decimal(99), category="mice"),
    make_product(
        -2,
        "Twin",
        "",
        "{}",
        price=Decimal(10),
        created_at=datetime(1969, 12, 31, 23, 59, 58, 500000),
    ),
    make_product(-3, "Free", " \t ", "", price=Decimal(0), rating=None),
    make_product(
        -4,
        SPECIAL_CHARS_TEXT,
        SPECIAL_CHARS_TEXT,
        json.dumps(
            {"note": SPECIAL_CHARS_TEXT, "": None, "Я": [1, {"a": 2.5}]}, indent=1
        ),
    ),
    make_product(
        -5,
        "Laptop for Games",
        "<a title='gaming laptop'>x</a>",
        '{"warranty_months": 12.0}',
    ),
    make_product(
        -6,
        "GAMING<br>laptops, gaming",
        "<SCRIPT>if (a < b) phone()</script >ok<style>x",
        '{"warranty_months": 1.2e1}',
    ),
    make_product(
        -7,
        "wireless sport headphones",
        "headphones bluetooth <!-- > wireless --> a<b",
        '{"warranty_months": "12"}',
    ),
    make_product(
        -8,
        "Noise",
        "cancelling noise; noise a cancelling; noise <i>cancelled</i>",
        '{"warranty_months": [12]}',
    ),
    make_product(
        -9,
        "speaker a b portable",
        "portable a b c speaker",
        '{"case": {"warranty_months": 12, "color": "black"}}',
    ),
    make_product(
        -10, "Phone phones", "phone " * 40, '{"color": "Black", "Warranty_Months": 12}'
    ),
    make_product(-11, "Phone", "phone " * 30, '{"color": "red", "color": "black"}'),
    make_product(-12, "Phone", "phone " * 30, '{"color": "black"} trailing'),
    make_product(
        -13, "Phone", "phone " * 30, '{"color": ["black"], "warranty_months": 120}'
    ),
    make_product(
        -14,
        "Phone",
        "phone " * 20,
        '{"\\u0063olor": "bl\\u0061ck", "warranty_months": null}',
    ),
    make_product(
        -15,
        "&lt;b&gt; &amp;lt; &copy;&nbsp;1 < 2 <3 <!-- open >x",
        "İstanbul ΟΔΟΣ café 𝐱headphones x_1 4K ЁЛКИ игровые",
        '"text"',
    ),
    make_product(
        -16,
        "Wireless headphones",
        "İİ a-b c, d e f (WIRELESS) g&amp;h headphone's i j k wireless headphones",
        "12",
    ),
    make_product(-17, "x wireless", "bluetooth " + "a " * 99 + "headphones", "null"),
    make_product(-18, "<>", "</", '{"color": "black"'),
]


def make_change(
    change_id: int, op: str | None, product_id: int | None, doc=None
) -> dict:
    doc_json = doc if doc is None or isinstance(doc, str) else json.dumps(doc)
    return {
        "change_id": change_id,
        "changed_at": NOW,
        "op": op,
        "product_id": product_id,
        "doc": doc_json,
    }


# (change, expected rejection reason) pairs. The reason is None for valid changes.
CHANGE_CASES = [
    (make_change(1, None, -1), "bad_op"),
    (make_change(2, "Delete", None), "bad_op"),
    (make_change(3, "delete", None), "no_id"),
    (make_change(4, "update", -1), "bad_json"),
    (make_change(5, "update", -1, "[]"), "bad_json"),
    (make_change(6, "update", -1, '{"price": 1} {"price": 2}'), "bad_json"),
    (make_change(7, "update", -1, '{"price": 1}], 0'), "bad_json"),
    (make_change(8, "update", -1, "{'price': 1}"), "bad_json"),
    (make_change(9, "update", -1, '{"price": NaN}'), "bad_json"),
    (make_change(10, "update", -1, {"price": "1"}), "bad_value"),
    (make_change(11, "update", -1, '{"price": 9999999999.995}'), "bad_value"),
    (make_change(12, "update", -1, '{"rating": 9.995}'), "bad_value"),
    (make_change(13, "update", -1, '{"price": 1e400}'), "bad_value"),
    (make_change(14, "update", -1, {"reviews_count": 1.5}), "bad_value"),
    (make_change(15, "update", -1, {"reviews_count": 2**31}), "bad_value"),
    (make_change(16, "update", -1, {"created_at": -1}), "bad_value"),
    (make_change(17, "update", -1, {"in_stock": 2}), "bad_value"),
    (make_change(18, "update", -1, {"in_stock": "true"}), "bad_value"),
    (make_change(19, "update", -1, {"reviews_count": True}), "bad_value"),
    (make_change(20, "update", -1, {"tags": "{}"}), "bad_value"),
    (make_change(21, "insert", -50, {"title": 7}), "bad_value"),
    (make_change(22, "insert", -50, {"title": None, "Title": "x"}), "no_title"),
    (
        make_change(
            23,
            "update",
            -1,
            '{"price": "x", "price": 1.005, "rating": -9.994, "in_stock": 0, "other": {"a": 1, "a": 2}}',
        ),
        None,
    ),
    (
        make_change(
            24, "update", -1, {"price": None, "title": "ignored", "reviews_count": 1e2}
        ),
        None,
    ),
    (make_change(25, "insert", -1, {"title": "the id is taken"}), None),
    (make_change(26, "update", -51, {"price": 1}), None),
    (
        make_change(
            27,
            "insert",
            -51,
            {"title": "first gaming laptop", "tags": [], "created_at": 2**32 - 1},
        ),
        None,
    ),
    (make_change(28, "insert", -51, {"title": "second"}), None),
    (make_change(29, "delete", -5, "not looked at"), None),
    (make_change(30, "update", -5, {"rating": 1}), None),
    (make_change(31, "insert", -5, {"title": "back again", "in_stock": 1}), None),
    (make_change(32, "update", -5, {}), None),
    (make_change(33, "replace", -6, {"title": "replaced"}), None),
    (make_change(34, "delete", -6), None),
    (make_change(35, "delete", -2), None),
    (make_change(36, "insert", -2, {"title": "inserted"}), None),
    (make_change(37, "replace", -2, {"title": "Twin ", "price": 5}), None),
    (make_change(38, "insert", -2, {"title": "too late"}), None),
    (make_change(39, "replace", -3, {"title": "Free", "description": " \t "}), None),
    (make_change(37, "replace", -2, {"title": "Twin ", "price": 5}), None),
]

_SEARCH_QUERIES = [
    "",
    "a b !",
    "@title",
    "@brand phone",
    "phone @Title",
    "phone @title,",
    "PHONE, phone",
    "PHONE, phone",
    "@title phone @description phone",
    "@description\tphones @title phone",
    "gaming@title",
    "laptop @title gaming",
    "wireless a headphones",
    "headphones wireless headphone",
    "@description noise cancelling",
    "ёлки игровой",
    "nosuchword phone",
]


def _make_event(replica: str, payload: str, user_id: int = 7, month: int = 4) -> dict:
    return {
        "replica_name": replica,
        "event_time": datetime(2026, month, 1, 0, 0, 0, 1),
        "event_type": "logout",
        "user_id": user_id,
        "payload": payload,
    }


def _make_click(user_id: int, event_time: datetime) -> dict:
    return {
        "event_date": (event_time - timedelta(days=1)).date(),
        "event_time": event_time,
        "user_id": user_id,
        "session_id": "",
        "event_type": "Search",
        "page_url": "",
        "duration_ms": 2**32 - 1,
    }


def sample(
    metric: str,
    offset_seconds: float,
    value: float | None,
    labels: str | None = None,
    host: str = ' odd\t"host"',
) -> dict:
    return {
        "sampled_at": NOW + timedelta(seconds=offset_seconds),
        "host": host,
        "metric_name": metric,
        "label_set": labels,
        "metric_value": value,
    }


EDGE_CASE_ROWS = {
    "orders_raw": [row for row, _ in EXPORT_CASES],
    "orders_flat": [
        _make_order_line(date(2026, 3, 2)),
        _make_order_line(date(2026, 3, 3)),
        _make_order_line(date(2026, 3, 3)),
        _make_order_line(date(2026, 3, 4), customer_name="Another Name"),
        _make_order_line(
            date(2024, 2, 29), order_id=2, quantity=0, line_total=Decimal(0)
        ),
        _make_order_line(
            date(2026, 7, 1),
            order_id=3,
            line_total=Decimal("-7.25"),
            customer_email="customer12_@test.example",
        ),
    ],
    "shop_customers": [
        _make_customer(-1, SPECIAL_CHARS_TEXT, "vip"),
        _make_customer(-2, "", "VIP"),
        _make_customer(-3, "CUSTOMER 12 customer 12", ""),
        _make_customer(-4, "customer 1 or 12"),
        _make_customer(-5, "Customer  12"),
    ],
    "shop_orders": [
        _make_order(-1, -1, SPECIAL_CHARS_TEXT),
        _make_order(-2, -1, ""),
        _make_order(-3, -2, ""),
        _make_order(-4, -99, ", Side Street", "NEW"),
        _make_order(-5, -1, ", Side Street", "cancelled"),
    ],
    "order_items": [
        _make_order_item(-1, -1, snapshot="two\nMOUSEpads"),
        _make_order_item(-1, -2, snapshot="Twin"),
        _make_order_item(-1, -4, 0, "0"),
        _make_order_item(-2, -2, 2**31 - 1, "9999.99"),
        _make_order_item(-2, -3, -1, "-0.01", "free"),
        _make_order_item(-4, -1),
        _make_order_item(-5, -1),
        _make_order_item(-99, -99),
    ],
    "order_requests": [
        *(request for request, _ in PLACE_ORDER_CASES),
        _make_request(22, "set_status", -1, status="Paid"),
        _make_request(21, "set_status", -1, status="shipped"),
        _make_request(20, "set_status", -1, status="paid"),
        _make_request(23, "set_status", -2, status="new"),
        _make_request(24, "set_status", -99, status="paid"),
        _make_request(25, "set_status", None, status="paid"),
        _make_request(26, "set_status", -3),
        _make_request(30, "delete_customer", customer=-2),
        _make_request(31, "delete_order", -3),
        _make_request(32, "delete_order", -1),
        _make_request(33, "delete_order", -99),
        _make_request(34, "delete_customer", customer=-1),
        _make_request(35, "delete_customer"),
    ],
    "products": _PRODUCTS,
    "product_changes": [row for row, _ in reversed(CHANGE_CASES)],
    "saved_searches": [
        {"id": -n, "query_text": text, "user_id": n, "channel": "email"}
        for n, text in enumerate(_SEARCH_QUERIES, 1)
    ],
    "replica_events": [
        *(
            _make_event(replica, payload)
            for replica in ("r1", "r2")
            for payload in ("batch=", "batch=x", "batch=x", "batch=y;", " batch=z;")
        ),
        _make_event("r3", "batch=x"),
        _make_event("r3", "batch=y;", user_id=8),
        _make_event("r3", "batch=stray; a\nb", month=1),
        _make_event("odd/name *", "batch=x"),
        {**_make_event("r3", "batch=unset clock"), "event_time": datetime(1, 1, 2)},
    ],
    "clickstream": [
        *(
            _make_click(user_id, datetime(2026, 5, 1))
            for user_id in (-1, -1, -2, -3, 0, 2**63 - 1, -(2**63))
        ),
        *(
            _make_click(user_id, datetime(2026, 4, 30, 23, 59, 59))
            for user_id in (-1, -2, -3, 0, 2**63 - 1, -(2**63))
        ),
    ],
    "host_metrics": [
        *(
            sample("never_finite", 0, value)
            for value in (None, float("nan"), float("inf"), float("-inf"))
        ),
        sample("lonely", -3600, -1.5),
        sample("too_old", -3600.001, 0.0, host=""),
        *(
            sample("stored_rows", *reading)
            for reading in (
                (0, 1.0),
                (0, 3.0),
                (0.001, 2.0),
                (300.001, 9.0),
                (900, 4.0),
            )
        ),
        sample("stored_rows", 5, 100.0, labels=""),
        *(
            sample("queries_total", *reading)
            for reading in (
                (0, 1.0),
                (10, 50.0),
                (10, 60.0),
                (21, 5.0),
                (30, 5.0),
                (200, 7.0),
            )
        ),
        *(
            sample("queries_total", *reading, labels="")
            for reading in ((1, -5.0), (11, 20.0), (60, 30.0))
        ),
    ],
}
