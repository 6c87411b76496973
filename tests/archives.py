"""Small hand-written test archives. All data is synthetic, including the corrupt lines and contact details."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tierhouse.sources.feeds import FEEDS, LOAD_DATE

D1, D2, D3, D4 = (date(2024, 3, day) for day in (10, 11, 12, 13))

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_archive(output_dir: Path, **rows_by_feed: list[tuple]) -> str:
    """Write each feed as Parquet. The last field of each row is its load date; omitted feeds are written empty."""
    for feed, columns in FEEDS.items():
        schema = pa.schema(
            [
                (name, ARROW_TYPES[dtype])
                for name, dtype in {**columns, LOAD_DATE: "date"}.items()
            ]
        )
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_feed.get(feed, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{feed}.parquet"
        )
    return str(output_dir)


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Return rows for every feed, covering nulls, duplicates, ties, corrections and malformed input."""
    return {
        "marca": BRANDS,
        "produto": PRODUCTS,
        "meta": TARGETS,
        "pedido": ORDERS,
        "pedido_item": ORDER_LINES,
        "csv_lines": [
            (file_name, line_no, entity, text, load_date)
            for (file_name, entity, load_date), lines in STORE_FILES.items()
            for line_no, text in enumerate(lines, start=1)
            if text is not None
        ],
        "api_responses": [
            make_api_call_row(request_id, *values)
            for request_id, values in enumerate(API_CALLS)
        ],
        "api_customers": CUSTOMERS,
        "api_orders": SERVICE_ORDERS,
    }


def make_api_call_row(
    request_id: int,
    load_date: date,
    endpoint: str,
    offset: int,
    attempt: int,
    status: int,
    body: str,
) -> tuple:
    """Build an API call log row. Every fifth row arrives late, two days after the request."""
    base_time = datetime.combine(load_date, time(1), UTC) + timedelta(
        seconds=150 * request_id
    )
    requested_at = base_time - timedelta(days=2 if request_id % 5 == 4 else 0)
    return (
        request_id,
        endpoint,
        offset,
        attempt,
        requested_at,
        status,
        10 * request_id + 1,
        body,
        load_date,
    )


BRANDS = [
    (1, "Alfa", D1),
    (1, "Alfa Sport", D2),
    (1, "Alfa", D4),
    (2, 'Beta, "Ltda" ', D1),
    (2, None, D1),
    (9, "", D1),
    (10, "Ápice\nSul", D2),
    (10, "Zeta", D2),
    (None, "Sem id", D1),
    (None, None, D2),
]

PRODUCTS = [
    (10, 1, "Tênis 🙂", "calcados", D1),
    (10, 2, "Tênis 🙂", "calcados", D2),
    (10, 1, "Tênis 🙂", "calcados", D3),
    (10, 1, "Tênis 🙂", "calcados", D4),
    (11, 2, "Camisa \\ azul\r\nM", "vestuario", D1),
    (11, 2, "Camisa \\ azul\r\nM", "vestuario", D1),
    (11, None, None, None, D4),
    (12, 9, "Bola", "", D1),
    (12, 10, "Bola", " Futebol", D1),
    (13, 77, "Rede", None, D3),
    (13, 77, "Rede", None, D3),
    (14, 1, "Meia \uffff", "vestuario", D1),
    (14, 1, "Meia 🙂", "vestuario", D1),
    (15, 2, "Bota", "CALCADOS", D2),
    (None, 1, "Sem id", "calcados", D1),
    (None, None, None, None, D2),
]

TARGETS = [
    (2024, 3, 1, 1000.0, D1),
    (2024, 3, 1, 900.0, D2),
    (2024, 3, 1, None, D2),
    (2024, 3, 2, 0.0, D1),
    (2023, 10, 10, 50.0, D1),
    (2024, 13, 1, 5.0, D1),
    (2024, None, 1, 10.0, D1),
    (None, 2, 1, 20.0, D3),
    (2024, 2, None, 30.0, D1),
    (2024, 2, 55, None, D4),
]

ORDERS = [
    (100, date(2024, 3, 5), "SP", 350.0, D1),
    (100, date(2024, 3, 5), "SP", 350.0, D2),
    (101, date(2023, 10, 31), "RJ", 80.0, D1),
    (101, date(2023, 11, 1), "rj ", 80.125, D3),
    (102, date(2024, 1, 1), "MG", 0.0, D1),
    (102, None, None, None, D4),
    (103, date(2024, 2, 29), "BA", 30.0, D1),
    (103, date(2024, 2, 1), "SP", 99.0, D1),
    (104, date(2024, 2, 1), "", -5.0, D2),
    (105, date(2023, 3, 31), "SP", 20.0, D1),
    (105, date(2023, 3, 31), "SP", -20.0, D2),
    (105, date(2023, 3, 31), "SP", -20.0, D2),
    (106, date(2024, 3, 11), "SP", None, D4),
    (107, date(2099, 12, 31), None, 1e7, D3),
    (108, None, "SP", 7.0, D1),
    (108, date(1970, 1, 1), "SP", 7.0, D2),
    (109, date(2024, 2, 29), "sp ", 3.0, D3),
    (2**40, date(2024, 3, 12), "SP", 12.5, D4),
    (None, date(2024, 2, 2), "SP", 1.0, D1),
    (None, None, None, None, D2),
    (None, date(2024, 2, 3), "PR", 2.0, D4),
]

ORDER_LINES = [
    (100, 10, 250.0, 1, "N", D1),
    (100, 11, 50.0, 2, "S", D1),
    (100, 10, 250.0, 1, "N", D2),
    (100, 10, 250.0, 1, "N", D2),
    (101, 12, 80.0, 1, "n", D1),
    (101, 12, 80.0, None, "s", D1),
    (103, 98, 10.0, 1, None, D1),
    (103, 99, 20.0, 1, "?", D1),
    (103, 13, 0.125, -1, "N", D2),
    (104, 10, 2.5, 3, "", D1),
    (104, None, None, None, None, D3),
    (105, 10, 25000.0, 0, "N", D1),
    (105, 14, 20.0, 1, "N", D1),
    (106, 14, 1000.0, 1, "N", D1),
    (2**40, 14, 12.5, 1, "s", D4),
    (None, 10, 250.0, 1, "N", D1),
    (None, None, 1.0, 1, "N", D1),
    (None, None, 2.0, 1, "N", D2),
    *[
        (order, product, 250.0, 1, "N", D1)
        for order in range(990, 995)
        for product in (9, 10, 11, 12, 100)
    ],
]

STORE_FILES = {
    ("a/pedido.csv", "pedido", D1): [
        "\ufeffid,data,sgl_uf_entrega,vlr_total",
        "007,2024-03-05,SP,1.5e2",
        '"-8","2024-02-29"," s,""p"" ","+3"',
        ',"",,',
        "",
        "id,data,sgl_uf_entrega,vlr_total",
        "1,2023-02-30,SP,1",
        "1,2024-3-5,SP,1",
        "9223372036854775807,2024-03-05,SP,1",
        "9223372036854775808,2024-03-05,SP,1",
        " 1,2024-03-05,SP,1",
        "1,2024-03-05,SP,NaN",
        '1,2024-03-05,"SP,1',
        '1,2024-03-05,S"P,1',
        '1,2024-03-05,"SP"x,1',
        "1;2024-03-05;SP;1",
        "1,2024-03-05,SP,1,",
    ],
    ("b/pedido.csv", "pedido", D2): [
        '"id",data,,vlr_total',
        "1,2024-03-05,,2",
        "2,2024-03-06,,2.5",
        "x,y",
    ],
    ("c/pedido.csv", "pedido", D2): ['id,"data', "1,2"],
    ("d/pedido.csv", "pedido", D3): [None, "1,2024-03-05,SP,1"],
    ("a/produto.csv", "produto", D1): [
        "id,id_marca,nome,categoria",
        '01,2,"Tênis, ""novo"" \\",calcados ',
        '01,2,"Tênis, ""novo"" \\",calcados ',
        ',,"' + 'longo,""' * 5000 + '",',
    ],
    ("b/produto.csv", "produto", D2): [
        "id,id_marca,nome,categoria",
        "1,2,Bola,futebol",
        "",
        "1,x,Bola,futebol",
    ],
    ("c/produto.csv", "produto", D3): ["id,id_marca,nome,categoria"],
    ("a/item.csv", "pedido_item", D1): [
        "a,b,c,d,e",
        "01,2,3.5,-1,N",
        '1,2,"3,5",1,N',
        "1,2,3,1.0,N",
        ",,,,",
    ],
    ("b/item.csv", "pedido_item", D4): ["a,b,c,d,e", "1,2,3,4", '"1","2","3","4","S"'],
}

API_CALLS = [
    (D1, "customers", 0, 1, None, None),
    (D1, "customers", 0, 2, 200, '[{"id":1,"name":"Ana"},{"id":2'),
    (
        D1,
        "customers",
        0,
        3,
        200,
        """ [{"id":1,"name":"Jo\\u00e3o","birth_date":"n/a","fax":null,"address":{"uf":"SP","city":"X"},"points":1},
             {"address":{"city":"X","uf":"SP"},"name":"João","id":1,"birth_date":"sem data","points":1},
             null, 7, "{\\"id\\":9}", [{"id":9}],
             {"id":2,"name":"","active":true,"birth_date":"1990-01-31","tags":["a","b"],"points":2.5},
             {"id":2,"name":"","active":true,"birth_date":"1990-01-31T00:00:00Z","tags":["a","b"],"points":"2.5"}]""",
    ),
    (
        D1,
        "customers",
        3,
        1,
        200,
        '{"id":"3","name":4,"active":"yes","address":{"uf":5},"tags":"a","birth_date":5}',
    ),
    (D1, "customers", 3, 2, 200, '{"id":99}'),
    (D1, "customers", 9, 1, 304, '{"data":null}'),
    (
        D1,
        "orders",
        0,
        1,
        200,
        '{"data":{"id":1,"customer_id":1,"total":10,"status":"completed","Data":1}}',
    ),
    (
        D1,
        "orders",
        1,
        2,
        200,
        '{"next":2,"data":[{"id":2,"customer_id":1,"total":0.5,"order_date":"2024-03-10 02:30:00"}]}',
    ),
    (D2, "customers", 0, 1, 200, "[]"),
    (D2, "orders", 0, 1, 500, '{"error":"made up"}'),
    (D2, "orders", 0, 2, 200, '[{"id":1}] and more'),
    (
        D2,
        "orders",
        0,
        3,
        200,
        '[{"id":1.5,"total":-1},{"total":"abc"},{},{"id":null,"note":null}]',
    ),
    (
        D3,
        "customers",
        0,
        1,
        200,
        '[{"id":5,"name":null,"tags":[],"address":{},"a.b":1.0,"customer_id":8}]',
    ),
    (D3, "orders", 0, 1, 200, '"text"'),
    (D3, "orders", 0, 2, 200, ""),
    (D3, "orders", 0, 3, 503, "<html>made up</html>"),
    (D3, "orders", 0, 4, 200, '[{"id":3,"Delivery_Time":"2024-03-15T12:00:00-03:00"}]'),
    (D3, "orders", 5, 4, 200, '[{"id":4}]'),
    (
        D4,
        "orders",
        0,
        1,
        200,
        '[{"id":6,"ID":7,"customer_id":2,"total":1e2,"order_date":"2024-03-09T23:00:00-03:00"}]',
    ),
]


def _make_customer_row(
    customer_id,
    load_date,
    name="Nome",
    email=None,
    phone=None,
    created_at="2024-01-02",
    **overrides,
) -> tuple:
    values = {
        "active": True,
        "birth_date": None,
        "last_login_time": None,
        "updated_by": None,
        "fax": None,
    } | overrides
    active, *rest = values.values()
    return customer_id, name, email, phone, active, created_at, *rest, load_date


CUSTOMERS = [
    _make_customer_row(
        "1", D1, "Ana", " ANA@a.example ", birth_date="n/a", updated_by="app"
    ),
    _make_customer_row(
        "1", D1, "Ana", " ANA@a.example ", birth_date="2023-02-30", updated_by="loja"
    ),
    _make_customer_row(
        "10", D1, "", "ana@a.example", "+00 (11) 0000-0001", "2024-01-01"
    ),
    _make_customer_row("2", D1, None, "", "001100000001", "2023-12-31T22:00:00-03:00"),
    _make_customer_row(
        "3", D1, "🙂", "", "sem número", "2024-01-01 00:00:01", active=None
    ),
    _make_customer_row("x 4", D1, "Bia", "ÉVA@a.example", "n/a", "31/12/2023"),
    _make_customer_row(
        "5",
        D1,
        "Eva",
        "éva@a.example",
        None,
        "2024-02-29T24:00:00Z",
        last_login_time="1700000000",
    ),
    _make_customer_row(None, D1, "Sem id", "ana@a.example"),
    _make_customer_row(
        "6", D2, "Caio", "001100000001", None, "2023-11-30T23:59:59Z", fax="NaN"
    ),
    _make_customer_row(
        "2", D2, "Duda", None, None, "2023-12-31T22:00:00-03:00", active=False
    ),
    *[
        _make_customer_row(f"{number}", D3, email="sem@email.example")
        for number in range(100, 121)
    ],
    *[
        _make_customer_row(f"{number}", D4, None, phone="0000")
        for number in range(200, 220)
    ],
]

SERVICE_ORDERS = [
    (
        "1",
        "1",
        "10.5",
        "completed",
        "2024-01-31T22:00:00-03:00",
        "2024-02-02",
        None,
        None,
        D1,
    ),
    ("1", "1", "11", "pending", "2024-01-31", "2024-02-01T23:59:59Z", None, None, D3),
    ("2", "1", "0", "completed", "2024-03-13 23:30:00", "n/a", "", None, D1),
    ("2", "1", "0", "completed", "2024-03-13T23:30:00Z", "sem data", "", None, D4),
    ("3", None, "5", "completed", None, None, None, None, D1),
    ("4", "2", "-1", "completed", "2023-12-01", "2024-01-01", None, "nota", D1),
    (
        "4",
        "2",
        "abc",
        "Completed",
        "2023-12-01",
        "2024-01-01T00:00:00Z",
        None,
        None,
        D1,
    ),
    (
        "5",
        "6",
        "+1.5e2",
        "completed",
        "2023-11-30",
        "2024-03-10T02:30:00",
        "CUPOM",
        None,
        D2,
    ),
    ("6", "404", "7", "completed", "2024-02-01", None, None, None, D2),
    ("7", "10", "NaN", "completed", "2023-12-31", None, None, None, D3),
    ("8", "10", "1,5", " completed", "1700000000", None, None, None, D3),
    ("9", "10", "2\n", "completed", "2024-01-01\n", None, None, None, D3),
    ("", "", "", "", "", "", "", "", D4),
    (None, "3", None, "completed", None, None, None, None, D1),
    (None, "3", None, "completed", None, None, None, None, D1),
]
