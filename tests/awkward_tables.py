"""Small random tables with low-cardinality values, so that ties, nulls, duplicates and key collisions are common.

All data is synthetic, including the deliberately malformed request bodies and lines.
"""

import hashlib
import json
import random
from datetime import UTC, datetime, timedelta

from tests.support import (
    timestamp_at,
    body,
    make_log_entry,
    make_status_event,
    make_feed_line,
    make_statement_line,
    order,
    make_request,
)

MAX_AMOUNT = "999999999999999.9999"
AMOUNTS = ["10", "10", "10", "10", "10", "5", "5", "20", "0.0001", MAX_AMOUNT]
MERCHANTS = [
    "M-1",
    "M-1",
    "M-1 ",
    "m-1",
    "M-LOADTEST",
    "M-LOADTEST",
    "M-WARMUP",
    'M-"é"\\🛒',
]
STATUSES = ["INIT", "PROCESSING", "SUCCESS", "SUCCESS", "SUCCESS", "FAILED"]

# Local midnights around 10 March 2024, a 23-hour day in Toronto because of the DST transition.
LOCAL_MIDNIGHTS = [
    datetime(2024, 3, day, hour, tzinfo=UTC)
    for day, hour in [(8, 5), (9, 5), (10, 5), (11, 4), (12, 4)]
]
OFFSET_SECONDS = [-120, -0.000001, 0, 0, 30, 60, 120.000001, 7200]

REQUEST_BODIES = [
    body(),
    body(),
    body(amount="10.0"),
    body(amount="1E+1"),
    body(amount="11"),
    body(currency="USD"),
    body("M-2"),
    body("M-3", MAX_AMOUNT),
    body("M-LOADTEST"),
    body("M-WARMUP"),
    '{ "currency": "CAD", "amount": 10.500, "tip": {"amount": 1}, "merchantId": "M-\\u00e9\\t" }',
    body(" ", "-1.00001", "cad"),
    body("M" * 65),
    body(amount="0"),
    body(currency=""),
    '{"merchantId":"M-1"}',
    body()[:-1],
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        return choice(LOCAL_MIDNIGHTS) + timedelta(seconds=choice(OFFSET_SECONDS))

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 10
        return rng.sample(rows, len(rows))

    def random_channel_ref() -> str:
        return f"CH_{rng.randrange(choice([8, 70, 70]))}"

    def random_money() -> dict:
        return {"currency": choice(["CAD"] * 6 + ["USD"]), "amount": choice(AMOUNTS)}

    def random_order_no() -> str | None:
        return choice(
            [None, "PO_X"]
            + [f"PO_{choice(order_ids[:3])}"] * 4
            + [f"PO_{choice(order_ids)}"] * 14
        )

    order_ids = rng.sample(range(1, 230), 200)
    orders = []
    for order_id in order_ids:
        malformed_ref = choice(["ab", "AB ", "ABC", "AAB", "ÉB", " "])
        ref = choice(
            [None, "", "PENDING", malformed_ref, f"X{order_id}"]
            + [random_channel_ref()] * 6
        )
        created_at = random_timestamp()
        overrides = {
            "merchant_id": choice(MERCHANTS),
            "status": choice(STATUSES),
            "channel_ref": ref,
            **random_money(),
        }
        orders.append(
            order(
                order_id,
                created_at=created_at,
                updated_at=choice([created_at, random_timestamp()]),
                **overrides,
            )
        )

    lines = []
    for line_id in rng.sample(range(1, 300), 220):
        ref = choice(
            [
                None,
                "",
                "PENDING",
                choice([" Ab", "BA", "B", "ABCD", "éB", f"x{choice(order_ids)}"]),
            ]
            + [random_channel_ref()] * 6
        )
        days = rng.randrange(6, 14)
        overrides = {
            **random_money(),
            **choice([{}] * 9 + [{"amount": "-10"}]),
            "status": choice(["SUCCESS"] * 4 + ["FAILED"]),
        }
        delivered_at = timestamp_at(
            choice([-7200, -7200, -3600, -3599.999999, 0, 1]), days + 1
        )
        lines.append(
            make_statement_line(
                line_id, ref, days=days, delivered_at=delivered_at, **overrides
            )
        )

    edge_case_overrides = [{column: None} for column in orders[0]] + [
        {"currency": "cad"},
        {"currency": "CAD\n"},
        {"status": "S" * 17},
        {"merchant_id": "🛒" * 64},
        {"merchant_id": "M" * 65},
        {"amount": 0},
        {"created_at": random_timestamp()},
    ]
    staged_orders = []
    for _ in range(200):
        new_order = order(
            rng.randrange(300, 360),
            order_no=choice(
                [f"PO_{rng.randrange(300, 380)}"] * 5 + [random_order_no()]
            ),
        )
        status_update = {
            "status": choice(STATUSES),
            "updated_at": choice(LOCAL_MIDNIGHTS),
        }
        staged_orders.append(
            {
                **choice([choice(orders[:50]), new_order]),
                **status_update,
                **choice([{}, {}, choice(edge_case_overrides)]),
            }
        )

    requests = []
    for request_id in rng.sample(range(1, 1000), 400):
        key = choice(
            [
                None,
                "",
                "herd",
                "herd",
                "HERD",
                f"key-{rng.randrange(40)}",
                f"key-{rng.randrange(40)}",
            ]
        )
        received_at = choice(
            [
                random_timestamp(),
                LOCAL_MIDNIGHTS[2] + timedelta(seconds=rng.randrange(-8, 8) * 30),
            ]
        )
        completed_at = choice(
            [
                None,
                *(
                    received_at + timedelta(seconds=duration)
                    for duration in (-1, 0, 30, 30, 60, 4000)
                ),
            ]
        )
        requests.append(
            make_request(
                request_id,
                key,
                body=choice(REQUEST_BODIES),
                received_at=received_at,
                completed_at=completed_at,
            )
        )

    ledger = []
    for key in [f"key-{i}" for i in range(0, 44, 2)] + [choice(["", "herd"])]:
        winner = choice(
            [row for row in requests if row["idempotency_key"] == key]
            + [make_request(5000)]
        )
        order_no = random_order_no() or "PO_X"
        response = json.dumps(
            {"orderNo": choice([order_no, order_no, order_no, "PO_X", 7])}
        )
        ledger.append(
            {
                **winner,
                "idempotency_key": key,
                "request_hash": hashlib.sha256(
                    choice([b"M-1|10.0000|CAD"] * 3 + [b"other"])
                ).hexdigest(),
                "order_no": order_no,
                "response_body": choice(
                    [response, response, response[:-1], response + "x"]
                ),
            }
        )

    events = [
        make_status_event(
            event_id,
            random_order_no(),
            choice(STATUSES + ["PROCESSING"] * 3 + [None, "success"]),
            0,
        )
        | {
            "event_at": random_timestamp(),
            "channel_ref": choice(
                [None] * 8 + [random_channel_ref(), f"X{choice(order_ids)}"]
            ),
        }
        for event_id in rng.sample(range(1, 2000), 700)
    ]
    lookups = [
        {
            "lookup_id": lookup_id,
            "order_no": random_order_no(),
            "asked_at": random_timestamp(),
        }
        for lookup_id in range(200)
    ]

    request_log = [
        make_log_entry(
            request_id,
            choice([201] * 12 + [200, 409, 422, 400, 399, 0, 500]),
            choice([None, 0.0, 60000.0, rng.random()]),
        )
        | {
            "phase": choice([None, "live", "live", "herd", "warmup"]),
            "run_id": choice([None, f"run-{rng.randrange(12)}"]),
        }
        | {"logged_at": random_timestamp()}
        for request_id in range(500)
    ]

    feed = []
    for feed_id in range(150):
        fields = {
            name: str(value or "")
            for name, value in choice(lines[:60]).items()
            if name != "delivered_at"
        }
        fields |= choice(
            [
                {},
                {"amount": "7.5"},
                {"statement_date": "2024-03-20"},
                {"line_id": str(rng.randrange(900, 905))},
            ]
            * 3
            + [{"line_id": "-1"}, {"amount": "1,5"}, {"currency": ""}, {"status": "x"}]
            + [{"statement_date": "2024-02-30"}, {"channel_ref": 'a,"b"'}]
        )
        quoted_csv = ",".join(
            '"' + value.replace('"', '""') + '"' for value in fields.values()
        )
        text = choice(
            [",".join(fields.values()), quoted_csv, json.dumps(fields)] * 4
            + [",".join(fields), "", quoted_csv[:-1]]
        )
        file_name = "a.jsonl" if text.startswith("{") else "b.csv"
        feed.append(
            make_feed_line(
                feed_id, text + choice(["", "\r"]), file_name, days=rng.randrange(9, 13)
            )
        )

    metrics = []
    for sample_id in range(200):
        tags = {
            "status": choice(["201", "201", "200", "409", "422", "0", 201, "2011"]),
            "phase": choice(["herd", None]),
        }
        data = {
            "value": choice([1, 15.2, 1e-7, rng.random(), "3", None]),
            "tags": choice([tags] * 9 + [None, 5]),
        }
        text = json.dumps(
            {
                "type": "Point",
                "metric": choice(["http_req_duration"] * 5 + ["http_reqs"]),
                "data": data,
            }
        )
        metrics.append(
            {
                "sample_id": sample_id,
                "run_id": choice("ab"),
                "raw_line": choice([text] * 9 + [text[:50], ""]),
            }
        )

    return {
        "payment_request": add_duplicates(requests),
        "payment_order": orders,
        "staged_order": add_duplicates(staged_orders),
        "idempotency_record": ledger,
        "status_event": add_duplicates(events),
        "channel_statement": lines,
        "statement_feed": feed,
        "order_lookup": lookups,
        "request_log": add_duplicates(request_log),
        "load_metric": metrics,
    }
