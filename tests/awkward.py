"""Synthetic tables of edge-case values that commonly break queries.

All data, including the malformed log lines, is generated for the tests.
"""

import json
from datetime import datetime, timedelta, timezone
from math import inf, nan
from random import Random

from tailgauge.functions.clock import EPOCH
from tailgauge.periods import (
    BASELINE_END,
    CHANGE_POINT,
    TRAINING_END,
    WEEK_END,
    WEEK_START,
)
from tailgauge.schema import REQUEST_COLUMNS, TABLE_SCHEMAS
from tests.support import Rows, after

SERVICES = (
    ["maps"] * 6 + ["mail"] * 4 + ["pay"] * 3 + ["MAPS", "maps ", "", "ｚ", "🌿", None]
)
REGIONS = ["north"] * 4 + ["south"] * 3 + ["east", "North", "", None]
USERS = ["user_1"] * 6 + [f"user_{n}" for n in range(2, 9)] + ["", None]
ENDPOINTS = ["/a"] * 12 + [
    "/b",
    "/A/",
    "//a",
    "a",
    "",
    "/",
    "?only=query",
    "/a/17/b/0",
    "/a/17x",
    "/a/٣",
    "/É?q=é/1#top",
    "/a#x?y",
    "/a/0A1B2C3D-0000-4000-8000-00000000000F",
    None,
]
LATENCIES = [
    0.25,
    0.99,
    1.0,
    7.99,
    8.0,
    10.01,
    10.02,
    999.01,
    1000.0,
    15000.0,
    60000.0,
    9e6,
]
BAD_LATENCIES = [0.0, -1.0, nan, inf, -inf, None]
SCORES = [0.0, 0.1, 0.3, 0.7, 0.8999999999999999, 0.9, 1.0]
BAD_SCORES = [-0.1, 1.1, nan, None]
STATUSES = [200] * 6 + [201, 0, 302, 399, 400, 404, 499, 500, 503, 599, 600, 999, None]
GAPS = [
    0,
    0,
    1e-6,
    0.5,
    1,
    1,
    59,
    59.999999,
    60,
    60.000001,
    61,
    900,
    1799,
    1800,
    1801,
    3600,
]
ANCHOR_TIMESTAMPS = [
    WEEK_START,
    BASELINE_END,
    CHANGE_POINT,
    TRAINING_END,
    WEEK_END,
    EPOCH,
    datetime(2025, 3, 9, 5, tzinfo=timezone.utc),
]


def generate_edge_case_rows(seed: int) -> dict[str, Rows]:
    """Generate rows for every table, keyed by table name."""
    rng = Random(seed)
    requests = _requests(rng)
    return {
        "requests": requests,
        "request_lines": _generate_lines(rng, requests),
        "request_changes": _generate_changes(rng, requests),
        "proxy_log": _generate_proxy_entries(rng, requests),
        **{
            name: [dict(zip(TABLE_SCHEMAS[name].names, row)) for row in rows]
            for name, rows in _CATALOGUES.items()
        },
    }


_CATALOGUES = {
    "service_profiles": [
        ("maps", 5.0, 3.0, 0.5),
        ("mail", 3.0, nan, 0.5),
        ("pay", 2.0, 4.0, 0.0),
        ("idle", 0.0, None, None),
        ("", nan, 1.0, inf),
    ],
    "service_endpoints": [
        ("maps", "/a"),
        ("maps", "/a"),
        ("maps", "/A/{id}/b/{id}"),
        ("mail", "/never"),
        ("idle", ""),
    ],
    "service_targets": [
        (1, "maps", after(days=-9), 1000.0, 25.0),
        (5, "maps", CHANGE_POINT, 8.0, 50.0),
        (4, "maps", CHANGE_POINT, 1.0, 1.0),
        (2, "maps", after(days=4, minutes=30), nan, 100.0),
        (3, "maps", after(days=30), 5.0, nan),
        (6, "mail", BASELINE_END, None, 2.5),
        (7, "mail", TRAINING_END, inf, 0.0),
        (8, "", EPOCH, 10.01, 101.0),
    ],
    "deploy_regions": [("north", 330), ("south", -570), ("east", None), ("west", 60)],
}


def _generate_request(rng: Random, timestamp: datetime) -> dict:
    latency = rng.choice([rng.choice(LATENCIES), round(rng.lognormvariate(3, 1), 2)])
    score = rng.choice([rng.choice(SCORES), round(rng.random(), 4)])
    return {
        "request_id": rng.choice(
            [f"id-{rng.randrange(4000)}"] * 20 + ["ID-7 ", "", None]
        ),
        "timestamp": timestamp if rng.random() > 0.02 else None,
        "service_name": rng.choice(SERVICES),
        "endpoint": rng.choice(ENDPOINTS),
        "latency_ms": latency if rng.random() > 0.04 else rng.choice(BAD_LATENCIES),
        "status_code": rng.choice(STATUSES),
        "is_success": rng.choice([True] * 6 + [False] * 4 + [None]),
        "relevance_score": score if rng.random() > 0.04 else rng.choice(BAD_SCORES),
        "region": rng.choice(REGIONS),
        "user_id": rng.choice(USERS),
    }


def _requests(rng: Random) -> Rows:
    """Generate background traffic, bursts around boundary timestamps, and duplicate rows."""
    timestamps = [after(days=3, minutes=rng.randrange(40 * 60)) for _ in range(1500)]
    requests = [_generate_request(rng, timestamp) for timestamp in timestamps]
    for anchor in ANCHOR_TIMESTAMPS * 30:
        timestamp = anchor - timedelta(seconds=rng.choice(GAPS))
        template = _generate_request(rng, timestamp)
        shared_fields = {
            name: template[name] for name in ("user_id", "service_name", "endpoint")
        }
        for _ in range(rng.randrange(1, 16)):
            requests.append(_generate_request(rng, timestamp) | shared_fields)
            timestamp += timedelta(seconds=rng.choice(GAPS))
    requests += rng.sample(requests, 200) + [requests[-1]] * 300
    rng.shuffle(requests)
    return requests


def _generate_payload(rng: Random, request: dict) -> str | None:
    fields = {name: value for name, value in request.items() if rng.random() > 0.02}
    for name, value in fields.items():
        if isinstance(value, datetime):
            zone = timezone(timedelta(minutes=rng.choice([0, 330, -480])))
            iso_strings = [
                value.astimezone(zone).isoformat().replace("+00:00", "Z")
            ] * 20
            fields[name] = rng.choice([*iso_strings, "unset", "2025-02-03T10:00:00"])
        elif isinstance(value, float) and not -inf < value < inf:
            fields[name] = json.dumps(value)
        elif type(value) in (int, float):
            fields[name] = rng.choice([value] * 20 + [str(value), str(value), "n/a"])
    fields["extra"] = {"status_code": 500, "timestamp": "2001-01-01T00:00:00Z"}
    pairs = rng.sample(list(fields.items()), len(fields))
    text = json.dumps(dict(pairs), ensure_ascii=rng.random() < 0.5)
    malformed = [
        None,
        "",
        "null",
        "[]",
        f"[{text}]",
        text[:-1],
        text + text,
        text + " x",
    ]
    return text if rng.random() > 0.08 else rng.choice(malformed)


def _generate_lines(rng: Random, requests: Rows) -> Rows:
    lines = []
    for line_id, request in enumerate(rng.choices(requests, k=900)):
        hour = (request["timestamp"] or WEEK_START).replace(
            minute=0, second=0, microsecond=0
        )
        delay = timedelta(
            seconds=rng.choice([0, 1800, 3600, 10799.999999, 10800, 90000])
        )
        lines.append(
            {
                "line_id": line_id,
                "received_at": hour + delay,
                "collector": rng.choice(["one", "two", ""]),
                "payload": _generate_payload(rng, request),
            }
        )
    return lines


def _generate_changes(rng: Random, requests: Rows) -> Rows:
    changes = []
    request_ids = [request["request_id"] for request in rng.sample(requests, 150)]
    for change_id in rng.sample(range(1000), 400):
        is_deleted = rng.random() < 0.35
        timestamp = rng.choice(ANCHOR_TIMESTAMPS) + timedelta(
            hours=rng.randrange(-2, 3)
        )
        row = (
            dict.fromkeys(REQUEST_COLUMNS)
            if is_deleted
            else _generate_request(rng, timestamp)
        )
        row["request_id"] = rng.choice([*request_ids, "new-1", "new-2", None])
        changed_at = after(days=4, hours=rng.randrange(48))
        changes.append(
            {"change_id": change_id, "changed_at": changed_at, "is_deleted": is_deleted}
        )
        changes[-1].update(row)
    return changes + rng.sample(changes, 30)


def _generate_proxy_entries(rng: Random, requests: Rows) -> Rows:
    def format_with_noise(value: object) -> str | None:
        text = "-" if value is None else str(value)
        noisy_variants = [f" {text} ", text.upper(), f"{text}\n", "", "0,5", None]
        return rng.choice([text] * 12 + noisy_variants)

    entries = []
    for entry_id, request in enumerate(rng.choices(requests, k=500)):
        start_ms = ((request["timestamp"] or WEEK_START) - EPOCH) // timedelta(
            milliseconds=1
        )
        skew_ms = rng.choice(
            [0, 0, -1, 60000, -60000, 60001, -60001, 4 * 10**14, -(2**62)]
        )
        entries.append(
            {
                "entry_id": entry_id,
                "request_ref": format_with_noise(
                    rng.choice([request["request_id"]] * 9 + ["lost"])
                ),
                "started_ms": start_ms + skew_ms if rng.random() > 0.03 else None,
                "upstream": format_with_noise(request["service_name"]),
                "url_path": format_with_noise(request["endpoint"]),
                "duration_us": format_with_noise(
                    rng.choice([0, 1500, 10**15 - 1, 10**15, -5, "007"])
                ),
                "http_status": format_with_noise(
                    rng.choice([request["status_code"]] * 9 + [10**9])
                ),
                "score_text": format_with_noise(
                    rng.choice([request["relevance_score"], ".5", "1.", "1e0"])
                ),
                "site_name": format_with_noise(request["region"]),
                "caller": format_with_noise(request["user_id"]),
            }
        )
    return entries
