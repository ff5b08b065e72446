"""Small tables of edge-case rows. All data is synthetic, including the malformed files."""

import json

from tests import brute_force
from tests.helpers import batch_json, event_json, utc_datetime

HOUR, DAY = 3600, 86400

# The last two IDs sort in opposite orders by UTF-16 code unit and by code point.
EDGE_CASE_IDS = [
    *[
        "",
        " ",
        "a",
        "A",
        "a ",
        "null",
        "5",
        "10",
        "9",
        'say "hi"',
        "two\nlines",
        "back\\slash",
    ],
    *[
        "x" * 3000,
        "\N{LATIN SMALL LETTER E WITH ACUTE}",
        "e\N{COMBINING ACUTE ACCENT}",
        "\x00",
    ],
    *["\N{FULLWIDTH TILDE}", "\N{MUSICAL NOTE}"],
]

# Valid event file contents, mapped to the expected event ID.
VALID_EVENT_TEXTS = {
    **{event_json(event_id): event_id for event_id in EDGE_CASE_IDS},
    '{"event_id": "\N{MUSICAL NOTE}"}': "\N{MUSICAL NOTE}",
    '{"event_id": 5}': "5",
    '{"event_id": -0}': "0",
    '{"event_id": -9223372036854775808}': "-9223372036854775808",
    '\n {\r\n\t"timestamp": "12",\n "event_id" : "a" }\n': "a",
    '{"event_id": "first", "event_id": "last"}': "last",
    '{"event_id": null, "event_id": "last"}': "last",
    '{"event\\u005fid": "escaped key"}': "escaped key",
    '{"meta": {"event_id": "inner"}, "event_id": "outer", "EVENT_ID": "loud"}': "outer",
    '{"event_id": "a", "message_id": 7, "event_type": ["view"], "timestamp": 1.0}': "a",
    '{"event_id": "a", "timestamp": 9223372036854775808, "note": "NaN, ]"}': "a",
    '{"event_id": "A", "message_id": "m", "event_type": "", "timestamp": -5}': "A",
}

# Invalid event file contents, mapped to the expected rejection reason.
INVALID_EVENT_TEXTS = {
    "": "bad_json",
    " \n": "bad_json",
    "service unavailable": "bad_json",
    '{"event_id": "a"': "bad_json",
    "{'event_id': 'a'}": "bad_json",
    '{"event_id": "a",}': "bad_json",
    '{"event_id": "a"} x': "bad_json",
    '{"event_id": "a"}]': "bad_json",
    '{"event_id": "a"}, 1': "bad_json",
    '{"event_id": "a"}\n{"event_id": "b"}': "bad_json",
    '{"event_id": "a", "value": NaN}': "bad_json",
    '{"event_id": 007}': "bad_json",
    '{"event_id": "raw\ttab"}': "bad_json",
    '\N{BYTE ORDER MARK}{"event_id": "a"}': "bad_json",
    '[{"event_id": "a"}]': "not_object",
    '"a"': "not_object",
    "5": "not_object",
    "null": "not_object",
    "{}": "no_event_id",
    '{"event_id": null}': "no_event_id",
    '{"Event_Id": "a"}': "no_event_id",
    '{"event_id": "a", "event_id": null}': "no_event_id",
    '{"event_id": 5.0}': "bad_event_id",
    '{"event_id": 1e2}': "bad_event_id",
    '{"event_id": 9223372036854775808}': "bad_event_id",
    '{"event_id": true}': "bad_event_id",
    '{"event_id": ["a"]}': "bad_event_id",
    '{"event_id": {"id": "a"}}': "bad_event_id",
}


def _topic_events():
    ids = [*EDGE_CASE_IDS, None]
    types = ["view", None, "", "View", "click"]
    times = [
        None,
        0,
        -1,
        -DAY - 1,
        HOUR,
        DAY,
        2 * DAY,
        7 * DAY,
        9 * DAY,
        10**12,
        2**63 - 1,
    ]
    message_ids = [None, "", "m1", "m2"]
    arrivals = [-0.5, 0, 2 * HOUR - 0.5, 2 * HOUR, 3 * HOUR, DAY, 30 * DAY]
    events = [
        (
            message_ids[i % 4],
            ids[i % 19],
            types[i % 5],
            times[i % 11],
            utc_datetime(arrivals[i % 7]),
        )
        for i in range(190)
    ]
    ties = [
        ("m3", event_id, "view", DAY, utc_datetime(DAY))
        for event_id in EDGE_CASE_IDS[-2:]
    ]
    return (
        events + ties + [("copy", "hot", "view", 2 * DAY, utc_datetime(2 * DAY))] * 95
    )


def _queue_files():
    texts = {
        f"f{i}.json": text
        for i, text in enumerate(
            [*VALID_EVENT_TEXTS, *INVALID_EVENT_TEXTS, *VALID_EVENT_TEXTS]
        )
    }
    ignored = [
        "a.JSON",
        "a.json.tmp",
        "a",
        "sub/a.json",
        "processed/a/b.json",
        "Processed/a.json",
    ]
    archived = [
        "processed/f0.json",
        "processed/f31.json",
        "processed/old.json",
        "processed/a.txt",
    ]
    texts |= {
        path: event_json(path)
        for path in [*ignored, *archived, ".json", " padded.json"]
    }
    texts["processed/broken.json"] = "{"
    return [
        (path, utc_datetime(i * HOUR - 0.5), text)
        for i, (path, text) in enumerate(texts.items())
    ]


def _ledger(step):
    file_names = [f"f{i}.json" for i in range(0, 70, step)]
    edge_cases = [
        "",
        " \t",
        "f0.json",
        "\tf1.json \r",
        "F5.JSON",
        "f7.js",
        "gone.json",
        "old.json",
        "a",
    ]
    return [
        (line,)
        for line in [*file_names, *edge_cases, "processed/old.json", " padded.json"]
    ]


def _batch_files():
    entries = [
        *[
            {"event_id": event_id, "count": 2}
            for event_id in [*EDGE_CASE_IDS, "a", 5, None, 5.5, ["a"]]
        ],
        *[{"event_id": "b", "count": count} for count in ["3", 3.0, None, True, 2**63]],
        *[None, 7, "a", [], {}, {"event_id": "b"}, {"Event_id": "b", "count": 1}],
    ]
    texts = {
        "batch_0.json": json.dumps(entries),
        "batch_86399.json": batch_json(a=2**40, zero=0),
        "batch_0086400.json": batch_json(a=-(2**40) - 9, c=3),
        "batch_86401.json": batch_json(c=3),
        "batch_86402.json": batch_json(c=3),
        "batch_999999999999.json": '[{"event_id": "d", "count": 1, "count": 4}]',
        "batch_1000000000000.json": batch_json(e=5),
        "batch_backfill_1.json": batch_json(A=-7),
        "batch_200000.json": "[]",
        "batch_300000.json": '{"event_id": "z", "count": 99}',
        "batch_400000.json": batch_json(z=99)[:-1],
        "batch_500000.json": batch_json(z=99) * 2,
        "batch_600000.json": "",
    }
    ignored = ["Batch_1.json", "batch-1.json", "batch_1.json.tmp", "old_batch_1.json"]
    return [*texts.items(), *[(name, batch_json(z=99)) for name in ignored]]


def _shard_sketches():
    valid = brute_force.sketch_matrix({"a": 2**33, "A": 2, "": -4})
    matrices = [
        *[
            valid,
            valid,
            brute_force.sketch_matrix({"A": -4}),
            brute_force.sketch_matrix({}),
        ],
        *[valid[:4], [[1, 2], [3, 0]], {"rows": valid}],
        *[
            [[1] * 1000, *valid[1:]],
            [valid[0][1:], *valid[1:]],
            [[None] * 1000, *valid[1:]],
        ],
        *[[], [[]], [1], [[1.0]], [["1"]], [[True]], [[2**63]], [[[1]]], [[1], None]],
    ]
    texts = [
        *map(json.dumps, matrices),
        json.dumps(valid, indent=1),
        json.dumps(valid)[:-1],
    ]
    texts += ["", "[[1]] [[1]]", "[[1,]]", "[[01]]", "[[1 2]]", "[[-]]"]
    return [
        (f"shard-{i}/sketch.json", utc_datetime(i), text)
        for i, text in enumerate(texts)
    ]


_WEIGHTS = [("a", 2**31 - 1), ("a", 2**31 - 1), ("A", None), ("", 0), (None, 9)]
_WEIGHTS += [("b", 4), ("b", -4), ("c", -3)]
_REGISTERED = [*EDGE_CASE_IDS[:9], "a", None, "new"]
_REQUESTS = [
    (None, None),
    ("exact", None),
    ("exact", 2**31 - 1),
    ("exact", 0),
    ("exact", 4),
]
_REQUESTS += [("approximate", 7), ("approximate", -1), ("Exact", 3), ("", 3), (None, 1)]

EDGE_CASE_TABLES = {
    "topic_events": _topic_events(),
    "queue_files": _queue_files(),
    "batch_ledger": _ledger(2),
    "sketch_ledger": _ledger(3),
    "batch_files": _batch_files(),
    "sketch_state": [
        (
            "state.json",
            json.dumps(brute_force.sketch_matrix({"a": 2, "9": 2**40, "A": -3})),
        )
    ],
    "restored_sketch_state": [
        ("old.json", json.dumps(brute_force.sketch_matrix({"a": 1, "gone": 4})))
    ],
    "shard_sketches": _shard_sketches(),
    "count_updates": [(*update, utc_datetime(0)) for update in _WEIGHTS],
    "publish_requests": [
        (3 * i, event_id, [None, "", "click"][i % 3])
        for i, event_id in enumerate([*EDGE_CASE_IDS, None, *EDGE_CASE_IDS[9:]])
    ],
    "item_registry": [
        (key, utc_datetime(i - 1.5)) for i, key in enumerate(_REGISTERED)
    ],
    "board_requests": [(i, *request) for i, request in enumerate(_REQUESTS)],
    "lineitem": [(1, key) for key in [9, 10, None, -1, 2**40, 2**40]],
}
