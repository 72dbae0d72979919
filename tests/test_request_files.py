"""Request bodies kept in files. All bodies but those of the tables are made up for the test."""

import json
from bazaar.session import fresh_dir
from bazaar.sources.requests import described_bodies, read_bodies, write_bodies


def _described(body):
    """valid, items and address by Python's own JSON parser."""

    def once(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        parsed = json.loads(body, object_pairs_hook=once)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return False, None, None
    items, address = parsed.get("requests"), parsed.get("address")
    return True, len(items) if isinstance(items, list) else None, address if isinstance(address, str) else None


def test_any_text_keeps_to_its_own_request(spark):
    bodies = [
        "", " \n", "{}", "[]", "null", "\r\n{\n}\r\n", '{"requests": []}', '{"requests": {}}', '{"requests": [null, [1, 2], {"id": 1}], "address": ""}',
        '{"address": 5}', '{"address": null, "requests": null}', '{"a": 1, "a": 2}', '{"requests": [{"id": 1, "id": 2}]}', '{"requests": [{"id": 1',
        '{"request_id": 7}\n{"request_id": 8, "body": "x"}', 'quotes " \\ \\n \t \x00 \x0b \x85   🙂', '{"address": "0x\\u00e9\\n"}', "x" * 200_000,
        "{} {}", "{}, {}", "{}] [", "{}} {", '{}, "a": {}', '{"address": "x"} y',
    ]
    folder = fresh_dir(spark, "bodies")
    write_bodies(spark.createDataFrame(list(enumerate(bodies)) * 2, "request_id long, body string").coalesce(1), folder)
    got = {r["request_id"]: tuple(r)[1:] for r in described_bodies(read_bodies(spark, folder)).collect()}
    assert got == {k: (body, *_described(body)) for k, body in enumerate(bodies)}
