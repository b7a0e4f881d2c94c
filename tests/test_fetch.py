"""Per-session requests run on the executors, land, and parse like the landed
responses; failures are kept as errors, never as data."""

from __future__ import annotations

import json
import os

from pitwall.sources import fetch, responses, versioned


def test_fetch_lands_one_attempt_per_key_and_parses(spark, scratch):
    # Made-up transport: even keys succeed, key 3 fails with 503, key 5 raises.
    def transport(url):
        key = int(url.rsplit("=", 1)[1])
        if key == 5:
            raise ConnectionError("reset by peer")
        if key % 2:
            return 503, None, "service unavailable"
        body = [{"session_key": key, "meeting_key": 1, "driver_number": str(key), "full_name": f"Made Up {key}"}]
        return 200, json.dumps(body), None

    keys = spark.createDataFrame([(k,) for k in [2, 3, 4, 4, 5, None]], "session_key bigint")
    attempts = fetch.fetch_by_key(keys, "drivers", transport, partitions=3)
    path = os.path.join(scratch, "raw")
    versioned.write_version(attempts, path)
    landed = versioned.read_latest(spark, path)
    rows = {r.session_key: r for r in landed.collect()}
    assert set(rows) == {2, 3, 4, 5}
    assert (rows[3].http_status, rows[3].body) == (503, None)
    assert rows[5].http_status == 0 and "reset by peer" in rows[5].error
    parsed = responses.drivers_from_responses(landed)
    got = sorted((r.session_key, r.driver_number, r.full_name) for r in parsed.collect())
    assert got == [(2, 2, "Made Up 2"), (4, 4, "Made Up 4")]
