"""The executor-side response fetch, with stub transports in place of the network."""

from __future__ import annotations

from datetime import datetime, timezone

from hostlens.sources.responses import QUERIES, fetch_responses, requests_at


def _schedule(spark):
    ticks = [datetime(2026, 5, 4, 0, m, 1, tzinfo=timezone.utc) for m in range(3)]
    # Made-up endpoints for the test.
    rows = [(e, t) for e in ("q1:9090", "q2:9090") for t in ticks]
    return spark.createDataFrame(rows, "endpoint string, eval_ts timestamp")


def test_every_request_is_sent_once_with_its_tick(spark):
    requests = requests_at(_schedule(spark))
    assert requests.count() == 2 * 3 * len(QUERIES)

    def echo(endpoint, query, at, extra):
        return 200, f"{endpoint}|{extra['query_name']}|{at:.3f}|{query == QUERIES[extra['query_name']]}"

    got = fetch_responses(requests, echo, partitions=4).collect()
    assert len(got) == 36
    bodies = {r["body"] for r in got}
    assert len(bodies) == 36
    for r in got:
        endpoint, name, at, same_query = r["body"].split("|")
        assert endpoint == r["endpoint"] and name == r["query_name"] and same_query == "True"
        assert float(at) == r["eval_ts"].replace(tzinfo=timezone.utc).timestamp()
        assert r["http_status"] == 200 and r["fetched_at"] is not None


def test_unanswered_requests_keep_their_row(spark):
    requests = requests_at(_schedule(spark))

    def down(endpoint, query, at, extra):
        return (None, None) if endpoint == "q2:9090" else (503, "unavailable")

    got = fetch_responses(requests, down).collect()
    assert len(got) == 36
    assert {(r["endpoint"], r["http_status"], r["body"]) for r in got} == {
        ("q1:9090", 503, "unavailable"),
        ("q2:9090", None, None),
    }


def test_http_transport_asks_for_the_tick_and_reports_failures(monkeypatch):
    """The request is made up and answered here; nothing is sent."""
    import io
    import urllib.error
    import urllib.request

    from hostlens.sources.responses import http_transport

    asked = []

    class Answer(io.BytesIO):
        status = 200

    def answer(url, timeout):
        asked.append((url, timeout))
        if "refused" in url:
            raise urllib.error.HTTPError(url, 422, "no", {}, io.BytesIO(b'{"status":"error"}'))
        if "silent" in url:
            raise TimeoutError
        return Answer(b"{}")

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    send = http_transport(timeout_s=3)
    assert send("host:9090", "sum(a{b=~\"c d\"})", 1777852861.0, {}) == (200, "{}")
    assert asked == [("http://host:9090/api/v1/query?query=sum%28a%7Bb%3D~%22c+d%22%7D%29&time=1777852861.000", 3)]
    assert send("refused:1", "q", 1.0, {}) == (422, '{"status":"error"}')
    assert send("silent:1", "q", 1.0, {}) == (None, None)
