"""Test HTTP fetching with fake transports. No test opens a network connection."""

import email.message
import io
import urllib.error
import urllib.request
import urllib.response

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cardledger import tables
from cardledger.jobs.loading import load_loans_from_endpoint
from cardledger.sources.http import BodyTooLargeError, fetch_urls, http_get
from tests.support import collect_tuples

URL = "https://loans.example/page"


def endpoint():
    def transport(url, timeout):
        if url == "slow":
            raise TimeoutError
        if url == "refused":
            raise ConnectionRefusedError
        return int(url), f'[{{"Income": {int(timeout)}}}]'

    return transport


def test_deduplicates_urls_and_records_failures_without_raising(spark):
    urls_df = spark.createDataFrame(
        [(u,) for u in ("200", "200", "404", "slow", "refused")], ["url"]
    )
    assert sorted(collect_tuples(fetch_urls(urls_df, endpoint(), timeout=5))) == [
        ("200", 200, True, '[{"Income": 5}]'),
        ("404", 404, False, '[{"Income": 5}]'),
        ("refused", None, False, None),
        ("slow", None, False, None),
    ]


def test_single_partition_input_is_distributed_across_tasks(spark):
    urls_df = spark.range(0, 400, 1, 1).select(F.col("id").cast("string").alias("url"))
    responses_df = fetch_urls(
        urls_df, lambda *_: (200, str(TaskContext.get().partitionId())), tasks=4
    )
    partition_ids = collect_tuples(responses_df, "body")
    assert len(partition_ids) == 400 and len(set(partition_ids)) == 4


def test_fetches_many_urls_without_truncating_large_bodies(spark):
    def transport(url, timeout):
        return 200, "x" * (5_000_000 if int(url) % 500 == 0 else int(url))

    urls_df = spark.range(2500).select(F.col("id").cast("string").alias("url"))
    sizes = dict(
        collect_tuples(fetch_urls(urls_df, transport, tasks=1), "url", F.length("body"))
    )
    assert sizes == {str(n): len(transport(n, 1)[1]) for n in range(2500)}


def test_loads_loan_table_from_url_list(spark, store, location, tmp_path):
    url_file = tmp_path / "urls.txt"
    url_file.write_text("200\n\n500\nslow\n")
    for _ in range(2):
        loaded_df = load_loans_from_endpoint(
            spark, str(url_file), location, 7.0, endpoint()
        )
        assert collect_tuples(loaded_df, "url", "record_no", "income") == [
            ("200", 1, 7)
        ]
    assert sorted(collect_tuples(store.read(tables.LOAN_RESPONSE).drop("body"))) == [
        ("200", 200, True),
        ("500", 500, False),
        ("slow", None, False),
    ]
    assert collect_tuples(store.read(tables.LOAN_APPLICATION), "income") == [(7,)]
    assert store.quarantine(tables.LOAN_APPLICATION).count() == 2


@pytest.fixture
def answer_with(monkeypatch):
    def stub_response(status, body, charset="utf-8"):
        headers = email.message.Message()
        headers["Content-Type"] = f"application/json; charset={charset}"

        def fake_urlopen(url, timeout):
            if status >= 400:
                raise urllib.error.HTTPError(
                    url, status, "refused", headers, io.BytesIO(body)
                )
            return urllib.response.addinfourl(io.BytesIO(body), headers, url, status)

        monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)

    return stub_response


@pytest.mark.parametrize("status", [200, 404])
def test_http_get_returns_full_decoded_body(answer_with, status):
    answer_with(status, "é".encode("latin-1") * 200_000, "latin-1")
    assert http_get(URL, 5) == (status, "é" * 200_000)


def test_http_get_times_out_at_deadline(answer_with):
    answer_with(200, b"[]")
    with pytest.raises(TimeoutError):
        http_get(URL, -1)


def test_http_get_rejects_oversized_body_instead_of_truncating(answer_with):
    answer_with(200, b"x" * 200_000)
    assert len(http_get(URL, 5, max_bytes=200_000)[1]) == 200_000
    with pytest.raises(BodyTooLargeError, match="loans.example"):
        http_get(URL, 5, max_bytes=199_999)


def test_http_get_rejects_file_urls():
    with pytest.raises(ValueError):
        http_get("file:///made/up/secret", 5)


def test_unknown_charset_preserves_status_and_falls_back_to_utf8(answer_with):
    answer_with(200, "é".encode(), "made-up-charset")
    assert http_get(URL, 5) == (200, "é")
