"""Tests for downloading exports to the landing directory. The API key and payloads are fake."""

import gzip
import os
from contextlib import contextmanager

from pyspark import TaskContext

from ridedemand.jobs.ingest import LoadReport, download_exports, load_exports
from ridedemand.queries.inputs import AS_OF, EXPORT_RESPONSES
from ridedemand.schemas import REQUESTS
from ridedemand.sources.http import TransferTimeout
from ridedemand.sources.landing import ExportService, as_recorded, fetch_exports
from tests.build import make_export, make_df
from tests.compare import assert_same_rows


def test_fetch_exports_writes_only_complete_downloads_and_is_idempotent(
    spark, tmp_path
):
    @contextmanager
    def fake_transport(download, headers, timeout):
        assert (headers, timeout) == ({"X-Api-Key": "made-up-key"}, 60)

        def stream_then_time_out():
            yield b"half"
            raise TransferTimeout("timed out")

        with as_recorded(download, headers, timeout) as body:
            yield stream_then_time_out() if download["export_id"] == 4 else body

    downloads = [
        make_export(1, b"as it is"),
        make_export(2, None, kind="../dispatches"),
        make_export(3, b"denied", http_status=403),
        make_export(4, b"never finished"),
    ]
    service = ExportService({"X-Api-Key": "made-up-key"}, transport=fake_transport)
    for _ in range(2):
        report_df = fetch_exports(
            make_df(spark, EXPORT_RESPONSES, downloads), str(tmp_path), service
        )
        assert_same_rows(
            report_df.select("export_id", "outcome", "byte_count"),
            [
                (1, "landed", 8),
                (2, "landed", 0),
                (3, "http_error", None),
                (4, "no_response", None),
            ],
        )
        landed_files = {
            str(p.relative_to(tmp_path)): p.read_bytes()
            for p in tmp_path.rglob("*")
            if p.is_file()
        }
        assert landed_files == {
            "kind=requests/1.csv.gz": b"as it is",
            "kind=..%2Fdispatches/2.csv.gz": b"",
        }
    assert "made-up-key" not in repr(service)


def test_task_crash_during_download_leaves_no_partial_file(spark, tmp_path):
    @contextmanager
    def crashing_transport(download, headers, timeout):
        def stream_body():
            yield b"first half, "
            if TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            yield b"second half"

        yield stream_body()

    downloads_df = make_df(spark, EXPORT_RESPONSES, [make_export(1, None)])
    report_df = fetch_exports(
        downloads_df, str(tmp_path), ExportService(transport=crashing_transport)
    )
    assert_same_rows(report_df.select("outcome"), [("landed",)])
    assert [path.read_bytes() for path in tmp_path.rglob("*.gz")] == [
        b"first half, second half"
    ]


def test_rerun_downloads_only_exports_that_failed_to_load(store):
    def make_service(request_id_by_url: dict[str, str]) -> ExportService:
        @contextmanager
        def fake_transport(download, headers, timeout):
            csv_text = f"request_id,requested_at\n{request_id_by_url[download['url']]},2026-05-29 00:00:00"
            yield [gzip.compress(csv_text.encode())]

        return ExportService(transport=fake_transport)

    urls = {"requests": ["first", "second"]}
    exports = download_exports(
        store, urls, AS_OF, make_service({"first": "1", "second": "oops"})
    )
    assert load_exports(store, exports, "requests") == LoadReport(1, 1)
    exports = download_exports(store, urls, AS_OF, make_service({"second": "2"}))
    assert load_exports(store, exports, "requests") == LoadReport(1, 0)
    assert_same_rows(store.read(REQUESTS).select("request_id"), [(1,), (2,)])
