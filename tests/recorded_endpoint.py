"""An endpoint made up for the tests: it serves a download run recorded in ``api_pages``."""

from __future__ import annotations

import json

from beatbook.sources.json_records import loads_keep_numbers


class RecordedEndpoint:
    """A page source that serves one recorded download run of the endpoint.

    It replays the records of the counted responses of ``extract_id`` in
    ``api_pages`` (the last response per page) in a fixed order, and answers
    the first request for every ``fail_every``-th page with an error, as a
    busy server does, so readers must retry.
    """

    def __init__(self, pages_path: str, extract_id: int, fail_every: int = 0):
        import pyarrow.parquet as pq

        table = pq.read_table(pages_path, filters=[("extract_id", "=", extract_id)],
                              columns=["page_no", "status", "fetched_at", "body"]).to_pylist()
        last: dict[int, dict] = {}
        for row in sorted(table, key=lambda r: r["fetched_at"]):
            last[row["page_no"]] = row
        seen, records = set(), []
        for page_no in sorted(last):
            row = last[page_no]
            if row["status"] != 200 or row["body"] is None:
                continue
            for obj in loads_keep_numbers(row["body"]):
                key = json.dumps(obj, sort_keys=True)
                if key not in seen:
                    seen.add(key)
                    records.append(obj)
        self.records = sorted(records, key=lambda o: str(o.get(":id")))
        self.fail_every = fail_every
        self.failed_pages: set[int] = set()

    def count(self) -> int:
        return len(self.records)

    def fetch(self, offset: int, limit: int, order: str) -> str:
        page = offset // max(limit, 1)
        if self.fail_every and page % self.fail_every == 0 and page not in self.failed_pages:
            self.failed_pages.add(page)
            raise ConnectionError("503 service unavailable")
        rows = sorted(self.records, key=lambda o: str(o.get(order)))[offset:offset + limit]
        return json.dumps(rows)
