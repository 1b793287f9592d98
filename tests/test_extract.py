import pytest
from placeweave.plans.civic import limit_request_budget, pending_ids
from placeweave.sources.files import scan_optional_archive
from placeweave.schemas import API_REPLIES, DIVISION_IDS, LOOKUP_ADDRESSES, RESPONSE_ARCHIVE


def _wanted(spark, ids):
    return spark.createDataFrame([(i, f"name {i}") for i in ids], DIVISION_IDS)


def _body(*keys):
    divs = ", ".join(f'"{k}": {{"name": "n"}}' for k in keys)
    return f'{{"divisions": {{{divs}}}, "offices": [], "officials": []}}'


def test_pending_keeps_every_copy_of_unanswered_ids(spark):
    wanted = _wanted(spark, ["a", "a", "b", "b"])
    archived = spark.createDataFrame([("b",)], "id string")
    assert sorted(r["id"] for r in pending_ids(wanted, archived).collect()) == ["a", "a"]


def test_budget_takes_first_ids_in_byte_order(spark):
    pending = _wanted(spark, ["b", "B", "a", "é", "c"])
    got = [(r["rank"], r["id"]) for r in limit_request_budget(pending, 3).orderBy("rank").collect()]
    assert got == [(1, "B"), (2, "a"), (3, "b")]


def test_missing_archive_means_nothing_fetched(spark, tmp_folder):
    assert scan_optional_archive(spark, f"{tmp_folder}/nothing/*").count() == 0
    assert scan_optional_archive(spark, None).count() == 0


class _LoggingClient:
    """A made-up service that answers 200 to everything and logs each call to a file."""

    def __init__(self, log):
        self.log = log

    def open(self):
        return self

    def call(self, row):
        with open(self.log, "a") as fh:
            fh.write(row["ocd_id"] + "\n")
        return 200, '{"divisions": {}}', None

    def close(self):
        pass


class _LoggingTransport:
    def __init__(self, log):
        self.log = log

    def attach(self, requests, key):
        return requests

    def client_factory(self):
        return _LoggingClient(self.log)
