from placeweave.plans.refresh import current_version, refresh_places, refresh_table
from placeweave.sources.tables import read_table

SCHEMA = "id long, name string, height double, day date"


def changes(refresh):
    return sorted(tuple(r) for r in refresh.changes.collect())


def test_a_refresh_reports_each_difference_once(spark, tmp_folder):
    store, nan = f"{tmp_folder}/store", float("nan")
    assert current_version(spark, store) is None
    old = [(1, "a", 1.0, None), (2, "b", nan, None), (3, "c", None, None), (4, "d", 4.0, None), (4, "d", 4.0, None), (None, "x", 0.0, None)]
    first = refresh_table(store, spark.createDataFrame(old, SCHEMA), "id")
    assert changes(first) == [(k, "added", []) for k in (1, 2, 3, 4)]
    new = spark.createDataFrame([(2, "b", nan, None), (3, None, 3.0, None), (4, "D", 4.0, None), (5, "e", None, None), (5, "e", None, None)], SCHEMA)
    second = refresh_table(store, new, "id")
    assert changes(second) == [(1, "removed", []), (3, "changed", ["name", "height"]), (4, "changed", ["name"]), (5, "added", [])]
    assert current_version(spark, store) == second.path != first.path
    assert spark.read.parquet(second.path).count() == 4
    assert changes(refresh_table(store, new, "id")) == []


def test_an_unfinished_version_is_passed_over(spark, tmp_folder):
    table = spark.createDataFrame([(1, "a", 1.0, None)], SCHEMA)
    refresh_table(tmp_folder, table, "id")
    table.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{tmp_folder}/v000002")
    again = refresh_table(tmp_folder, table, "id")
    assert changes(again) == [] and again.path.endswith("v000003")


def test_places_refreshed_with_themselves_do_not_change(spark, odd, tmp_folder):
    places = read_table(spark, odd, "geo_places")
    ids = {r["geonameid"] for r in places.collect()} - {None}
    assert refresh_places(tmp_folder, places).changes.count() == len(ids)
    assert refresh_places(tmp_folder, places).changes.count() == 0
