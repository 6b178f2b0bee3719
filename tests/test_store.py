"""The lake store: overwrite, batch partitions, merged schemas and catalog publishing."""

from __future__ import annotations

from screenlake.plans import loads
from screenlake.sources.store import LakeStore, new_work_root


def test_batches_replace_themselves_and_merge_schemas(spark):
    store = LakeStore(spark, new_work_root(spark, "store-test"))
    store.write_bronze_full(spark.createDataFrame([("1", "a")], "id string, v string"), "feed")
    store.write_bronze_batch(spark.createDataFrame([("2", "b", "x")], "id string, v string, extra string"), "feed", 0)
    store.write_bronze_batch(spark.createDataFrame([("2", "b", "x")], "id string, v string, extra string"), "feed", 0)
    got = sorted(tuple(r) for r in store.read_bronze("feed").collect())
    assert got == [("1", "a", None), ("2", "b", "x")]
    store.write_bronze_full(spark.createDataFrame([("3", "c")], "id string, v string"), "feed")
    assert [tuple(r) for r in store.read_bronze("feed").collect()] == [("3", "c")]


def test_publish_sets_comment_and_layer(spark):
    store = LakeStore(spark, new_work_root(spark, "publish-test"))
    store.write(spark.createDataFrame([(1,)], "n int"), "gold", "demo_table")
    table = store.publish("gold", "demo_table", "A demo gold table", "screenlake_test")
    assert spark.table(table).count() == 1
    info = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    assert info.get("Comment") == "A demo gold table"
    assert "quality=gold" in (info.get("Table Properties") or "")


def test_every_dataset_has_a_comment():
    names = set(loads.BRONZE_DATASETS.values()) | {n for n, _, _ in loads.SILVER_DATASETS} | set(loads.GOLD_DATASETS)
    assert names == set(loads.DATASET_COMMENTS)


def test_feed_table_with_reordered_columns_is_rejected(spark, tmp_path):
    import pytest

    from screenlake.sources.feed_tables import read_feed_table
    from screenlake.sources.feeds import DEMOGRAPHICS, HeaderMismatchError

    cols = list(DEMOGRAPHICS.columns)
    cols[1], cols[2] = cols[2], cols[1]
    df = spark.createDataFrame([tuple(["1"] * len(cols))], ", ".join(f"{c} string" for c in cols))
    df.write.parquet(str(tmp_path / "patient_demographics.parquet"))
    with pytest.raises(HeaderMismatchError):
        read_feed_table(spark, str(tmp_path), DEMOGRAPHICS)


def test_statistics_of_a_batch_are_one_small_file(spark):
    store = LakeStore(spark, new_work_root(spark, "batch-stats"))
    epoch = store.start_epoch()
    loads._write_batch_stats(store, epoch, "patient_details", 0, "7", ["a.csv", "b'c.csv"], 12)
    loads._write_batch_stats(store, epoch, "patient_details", 1, "8", [], 0)
    for batch in (0, 1):
        written = store.folders(f"_state/checkpoints/{epoch}/_batches/feed_name=patient_details/_batch={batch}")
        assert len([name for name in written if name.startswith("part-")]) == 1
    rows = loads.batch_stats(store).orderBy("batch").collect()
    assert [tuple(r) for r in rows] == [
        ("patient_details", "7", 0, 2, 12, ["a.csv", "b'c.csv"]),
        ("patient_details", "8", 1, 0, 0, []),
    ]
