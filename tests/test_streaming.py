import os

from catalake.operators.checks import check_equal
from catalake.plans.curated import resource_downloadlinks, resource_class_sets
from catalake.streaming import files as S
from tests.catalog_fixture import RDATAPATHS, catalog


def _drop_batch(spark, folder, rows, n):
    spark.createDataFrame(rows, S.FILE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"batch{n}"))
    part = [f for f in os.listdir(os.path.join(folder, f"batch{n}")) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, f"batch{n}", part), os.path.join(folder, f"part-{n}.parquet"))


def test_link_stream_resumes_without_loss_or_repeats(spark, scratch):
    t = catalog(spark)
    src = os.path.join(scratch, "incoming")
    os.makedirs(src)
    _drop_batch(spark, src, RDATAPATHS[:4], 0)
    _drop_batch(spark, src, RDATAPATHS[4:6], 1)
    sink, ckpt = os.path.join(scratch, "links"), os.path.join(scratch, "ckpt")
    files = S.file_stream(spark, src, max_files_per_trigger=1, file_glob="part-*.parquet")
    S.stream_download_links(files, t["resources"], t["statuses"], t["location_prefixes"], sink, ckpt).awaitTermination()
    # The stream stops; more files arrive; it restarts from its checkpoint.
    _drop_batch(spark, src, RDATAPATHS[6:], 2)
    files = S.file_stream(spark, src, max_files_per_trigger=1, file_glob="part-*.parquet")
    S.stream_download_links(files, t["resources"], t["statuses"], t["location_prefixes"], sink, ckpt).awaitTermination()
    expected = resource_downloadlinks(t["resources"], t["statuses"], t["location_prefixes"], t["rdatapaths"])
    got = spark.read.schema(expected.schema).parquet(sink)
    assert check_equal(got, expected).first().passed


def test_class_set_stream_merges_batches(spark, scratch):
    t = catalog(spark)
    src = os.path.join(scratch, "incoming")
    os.makedirs(src)
    _drop_batch(spark, src, RDATAPATHS[:2], 0)
    _drop_batch(spark, src, RDATAPATHS[2:5], 1)
    log, ckpt = os.path.join(scratch, "changes"), os.path.join(scratch, "ckpt")
    S.stream_class_sets(S.file_stream(spark, src, max_files_per_trigger=1, file_glob="part-*.parquet"), log, ckpt).awaitTermination()
    _drop_batch(spark, src, RDATAPATHS[5:], 2)
    S.stream_class_sets(S.file_stream(spark, src, max_files_per_trigger=1, file_glob="part-*.parquet"), log, ckpt).awaitTermination()
    got = S.current_class_sets(spark, log)
    want = resource_class_sets(t["rdatapaths"])
    counts = t["rdatapaths"].where("resource_id is not null").groupBy("resource_id").count().withColumnRenamed("count", "n_files")
    assert check_equal(got.orderBy("resource_id"), want.join(counts, "resource_id").select("resource_id", "rdataclass", "n_files")).first().passed


def test_class_set_states_replace_their_history(spark, scratch):
    t = catalog(spark)
    src, log = os.path.join(scratch, "incoming"), os.path.join(scratch, "changes")
    os.makedirs(src)
    for i, row in enumerate(RDATAPATHS[:5]):
        _drop_batch(spark, src, [row], i)
    files = S.file_stream(spark, src, max_files_per_trigger=1, file_glob="part-*.parquet")
    S.stream_class_sets(files, log, os.path.join(scratch, "ckpt"), compact_every=2).awaitTermination()
    state = S.current_class_sets(spark, log)
    folders = {os.path.relpath(f.removeprefix("file://"), log).rsplit("/", 1)[0] for f in state.inputFiles()}
    assert folders == {"_states/3", "batch_id=4"}
    assert {(r.resource_id, tuple(r.rdataclass), r.n_files) for r in state.collect()} == {(1, ("A", "B"), 3), (2, ("A", None), 2)}
