import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import log_df
from tests.test_config import DOC
from vatio.plans import jobs
from vatio.sinks.context_store import ConstraintViolation, ContextStore


def write_log(spark, folder, values):
    log_df(spark, values).write.parquet(os.path.join(folder, "energy_log.parquet"))


def test_bootstrap_commit_is_all_or_nothing_and_idempotent(spark, tmp_dir):
    data = os.path.join(tmp_dir, "data")
    write_log(spark, data, [DOC])
    store = ContextStore(spark, os.path.join(tmp_dir, "store"))
    run = jobs.load_bootstrap(spark, data, store, os.path.join(tmp_dir, "q"))
    assert run is not None and store.current_run() == run
    assert store.table("home").count() == 5 and store.table("generator_shade").count() == 4
    assert jobs.load_bootstrap(spark, data, store, os.path.join(tmp_dir, "q")) is None  # rerun: no change
    assert store.current_run() == run


def test_unloadable_bootstrap_is_quarantined(spark, tmp_dir):
    data = os.path.join(tmp_dir, "data")
    write_log(spark, data, [{"info": True, "hogares": [{"hogar": "H1", "cargas": None}]}, DOC])
    store = ContextStore(spark, os.path.join(tmp_dir, "store"))
    assert jobs.load_bootstrap(spark, data, store, os.path.join(tmp_dir, "q")) is None
    assert all(df.count() == 0 for df in store.tables().values())
    q = spark.read.parquet(os.path.join(tmp_dir, "q")).collect()
    assert [r.problems for r in q] == [["cargas_null"]]


def test_commit_refuses_violations(spark, tmp_dir):
    store = ContextStore(spark, os.path.join(tmp_dir, "store"))
    before = store.provision()
    bad = spark.createDataFrame([("H9", 99)], "home_id string, tariff_id int")
    with pytest.raises(ConstraintViolation):
        store.commit({"home": bad})
    assert store.current_run() == before


def test_commit_counts_all_violations(spark, tmp_dir):
    store = ContextStore(spark, os.path.join(tmp_dir, "store"))
    store.provision()
    homes = spark.range(50).selectExpr("concat('H', id) AS home_id", "99 AS tariff_id")
    with pytest.raises(ConstraintViolation) as error:
        store.commit({"home": homes})
    assert error.value.total == 50


def test_append_to_a_store_that_holds_bad_rows(spark, tmp_dir):
    store = ContextStore(spark, os.path.join(tmp_dir, "store"))
    rows = lambda *r: spark.createDataFrame(list(r), "home_id string, tariff_id int")
    store.provision()
    store._write("planted", "home", rows(("H1", 99), ("H2", None)))
    store._publish("planted", {"home": ["planted"]})
    store.commit({"battery": spark.createDataFrame([("B1", "H1", 5.0)], "battery_id string, home_id string, capacity double")})
    assert {r.home_id for r in store.table("home").collect()} == {"H1", "H2"} and store.table("battery").count() == 1
    with pytest.raises(ConstraintViolation) as error:
        store.commit({"home": rows(("H4", 99))})
    assert error.value.total == 1


def test_a_commit_writes_only_the_tables_it_changes(spark, tmp_dir):
    store = ContextStore(spark, os.path.join(tmp_dir, "store"))
    tariff = lambda i, name: spark.createDataFrame([(i, name, 0.1, None)], "tariff_id int, tariff_name string, price_per_kwh double, description string")
    first = store.commit({"tariffs": tariff(1, "a")})
    second = store.commit({"tariffs": tariff(2, "b"), "home": spark.createDataFrame([("H1", 2)], "home_id string, tariff_id int")})
    assert store._places() == {"tariffs": [first, second], "home": [second]} and store.table("tariffs").count() == 2
    assert store.commit({"tariffs": tariff(3, "c").limit(0)}) is None and store.current_run() == second
    # Without tariff 2 the stored home is an orphan, though no home changes.
    with pytest.raises(ConstraintViolation) as error:
        store.commit({"tariffs": tariff(1, "a")}, mode="replace")
    assert error.value.total == 1 and store.current_run() == second


def test_context_stream_loads_each_message_once(spark, tmp_dir):
    from vatio.streaming.context_job import ContextJob
    from vatio.schemas import LOG_SCHEMA
    from tests.helpers import log_rows
    src = os.path.join(tmp_dir, "log")
    m1 = {"info": True, "hogares": [{"hogar": "H1", "cargas": [{"id": "D1", "tipo": "x", "pot_max": 1}]}]}
    m2 = {"info": True, "hogares": [{"hogar": "H2", "cargas": [{"id": "D1", "tipo": "y", "pot_max": 2},
                                                              {"id": "D2", "tipo": "y", "pot_max": 2}]}]}
    spark.createDataFrame(log_rows([m1]), LOG_SCHEMA).write.parquet(os.path.join(src, "a"))
    spark.createDataFrame(log_rows([m2], start_offset=1), LOG_SCHEMA).write.parquet(os.path.join(src, "b"))
    store = ContextStore(spark, os.path.join(tmp_dir, "store"))

    def run():
        stream = (spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", "1")
                  .option("recursiveFileLookup", "true").parquet(src))
        ContextJob(spark, store, os.path.join(tmp_dir, "job")).start(stream).awaitTermination()
    run()
    homes = sorted(tuple(r) for r in store.table("home").collect())
    devices = sorted((r.device_id, r.home_id) for r in store.table("device").collect())
    assert [h for h, _ in homes] == ["H1", "H2"] and devices == [("D1", "H1"), ("D2", "H2")]
    before = store.current_run()
    run()  # restart from the checkpoint: nothing new
    assert store.current_run() == before


def test_device_and_generator_delete_rules(spark, tmp_dir):
    data = os.path.join(tmp_dir, "data")
    write_log(spark, data, [DOC])
    store = ContextStore(spark, os.path.join(tmp_dir, "store"))
    jobs.load_bootstrap(spark, data, store, os.path.join(tmp_dir, "q"))
    # A made-up anomaly on device D1 of home H1.
    anomaly = spark.createDataFrame([(1, "H1", "D1", dt.datetime(2024, 1, 1), "power_spike", "x", 3, False)],
                                    store.table("anomalies").schema)
    store.commit({"anomalies": anomaly})
    jobs.delete_devices(store, spark.createDataFrame([("D1",)], "device_id string"))
    assert [r.device_id for r in store.table("anomalies").collect()] == [None]
    assert "D1" not in {r.device_id for r in store.table("device").collect()}
    jobs.delete_generators(store, spark.createDataFrame([("G1",)], "generator_id string"))
    assert store.table("generator_shade").count() == 0
    assert {r.generator_id for r in store.table("generator").collect()} == {"G3"}


def test_tariff_delete_keeps_used_tariffs(spark, tmp_dir):
    data = os.path.join(tmp_dir, "data")
    write_log(spark, data, [DOC])
    store = ContextStore(spark, os.path.join(tmp_dir, "store"))
    jobs.load_bootstrap(spark, data, store, os.path.join(tmp_dir, "q"))
    used = {r.tariff_id for r in store.table("home").collect()}
    before = {r.tariff_id for r in store.table("tariffs").collect()}
    ids = spark.createDataFrame([(i,) for i in [*before, 99]], "tariff_id int")
    outcomes = {r.tariff_id: r.outcome for r in jobs.delete_tariffs(store, ids).collect()}
    assert outcomes == {i: "blocked" if i in used else "deleted" for i in before} | {99: "absent"}
    assert {r.tariff_id for r in store.table("tariffs").collect()} == used & before
