import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import log_df, reading
from vatio.operators import config as C
from vatio.operators.ids import assign_ids
from vatio.operators.merge import device_config_history, incremental_load
from vatio.functions.labels import printed

# A made-up configuration document exercising first-claim, truthiness and label rules.
DOC = {"info": True, "hogares": [
    {"hogar": "H1",
     "cargas": [{"id": "D1", "tipo": "horno", "pot_max": 2000}, {"id": "D2", "tipo": "nevera", "pot_max": 150}],
     "generador": {"presente": True, "id": "G1", "pot_max": 3000},
     "bateria": {"presente": True, "id": "B1", "capacidad": 5000},
     "sombras": [{"id": "s1"}, {"id": "", "tipo": "arbol"}, {"h": 2, "a": "ñ"}, "muro"]},
    {"hogar": "H2",
     "cargas": [{"id": "D1", "tipo": "tv", "pot_max": 90}, {"id": "D3", "tipo": "tv", "pot_max": 90}],
     "generador": {"presente": False},
     "bateria": {"presente": True, "id": "B2", "capacidad": 4000},
     "sombras": ["ignored"]},
    {"hogar": "H1", "cargas": [{"id": "D4", "tipo": "luz", "pot_max": 10}]},
    {"hogar": "H3", "generador": {"presente": 1, "id": "G3", "pot_max": 1500}},
    {"hogar": "H4"},
    {"hogar": "H5"},
]}


def tables(spark, values):
    out = C.bootstrap_tables(spark, log_df(spark, values))
    return {k: sorted(tuple(r) for r in v.collect()) for k, v in out.items()}


def test_bootstrap_tables(spark):
    t = tables(spark, [reading(), {"info": "true", "hogares": []}, DOC, {"info": True, "hogares": []}])
    assert t["tariffs"] == [(1, "flat_rate", 0.18, "Same price at every hour"),
                            (2, "off_peak", 0.12, "Night and weekend hours"),
                            (3, "peak", 0.25, "Weekday evening hours")]
    assert t["home"] == [("H1", 1), ("H2", 2), ("H3", 1), ("H4", 2), ("H5", 3)]
    assert t["device"] == [("D1", "H1", "horno", 2000.0), ("D2", "H1", "nevera", 150.0),
                           ("D3", "H2", "tv", 90.0), ("D4", "H1", "luz", 10.0)]
    assert t["generator"] == [("G1", "H1", 3000.0), ("G3", "H3", 1500.0)]
    assert t["battery"] == [("B1", "H1", 5000.0)]
    assert t["generator_shade"] == [(1, "G1", 1, "s1"), (2, "G1", 2, "arbol"), (3, "G1", 3, '{"h": 2, "a": "ñ"}'),
                                    (4, "G1", 4, "muro")]


def test_unloadable_first_message_writes_nothing(spark):
    bad = {"info": True, "hogares": [{"hogar": "H1", "cargas": [{"id": "D1", "pot_max": 1}]}]}
    t = tables(spark, [bad, DOC])
    assert all(len(v) == 0 for v in t.values())


def test_audit_problems(spark):
    msgs = [
        {"info": True, "hogares": [{"hogar": "H1", "cargas": None}]},
        {"info": True, "hogares": [{"hogar": "H1", "generador": None}]},
        {"info": True, "hogares": [{"hogar": "H1", "generador": {"presente": "no", "id": "G1", "pot_max": 1}},
                                   {"hogar": "H1", "generador": {"presente": True, "id": "G2", "pot_max": 1}}]},
        {"info": True, "hogares": [{"hogar": "H1", "generador": {"presente": 1, "id": "G1", "pot_max": 1}},
                                   {"hogar": "H2", "generador": {"presente": 1, "id": "G9", "pot_max": 1}},
                                   {"hogar": "H1", "generador": {"presente": 1, "id": "G9", "pot_max": 1}}]},
        {"info": True, "hogares": [{"cargas": []}, {"hogar": "H2", "generador": {"presente": 0},
                                                     "bateria": None, "sombras": None}]},
        {"info": True, "hogares": [{"hogar": "H2", "generador": {"presente": True, "id": "G1", "pot_max": 3},
                                    "bateria": None, "sombras": None}]},
        {"info": 1, "hogares": []},
        {"info": True, "homes": []},
        {"info": True, "hogares": None},
        {"info": True, "hogares": []},
    ]
    rows = {r.offset: r for r in C.audit_messages(log_df(spark, msgs)).collect()}
    assert rows[0].problems == ["cargas_null"]
    assert rows[1].problems == ["generador_null"]
    assert rows[2].problems == ["second_generator"]
    assert rows[3].problems == []          # the later id was claimed by another home first
    assert rows[4].problems == ["home_no_id"]
    assert rows[5].problems == ["bateria_null", "sombras_null"]
    assert [rows[i].valid for i in (6, 7)] == [False, False]
    assert rows[8].problems == ["hogares_null"] and rows[8].n_homes is None
    assert rows[9].loadable and rows[9].n_homes == 0
    assert [i for i, r in rows.items() if r.first_valid] == [0]


def test_shade_labels_follow_python_text(spark):
    # Made-up shades of one home.
    shades = """[{"id": "s1"}, {"id": "", "tipo": "arbol"}, {"id": 4.0}, {"h": 3.0, "az": 140}, 3.0, 100.0, 2.5, 3, true, null, "muro"]"""
    doc = ('\n {"info": true, "hogares": [{"hogar": "H1", "generador": {"presente": true, "id": "G1", "pot_max": 1}, "sombras": %s}]}' % shades)
    got = [r[3] for r in tables(spark, [doc])["generator_shade"]]
    assert got == ["s1", "arbol", "4.0", '{"h": 3.0, "az": 140}', "3.0", "100.0", "2.5", "3", "True", "None", "muro"]
    assert printed("not json") == "not json" and printed(None) is None


def test_elements_without_a_home_have_no_second_generator(spark):
    gen = lambda i: {"generador": {"presente": True, "id": i, "pot_max": 1}}
    audit = C.audit_messages(log_df(spark, [{"info": True, "hogares": [gen("G1"), gen("G2")]}])).first()
    assert "second_generator" not in str(audit)


def test_generated_ids_are_distinct(spark):
    rows = spark.range(200_000).selectExpr("id % 1000 AS k", "sha2(string(id), 256) AS payload", "id")
    got = assign_ids(rows.repartition(7), "n", ["k", "id"], 10).agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(got) == (200_000, 11, 200_010)


def test_incremental_load_skips_conflicts(spark, tmp_dir):
    import os
    from vatio.sources import StoreTables
    # Made-up stored context: H1 owns generator G1; D1 is a stored device.
    rows = {
        "ctx_tariffs": ([(1, "flat_rate", 0.18, None), (2, "off_peak", 0.12, None), (3, "peak", 0.25, None)],
                        "tariff_id int, tariff_name string, price_per_kwh double, description string"),
        "ctx_home": ([("H1", 1)], "home_id string, tariff_id int"),
        "ctx_device": ([("D1", "H1", "horno", 2000.0)], "device_id string, home_id string, device_type string, max_power double"),
        "ctx_generator": ([("G1", "H1", 3000.0)], "generator_id string, home_id string, max_power double"),
        "ctx_battery": ([], "battery_id string, home_id string, capacity double"),
        "ctx_generator_shade": ([(7, "G1", 1, "s1")], "shade_id bigint, generator_id string, shade_index int, shade_label string"),
    }
    for name, (data, schema) in rows.items():
        spark.createDataFrame(data, schema).write.parquet(os.path.join(tmp_dir, f"{name}.parquet"))
    m1 = {"info": True, "hogares": [{"hogar": "H2", "cargas": [{"id": "D1", "tipo": "x", "pot_max": 1},
                                                              {"id": "D2", "tipo": "y", "pot_max": 2}]}]}
    m2 = {"info": True, "hogares": [{"hogar": "H1", "generador": {"presente": True, "id": "G5", "pot_max": 1}},
                                    {"hogar": "H3"}]}
    m3 = {"info": True, "hogares": [{"hogar": "H3", "generador": {"presente": True, "id": "G1", "pot_max": 1},
                                     "sombras": ["a", "b"]}, {"hogar": "H4"}]}
    log = log_df(spark, [m1, m2, m3, m1])
    out = incremental_load(spark, log, StoreTables(spark, tmp_dir))
    homes = sorted(tuple(r) for r in out["home"].collect())
    assert homes == [("H2", 1, 0, 0), ("H3", 1, 0, 2), ("H4", 2, 0, 2)]
    assert sorted(r.device_id for r in out["device"].collect()) == ["D2"]
    assert out["generator"].count() == 0
    assert sorted(tuple(r) for r in out["generator_shade"].collect()) == [(8, "G1", 2, "b")]
    assert [r.offset for r in out["skipped"].collect()] == [1]


def test_device_history_versions(spark):
    def msg(power):
        return {"info": True, "hogares": [{"hogar": "H1", "cargas": [{"id": "D1", "tipo": "x", "pot_max": power}]}]}
    log = log_df(spark, [msg(1), msg(1), {"info": True, "hogares": []}, msg(2), msg(1)], step_s=60)
    rows = sorted(device_config_history(log).collect(), key=lambda r: r.version)
    assert [(r.version, r.max_power, r.is_current) for r in rows] == [(1, 1.0, False), (2, 2.0, False),
                                                                      (3, 1.0, True)]
    assert rows[0].valid_to == rows[1].valid_from == dt.datetime(2024, 1, 1, 0, 3)
