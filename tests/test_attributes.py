from wildedge.operators.cover import fuel, residential
from wildedge.sources.config import Config

# Attribute variants, made up for the test, with the code each must read as.
CASES = [
    ("21", 21), (" 22 ", 22), ("  23", 23), ("02", None), ("+2", None), ("-1", None),
    ("\t21", None), ("24\n", None), ("２１", None), ("٢١", None),
    ("21,41", None), ("22;31", None), ("21 22", None), ("2", None), ("221", None),
    ("", None), ("ab", None), ("2,", None), ("2.", None), (None, None), ("25", None),
]


def _obs(spark, rows):
    return spark.createDataFrame(
        [("e", i, c, a, 1.0, 1.0) for i, (c, a) in enumerate(rows)],
        "edition string, id_polygon bigint, id_coberturas smallint, atributos string, "
        "superf_por double, superf_ha double")


def test_housing_codes(spark):
    obs = _obs(spark, [(None, a) for a, _ in CASES])
    got = {r.id_polygon: r.category for r in residential(obs, Config()).collect()}
    want = {i: code for i, (_, code) in enumerate(CASES) if code is not None}
    assert got == want


def test_signed_codes_read_as_integers(spark):
    obs = _obs(spark, [(None, "+2"), (None, "-1"), (None, "05")])
    cfg = Config(residential_attr_ids=(2, -1, 5))
    got = sorted(r.category for r in residential(obs, cfg).collect())
    assert got == [-1, 2, 5]


def test_fuel_codes_ignore_null_and_empty_list(spark):
    obs = _obs(spark, [(312, None), (None, None), (999, None), (316, "21"), (316, "21")])
    assert sorted(r.id_polygon for r in fuel(obs, Config()).collect()) == [0, 3, 4]
    assert fuel(obs, Config(fuel_cover_ids=())).count() == 0
