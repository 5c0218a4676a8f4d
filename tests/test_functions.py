import math

import pytest
from pyspark.sql import functions as F

from fleetlife.functions.special import erfc, erfcx, gamma_fn, normal_hazard
from fleetlife.functions.telemetry import decode_telemetry, encode_telemetry_value
from fleetlife.functions.weibull import (
    SHIFTED_EXPONENTIAL,
    cdf_2p,
    cdf_3p,
    hazard_lognormal,
    mttf_exact,
    mttf_truncated,
    pdf_3p,
)
from fleetlife.schema import TELEMETRY_COLUMNS


def col_values(spark, xs, expr):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_gamma_matches_math(spark):
    xs = [0.1, 0.5, 1.0, 1.5, 2.0, 3.7, 10.0, 50.5, 150.0, -0.5, -2.5]
    got = col_values(spark, xs, gamma_fn)
    for x, g in zip(xs, got):
        assert g == pytest.approx(math.gamma(x), rel=1e-12)
    assert col_values(spark, [0.0, -1.0, None], gamma_fn) == [None, None, None]


def test_erfc_and_scaled_erfc(spark):
    xs = [-4.0, -1.0, -0.2, 0.0, 0.3, 1.0, 2.0, 2.49, 2.51, 3.0, 5.0, 10.0, 25.0]
    for x, v in zip(xs, col_values(spark, xs, erfc)):
        assert v == pytest.approx(math.erfc(x), rel=1e-11, abs=1e-300)
    for x, v in zip(xs[3:], col_values(spark, xs[3:], erfcx)):
        assert v == pytest.approx(math.exp(x * x) * math.erfc(x), rel=1e-10)


def test_normal_hazard_far_tail(spark):
    # The inverse Mills ratio approaches u from above in the upper tail.
    vals = col_values(spark, [50.0, 200.0], normal_hazard)
    assert vals[0] == pytest.approx(50.0 + 1 / 50.0, rel=1e-4)
    assert vals[1] == pytest.approx(200.0, rel=1e-4)
    v = col_values(spark, [1.0], normal_hazard)[0]
    phi = math.exp(-0.5) / math.sqrt(2 * math.pi)
    assert v == pytest.approx(phi / (0.5 * math.erfc(1 / math.sqrt(2))), rel=1e-12)


# Hand-sized scores with alpha 100, beta 2 and, for 3P, location 100.
SCORES = {
    50: (0.221199, 0.0, -1.718282, 0.0),
    100: (0.632121, 0.0, 0.0, 0.0),
    150: (0.894601, 0.221199, 0.632121, 0.007788),
    200: (0.981684, 0.632121, 0.864665, 0.007358),
    250: (0.998070, 0.894601, 0.950213, 0.003162),
}


def test_hand_sized_scores(spark):
    df = spark.createDataFrame([(c,) for c in SCORES], "cycle int")
    rows = df.select(
        "cycle",
        cdf_2p(F.col("cycle"), 100, 2).alias("p2"),
        cdf_3p(F.col("cycle"), 100, 2, 100).alias("p3"),
        cdf_3p(F.col("cycle"), 100, 2, 100, SHIFTED_EXPONENTIAL).alias("pse"),
        pdf_3p(F.col("cycle"), 100, 2, 100).alias("d3"),
    ).collect()
    for r in rows:
        exp = SCORES[r["cycle"]]
        assert (r["p2"], r["p3"], r["pse"], r["d3"]) == pytest.approx(exp, abs=1e-6)


def test_mttf_and_invalid_parameters(spark):
    row = spark.range(1).select(
        mttf_truncated(100, 2, 0).alias("m2"),
        mttf_truncated(100, 2, 100).alias("m3"),
        mttf_exact(100, 2, 0).alias("e2"),
        mttf_truncated(-1, 2, 0).alias("bad"),
        mttf_truncated(None, 2, 0).alias("null"),
        cdf_2p(F.lit(10), 0, 2).alias("p_bad"),
        cdf_2p(F.lit(None).cast("int"), 100, 2).alias("p_null"),
    ).first()
    assert (row.m2, row.m3) == (88, 188)
    assert row.e2 == pytest.approx(100 * math.gamma(1.5), rel=1e-12)
    assert row.bad is None and row.null is None and row.p_bad is None and row.p_null is None


def test_lognormal_hazard_no_nan(spark):
    df = spark.createDataFrame([(t,) for t in [1.0, 50.0, 245.0, 1e6]], "t double")
    rows = df.select(hazard_lognormal(F.col("t"), 5.5, 0.3).alias("h")).collect()
    for r in rows:
        assert r.h is not None and not math.isnan(r.h) and r.h >= 0


# Messages made up for the test: whole numbers as 1.0, 1 and 1e0, a string
# id, a mistyped sensor, text that is not JSON, bytes that are not UTF-8.
MESSAGES = [
    (1, b'{"id": 1.0, "cycle": 3, "s1": 6.25, "MaxCycle": 60.0}'),
    (2, b'{"id": 1e0, "cycle": 4.0, "s1": "x", "s2": true, "MaxCycle": 6e1}'),
    (3, b'{"id": "7", "cycle": 2.5}'),
    (4, b"heartbeat ok"),
    (5, b"\xff\xfe\x00engine"),
    (6, None),
    (7, b'{"id": 2, "cycle": 1, "extra": {"a": [1, 2]}, "ID": 9}'),
    (8, b"[1, 2]"),
    (9, b'{"id": 3, "cycle": 2} trailing text'),
    (10, b""),
    (11, b' {"id": 4, "cycle": 5}\n'),
    (12, b'{"id": 5, "cycle": 1}{"id": 6, "cycle": 2}'),
    (13, b'{"id": 7, "cycle": 3, "note": "code}{7"}'),
]


def test_decode_telemetry(spark):
    msgs = spark.createDataFrame(MESSAGES, "msg_offset bigint, msg_value binary")
    rows = {r.seq: r for r in decode_telemetry(msgs).collect()}
    assert len(rows) == len(MESSAGES)
    assert (rows[1].id, rows[1].cycle, rows[1].max_cycle, rows[1].s1) == (1, 3, 60, 6.25)
    assert rows[1].corrupt_record is None
    assert (rows[2].id, rows[2].cycle, rows[2].max_cycle, rows[2].s1, rows[2].s2) == (1, 4, 60, None, None)
    assert rows[2].corrupt_record is None
    assert (rows[3].id, rows[3].cycle) == (None, None) and rows[3].corrupt_record is None
    assert rows[4].id is None and rows[4].corrupt_record == "heartbeat ok"
    assert rows[5].id is None and rows[5].corrupt_record is not None
    assert rows[6].id is None and rows[6].corrupt_record is None
    assert (rows[7].id, rows[7].cycle) == (2, 1) and rows[7].corrupt_record is None
    assert rows[8].id is None and rows[8].corrupt_record == "[1, 2]"
    assert rows[9].id is None and rows[9].corrupt_record == '{"id": 3, "cycle": 2} trailing text'
    assert rows[10].id is None and rows[10].corrupt_record == ""
    assert (rows[11].id, rows[11].cycle) == (4, 5) and rows[11].corrupt_record is None
    assert rows[12].id is None and rows[12].corrupt_record is not None
    assert (rows[13].id, rows[13].cycle) == (7, 3) and rows[13].corrupt_record is None


def test_encode_decode_round_trip(spark, sf0001):
    hist = spark.read.parquet(f"{sf0001}/engine_cycles.parquet")
    encoded = hist.select(encode_telemetry_value(hist).alias("msg_value"), *TELEMETRY_COLUMNS)
    encoded = encoded.withColumn("msg_offset", F.monotonically_increasing_id()).persist()
    decoded = decode_telemetry(encoded)
    joined = encoded.alias("a").join(decoded.alias("b"), F.col("a.msg_offset") == F.col("b.seq"))
    mismatches = 0
    for c in TELEMETRY_COLUMNS:
        a, b = F.col(f"a.{c}"), F.col(f"b.{c}")
        if c in ("id", "cycle", "max_cycle"):
            bad = ~a.eqNullSafe(b)
        else:
            bad = ~F.when(F.isnan(a), F.lit(None)).otherwise(a).eqNullSafe(b)
        mismatches += joined.where(bad).count()
    assert mismatches == 0
    assert decoded.count() == hist.count()


def test_conditional_failure_matches_definition(spark):
    from fleetlife.functions.weibull import conditional_failure

    df = spark.createDataFrame([(c,) for c in (50, 100, 150, 230, None)], "cycle int")
    rows = df.select("cycle", conditional_failure(F.col("cycle"), 20, 100, 2, 100).alias("p")).collect()

    def surv(x):
        return 1.0 if x <= 100 else math.exp(-(((x - 100) / 100) ** 2))

    for r in rows:
        if r.cycle is None:
            assert r.p is None
            continue
        assert r.p == pytest.approx(1 - surv(r.cycle + 20) / surv(r.cycle), abs=1e-12)
        assert 0 <= r.p <= 1


@pytest.mark.parametrize("text", ['{"id":1,"cycle":2},{"id":3}', '{"id":1,"cycle":2} junk}', '{"id":1,"cycle":2}}', "{'id':1,'cycle':2}", '{"id":1,"s1":NaN}', '{"id":1}] junk', '[{"id":1}]', "7"])
def test_only_single_json_objects_are_readings(spark, text):
    # Made-up damaged payloads.
    row = decode_telemetry(spark.createDataFrame([(1, bytearray(text, "utf-8"))], "msg_offset bigint, msg_value binary")).first()
    assert row.id is None and row.cycle is None and row.corrupt_record == text


def test_decoder_keeps_every_digit_of_an_id(spark):
    payloads = ['{"id":9007199254740993,"cycle":2}', '{"id":"9007199254740993","cycle":2}', '{"id":5.0,"cycle":1}', '{"id":99999999999999999999,"cycle":1}']
    rows = decode_telemetry(spark.createDataFrame([(i, p.encode()) for i, p in enumerate(payloads)], "msg_offset bigint, msg_value binary")).orderBy("seq").collect()
    assert [r.id for r in rows] == [9007199254740993, None, 5, None]


def test_decoder_takes_no_payload_that_closes_the_array_itself(spark):
    # Made-up payloads that try to pass for a single JSON object.
    payloads = ['{"id":1,"cycle":2},{"_end":1}] junk', '{"id":1,"cycle":2},{"end_0":1}]', '{"id":1,"cycle":2}]', '{"id":1,"cycle":2},{"id":3}']
    rows = decode_telemetry(spark.createDataFrame([(i, p.encode()) for i, p in enumerate(payloads)], "msg_offset bigint, msg_value binary")).orderBy("seq").collect()
    assert [(r.id, r.corrupt_record) for r in rows] == [(None, p) for p in payloads]
