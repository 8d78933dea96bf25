"""Only a text that is one JSON value from start to end counts as JSON, in every job that reads some."""

from __future__ import annotations

import json

import pytest
from helpers import T0, capture_row, captures_df
from pyspark.sql import functions as F

from verdant.functions.fields import json_document
from verdant.operators.details import extract_json_ld
from verdant.operators.markup import profile_payloads
from verdant.operators.run_outputs import append_run_log, route_results, run_output_load
from verdant.schemas import CITY_QUEUE, DETAIL_PAGES, RUN_OUTPUTS
from verdant.sources.envelopes import decode_envelopes

GOOD = '{"success": true, "data": "<p>x</p>", "a": 1, "a": 2}'
BAD = [GOOD + "] junk", GOOD + " junk", GOOD + ", 1", GOOD + ", 1] [2", GOOD[:-1], "", " "]


def test_json_document(spark):
    texts = [GOOD, " 1 ", "null", '"x"', "[1, 2]", *BAD, None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in rows.orderBy("i").select(F.to_json(json_document(F.col("t")))).collect()]
    assert json.loads(got[0])["a"] == 2
    assert got[1:5] == ["1", "null", '"x"', "[1,2]"] and got[5:] == [None] * 8


@pytest.mark.parametrize("junk", ["] junk", " junk"])
def test_jobs_reject_trailing_text_and_take_repeated_keys(spark, junk):
    captures = captures_df(spark, [capture_row(1, "r", 1, GOOD), capture_row(2, "r", 2, GOOD + junk)])
    assert {r.capture_id: r.error for r in decode_envelopes(captures).collect()} == {1: None, 2: "invalid_json"}
    kinds = {(r.path, r.json_type): r.captures for r in profile_payloads(captures).collect()}
    assert kinds[("", "invalid")] == 1 and kinds[("a", "number")] == 1

    outputs = spark.createDataFrame([("1", "p", "INFO start\n" + GOOD, T0), ("2", "p", GOOD + junk, T0)], RUN_OUTPUTS)
    assert {r.run_id: r.parse_error for r in run_output_load(outputs).collect()} == {"1": False, "2": True}
    assert {r.run_id: r.new_status for r in route_results(outputs).collect()} == {"1": "completed", "2": "error"}
    logs = append_run_log(outputs, spark.createDataFrame([], CITY_QUEUE))
    assert {r.run_id: r.status for r in logs.collect()} == {"1": "completed", "2": "error"}

    script = '<script type="application/ld+json">{}</script>'
    body = script.format('{"@type": "X", "@type": "Y"}') + script.format('{"@type": "X"}' + junk)
    blocks = extract_json_ld(spark.createDataFrame([(1, "1", "u", body, T0)], DETAIL_PAGES)).collect()
    assert {r.block: (r.ld_type, r.valid) for r in blocks} == {1: ("Y", True), 2: (None, False)}
