"""Preserving unquoted JSON values verbatim adds cost only where needed. Payloads are synthetic."""

import json
import time

from pyspark.sql.functions import col

from signalstate.functions import json_text
from signalstate.operators.decode import decode
from tests.builders import make_json_log, collect_sorted_tuples


def test_quoted_values_are_parsed_only_once(spark):
    values = ['"12.5"', '"[1, 2]"', '"0", "other": -0', "12.50", "[1, 2]", "-0"]
    df = make_json_log(
        spark, [f'{{"float_value": 1.5, "int_value" : {v}}}' for v in values]
    )
    parsed_df = df.withColumn(
        "parsed", json_text.parse_fields(col("payload"), ["int_value"])
    )
    needs_reparse = json_text.may_be_reformatted("payload", "parsed", ["int_value"])
    assert collect_sorted_tuples(parsed_df.filter(needs_reparse), "log_offset") == [
        (3,),
        (4,),
        (5,),
    ]


def test_decode_time_scales_linearly_with_record_size(spark):
    def time_decode(n_items: int) -> float:
        payload = (
            f'{{"dump": {json.dumps([["ab", 1.5]] * n_items)}, "int_value": 12.50}}'
        )
        start_time = time.perf_counter()
        assert collect_sorted_tuples(
            decode(make_json_log(spark, [payload])), "int_value"
        ) == [("12.50",)]
        return time.perf_counter() - start_time

    time_decode(10)
    assert time_decode(48_000) < 16 * time_decode(6_000)
