"""Schema inference over message values made up for each rule."""

from __future__ import annotations

import pytest

from polarity.sources.feed import infer_value_schema


@pytest.mark.parametrize("values, expected", [
    ([b'{"A":1}', b'{"a":2.5}'], {"A": "bigint", "a": "double"}),
    ([b'{"x":{}}', b'{"x":null,"y":null}'], {"x": "struct<>", "y": "string"}),
    ([b'{"x":1}', b''], {"_corrupt_record": "string", "x": "bigint"}),
    ([b'{"x":1}{"y":1}', b'{"z":1}'], {"_corrupt_record": "string", "z": "bigint"}),
    ([b'[{"z":1}]', b'5', b'{"b":true}'], {"_corrupt_record": "string", "b": "boolean"}),
    ([b'{"x":1}', b'{"x":2.0}', b'{"x":123456789012345678901234567890}'], {"x": "double"}),
    ([b'{"x":123456789012345678901234567890}'], {"x": "bigint"}),
    ([b'{"x":1}', b'{"x":"1"}', b'{"y":true}', b'{"y":0}'], {"x": "string", "y": "string"}),
    ([b'{"u":{"id":1}}', b'{"u":{"a":[1,null],"id":0.5}}'], {"u": "struct<a:array<bigint>,id:double>"}),
    ([b'{"x":[]}', b'{"x":[{"b":1},{"a":"t"}]}'], {"x": "array<struct<a:string,b:bigint>>"}),
    ([b'{"x":[1]}', b'{"x":{"a":1}}'], {"x": "string"}),
    ([b'{"line":"a\\nb"}\n', b' {"\xff":1}'], {"line": "string", "�": "bigint"}),
    ([b'{"x":' * 100_000], {"_corrupt_record": "string"}),
    ([None], {}),
])
def test_fields_and_types(spark, values, expected):
    rows = infer_value_schema(spark.createDataFrame([(v,) for v in values], "value binary").repartition(2)).collect()
    assert [(r.position, r.name, r.type) for r in rows] == [(i, *x) for i, x in enumerate(sorted(expected.items()))]
