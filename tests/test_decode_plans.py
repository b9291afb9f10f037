"""How payloads are decoded: compiled, and with the same values whichever way they are parsed."""

import pytest

from barforge.operators import decode
from barforge.plans.quotes import normalized_quotes
from barforge.schemas import QUOTE_FIELDS, RECORD_SCHEMA

QUOTE = '{"symbol":"a.us","date":"2025-06-11","time":"00:24:09","open":1.5,"high":2,"low":0.1234567,"close":1.75,"volume":423,"source":"s"}'
# made up for the test
FULL = QUOTE[:-1] + ',"fetched_at":"2025-06-11T00:24:10Z"}'
PAYLOADS = [FULL, FULL.replace("a.us", "ü:,}"), FULL.replace("423", "999999999999999999"), FULL.replace("1.75", "123456789012345.123456789012345"),
            FULL.replace("1.5", "01"), FULL.replace("423", "4.5"), FULL.replace("a.us", "a\\u0041"), FULL + " more", FULL[:-1],
            QUOTE, "{}", '{"symbol":"ü"}', '{"open":-0.0}', '{"open":01}', '{"volume":1,}', '{"volume":1.9}', '{"symbol":7.10}', "null",
            '{"close":123456789012345.123456789012345}', '{"volume":999999999999999999}', '{"volume":9999999999999999999}',
            '{"symbol":"a\\u0041"}', '{"symbol":"a\tb"}', '{"close":1,"open":2}', '{"open":1,"open":2}', '{"date":null}', '{"low":"1"}',
            QUOTE + " more", " " + QUOTE, QUOTE[:-1], '{"symbol":"a" ,"open":1}', '{"other":1}', "", None]


@pytest.fixture
def records(spark):
    return spark.createDataFrame([(i, 0, None, p, None) for i, p in enumerate(PAYLOADS)], RECORD_SCHEMA)


def test_typed_and_variant_parsing_agree(records, monkeypatch):
    typed = decode.with_decoded_payload(records).collect()
    monkeypatch.setattr(decode, "_PLAIN_OBJECT", r"\Anothing\z")
    assert sorted(map(str, typed)) == sorted(map(str, decode.with_decoded_payload(records).collect()))
    assert sum(r.decoded for r in typed) > 10


def test_no_value_is_computed_by_a_generator(records):
    plan = normalized_quotes(records)._jdf.queryExecution().optimizedPlan().toString()
    generators = [line for line in plan.splitlines() if "Generate inline" in line]
    assert generators and not any("CASE WHEN" in g or "from_json" in g for g in generators)


def test_plain_payloads_are_not_parsed_as_json(records):
    """Only the parse into VARIANT is left, and it is skipped for plain payloads."""
    plan = decode.with_decoded_payload(records)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1 and "CASE WHEN isnull(_parts" in plan


def test_plain_payload_values(spark):
    # made up for the test
    value = ('{"symbol":"a:b,c}","date":"2025-06-11","time":"00:24:09","open":1.5,"high":20,"low":0.1234567,"close":0,'
             '"volume":999999999999999999,"source":"","fetched_at":""}')
    quotes = decode.with_decoded_payload(spark.createDataFrame([(1, 0, None, value, None)], RECORD_SCHEMA))
    assert tuple(quotes.select("decoded", *QUOTE_FIELDS).first()) == (
        True, "a:b,c}", "2025-06-11", "00:24:09", 1.5, 20.0, 0.1234567, 0.0, 999999999999999999, "", "")
