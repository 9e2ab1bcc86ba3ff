"""Validate JSON decoding against Python's parser using synthetic, often malformed, payloads."""

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelfeed.functions import messages
from reelfeed.sources.listings import create_listing_df
from tests.awkward import BROKEN_MESSAGES
from tests.support import envelope, rating

FIELDS = ("tconst", "numVotes")


def decode(spark, decoder, payloads: list) -> list:
    df = create_listing_df(
        spark, [(payload,) for payload in payloads], "payload string"
    )
    return df.select(decoder("payload")).toArrow().column(0).to_pylist()


def parse_records_in_spark(spark, payloads: list) -> list:
    return decode(
        spark,
        lambda payload: messages.parse_envelope_records(payload, FIELDS),
        payloads,
    )


def parse_object_in_python(payload: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(
            payload or "",
            parse_int=str,
            parse_float=str,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_records_in_python(payload: str | None) -> list | None:
    records = (parse_object_in_python(payload) or {}).get("records")
    if not isinstance(records, list) or not all(
        isinstance(r, dict | None) for r in records
    ):
        return None
    return [r if r is None else {name: r.get(name) for name in FIELDS} for r in records]


def generate_corrupted_payloads() -> list[str]:
    """Return all prefixes and random single edits of a valid envelope, plus known bad messages."""
    valid = '{"batch_size": 3, "records": [{"tconst": "t\\u00e9\\"", "numVotes": 1.50}, null, {}]}'
    rng = random.Random(3)
    payloads = [valid[:length] for length in range(len(valid) + 1)]
    for _ in range(5000):
        position = rng.randrange(len(valid) + 1)
        token = rng.choice([*"{}[]\",:\\'0e-. \n", "", "NaN"])
        payloads.append(valid[:position] + token + valid[position + rng.randrange(2) :])
    return payloads + BROKEN_MESSAGES


def test_parses_records_only_from_well_formed_envelopes(spark):
    payloads = generate_corrupted_payloads()
    actual = dict(zip(payloads, parse_records_in_spark(spark, payloads), strict=True))
    assert actual == {payload: parse_records_in_python(payload) for payload in payloads}


def test_is_json_object_accepts_only_well_formed_objects(spark):
    payloads = generate_corrupted_payloads()
    actual = dict(
        zip(payloads, decode(spark, messages.is_json_object, payloads), strict=True)
    )
    assert actual == {
        payload: parse_object_in_python(payload) is not None for payload in payloads
    }


def test_json_numbers_preserve_original_text(spark):
    literals = ["7.50", "1e3", "1.0E-2", "-0", "-0.0", "12345678.90", "3000000000"]
    payloads = [f'{{"records": [{{"numVotes" : {literal}}}]}}' for literal in literals]
    assert [
        records[0]["numVotes"] for records in parse_records_in_spark(spark, payloads)
    ] == literals


values = st.none() | st.text() | st.text('":\\ a1.5,e')


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.lists(st.fixed_dictionaries({"tconst": values, "numVotes": values}), max_size=20)
)
def test_encode_decode_round_trip(spark, records):
    df = create_listing_df(
        spark, [(records,)], "records array<struct<tconst string, numVotes string>>"
    )
    encoded = messages.build_envelope_json(F.transform("records", messages.record_json))
    payload = df.select(encoded).first()[0]
    assert json.loads(payload) == {"batch_size": len(records), "records": records}
    assert parse_records_in_spark(spark, [payload]) == [records]


def test_archive_name_is_derived_from_first_record(spark):
    expected = {
        envelope(
            rating("t1", source="/x/a.tsv"), rating("t2", source="/x/b.tsv")
        ): "a.tsv.json",
        envelope(rating("t1", source="A.tsv")): "A.tsv.json",
        envelope(rating("t1", source=None)): "unknown_file.json",
        envelope({}): "unknown_file.json",
        '{"records": [{"source_file": "a.tsv"}, 7]}': "a.tsv.json",
        '{"records": [{"source_file": "a.tsv", "source_file": "b.tsv"}]}': "b.tsv.json",
        envelope(None, rating("t1")): None,
        envelope(): None,
        json.dumps(rating("t1")): None,
        "not json": None,
    }
    assert decode(spark, messages.archive_of_message, list(expected)) == list(
        expected.values()
    )
