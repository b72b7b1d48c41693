"""Tests for response and feed parsing against Python's JSON parser. All inputs are synthetic; many are malformed."""

import json
import re

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from reelgauge.operators.feed import parse_feed
from reelgauge.operators.replies import with_answers
from reelgauge.rubric import DESCRIPTION, UNEXPECTEDNESS
from reelgauge.session import session_settings
from tests.building import BIG_ID, START, make_dataframe


def parse_responses(spark, responses, column: str) -> dict:
    responses_df = make_dataframe(
        spark, "model_responses", [{"response": response} for response in responses]
    )
    return dict(with_answers(responses_df).select("response", column).collect())


def parse_payloads(spark, payloads, *columns: str) -> dict:
    feed_df = make_dataframe(
        spark,
        "metadata_feed",
        [{"fetched_at": START, "payload": payload} for payload in payloads],
    )
    return {
        row[0]: row[1:]
        for row in parse_feed(feed_df).select("payload", *columns).collect()
    }


def test_response_must_be_single_valid_json_object(spark):
    objects = [
        "{}",
        ' \r\n{"a": [1, {"b": null}]}\t',
        '{"a": 1, "a": {"b": 1, "b": 2}}',
        '{"_seal": 1, "error": 2}',
    ]
    non_objects = [
        "3",
        "null",
        '""',
        '"{}"',
        "[]",
        "[{}]",
        "true",
        '[{"a": 1, "a": 2}]',
    ]
    malformed = [
        None,
        "",
        " ",
        "{",
        '{"a": 1,}',
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": -Infinity}',
        '{"a": 01}',
        '{"a": "\n"}',
        r'{"a": "\x"}',
        "{} ok",
        "{}{}",
        "{},{}",
        "{}]}",
        '{}],"items":[{},{}',
        "```{}```",
        "{}//",
        "﻿{}",
        "\f{}",
        "1,2",
        "[1]]",
    ]
    expected = (
        dict.fromkeys(objects)
        | dict.fromkeys(non_objects, "not_object")
        | dict.fromkeys(malformed, "bad_json")
    )
    assert parse_responses(spark, expected, "json_problem") == expected


def test_parses_duplicate_keys_without_changing_session_config(spark):
    config_key = "spark.sql.variant.allowDuplicateKeys"
    object_json = (
        f'{{"{UNEXPECTEDNESS}": "1", "{UNEXPECTEDNESS}": 3.7, "b": {{"a": 1, "a": 2}}}}'
    )
    array_json = '[{"a": 1, "a": 2}]'
    with session_settings(spark, {config_key: "false"}):
        assert parse_responses(spark, [object_json], UNEXPECTEDNESS) == {object_json: 3}
        assert parse_responses(spark, [array_json], "json_problem") == {
            array_json: "not_object"
        }
        assert spark.conf.get(config_key) == "false"


def test_coerces_answers_to_integers(spark):
    invalid = [
        '"3.7"',
        '"3.0"',
        '"1e2"',
        '"N/A"',
        '""',
        '" true"',
        '"4 s"',
        '"٣"',
        "[3]",
        "{}",
        "null",
        "1e999",
    ]
    oversized = [str(2**63), f'"{2**63}"', "1e19", "9.223372036854775808e18"]
    oversized += [f'"{"1_" * 50_000}1"', f'"{"1N/A" * 50_000}"']
    cases = dict.fromkeys(invalid + oversized) | {
        '" +03\\n"': 3,
        '"1_0"': 10,
        '"-2"': -2,
        '"\\u0034"': 4,
        "3.7": 3,
        "-3.7": -3,
        "-0.5": 0,
        "1e2": 100,
        "12345678.9": 12345678,
        "true": 1,
        '"TRUE"': 1,
        "false": 0,
        '"False"': 0,
        str(BIG_ID): BIG_ID,
    }
    expected = {
        f'{{"{UNEXPECTEDNESS}": {value}}}': number for value, number in cases.items()
    } | {
        f'{{"{UNEXPECTEDNESS}": 3.7, "{UNEXPECTEDNESS}": "3.7"}}': None,
        f'{{"{UNEXPECTEDNESS}": "3.7", "{UNEXPECTEDNESS}": 3.7}}': 3,
        f'{{"{UNEXPECTEDNESS}": 3, "{UNEXPECTEDNESS}": null}}': None,
        f'{{"{UNEXPECTEDNESS.upper()}": 3, "inner": {{"{UNEXPECTEDNESS}": 3}}}}': None,
    }
    assert parse_responses(spark, expected, UNEXPECTEDNESS) == expected


def test_preserves_full_descriptions(spark):
    long_text = "word " * 20_000
    cases = {
        '" a\\u00e9\\n"': " aé\n",
        '""': "",
        "null": "N/A",
        "5": "5",
        "true": "true",
        '[ "a", 1 ]': '["a",1]',
        '{"b": 1, "a": "é"}': '{"b":1,"a":"é"}',
        f'"{long_text}"': long_text,
        "1e999": "1e999",
        "-2.5E+400": "-2.5E+400",
        '"Infinity"': "Infinity",
        r'"\"Infinity\""': '"Infinity"',
    }
    expected = {
        f'{{"{DESCRIPTION}": {value}}}': text for value, text in cases.items()
    } | {"{}": "N/A", "[]": None}
    assert parse_responses(spark, expected, DESCRIPTION) == expected


def test_feed_records_require_unsigned_integer_id(spark):
    invalid_ids = [
        "null",
        "1.0",
        "1e2",
        "-1",
        "-0",
        '"-0"',
        '"+1"',
        '" 1"',
        '"abc"',
        '""',
        "true",
        "[1]",
        str(2**63),
    ]
    expected = {f'{{"id": {value}}}': (None, "bad_id") for value in invalid_ids} | {
        f'{{"id": {BIG_ID}}}': (BIG_ID, None),
        f'{{"id": "x", "id": "00{BIG_ID}"}}': (BIG_ID, None),
        '{"id": -0, "id": 0, "day": "2024-01-02", "inner": {"id": -0}}': (0, None),
        '{"id": 0, "id": -0}': (None, "bad_id"),
        '{"ID": 1}': (None, "bad_id"),
        '[{"id": 1}]': (None, "not_object"),
        '{"id": 1': (None, "bad_json"),
    }
    assert parse_payloads(spark, expected, "video_id", "reason") == expected


def test_feed_fields_require_matching_json_type(spark):
    invalid = [
        "14.5",
        "1e2",
        "310.0",
        "1e999",
        "true",
        "[1]",
        '{"a": 1, "a": 2}',
        "null",
        str(2**63),
    ]
    cases = dict.fromkeys(invalid, (None, None)) | {
        "310": (None, 310),
        "-1": (None, -1),
        '"310"': ("310", None),
        '"3\\u00310"': ("310", None),
        '"\\u002D1"': ("-1", None),
        '" +1"': (" +1", None),
        '"true"': ("true", None),
        '"[1]"': ("[1]", None),
        '"\\"a\\" "': ('"a" ', None),
    }
    templates = [
        '{"id":"310","lang":%s,"duration":%s}',
        '{"id": 1, "l\\u0061ng" :\n%s, "\\u0064uration"\t: %s}',
    ]
    expected = {
        template % (value, value): (*parsed, None)
        for template in templates
        for value, parsed in cases.items()
    }
    assert parse_payloads(spark, expected, "lang", "duration", "reason") == expected


_JSON_SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**64), 2**64),
    st.integers(-(10**6), 10**6).map(lambda eighths: eighths / 8),
    st.text("0123456789_+-.e \t", max_size=5),
    st.text(max_size=5),
)
_JSON_MEMBERS = st.tuples(
    st.sampled_from([UNEXPECTEDNESS, "lang", "duration", "other"]),
    st.builds(
        json.dumps,
        _JSON_SCALARS | st.lists(_JSON_SCALARS, max_size=2),
        ensure_ascii=st.booleans(),
    ),
)


@st.composite
def documents(draw) -> str:
    """Generate a JSON object that may have duplicate keys. Half the time, insert, replace or delete one character."""
    text = (
        "{"
        + ", ".join(
            f'"{key}": {value}'
            for key, value in draw(st.lists(_JSON_MEMBERS, max_size=4))
        )
        + "}"
    )
    if draw(st.booleans()):
        return text
    index = draw(st.integers(0, len(text)))
    return (
        text[:index]
        + draw(st.sampled_from(["", *'{}[]",: 0']))
        + text[index + draw(st.integers(0, 1)) :]
    )


def reference_parse_json(document: str) -> tuple[str | None, dict]:
    try:
        value = json.loads(document)
    except ValueError:
        return "bad_json", {}
    return (None, value) if isinstance(value, dict) else ("not_object", {})


def to_long_or_none(number: int) -> int | None:
    return number if -(2**63) <= number < 2**63 else None


def reference_parse_answer(value) -> int | None:
    if isinstance(value, str) and not re.fullmatch(
        r"\s*[+-]?\d+(_\d+)*\s*", value, re.ASCII
    ):
        return {"true": 1, "false": 0}.get(value.lower())
    return to_long_or_none(int(value)) if isinstance(value, str | int | float) else None


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(st.data())
def test_parsing_matches_python_on_random_documents(spark, data):
    expected = {
        text: reference_parse_json(text)
        for text in data.draw(st.sets(documents(), min_size=40, max_size=60))
    }
    assert parse_responses(spark, expected, "json_problem") == {
        text: error for text, (error, _) in expected.items()
    }
    answers = parse_responses(spark, expected, UNEXPECTEDNESS)
    feed_fields = parse_payloads(spark, expected, "lang", "duration")
    for text, (_, members) in expected.items():
        lang = members.get("lang")
        duration = members.get("duration")
        assert answers[text] == reference_parse_answer(
            members.get(UNEXPECTEDNESS)
        ), text
        assert feed_fields[text][0] == (
            lang.encode(errors="replace").decode() if isinstance(lang, str) else None
        ), text
        assert feed_fields[text][1] == (
            to_long_or_none(duration) if type(duration) is int else None
        ), text
