"""What counts as a reading: exactly one JSON object in UTF-8, with members of the right type.  All messages are made up."""

from tests.helpers import log_df
from vatio.operators.telemetry import readings_with_log

GOOD = '"id_disp": "D", "tm": 5'
CASES = [  # (message, hogar of the reading it gives, reason if it gives none)
    ('{"hogar": "H", %s}' % GOOD, "H", None),
    (' \r\n\t{"hogar": " H ", %s} \n' % GOOD, " H ", None),
    ('{"hogar": "}{", %s, "x": {"y": [{}, {}]}}' % GOOD, "}{", None),
    ('{"hogar": 7.50, %s}' % GOOD, "7.50", None),
    ('{"hogar": -3, %s}' % GOOD, "-3", None),
    ('{"x": {"hogar": 5}, "hogar": "H", %s}' % GOOD, "H", None),
    ('{"hogar": "7.50", "tipo_disp": 5, %s}' % GOOD, "7.50", None),
    ('{"hogar": "true", "tipo_disp": 5, %s}' % GOOD, "true", None),
    ('{"hogar": "[1]", "tipo_disp": 5, %s}' % GOOD, "[1]", None),
    ('{"hogar": "H", %s} x' % GOOD, None, "not_json"),
    ('{"hogar": "H", %s}{"a": 1}' % GOOD, None, "not_json"),
    ('{"hogar": "H", %s}, {"a": 1}' % GOOD, None, "not_json"),
    (('{"hogar": "H#", %s}' % GOOD).encode().replace(b"#", b"\xff"), None, "not_json"),
    ('{"hogar": "H", %s' % GOOD, None, "not_json"),
    ('{"hogar": true, %s}' % GOOD, None, "missing_hogar"),
    ('{"hogar": {"a": 1}, %s}' % GOOD, None, "missing_hogar"),
    ('{"hogar": ["a"], %s}' % GOOD, None, "missing_hogar"),
    ('\n{"Hogar": "H", %s}' % GOOD, None, "missing_hogar"),
    ('{"hogar": "H", "id_disp": false, "tm": 5}', None, "missing_id_disp"),
    ('{"hogar": "H", "id_disp": "D", "tm": "5"}', None, "missing_tm"),
    ('[{"hogar": "H", %s}]' % GOOD, None, "not_object"),
    ("ping", None, "not_json"), ("5", None, "not_object"), ("", None, "not_json"), (None, None, "null_value"),
]


def test_types_are_looked_up_once_per_message(spark, capsys):
    readings_with_log(log_df(spark, ['{"hogar": 5, %s}' % GOOD])).explain()
    plan = capsys.readouterr().out
    # Filters and projections on the parsed members use them as they are, without looking at the text again.
    steps = [step for step in plan.split("+- ") if "RLIKE" in step or "parseJson" in step]
    assert len(steps) == 1 and steps[0].startswith("Generate inline")
