"""List-text parsing agrees with Python's literal rules."""

from __future__ import annotations

import ast
import re
import warnings

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.functions.listtext import parse_list_text, parse_list_text_lenient

STRING = r"""(?:'(?:[^'\\\n\r]|\\.)*'|"(?:[^"\\\n\r]|\\.)*")"""
LIST = re.compile(rf"\[ *(?:(?:{STRING}|None|null)(?: *, *(?:{STRING}|None|null))*)? *\]", re.S)


def parse_list_python(text):
    """The items by Python's own literal rules; None when the text is null or not a valid list."""
    if text is None or not LIST.fullmatch(text):
        return None
    items = []
    for token in re.findall(rf"{STRING}|None|null", text, re.S):
        try:
            with warnings.catch_warnings():
                warnings.simplefilter("ignore")
                # two escapes can make one character; half of such a pair is not text
                items.append(None if token in ("None", "null") else ast.literal_eval(token).encode("utf-16", "surrogatepass").decode("utf-16"))
        except (ValueError, SyntaxError):
            return None
    return items


# Hand-made list texts, including broken ones of the kinds that turn up in recipe files.
CASES = [
    ('["a", "b"]', ["a", "b"]),
    ("['a', 'b']", ["a", "b"]),
    ("""["baker's", 'b']""", ["baker's", "b"]),
    ("[]", []),
    ("[ ]", []),
    ("[ 'a' ,'b' ]", ["a", "b"]),
    ('["a", null]', ["a", None]),
    ("['a', None, 'b']", ["a", None, "b"]),
    ("['a\\xa0b']", ["a\xa0b"]),
    ("['back\\\\slash']", ["back\\slash"]),
    ('["say \\"hi\\""]', ['say "hi"']),
    ("['\\u00e9t\\u00e9']", ["été"]),
    ("['café', '\U0001f600']", ["café", "\U0001f600"]),
    ("['  padded  ']", ["  padded  "]),
    ("[1, 2]", None),
    ("oops", None),
    ("", None),
    ("5", None),
    ("'a'", None),
    ('{"a": 1}', None),
    ("('a', 'b')", None),
    ("['a',]", None),
    ('["a"] junk', None),
    ("['a'", None),
    ("['a', 'b", None),
    ("a, b, c", None),
    ("['\\x4']", None),
    (" ['a']", None),
    (r"""['\t\n\r\a\b\f\v', '\'\"\\', "\q\8"]""", ["\t\n\r\a\b\f\v", "'\"\\", "\\q\\8"]),
    (r"['\101\7\777', '\0611']", ["A\7\u01ff", "11"]),
    (r"['\U0001F600', '\ud83d\U0000de00', '\N{EURO SIGN}\N{latin small letter e with acute}']", ["\U0001f600", "\U0001f600", "€é"]),
    (r"['\U00110000']", None),
    (r"['\N{NO SUCH CHARACTER}']", None),
    (r"['\N']", None),
    ("['one \\\nline']", ["one line"]),
    ("['a']\n", None),
    ("['a\nb']", None),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_python_parser(text, expected):
    assert parse_list_python(text) == expected


def test_spark_parser_matches_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)] + [(len(CASES), None)], "i int, t string")
    got = {
        r.i: (r.items, r.lenient)
        for r in df.select("i", parse_list_text(F.col("t")).alias("items"), parse_list_text_lenient(F.col("t")).alias("lenient")).collect()
    }
    for i, (_, expected) in enumerate(CASES):
        assert got[i][0] == expected, CASES[i]
        assert got[i][1] == (expected if expected is not None else [])
    assert got[len(CASES)] == (None, [])


def test_surrogate_escapes(spark):
    """Made-up lists: a pair of escapes is one character, half a pair makes the text invalid."""
    rows = [(0, r'["\ud83d\ude00"]'), (1, r'["\ud83d"]')]
    got = spark.createDataFrame(rows, "i int, t string").select("i", parse_list_text(F.col("t")).alias("items")).orderBy("i").collect()
    assert [r["items"] for r in got] == [["\U0001f600"], None]


def test_drawn_texts(spark):
    """Texts put together from the pieces that matter, valid or not."""
    piece = st.sampled_from(["'", '"', "\\", "[", "]", ",", " ", "None", "null", "a", "é", "\U0001f600", "\n", "x41", "u00e9", "ud83d", "ude00", "U0001f600", "N{DASH}", "101", "8", "t"])
    quoted = st.lists(piece, max_size=6).map(lambda p: "'" + "".join(p).replace("'", "") + "'")
    drawn = set()

    @settings(max_examples=1500, database=None, derandomize=True, deadline=None)
    @given(st.one_of(st.lists(quoted, max_size=3).map(lambda q: f"[{', '.join(q)}]"), st.lists(piece, max_size=12).map(lambda p: f"[{''.join(p)}]")))
    def draw(text):
        drawn.add(text)

    draw()
    texts = sorted(drawn)
    got = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", parse_list_text(F.col("t")).alias("items")).orderBy("i").collect()
    assert [(t, r["items"]) for t, r in zip(texts, got)] == [(t, parse_list_python(t)) for t in texts]


def test_no_python_step(spark):
    plan = spark.range(1).select(parse_list_text(F.col("id").cast("string")).alias("items")).where("size(items) > 0")
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()
